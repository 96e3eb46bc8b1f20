"""Partitioned file-based tables with crash-safe partition overwrites.

New data is written once, to a staging directory with the table's layout, and validated there. Spark's
``INSERT OVERWRITE`` then truncates the target partitions, and the staged directories are moved into place.
The swap is not atomic across partitions, but each directory stays in staging until it is in the table, so an
interrupted job loses no data: reopening the table completes the swap. Concurrent writers are not
supported.

A swap addresses its partitions by name, without listing the others in storage or in the catalog.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelake import schemas
from wagelake.files import Folder, ScratchFolder
from wagelake.functions.statements import (
    quote_identifiers,
    format_sql_options,
    sql_text,
)
from wagelake.operators.columns import conform_to_schema
from wagelake.operators.skew import is_small
from wagelake.sinks.layout import (
    SEGMENT,
    Layout,
    Partition,
    partition_value_columns,
    parse_partition_path,
)

log = logging.getLogger(__name__)

_REVISIONS_DIR = "_revisions"
STAGING_DIR = "_stages"
_VERIFIED_MARKER = "_verified.json"
_FINISHED_MARKER = "_finished"


class EmptyBatchError(RuntimeError):
    """Raised on an attempt to publish an empty batch."""


class StageError(RuntimeError):
    """Raised when staged data fails validation. The table is left unchanged."""


class PartitionedTable:
    """A partitioned external table, registered in the session catalog as ``name``.

    ``layout`` applies only to a new table; an existing table keeps its saved layout.
    Only the writer may ``repair`` an interrupted swap.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        layout: Layout,
        repair: bool = True,
    ):
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, location).create()
        saved_layout = Layout.load(self.folder)
        self.layout = saved_layout or layout
        self._register()
        if not saved_layout:
            layout.save(self.folder)
        if repair:
            self._finish_interrupted_swaps()

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any others."""
        return self._without_segment(self.read_segments(partitions))

    def read_segments(self, segments: Iterable[Partition] | None = None) -> DataFrame:
        """Like ``read``, but include the ``segment`` column if the table is segmented."""
        return self.layout.read(self.folder, segments)

    def read_where(self, condition: Column) -> DataFrame:
        """Read the rows matching ``condition`` through the catalog, with partition pruning."""
        return self._without_segment(self.spark.table(self.name).filter(condition))

    def read_by_name(self) -> DataFrame:
        """Recover partitions written by other sessions, then read through the catalog, which bucketed scans require."""
        self.spark.catalog.recoverPartitions(self.name)
        return self._without_segment(self.spark.table(self.name))

    def partitions(self) -> set[Partition]:
        """Return all partitions registered in the catalog."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {
            parse_partition_path(row[0])[: len(self.layout.partition_by)]
            for row in partition_rows
        }

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the partitions that ``rows`` belong to."""
        return set(self.count_by_partition(rows))

    def count_by_segment(self, rows: DataFrame) -> dict[Partition, int]:
        return _count_by_partition(rows, self.layout.folder_by)

    def count_by_partition(self, rows: DataFrame) -> dict[Partition, int]:
        return _count_by_partition(self.layout.placed(rows), self.layout.partition_by)

    def lies_in(self, partitions: Iterable[Partition]) -> Column:
        """Build a predicate matching the given partitions, which the catalog can use for partition pruning."""
        return self.layout.lies_in(partitions)

    def revision(self) -> str:
        """Return the current revision ID. After the first call, every data change generates a new ID."""
        revisions = self.folder.notes(_REVISIONS_DIR)
        if revisions.last() is None:
            revisions.add(uuid.uuid4().hex)
        return revisions.last()

    def write(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, if any. Only segmented or bucketed tables use staging.

        Use this only for rows that are not derived from this table, so that a retry can recompute them.
        """
        if self.layout.segmented or self.layout.bucket_by:
            self.replace(rows, within=())
        else:
            self._begin_revision()
            self._clustered(rows).write.insertInto(self.name, overwrite=True)

    def replace(
        self,
        rows: DataFrame,
        *,
        within: Iterable[Partition] | None = None,
        expected_rows: int | None = None,
    ) -> set[Partition]:
        """Stage and validate the rows, then replace the partitions they belong to.

        Partitions in ``within`` are dropped if they receive no rows; without ``within``, an empty batch
        is rejected. All other partitions are left untouched. Returns the partitions written.
        """
        clustered_df = self._clustered(rows)
        if self.layout.segmented:
            clustered_df = clustered_df.withColumn(
                SEGMENT, generate_segment_name(F.spark_partition_id())
            )
        return self._swap(
            clustered_df, len(self.layout.partition_by), within, expected_rows
        )

    def replace_segments(
        self,
        rows: DataFrame,
        within: Iterable[Partition],
        expected_rows: int | None = None,
    ) -> None:
        """Like ``replace``, for rows with a ``segment`` column. Other segments in the partition are preserved.

        The rows are not shuffled, so each segment should already be in a single task; see ``by_segment``.
        """
        self._swap(
            conform_to_schema(rows, self.layout.stored_schema),
            len(self.layout.folder_by),
            within,
            expected_rows,
        )

    def by_segment(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows by ``segment``."""
        return _rebalance(rows, self.layout.folder_by)

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Truncate the partitions, including any nested under them, then drop them from the catalog."""
        leaf_partitions = self._innermost(partitions)
        if not leaf_partitions:
            return
        # Remove a parent directory entirely if all of its children are being dropped.
        to_truncate = set(leaf_partitions)
        for depth in range(len(self.layout.folder_by) - 1, 0, -1):
            for parent in {
                partition[:depth]
                for partition in to_truncate
                if len(partition) == depth + 1
            }:
                if (children := self.layout.below(self.folder, parent)) <= to_truncate:
                    to_truncate -= children
                    to_truncate.add(parent)
        self._empty(to_truncate)
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(self._spec, leaf_partitions))}"
        )

    def add_columns(self, columns: StructType) -> None:
        """Add any missing columns to the schema without rewriting files. They are null for existing rows."""
        if missing_fields := _get_missing_fields(columns, self.layout.schema.names):
            self.layout = replace(
                self.layout, schema=schemas.schema(self.layout.schema, missing_fields)
            )
            self.layout.save(self.folder)
            self._register()

    def leftover_stages(self) -> list[str]:
        """List staging directories of interrupted runs. They may contain personal data and need manual cleanup."""
        return [
            f"{self.folder.path}/{STAGING_DIR}/{name}"
            for name in self.folder.names(STAGING_DIR)
        ]

    def _register(self) -> None:
        """Register the table in the catalog, or validate the existing entry and add any missing columns."""
        if not self.spark.catalog.tableExists(self.name):
            _create_external(self.name, self.folder, self.layout, "dynamic")
            if self.layout.below(self.folder):
                self.spark.catalog.recoverPartitions(self.name)
            return

        metadata_rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        metadata = {row.col_name: row.data_type for row in metadata_rows}
        is_same_location = (
            Folder(self.spark, metadata["Location"]).path == self.folder.path
        )
        # Without dynamic partition overwrite, an insert would also delete partitions absent from its input.
        is_dynamic_overwrite = (
            "partitionoverwritemode=dynamic"
            in metadata.get("Storage Properties", "").lower()
        )
        if not (is_same_location and is_dynamic_overwrite):
            raise ValueError(f"The catalog holds a different table named {self.name}")
        if missing_fields := _get_missing_fields(self.layout.data_schema, metadata):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({missing_fields.toDDL()})"
            )

    def _without_segment(self, rows: DataFrame) -> DataFrame:
        return rows.drop(SEGMENT) if self.layout.segmented else rows

    def _spec(self, partition: Partition) -> str:
        values = (
            f"`{key}` = {sql_text(value)}"
            for key, value in zip(self.layout.folder_by, partition)
        )
        return f"PARTITION ({', '.join(values)})"

    def _innermost(self, partitions: Iterable[Partition]) -> set[Partition]:
        """Expand the given partitions to leaf partitions, the level tracked by the catalog."""
        leaves = set()
        for partition in partitions:
            is_leaf = len(partition) == len(self.layout.folder_by)
            leaves |= (
                {tuple(partition)}
                if is_leaf
                else self._innermost(self.layout.below(self.folder, partition))
            )
        return leaves

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Repartition by the partition columns to avoid writing many small files."""
        rows = self.layout.placed(rows)
        expected_columns = self.layout.schema.names
        if sorted(rows.columns) != sorted(expected_columns):
            raise ValueError(
                f"{self.name} has columns {expected_columns}, not {rows.columns}"
            )
        return _rebalance(
            conform_to_schema(rows, self.layout.stored_schema), self.layout.partition_by
        )

    def _swap(
        self,
        rows: DataFrame,
        depth: int,
        within: Iterable[Partition] | None,
        expected_rows: int | None,
    ) -> set[Partition]:
        """Fully replace the partition directories at ``depth`` that receive rows or are listed in ``within``."""
        if self._interrupted_swaps():
            raise StageError(
                f"{self.name} is half swapped; open it again to finish that first"
            )
        staging_dir = ScratchFolder(
            self.spark, f"{self.folder.path}/{STAGING_DIR}", "stage"
        )
        try:
            staged_partitions = self._stage(
                rows, staging_dir.child("rows"), expected_rows
            )
            if not staged_partitions and within is None:
                raise EmptyBatchError(
                    f"Refusing to publish an empty batch to {self.name}"
                )
            replaced = {partition[:depth] for partition in staged_partitions}
            manifest = {
                "filled": list(staged_partitions),
                "emptied": list(
                    self._innermost({*replaced, *(within or ())}) - staged_partitions
                ),
            }
        except Exception:
            staging_dir.remove()
            raise

        staging_dir.write_text(_VERIFIED_MARKER, json.dumps(manifest))
        self._publish(staging_dir, **manifest)
        # Delete the marker first so that a partially deleted staging directory never looks ready to publish.
        staging_dir.remove_file(_VERIFIED_MARKER)
        staging_dir.remove()
        return replaced

    def _stage(
        self, rows: DataFrame, staged_data_dir: Folder, expected_rows: int | None
    ) -> set[Partition]:
        """Write the rows to staging in the table's layout, then read them back to validate the row count."""
        layout, observation = self.layout, Observation()
        writer = rows.observe(observation, F.count("*").alias("rows")).write.format(
            layout.file_format
        )
        writer = writer.options(**layout.options).partitionBy(*layout.folder_by)
        if layout.bucket_by:
            # Spark supports bucketed writes only to tables, so briefly register the staging directory as one.
            temp_table = f"{self.name}_{uuid.uuid4().hex}"
            writer = writer.bucketBy(layout.buckets, layout.bucket_by).sortBy(
                layout.bucket_by
            )
            writer.saveAsTable(temp_table, path=staged_data_dir.path)
            self.spark.sql(f"DROP TABLE {temp_table}")
        else:
            writer.save(staged_data_dir.path)

        partition_counts = _count_by_partition(
            layout.read(staged_data_dir), layout.folder_by
        )
        staged_count = sum(partition_counts.values())
        for expected_count in (observation.get["rows"], expected_rows):
            if expected_count is not None and staged_count != expected_count:
                raise StageError(
                    f"Staged {staged_count} rows for {self.name} instead of {expected_count}"
                )
        return set(partition_counts)

    def _begin_revision(self) -> None:
        """Start a new revision. Call this before a write, so that a partial write also invalidates the old one."""
        if self.folder.holds(_REVISIONS_DIR):
            self.folder.notes(_REVISIONS_DIR).add(uuid.uuid4().hex)

    def _publish(
        self,
        staging_dir: Folder,
        filled: Collection[Partition],
        emptied: Collection[Partition],
    ) -> None:
        """Publish the ``filled`` partitions and drop the ``emptied`` ones. A retry resumes with those still staged."""
        staged_data_dir = staging_dir.child("rows")
        pending = {
            tuple(partition)
            for partition in filled
            if staged_data_dir.holds(self.layout.path_of(partition))
        }
        if pending:
            self._empty(pending)
            self._move_in(staged_data_dir, pending)
        if filled:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(self._spec, filled))}"
            )
        self.drop_partitions(emptied)

    def _move_in(self, staged_data_dir: Folder, pending: set[Partition]) -> None:
        """Move the highest-level directories missing from the table, so an initial load moves a year at a time."""
        for depth in range(1, len(self.layout.folder_by) + 1):
            paths = {
                partition[:depth]: self.layout.path_of(partition[:depth])
                for partition in pending
            }
            missing_prefixes = {
                prefix for prefix, path in paths.items() if not self.folder.holds(path)
            }
            for path in sorted(map(paths.get, missing_prefixes)):
                staged_data_dir.move(path, self.folder, path)
            pending = {
                partition
                for partition in pending
                if partition[:depth] not in missing_prefixes
            }
        if pending:
            raise OSError(
                f"{len(pending)} partitions of {self.name} could not be emptied for their new rows"
            )

    def _empty(self, partitions: Collection[Partition]) -> None:
        """Truncate the given partitions with one ``INSERT OVERWRITE`` per partition depth.

        A statement accepts only one partition spec, so the overwrite targets a temporary external table
        that points to just these partitions.
        """
        self._begin_revision()
        paths = {
            partition: path
            for partition in partitions
            if self.folder.holds(path := self.layout.path_of(partition))
        }
        for depth in set(map(len, paths)):
            partition_columns = self.layout.folder_by[:depth]
            schema = schemas.schema(
                self.layout.data_schema,
                **dict.fromkeys(partition_columns, schemas.TEXT),
            )
            partition_clauses = (
                f"{self._spec(partition)} LOCATION {sql_text(f'{self.folder.path}/{path}')}"
                for partition, path in paths.items()
                if len(partition) == depth
            )
            temp_table = f"{self.name}_{uuid.uuid4().hex}"
            temp_dir = ScratchFolder(self.spark, self.folder.path, "_alias")
            try:
                _create_external(
                    temp_table, temp_dir, Layout(schema, partition_columns), "static"
                )
                self.spark.sql(
                    f"ALTER TABLE {temp_table} ADD {' '.join(partition_clauses)}"
                )
                self.spark.sql(
                    f"INSERT OVERWRITE {temp_table} SELECT {', '.join(['NULL'] * len(schema))} WHERE false"
                )
            finally:
                self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
                temp_dir.remove()

    def _interrupted_swaps(self) -> list[Folder]:
        """Return staging directories that were validated but may not have been fully published."""
        staging_dirs = (Folder(self.spark, path) for path in self.leftover_stages())
        return [
            folder
            for folder in staging_dirs
            if folder.holds(_VERIFIED_MARKER) and not folder.holds(_FINISHED_MARKER)
        ]

    def _finish_interrupted_swaps(self) -> None:
        for staging_dir in self._interrupted_swaps():
            self._publish(
                staging_dir, **json.loads(staging_dir.read_text(_VERIFIED_MARKER))
            )
            staging_dir.write_text(_FINISHED_MARKER, "")
            log.warning(
                "Finished an interrupted swap of %s from %s",
                self.name,
                staging_dir.path,
            )


def generate_segment_name(segment_number: Column) -> Column:
    """Generate a segment name that is unique to this write and segment number."""
    return F.concat(F.lit(f"{uuid.uuid4().hex[:16]}-"), segment_number.cast("string"))


def _rebalance(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    if is_small(rows):
        # File open overhead dominates here, so use all cores even though the data is small.
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *keys
        )
    # Rebalancing splits a partition that is too large for one task.
    return rows.hint("rebalance", *keys)


def _count_by_partition(rows: DataFrame, keys: Sequence[str]) -> dict[Partition, int]:
    return {
        tuple(row[:-1]): row[-1]
        for row in rows.groupBy(*partition_value_columns(keys)).count().collect()
    }


def _get_missing_fields(
    schema: StructType, existing_columns: Iterable[str]
) -> StructType:
    existing_names = {name.lower() for name in existing_columns}
    return StructType(
        [field for field in schema if field.name.lower() not in existing_names]
    )


def _create_external(
    name: str, folder: Folder, layout: Layout, overwrite_mode: str
) -> None:
    """Create an external table, which can be dropped from the catalog without deleting its files."""
    key = quote_identifiers([layout.bucket_by or ""])
    bucket_clause = (
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {layout.buckets} BUCKETS"
        if layout.bucket_by
        else ""
    )
    folder.spark.sql(
        f"CREATE TABLE {name} ({layout.stored_schema.toDDL()}) USING {layout.file_format}"
        f" OPTIONS ({format_sql_options(layout.options | {'partitionOverwriteMode': overwrite_mode})})"
        f" PARTITIONED BY ({quote_identifiers(layout.folder_by)}) {bucket_clause} LOCATION {sql_text(folder.path)}"
    )
