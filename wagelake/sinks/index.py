"""Record-level index from employee to lake file, so that a merge rewrites only the affected files.

The lake is partitioned by hire date and department, and both can be corrected. Without an index, finding
an employee's existing row requires a full scan. Each file is a segment of its partition, and the index stores
its name. Segment names are stable across rewrites, so the index entries of unchanged rows remain valid.

The index is derived data and is valid for a single lake revision. If another job has written since, or
a merge was interrupted, the next merge rebuilds it from the lake's keys.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wagelake import schemas
from wagelake.functions.privacy import digest
from wagelake.functions.statements import sql_text
from wagelake.operators.columns import conform_to_schema
from wagelake.operators.joins import lookup_join, lookup_join_within_partitions
from wagelake.operators.skew import settled, will_be_broadcast
from wagelake.scratch import Scratch
from wagelake.sinks.layout import SEGMENT, Partition, partition_value_columns
from wagelake.sinks.store import KeyedStore
from wagelake.sinks.table import PartitionedTable, generate_segment_name

KEY = "employeeid"
_VERSIONED = schemas.schema(employeeid=schemas.LONG, last_run=schemas.INT)
# Loads that overwrite partitions can leave an employee in more than one partition.
ENTRY = schemas.schema(_VERSIONED, segments=ArrayType(ArrayType(schemas.TEXT)))

_ROWS_PER_SEGMENT = 250_000
# Small-file threshold: up to this fraction of a segment, a partition's rows do not justify a separate file.
_FEW = 0.01
# Minimum number of rows removed from a segment for their replacements to justify a separate file.
_MANY_LEAVERS = 100

_ARRIVES, _LEAVES = "_arrives", "_leaves"


class LakeIndex:
    """A lake table and its index, a store of ``ENTRY`` rows bucketed by employee."""

    def __init__(self, lake: PartitionedTable, store: KeyedStore):
        self.lake, self.store = lake, store
        self._indexed_revision = store.folder.notes("_indexed_revision")

    def merge(
        self,
        rows: DataFrame,
        newer_wins: bool = False,
        removed: DataFrame | None = None,
        mask: Sequence[str] = (),
    ) -> None:
        """Upsert complete lake rows, one per employee, and delete the other employees listed in ``removed``.

        Incoming rows reuse the space freed by old versions in their partition. Files with no changed
        employee are not opened. With ``newer_wins``, a row is skipped if the stored row has a higher
        ``last_run``. The columns in ``mask`` are hashed after the shuffle, as digests are long and do not
        compress. The input DataFrames are evaluated more than once.
        """
        if self._indexed_revision.last() != self.lake.revision():
            self.store.reset(self._entries(self.lake.read_segments()))
        with Scratch(self.lake.spark) as scratch:
            changed_keys_df = (
                rows.select(KEY)
                if removed is None
                else rows.select(KEY).union(removed.select(KEY))
            )
            old = scratch.keep(self._places(changed_keys_df))
            if newer_wins:
                rows, old = self._without_outdated(rows, old, scratch)
            assigned_df = self._rewrite(rows, old, mask)
            self.store.put(self._entries_of_unique(assigned_df))
            if removed is not None:
                self.store.delete(removed.select(KEY))
        self._indexed_revision.add(self.lake.revision())

    def _without_outdated(
        self, rows: DataFrame, old: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        joined_df = old.join(
            rows.select(KEY, F.struct("last_run").alias("incoming")), KEY
        )
        stale_keys_df = scratch.keep(
            joined_df.filter(F.struct("last_run") > F.col("incoming")).select(KEY)
        )
        return rows.join(stale_keys_df, KEY, "left_anti"), old.join(
            stale_keys_df, KEY, "left_anti"
        )

    def _rewrite(
        self, rows: DataFrame, old: DataFrame, mask: Sequence[str]
    ) -> DataFrame:
        """Replace the ``old`` rows with the incoming rows, and return the latter with their assigned segments.

        Existing rows are shuffled at most once. If the old keys can be broadcast, large files receive only
        deletes, which are applied in the task that reads them.
        """
        lake, keys_df = self.lake, old.select(KEY)
        removed_counts = lake.count_by_segment(old)
        retained_counts = self._staying(removed_counts)
        can_broadcast = will_be_broadcast(keys_df)
        delete_only_segments = (
            _find_large_segments(removed_counts, retained_counts)
            if can_broadcast
            else set()
        )
        free_slots_df = (
            old.filter(~_in_segments(lake, delete_only_segments))
            if delete_only_segments
            else old
        )
        assigned_df = self._with_segment(rows, free_slots_df)

        existing_df = lake.read_segments(
            segment
            for segment, count in retained_counts.items()
            if count and segment not in delete_only_segments
        )
        incoming_df = conform_to_schema(
            assigned_df, lake.layout.stored_schema
        ).withColumn(_ARRIVES, F.lit(True))
        if can_broadcast or not any(retained_counts.values()):
            retained_df = existing_df.join(keys_df, KEY, "left_anti").withColumn(
                _ARRIVES, F.lit(False)
            )
            merged_df = lake.by_segment(retained_df.unionByName(incoming_df))
        else:
            combined_df = existing_df.withColumn(_ARRIVES, F.lit(False)).unionByName(
                incoming_df
            )
            delete_markers_df = old.select(
                *lake.layout.folder_by, KEY, F.lit(True).alias(_LEAVES)
            )
            flagged_df = lookup_join_within_partitions(
                combined_df, delete_markers_df, lake.layout.folder_by, KEY
            )
            merged_df = flagged_df.filter(
                F.col(_ARRIVES) | F.col(_LEAVES).isNull()
            ).drop(_LEAVES)
        masked_cols = {
            name: F.when(F.col(_ARRIVES), digest(name)).otherwise(F.col(name))
            for name in mask
        }
        merged_df = merged_df.withColumns(masked_cols).drop(_ARRIVES)
        if delete_only_segments:
            merged_df = merged_df.unionByName(
                lake.read_segments(delete_only_segments).join(keys_df, KEY, "left_anti")
            )
        lake.replace_segments(merged_df, within=removed_counts)
        return assigned_df

    def _staying(self, removed_counts: dict[Partition, int]) -> dict[Partition, int]:
        """Count the rows retained in each segment that has removals. Only file footers are read."""
        row_counts = (
            self.lake.count_by_segment(self.lake.read_segments(removed_counts))
            if removed_counts
            else {}
        )
        return {
            segment: row_counts.get(segment, 0) - count
            for segment, count in removed_counts.items()
        }

    def _with_segment(self, rows: DataFrame, old: DataFrame) -> DataFrame:
        """Assign rows to their partition's segments, roughly one per ``old`` row removed, overflowing to new segments.

        A small overflow goes into files that are being rewritten anyway, so merges do not create small files.
        The rows are joined only to a lookup table with one row per segment, which does not shuffle them.
        """
        partition_cols = list(self.lake.layout.partition_by)
        locations_df = old.select(*partition_cols, SEGMENT).unionByName(
            rows.select(*partition_cols), allowMissingColumns=True
        )
        window = Window.partitionBy(*partition_cols)
        count = F.col("count")
        free_slots = F.sum(F.when(F.col(SEGMENT).isNull(), 0).otherwise(count)).over(
            window
        )
        incoming_count = F.sum(count).over(window) - free_slots
        overflow_segments = (incoming_count - free_slots) / _ROWS_PER_SEGMENT
        running_total = F.sum(count).over(window.orderBy(F.desc(SEGMENT)))
        allocation_cols = {
            "_slots": F.when(
                (free_slots > 0) & (overflow_segments <= _FEW), free_slots
            ).otherwise(incoming_count),
            "_first": running_total - count,
            "_last": running_total - 1,
            "_pieces": F.greatest(F.ceil(overflow_segments), F.lit(1)),
        }
        allocation_df = settled(
            locations_df.groupBy(*partition_cols, SEGMENT)
            .count()
            .withColumns(allocation_cols)
            .drop("count")
        )
        slot = F.pmod(F.xxhash64(KEY), F.col("_slots"))
        candidates_df = lookup_join(
            rows,
            allocation_df,
            partition_cols,
            "inner",
            nulls_match=True,
            keys_from=rows,
        )
        assigned_df = candidates_df.filter(
            slot.between(F.col("_first"), F.col("_last"))
        )
        return assigned_df.withColumn(
            SEGMENT, F.coalesce(SEGMENT, generate_segment_name(slot % F.col("_pieces")))
        ).drop(*allocation_cols)

    def _entries(self, rows: DataFrame) -> DataFrame:
        segment = F.array(*partition_value_columns(self.lake.layout.folder_by))
        locations_df = rows.filter(F.col(KEY).isNotNull()).withColumn(
            "segments", segment
        )
        return (
            conform_to_schema(
                locations_df,
                schemas.schema(_VERSIONED, segments=ArrayType(schemas.TEXT)),
            )
            .groupBy(KEY)
            .agg(
                F.max("last_run").alias("last_run"),
                F.collect_set("segments").alias("segments"),
            )
        )

    def _entries_of_unique(self, rows: DataFrame) -> DataFrame:
        """Build index entries like ``_entries``, skipping the aggregation for rows already unique by employee."""
        segments = F.array(
            F.array(*partition_value_columns(self.lake.layout.folder_by))
        )
        return conform_to_schema(
            rows.filter(F.col(KEY).isNotNull()).withColumn("segments", segments), ENTRY
        )

    def _places(self, keys_df: DataFrame) -> DataFrame:
        """Look up the version, partition and segment of every stored row for the given employees."""
        layout = self.lake.layout
        entries_df = self.store.read(keys_df).join(keys_df, KEY, "left_semi")
        locations_df = entries_df.select(
            *_VERSIONED.names, F.explode("segments").alias("folder")
        )
        location_cols = {
            name: F.col("folder")[position].cast(layout.stored_schema[name].dataType)
            for position, name in enumerate(layout.folder_by)
        }
        return locations_df.withColumns(location_cols).drop("folder")


def _find_large_segments(
    removed_counts: dict[Partition, int], retained_counts: dict[Partition, int]
) -> set[Partition]:
    """Return segments with many removals that remain half full or hold most of their partition's retained rows.

    Incoming rows are assigned to the other segments.
    """
    partition_totals = Counter()
    for segment, count in retained_counts.items():
        partition_totals[segment[:-1]] += count
    return {
        segment
        for segment, count in retained_counts.items()
        if removed_counts[segment] >= _MANY_LEAVERS
        and count
        > max(
            _FEW * _ROWS_PER_SEGMENT,
            min(partition_totals[segment[:-1]], _ROWS_PER_SEGMENT) / 2,
        )
    }


def _in_segments(lake: PartitionedTable, segments: set[Partition]) -> Column:
    """Build a predicate matching rows in the segments. A single string IN list checks thousands in one lookup."""
    encoded_cols = (
        f"coalesce(hex(string(`{key}`)), '')" for key in lake.layout.folder_by
    )
    encoded_segments = (
        "/".join((value or "").encode().hex().upper() for value in segment)
        for segment in segments
    )
    return F.expr(
        f"concat_ws('/', {', '.join(encoded_cols)}) IN ({', '.join(map(sql_text, encoded_segments))})"
    )
