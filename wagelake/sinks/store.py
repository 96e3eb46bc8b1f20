"""A merge-on-read table with unique keys, whose amortized write cost is proportional to the batch size.

An upsert appends the batch as a numbered delta. Readers take each key's row from the latest delta that
contains it, falling back to the base (delta 0). The store is fully compacted only once its deltas exceed
half the size of the base, which bounds write amplification.

The base and deltas are partitions of one bucketed table, so the planner merges them bucket by bucket
without a shuffle or broadcast, regardless of their sizes.
"""

import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelake import schemas
from wagelake.files import Folder
from wagelake.functions.statements import quote_identifiers
from wagelake.operators.joins import lookup_join
from wagelake.operators.versions import get_latest_records
from wagelake.scratch import Scratch
from wagelake.sinks import keyed
from wagelake.sinks.layout import Layout
from wagelake.sinks.merge import delete_keys
from wagelake.sinks.table import PartitionedTable

_REWRITE_SHARE = 0.5
_MOST_DELTAS = 16


def store_layout(columns: StructType, keys: Sequence[str], buckets: int) -> Layout:
    """Return a layout partitioned by delta, then by the bucket of the first key column."""
    layout = Layout.keyed(
        schemas.schema(columns, delta=schemas.INT), keys[0], buckets, within=["delta"]
    )
    return replace(layout, unique_by=tuple(keys))


def fetch_current(
    layout: Layout, folder: Folder, keys_df: DataFrame
) -> DataFrame | None:
    """Look up current rows by the first key column, bypassing the catalog. Return None if there are too many keys."""
    versions_df = keyed.fetch_by_keys(layout, folder, keys_df)
    return versions_df and get_latest_records(
        versions_df, layout.unique_by, ["delta"]
    ).drop("delta")


def _build_anti_join_query(layout: Layout, old: str, new: str) -> str:
    """Build a query for the rows of ``old`` whose keys are not in ``new``.

    Spark uses bucketing only when the bucket column is the sole join key. The other keys are therefore
    compared with a single-value BETWEEN, which makes them a residual join filter.
    """
    bucket_key, *other_keys = (quote_identifiers([key]) for key in layout.unique_by)
    conditions = [
        f"old.{bucket_key} = new.{bucket_key}",
        *(f"old.{key} BETWEEN new.{key} AND new.{key}" for key in other_keys),
    ]
    columns = quote_identifiers([*layout.data_schema.names, "bucket"])
    return f"SELECT /*+ SHUFFLE_HASH(new) */ {columns} FROM {old} old ANTI JOIN {new} new ON {' AND '.join(conditions)}"


def _build_merge_on_read_query(layout: Layout, base: str, deltas: str) -> str:
    """Build a query that merges the base and delta relations into the latest row for each key."""
    columns = quote_identifiers([*layout.data_schema.names, "bucket"])
    keys = quote_identifiers(layout.unique_by)
    return f"""
        {_build_anti_join_query(layout, base, deltas)}
        UNION ALL
        SELECT {columns} FROM (
            SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY delta DESC) AS _age FROM {deltas}
        ) WHERE _age = 1"""


class KeyedStore:
    """A keyed table exposing its current rows as the view ``name`` and all stored versions as ``name_versions``.

    Input rows must have unique, non-null keys and are evaluated more than once.
    Only the writer may ``repair`` an interrupted write.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        layout: Layout,
        repair: bool = True,
    ):
        self.spark, self.name = spark, name
        self.versions = PartitionedTable(
            spark, f"{name}_versions", location, layout, repair
        )
        self.folder = self.versions.folder
        # Row counts of the base and of later upserts, used only to decide when to compact.
        self._sizes = self.folder.notes("_sizes")
        if not self.layout.unique_by:
            raise ValueError(f"{location} holds a plain table and not a keyed store")
        if not spark.catalog.tableExists(name):
            self._create_view()

    @property
    def layout(self) -> Layout:
        return self.versions.layout

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return all current rows or, given ``keys_df``, at least those that match it on the first key column."""
        if keys_df is not None:
            fetched_df = fetch_current(self.layout, self.folder, keys_df)
            return fetched_df or self.read().filter(
                keyed.build_bucket_predicate(self.layout, keys_df)
            )
        versions_df = self.versions.read_by_name()
        return (
            versions_df.drop("delta")
            if self._deltas() <= {0}
            else self.spark.sql(self._current())
        )

    def reset(self, rows: DataFrame, expected_rows: int | None = None) -> None:
        """Overwrite the entire store with ``rows``."""
        self.versions.replace(
            _with_delta_number(rows, 0),
            within=self.layout.below(self.folder),
            expected_rows=expected_rows,
        )
        # The count reads only the file footers.
        self._sizes.add(json.dumps([self.versions.read().count(), 0]))

    def put(self, rows: DataFrame, version: Sequence[str] = ()) -> None:
        """Upsert full rows idempotently, leaving keys that are not in the batch unchanged.

        With ``version``, an incoming row is skipped if the stored row sorts later on those columns, so
        batches may arrive out of order.
        """
        if not self._deltas():
            self.reset(rows)
            return
        with Scratch(self.spark) as scratch:
            if version:
                rows = self._not_outdated(rows, version, scratch)
            batch_rows = rows.count()
            if not batch_rows:
                return
            delta_numbers, (base_rows, delta_rows) = self._deltas() - {0}, json.loads(
                self._sizes.last() or "[0, 0]"
            )
            batch_df = self.layout.placed(
                _with_delta_number(rows, max(delta_numbers, default=0) + 1)
            )
            if delta_rows + batch_rows > _REWRITE_SHARE * base_rows:
                # Batch rows always take precedence, so an anti join on their keys is sufficient.
                unchanged_df = self.spark.sql(
                    _build_anti_join_query(self.layout, "{stored}", "{batch}"),
                    stored=self.read(),
                    batch=batch_df,
                )
                self.reset(unchanged_df.unionByName(batch_df.drop("delta")))
                return
            self._sizes.add(json.dumps([base_rows, delta_rows + batch_rows]))
            if len(delta_numbers) >= _MOST_DELTAS:
                partitions = [(str(delta),) for delta in delta_numbers]
                compacted_df = get_latest_records(
                    self.versions.read(partitions).unionByName(batch_df),
                    self.layout.unique_by,
                    ["delta"],
                )
                self.versions.replace(
                    _with_delta_number(compacted_df, 1), within=partitions
                )
            else:
                self.versions.replace(batch_df, expected_rows=batch_rows)

    def delete(self, keys_df: DataFrame) -> None:
        """Physically delete every row version that matches ``keys_df``, whose rows must be distinct."""
        delete_keys(self.versions, keys_df)

    def add_columns(self, columns: StructType) -> None:
        """Add any missing columns to the schema. They are null for existing rows."""
        self.versions.add_columns(columns)
        self._create_view()

    def _deltas(self) -> set[int]:
        return {int(delta) for (delta,) in self.layout.below(self.folder)}

    def _not_outdated(
        self, rows: DataFrame, version: Sequence[str], scratch: Scratch
    ) -> DataFrame:
        # Parquet statistics let the scan skip files whose versions are all older than the batch.
        is_recent = F.col(version[0]) >= rows.agg(F.min(version[0])).first()[0]
        if self.versions.read().filter(is_recent).isEmpty():
            return rows
        keys = list(self.layout.unique_by)
        row_version = F.struct(*version)
        stored_df = (
            self.read(rows.select(keys[0]))
            .filter(is_recent)
            .select(*keys, row_version.alias("_stored"))
        )
        joined_df = lookup_join(
            rows,
            scratch.keep(stored_df.join(rows.select(*keys), keys, "left_semi")),
            keys,
        )
        return scratch.keep(
            joined_df.filter(
                ~F.coalesce(F.col("_stored") > row_version, F.lit(False))
            ).drop("_stored")
        )

    def _current(self) -> str:
        base, deltas = (
            f"(SELECT * FROM {self.versions.name} WHERE delta {operator} 0)"
            for operator in "=>"
        )
        return _build_merge_on_read_query(self.layout, base, deltas)

    def _create_view(self) -> None:
        columns = quote_identifiers(self.layout.data_schema.names)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT {columns} FROM ({self._current()})"
        )


def _with_delta_number(rows: DataFrame, number: int) -> DataFrame:
    return rows.withColumn("delta", F.lit(number))
