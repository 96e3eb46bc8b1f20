"""Row-level upserts and deletes on a partitioned table. Each rewrites only the affected partitions.

Input DataFrames are evaluated more than once, so they should be cheap views of materialized data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.operators.joins import lookup_join
from wagelake.scratch import Scratch
from wagelake.sinks.keyed import read_candidate_rows
from wagelake.sinks.table import PartitionedTable


def upsert(
    table: PartitionedTable,
    df: DataFrame,
    key_cols: Sequence[str],
    *,
    version: Sequence[str] = (),
    found_in: DataFrame | None = None,
) -> None:
    """Upsert complete rows, which must be unique on ``key_cols``. Existing keys not in the batch are retained.

    With ``version``, a row is skipped if the stored row sorts later on those columns, so batches
    may arrive in any order. If a key's partition can change, pass ``found_in``: the keys, partition
    columns and versions of at least the stored rows that match the batch. This can be the table
    itself or an index of it. A moved row is then deleted from its old partition.
    """
    incoming_df, partition_can_change = table.layout.placed(df), found_in is not None
    affected_partitions = table.partitions_of(incoming_df)
    with Scratch(table.spark) as scratch:
        if affected_partitions and (version or partition_can_change):
            existing_df = (
                found_in if partition_can_change else table.read(affected_partitions)
            )
            row_version = F.struct(*version) if version else F.lit(0)
            locations_df = existing_df.select(
                *key_cols, *table.layout.partition_by, row_version.alias("_stored")
            )
            stored_is_newer = F.col("_stored") > F.col("_incoming")
            matched_df, metrics = scratch.keep_and_measure(
                lookup_join(
                    locations_df,
                    incoming_df.select(*key_cols, row_version.alias("_incoming")),
                    key_cols,
                    "inner",
                ),
                newer=F.count_if(stored_is_newer),
            )
            if metrics["newer"]:
                stale_keys_df = scratch.keep(
                    matched_df.filter(stored_is_newer).select(*key_cols).distinct()
                )
                incoming_df, matched_df = (
                    lookup_join(left_df, stale_keys_df, key_cols, "left_anti")
                    for left_df in (incoming_df, matched_df)
                )
                affected_partitions = table.partitions_of(incoming_df)
            if partition_can_change:
                affected_partitions |= table.partitions_of(matched_df)

        if affected_partitions:
            retained_df = lookup_join(
                table.read(affected_partitions),
                incoming_df.select(*key_cols),
                key_cols,
                "left_anti",
            )
            table.replace(
                retained_df.unionByName(incoming_df), within=affected_partitions
            )


def delete_keys(table: PartitionedTable, keys_df: DataFrame) -> None:
    """Delete all rows matching the distinct keys in ``keys_df``. For a keyed table, the scan is pruned by key."""
    layout = table.layout
    candidates_df = (
        read_candidate_rows(layout, table.folder, keys_df.select(layout.bucket_by))
        if layout.bucket_by
        else table.read()
    )
    affected_partitions = table.partitions_of(
        lookup_join(candidates_df, keys_df, keys_df.columns, "left_semi")
    )
    if affected_partitions:
        table.replace(
            lookup_join(
                table.read(affected_partitions), keys_df, keys_df.columns, "left_anti"
            ),
            within=affected_partitions,
        )
