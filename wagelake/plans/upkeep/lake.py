"""Reading, repairing and compacting the lake."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.files import ScratchFolder
from wagelake.functions.dates import timestamp_literal, utc_now
from wagelake.operators.columns import drop_null_keys
from wagelake.operators.enrich import filter_accepted, enrich
from wagelake.operators.joins import lookup_join
from wagelake.operators.skew import get_shuffle_partitions
from wagelake.operators.versions import get_latest_records
from wagelake.plans.loading.batch import Inputs
from wagelake.plans.reports.headline import partitions_by_time
from wagelake.scratch import Scratch, materialize
from wagelake.sinks.lake import PARTITION_COLUMNS, as_lake_rows, with_partition_columns
from wagelake.sinks.layout import SEGMENT, Partition
from wagelake.sinks.table import (
    EmptyBatchError,
    PartitionedTable,
    StageError,
    generate_segment_name,
)
from wagelake.sinks.warehouse import LAKE_TABLE, Warehouse
from wagelake.sources.tables import read_table

log = logging.getLogger(__name__)

# Deduplication keeps the row that sorts last on these columns for each employee.
_RECENCY_ORDER = ("written_at", "salary", "hiredate", "deptid")


def publish_batch(
    lake: PartitionedTable, inputs: Inputs, written_at: datetime
) -> set[Partition]:
    """Overwrite the partitions that an export has valid rows for, skipping the quality gate and other sinks.

    Employees missing from the export are dropped from those partitions; an upsert would keep them.
    """
    enriched = enrich(
        drop_null_keys(inputs.employees), inputs.departments, inputs.managers
    )
    return lake.replace(
        as_lake_rows(filter_accepted(enriched), written_at, lake.layout)
    )


def deduplicate(lake: PartitionedTable) -> DataFrame:
    """Keep each employee's latest row, and return ``copies_removed`` per affected employee.

    Only partitions with rows to remove are rewritten.
    """
    lake_df = lake.read()
    counts = lake_df.groupBy("employeeid").agg(
        (F.count("*") - 1).alias("copies_removed")
    )
    duplicate_counts = materialize(counts.filter(F.col("copies_removed") > 0))
    duplicate_ids = duplicate_counts.select("employeeid")

    with Scratch(lake.spark) as scratch:
        duplicates_df = scratch.keep(
            lookup_join(lake_df, duplicate_ids, "employeeid", "left_semi")
        )
        latest_df = scratch.keep(
            get_latest_records(duplicates_df, ["employeeid"], _RECENCY_ORDER)
        )
        deletes_by_partition = Counter(
            lake.count_by_partition(duplicates_df)
        ) - Counter(lake.count_by_partition(latest_df))
        if deletes_by_partition:
            affected_df = lake.read(deletes_by_partition)
            unique_df = lookup_join(
                affected_df, duplicate_ids, "employeeid", "left_anti"
            )
            lake.replace(
                unique_df.unionByName(
                    latest_df.filter(lake.lies_in(deletes_by_partition))
                ),
                within=deletes_by_partition,
                expected_rows=affected_df.count() - deletes_by_partition.total(),
            )
    return duplicate_counts


def compact(
    warehouse: Warehouse,
    partition_by: Sequence[str] = ("year", "dept"),
    rows_per_file: int = 1_000_000,
) -> PartitionedTable:
    """Rewrite the lake with new partition columns, using as few files as the partition sizes allow.

    The new layout is staged alongside the old one. The table switches to it only if the row count
    and checksum match. The old layout's partitions are then dropped.
    """
    spark, old_lake = warehouse.spark, warehouse.lake
    layout = replace(old_lake.layout, partition_by=tuple(partition_by))
    lake_df = old_lake.read()
    partition_stats = materialize(
        lake_df.groupBy(*partition_by).agg(*_fingerprint(lake_df))
    )
    expected_totals = partition_stats.agg(F.sum("rows"), F.sum("checksum")).first()

    file_counts = partition_stats.select(
        *partition_by, F.ceil(F.col("rows") / rows_per_file).alias("_files")
    )
    file_number = F.pmod(
        F.xxhash64("employeeid", F.spark_partition_id()), F.col("_files")
    )
    numbered_df = lookup_join(
        lake_df, file_counts, partition_by, nulls_match=True
    ).withColumn("_file", file_number)
    num_tasks = max(
        get_shuffle_partitions(lake_df), (expected_totals[0] or 0) // rows_per_file
    )
    compacted_df = numbered_df.repartition(num_tasks, *partition_by, "_file").drop(
        "_files"
    )
    compacted_df = compacted_df.withColumn(
        SEGMENT, generate_segment_name(F.col("_file"))
    ).drop("_file")

    folder = ScratchFolder(spark, warehouse.root.path, LAKE_TABLE)
    try:
        writer = compacted_df.write.option("maxRecordsPerFile", 0).partitionBy(
            *layout.folder_by
        )
        writer.parquet(folder.path, mode="append", compression="snappy")
        staged_df = layout.read(folder).drop(SEGMENT)
        staged_stats = staged_df.groupBy(*partition_by).agg(*_fingerprint(staged_df))
        if (
            staged_stats.agg(F.sum("rows"), F.sum("checksum")).first()
            != expected_totals
        ):
            raise StageError("The compacted lake does not hold the same rows")
        layout.save(folder)
    except Exception:
        folder.remove()
        raise

    log.info("The lake moves from %s to %s", old_lake.folder.path, folder.path)
    return warehouse.switch(LAKE_TABLE, folder.name, layout)


def _fingerprint(df: DataFrame) -> list[Column]:
    """Return row count and order-independent checksum aggregates. Partition columns are derived, so not hashed."""
    row_hash = F.xxhash64(*sorted(set(df.columns) - set(PARTITION_COLUMNS)))
    return [
        F.count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(38,0)")).alias("checksum"),
    ]


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and load ``lake_employees`` into its lake."""
    lake_df = read_table(spark, data_dir, "lake_employees")
    warehouse = Warehouse.scratch(spark, lake_df)
    warehouse.import_lake(lake_df)
    return warehouse


def summarise_lake_partitions(lake_df: DataFrame) -> DataFrame:
    return partitions_by_time(with_partition_columns(lake_df))


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake's partitions chronologically, to help estimate the cost of a large scan."""
    return summarise_lake_partitions(read_table(spark, data_dir, "lake_employees"))


def lake_scan(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    months: tuple[int, int] = (7, 9),
    dept: str = "7101",
) -> DataFrame:
    """Write the partitioned lake, then query it by table name for one department's hires in a month range."""
    table = spark.table(create_scratch_warehouse(spark, data_dir).lake.name)
    partition_filter = (
        (F.col("year") == year)
        & F.col("month").between(*months)
        & (F.col("dept") == dept)
    )
    return table.filter(partition_filter).select(
        "employeeid", "jobtitle", "salary", "hiredate", *PARTITION_COLUMNS
    )


def lake_replace_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite lake partitions with the export, and label each row as newly written or retained."""
    lake = create_scratch_warehouse(spark, data_dir).lake
    written_at = utc_now()
    try:
        publish_batch(lake, Inputs.from_directory(spark, data_dir), written_at)
    except EmptyBatchError as error:
        log.warning("%s", error)
    origin = F.when(
        F.col("written_at") == timestamp_literal(written_at), "batch"
    ).otherwise("kept")
    lake_df = with_partition_columns(lake.read())
    return lake_df.select(
        "employeeid", *PARTITION_COLUMNS, "salary", origin.alias("origin")
    )


def lake_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stale duplicates left by partition moves and reruns, and return the deduplicated lake."""
    lake = create_scratch_warehouse(spark, data_dir).lake
    duplicate_counts = deduplicate(lake)
    deduplicated_df = lake.read().join(duplicate_counts, "employeeid", "left")
    copies_removed = F.zeroifnull("copies_removed").alias("copies_removed")
    return deduplicated_df.select("employeeid", *_RECENCY_ORDER, copies_removed)


def lake_compact(
    spark: SparkSession, data_dir: str, partition_by: Sequence[str] = ("year", "dept")
) -> DataFrame:
    """Compact the lake into coarser partitions, and return statistics for each new partition."""
    compacted_df = compact(
        create_scratch_warehouse(spark, data_dir), partition_by
    ).read()
    with_file_paths = with_partition_columns(
        compacted_df.withColumn("file", F.col("_metadata.file_path"))
    )
    return with_file_paths.groupBy(*partition_by).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("employeeid").alias("employees"),
        F.min("hiredate").alias("first_hire"),
        F.max("hiredate").alias("last_hire"),
        F.count_distinct("file").alias("file_count"),
    )
