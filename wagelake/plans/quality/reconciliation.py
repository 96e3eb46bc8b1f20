"""Source-to-sink reconciliation, from row counts down to individual fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.functions import pay
from wagelake.functions.dates import parse_leading_date
from wagelake.functions.keys import employee_pk, is_profile
from wagelake.functions.text import null_as_empty
from wagelake.operators.columns import drop_null_keys, create_literal_df
from wagelake.operators.enrich import with_department
from wagelake.operators.versions import filter_unique_keys
from wagelake.sinks import records
from wagelake.sinks.catalog import RECONCILIATION_VIEW
from wagelake.sinks.lake import PARTITION_COLUMNS, with_partition_columns
from wagelake.sinks.warehouse import Warehouse
from wagelake.sources.tables import read_table

DEFAULT_THRESHOLD = 0.05
MISMATCH_EXIT_CODE = 2


def compare_counts(
    source: DataFrame, items: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row comparing the source's row count with the store's profile count.

    The gap is signed: only a store that is more than ``threshold`` smaller is a mismatch.
    """
    source_flags = source.select(F.lit(True).alias("sent"))
    combined = source_flags.union(items.filter(is_profile()).select(F.lit(False)))
    counts = combined.agg(
        F.count_if("sent").alias("source_count"),
        F.count_if(~F.col("sent")).alias("sink_count"),
    )
    return _with_gap(counts, threshold)


def _with_gap(counts: DataFrame, threshold: float) -> DataFrame:
    gap = F.col("source_count") - F.col("sink_count")
    gap_ratio = F.coalesce(F.try_divide(gap, "source_count"), F.lit(0.0))
    mismatch = (gap_ratio > threshold).cast("int")
    return counts.withColumns(
        {
            "gap": gap,
            "gap_pct": gap_ratio,
            "mismatch": mismatch,
            "exit_code": mismatch * MISMATCH_EXIT_CODE,
        }
    )


def reconcile(
    source: DataFrame | int,
    items: DataFrame,
    warehouse: Warehouse,
    run_id: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compare the counts and emit the mismatch metric, even when it is 0, so missed runs are detectable.

    ``source`` is the source DataFrame, or its row count if that is already known.
    """
    if isinstance(source, int):
        source_count = F.lit(source).cast("long").alias("source_count")
        comparison = _with_gap(
            items.agg(source_count, F.count_if(is_profile()).alias("sink_count")),
            threshold,
        )
    else:
        comparison = compare_counts(source, items, threshold)
    result = comparison.first()
    started_at = warehouse.started_at(run_id)
    records.write_metric(
        warehouse.metrics,
        records.RECONCILIATION_MISMATCH,
        {run_id: result.mismatch},
        started_at,
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in comparison.dtypes)
    return create_literal_df(warehouse.spark, schema, [result])


def register_reconciliation_view(export: DataFrame, lake: DataFrame) -> DataFrame:
    """Register the export and lake row counts as a temporary view, and return its rows."""
    counts = [
        table.agg(F.lit(label).alias("data_source"), F.count("*").alias("row_count"))
        for label, table in (("raw_employees", export), ("employees_parquet", lake))
    ]
    counts[0].union(counts[1]).createOrReplaceTempView(RECONCILIATION_VIEW)
    return export.sparkSession.table(RECONCILIATION_VIEW)


def reconcile_counts(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Check whether the profile count falls short of the export's row count by more than ``threshold``."""
    source = read_table(spark, data_dir, "raw_employees")
    items = read_table(spark, data_dir, "profile_items")
    return reconcile(
        source, items, Warehouse.scratch(spark), "reconciliation", threshold
    )


def reconciliation_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the export and the lake."""
    return register_reconciliation_view(
        read_table(spark, data_dir, "raw_employees"),
        read_table(spark, data_dir, "lake_employees"),
    )


def reconcile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that exist only in the export or only in the store, and classify the cause.

    A key missing from the store is ``quarantined`` if all its rows are rejects, and otherwise a ``silent_loss``.
    """
    export = with_department(
        drop_null_keys(read_table(spark, data_dir, "raw_employees")),
        read_table(spark, data_dir, "raw_departments"),
    )
    source_keys = export.select(
        employee_pk().alias("pk"), pay.reject_reason().isNull().alias("clean")
    )
    stored_keys = (
        read_table(spark, data_dir, "profile_items").filter(is_profile()).select("pk")
    )
    key_summary = (
        source_keys.unionByName(stored_keys, allowMissingColumns=True)
        .groupBy("pk")
        .agg(
            F.count("clean").alias("source_rows"),
            F.bool_or("clean").alias("clean"),
            F.bool_or(F.col("clean").isNull()).alias("stored"),
        )
    )
    cause = (
        F.when(F.col("stored"), "not_in_source")
        .when(F.col("clean"), "silent_loss")
        .otherwise("quarantined")
    )
    is_unmatched = F.col("stored") != (F.col("source_rows") > 0)
    return key_summary.filter(is_unmatched).select(
        "pk", cause.alias("cause"), "source_rows"
    )


def profile_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored profiles that differ from the export, treating ``''`` and 0 as equal to null."""

    def with_comparison_columns(df: DataFrame, side: str) -> DataFrame:
        text_cols = [
            null_as_empty(F.col(name).cast("string")).alias(name)
            for name in text_fields
        ]
        salary = F.col("salary").cast("double")
        values = F.struct(*text_cols, F.zeroifnull(salary).alias("salary"))
        return df.withColumns({side: values, f"{side}_salary": salary})

    text_fields = ("deptid", "jobtitle", "managerid")
    export = filter_unique_keys(read_table(spark, data_dir, "raw_employees"))
    source = with_comparison_columns(export, "source").select(
        employee_pk().alias("pk"), "employeeid", "source", "source_salary"
    )
    profiles = read_table(spark, data_dir, "profile_items").filter(is_profile())
    stored = with_comparison_columns(profiles, "stored").select(
        "pk", "stored", "stored_salary"
    )

    changed_fields = [
        F.when(F.col("source")[name] != F.col("stored")[name], name)
        for name in (*text_fields, "salary")
    ]
    drifted = source.join(stored, "pk").filter(F.col("source") != F.col("stored"))
    return drifted.select(
        "employeeid",
        F.concat_ws(",", *changed_fields).alias("changed_fields"),
        "stored_salary",
        "source_salary",
    )


def lake_partition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lake partition's row count with its profile count, to detect a failed partition swap."""
    lake = read_table(spark, data_dir, "lake_employees")
    profiles = read_table(spark, data_dir, "profile_items").filter(is_profile())
    combined = lake.select("hiredate", "deptid", F.lit(True).alias("in_lake")).union(
        profiles.select(parse_leading_date("hiredate"), "deptid", F.lit(False))
    )
    counts = (
        with_partition_columns(combined)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count_if(~F.col("in_lake")).alias("profiles"),
            F.count_if("in_lake").alias("lake_rows"),
        )
    )
    status = (
        F.when(F.col("lake_rows") == 0, "lost")
        .when(F.col("lake_rows") < F.col("profiles"), "short")
        .when(F.col("lake_rows") > F.col("profiles"), "surplus")
        .otherwise("ok")
    )
    return counts.withColumn("status", status)
