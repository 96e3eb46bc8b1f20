"""Audits of the export and the profile store for issues that the quality gate does not catch."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelake.functions import pay
from wagelake.functions.dates import parse_leading_date
from wagelake.functions.keys import is_profile
from wagelake.functions.privacy import digest
from wagelake.functions.text import is_blank, null_as_empty
from wagelake.operators.columns import drop_null_keys, create_literal_df
from wagelake.operators.enrich import with_department, with_manager
from wagelake.operators.joins import lookup_join
from wagelake.operators.ordered import with_running_total
from wagelake.operators.skew import settled
from wagelake.sources.tables import read_table

_RANGE_DIGITS = 4


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile every column as a string: null, empty and exact distinct counts, maximum length and mode."""
    string_df = df.select(*(F.col(name).cast("string") for name in df.columns))
    unpivoted = string_df.unpivot([], df.columns, "column_name", "value")
    counts = unpivoted.groupBy("column_name", "value").count()
    # Add a row for every column, so that an empty input is profiled too.
    column_names = create_literal_df(
        df.sparkSession, "column_name string", [(name,) for name in df.columns]
    )

    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rank"), value))
    )
    return (
        counts.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.zeroifnull(F.sum(F.when(value.isNull(), count))).alias("null_count"),
            F.zeroifnull(F.sum(F.when(value == "", count))).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["rank"]).alias("top_count"),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the export."""
    return profile_columns(read_table(spark, data_dir, "raw_employees"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or unknown department and manager ids in the export, and its departments with no salary band."""
    employees = drop_null_keys(read_table(spark, data_dir, "raw_employees"))

    def find_orphans(
        reference_type: str, key: str, table: str, is_usable: Column
    ) -> DataFrame:
        reference_counts = employees.groupBy(key).agg(
            F.count("*").alias("employees"),
            F.min("employeeid").alias("first_employeeid"),
        )
        lookup = read_table(spark, data_dir, table).select(
            key, is_usable.alias("usable")
        )
        problem = (
            F.when(F.col(key).isNull(), "null_id")
            .when(F.col("usable").isNull(), "unknown")
            .when(~F.col("usable"), "no_band")
        )
        classified = reference_counts.join(lookup, key, "left").select(
            F.lit(reference_type).alias("reference"),
            F.col(key).alias("referenced_id"),
            problem.alias("problem"),
            "employees",
            "first_employeeid",
        )
        return classified.filter(F.col("problem").isNotNull())

    department_orphans = find_orphans(
        "department", "deptid", "raw_departments", pay.has_salary_band()
    )
    return department_orphans.union(
        find_orphans("manager", "managerid", "raw_managers", F.lit(True))
    )


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find denormalised department and manager labels that differ from the name in the lookup table."""
    employees = drop_null_keys(read_table(spark, data_dir, "raw_employees"))
    enriched = with_manager(
        with_department(employees, read_table(spark, data_dir, "raw_departments")),
        read_table(spark, data_dir, "raw_managers"),
    )
    pairs = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("label"),
            F.col(expected_col).alias("expected"),
        )
        for field, expected_col in (
            ("department", "departmentname"),
            ("manager", "managername"),
        )
    ]
    label = null_as_empty("label")
    expected = F.col("expected")
    mismatch_type = (
        F.when(label == "", "missing")
        .when(F.lower(F.trim(label)) == F.lower(F.trim(expected)), "case_or_space")
        .otherwise("different")
    )
    labels = enriched.select("employeeid", F.inline(F.array(*pairs)))
    return labels.filter((expected != "") & (label != expected)).withColumn(
        "kind", mismatch_type
    )


def hire_date_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hire dates that parse to null on load, which excludes those employees from date-based reports.

    A slash-separated date gets a ``suggested_date`` if it has only one valid interpretation. If day-first
    and month-first parsing give different dates, the fault is ``ambiguous``.
    """
    employees = drop_null_keys(read_table(spark, data_dir, "raw_employees"))
    unparsed = employees.filter(parse_leading_date("hiredate").isNull())

    def parse_slash_date(replacement: str) -> Column:
        pattern = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
        iso_date = F.when(
            F.col("hiredate").rlike(pattern),
            F.regexp_replace("hiredate", pattern, replacement),
        )
        return parse_leading_date(iso_date)

    day_first = parse_slash_date("$3-$2-$1")
    month_first = parse_slash_date("$3-$1-$2")
    is_ambiguous = F.coalesce(day_first != month_first, F.lit(False))
    fault = (
        F.when(is_blank(null_as_empty("hiredate")), "missing")
        .when(is_ambiguous, "ambiguous")
        .when(day_first.isNotNull(), "day_first")
        .when(month_first.isNotNull(), "month_first")
        .when(F.col("hiredate").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"), "no_such_day")
        .otherwise("unreadable")
    )
    suggested_date = F.when(~is_ambiguous, F.coalesce(day_first, month_first))
    return unparsed.select(
        "employeeid",
        "hiredate",
        fault.alias("fault"),
        suggested_date.alias("suggested_date"),
    )


def sink_salary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the store contains any profile with a non-positive salary."""
    return audit_salaries(read_table(spark, data_dir, "profile_items"))


def audit_salaries(items: DataFrame) -> DataFrame:
    non_positive_count = F.count_if(is_profile() & (F.col("salary") <= 0))
    return items.agg(
        F.count("*").alias("stored_items"),
        F.count_if(is_profile()).alias("profiles"),
        non_positive_count.alias("non_positive"),
        F.count_if(is_profile() & F.col("salary").isNull()).alias("missing_salary"),
        (non_positive_count == 0).alias("passed"),
    )


def profile_sample(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return the first ``size`` profiles in key order, as a deterministic spot check."""
    profiles = read_table(spark, data_dir, "profile_items").filter(is_profile())
    return profiles.select("pk", "sk", "hiredate", "salary").orderBy("pk").limit(size)


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: str = "audit-1:"
) -> DataFrame:
    """Sample up to ``size`` profiles per department, with weights that correct for the stratification.

    Profiles are ordered by a seeded hash of their key, so the sample is deterministic. The hashes are
    bucketed by prefix and counted, and only buckets that contribute to the sample are sorted, each
    independently. No task receives a whole department, regardless of department or sample size.
    """
    profiles = read_table(spark, data_dir, "profile_items").filter(is_profile())
    hashed = profiles.select("pk", "deptid", digest("pk", seed).alias("ticket"))
    hashed = hashed.withColumn("range", F.substring("ticket", 1, _RANGE_DIGITS))
    keys = ["deptid", "range"]
    counts = settled(hashed.groupBy(*keys).agg(F.count("*").alias("profiles")))
    buckets = with_running_total(counts, ["deptid"], ["range"], F.col("profiles"))
    buckets = settled(buckets.filter(F.col("before") < size))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("ticket"))
    ranked = lookup_join(hashed, buckets, keys, "inner", nulls_match=True).withColumn(
        "rank", rank
    )
    # Filtering directly on the rank lets Spark apply the limit in every task before the shuffle.
    ranked = ranked.filter(F.col("rank") <= size).withColumn(
        "draw_order", F.col("before") + F.col("rank")
    )
    return ranked.filter(F.col("draw_order") <= size).select(
        "pk",
        "deptid",
        F.col("draw_order").cast("int"),
        F.col("total").alias("stratum_size"),
        (F.col("total") / F.least("total", F.lit(size))).alias("weight"),
    )
