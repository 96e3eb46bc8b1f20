"""Usage reports for the lookup service. Ids are counted as entered, without normalization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.functions.keys import PK_PREFIX, employee_pk, is_profile
from wagelake.functions.text import empty_as_null, strip
from wagelake.operators.joins import lookup_join
from wagelake.operators.skew import settled
from wagelake.sources.tables import read_table

# 2**14 registers give a standard error of 0.8 percent in 16 KB per sketch.
_SKETCH_BITS = 14


def approx_distinct_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ids looked up per day, per week and overall.

    The log is read once into a HyperLogLog sketch per day. Longer periods merge those sketches.
    """
    daily_sketches = (
        _read_requests_with_id(spark, data_dir)
        .groupBy(F.col("requested_at").cast("date").alias("day"))
        .agg(
            F.hll_sketch_agg("employee_id", _SKETCH_BITS).alias("sketch"),
            F.min("requested_at").alias("first_request"),
            F.max("requested_at").alias("last_request"),
        )
    )

    def build_period(name: str, start: Column) -> Column:
        return F.struct(F.lit(name).alias("period"), start.alias("period_start"))

    periods = F.array(
        build_period("day", F.col("day")),
        build_period("week", F.trunc("day", "week")),
        build_period("all", F.lit(None).cast("date")),
    )
    return (
        daily_sketches.select("*", F.inline(periods))
        .groupBy("period", "period_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_ids"),
            F.min("first_request").alias("first_request"),
            F.max("last_request").alias("last_request"),
        )
    )


def frequent_lookups(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Return ids that account for more than ``share`` of all lookups, such as probes or monitored employees.

    Deduplicating the request log already requires a shuffle, after which exact counts are cheap.
    """
    requests = (
        _read_requests_with_id(spark, data_dir)
        .select("request_id", "employee_id")
        .distinct()
    )
    counts = settled(
        requests.groupBy("employee_id").agg(F.count("*").alias("estimated_requests"))
    )
    counts_with_total = counts.withColumn(
        "total_requests", counts.agg(F.sum("estimated_requests")).scalar()
    )
    return counts_with_total.filter(
        F.col("estimated_requests") > F.col("total_requests") * share
    )


def lookup_miss_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookup misses by caller and cause, to distinguish client errors from missing profiles.

    The cause is ``badly_typed`` if the id matches after stripping whitespace, prefix and leading zeros,
    ``quarantined`` if a load rejected that employee, and otherwise ``unknown``. Requests without any
    id count as ``no_id``.
    """
    requests = read_table(spark, data_dir, "lookup_requests")
    normalized_id = F.regexp_replace(
        strip("employee_id"), rf"\A(?:{PK_PREFIX})?0*(?=[0-9])", ""
    )
    request_counts = settled(
        requests.distinct()
        .groupBy("caller", "employee_id")
        .count()
        .withColumns(
            {
                "pk": employee_pk(empty_as_null("employee_id")),
                "meant": employee_pk(normalized_id),
            }
        )
    )
    profile_keys = (
        read_table(spark, data_dir, "profile_items").filter(is_profile()).select("pk")
    )
    quarantined_keys = read_table(spark, data_dir, "quarantine_records").select(
        employee_pk().alias("meant")
    )

    misses = settled(lookup_join(request_counts, profile_keys, "pk", "left_anti"))
    missed_keys = misses.select("meant").distinct()
    known_keys = profile_keys.select(
        F.col("pk").alias("meant"), F.lit("badly_typed").alias("cause")
    ).union(quarantined_keys.withColumn("cause", F.lit("quarantined")))
    causes_by_key = lookup_join(
        known_keys, settled(missed_keys), "meant", "left_semi"
    ).groupBy("meant")
    classified_misses = lookup_join(
        misses, causes_by_key.agg(F.min("cause").alias("cause")), "meant"
    )
    cause = F.when(F.col("pk").isNull(), "no_id").otherwise(
        F.coalesce("cause", F.lit("unknown"))
    )
    return classified_misses.groupBy("caller", cause.alias("cause")).agg(
        F.sum("count").alias("requests"), F.count("pk").alias("distinct_ids")
    )


def _read_requests_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests").filter(
        F.col("employee_id") != ""
    )
