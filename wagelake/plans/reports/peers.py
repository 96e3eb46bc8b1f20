"""Salary comparisons among employees with the same job title.

Titles are matched exactly, and null forms its own group. The data can be heavily skewed towards one title,
so exact quantiles and ranks are computed from salary histograms rather than by sorting each group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.functions.dates import parse_leading_date
from wagelake.operators.joins import join_on, lookup_join
from wagelake.operators.quantiles import histogram, quantile
from wagelake.operators.skew import settled
from wagelake.plans.reports.departments import read_paid_employees

TITLE_KEYS = ["jobtitle"]


def title_pay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary statistics per job title, and the share of employees paid below its maximum."""
    employees = read_paid_employees(spark, data_dir)
    moments = employees.groupBy(*TITLE_KEYS).agg(
        F.avg("salary").alias("mean_salary"), F.stddev_samp("salary").alias("stddev")
    )
    order_statistics = (
        histogram(employees, TITLE_KEYS, "salary")
        .groupBy(*TITLE_KEYS)
        .agg(
            F.max("total").alias("headcount"),
            F.min("salary").alias("min_salary"),
            quantile("salary", 0.25).alias("p25"),
            quantile("salary", 0.5).alias("median"),
            quantile("salary", 0.75).alias("p75"),
            F.max("salary").alias("max_salary"),
            F.max("before").alias("below_ceiling"),
        )
    )
    below_max_share = F.col("below_ceiling") / F.col("headcount")
    statistics = join_on(order_statistics, moments, TITLE_KEYS)
    return statistics.withColumn("below_ceiling_share", below_max_share).drop(
        "below_ceiling"
    )


def salary_rank_in_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by descending salary within each job title; equal salaries share a rank."""
    employees = read_paid_employees(spark, data_dir).select(
        "employeeid", *TITLE_KEYS, "salary"
    )
    max_salaries = settled(
        employees.groupBy(*TITLE_KEYS).agg(F.max("salary").alias("ceiling"))
    )
    ranks = lookup_join(
        histogram(employees, TITLE_KEYS, "salary"),
        max_salaries,
        TITLE_KEYS,
        nulls_match=True,
    ).select(
        *TITLE_KEYS,
        "salary",
        F.col("total").alias("peers"),
        (F.col("total") - F.col("before") - F.col("count") + 1).alias("salary_rank"),
        (F.col("before") / F.col("total")).alias("share_paid_less"),
        (F.col("ceiling") - F.col("salary")).cast("bigint").alias("gap_to_ceiling"),
    )
    return lookup_join(
        employees, settled(ranks), [*TITLE_KEYS, "salary"], nulls_match=True
    )


def pay_compression(
    spark: SparkSession, data_dir: str, since: str = "2025-01-01"
) -> DataFrame:
    """Compare salaries of employees hired on or after ``since`` with those of incumbents, per job title."""
    is_recent_hire = parse_leading_date("hiredate") >= F.lit(since).cast("date")
    employees = read_paid_employees(spark, data_dir).withColumn(
        "recent", is_recent_hire
    )
    salary_counts = settled(
        histogram(
            employees.filter(is_recent_hire.isNotNull()),
            [*TITLE_KEYS, "recent"],
            "salary",
        )
    )

    recent_hire_stats = (
        salary_counts.filter("recent")
        .groupBy(*TITLE_KEYS)
        .agg(
            F.max("total").alias("recent_hires"),
            quantile("salary", 0.5).alias("recent_median"),
        )
    )
    incumbent_counts = salary_counts.filter(~F.col("recent"))
    incumbents = lookup_join(
        incumbent_counts,
        settled(recent_hire_stats),
        TITLE_KEYS,
        "inner",
        nulls_match=True,
    )
    count_below_recent_median = F.when(
        F.col("salary") < F.col("recent_median"), F.col("count")
    ).otherwise(0)
    return incumbents.groupBy(*TITLE_KEYS).agg(
        F.max("recent_hires").alias("recent_hires"),
        F.max("total").alias("incumbents"),
        F.max("recent_median").alias("recent_median"),
        quantile("salary", 0.5).alias("incumbent_median"),
        (F.max("recent_median") / quantile("salary", 0.5)).alias("compression_ratio"),
        F.sum(count_below_recent_median).alias("overtaken"),
    )


def salary_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 5.0, min_holders: int = 10
) -> DataFrame:
    """Return salaries more than ``threshold`` median absolute deviations (MAD) from their job title's median.

    This catches monthly, hourly and inflated amounts that pass the data quality gate as valid numbers.
    """
    employees = read_paid_employees(spark, data_dir).select(
        "employeeid", *TITLE_KEYS, "salary"
    )
    salary_counts = settled(
        histogram(employees, TITLE_KEYS, "salary").filter(F.col("total") >= min_holders)
    )
    medians = settled(
        salary_counts.groupBy(*TITLE_KEYS).agg(
            quantile("salary", 0.5).alias("title_median")
        )
    )

    deviation = F.col("salary") - F.col("title_median")
    abs_deviations = lookup_join(
        salary_counts, medians, TITLE_KEYS, nulls_match=True
    ).withColumn("distance", F.abs(deviation))
    title_stats = (
        histogram(
            abs_deviations, [*TITLE_KEYS, "title_median"], "distance", weight="count"
        )
        .groupBy(*TITLE_KEYS, "title_median")
        .agg(quantile("distance", 0.5).alias("title_mad"))
        .filter(F.col("title_mad") > 0)
    )
    scored = lookup_join(
        employees, settled(title_stats), TITLE_KEYS, "inner", nulls_match=True
    )
    scored = scored.withColumn("score", F.try_divide(deviation, "title_mad"))
    return scored.filter(F.abs("score") > threshold)
