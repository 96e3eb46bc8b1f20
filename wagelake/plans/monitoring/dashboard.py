"""Task and query metrics for the dashboard.

Data points are aggregated by event time, including late arrivals and duplicates. Window functions
run over daily aggregates, so their partition size is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelake.sinks.records import BYTES_SCANNED, FAILED_TASKS, SUCCEEDED_TASKS
from wagelake.sources.tables import read_table

ROLLUP_PERIOD = "5 minutes"
SCAN_CAP_BYTES = 100 * 1024 * 1024
USD_PER_TERABYTE = 5


def roll_up(points: DataFrame) -> DataFrame:
    """Compute the dashboard rollup from any metric points, such as a warehouse's metric table."""
    return (
        points.filter(
            F.col("metric").isin(SUCCEEDED_TASKS, FAILED_TASKS, BYTES_SCANNED)
        )
        .withColumn("window_start", F.window("ts", ROLLUP_PERIOD)["start"])
        .groupBy("window_start", "metric", "dimension")
        .agg(F.sum("value").alias("total"), F.count("*").alias("points"))
    )


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum succeeded tasks, failed tasks and scanned bytes over five-minute windows."""
    return roll_up(read_table(spark, data_dir, "metric_points"))


def job_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily task counts per job. An ``idle`` job ran with zero tasks, which raises no alarm."""

    def sum_metric(metric: str) -> Column:
        return F.sum(F.when(F.col("metric") == metric, F.col("value")).otherwise(0))

    daily_totals = (
        _read_metric_points(spark, data_dir, SUCCEEDED_TASKS, FAILED_TASKS)
        .groupBy(F.col("dimension").alias("job"), F.col("ts").cast("date").alias("day"))
        .agg(
            sum_metric(SUCCEEDED_TASKS).alias("succeeded"),
            sum_metric(FAILED_TASKS).alias("failed"),
        )
    )
    previous_day = F.lag("day").over(Window.partitionBy("job").orderBy("day"))
    return daily_totals.withColumns(
        {
            "failure_rate": F.try_divide(
                "failed", F.col("succeeded") + F.col("failed")
            ),
            "idle": (F.col("succeeded") == 0) & (F.col("failed") == 0),
            "days_since_previous": F.date_diff("day", previous_day),
        }
    )


def scan_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workgroup's daily and month-to-date query cost, and how many queries hit the scan cap."""

    def compute_cost_usd(bytes_scanned: Column) -> Column:
        return bytes_scanned.cast("double") * USD_PER_TERABYTE / 1e12

    daily_totals = (
        _read_metric_points(spark, data_dir, BYTES_SCANNED)
        .groupBy(
            F.col("dimension").alias("workgroup"), F.col("ts").cast("date").alias("day")
        )
        .agg(
            F.count("*").alias("queries"),
            F.sum("value").alias("bytes_scanned"),
            F.count_if(F.col("value") >= SCAN_CAP_BYTES).alias("capped_queries"),
        )
    )
    month_window = Window.partitionBy("workgroup", F.trunc("day", "month")).orderBy(
        "day"
    )
    return daily_totals.withColumns(
        {
            "cost_usd": compute_cost_usd(F.col("bytes_scanned")),
            "month_to_date_usd": compute_cost_usd(
                F.sum("bytes_scanned").over(month_window)
            ),
        }
    )


def _read_metric_points(spark: SparkSession, data_dir: str, *metrics: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_points").filter(
        F.col("metric").isin(*metrics)
    )
