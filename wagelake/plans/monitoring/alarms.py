"""Define and evaluate alarms on load metrics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.functions.dates import period_start, seconds_interval
from wagelake.sinks.records import (
    FAILED_TASKS,
    QUARANTINED_ROWS,
    RECONCILIATION_MISMATCH,
)
from wagelake.sources.tables import read_table


@dataclass(frozen=True)
class Alarm:
    """An alarm that fires for any period in which the metric's ``total`` or ``peak`` exceeds the threshold."""

    name: str
    metric: str
    statistic: str
    period_seconds: int
    threshold: int = 0


ALARMS = (
    Alarm("job_failed", FAILED_TASKS, "total", 60),
    Alarm("quarantined_rows", QUARANTINED_ROWS, "total", 300),
    Alarm("reconciliation_mismatch", RECONCILIATION_MISMATCH, "peak", 3600),
)

WINDOW_KEYS = ("alarm", "dimension", "window_start")


def alarm_windows(
    points: DataFrame,
    alarms: tuple[Alarm, ...] = ALARMS,
    extra_group_cols: Sequence[Column] = (),
) -> DataFrame:
    """Compute the ``total`` and ``peak`` of each alarm's metric per dimension and period, in a single pass."""
    window_structs = [
        F.when(
            F.col("metric") == alarm.metric,
            F.struct(
                F.lit(alarm.name).alias("alarm"),
                period_start("ts", alarm.period_seconds).alias("window_start"),
            ),
        )
        for alarm in alarms
    ]
    monitored_points = points.filter(
        F.col("metric").isin([alarm.metric for alarm in alarms])
    )
    return (
        monitored_points.select("*", F.inline(F.array(*window_structs)))
        .filter(F.col("alarm").isNotNull())
        .groupBy(*WINDOW_KEYS, *extra_group_cols)
        .agg(F.sum("value").alias("total"), F.max("value").alias("peak"))
    )


def find_breaches(windows: DataFrame, alarms: tuple[Alarm, ...] = ALARMS) -> DataFrame:
    """Return the ``alarm_windows`` above their threshold. A period without data has no row and never breaches."""

    def select_by_alarm(values: list[Column]) -> Column:
        cases = zip(alarms, values)
        return F.coalesce(
            *(F.when(F.col("alarm") == alarm.name, value) for alarm, value in cases)
        )

    period_seconds = select_by_alarm([F.lit(alarm.period_seconds) for alarm in alarms])
    statistic = select_by_alarm([F.col(alarm.statistic) for alarm in alarms])
    threshold = select_by_alarm([F.lit(alarm.threshold) for alarm in alarms])
    return windows.filter(statistic > threshold).select(
        *WINDOW_KEYS,
        (F.col("window_start") + seconds_interval(period_seconds)).alias("window_end"),
        statistic.alias("statistic"),
    )


def metric_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period with failed tasks, quarantined rows or a reconciliation mismatch."""
    return find_breaches(alarm_windows(read_table(spark, data_dir, "metric_points")))
