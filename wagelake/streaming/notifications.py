"""Streaming job that emits one on-call notification per alarm breach as soon as its points arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake import schemas
from wagelake.functions.dates import seconds_interval
from wagelake.operators.joins import join_on
from wagelake.plans.monitoring.alarms import WINDOW_KEYS, alarm_windows, find_breaches
from wagelake.schemas import LONG, TEXT, TIMESTAMP
from wagelake.scratch import Scratch
from wagelake.sinks.warehouse import Warehouse
from wagelake.sources.tables import stream_table
from wagelake.streaming.job import StreamJob
from wagelake.streaming.journal import Journal, get_covering_time_ranges
from wagelake.streaming.metrics import window_journal

CLOCK_SKEW_SECONDS = 300


class AlarmNotifier(StreamJob):
    """Appends a notification when a window first breaches, with its statistic at that time.

    There is no watermark, so windows never close and late points still count. An event time more than
    five minutes after the arrival time indicates clock skew. Such a point could trigger a future window's
    only notification prematurely, so it is routed to ``future_metric_points`` instead.
    """

    name = "alarm_notifications"
    NOTIFICATIONS = schemas.schema(
        alarm=TEXT,
        dimension=TEXT,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        statistic=LONG,
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.windows = window_journal(warehouse, "notified_windows")
        self.sent = Journal(
            warehouse, "alarm_notifications", self.NOTIFICATIONS, "window_start"
        )
        self.set_aside = Journal(
            warehouse, "future_metric_points", schemas.METRIC_POINT, "received_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        is_future = F.coalesce(
            F.col("ts") > F.col("received_at") + seconds_interval(CLOCK_SKEW_SECONDS),
            F.lit(False),
        )
        self.set_aside.append(scratch.keep(batch_df.filter(is_future)), batch_id)
        partial_aggs = scratch.keep(alarm_windows(batch_df.filter(~is_future)))
        self.windows.append(partial_aggs, batch_id)

        candidate_windows = self.windows.read(
            get_covering_time_ranges(partial_aggs, "window_start")
        )
        breaches = scratch.keep(
            join_on(
                find_breaches(candidate_windows),
                partial_aggs.select(*WINDOW_KEYS),
                WINDOW_KEYS,
                "left_semi",
            )
        )
        self.sent.append(
            scratch.keep(self.sent.unseen(breaches, WINDOW_KEYS, batch_id)), batch_id
        )

    def result(self) -> DataFrame:
        return self.sent.read()


def stream_alarm_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric points and emit one notification per window that breaches an alarm threshold."""
    job = AlarmNotifier(Warehouse.scratch(spark))
    job.catch_up(stream_table(spark, data_dir, "metric_points"))
    return job.result()
