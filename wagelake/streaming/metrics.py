"""Streaming jobs over metric points: five-minute rollups, alarm episodes and reconciliation monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake import schemas
from wagelake.functions.dates import seconds_interval
from wagelake.operators.joins import lookup_join
from wagelake.operators.ordered import with_next_event
from wagelake.plans.monitoring.alarms import alarm_windows, find_breaches
from wagelake.plans.monitoring.dashboard import ROLLUP_PERIOD
from wagelake.schemas import LONG, TEXT, TIMESTAMP
from wagelake.scratch import Scratch
from wagelake.sinks.records import QUARANTINED_ROWS, RECONCILIATION_MISMATCH
from wagelake.sinks.warehouse import Warehouse
from wagelake.sources.tables import stream_table
from wagelake.streaming.job import StreamJob
from wagelake.streaming.journal import (
    Journal,
    RetractableJournal,
    epoch_second,
    get_covering_time_ranges,
    in_time_ranges,
)
from wagelake.streaming.spans import with_session_start

HOUR = 3600
_MAX_EPOCH_SECONDS = 253_402_300_799

_WINDOW_AGGREGATES = {"total": "sum", "peak": "max"}


def window_journal(warehouse: Warehouse, name: str) -> Journal:
    """Create a journal for a stream's running ``alarm_windows`` aggregates."""
    schema = schemas.schema(
        alarm=TEXT, dimension=TEXT, window_start=TIMESTAMP, total=LONG, peak=LONG
    )
    return Journal(warehouse, name, schema, "window_start", _WINDOW_AGGREGATES)


class MetricRollup(StreamJob):
    """Sums each metric over five-minute windows. Points received over an hour late go to a separate table.

    Lateness depends only on a point's event time and arrival time, so batch sizes and restarts cannot affect it.
    """

    name = "metric_rollup"
    KEYS = ("window_start", "metric", "dimension")
    SUMS = schemas.schema(
        window_start=TIMESTAMP,
        metric=TEXT,
        dimension=TEXT,
        total=LONG,
        points=LONG,
        late_points=LONG,
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        merges = dict.fromkeys(("total", "points", "late_points"), "sum")
        self.sums = Journal(warehouse, "metric_sums", self.SUMS, "window_start", merges)
        self.late_points = Journal(
            warehouse, "late_metric_points", schemas.METRIC_POINT, "received_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        is_late = F.col("received_at") > F.col("ts") + seconds_interval(HOUR)
        self.late_points.append(scratch.keep(batch_df.filter(is_late)), batch_id)
        partial_aggs = (
            batch_df.withColumn("window_start", F.window("ts", ROLLUP_PERIOD)["start"])
            .groupBy(*self.KEYS)
            .agg(
                F.sum(F.when(is_late, 0).otherwise(F.col("value"))).alias("total"),
                F.count_if(~is_late).alias("points"),
                F.count_if(is_late).alias("late_points"),
            )
        )
        self.sums.append(scratch.keep(partial_aggs), batch_id)

    def result(self) -> DataFrame:
        return self.sums.read()


class AlarmEpisodes(StreamJob):
    """Merges an alarm's consecutive breaching windows into one episode, so an outage is a single incident."""

    name = "alarm_episodes"
    KEYS = ("alarm", "dimension")
    EPISODES = schemas.schema(
        alarm=TEXT,
        dimension=TEXT,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        breaching_windows=LONG,
        peak=LONG,
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.windows = window_journal(warehouse, "alarm_windows")
        self.episodes = RetractableJournal(
            warehouse, "alarm_episodes", self.EPISODES, "ended_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        """Rebuild the episodes affected by the new points, using only those episodes' windows."""
        # Most points are zeros, which affect neither the sum nor the peak of a breaching window.
        partial_aggs = scratch.keep(
            alarm_windows(batch_df).filter((F.col("total") != 0) | (F.col("peak") > 0))
        )
        self.windows.append(partial_aggs, batch_id)
        batch_ranges = partial_aggs.groupBy(*self.KEYS).agg(
            F.min("window_start").alias("since"),
            (F.max("window_start") + seconds_interval(HOUR)).alias("until"),
        )
        batch_ranges, bounds = scratch.keep_and_measure(
            batch_ranges, since=F.min(epoch_second("since"))
        )
        scan_ranges = (
            [] if bounds["since"] is None else [(bounds["since"], _MAX_EPOCH_SECONDS)]
        )
        existing_episodes = lookup_join(
            self.episodes.read(scan_ranges, before_batch=batch_id),
            batch_ranges,
            self.KEYS,
            "inner",
            nulls_match=True,
        )
        overlaps_batch = (F.col("ended_at") >= F.col("since")) & (
            F.col("started_at") <= F.col("until")
        )
        affected_episodes = scratch.keep(existing_episodes.filter(overlaps_batch))

        rebuild_ranges = batch_ranges.union(
            affected_episodes.select(*self.KEYS, "started_at", "ended_at")
        ).groupBy(*self.KEYS)
        rebuild_ranges, bounds = scratch.keep_and_measure(
            rebuild_ranges.agg(
                F.min("since").alias("since"), F.max("until").alias("until")
            ),
            since=F.min(epoch_second("since")),
            until=F.max(epoch_second("until")),
        )
        history = self.windows.read(
            [(bounds["since"], bounds["until"])] if scan_ranges else []
        )
        history = lookup_join(
            history, rebuild_ranges, self.KEYS, "inner", nulls_match=True
        )
        rebuilt_episodes = self.build(
            history.filter(
                F.col("window_start").between(F.col("since"), F.col("until"))
            )
        )
        self.episodes.append(
            scratch.keep(self.episodes.revision(affected_episodes, rebuilt_episodes)),
            batch_id,
        )

    @classmethod
    def build(cls, windows: DataFrame) -> DataFrame:
        return (
            with_session_start(
                find_breaches(windows), cls.KEYS, "window_start", "window_end", 0
            )
            .groupBy(*cls.KEYS, "started_at")
            .agg(
                F.max("window_end").alias("ended_at"),
                F.count("*").alias("breaching_windows"),
                F.max("statistic").alias("peak"),
            )
        )

    def result(self) -> DataFrame:
        return self.episodes.read().select(*self.EPISODES.names)


class ReconciliationWatch(StreamJob):
    """Matches each run that quarantined rows to its job's first reconciliation check within the next hour."""

    name = "reconciliation_watch"
    KEYS = ("metric", "dimension", "ts")
    POINTS = schemas.schema(
        metric=TEXT, dimension=TEXT, ts=TIMESTAMP, total=LONG, peak=LONG
    )
    RUNS = schemas.schema(
        dimension=TEXT,
        ts=TIMESTAMP,
        quarantined=LONG,
        checked_at=TIMESTAMP,
        status=TEXT,
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.points = Journal(
            warehouse, "watched_points", self.POINTS, "ts", _WINDOW_AGGREGATES
        )
        self.runs = RetractableJournal(warehouse, "watched_runs", self.RUNS, "ts")

    def apply(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        partial_aggs = (
            batch_df.filter(
                F.col("metric").isin(QUARANTINED_ROWS, RECONCILIATION_MISMATCH)
            )
            .groupBy(*self.KEYS)
            .agg(F.sum("value").alias("total"), F.max("value").alias("peak"))
        )
        partial_aggs = scratch.keep(partial_aggs)
        self.points.append(partial_aggs, batch_id)
        # A new check can match runs from the preceding hour, and each run needs the following hour's checks.
        time_ranges = get_covering_time_ranges(partial_aggs, "ts", before=HOUR)
        points = scratch.keep(
            self.points.read([(start, end + HOUR) for start, end in time_ranges])
        )
        updated_runs = self.match(points).filter(
            in_time_ranges(time_ranges, epoch_second("ts"))
        )
        existing_runs = self.runs.read(time_ranges, before_batch=batch_id)
        self.runs.append(
            scratch.keep(self.runs.revision(existing_runs, updated_runs)), batch_id
        )

    @staticmethod
    def match(points: DataFrame) -> DataFrame:
        """Match each run to its job's first check at or after it (forward as-of join, one-hour tolerance)."""
        is_run = F.col("metric") == QUARANTINED_ROWS
        runs = points.filter(is_run).select("dimension", "ts", "total")
        checks = points.filter(~is_run).select("dimension", "ts", "peak")

        is_on_time = F.col("check.ts") <= F.col("ts") + seconds_interval(HOUR)
        check_status = F.when(F.col("check.peak") > 0, "mismatch").otherwise("ok")
        return with_next_event(runs, checks, ["dimension"], "ts", "check").select(
            "dimension",
            "ts",
            F.col("total").alias("quarantined"),
            F.when(is_on_time, F.col("check.ts")).alias("checked_at"),
            F.when(is_on_time, check_status).otherwise("unchecked").alias("status"),
        )

    def result(self) -> DataFrame:
        return self.runs.read().select(*self.RUNS.names)


def stream_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric points into five-minute sums, counting late points separately."""
    job = MetricRollup(Warehouse.scratch(spark))
    job.catch_up(stream_table(spark, data_dir, "metric_points"))
    return job.result()


def stream_alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric points into alarm episodes."""
    job = AlarmEpisodes(Warehouse.scratch(spark))
    job.catch_up(stream_table(spark, data_dir, "metric_points"))
    return job.result()


def stream_reconciliation_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric points and report which runs with quarantined rows were reconciled on time."""
    job = ReconciliationWatch(Warehouse.scratch(spark))
    job.catch_up(stream_table(spark, data_dir, "metric_points"))
    return job.result()
