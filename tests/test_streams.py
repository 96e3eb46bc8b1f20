"""Streaming results are independent of batch boundaries, arrival order, restarts and replays."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import tables
from tests.comparison import assert_matches_sql
from tests.faults import counting_writes, stopping_at
from tests.statements import STATEMENTS
from tests.tables import (
    DEPARTMENTS,
    add_file,
    write_delivery,
    employee,
    make_df,
    write_tables,
)
from wagelake import schemas
from wagelake.metering import metered
from wagelake.operators.columns import conform_to_schema
from wagelake.operators.profiles import to_store_items
from wagelake.scratch import Scratch
from wagelake.sinks.store import KeyedStore
from wagelake.sinks.warehouse import STORED_PROFILE, Warehouse
from wagelake.sources.tables import read_table, stream_table
from wagelake.streaming import journal
from wagelake.streaming.journal import Journal, get_covering_time_ranges
from wagelake.streaming.lookups import LookupResponder, LookupSessions
from wagelake.streaming.metrics import AlarmEpisodes, MetricRollup, ReconciliationWatch
from wagelake.streaming.notifications import AlarmNotifier
from wagelake.streaming.payroll import DepartmentPayroll

# Query name -> (job class, streaming source table, optional lookup table).
JOBS = {
    "stream_metric_rollup": (MetricRollup, "metric_points", None),
    "stream_alarm_episodes": (AlarmEpisodes, "metric_points", None),
    "stream_reconciliation_watch": (ReconciliationWatch, "metric_points", None),
    "stream_lookup_sessions": (LookupSessions, "lookup_requests", None),
    "stream_profile_lookup": (LookupResponder, "lookup_requests", "profile_items"),
    "stream_department_payroll": (
        DepartmentPayroll,
        "employee_updates",
        "raw_departments",
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_restarts_and_replayed_batches_do_not_change_results(
    spark, warehouse, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(journal, "_FOLDED_AT_ONCE", 2)
    job_class, source_table, lookup_table = JOBS[name]
    rows_by_table = tables.make_edge_case_tables(repeated_ids=True)
    rows = rows_by_table.pop(source_table)
    data_dir = write_tables(tmp_path, **rows_by_table)
    readers = (
        [lambda *_: read_table(spark, data_dir, lookup_table)] if lookup_table else []
    )

    class ReplayingJob(job_class):
        def apply(self, batch, batch_id, scratch):
            for _ in range(2):
                with Scratch(spark) as attempt_scratch:
                    super().apply(batch, batch_id, attempt_scratch)

    for offset, job_variant in enumerate([ReplayingJob, job_class, ReplayingJob]):
        add_file(tmp_path, source_table, rows[offset::3])
        job = job_variant(warehouse, *readers)
        job.catch_up(stream_table(spark, data_dir, source_table))
    assert_matches_sql(job.result(), STATEMENTS[name], data_dir)


def test_late_request_merges_sessions_across_midnight(spark, warehouse, tmp_path):
    def make_request(request_id: int, minutes: int) -> dict:
        ts = datetime(2026, 2, 1, 23, 30) + timedelta(minutes=minutes)
        return {
            "request_id": request_id,
            "requested_at": ts,
            "caller": "clerk",
            "employee_id": str(request_id),
        }

    job = LookupSessions(warehouse)
    session_sizes = []
    for batch in (
        [make_request(1, 0), make_request(2, 60), make_request(3, -3000)],
        [make_request(4, 30), make_request(1, 0)],
    ):
        add_file(tmp_path, "lookup_requests", batch)
        job.catch_up(stream_table(spark, str(tmp_path), "lookup_requests"))
        session_sizes.append(
            [row.requests for row in job.result().orderBy("started_at").collect()]
        )
    assert session_sizes == [[1, 1, 1], [1, 3]]


def test_department_transfer_retracts_old_contribution_without_full_scan(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(tmp_path, raw_departments=DEPARTMENTS)

    def run_payroll_stream() -> list:
        job = DepartmentPayroll(
            warehouse, lambda: read_table(spark, data_dir, "raw_departments")
        )
        job.catch_up(stream_table(spark, data_dir, "employee_updates"))
        return job.result().collect()

    write_delivery(
        tmp_path,
        1,
        *map(employee, range(20_000)),
        employee(-1, deptid=2, salary=99_000),
    )
    run_payroll_stream()
    write_delivery(tmp_path, 2, employee(-1, salary=1))
    with stopping_at(KeyedStore, "put"):
        run_payroll_stream()
    assert run_payroll_stream() == [(1, "Sales", 20_001, 20_000 * 80_000 + 1, 80_000)]

    job = DepartmentPayroll(
        warehouse, lambda: read_table(spark, data_dir, "raw_departments")
    )
    updates = [
        employee(n * 1_999, salary=90_000) | {"delivery": 3, "line_id": n}
        for n in range(10)
    ]
    with metered(spark) as usage, Scratch(spark) as scratch:
        job.apply(make_df(spark, updates, "employee_updates"), 2, scratch)
    assert job.result().first().highest_salary == 90_000 and usage.rows_read < 5_000


def make_metric_point(
    minute: int, value: int, metric: str = "numFailedTasks", **overrides
) -> dict:
    ts = datetime(2026, 2, 1) + timedelta(minutes=minute)
    return {"metric": metric, "ts": ts, "value": value, "received_at": ts} | overrides


def test_breach_notifies_once_and_clock_skew_does_not_suppress_alerts(
    spark, warehouse, tmp_path
):
    minutes_per_year = 365 * 24 * 60
    future_point = make_metric_point(70, 9, received_at=datetime(2026, 2, 1))
    job = AlarmNotifier(warehouse)
    for batch in (
        [
            make_metric_point(0, 2),
            make_metric_point(1, -1),
            make_metric_point(2, -5),
            make_metric_point(minutes_per_year, 0),
            future_point,
        ],
        [
            make_metric_point(0, 7),
            make_metric_point(1, 4),
            make_metric_point(2, 1),
            make_metric_point(150, 0),
        ],
        [make_metric_point(3, 1), make_metric_point(70, 6)],
    ):
        add_file(tmp_path, "metric_points", batch)
        job.catch_up(stream_table(spark, str(tmp_path), "metric_points"))
    alerts = [
        (row.window_start.hour * 60 + row.window_start.minute, row.statistic)
        for row in job.result().collect()
    ]
    assert sorted(alerts) == [(0, 2), (1, 3), (3, 1), (70, 6)]
    assert [
        row.asDict()
        for row in warehouse.read("future_metric_points")
        .select(*future_point)
        .collect()
    ] == [future_point]


def test_late_points_merge_and_split_stored_episodes(spark, warehouse):
    job, snapshots = AlarmEpisodes(warehouse), []
    batches = [
        [
            make_metric_point(0, 1),
            make_metric_point(1, 5),
            make_metric_point(3, 2),
            make_metric_point(900, 1),
        ],
        [make_metric_point(2, 1)],
        [make_metric_point(1, -5)],
    ]
    for batch_id, points in enumerate(batches):
        with Scratch(spark) as scratch:
            job.apply(make_df(spark, points, "metric_points"), batch_id, scratch)
        episodes = (
            spark.table(f"{warehouse.database}.alarm_episodes")
            .orderBy("started_at")
            .collect()
        )
        snapshots.append([(row.breaching_windows, row.peak) for row in episodes])
    assert snapshots == [
        [(2, 5), (1, 2), (1, 1)],
        [(4, 5), (1, 1)],
        [(1, 1), (2, 2), (1, 1)],
    ]


@pytest.mark.parametrize(
    "job_class",
    [MetricRollup, AlarmEpisodes, AlarmNotifier, ReconciliationWatch, LookupSessions],
)
def test_batch_write_volume_does_not_grow_during_the_day(spark, warehouse, job_class):
    def make_batch(minutes: range):
        if job_class is LookupSessions:
            requests = [
                {
                    "request_id": n,
                    "requested_at": make_metric_point(n, 0)["ts"],
                    "caller": "tireless",
                    "employee_id": str(n),
                }
                for n in minutes
            ]
            return make_df(spark, requests, "lookup_requests")
        metrics = ("numFailedTasks", "QuarantinedRowCount", "ReconciliationMismatch")
        return make_df(
            spark,
            [
                make_metric_point(n, n % 2, metric)
                for n in minutes
                for metric in metrics
            ],
            "metric_points",
        )

    job, write_counts = job_class(warehouse), []
    for batch_id, minutes in enumerate(
        [range(60), range(60, 90), range(90, 1260), range(1260, 1290)]
    ):
        with counting_writes(warehouse, write_counts), Scratch(spark) as scratch:
            job.apply(make_batch(minutes), batch_id, scratch)
    assert 0 < write_counts[3] <= write_counts[1]


def test_journal_prunes_files_by_time_range_and_compacts_partitions(spark, warehouse):
    sum_journal = Journal(
        warehouse,
        "sums",
        schemas.schema(ts=schemas.TIMESTAMP, value=schemas.LONG),
        "ts",
        {"value": "sum"},
    )
    for batch_id in range(20):
        entries_df = make_df(
            spark,
            [make_metric_point(60 * batch_id + n, 1) for n in range(10)],
            "metric_points",
        )
        sum_journal.append(entries_df, batch_id)
    assert sorted(int(batch) for batch, _ in sum_journal.table.partitions()) == [
        15,
        16,
        17,
        18,
        19,
    ]
    assert (
        spark.table(f"{warehouse.database}.sums").groupBy().sum("value").first()[0]
        == 200
    )

    raw_journal = Journal(
        warehouse, "sums_entries", schemas.schema(ts=schemas.TIMESTAMP), "ts"
    )
    in_range_df = raw_journal.read(get_covering_time_ranges(entries_df, "ts"))
    assert len(in_range_df.collect()) == 10
    scan = in_range_df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() == 10


def test_lookups_read_similar_row_count_when_store_grows_tenfold(spark):
    requests = [
        {
            "request_id": n,
            "requested_at": datetime(2026, 2, 1),
            "employee_id": str(n * 499),
        }
        for n in range(100)
    ]
    rows_read = []
    for store_size in (50_000, 500_000):
        warehouse = Warehouse.scratch(spark)
        employees_df = spark.range(store_size).select(
            F.col("id").alias("employeeid"), F.lit("Agent").alias("jobtitle")
        )
        warehouse.profiles.reset(
            conform_to_schema(to_store_items(employees_df), STORED_PROFILE)
        )
        job = LookupResponder(warehouse)
        with metered(spark) as usage, Scratch(spark) as scratch:
            job.apply(make_df(spark, requests, "lookup_requests"), 0, scratch)
        assert job.result().groupBy("status", "jobtitle").count().collect() == [
            (200, "Agent", 100)
        ]
        rows_read.append(usage.rows_read)
    assert rows_read[1] < 1.5 * rows_read[0] < 50_000
