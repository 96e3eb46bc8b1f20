"""Tests that loads and reports record actual Spark task metrics and that the dashboard aggregates them."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.tables import DEPARTMENTS, MANAGERS, employee, write_tables
from wagelake.metering import READ_METRICS_OPTIONS, metered
from wagelake.plans.loading.batch import Inputs, run_load
from wagelake.plans.monitoring.dashboard import roll_up
from wagelake.plans.reports.metered import metered_reports, run_reports
from wagelake.sinks.warehouse import Warehouse


def test_metered_counts_only_tasks_from_its_own_block_and_thread(spark):
    def run_job(num_tasks: int) -> None:
        spark.range(100, numPartitions=num_tasks).write.format("noop").mode(
            "append"
        ).save()

    with metered(spark) as outer, ThreadPoolExecutor(1) as thread_pool:
        run_job(3)
        with metered(spark) as inner:
            run_job(5)
        thread_pool.submit(run_job, 7).result()
    run_job(11)
    assert (outer.succeeded_tasks, inner.succeeded_tasks) == (8, 5)


def test_bytes_read_reflects_column_pruning(spark, tmp_path):
    df = spark.range(50_000, numPartitions=1).select(
        "id", F.sha2(F.col("id").cast("string"), 512).alias("digest")
    )
    df.write.parquet(str(tmp_path / "rows"))
    size = sum(file.stat().st_size for file in (tmp_path / "rows").glob("part-*"))
    stored_df = spark.read.options(**READ_METRICS_OPTIONS).parquet(
        str(tmp_path / "rows")
    )
    bytes_read = {}
    for column in stored_df.columns:
        with metered(spark) as usage:
            stored_df.agg(F.max(column)).collect()
        bytes_read[column] = usage.bytes_read
    assert bytes_read["id"] < size / 10 and bytes_read["id"] + bytes_read[
        "digest"
    ] == pytest.approx(size, rel=0.02)


def test_dashboard_shows_load_task_count_and_report_bytes_scanned(
    spark, warehouse, tmp_path
):
    employees = [employee(employee_id, managerid=11) for employee_id in range(20_000)]
    data_dir = write_tables(
        tmp_path,
        raw_employees=employees,
        raw_departments=DEPARTMENTS,
        raw_managers=MANAGERS,
    )
    with metered(spark) as load_usage:
        run_load(Inputs.from_directory(spark, data_dir), warehouse, "first")
    reopened = Warehouse(spark, warehouse.root.path, f"{warehouse.database}_later")
    bytes_scanned = {
        row.step: row.total
        for row in run_reports(reopened, str(tmp_path / "reports"), "finance").collect()
    }

    # The review queue reads a 64-character hash per employee; the hiring trend reads only low-cardinality names.
    assert (
        bytes_scanned["review_queue"] > 20_000 * 32 > bytes_scanned["hiring_trend"] > 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "reports" / "review_queue")).count() == 20_000
    )
    totals_df = (
        roll_up(warehouse.read("metrics"))
        .groupBy("metric", "dimension")
        .agg(F.sum("total"), F.sum("points"))
    )
    metrics = {row[:2]: row[2:] for row in totals_df.collect()}
    assert metrics.pop(("DataScannedInBytes", "finance")) == (
        sum(bytes_scanned.values()),
        5,
    )
    num_tasks, num_points = metrics.pop(("numSucceededTasks", "employee-load"))
    assert (
        load_usage.succeeded_tasks / 2 < num_tasks < load_usage.succeeded_tasks
        and num_points == 1
        and not metrics
    )


@pytest.mark.parametrize(
    ("extra", "sizes"), [([], [23, 1, 2, 20, 3, 3]), ([employee(0)], [0] * 6)]
)
def test_metered_reports_returns_one_row_for_load_and_each_report(
    spark, tmp_path, extra, sizes
):
    employees = [
        *map(employee, range(21)),
        employee(30, deptid=3, salary=90_000),
        employee(31, hiredate=None),
        *extra,
    ]
    data_dir = write_tables(
        tmp_path,
        raw_employees=employees,
        raw_departments=DEPARTMENTS,
        raw_managers=MANAGERS,
    )
    rows_by_step = {row.step: row for row in metered_reports(spark, data_dir).collect()}
    step_names = [
        "load",
        "review_queue",
        "department_summary",
        "top_earners",
        "hiring_trend",
        "list_partitions",
    ]
    assert [rows_by_step[name].result_rows for name in step_names] == sizes and len(
        rows_by_step
    ) == 6
    assert [rows_by_step[name].metric for name in step_names] == [
        "numSucceededTasks",
        *["DataScannedInBytes"] * 5,
    ]
    assert all(row.total >= min(row.result_rows, 1) for row in rows_by_step.values())
