"""End-to-end tests for the batch load: outputs, quality gates and idempotency."""

import pytest
from pyspark.sql import functions as F

from tests.faults import list_data_files, stopping_at
from tests.tables import DEPARTMENTS, MANAGERS, employee, make_df, sha256
from wagelake.operators.rules import GateError, custom_sql
from wagelake.plans.loading import batch
from wagelake.plans.loading.batch import Inputs, LoadReport, run_load
from wagelake.plans.loading.replay import replay
from wagelake.plans.monitoring.alarms import alarm_windows, find_breaches
from wagelake.plans.quality.reconciliation import compare_counts
from wagelake.sinks.table import EmptyBatchError

EXPORT = [
    employee(1),
    employee(2, deptid=2, salary=50_000),
    employee(3, hiredate="soon"),
    employee(4, salary=0),
    employee(5, salary=None),
    employee(6, salary=99_000, deptid=99),
    employee(None),
]


def make_inputs(spark, employees, departments=DEPARTMENTS) -> Inputs:
    return Inputs(
        make_df(spark, employees, "raw_employees"),
        make_df(spark, departments, "raw_departments"),
        make_df(spark, MANAGERS, "raw_managers"),
    )


def snapshot_sinks(warehouse) -> list[list]:
    """Collect the three sinks and all metrics except the succeeded task count, which varies between runs."""
    dfs = [
        table.read()
        for table in (warehouse.lake, warehouse.profiles, warehouse.quarantine)
    ]
    dfs.append(warehouse.metrics.read().filter("metric <> 'numSucceededTasks'"))
    return [sorted(df.collect(), key=str) for df in dfs]


def ids(table) -> list[int]:
    return sorted(row[0] for row in table.read().select("employeeid").collect())


def test_load_routes_rows_to_sinks_and_masks_only_the_lake(spark, warehouse):
    assert run_load(make_inputs(spark, EXPORT), warehouse, "first") == LoadReport(
        "first", 3, 3
    )

    lake_rows = {
        row.employeeid: row for row in spark.table(warehouse.lake.name).collect()
    }
    partition_by_id = {
        employee_id: (row.year, row.month, row.dept)
        for employee_id, row in lake_rows.items()
    }
    assert partition_by_id == {
        1: (2024, 3, "1"),
        2: (2024, 3, "2"),
        3: (None, None, "1"),
    }
    assert (lake_rows[1].lastname, lake_rows[1].email) == (
        sha256("Fenwick1"),
        sha256("pat1@example.test"),
    )
    assert lake_rows[1].highesttitlesalary == 99_000

    profiles_df = warehouse.profiles.read().select("PK", "LastName", "HireDate")
    assert sorted(profiles_df.collect())[::2] == [
        ("EMP#1", "Fenwick1", "2024-03-05"),
        ("EMP#3", "Fenwick3", ""),
    ]
    assert dict(
        warehouse.quarantine.read().select("employeeid", "_quarantine_reason").collect()
    ) == {
        4: "negative_salary",
        5: "null_salary",
        6: "null_comparatio_unmatched_dept",
    }
    alarms_df = find_breaches(alarm_windows(warehouse.metrics.read()))
    assert alarms_df.select("alarm", "statistic").collect() == [("quarantined_rows", 3)]


def test_load_is_idempotent_after_interruption_or_rerun(spark, warehouse):
    with stopping_at(batch, "as_lake_rows"):
        run_load(make_inputs(spark, EXPORT), warehouse, "first")
    run_load(make_inputs(spark, EXPORT), warehouse, "first")
    snapshot = snapshot_sinks(warehouse)
    assert list(map(len, snapshot)) == [3, 3, 3, 2]
    assert [row.run[:14] for row in snapshot[3] if row.metric == "numFailedTasks"] == [
        "first-stopped-"
    ]
    run_load(make_inputs(spark, EXPORT), warehouse, "first")
    assert snapshot_sinks(warehouse) == snapshot


@pytest.mark.parametrize(
    ("employees", "departments", "rule"),
    [
        ([*EXPORT, employee(9, salary=-1)], DEPARTMENTS, "no_negative_salary"),
        ([*EXPORT, employee(1)], DEPARTMENTS, "unique_employeeid"),
        (EXPORT, [*DEPARTMENTS, DEPARTMENTS[0]], "unique_employeeid"),
    ],
)
def test_failed_quality_gate_writes_only_rule_outcomes_and_alarm(
    spark, warehouse, employees, departments, rule
):
    with pytest.raises(GateError, match=rule):
        run_load(make_inputs(spark, employees, departments), warehouse, "bad")
    assert snapshot_sinks(warehouse)[:3] == [[], [], []]
    assert find_breaches(alarm_windows(warehouse.metrics.read())).select(
        "alarm"
    ).collect() == [("job_failed",)]
    assert (
        warehouse.outcomes.read().filter(F.col("outcome") == "Failed").first().rule
        == rule
    )


def test_null_ids_fail_quality_gate_when_not_dropped(spark, warehouse):
    with pytest.raises(GateError, match="completeness_employeeid"):
        run_load(make_inputs(spark, EXPORT), warehouse, "strict", drop_null_ids=False)


def test_custom_rule_can_fail_quality_gate(spark, warehouse):
    rule = custom_sql(
        "unmatched", "SELECT count_if(departmentname IS NULL) FROM primary", "=", 0
    )
    with pytest.raises(GateError, match="unmatched"):
        run_load(make_inputs(spark, EXPORT), warehouse, "strict", extra_rules=[rule])


def test_load_with_only_invalid_rows_quarantines_them_and_leaves_lake_unchanged(
    spark, warehouse
):
    run_load(make_inputs(spark, EXPORT[:2]), warehouse, "first")
    assert warehouse.quarantine.partitions() == set()
    assert warehouse.metrics.partitions() == {("numSucceededTasks", "first")}
    files_before = list_data_files(warehouse.lake)
    with pytest.raises(EmptyBatchError):
        run_load(make_inputs(spark, [employee(1, salary=None)]), warehouse, "second")
    assert list_data_files(warehouse.lake) == files_before
    assert warehouse.quarantine.partitions() == {("second",)}


@pytest.mark.parametrize(
    ("mode", "in_lake", "in_store"),
    [
        ("replace", [2, 2, 3], [1, 2, 3]),
        ("merge", [1, 2, 3], [1, 2, 3]),
        ("rebuild", [2], [2]),
    ],
)
def test_write_mode_determines_which_existing_rows_are_retained(
    spark, warehouse, mode, in_lake, in_store
):
    run_load(make_inputs(spark, EXPORT), warehouse, "first")
    run_load(make_inputs(spark, [employee(2, deptid=1)]), warehouse, "move", mode=mode)
    assert (ids(warehouse.lake), ids(warehouse.profiles)) == (in_lake, in_store)


def test_replay_drops_employees_missing_from_source_and_applies_latest_updates(
    spark, warehouse
):
    run_load(make_inputs(spark, EXPORT), warehouse, "first")
    updates = [
        employee(1, salary=70_000) | {"delivery": 2, "line_id": 1},
        employee(1, salary=60_000) | {"delivery": 1, "line_id": 2},
        employee(5) | {"delivery": 1, "line_id": 3},
    ]
    inputs = make_inputs(spark, [EXPORT[0], EXPORT[4]])
    result = replay(
        inputs, make_df(spark, updates, "employee_updates"), warehouse, "replay"
    )
    assert (result.source_count, result.sink_count, result.exit_code) == (2, 2, 0)
    assert ids(warehouse.profiles) == [1, 5]
    assert dict(warehouse.lake.read().select("employeeid", "salary").collect()) == {
        1: 70_000,
        5: 80_000,
    }


@pytest.mark.parametrize(
    ("sent", "stored", "mismatch"),
    [(100, 95, 0), (100, 94, 1), (100, 120, 0), (0, 0, 0)],
)
def test_reconciliation_flags_mismatch_only_when_gap_exceeds_five_percent(
    spark, sent, stored, mismatch
):
    sort_key = F.when(F.col("id") < stored, "PROFILE").otherwise("NOTE")
    items_df = spark.range(stored + 9).select(sort_key.alias("sk"))
    result = compare_counts(spark.range(sent), items_df).first()
    assert (result.gap, result.mismatch, result.exit_code) == (
        sent - stored,
        mismatch,
        2 * mismatch,
    )
