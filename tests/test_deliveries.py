"""Tests that incremental loads give the same sink contents regardless of batching and can roll back a delivery."""

from datetime import datetime

import pytest

from tests.faults import list_data_files, stopping_at
from tests.tables import (
    DEPARTMENTS,
    MANAGERS,
    add_file,
    write_delivery,
    employee,
    make_df,
    write_landing_csv,
    write_tables,
)
from wagelake.plans.loading import deliveries
from wagelake.plans.loading.deliveries import load_new_deliveries, withdraw
from wagelake.plans.upkeep import erasure
from wagelake.sinks import catalog
from wagelake.sinks.history import History
from wagelake.sinks.warehouse import Warehouse
from wagelake.sources import tables as source_tables


@pytest.fixture
def data_dir(tmp_path):
    export = [
        employee(1),
        employee(2),
        employee(3, deptid=2, salary=50_000),
        employee(4, hiredate=None),
    ]
    write_tables(
        tmp_path,
        raw_employees=export,
        raw_departments=DEPARTMENTS,
        raw_managers=MANAGERS,
    )
    return tmp_path


@pytest.fixture
def start(warehouse, data_dir):
    return lambda **options: load_new_deliveries(warehouse, str(data_dir), **options)


def published(warehouse) -> dict[int, tuple]:
    """Return each employee's department, salary and delivery, asserting that both sinks match."""
    lake_rows = sorted(
        warehouse.lake.read()
        .select("employeeid", "dept", "salary", "last_run")
        .collect()
    )
    profiles_df = warehouse.profiles.read().select(
        "EmployeeID", "DeptID", "Salary", "LastRun"
    )
    assert lake_rows == sorted(profiles_df.collect())
    return {row[0]: tuple(row[1:]) for row in lake_rows}


def snapshot_sinks(warehouse) -> list:
    """Return the rows of every sink, excluding write timestamps, and the lake's catalog partitions."""
    tables = (
        warehouse.lake,
        warehouse.profiles,
        warehouse.quarantine,
        warehouse.refused,
    )
    sink_dfs = (
        table.read().drop("written_at", "quarantined_at", "refused_at")
        for table in tables
    )
    return [
        *(sorted(df.collect(), key=str) for df in sink_dfs),
        warehouse.lake.partitions(),
    ]


def list_sink_files(warehouse) -> set:
    return (
        list_data_files(warehouse.lake)
        | list_data_files(warehouse.profiles)
        | list_data_files(warehouse.quarantine)
    )


def test_deliveries_merge_and_rejected_delivery_does_not_block_others(
    warehouse, data_dir, start
):
    assert start() == {"export": "published"}
    null_partition_files = list_data_files(
        warehouse.lake, "year=__HIVE_DEFAULT_PARTITION__"
    )

    write_delivery(
        data_dir, 2, employee(3, salary=55_000), employee(5), employee(2, salary=None)
    )
    write_delivery(data_dir, 3, employee(1, salary=1), employee(6, salary=-1))
    assert start() == {"updates-2": "published", "updates-3": "refused"}
    late_file = write_delivery(data_dir, 1, employee(3, deptid=3), employee(7))
    start()

    assert published(warehouse) == {
        1: ("1", 80_000, None),
        2: ("1", 80_000, None),
        3: ("1", 55_000, 2),
        4: ("1", 80_000, None),
        5: ("1", 80_000, 2),
        7: ("1", 80_000, 1),
    }
    assert warehouse.lake.partitions() == {("2024", "3", "1"), (None, None, "1")}
    assert (
        list_data_files(warehouse.lake, "year=__HIVE_DEFAULT_PARTITION__")
        == null_partition_files
    )
    assert warehouse.quarantine.read().select("run", "employeeid").collect() == [
        ("updates-2", 2)
    ]
    assert warehouse.refused.partitions() == {("updates-3",)}

    sink_files = list_sink_files(warehouse)
    metric_files = list_data_files(warehouse.metrics)
    assert start() == {} and list_data_files(warehouse.metrics) == metric_files
    late_file.write_bytes(late_file.read_bytes())
    assert start() == {}
    assert (
        list_sink_files(warehouse) == sink_files
        and catalog.source_rows(warehouse) == 11
    )


def test_progress_is_committed_only_after_both_sinks_are_written(warehouse, start):
    with stopping_at(deliveries, "as_lake_rows"):
        start()
    assert (warehouse.profiles.read().count(), warehouse.lake.read().count()) == (4, 0)
    start()
    assert published(warehouse).keys() == {1, 2, 3, 4}
    assert warehouse.history.versions.read().count() == 4


def test_deliveries_split_across_two_loads_match_single_load(
    spark, warehouse, data_dir, start
):
    add_file(data_dir, "raw_employees", [employee(9, salary=None)])
    write_delivery(data_dir, 1, employee(10, salary=40_000), employee(11, salary=0))
    write_delivery(
        data_dir,
        2,
        employee(1, deptid=3),
        employee(20, deptid=6),
        employee(21, salary=0),
        employee(30),
    )
    write_delivery(data_dir, 3, employee(30, salary=1))
    start()
    assert published(warehouse)[1] == ("3", 80_000, 2)

    add_file(
        data_dir,
        "raw_employees",
        [employee(7, salary=99_000), employee(8, salary=None)],
    )
    write_delivery(data_dir, 1, employee(12, salary=60_000))
    write_delivery(data_dir, 2, employee(20))
    assert start() == {
        "export": "published",
        "updates-1": "published",
        "updates-2": "refused",
    }

    single_load_warehouse = Warehouse.scratch(spark)
    load_new_deliveries(single_load_warehouse, str(data_dir))
    assert snapshot_sinks(warehouse) == snapshot_sinks(single_load_warehouse)
    max_title_salaries = dict(
        warehouse.lake.read().select("employeeid", "highesttitlesalary").collect()
    )
    assert max_title_salaries == dict.fromkeys([1, 2, 3, 4, 7], 99_000) | {
        10: 60_000,
        12: 60_000,
        30: 1,
    }
    quarantined = dict(
        warehouse.quarantine.read().select("employeeid", "run").collect()
    )
    assert quarantined == {8: "export", 9: "export", 11: "updates-1"}
    gate_results = dict(
        warehouse.outcomes.read().select("run", "gate_passed").collect()
    )
    assert (gate_results["updates-2"], gate_results["updates-2-attempt-2"]) == (
        True,
        False,
    )
    failures_df = warehouse.metrics.read().filter("metric = 'numFailedTasks'")
    assert [row.run for row in failures_df.collect()] == ["updates-2-attempt-2"]


def test_reprocesses_only_modified_csv_deliveries(
    warehouse, data_dir, start, monkeypatch
):
    # Disable explicit file paths in the scan to exercise the selection logic used for thousands of files.
    monkeypatch.setattr(source_tables, "_MOST_NAMED_FILES", 0)

    def write_updates_csv(*updates: tuple[int | str, dict]) -> None:
        rows = [
            {"line_id": i, "delivery": delivery, "exported_at": None} | row
            for i, (delivery, row) in enumerate(updates)
        ]
        write_landing_csv(data_dir / "employee_updates.csv" / "week 1.csv", *rows)

    write_landing_csv(
        data_dir / "raw_employees.csv" / "all.csv", employee(1), employee(2)
    )
    later_update = (2, employee(2, salary=2))
    write_updates_csv(
        (1, employee(1, salary=-1)),
        (1, employee(2, salary=1)),
        later_update,
        (3, employee(3)),
        ("?", employee(4)),
    )
    assert list(start(file_format="csv").values()) == [
        "published",
        "refused",
        "published",
        "published",
    ]
    (malformed_row,) = warehouse.unreadable.read().collect()
    assert malformed_row.line.startswith(
        "4,?,,4,"
    ) and malformed_row.file_name.endswith("1.csv")

    write_updates_csv(
        (1, employee(1, salary=1)), (1, employee(2, salary=1)), later_update
    )
    assert start(file_format="csv") == {
        "updates-1": "published",
        "updates-3": "removed",
    }
    assert published(warehouse) == {1: ("1", 1, 1), 2: ("1", 2, 2)}
    assert warehouse.refused.partitions() == set()


def test_interrupted_load_is_rolled_back_when_source_file_is_reverted(
    warehouse, data_dir, start
):
    delivery_file = write_delivery(data_dir, 1, employee(1, salary=1), employee(5))
    start()
    baseline = snapshot_sinks(warehouse)
    original_bytes = delivery_file.read_bytes()
    write_delivery(data_dir, 1, employee(2, salary=2), employee(6)).replace(
        delivery_file
    )
    with stopping_at(History, "record"):
        start()
    assert published(warehouse).keys() == {1, 2, 3, 4, 6}
    delivery_file.write_bytes(original_bytes)
    assert start() == {} and snapshot_sinks(warehouse) == baseline


def test_withdraw_recovers_from_failure_and_rolls_back_delivery(
    spark, warehouse, data_dir, start
):
    write_delivery(data_dir, 1, employee(2, salary=1))
    write_delivery(data_dir, 3, employee(3, salary=3, deptid=6))
    start()
    baseline = snapshot_sinks(warehouse)
    baseline_lake_rows = sorted(warehouse.lake.read().collect())
    write_delivery(
        data_dir,
        2,
        employee(1, deptid=3),
        employee(2),
        employee(3),
        employee(5, deptid=3),
        employee(6, salary=0),
    )
    start()
    unaffected_files = list_data_files(warehouse.quarantine) | list_data_files(
        warehouse.lake, "year=2024/month=3/dept=6"
    )

    with stopping_at(deliveries, "as_lake_rows"):
        withdraw(warehouse, 2)
    assert dict(withdraw(warehouse, 2).collect()) == {
        1: "restored",
        2: "restored",
        3: "superseded",
        5: "removed",
    }
    lake, profiles, quarantine, _, partitions = snapshot_sinks(warehouse)
    assert [lake, profiles, partitions] == [
        baseline[0],
        baseline[1],
        baseline[-1],
    ] and len(quarantine) == 1
    assert sorted(warehouse.lake.read().collect()) == baseline_lake_rows

    files_before = list_sink_files(warehouse)
    assert (
        withdraw(warehouse, 2).isEmpty()
        and withdraw(warehouse, 8).isEmpty()
        and start() == {}
    )
    assert unaffected_files < files_before == list_sink_files(warehouse)


def test_withdraw_does_not_restore_erased_employees(spark, warehouse, data_dir, start):
    write_delivery(data_dir, 1, employee(1, salary=1), employee(2, salary=1))
    start()
    request = {
        "employeeid": 1,
        "requested_at": datetime(2026, 1, 1),
        "status": "PENDING",
    }
    erasure.register_erasure_requests(
        warehouse, make_df(spark, [request], "erasure_requests")
    )
    erasure.process_erasure_requests(warehouse)
    assert withdraw(warehouse, 1).collect() == [(2, "restored")]
    assert published(warehouse).keys() == {2, 3, 4}


def test_reprocessed_and_new_deliveries_do_not_restore_erased_employees(
    spark, warehouse, data_dir, start
):
    def request_erasure(employeeid: int) -> None:
        request = {
            "employeeid": employeeid,
            "requested_at": datetime(2026, 1, 1),
            "status": "PENDING",
        }
        erasure.register_erasure_requests(
            warehouse, make_df(spark, [request], "erasure_requests")
        )

    start()
    request_erasure(1)
    erasure.process_erasure_requests(warehouse)
    request_erasure(2)
    add_file(data_dir, "raw_employees", [employee(5)])
    write_delivery(data_dir, 1, employee(1, salary=1))
    assert start() == {"export": "published", "updates-1": "published"}
    assert published(warehouse).keys() == {2, 3, 4, 5}

    files_before = list_sink_files(warehouse)
    write_delivery(data_dir, 2, employee(1, salary=2))
    assert (
        start() == {"updates-2": "published"}
        and list_sink_files(warehouse) == files_before
    )
    assert warehouse.history.versions.read().filter("employeeid = 1").isEmpty()
