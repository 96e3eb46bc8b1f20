"""Tests for rolling back deliveries when other jobs also write to the sinks, and for sealing version history."""

import pytest

from tests.faults import stopping_at
from tests.tables import (
    DEPARTMENTS,
    MANAGERS,
    write_delivery,
    employee,
    make_df,
    write_tables,
)
from tests.test_deliveries import published, list_sink_files
from wagelake import cli
from wagelake.plans.loading.batch import MERGE, Inputs, run_load
from wagelake.plans.loading.deliveries import load_new_deliveries, seal, withdraw
from wagelake.plans.loading.replay import replay
from wagelake.sinks.catalog import UPDATES
from wagelake.sinks.history import History
from wagelake.sinks.warehouse import VERSION_TABLE
from wagelake.sources.tables import read_table


@pytest.fixture
def data_dir(tmp_path):
    export = [employee(employee_id, salary=100) for employee_id in (1, 2, 3)]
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


def make_employees_with_salary(salary: int, *employee_ids: int) -> list[dict]:
    return [employee(employee_id, salary=salary) for employee_id in employee_ids]


def get_published_salaries(warehouse) -> dict[int, float]:
    return {
        employee_id: salary
        for employee_id, (_, salary, _) in published(warehouse).items()
    }


def merge(warehouse, employees: list[dict]) -> None:
    tables = {
        "raw_employees": employees,
        "raw_departments": DEPARTMENTS,
        "raw_managers": MANAGERS,
    }
    inputs = Inputs(
        *(make_df(warehouse.spark, rows, name) for name, rows in tables.items())
    )
    run_load(inputs, warehouse, "by-hand", mode=MERGE)


def test_withdraw_fully_restores_rows_that_predate_version_history(
    warehouse, data_dir, start
):
    def collect_sink_rows() -> list:
        return [
            sorted(sink.read().drop("written_at").collect())
            for sink in (warehouse.lake, warehouse.profiles)
        ]

    merge(
        warehouse,
        [
            employee(1),
            employee(2, deptid=2, salary=9, hiredate=None, city=None, managerid=None),
        ],
    )
    rows_before = collect_sink_rows()
    assert not warehouse.has(VERSION_TABLE)

    write_delivery(data_dir, 1, *make_employees_with_salary(1, 1, 2, 3))
    with stopping_at(History, "record"):
        start(tables=[UPDATES])
    assert seal(warehouse, 1) == [] and collect_sink_rows() == rows_before
    start(tables=[UPDATES])
    assert get_published_salaries(warehouse) == {1: 1, 2: 1, 3: 1}
    assert dict(withdraw(warehouse, 1).collect()) == {
        1: "restored",
        2: "restored",
        3: "removed",
    }
    assert collect_sink_rows() == rows_before


def test_batch_load_supersedes_earlier_deliveries_but_not_later_ones(
    warehouse, data_dir, start
):
    write_delivery(data_dir, 1, *make_employees_with_salary(1, 1, 2))
    start()
    merge(warehouse, make_employees_with_salary(50, 1, 4, 5))
    write_delivery(data_dir, 1, *make_employees_with_salary(1, 5))
    write_delivery(data_dir, 2, *make_employees_with_salary(2, 1, 4))
    start()
    assert get_published_salaries(warehouse) == {1: 2, 2: 1, 3: 100, 4: 2, 5: 50}

    assert dict(withdraw(warehouse, 2).collect()) == {1: "restored", 4: "restored"}
    assert dict(withdraw(warehouse, 1).collect()) == {
        1: "superseded",
        2: "restored",
        5: "superseded",
    }
    assert get_published_salaries(warehouse) == {1: 50, 2: 100, 3: 100, 4: 50, 5: 50}


def test_rebuild_preserves_delivery_precedence_and_later_rejection_loses_no_rows(
    spark, warehouse, data_dir, start
):
    write_delivery(data_dir, 1, *make_employees_with_salary(1, 1))
    write_delivery(data_dir, 2, *make_employees_with_salary(2, 1))
    start()
    replay(
        Inputs.from_directory(spark, str(data_dir)),
        read_table(spark, str(data_dir), UPDATES),
        warehouse,
        "replay",
    )
    assert warehouse.history.versions.read().count() == 3 and start() == {}
    with pytest.raises(ValueError, match="sealed"):
        withdraw(warehouse, 2)

    write_delivery(data_dir, 1, *make_employees_with_salary(1, 2))
    write_delivery(data_dir, 3, *make_employees_with_salary(3, 3))
    start()
    assert get_published_salaries(warehouse) == {1: 2, 2: 1, 3: 3}
    write_delivery(data_dir, 3, *make_employees_with_salary(-1, 4))
    assert start() == {"updates-3": "refused"}
    assert get_published_salaries(warehouse) == {1: 2, 2: 1, 3: 100}


def test_seal_keeps_one_sealed_version_per_employee_and_supports_later_loads(
    spark, warehouse, data_dir, start
):
    write_delivery(data_dir, 1, *make_employees_with_salary(1, 1, 2))
    rejected_file = write_delivery(data_dir, 2, *make_employees_with_salary(-1, 1))
    write_delivery(data_dir, 3, *make_employees_with_salary(3, 1))
    write_delivery(data_dir, 4, *make_employees_with_salary(4, 1, 3))
    start()
    files_before = list_sink_files(warehouse)
    assert seal(warehouse, 3) == ["export", "updates-1", "updates-3"]
    versions_df = warehouse.history.versions.read().select("employeeid", "salary")
    assert sorted(versions_df.collect()) == [(1, 3), (1, 4), (2, 1), (3, 4), (3, 100)]
    assert (
        seal(warehouse, 3) == []
        and start() == {}
        and list_sink_files(warehouse) == files_before
    )

    cli_args = ["--warehouse", warehouse.root.path, "--database", warehouse.database]
    exit_codes = [
        cli.run(spark, cli.build_parser().parse_args([cmd, "1", *cli_args]))
        for cmd in ("seal", "withdraw")
    ]
    assert exit_codes == [0, 1]

    write_delivery(data_dir, 2, *make_employees_with_salary(2, 1, 2)).replace(
        rejected_file
    )
    assert start() == {"updates-2": "published"}
    withdraw(warehouse, 4)
    assert published(warehouse) == {1: ("1", 3, 3), 2: ("1", 2, 2), 3: ("1", 100, None)}


@pytest.mark.parametrize("step", ["record", "retire", "drop_fallen"])
def test_interrupted_seal_completes_on_retry(warehouse, data_dir, start, step):
    write_delivery(data_dir, 1, *make_employees_with_salary(1, 1))
    start()
    with stopping_at(History, step):
        seal(warehouse, 1)
    seal(warehouse, 1)
    assert get_published_salaries(warehouse) == {1: 1, 2: 100, 3: 100}
    assert warehouse.history.versions.read().count() == 3
