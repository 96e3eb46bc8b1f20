"""Tests for maintenance of published warehouses: rejected data expiry, dimension refresh and lake repair."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.faults import list_data_files, get_local_path, staging, stopping_at
from tests.tables import DEPARTMENTS, MANAGERS, employee, make_df, write_tables
from wagelake.plans.loading.batch import Inputs, run_load
from wagelake.plans.loading.deliveries import load_new_deliveries
from wagelake.plans.upkeep import erasure
from wagelake.plans.upkeep.refresh import RefreshReport, refresh_dimensions
from wagelake.plans.upkeep.repair import repair_lake
from wagelake.sinks.store import KeyedStore
from wagelake.sinks.table import PartitionedTable
from wagelake.sinks.warehouse import Warehouse

EXPORT = [
    employee(1),
    employee(2, managerid=11),
    employee(3, deptid=2, city=None, salary=50_000),
    employee(4, deptid=2, salary=50_000),
    employee(5, deptid=3, hiredate=None, managerid=99),
    employee(6, deptid=6),
]


def load(spark, warehouse, departments=DEPARTMENTS, managers=MANAGERS) -> Warehouse:
    run_load(
        Inputs(
            make_df(spark, EXPORT, "raw_employees"),
            *make_lookup_dfs(spark, departments, managers),
        ),
        warehouse,
        "first",
    )
    return warehouse


def make_lookup_dfs(spark, departments, managers) -> tuple:
    return make_df(spark, departments, "raw_departments"), make_df(
        spark, managers, "raw_managers"
    )


def collect_catalog_table(warehouse, table: str) -> list:
    return sorted(
        warehouse.spark.table(f"{warehouse.database}.{table}")
        .drop("written_at", "segment")
        .collect()
    )


def request_erasure(spark, warehouse, **id_by_status: int) -> None:
    rows = [
        {
            "employeeid": employeeid,
            "requested_at": datetime(2026, 1, 1),
            "status": status,
        }
        for status, employeeid in id_by_status.items()
    ]
    erasure.register_erasure_requests(
        warehouse, make_df(spark, rows, "erasure_requests")
    )


def test_refresh_matches_full_load_and_rewrites_only_changed_data(spark, warehouse):
    departments = [
        row | {"maxsalaryrange": 40_000} if row["deptid"] == 2 else row
        for row in DEPARTMENTS
    ]
    managers = [
        row | {"isactive": "True"} if row["managerid"] == 11 else row
        for row in MANAGERS
    ]
    load(spark, warehouse)
    files_before = list_data_files(warehouse.lake) | list_data_files(warehouse.profiles)
    assert refresh_dimensions(
        warehouse, *make_lookup_dfs(spark, DEPARTMENTS, MANAGERS)
    ) == RefreshReport(0, 0)
    assert (
        list_data_files(warehouse.lake) | list_data_files(warehouse.profiles)
        == files_before
    )

    with stopping_at(KeyedStore, "put"):
        refresh_dimensions(warehouse, *make_lookup_dfs(spark, departments, managers))
    assert refresh_dimensions(
        warehouse, *make_lookup_dfs(spark, departments, managers)
    ) == RefreshReport(0, 3)
    assert (
        len(
            files_before
            - list_data_files(warehouse.lake)
            - list_data_files(warehouse.profiles)
        )
        == 2
    )
    fresh_warehouse = load(spark, Warehouse.scratch(spark), departments, managers)
    assert all(
        collect_catalog_table(warehouse, table)
        == collect_catalog_table(fresh_warehouse, table)
        for table in ("employees", "profiles")
    )


def test_refresh_shuffles_lake_rows_once(spark, warehouse, large_input_plans):
    managers = [
        row | {"isactive": "True"} if row["managerid"] == 11 else row
        for row in MANAGERS
    ]
    load(spark, warehouse)
    with staging(plans := {}):
        refresh_dimensions(warehouse, *make_lookup_dfs(spark, DEPARTMENTS, managers))
    plan_above_scan = plans["employees"].partition("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1 and "Join" not in plan_above_scan
    fresh_warehouse = load(spark, Warehouse.scratch(spark), DEPARTMENTS, managers)
    assert collect_catalog_table(warehouse, "employees") == collect_catalog_table(
        fresh_warehouse, "employees"
    )


def test_repair_recovers_from_failure_and_restores_full_rows_except_erased_employees(
    spark, warehouse
):
    lake = load(spark, warehouse).lake
    expected = [
        row
        for row in collect_catalog_table(warehouse, "employees")
        if row.employeeid != 4
    ]
    # Simulate data loss: a partition missing a row, a dropped partition, and one whose files were deleted.
    lake.replace(
        lake.read().filter(F.col("employeeid") == 1), within=[("2024", "3", "2")]
    )
    shutil.rmtree(get_local_path(lake) / "year=__HIVE_DEFAULT_PARTITION__")
    request_erasure(spark, warehouse, COMPLETED=4, REJECTED=3)
    unaffected_files = list_data_files(
        lake, "year=2024/month=3/dept=6"
    ) | list_data_files(warehouse.profiles)

    with stopping_at(PartitionedTable, "drop_partitions"):
        repair_lake(warehouse)
    report = repair_lake(warehouse)
    assert (report.restored, report.still_absent) == (0, {"erased": 1})
    assert collect_catalog_table(warehouse, "employees") == expected
    assert unaffected_files < list_data_files(lake) | list_data_files(
        warehouse.profiles
    )
