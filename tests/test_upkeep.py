"""Tests for table maintenance: erasure, repairs, compaction and retention."""

import shutil
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.faults import list_data_files, stopping_at
from tests.tables import DEPARTMENTS, MANAGERS, employee, make_df
from wagelake.plans.loading.batch import Inputs, run_load
from wagelake.plans.upkeep import erasure, lake, privacy
from wagelake.sinks.merge import upsert
from wagelake.sinks.store import KeyedStore
from wagelake.sinks.warehouse import Warehouse

EXPORT = [
    employee(1),
    employee(2),
    employee(3, deptid=2),
    employee(4, deptid=3),
    employee(5, salary=None),
]


@pytest.fixture
def loaded(spark, warehouse) -> Warehouse:
    inputs = Inputs(
        make_df(spark, EXPORT, "raw_employees"),
        make_df(spark, DEPARTMENTS, "raw_departments"),
        make_df(spark, MANAGERS, "raw_managers"),
    )
    run_load(inputs, warehouse, "first")
    return warehouse


def requests(spark, **ids_by_status: list[int]):
    rows = [
        {
            "employeeid": employee_id,
            "requested_at": datetime(2026, 1, 1),
            "status": status,
        }
        for status, employee_ids in ids_by_status.items()
        for employee_id in employee_ids
    ]
    return make_df(spark, rows, "erasure_requests")


def ids(table) -> list[int]:
    return sorted(row[0] for row in table.read().select("employeeid").collect())


def test_erasure_resumes_after_crash_and_deletes_rows_from_disk(spark, loaded):
    requests_df = requests(spark, PENDING=[1, 3, 99], REJECTED=[2])
    untouched_files = list_data_files(loaded.lake, "year=2024/month=3/dept=3")
    erasure.register_erasure_requests(loaded, requests_df)
    with stopping_at(KeyedStore, "delete"):
        erasure.process_erasure_requests(loaded)
    assert (
        erasure.request_table(loaded)
        .read()
        .filter(F.col("status") == "PENDING")
        .count()
        == 3
    )

    assert erasure.process_erasure_requests(loaded) == 3
    assert ids(loaded.lake) == ids(loaded.profiles) == [2, 4]
    on_disk_df = spark.read.parquet(*map(str, list_data_files(loaded.lake)))
    assert sorted(row.employeeid for row in on_disk_df.collect()) == [2, 4]
    assert list_data_files(loaded.lake, "year=2024/month=3/dept=3") == untouched_files

    receipts_df = (
        erasure.receipt_table(loaded)
        .read()
        .select("employeeid", "lake_rows_removed", "items_removed")
    )
    assert sorted(receipts_df.collect()) == [(1, 1, 1), (3, 1, 1), (99, 0, 0)]
    erasure.register_erasure_requests(loaded, requests_df)
    assert erasure.process_erasure_requests(loaded) == 0


def read_ids_from_files(warehouse) -> set[int]:
    """Return the employee IDs in all lake and profile store files, including retired and staged files."""
    root = Path(urlparse(warehouse.root.path).path)
    files = [
        file
        for table in ("employees*", "profiles")
        for file in root.glob(f"{table}/**/part-*")
    ]
    tables = (pq.ParquetFile(file).read() for file in files)
    columns = (
        table[name]
        for table in tables
        for name in table.column_names
        if name.lower() == "employeeid"
    )
    return {employee_id for column in columns for employee_id in column.to_pylist()}


@pytest.mark.parametrize("stopped", [False, True])
def test_erasure_after_compaction_removes_employee_from_all_files(
    spark, loaded, stopped
):
    if stopped:
        with stopping_at(Warehouse, "empty_retired"):
            lake.compact(loaded)
    else:
        lake.compact(loaded)
    store = loaded.profiles
    store.put(
        make_df(
            spark,
            [store.read().filter("EmployeeID = 1").first().asDict()],
            store.layout.data_schema,
        )
    )
    erasure.register_erasure_requests(loaded, requests(spark, PENDING=[1]))
    assert erasure.process_erasure_requests(loaded) == 1
    assert read_ids_from_files(loaded) == {2, 3, 4}


def test_repairs_are_idempotent_and_rewrite_only_affected_partitions(spark, odd_dir):
    table = lake.create_scratch_warehouse(spark, odd_dir).lake
    untouched_files = list_data_files(table, "year=2024/month=2/dept=2")
    assert privacy.remask(table)
    assert list_data_files(table, "year=2024/month=2/dept=2") == untouched_files
    assert all(row.passed for row in privacy.audit_masking(table.read()).collect())

    assert not lake.deduplicate(table).isEmpty()
    assert len(set(ids(table))) == len(ids(table))
    files = list_data_files(table)
    assert not privacy.remask(table)
    assert lake.deduplicate(table).isEmpty()
    assert list_data_files(table) == files


def test_compaction_preserves_rows_and_splits_only_large_partitions(spark, odd_dir):
    warehouse = lake.create_scratch_warehouse(spark, odd_dir)
    original_df = warehouse.lake.read().drop("dept")
    expected = original_df.collect()
    retired_table = warehouse.lake
    compacted_table = lake.compact(warehouse, ["year"], rows_per_file=60)
    assert_same_rows(
        spark.table(compacted_table.name).select(*original_df.columns).collect(),
        expected,
    )
    assert not list_data_files(retired_table)
    assert len(list_data_files(compacted_table, "year=2024")) == 1
    assert 1 < len(list_data_files(compacted_table, "year=2025")) <= 3


def test_compacted_lake_can_be_reopened_and_accepts_upserts(spark, loaded):
    lake.compact(loaded, ["year"])
    reopened_table = Warehouse(spark, loaded.root.path, f"{loaded.database}_again").lake
    assert reopened_table.layout.partition_by == ("year",)
    new_hire_df = (
        reopened_table.read()
        .filter(F.col("employeeid") == 1)
        .withColumn("employeeid", F.lit(9))
    )
    upsert(
        reopened_table,
        make_df(spark, [new_hire_df.first().asDict()], reopened_table.layout.schema),
        ["employeeid"],
    )
    assert ids(reopened_table) == [1, 2, 3, 4, 9]
