"""Tests that merges locate existing rows through the lake index and never rely on a stale index."""

from datetime import datetime
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.faults import counting_writes, list_data_files, staging, stopping_at
from tests.tables import DEPARTMENTS, MANAGERS, employee, make_df
from wagelake.metering import metered
from wagelake.operators.enrich import enrich
from wagelake.plans.upkeep import erasure
from wagelake.plans.upkeep.lake import compact
from wagelake.scratch import materialize
from wagelake.sinks import index
from wagelake.sinks.lake import as_lake_rows
from wagelake.sinks.store import KeyedStore
from wagelake.sinks.table import PartitionedTable


def make_lake_rows(spark, run: int, *employees: dict):
    lookups = make_df(spark, DEPARTMENTS, "raw_departments"), make_df(
        spark, MANAGERS, "raw_managers"
    )
    enriched_df = enrich(make_df(spark, list(employees), "raw_employees"), *lookups)
    return materialize(
        as_lake_rows(
            enriched_df.withColumn("last_run", F.lit(run)), datetime(2026, 1, 1)
        )
    )


def get_row_locations(warehouse) -> list[tuple]:
    return sorted(
        warehouse.lake.read().select("employeeid", "dept", "last_run").collect()
    )


@pytest.fixture
def merged(spark, warehouse):
    warehouse.lake_index.merge(
        make_lake_rows(spark, 1, employee(1), employee(2, deptid=2, hiredate=None))
    )
    return warehouse


def test_merge_does_not_read_or_write_unaffected_partitions(
    spark, warehouse, both_plans
):
    other_employees = [
        employee(employee_id, deptid=3) for employee_id in range(10, 1_000)
    ]
    warehouse.lake_index.merge(
        make_lake_rows(spark, 2, employee(1), employee(2), *other_employees),
        newer_wins=True,
    )
    (file,) = list_data_files(warehouse.lake, "year=2024/month=3/dept=3")
    original_bytes = file.read_bytes()
    rows_written = []
    # Corrupt the file so that any read of this partition fails.
    file.write_bytes(b"not Parquet")

    with counting_writes(warehouse, rows_written):
        warehouse.lake_index.merge(
            make_lake_rows(spark, 3, employee(1, deptid=2)), newer_wins=True
        )
    warehouse.lake_index.merge(
        make_lake_rows(spark, 1, employee(1), employee(10), employee(3)),
        newer_wins=True,
    )
    file.write_bytes(original_bytes)
    assert get_row_locations(warehouse)[:4] == [
        (1, "2", 3),
        (2, "1", 2),
        (3, "1", 1),
        (10, "3", 2),
    ]
    assert len(get_row_locations(warehouse)) == 993
    # Three rows are written: the moved row, the row remaining in its old partition, and one index entry.
    assert rows_written == [3]


def test_merge_replaces_duplicates_written_by_another_job(spark, merged):
    merged.lake.replace(make_lake_rows(spark, 2, employee(2, deptid=3)))
    merged.lake_index.merge(make_lake_rows(spark, 3, employee(2)))
    assert get_row_locations(merged) == [(1, "1", 1), (2, "1", 3)]
    assert merged.lake.partitions() == {("2024", "3", "1")}


def test_merge_finds_moved_row_after_failure_between_lake_and_index_writes(
    spark, merged
):
    with stopping_at(KeyedStore, "put"):
        merged.lake_index.merge(make_lake_rows(spark, 2, employee(1, deptid=3)))
    merged.lake_index.merge(make_lake_rows(spark, 3, employee(1, deptid=2)))
    assert get_row_locations(merged) == [(1, "2", 3), (2, "2", 1)]


def test_index_handles_partition_layout_change(spark, merged):
    compact(merged)
    merged.lake_index.merge(make_lake_rows(spark, 2, employee(2)))
    assert get_row_locations(merged) == [(1, "1", 1), (2, "1", 2)]
    assert merged.lake.partitions() == {("2024", "1")}


def test_erasure_deletes_index_entry(spark, merged):
    request = {
        "employeeid": 2,
        "requested_at": datetime(2026, 1, 1),
        "status": "PENDING",
    }
    erasure.register_erasure_requests(
        merged, make_df(spark, [request], "erasure_requests")
    )
    assert erasure.process_erasure_requests(merged) == 1
    on_disk_df = spark.read.parquet(*map(str, list_data_files(merged.lake_index.store)))
    assert [row.employeeid for row in on_disk_df.collect()] == [1]


def test_sparse_merge_rewrites_only_affected_files_once(spark, warehouse, monkeypatch):
    monkeypatch.setattr(index, "_ROWS_PER_SEGMENT", 200)
    employees = [
        employee(employee_id, deptid=1 + employee_id % 3)
        for employee_id in range(6_000)
    ]
    warehouse.lake_index.merge(make_lake_rows(spark, 1, *employees))
    ids_by_file = {
        file: set(pq.ParquetFile(file).read()["employeeid"].to_pylist())
        for file in list_data_files(warehouse.lake)
    }
    assert len(ids_by_file) == 30

    for run, changed_ids in ((2, {0, 1, 2}), (3, {1, 3_000})):
        batch_df = make_lake_rows(
            spark, run, *(employees[employee_id] for employee_id in changed_ids)
        )
        files_before = list_data_files(warehouse.lake)
        with metered(spark) as usage:
            warehouse.lake_index.merge(batch_df)
        rewritten = {file for file, ids in ids_by_file.items() if ids & changed_ids}
        assert {
            file.parent for file in files_before ^ list_data_files(warehouse.lake)
        } == {file.parent for file in rewritten}
        # Beyond the rewritten files' rows, allow only a few index and scratch table rows per change.
        assert (
            0
            < usage.rows_written - sum(len(ids_by_file[file]) for file in rewritten)
            <= 5 * len(changed_ids)
        )
    assert get_row_locations(warehouse)[:4] == [
        (0, "1", 2),
        (1, "2", 3),
        (2, "3", 2),
        (3, "1", 1),
    ]
    assert (
        len(get_row_locations(warehouse))
        == spark.table(warehouse.lake.name).count()
        == 6_000
    )


def test_insert_rewrites_no_files_and_delete_drops_empty_partition(spark, merged):
    files_before = list_data_files(merged.lake, "year=2024")
    merged.lake_index.merge(
        make_lake_rows(spark, 2, employee(3)),
        removed=make_df(spark, [employee(2)], "employeeid long"),
    )
    assert get_row_locations(merged) == [
        (1, "1", 1),
        (3, "1", 2),
    ] and files_before < list_data_files(merged.lake)
    assert merged.lake.partitions() == {("2024", "3", "1")}
    assert sorted(
        row.employeeid for row in merged.lake_index.store.read().collect()
    ) == [1, 3]


@pytest.mark.parametrize("step", ["_move_in", "drop_partitions"])
def test_merge_retry_after_interrupted_swap_does_not_lose_or_duplicate_rows(
    spark, merged, step
):
    batch_df = make_lake_rows(spark, 2, employee(1), employee(2), employee(3))
    with stopping_at(PartitionedTable, step):
        merged.lake_index.merge(batch_df)
    merged.lake_index.merge(batch_df)
    assert get_row_locations(merged) == [(1, "1", 2), (2, "1", 2), (3, "1", 2)]
    assert spark.table(merged.lake.name).count() == 3


def test_small_inserts_are_added_to_file_already_being_rewritten(spark, merged):
    for run in (2, 3):
        merged.lake_index.merge(
            make_lake_rows(spark, run, employee(run * 2 - 3), employee(run * 2 - 1))
        )
    assert get_row_locations(merged) == [
        (1, "1", 2),
        (2, "2", 1),
        (3, "1", 3),
        (5, "1", 3),
    ]
    assert len(list_data_files(merged.lake, "year=2024")) == 1


def test_fully_replaced_file_is_not_scanned(
    spark, merged, configure, large_input_plans
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    with staging(plans := {}):
        merged.lake_index.merge(
            make_lake_rows(spark, 2, employee(1), employee(2, deptid=3))
        )
    assert "/employees/" not in plans["employees"]
    assert get_row_locations(merged) == [(1, "1", 2), (2, "3", 2)]


def test_existing_rows_are_shuffled_by_segment_not_employee_id(
    spark, merged, large_input_plans
):
    merged.lake_index.merge(
        make_lake_rows(spark, 2, employee(1), employee(3), employee(4))
    )
    with staging(plans := {}):
        merged.lake_index.merge(
            make_lake_rows(spark, 3, employee(1), employee(2), employee(3, deptid=3))
        )
    assert "Exchange hashpartitioning(employeeid" not in plans["employees"]
    assert get_row_locations(merged) == [
        (1, "1", 3),
        (2, "1", 3),
        (3, "3", 3),
        (4, "1", 2),
    ]


def test_updated_rows_move_from_large_file_to_single_small_file(spark, warehouse):
    employees = [employee(employee_id, hiredate=None) for employee_id in range(4_000)]
    warehouse.lake_index.merge(make_lake_rows(spark, 1, *employees))
    for run, updates, row_counts in (
        (2, employees[:200], [200, 3_800]),
        (3, employees[100:400], [400, 3_600]),
    ):
        warehouse.lake_index.merge(make_lake_rows(spark, run, *updates))
        assert (
            sorted(
                pq.read_metadata(file).num_rows
                for file in list_data_files(warehouse.lake)
            )
            == row_counts
        )
    assert get_row_locations(warehouse) == [
        (key, "1", 2 if key < 100 else 3 if key < 400 else 1) for key in range(4_000)
    ]


def test_merge_masks_incoming_rows_after_shuffle_without_remasking_existing_rows(
    spark, warehouse, both_plans
):
    for names in ({1: "Ames", 2: "Bell"}, {2: "Cole", 3: None}):
        employees = [
            {"employeeid": key, "lastname": name, "email": name, "deptid": "1"}
            for key, name in names.items()
        ]
        batch_df = make_df(
            spark,
            employees,
            "employeeid long, lastname string, email string, deptid string, hiredate date",
        )
        with staging(plans := {}):
            warehouse.lake_index.merge(
                as_lake_rows(materialize(batch_df), None, masked=False),
                mask=["lastname", "email"],
            )
        assert "sha2" not in plans["employees"].partition("Exchange")[2]
    ames_hash, cole_hash = (sha256(name).hexdigest() for name in (b"Ames", b"Cole"))
    stored_df = warehouse.lake.read().select("employeeid", "lastname", "email")
    assert sorted(stored_df.collect()) == [
        (1, ames_hash, ames_hash),
        (2, cole_hash, cole_hash),
        (3, None, None),
    ]


def test_merge_writes_index_entries_once(spark, merged):
    batch_df = make_lake_rows(
        spark, 2, *(employee(employee_id, deptid=3) for employee_id in range(10, 110))
    )
    with metered(spark) as usage:
        merged.lake_index.merge(batch_df)
    # 100 batch rows plus the full index, which includes the two existing employees.
    assert usage.rows_written == 100 + 102
    assert (
        merged.lake_index.store.read().count() == len(get_row_locations(merged)) == 102
    )
