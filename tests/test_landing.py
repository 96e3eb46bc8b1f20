"""Tests for landing folder catalog registration, malformed lines and schema drift."""

from datetime import datetime

import pytest

from tests.tables import (
    BOM,
    DEPARTMENTS,
    HEADER,
    MANAGERS,
    csv_line,
    employee,
    make_df,
    write_landing_csv,
    write_tables,
)
from wagelake import schemas
from wagelake.plans.loading.batch import Inputs, LoadReport, run_load
from wagelake.plans.loading.conforming import conform_files, count_outcomes_by_file
from wagelake.plans.loading.reload import load_changed_files
from wagelake.plans.quality.verification import verify
from wagelake.plans.upkeep import erasure
from wagelake.sinks import catalog
from wagelake.sinks.warehouse import Warehouse
from wagelake.sources.landing import read_lines
from wagelake.sources.tables import LINES, Source


@pytest.fixture
def lookups(tmp_path) -> list[Source]:
    data_dir = write_tables(
        tmp_path / "data", raw_departments=DEPARTMENTS, raw_managers=MANAGERS
    )
    return [
        Source.in_directory(data_dir, name)
        for name in ("raw_departments", "raw_managers")
    ]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "it's landed").mkdir()
    return tmp_path / "it's landed"


def view(warehouse) -> tuple[int, int]:
    counts = dict(
        warehouse.spark.table(f"{warehouse.database}.v_etl_reconciliation").collect()
    )
    return counts["raw_employees"], counts["employees_parquet"]


def test_reloads_and_rejected_runs_do_not_inflate_source_count(
    warehouse, folder, lookups
):
    def reload() -> str:
        return load_changed_files(
            warehouse, Source("raw_employees", str(folder), "csv"), *lookups
        )

    employees = list(map(employee, range(1, 20)))
    write_landing_csv(
        folder / "north" / "staff.csv", employee(0, salary=None), *employees
    )
    assert (reload(), view(warehouse)) == ("committed", (20, 19))
    write_landing_csv(folder / "north" / "staff.csv", employee(0), *employees)
    assert reload() == "committed"
    assert verify(warehouse).collect() == [(20, 20, 1, 0, 20, 0, True)]

    write_landing_csv(folder / "south.csv", employee(30), employee(31, salary=-1))
    assert view(warehouse) == (22, 20)
    assert [reload(), reload()] == ["refused", "refused"]
    assert verify(warehouse).select("source_rows", "passed").collect() == [(22, False)]


def test_reloading_corrected_file_does_not_restore_erased_employee(
    spark, warehouse, folder, lookups
):
    source = Source("raw_employees", str(folder), "csv")
    write_landing_csv(folder / "staff.csv", employee(1), employee(2))
    load_changed_files(warehouse, source, *lookups)
    request = {
        "employeeid": 1,
        "requested_at": datetime(2026, 1, 1),
        "status": "PENDING",
    }
    erasure.register_erasure_requests(
        warehouse, make_df(spark, [request], "erasure_requests")
    )
    erasure.process_erasure_requests(warehouse)

    write_landing_csv(folder / "staff.csv", employee(1), employee(2, salary=2))
    assert load_changed_files(warehouse, source, *lookups) == "committed"
    for sink in (warehouse.lake, warehouse.profiles):
        assert sink.read().select("employeeid", "salary").collect() == [(2, 2)]


def test_catalog_reflects_current_raw_files_before_any_load_and_in_later_session(
    spark, warehouse, folder, lookups
):
    with pytest.raises(FileNotFoundError, match="does not know its source"):
        catalog.open_catalog(warehouse)
    # Synthetic test data with deliberately malformed lines.
    lines = [
        BOM + "Any,Header",
        csv_line(employee(1, firstname=' "Q')),
        " \t",
        "7.0,cut",
        ",",
        HEADER,
        "# 5",
    ]
    for name in ("site.csv", "site.CSV", "site.csv.bak"):
        (folder / name).write_text("\n".join(lines))
    source = Source("raw_employees", str(folder), LINES)
    catalog.publish_sources(warehouse, [source, *lookups])

    catalog_df = spark.table(f"{warehouse.database}.raw_employees")
    assert (
        catalog_df.columns == schemas.EMPLOYEE.names
        and catalog_df.collect() == source.read(spark).collect()
    )
    assert view(warehouse) == (5, 0)
    write_landing_csv(folder / "site.csv", employee(1))
    write_landing_csv(folder / "deep" / "er" / "more.csv", employee(2, deptid=2))
    assert view(warehouse) == (2, 0)

    reopened = Warehouse(spark, warehouse.root.path, f"{warehouse.database}_later")
    catalog.open_catalog(reopened)
    join_sql = f"{reopened.database}.raw_employees JOIN {reopened.database}.raw_departments USING (deptid)"
    assert (
        view(reopened) == (2, 0)
        and spark.sql(f"SELECT sum(maxsalaryrange) FROM {join_sql}").first()[0]
        == 160_000
    )


@pytest.mark.parametrize("name", ["raw_employees", "staff"])
def test_source_can_be_catalog_table(spark, warehouse, name):
    table = f"{warehouse.database}.{name}"
    employees_df = make_df(spark, [employee(1)], "raw_employees")
    employees_df.write.saveAsTable(table)
    catalog.publish_sources(warehouse, [Source("raw_employees", table, "table")])
    employees_df.write.insertInto(table)
    assert view(warehouse) == (2, 0)


def test_unreadable_lines_are_counted_and_stored_with_file_name(
    spark, warehouse, folder, lookups
):
    def load() -> LoadReport:
        return run_load(
            Inputs.of(spark, Source("raw_employees", str(folder), "csv"), *lookups),
            warehouse,
            "sites",
        )

    # Synthetic test data with deliberately malformed lines.
    bad_rows = [employee("7x"), employee(2, salary="N/A")]
    write_landing_csv(folder / "a.csv", employee(1), employee(None), bad_rows[0])
    write_landing_csv(folder / "b.csv", bad_rows[1])
    assert load() == LoadReport("sites", published=1, quarantined=1, unreadable=2)
    stored = sorted(
        (row.file_name[-5:], row.line, row.reason)
        for row in warehouse.unreadable.read().collect()
    )
    assert stored == [
        ("a.csv", csv_line(bad_rows[0]), "unreadable_id"),
        ("b.csv", csv_line(bad_rows[1]), "malformed"),
    ]
    assert (
        warehouse.metrics.read().filter("metric = 'UnreadableLineCount'").first().value
        == 2
    )

    write_landing_csv(folder / "a.csv", employee(1), employee(7))
    write_landing_csv(folder / "b.csv", employee(2))
    assert load() == LoadReport("sites", 3, 0) and warehouse.unreadable.read().isEmpty()


def test_conform_files_handles_schema_drift_and_is_idempotent(
    spark, warehouse, folder, tmp_path
):
    quoted_row = employee(1, firstname=' "Q" \\', city=None)
    write_landing_csv(
        folder / "swapped.csv",
        dict(reversed((quoted_row | {"salary": "80000.00", "Note": "x"}).items())),
    )
    # Synthetic test data with deliberately malformed lines.
    lines = [
        HEADER,
        csv_line(employee("2.5")),
        HEADER,
        "",
        "3,cut",
        csv_line(employee(None)),
    ]
    (folder / "broken.csv").write_text("\n".join(lines))
    (folder / "nameless.csv").write_text("a,b\n1,2")
    (folder / "short.csv").write_text(f"{BOM}SALARY,EmployeeID,salary\n5,-4.0,N/A")

    for _ in range(2):
        outcomes_df = conform_files(
            read_lines(spark, str(folder)), warehouse, "sites", str(tmp_path / "out")
        )
    assert [
        row[:2]
        for row in count_outcomes_by_file(outcomes_df).filter("lines = 1").collect()
    ] == [
        *(
            ("broken.csv", outcome)
            for outcome in ("bad_number", "conformed", "ragged", "repeated_header")
        ),
        ("nameless.csv", "no_id_column"),
        ("short.csv", "conformed"),
        ("swapped.csv", "conformed"),
    ]
    loaded_rows = (
        Source("raw_employees", str(tmp_path / "out"), "csv")
        .read(spark)
        .orderBy("employeeid")
        .collect()
    )
    partial_row = dict.fromkeys(quoted_row) | {"employeeid": -4, "salary": 5}
    assert [row.asDict() for row in loaded_rows] == [
        employee(None),
        partial_row,
        quoted_row,
    ]
    assert sorted(
        warehouse.unreadable.read()
        .select("file_name", "line_no", "line", "reason")
        .collect()
    ) == [
        ("broken.csv", 2, lines[1], "bad_number"),
        ("broken.csv", 3, HEADER, "repeated_header"),
        ("broken.csv", 5, "3,cut", "ragged"),
        ("nameless.csv", 2, "1,2", "no_id_column"),
    ]
