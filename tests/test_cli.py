"""End-to-end CLI tests that run commands in sequence against a warehouse, as an operator would."""

import json
import uuid
from datetime import datetime

import pytest

from tests.faults import list_data_files, stopping_at
from tests.tables import (
    DEPARTMENTS,
    HEADER,
    MANAGERS,
    add_file,
    write_delivery,
    employee,
    write_landing_csv,
    sha256,
    write_tables,
)
from wagelake import cli
from wagelake.queries import QUERIES
from wagelake.sinks.warehouse import Warehouse
from wagelake.sources.bookmark import Bookmark

EXPORT = [employee(1), employee(2, salary=120_000), employee(3, salary=None)]


@pytest.fixture
def data(tmp_path):
    request = {
        "employeeid": 1,
        "requested_at": datetime(2026, 1, 1),
        "status": "PENDING",
    }
    tables = {
        "raw_departments": DEPARTMENTS,
        "raw_managers": MANAGERS,
        "erasure_requests": [request],
    }
    write_tables(tmp_path / "data", raw_employees=EXPORT, **tables)
    return tmp_path / "data"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}", buckets=4
    )


@pytest.fixture
def command(spark, warehouse):
    def run(*args) -> int:
        warehouse_args = [
            "--warehouse",
            warehouse.root.path,
            "--database",
            warehouse.database,
            "--buckets",
            4,
        ]
        return cli.run(
            spark,
            cli.build_parser().parse_args(list(map(str, [*args, *warehouse_args]))),
        )

    return run


def lookup_args(data_dir) -> list:
    return [
        "--departments",
        data_dir / "raw_departments.parquet",
        "--managers",
        data_dir / "raw_managers.parquet",
    ]


def test_load_report_reconcile_and_maintenance(
    spark, command, warehouse, data, tmp_path
):
    export_args = ["--employees", data / "raw_employees.parquet"]
    assert command("report", "review_queue") == 1
    assert command("load", "--run", "first", *export_args, *lookup_args(data)) == 0
    assert command("report", "review_queue", "--output", tmp_path / "queue") == 0
    assert [
        row.employeeid for row in spark.read.parquet(str(tmp_path / "queue")).collect()
    ] == [2]
    assert command("reconcile", "--run", "first", *export_args) == 2
    assert command("reconcile", "--run", "first", *export_args, "--threshold", 0.5) == 0

    assert command("erase", "--requests", data / "erasure_requests.parquet") == 0
    for subcommand in ("deduplicate", "remask", "compact"):
        assert command(subcommand) == 0
    assert command("expire", "--as-of", "2100-01-01") == 0
    assert (warehouse.lake.read().count(), warehouse.quarantine.read().count()) == (
        1,
        0,
    )

    add_file(data, "raw_employees", [employee(1)])
    assert command("load", "--run", "second", *export_args, *lookup_args(data)) == 1


def test_lookups_alarms_and_remediation(
    spark, command, warehouse, data, tmp_path, capsys
):
    assert command("ingest", "--data-dir", data) == 0
    assert command("lookup", 1, 3) == 0
    assert command("alarms") == 0
    stdout = capsys.readouterr().out
    assert '200 {"EmployeeID":"1","Name":"Pat Fenwick1"' in stdout
    assert '404 {"error":"Employee 3 not found"}' in stdout
    assert "quarantined_rows" in stdout

    requests = [
        {"request_id": n, "requested_at": datetime(2026, 2, 1), "employee_id": str(n)}
        for n in (2, 3)
    ]
    add_file(data, "lookup_requests", requests)
    assert command("stream", "lookup_responses", "--data-dir", data) == 0
    responses_df = warehouse.read("lookup_responses").select("request_id", "status")
    assert dict(responses_df.collect()) == {2: 200, 3: 404}

    add_file(data, "employee_updates", [employee(3) | {"delivery": 1, "line_id": 1}])
    assert (
        command("remediate", "--data-dir", data, "--release-to", tmp_path / "released")
        == 0
    )
    released_args = ["--employees", tmp_path / "released", *lookup_args(data)]
    assert command("load", "--run", "released", "--mode", "merge", *released_args) == 0
    assert warehouse.profiles.read().count() == warehouse.lake.read().count() == 3


def test_ingest_stream_and_rebuild(command, warehouse, data):
    add_file(data, "employee_updates", [employee(3) | {"delivery": 1, "line_id": 1}])
    assert command("ingest", "--data-dir", data) == 0
    assert warehouse.lake.read().count() == 3
    assert command("stream", "department_payroll", "--data-dir", data) == 0
    assert (
        warehouse.spark.table(f"{warehouse.database}.department_payroll")
        .first()
        .payroll
        == 80_000
    )
    assert command("rebuild", "--run", "replay", "--data-dir", data) == 0
    assert warehouse.profiles.read().count() == 3


def test_load_landing_folder(command, warehouse, data, tmp_path, capsys):
    lines = [HEADER, *(",".join(map(str, row.values())) for row in EXPORT), HEADER]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "site.csv").write_text("\n".join(lines))
    assert (
        command(
            "load-landing",
            "--run",
            "sites",
            "--folder",
            tmp_path / "landing",
            *lookup_args(data),
        )
        == 0
    )
    assert "{'dropped': 1, 'null_salary': 1, 'published': 2}" in capsys.readouterr().out
    assert warehouse.lake.read().count() == 2


def test_query_runs_without_warehouse_and_accepts_parameters(spark, data, capsys):
    def run_query(*args: str) -> int:
        return cli.run(
            spark,
            cli.build_parser().parse_args(["query", *args, "--data-dir", str(data)]),
        )

    assert run_query("department_summary") == 0
    assert "100000.0" in capsys.readouterr().out
    assert (
        run_query("pseudonymize_export", "--set", "columns=city,state", "salt=1") == 0
    )
    assert sha256("1Elmford")[:30] in capsys.readouterr().out
    assert run_query("top_earners", "--set", "size=1") == 0
    assert capsys.readouterr().out.count("Agent") == 1
    assert run_query("top_earners", "--set", "rows=1") == 1


def test_lists_all_queries_and_usage_error_exit_code_differs_from_mismatch(capsys):
    assert cli.main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert cli.main(["reconcile"]) == 1


def test_verify_from_new_session(spark, command, warehouse, data, tmp_path, capsys):
    def run_verify(*args) -> int:
        session_args = [
            "--warehouse",
            warehouse.root.path,
            "--database",
            f"later_{uuid.uuid4().hex}",
        ]
        return cli.run(
            spark,
            cli.build_parser().parse_args(
                list(map(str, ["verify", *args, *session_args]))
            ),
        )

    assert run_verify() == 1
    load_args = [
        "load",
        "--employees",
        data / "raw_employees.parquet",
        *lookup_args(data),
    ]
    assert command(*load_args, "--run", "first") == 0
    view = f"{warehouse.database}.v_etl_reconciliation"
    assert dict(spark.table(view).collect()) == {
        "raw_employees": 3,
        "employees_parquet": 2,
    }
    files_before = list_data_files(warehouse.lake) | list_data_files(warehouse.profiles)

    assert run_verify("--output", tmp_path / "verdict") == 2
    assert spark.read.parquet(str(tmp_path / "verdict")).collect() == [
        (3, 2, 1, 0, 2, 0, False)
    ]
    assert run_verify("--threshold", 0.5) == 0
    checks = {
        "view": "employees_parquet",
        "partitions": "2024",
        "masking": "email",
        "salaries": "true",
    }
    for check, expected_output in checks.items():
        capsys.readouterr()
        assert (
            run_verify("--only", check) == 0
            and expected_output in capsys.readouterr().out
        )
    assert (
        list_data_files(warehouse.lake) | list_data_files(warehouse.profiles)
        == files_before
    )

    add_file(data, "raw_employees", [employee(1)])
    assert command(*load_args, "--run", "refused") == 1
    assert dict(spark.table(view).collect()) == {
        "raw_employees": 4,
        "employees_parquet": 2,
    }
    assert command("alarms") == 0 and "job_failed" in capsys.readouterr().out


def test_reload_reprocesses_only_modified_files(
    command, warehouse, data, tmp_path, capsys
):
    def write_csv(file_name: str, *rows: dict) -> None:
        lines = [
            HEADER,
            *(
                ",".join("" if value is None else str(value) for value in row.values())
                for row in rows
            ),
        ]
        (tmp_path / "landing").mkdir(exist_ok=True)
        (tmp_path / "landing" / file_name).write_text("\n".join(lines))

    def run_reload() -> str:
        command("reload", "--folder", tmp_path / "landing", *lookup_args(data))
        return capsys.readouterr().out.strip()

    write_csv("north [1].csv", employee(1), employee(2, salary=None))
    write_csv("south.csv", employee(3))
    with stopping_at(Bookmark, "record"):
        run_reload()
    assert [run_reload(), run_reload()] == ["committed", "nothing_new"]
    write_csv("north [1].csv", employee(1), employee(2, salary=-5))
    assert run_reload() == "refused"
    write_csv("north [1].csv", employee(1), employee(2, salary=500))
    assert [run_reload(), run_reload()] == ["committed", "nothing_new"]

    assert dict(
        warehouse.profiles.read().select("EmployeeID", "LastRun").collect()
    ) == {1: 3, 2: 3, 3: 1}
    assert dict(warehouse.lake.read().select("employeeid", "last_run").collect()) == {
        1: 3,
        2: 3,
        3: 1,
    }
    assert warehouse.quarantine.read().select("run", "employeeid").collect() == [
        ("landing-1", 2)
    ]


def test_monitor_reports_each_screened_run_and_is_idempotent(
    spark, command, warehouse, data, tmp_path
):
    changes = [
        (1, employee(1)),
        (1, employee(3)),
        (2, employee(4, salary=-1)),
        (3, employee(5, salary=0)),
    ]
    updates = [
        row | {"delivery": delivery, "line_id": line_id}
        for line_id, (delivery, row) in enumerate(changes)
    ]
    add_file(data, "employee_updates", updates)
    screen_args = [
        "screen",
        "--data-dir",
        str(data),
        "--release-to",
        str(tmp_path / "screened"),
    ]
    assert cli.run(spark, cli.build_parser().parse_args(screen_args)) == 0
    withheld_counts = json.loads((tmp_path / "screened" / "withheld.json").read_text())
    assert withheld_counts == {
        "export": 1,
        "delivery-1": 1,
        "delivery-2": 0,
        "delivery-3": 0,
    }

    for attempt in ("first", "again"):
        files_before = list_data_files(warehouse.metrics)
        assert (
            command(
                "monitor",
                "--data-dir",
                tmp_path / "screened",
                "--output",
                tmp_path / attempt,
            )
            == 0
        )
        assert spark.read.parquet(str(tmp_path / attempt)).orderBy(
            "delivery"
        ).collect() == [
            (None, "published", 1, 2, 1, False, True, True),
            (1, "published", 0, 3, 2, False, False, True),
            (2, "refused", 0, 4, 2, True, False, True),
            (3, "empty", 1, 5, 2, True, True, True),
        ]
    assert list_data_files(warehouse.metrics) == files_before


def test_published_warehouse_can_be_maintained_from_new_sessions(
    spark, command, warehouse, data, tmp_path, capsys
):
    def run_in_new_session(*args) -> str:
        session_args = [
            "--warehouse",
            warehouse.root.path,
            "--database",
            f"later_{uuid.uuid4().hex}",
        ]
        assert (
            cli.run(
                spark,
                cli.build_parser().parse_args(list(map(str, [*args, *session_args]))),
            )
            == 0
        )
        return capsys.readouterr().out

    write_delivery(data, 1, employee(2, salary=1), employee(4))
    assert command("ingest", "--data-dir", data) == 0 and command("withdraw", 9) == 1
    assert "restored" in run_in_new_session("withdraw", 1)
    assert "RefreshReport(lake_partitions=0, profiles=0)" in run_in_new_session(
        "refresh", *lookup_args(data)
    )
    assert "Restored 0 rows" in run_in_new_session("repair")
    assert "'source_count': 5, 'sink_count': 2" in run_in_new_session(
        "reconcile", "--run", "check", "--threshold", 0.9
    )
    run_in_new_session(
        "reports", "--output", tmp_path / "reports", "--workgroup", "finance"
    )
    assert (
        spark.read.parquet(str(tmp_path / "reports" / "review_queue")).first().salary
        == 120_000
    )
    assert all(
        word in run_in_new_session("dashboard")
        for word in ("finance", "numSucceededTasks")
    )


def test_catalog_and_conform_raw_files_without_load(
    command, warehouse, data, tmp_path, capsys
):
    write_landing_csv(
        tmp_path / "landing" / "site.csv",
        employee(1, salary="5.0"),
        employee(2, salary=77),
    )
    sql_args = ["--sql", f"SELECT sum(salary) FROM {warehouse.database}.raw_employees"]
    assert command("catalog") == 1
    assert (
        command(
            "catalog", "--folder", tmp_path / "landing", *lookup_args(data), *sql_args
        )
        == 0
    )
    assert " 77|" in capsys.readouterr().out
    assert (
        command(
            "conform",
            "--run",
            "sites",
            "--folder",
            tmp_path / "landing",
            "--release-to",
            tmp_path / "out",
        )
        == 0
    )
    assert (
        command(
            "catalog", "--employees", tmp_path / "out", "--format", "csv", *sql_args
        )
        == 0
    )
    assert " 82|" in capsys.readouterr().out
