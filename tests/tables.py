"""Builders for small test input tables. All names, addresses and IDs are synthetic."""

import hashlib
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagelake import schemas

HEADER = (
    "EmployeeID,FirstName,LastName,Email,DeptID,Department,JobTitle,Salary,HireDate,City,State,"
    "EmploymentStatus,ManagerID,Manager"
)
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

DEPARTMENTS = [
    dict(
        zip(
            ("deptid", "departmentname", "budget", "minsalaryrange", "maxsalaryrange"),
            values,
        )
    )
    for values in (
        (1, "Sales", 900_000, 40_000, 100_000),
        (2, "Sales", 0, None, 60_000),
        (3, None, None, 90_000, 80_000),
        (4, "No band", 10, 1, None),
        (5, "Zero band", 10, 1, 0),
        (6, "", 10, 1, 2**31 - 1),
        (7, "No staff", 10, 1, 5),
    )
]

MANAGERS = [
    {
        "managerid": 10,
        "managername": "Ada Quill",
        "isactive": "True",
        "level": "Director",
    },
    {"managerid": 11, "managername": "Bo Marsh", "isactive": "False", "level": "VP"},
    {"managerid": 12, "managername": "", "isactive": "false", "level": None},
    {"managerid": 13, "managername": None, "isactive": None, "level": "VP"},
]


def employee(employeeid: int | None, **changes) -> dict:
    """Return an employee row with optional overrides. The default row is published without flags."""
    return {
        "employeeid": employeeid,
        "firstname": "Pat",
        "lastname": f"Fenwick{employeeid}",
        "email": f"pat{employeeid}@example.test",
        "deptid": 1,
        "department": "Sales",
        "jobtitle": "Agent",
        "salary": 80_000,
        "hiredate": "2024-03-05",
        "city": "Elmford",
        "state": "QA",
        "employmentstatus": "Full-Time",
        "managerid": 10,
        "manager": "Ada Quill",
    } | changes


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame using a StructType, DDL string or input table name. Missing values are null."""
    if isinstance(schema, str):
        schema = schemas.TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def add_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> Path:
    """Append a Parquet part file to an input table and return its path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(_to_arrow_table(rows, schemas.TABLES[table_name]), path)
    return path


def write_delivery(data_dir: Path, delivery: int, *employees: dict) -> Path:
    rows = [
        row | {"delivery": delivery, "line_id": delivery * 100 + i}
        for i, row in enumerate(employees)
    ]
    return add_file(data_dir, "employee_updates", rows)


def csv_line(row: dict) -> str:
    return ",".join("" if value is None else str(value) for value in row.values())


def write_landing_csv(path: Path, *rows: dict) -> None:
    """Write or overwrite an unquoted CSV file, using the first row's keys as the header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(rows[0]), *map(csv_line, rows)]))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to the data directory. Unspecified tables are written empty."""
    for table_name in schemas.TABLES:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def make_edge_case_tables(*, repeated_ids: bool) -> dict[str, list[dict]]:
    """Generate edge cases for all tables. Most keys are skewed, with one value in about a third of the rows."""
    rng = random.Random(7)
    employees = [
        _make_edge_case_employee(rng, employeeid)
        for employeeid in [*range(-2, 150), None, None, 2**62]
    ]
    managers = _make_edge_case_managers(rng, employees)
    if repeated_ids:
        employees += [employees[5]] * 40 + [
            _make_edge_case_employee(rng, rng.choice([3, 3, 9])) for _ in range(40)
        ]
    return {
        "raw_employees": employees,
        "raw_departments": DEPARTMENTS,
        "raw_managers": managers,
        "employee_updates": _make_edge_case_updates(rng, negative=repeated_ids),
        "employee_csv_lines": _make_edge_case_csv_lines(rng, repeated_ids),
        "profile_items": _make_edge_case_items(rng),
        "lake_employees": _make_edge_case_lake(rng),
        "quarantine_records": _make_edge_case_quarantine(rng),
        "erasure_requests": [
            {
                "employeeid": rng.choice([3, 999, *range(40)]),
                "requested_at": datetime(2026, 1, 1) + timedelta(days=day_offset),
                "status": rng.choice(
                    ["PENDING", "PENDING", "COMPLETED", "pending", "REJECTED", None]
                ),
            }
            for day_offset in range(60)
        ],
        "lookup_requests": _make_edge_case_requests(rng),
        "metric_points": _make_edge_case_metric_points(rng),
    }


def _skewed_choice(rng: random.Random, hot_value, other_values: list):
    return hot_value if rng.random() < 0.4 else rng.choice(other_values)


def _make_edge_case_employee(rng: random.Random, employeeid: int | None) -> dict:
    names = [None, "", " ", "Zoë", "Zoe\N{COMBINING DIAERESIS}"]
    names += ["\tTab", f"Nb{NO_BREAK_SPACE}", "李", "O'Neil", '"Q"\\']
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-03-05 09:00:00",
        "2025-01-01T00:00",
        "2024-12-311",
        "2024-3-5",
        "2024",
        " 2024-03-05",
        "05/03/2024",
        "13/03/2024",
        "03/13/2024",
        "1500-06-01",
        "soon",
        "",
        None,
    ]
    titles = [None, None, "", "agent", "Agent ", "Sr. Agent (North)", "x" * 3000]
    salaries = [
        None,
        0,
        1,
        400,
        50_000,
        60_299,
        60_300,
        100_499,
        100_500,
        102_000,
        2**31 - 1,
    ]
    return {
        "employeeid": employeeid,
        "firstname": _skewed_choice(rng, "Pat", names),
        "lastname": _skewed_choice(rng, "Fenwick", names),
        "email": rng.choice(
            [None, "", " ", "shared@example.test", *[f"p{employeeid}@example.test"] * 8]
        ),
        "deptid": _skewed_choice(rng, 1, [None, 99, 2, 2, 3, 3, 4, 5, 6]),
        "department": rng.choice([None, "", "Sales", " SALES ", "Other"]),
        "jobtitle": _skewed_choice(rng, "Agent", titles),
        "salary": (
            rng.choice(salaries)
            if rng.random() < 0.4
            else rng.randrange(40_000, 70_000, 500)
        ),
        "hiredate": _skewed_choice(rng, "2025-08-14", dates),
        "city": rng.choice([None, "", "Elmford", " ELMFORD", "Oakby"]),
        "state": rng.choice([None, "QA", "QB"]),
        "employmentstatus": rng.choice([None, "Full-Time", "Contract"]),
        "managerid": _skewed_choice(rng, 10, [None, 99, *range(10, 20)]),
        "manager": rng.choice([None, "", "Ada Quill", "ada quill "]),
    }


def _make_edge_case_managers(rng: random.Random, employees: list[dict]) -> list[dict]:
    """Generate managers with a 20-level chain, a 5-node cycle with a tail, a self-loop and duplicate emails."""
    parent_ids = {n: n - 1 for n in range(15, 35)} | {n: n + 1 for n in range(35, 39)}
    parent_ids |= {39: 35, 40: 37, 41: 40, 42: 41, 43: 43, 44: 43, 11: 10, 12: 99}
    managers = list(MANAGERS)
    for managerid in range(14, 50):
        is_active = (
            "False" if managerid >= 35 else rng.choice(["True", "False", "False", None])
        )
        managers.append(
            {
                "managerid": managerid,
                "managername": f"M{managerid}",
                "isactive": is_active,
            }
        )
    for row, (managerid, parent_id) in zip(employees[60:], parent_ids.items()):
        row |= {"email": f" M{managerid}@Example.test ", "managerid": parent_id}
    email_overrides = {
        45: "shared@example.test",
        46: "SHARED@example.test",
        47: "",
        48: None,
    }
    return [
        row
        | {
            "manageremail": email_overrides.get(
                row["managerid"], f"m{row['managerid']}@example.test"
            )
        }
        for row in managers
    ]


def _make_edge_case_updates(rng: random.Random, negative: bool) -> list[dict]:
    """Generate two valid deliveries, plus one each with duplicate IDs, null salaries, null IDs and a negative salary."""
    deliveries = {
        2: [
            _make_edge_case_employee(rng, employeeid)
            for employeeid in [*range(0, 170, 3), None]
        ],
        3: [
            _make_edge_case_employee(rng, rng.choice([3, 3, 3, 6, None]))
            for _ in range(70)
        ]
        + [employee(8)] * 2,
        5: [employee(employeeid, salary=None) for employeeid in range(5)],
        6: [employee(None)],
        7: [employee(200 if negative else None, salary=-1), employee(12, deptid=2)],
        10: [
            _make_edge_case_employee(rng, employeeid) for employeeid in range(0, 170, 4)
        ],
    }
    rows = [
        row | {"delivery": delivery}
        for delivery, rows in deliveries.items()
        for row in rows
    ]
    export_times = [
        None,
        *(
            datetime(2026, 2, 1) + timedelta(hours=hour_offset)
            for hour_offset in range(-20, 20)
        ),
    ]
    line_ids = rng.sample(range(10**12, 10**12 + 1000), len(rows))
    return [
        row | {"line_id": line_id, "exported_at": rng.choice(export_times)}
        for row, line_id in zip(rows, line_ids)
    ]


def _make_edge_case_csv_lines(rng: random.Random, repeated_ids: bool) -> list[dict]:
    def make_line(employeeid: int, **changes) -> str:
        row = (
            _make_edge_case_employee(rng, employeeid) | {"jobtitle": "Agent"} | changes
        )
        return ",".join("" if value is None else str(value) for value in row.values())

    # Synthetic lines that are deliberately malformed.
    malformed_lines = [
        "",
        " \t",
        ",,,",
        "501,cut,off",
        HEADER,
        make_line(502, jobtitle="Agent, North"),
        make_line(503, deptid="1.0"),
        make_line(504, salary="N/A"),
        make_line(505, salary="80000.5", managerid=" 7"),
        make_line("1" * 19),
        make_line("0506", salary="9" * 18, deptid=1),
        make_line("٥"),
    ]
    lines_by_file = {
        "a/big.csv": [HEADER, *map(make_line, range(60)), *malformed_lines],
        "a/marked.csv": [
            BOM + HEADER,
            make_line(100),
            BOM + HEADER,
            make_line(1 if repeated_ids else 101),
        ],
        "a/added.csv": [HEADER + ",Rate,Rate,Note", make_line(110) + ",1.5,-2,"],
        "b/swapped.csv": [
            HEADER.replace("Salary,HireDate", "HireDate,Salary"),
            make_line(120),
        ],
        "b/short.csv": [HEADER.removesuffix(",Manager").lower(), make_line(130)],
        "b/empty.csv": [HEADER],
        "b/blank header.csv": ["", make_line(140), "x"],
        "b/copy.CSV": [HEADER, make_line(1)],
        "b/copy.csv.bak": [HEADER, make_line(1)],
    }
    rows = [
        {"file_name": file_name, "line_no": line_no, "line": text}
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [*rows, {"file_name": "headless.csv", "line_no": 2, "line": make_line(150)}]


def _make_edge_case_items(rng: random.Random) -> list[dict]:
    def make_item(pk: str, sk: str, employeeid: int | None) -> dict:
        row = _make_edge_case_employee(rng, employeeid)
        string_ids = {
            key: rng.choice([str(row[key]), "1", "", None])
            for key in ("deptid", "managerid")
        }
        return (
            row
            | string_ids
            | {
                "pk": pk,
                "sk": sk,
                "salary": rng.choice([None, 0.0, -5.0, 80_000.5, 50_000.0]),
            }
        )

    profiles = [
        make_item(f"EMP#{employeeid}", "PROFILE", employeeid)
        for employeeid in range(0, 200, 2)
    ]
    invalid_key_items = [
        make_item(pk, "PROFILE", None)
        for pk in ("EMP#", "EMP#007", "EMP# 4", "emp#5", "EMP#É")
    ]
    notes = [{"pk": "EMP#3", "sk": f"NOTE#{i}"} for i in range(50)]
    return [*profiles, *invalid_key_items, *notes, make_item("EMP#4", "profile", 4)]


def _make_edge_case_lake(rng: random.Random) -> list[dict]:
    """Generate lake rows with edge-case department partition values, some unmasked PII and many duplicates."""
    edge_case_deptids = ["007", "7", "", "a/b=c", "it's \\ 100%", "{x} ${y}", "É"]
    partitions = [
        (date(2025, 8, 14), "7101"),
        (date(2024, 2, 29), "2"),
        (None, "1"),
        (date(1500, 6, 1), "1"),
    ]
    rows = []
    for _ in range(150):
        employeeid = _skewed_choice(rng, 3, list(range(60)))
        hire_date, deptid = _skewed_choice(rng, (date(2025, 8, 14), "1"), partitions)
        rows.append(_make_edge_case_lake_row(rng, employeeid, hire_date, deptid))
    for employeeid, deptid in enumerate(edge_case_deptids):
        stale = {"written_at": datetime(2020, 1, 1)}
        rows.append(
            _make_edge_case_lake_row(
                rng, employeeid, rng.choice([None, date(2021, 1, 1)]), deptid
            )
            | stale
        )
        rows.append(
            _make_edge_case_lake_row(rng, 300 + employeeid, date(2022, 1, 1), deptid)
        )
    return rows + rows[:10]


def _make_edge_case_lake_row(
    rng: random.Random, employeeid: int, hire_date: date | None, deptid: str
) -> dict:
    digest = sha256("Fenwick")
    unmasked_values = [None, "", "Fenwick", digest.upper(), digest + "\n", "é" * 64]
    return _make_edge_case_employee(rng, employeeid) | {
        "lastname": (
            rng.choice(unmasked_values)
            if deptid != "2" and rng.random() < 0.3
            else digest
        ),
        "email": rng.choice([None, digest]),
        "deptid": deptid,
        "salary": rng.choice([1.0, 50_000.0]),
        "hiredate": hire_date,
        "managerid": "10",
        "written_at": datetime(2025, 11, rng.randint(1, 2)),
    }


def _make_edge_case_quarantine(rng: random.Random) -> list[dict]:
    cutoff = datetime(2026, 3, 1) - timedelta(days=90)
    microsecond = timedelta(microseconds=1)
    timestamps_by_run = {
        "old": [cutoff - timedelta(days=9)],
        "it's a/b {old}": [cutoff],
        "mixed": [cutoff, cutoff + microsecond],
        "": [cutoff - microsecond, cutoff + timedelta(days=3)],
        "007": [cutoff + timedelta(days=9)],
    }
    return [
        _make_edge_case_employee(rng, _skewed_choice(rng, 3, [None, 999, *range(30)]))
        | {"run_name": run_name, "quarantined_at": rng.choice(timestamps)}
        for run_name, timestamps in timestamps_by_run.items()
        for _ in range(20)
    ]


def _make_edge_case_requests(rng: random.Random) -> list[dict]:
    """Generate out-of-order lookup requests that span midnight, with gaps above and below 30 minutes."""
    half_hour = timedelta(minutes=30)
    microsecond = timedelta(microseconds=1)
    gaps = [timedelta(0), timedelta(seconds=5), timedelta(minutes=9), half_hour]
    raw_ids = [
        None,
        "",
        " ",
        "007",
        " 4",
        "4 ",
        "04",
        "EMP#4",
        "É",
        "9" * 500,
        *map(str, range(160)),
    ]
    rows = []
    for caller, count in (
        ("service", 130),
        ("Service", 40),
        ("", 40),
        (None, 30),
        ("once", 1),
    ):
        requested_at = datetime(2026, 2, 1, 22)
        for _ in range(count):
            requested_at += rng.choice(
                [half_hour + microsecond, timedelta(hours=9)]
                if rng.random() < 0.03
                else gaps
            )
            request = {
                "requested_at": requested_at,
                "caller": caller,
                "employee_id": _skewed_choice(rng, "4", raw_ids),
            }
            rows.append(request | {"request_id": len(rows)})
    rows += [rows[0]] * 60 + rng.sample(rows, 20)
    return rng.sample(rows, len(rows))


def _make_edge_case_metric_points(rng: random.Random) -> list[dict]:
    """Generate metric points on and around period boundaries, with negative corrections and duplicates."""
    metrics = [
        "numFailedTasks",
        "numSucceededTasks",
        "QuarantinedRowCount",
        "ReconciliationMismatch",
        "DataScannedInBytes",
        "numfailedtasks",
    ]
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    start_times = [
        datetime(2026, 1, 31, 23, 50),
        datetime(2026, 2, 1, 0, 50),
        datetime(2026, 3, 8, 2, 10),
    ]
    rows = []
    for _ in range(500):
        event_time = (
            rng.choice(start_times)
            + timedelta(minutes=rng.randrange(20))
            - microsecond * rng.randrange(2)
        )
        rows.append(
            {
                "metric": _skewed_choice(rng, "numFailedTasks", metrics),
                "dimension": _skewed_choice(rng, None, ["a", "A", ""]),
                "ts": event_time,
                "value": rng.choice([0, 0, 0, 1, 2, -2, 104_857_600]),
                "received_at": event_time
                + rng.choice([microsecond, -hour, hour, hour + microsecond, 50 * hour]),
            }
        )
    return rows + rows[:30]
