"""Boundary tests for reports, using small synthetic inputs and hand-calculated expected results."""

import hashlib
import json
from datetime import date, datetime

import pytest

from tests.tables import (
    BOM,
    DEPARTMENTS,
    HEADER,
    MANAGERS,
    csv_line,
    employee,
    write_tables,
)
from wagelake.queries import QUERIES

LOOKUPS = {"raw_departments": DEPARTMENTS, "raw_managers": MANAGERS}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(
        name: str, *columns: str, options: dict | None = None, **tables
    ) -> list[tuple]:
        result_df = QUERIES[name](
            spark, write_tables(tmp_path / "data", **tables), **(options or {})
        )
        return sorted(
            map(tuple, result_df.select(*columns or result_df.columns).collect()),
            key=str,
        )

    return run_query


def day(number: int) -> datetime:
    return datetime(2026, 1, number)


def update(
    delivery: int, line_id: int, export_day: int | None, number: int = 1, **overrides
) -> dict:
    metadata = {
        "delivery": delivery,
        "line_id": line_id,
        "exported_at": export_day and day(export_day),
    }
    return employee(number, **overrides) | metadata


def in_lake(number: int, **overrides) -> dict:
    return {
        "employeeid": number,
        "deptid": "1",
        "jobtitle": "Agent",
        "city": "Elmford",
        "salary": 1.0,
    } | overrides


def test_salary_outlier_is_over_five_mads_from_job_title_median(run):
    # The median is 100 and the median absolute deviation (MAD) is 10, so 150 is at the threshold and 49 is beyond it.
    salaries = [49, 90, 90, 95, 100, 100, 110, 110, 110, 150]
    rows = [
        employee(n, jobtitle=None, salary=salary) for n, salary in enumerate(salaries)
    ]
    small_group = [
        employee(n, jobtitle="Nine", salary=salary)
        for n, salary in enumerate(salaries[:9])
    ]
    zero_mad_group = [
        employee(n, jobtitle="Flat", salary=100 if n else 9_000) for n in range(10)
    ]
    invalid_rows = [
        employee(20, jobtitle="Nine", salary=0),
        employee(None, jobtitle="Nine"),
    ]
    assert run(
        "salary_outliers",
        raw_employees=rows + small_group + zero_mad_group + invalid_rows,
    ) == [(0, None, 49, 100.0, 10.0, -5.1)]


def test_pay_compression_counts_recent_hires_from_january_first_and_compares_strictly(
    run,
):
    hires = [("2025-01-01", 100), ("2025-06-01 09:00", 140)]
    hires += [("2024-12-31", 120), ("2020-01-01", 119), ("2020-01-01", 41)]
    rows = [
        employee(n, hiredate=hire_date, salary=salary)
        for n, (hire_date, salary) in enumerate(hires)
    ]
    rows += [
        employee(8, hiredate="2025-02-30", salary=1),
        employee(9, jobtitle="No newcomers"),
    ]
    assert run("pay_compression", raw_employees=rows) == [
        ("Agent", 2, 3, 120.0, 119.0, 120 / 119, 2)
    ]


def test_history_orders_by_export_time_and_adds_version_for_reverted_value(run):
    updates = [
        update(1, 1, 1, salary=10),
        update(1, 2, 5, salary=99),
        update(2, 3, 5, salary=None),
        update(2, 4, 7, salary=None, city="Oakby"),
        update(3, 5, 9, salary=10),
        update(4, 6, 3, salary=10),
        update(4, 7, None, salary=55),
    ]
    assert run(
        "employee_history",
        "version",
        "valid_from",
        "valid_to",
        "salary",
        employee_updates=updates,
    ) == [
        (1, day(1), day(5), 10),
        (2, day(5), day(9), None),
        (3, day(9), None, 10),
    ]


def test_payroll_cube_distinguishes_null_state_from_subtotal(run):
    rows = [
        employee(1, salary=10),
        employee(1, salary=10),
        employee(2, state=None, salary=5),
        employee(3, salary=0),
    ]
    cube = run("payroll_cube", raw_employees=rows)
    assert len(cube) == 12 and (7, None, None, None, 3, 25) in cube
    assert [row for row in cube if row[0] in (1, 3)] == [
        (1, 1, "QA", None, 2, 20),
        (1, 1, None, None, 1, 5),
        (3, 1, None, None, 3, 25),
    ]


def test_reidentification_risk_flags_groups_under_five_distinct_employees(run):
    anonymous_group = [in_lake(n) for n in range(5)]
    small_group = [in_lake(n, city=None) for n in (4, 5, 6, 7, 7)]
    singleton_group = [in_lake(8, hiredate=date(2020, 1, 1))] * 5
    assert run(
        "reidentification_risk",
        lake_employees=anonymous_group + small_group + singleton_group,
    ) == [("1", 3, 1, 9, 1, 5)]


def test_extract_suppresses_quasi_identifiers_until_k_anonymous(run, tmp_path):
    rows = [in_lake(n) for n in range(5)] + [
        in_lake(n, city=f"Town {n}") for n in (5, 6, 7, 8, 9, 9)
    ]
    rows += [in_lake(n, deptid="2") for n in (10, 11, 12, 13, 13)]
    extract = run(
        "k_anonymous_extract",
        options={"output_dir": str(tmp_path / "out")},
        lake_employees=rows,
    )
    assert (
        extract
        == [(0, "Elmford", None, "Agent", "1", 1.0, 5)] * 5
        + [(1, None, None, "Agent", "1", 1.0, 5)] * 6
    )
    assert json.loads((tmp_path / "out" / "release.json").read_text())["withheld"] == 5


def test_erasure_is_overdue_thirty_days_after_first_pending_request(run):
    request_rows = [
        (1, day(29), "PENDING"),
        (1, day(31), "PENDING"),
        (2, day(30), "PENDING"),
        (2, day(1), "REJECTED"),
    ]
    request_rows += [(3, datetime(2026, 3, 2), "PENDING")]
    requests = [
        dict(zip(("employeeid", "requested_at", "status"), row)) for row in request_rows
    ]
    assert run("erasure_backlog", erasure_requests=requests) == [
        (1, 2, day(29), datetime(2026, 2, 28), True),
        (2, 1, day(30), datetime(2026, 3, 1), False),
    ]


def test_hire_date_is_suggested_only_when_unambiguous(run):
    dates = [
        " ",
        "13/02/2024",
        "02/13/2024",
        "03/04/2024",
        "04/04/2024",
        "2023-02-29",
        "13/13/2024",
        "2024-02-29",
    ]
    rows = [employee(n, hiredate=raw_date) for n, raw_date in enumerate(dates)]
    assert run(
        "hire_date_faults", "employeeid", "fault", "suggested_date", raw_employees=rows
    ) == [
        (0, "missing", None),
        (1, "day_first", date(2024, 2, 13)),
        (2, "month_first", date(2024, 2, 13)),
        (3, "ambiguous", None),
        (4, "day_first", date(2024, 4, 4)),
        (5, "no_such_day", None),
        (6, "unreadable", None),
    ]


def test_delivery_rows_are_classified_as_new_changed_unchanged_or_stale(run):
    updates = [
        update(1, 1, 5),
        update(1, 2, 5, number=2),
        update(2, 3, 5, salary=1),
        update(2, 4, 4, number=2),
    ]
    assert run(
        "delivery_changes", raw_employees=[employee(1)], employee_updates=updates
    ) == [
        (1, 1, 0, 1, 0),
        (2, 0, 1, 0, 1),
    ]


def test_lookup_misses_are_classified_by_cause(run):
    raw_ids = [None, "", "7", " 007", "EMP#7", "8", "9", "9"]
    requests = [
        {"request_id": n, "caller": "app", "employee_id": raw_id}
        for n, raw_id in enumerate(raw_ids)
    ]
    items = [{"pk": "EMP#7", "sk": "PROFILE"}, {"pk": "EMP#9", "sk": "NOTE"}]
    tables = {"profile_items": items, "quarantine_records": [employee(7), employee(8)]}
    assert run(
        "lookup_miss_causes", lookup_requests=requests + requests[-1:], **tables
    ) == [
        ("app", "badly_typed", 2, 2),
        ("app", "no_id", 2, 0),
        ("app", "quarantined", 1, 1),
        ("app", "unknown", 2, 1),
    ]


def test_drift_requires_distance_strictly_above_threshold(run):
    def make_employees(salaries: list, cities: list, states: list) -> list[dict]:
        return [
            update(1, 1, 1, salary=salary, city=city, state=state)
            for salary, city, state in zip(salaries, cities, states, strict=True)
        ]

    export = make_employees(
        list(range(10, 101, 10)),
        ["Oakby"] * 3 + ["Elmford"] * 7,
        ["QA"] * 5 + ["QB"] * 5,
    )
    updates = make_employees(
        [None] * 2 + [100] * 8, ["Oakby"] * 4 + ["Elmford"] * 6, [None] * 3 + ["QA"] * 7
    )
    columns = ("column_name", "null_share", "distance", "drifted")
    actual = run(
        "delivery_drift", *columns, raw_employees=export, employee_updates=updates
    )
    assert [
        row for row in actual if row[0] in ("city", "jobtitle", "salary", "state")
    ] == [
        ("city", 0.0, 0.1, False),
        ("jobtitle", 0.0, 0.0, False),
        ("salary", 0.2, 0.7, True),
        ("state", 0.3, 0.5, True),
    ]


def test_erased_manager_is_redacted_from_direct_report_rows(run):
    managers = [
        MANAGERS[0] | {"manageremail": " PAT1@example.test"},
        MANAGERS[1] | {"manageremail": ""},
    ]
    export = [
        employee(1),
        employee(2, email=" "),
        employee(3),
        employee(None, managerid=11),
    ]
    requests = [
        {"employeeid": n, "status": status}
        for n, status in enumerate(["COMPLETED", "PENDING", "REJECTED"], 1)
    ]
    tables = {
        "raw_managers": managers,
        "erasure_requests": requests,
        "employee_updates": [update(1, 1, 1)],
    }
    columns = ("employeeid", "manager", "managername", "manager_hidden")
    assert run("erasure_suppression", *columns, raw_employees=export, **tables) == [
        (3, None, None, True),
        (None, "Ada Quill", "Bo Marsh", False),
    ]


def test_large_audit_sample_takes_lowest_hashes_per_department(run, both_plans):
    keys_by_dept = {
        "7": [f"EMP#{n}" for n in range(3_000)],
        None: ["EMP#a", "EMP#b"],
        "": ["EMP#c"],
    }
    items = [
        {"pk": key, "sk": "PROFILE", "deptid": dept}
        for dept, keys in keys_by_dept.items()
        for key in keys
    ]
    items.append({"pk": "EMP#0", "sk": "NOTE", "deptid": "7"})

    def hash_key(key: str) -> str:
        return hashlib.sha256(f"audit-1:{key}".encode()).hexdigest()

    weights = {"7": 2.5, None: 1.0, "": 1.0}
    expected = [
        (key, dept, rank, len(keys), weights[dept])
        for dept, keys in keys_by_dept.items()
        for rank, key in enumerate(sorted(keys, key=hash_key)[:1_200], 1)
    ]
    assert run(
        "stratified_audit_sample", options={"size": 1_200}, profile_items=items
    ) == sorted(expected, key=str)


def make_landing_lines(**files: list[str]) -> list[dict]:
    return [
        {"file_name": f"{name}.csv", "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def make_profile_item(number: int, **overrides) -> dict:
    profile_fields = {
        "pk": f"EMP#{number}",
        "sk": "PROFILE",
        "deptid": "1",
        "managerid": "10",
        "salary": 80_000.0,
    }
    return employee(number) | profile_fields | overrides


def make_metric_point(
    metric: str, timestamp: str, value: int, dimension: str | None = None
) -> dict:
    return {
        "metric": metric,
        "dimension": dimension,
        "ts": datetime.fromisoformat(timestamp),
        "value": value,
    }


def test_schema_inference_uses_widest_type_from_well_formed_lines(run):
    lines = make_landing_lines(
        a=["Salary,DeptID,Rate", "1,2,", "x,y", "Salary,DeptID,Rate"],
        b=["salary,city", "-1.5,7"],
    )
    assert [
        row
        for row in run("csv_infer_schema", employee_csv_lines=lines)
        if row[-1] != "missing"
    ] == [
        ("city", 1, "int", "string", "type_changed"),
        ("deptid", 1, "int", "int", "same"),
        ("rate", 1, "string", None, "added"),
        ("salary", 2, "double", "int", "type_changed"),
    ]


def test_header_is_reported_as_reordered_only_when_names_match_schema(run):
    swapped = HEADER.replace("City,State", "State,City")
    renamed = HEADER.replace("City,State", "Town, State")
    lines = make_landing_lines(
        a=[BOM + HEADER, "1,cut", " \t", "," * 13], b=[swapped], c=[renamed]
    )
    assert run("csv_header_drift", employee_csv_lines=lines) == [
        ("a.csv", "ok", "", "", 1),
        ("b.csv", "reordered", "", "", 0),
        ("c.csv", "changed", "city,state", " state,town", 0),
    ]


def test_type_check_allows_decimals_only_for_salary_and_skips_blanks(run):
    line = csv_line(
        employee(1, deptid="1.0", salary="1.5", hiredate="2023-02-29", managerid=" ")
    )
    assert run(
        "dq_column_types",
        "column_name",
        "checked",
        "bad",
        employee_csv_lines=make_landing_lines(a=[HEADER, line]),
    ) == [
        ("deptid", 1, 1),
        ("employeeid", 1, 0),
        ("hiredate", 1, 1),
        ("managerid", 0, 0),
        ("salary", 1, 0),
    ]


def test_erasure_audit_reports_most_severe_location_of_residual_data(run):
    requests = [
        {"employeeid": n, "requested_at": day(n), "status": "COMPLETED"}
        for n in (1, 2, 3, 4)
    ]
    tables = {
        "erasure_requests": [
            *requests,
            {"employeeid": 4, "requested_at": day(1), "status": "PENDING"},
        ],
        "profile_items": [
            {"pk": "EMP#1", "sk": "NOTE"},
            {"pk": "EMP#04", "sk": "PROFILE"},
        ],
        "raw_employees": [employee(1), employee(2)],
        "employee_updates": [update(1, 1, 1, number=2)],
        "quarantine_records": [employee(2), employee(3)],
    }
    assert run("erasure_audit", **tables) == [
        (1, day(1), 1, 0, 1, 0, "in_sinks"),
        (2, day(2), 2, 0, 0, 1, "in_source"),
        (3, day(3), 0, 0, 0, 1, "in_quarantine"),
        (4, day(4), 0, 0, 0, 0, "erased"),
    ]


def test_column_profile_counts_code_points_and_breaks_ties_by_byte_order(run):
    rows = [
        employee(1, city=city, state=None)
        for city in ("a", "a", "Z", "Z", "", None, "🙂🙂")
    ]
    stats_by_column = {
        row[0]: row[1:] for row in run("column_profile", raw_employees=rows)
    }
    assert (stats_by_column["city"], stats_by_column["state"]) == (
        (1, 1, 4, 2, "Z", 2),
        (7, 0, 0, None, None, 0),
    )


def test_orphan_references_are_counted_per_foreign_key(run):
    rows = [
        employee(3, deptid=99, managerid=None),
        employee(2, deptid=99),
        employee(4, deptid=5),
        employee(None),
    ]
    assert run("orphan_references", raw_employees=rows, **LOOKUPS) == [
        ("department", 5, "no_band", 1, 4),
        ("department", 99, "unknown", 2, 2),
        ("manager", None, "null_id", 1, 3),
    ]


def test_label_drift_is_reported_only_when_lookup_name_exists(run):
    rows = [employee(1, department=" SALES", manager=""), employee(2, manager="Bo")]
    rows.append(employee(3, deptid=6, managerid=13))
    assert run(
        "label_drift", "employeeid", "field", "kind", raw_employees=rows, **LOOKUPS
    ) == [
        (1, "department", "case_or_space"),
        (1, "manager", "missing"),
        (2, "manager", "different"),
    ]


def test_duplicates_conflict_on_null_versus_empty_string(run):
    rows = [
        update(1, 1, 1),
        update(1, 2, 2),
        update(2, 4, 1, city=None),
        update(2, 3, 1, city=""),
        update(3, 5, 1),
    ]
    assert run("duplicate_ids", employee_updates=rows) == [
        (1, 1, 2, 1, False, 2),
        (2, 1, 2, 2, True, 4),
    ]


def test_missing_key_with_any_valid_source_row_is_silent_loss(run):
    rows = [employee(1), employee(2, salary=0), employee(2), employee(3, deptid=4)]
    items = [
        make_profile_item(1),
        make_profile_item(2, sk="NOTE"),
        make_profile_item(4),
    ]
    assert run(
        "reconcile_keys", raw_employees=rows, profile_items=items, **LOOKUPS
    ) == [
        ("EMP#2", "silent_loss", 2),
        ("EMP#3", "quarantined", 1),
        ("EMP#4", "not_in_source", 0),
    ]


def test_field_drift_ignores_store_defaults_and_duplicate_ids(run):
    rows = [
        employee(1, jobtitle=None, salary=None),
        employee(2, deptid=2, salary=None),
        *[employee(3, salary=1)] * 2,
    ]
    items = [
        make_profile_item(1, jobtitle="", salary=0.0),
        make_profile_item(2),
        make_profile_item(3),
    ]
    assert run("profile_field_drift", raw_employees=rows, profile_items=items) == [
        (2, "deptid,salary", 80_000, None)
    ]


def test_partition_check_compares_row_counts_and_matches_null_dates(run):
    lake_rows = [in_lake(1), in_lake(2, deptid="2"), in_lake(3, deptid="3")]
    items = [
        make_profile_item(n, deptid=dept, hiredate="soon")
        for n, dept in enumerate("122")
    ] + [make_profile_item(5)]
    assert run(
        "lake_partition_check", lake_employees=lake_rows, profile_items=items
    ) == [
        (2024, 3, "1", 1, 0, "lost"),
        (None, None, "1", 1, 1, "ok"),
        (None, None, "2", 2, 1, "short"),
        (None, None, "3", 0, 1, "surplus"),
    ]


def test_pay_band_bounds_are_inclusive_and_above_takes_precedence_when_inverted(run):
    rows = [employee(1, salary=salary) for salary in (39_999, 40_000, 100_000, 100_002)]
    rows.append(employee(2, deptid=3, salary=85_000))
    actual = run("pay_band_compliance", raw_employees=rows, **LOOKUPS)
    assert actual == [(1, 4, 1, 2, 1, 1, 2), (3, 1, 0, 0, 1, 0, 5_000)]


def test_payroll_equal_to_budget_is_not_over_budget(run):
    rows = [
        employee(n, deptid=n, salary=salary)
        for n, salary in ((2, 1), (3, 1), (4, 10), (5, 11))
    ]
    actual = run(
        "budget_utilisation",
        "deptid",
        "payroll",
        "utilisation",
        "over_budget",
        raw_employees=rows,
        **LOOKUPS,
    )
    assert actual[:3] == [(1, 0, 0, False), (2, 1, None, True), (3, 1, None, None)]
    assert actual[3:5] == [(4, 10, 1, False), (5, 11, 1.1, True)]


def test_row_with_multiple_review_reasons_is_flagged_once(run):
    rows = [
        employee(1, salary=100_500, managerid=11),
        employee(2, salary=100_499, managerid=12),
    ]
    rows += [employee(3, managerid=13), employee(4, managerid=None)]
    assert run("review_reason_breakdown", raw_employees=rows, **LOOKUPS) == [
        (1, 4, 1, 1, 2, 3, 0.75)
    ]


def test_wider_pay_band_clears_flags_caused_solely_by_salary(run):
    rows = [
        employee(n, salary=salary)
        for n, salary in enumerate((100_499, 103_514, 103_515))
    ]
    rows.append(employee(3, salary=101_000, managerid=11))
    assert run("band_change_impact", raw_employees=rows, **LOOKUPS) == [
        (1, 1, 103_514, 1.04, 1.0, False)
    ]


def test_reassignment_is_flagged_only_for_managers_with_direct_reports(run):
    rows = [
        employee(2, managerid=13),
        employee(1, managerid=13, deptid=None),
        employee(3, managerid=11, salary=0),
    ]
    actual = run("manager_team_summary", raw_employees=rows, **LOOKUPS)
    assert (actual[1], actual[3]) == (
        (11, 0, 0, 0, None, False),
        (13, 2, 160_000, 1, 1, True),
    )


def test_hires_leave_rolling_window_after_twelve_months(run):
    rows = [
        employee(1, hiredate=hire_date)
        for hire_date in ("2024-01-31", "2024-01-01", "2025-01-01", "soon")
    ]
    counts_by_month = {
        row[1]: row[2:] for row in run("headcount_growth", raw_employees=rows)
    }
    assert (
        len(counts_by_month),
        counts_by_month[date(2024, 12, 1)],
        counts_by_month[date(2025, 1, 1)],
    ) == (13, (0, 2, 2), (1, 3, 1))


def test_snapshot_uses_export_time_with_inclusive_cutoff(run):
    at_cutoff, after_cutoff = (
        {"exported_at": datetime(2026, 2, 1, 0, 0, second)} for second in (0, 1)
    )
    rows = [
        update(1, 1, None) | at_cutoff,
        update(2, 2, 9),
        update(3, 3, None) | after_cutoff,
        update(1, 4, None, number=2),
    ]
    tables = {"raw_employees": [employee(1), employee(2)], "employee_updates": rows}
    assert run("employee_snapshot_as_of", "employeeid", "line_id", **tables) == [
        (1, 1),
        (2, None),
    ]


def test_salary_change_of_exactly_twenty_percent_is_not_large(run):
    rows = [
        update(1, n, None, salary=salary)
        for n, salary in enumerate((100, 120, None, 120, 90))
    ]
    assert run(
        "salary_changes", raw_employees=[employee(1, salary=100)], employee_updates=rows
    ) == [
        (1, 1, 1, 100, 120, 20.0, False),
        (4, 1, 1, 120, 90, -25.0, True),
    ]


def test_department_moves_use_latest_department_and_exclude_unpaid_from_pay_change(run):
    rows = [
        update(1, 1, 1, deptid=2),
        update(2, 2, 1),
        update(1, 3, 1, number=2, deptid=9, salary=80_010),
    ]
    rows.append(update(1, 4, 1, number=3, deptid=9, salary=0))
    export = list(map(employee, (1, 2, 3)))
    assert run("department_moves", raw_employees=export, employee_updates=rows) == [
        (1, 9, 2, 10.0)
    ]


def test_tied_salaries_share_rank_and_skip_next_rank(run):
    rows = [
        employee(n, jobtitle=None, salary=salary)
        for n, salary in enumerate((30, 20, 20, 10, 0))
    ]
    actual = [row[3:] for row in run("salary_rank_in_title", raw_employees=rows)]
    assert actual == [
        (4, 1, 0.75, 0),
        (4, 2, 0.25, 10),
        (4, 2, 0.25, 10),
        (4, 4, 0.0, 20),
    ]


def test_rollup_window_includes_start_and_excludes_end(run):
    times = ("00:00", "00:04:59.999999", "00:05")
    points = [
        make_metric_point("numFailedTasks", f"2026-01-01 {time}", 10**n)
        for n, time in enumerate(times)
    ]
    points.append(make_metric_point("QuarantinedRowCount", "2026-01-01", 7))
    actual = run(
        "metric_rollup", "window_start", "total", "points", metric_points=points
    )
    assert actual == [(day(1), 11, 2), (datetime(2026, 1, 1, 0, 5), 100, 1)]


def test_job_without_tasks_is_idle_with_null_failure_rate(run):
    points = [
        make_metric_point("numSucceededTasks", "2026-01-01", 3),
        make_metric_point("numFailedTasks", "2026-01-01 23:59", 1),
    ]
    assert run(
        "job_health_daily",
        metric_points=[*points, make_metric_point("numFailedTasks", "2026-01-04", 0)],
    ) == [
        (None, date(2026, 1, 1), 3, 1, 0.25, False, None),
        (None, date(2026, 1, 4), 0, 0, None, True, 3),
    ]


def test_query_at_scan_limit_counts_as_capped_and_costs_reset_monthly(run):
    scans = [
        ("01-30", 104_857_599),
        ("01-30", 10**12 - 104_857_599),
        ("01-31", 10**12),
        ("02-01", 104_857_600),
    ]
    points = [
        make_metric_point("DataScannedInBytes", f"2026-{month_day}", num_bytes)
        for month_day, num_bytes in scans
    ]
    actual = run(
        "scan_cost_report",
        "day",
        "queries",
        "capped_queries",
        "month_to_date_usd",
        metric_points=points,
    )
    assert [row[1:] for row in actual] == [
        (2, 1, 5.0),
        (1, 1, 10.0),
        (1, 1, 0.000524288),
    ]


def test_frequent_lookups_deduplicates_requests(run):
    raw_ids = ["7"] * 5 + [str(n) for n in range(100, 2_095)] + [None, ""]
    rows = [
        {"request_id": n, "requested_at": day(1), "employee_id": raw_id}
        for n, raw_id in enumerate(raw_ids)
    ]
    assert run("frequent_lookups", lookup_requests=rows + [rows[9]] * 50) == [
        ("7", 5, 2_000)
    ]
