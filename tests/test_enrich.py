"""Tests for the compensation enrichment rules."""

from datetime import date

import pytest
from pyspark.sql import Row

from tests.tables import DEPARTMENTS, MANAGERS, employee, make_df
from wagelake.operators.enrich import filter_accepted, enrich, filter_rejected


def enrich_employees(spark, employees, **options):
    return enrich(
        make_df(spark, employees, "raw_employees"),
        make_df(spark, DEPARTMENTS, "raw_departments"),
        make_df(spark, MANAGERS, "raw_managers"),
        **options,
    )


def collect_by_id(df) -> dict[int, Row]:
    return {row.employeeid: row for row in df.collect()}


# Each case: (overrides to the default employee, expected compa-ratio, review flag, rejection reason).
CASES = [
    ({"salary": 80_000}, 0.8, False, None),
    ({"salary": 110_000}, 1.1, True, None),
    ({"salary": 100_000}, 1.0, False, None),
    ({"salary": 100_499}, 1.0, False, None),
    ({"salary": 100_500}, 1.01, True, None),
    ({"salary": 400}, 0.0, False, None),
    ({"salary": 50_000, "managerid": 11}, 0.5, True, None),
    ({"salary": 120_000, "managerid": 11}, 1.2, True, None),
    ({"managerid": 12}, 0.8, False, None),
    ({"managerid": 13}, 0.8, True, None),
    ({"managerid": 99}, 0.8, True, None),
    ({"managerid": None}, 0.8, True, None),
    ({"salary": 0}, 0.0, False, "negative_salary"),
    ({"salary": -10_000}, -0.1, False, "negative_salary"),
    ({"salary": None}, None, None, "null_salary"),
    ({"salary": None, "deptid": 99}, None, None, "null_salary"),
    ({"salary": 0, "deptid": 99}, None, None, "null_comparatio_unmatched_dept"),
    ({"deptid": None, "managerid": 11}, None, True, "null_comparatio_unmatched_dept"),
    ({"deptid": 4}, None, None, "null_comparatio_unmatched_dept"),
    ({"deptid": 5}, None, None, "null_comparatio_unmatched_dept"),
]


def test_computes_compa_ratio_review_flag_and_rejection_reason(spark, both_plans):
    rows = collect_by_id(
        enrich_employees(
            spark, [employee(n, **case[0]) for n, case in enumerate(CASES)]
        )
    )
    for employee_id, (overrides, *expected) in enumerate(CASES):
        row = rows[employee_id]
        assert [row.comparatio, row.requiresreview, row.reason] == expected, overrides


def test_accepted_and_rejected_rows_are_complements(spark):
    employees = [employee(n, **case[0]) for n, case in enumerate(CASES)] + [
        employee(None)
    ]
    enriched_df = enrich_employees(spark, employees)
    valid_ids = {n for n, case in enumerate(CASES) if case[-1] is None}
    assert collect_by_id(filter_accepted(enriched_df)).keys() == valid_ids
    assert collect_by_id(filter_rejected(enriched_df)).keys() == set(
        range(len(CASES))
    ) - valid_ids | {None}
    assert collect_by_id(filter_rejected(enriched_df))[None].reason == "null_employeeid"


def test_lookup_columns_are_joined_and_null_when_unmatched(spark):
    rows = collect_by_id(
        enrich_employees(spark, [employee(1), employee(2, deptid=99, managerid=99)])
    )
    assert (rows[1].departmentname, rows[1].managername, rows[1].level) == (
        "Sales",
        "Ada Quill",
        "Director",
    )
    assert (rows[1].maxsalaryrange, rows[1].minsalaryrange, rows[1].budget) == (
        100_000,
        40_000,
        900_000,
    )
    assert (rows[2].departmentname, rows[2].managername, rows[2].level) == (
        None,
        None,
        None,
    )


def test_highest_title_salary_is_case_sensitive_and_includes_rejected_rows_and_null_titles(
    spark, both_plans
):
    employees = [
        employee(1, salary=80_000),
        employee(2, salary=95_000, deptid=99),
        employee(3, salary=120_000, jobtitle="agent"),
        employee(4, salary=10, jobtitle=None),
        employee(5, salary=20, jobtitle=None),
        employee(6, salary=None, jobtitle="Unpaid"),
    ]
    max_salaries = {
        n: row.highesttitlesalary
        for n, row in collect_by_id(enrich_employees(spark, employees)).items()
    }
    assert max_salaries == {1: 95_000, 2: 95_000, 3: 120_000, 4: 20, 5: 20, 6: None}


def test_highest_title_salary_supports_extra_grouping_columns(spark):
    employees = [employee(1, state="QA"), employee(2, state="QB", salary=90_000)]
    rows = collect_by_id(enrich_employees(spark, employees, by=["state"]))
    assert (rows[1].highesttitlesalary, rows[2].highesttitlesalary) == (80_000, 90_000)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2024-02-29", date(2024, 2, 29)),
        ("2024-03-05 09:00:00", date(2024, 3, 5)),
        ("2023-02-29", None),
        ("2024", None),
        ("05/03/2024", None),
    ],
)
def test_invalid_hire_date_becomes_null_without_rejecting_row(spark, text, expected):
    assert (
        filter_accepted(enrich_employees(spark, [employee(1, hiredate=text)]))
        .first()
        .hiredate
        == expected
    )
