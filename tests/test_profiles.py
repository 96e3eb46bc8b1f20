"""Tests for profile lookup service responses."""

import json

from tests.tables import DEPARTMENTS, MANAGERS, employee, make_df
from wagelake.operators.enrich import filter_accepted, enrich
from wagelake.operators.profiles import (
    PROFILE,
    build_lookup_responses,
    to_profile_items,
)


def store(spark, *employees):
    enriched_df = enrich(
        make_df(spark, employees, "raw_employees"),
        make_df(spark, DEPARTMENTS, "raw_departments"),
        make_df(spark, MANAGERS, "raw_managers"),
    )
    return to_profile_items(filter_accepted(enriched_df))


def get_lookup_responses(spark, items_df, *employee_ids) -> dict:
    requests_df = make_df(
        spark,
        [{"employee_id": employee_id} for employee_id in employee_ids],
        "employee_id string",
    )
    rows = build_lookup_responses(requests_df, items_df).collect()
    assert len(rows) == len(employee_ids)
    return {row.employee_id: (row.status, json.loads(row.body)) for row in rows}


def test_known_id_returns_all_profile_fields(spark):
    items_df = store(spark, employee(1001), employee(1002, salary=95_000))
    assert get_lookup_responses(spark, items_df, "1001")["1001"] == (
        200,
        {
            "EmployeeID": "1001",
            "Name": "Pat Fenwick1001",
            "Email": "pat1001@example.test",
            "Department": "Sales",
            "JobTitle": "Agent",
            "Manager": "Ada Quill",
            "ManagerLevel": "Director",
            "HireDate": "2024-03-05",
            "City": "Elmford",
            "State": "QA",
            "EmploymentStatus": "Full-Time",
            "Salary": 80_000.0,
            "CompaRatio": 0.8,
            "HighestTitleSalary": 95_000.0,
            "RequiresReview": False,
        },
    )


def test_missing_and_unknown_ids_return_errors(spark, both_plans):
    responses = get_lookup_responses(
        spark,
        store(spark, employee(0), employee(7)),
        None,
        "",
        "0",
        "07",
        " 7",
        "7",
        "7",
    )
    assert (
        responses[None] == responses[""] == (400, {"error": "employee_id is required"})
    )
    assert responses["07"] == (404, {"error": "Employee 07 not found"})
    assert [responses[employee_id][0] for employee_id in ("0", " 7", "7")] == [
        200,
        404,
        200,
    ]


def test_unknown_names_fall_back_to_source_labels_and_zero_compa_ratio_is_null(spark):
    overrides = {
        "deptid": 3,
        "department": "Copied",
        "managerid": 99,
        "manager": "Label",
        "salary": 300,
    }
    items_df = store(spark, employee(1, firstname=None, **overrides))
    item = items_df.first()
    assert (item.PK, item.SK, item.ManagerName, item.CompaRatio) == (
        "EMP#1",
        "PROFILE",
        "",
        0,
    )

    body = get_lookup_responses(spark, items_df, "1")["1"][1]
    assert (body["Name"], body["Department"], body["Manager"]) == (
        "Fenwick1",
        "Copied",
        "Label",
    )
    assert body["CompaRatio"] is None


def test_missing_numeric_fields_are_null_and_non_profile_items_are_ignored(spark):
    items_df = make_df(
        spark,
        [{"PK": "EMP#1", "SK": "PROFILE"}, {"PK": "EMP#2", "SK": "NOTE"}],
        PROFILE,
    )
    responses = get_lookup_responses(spark, items_df, "1", "2")
    assert (
        responses["1"][1]["Salary"],
        responses["1"][1]["CompaRatio"],
        responses["2"][0],
    ) == (None, None, 404)
