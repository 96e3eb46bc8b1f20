"""Tests for passing and failing cases of each data quality rule type."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.tables import make_df
from wagelake.operators import rules


def values(spark, *texts):
    return make_df(spark, [{"value": text} for text in texts], "value string")


@pytest.mark.parametrize(
    ("make_rule", "texts", "observed", "outcome"),
    [
        (
            lambda: rules.completeness("value", 0.99),
            ["1"] * 100 + [None],
            100 / 101,
            "Passed",
        ),
        (
            lambda: rules.completeness("value", 0.99),
            ["1"] * 99 + [None],
            0.99,
            "Failed",
        ),
        (lambda: rules.completeness("value", 0.99), [], 1, "Passed"),
        (lambda: rules.is_complete("value"), ["", "1"], 0, "Passed"),
        (lambda: rules.is_complete("value"), [None, "1"], 1, "Failed"),
        (lambda: rules.has_type("value", "double"), ["1.5", None], 0, "Passed"),
        (lambda: rules.has_type("value", "double"), ["1.5", "N/A"], 1, "Failed"),
        (lambda: rules.is_unique("value"), ["1", None, None], 0, "Passed"),
        (lambda: rules.is_unique("value"), ["1", "1", "1"], 2, "Failed"),
        (lambda: rules.has_no_duplicate_rows("value"), ["1", None, None], 0, "Passed"),
        (lambda: rules.has_no_duplicate_rows("value"), ["1", "1", "1"], 3, "Failed"),
        (lambda: rules.all_rows("positive", F.col("value") > 0), ["1"], 0, "Passed"),
        (
            lambda: rules.all_rows("positive", F.col("value") > 0),
            ["1", "0", None],
            2,
            "Failed",
        ),
        (
            lambda: rules.custom_sql("n", "SELECT count(*) FROM primary;", "=", 2),
            ["1", "2"],
            2,
            "Passed",
        ),
        (
            lambda: rules.custom_sql(
                "n", "SELECT max(length(value)) FROM primary", "<", 9
            ),
            [],
            None,
            "Failed",
        ),
        (
            lambda: rules.custom_sql("n", "SELECT length('{x}')", "=", 0),
            ["1"],
            3,
            "Failed",
        ),
    ],
)
def test_rule_reports_observed_value_and_outcome(
    spark, make_rule, texts, observed, outcome
):
    result = rules.evaluate_rules(values(spark, *texts), [make_rule()]).first()
    assert (result.observed, result.outcome, result.total_rows) == (
        observed,
        outcome,
        len(texts),
    )


def test_quality_gate_reports_all_failed_rules(spark):
    ruleset = [
        rules.is_complete("value"),
        rules.is_unique("value"),
        rules.has_type("value", "int"),
    ]
    rules.enforce_quality_gate(rules.evaluate_rules(values(spark, "1", "2"), ruleset))
    with pytest.raises(rules.GateError) as exc_info:
        rules.enforce_quality_gate(
            rules.evaluate_rules(values(spark, "1", "1", None), ruleset)
        )
    assert {row.rule for row in exc_info.value.failures} == {
        "is_complete_value",
        "unique_value",
    }


def test_rules_are_evaluated_per_group(spark):
    df = make_df(
        spark, [{"run": run, "value": 1} for run in (1, 2, 2)], "run int, value int"
    )
    outcomes_df = rules.evaluate_rules(df, [rules.is_unique("value")], by=["run"])
    assert dict(outcomes_df.select("run", "gate_passed").collect()) == {
        1: True,
        2: False,
    }


@pytest.mark.parametrize(
    ("query", "error"),
    [
        ("SELECT 1, 2 FROM primary", ValueError),
        ("SELECT max(value) FROM primary", ValueError),
        ("SELECT 1 FROM primary", Py4JJavaError),
        ("SELECT 1 FROM primary WHERE false", Py4JJavaError),
    ],
)
def test_custom_sql_rule_must_return_numeric_scalar(spark, query, error):
    with pytest.raises(error, match="must give"):
        rules.evaluate_rules(
            values(spark, "1", "2"), [rules.custom_sql("bad", query, "=", 1)]
        ).collect()


def test_rejects_unknown_comparison_operator(spark):
    with pytest.raises(ValueError, match="unknown comparison"):
        rules.custom_sql("bad", "SELECT 1", "~", 1)
