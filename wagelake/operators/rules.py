"""Data quality rules and the quality gate that enforces them.

A rule compares a dataset metric with a threshold. All rules that are plain aggregates share one
scan, as proposed by Schelter et al., "Automating Large-Scale Data Quality Verification"
(VLDB 2018).
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

PASSED = "Passed"
FAILED = "Failed"

_COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


@dataclass(frozen=True, eq=False)
class Rule:
    """A quality rule. ``observed`` is an aggregate, or a function from the dataset to a one-value DataFrame."""

    name: str
    observed: Column | Callable[[DataFrame], DataFrame]
    comparison: str = "="
    limit: float = 0

    def __post_init__(self):
        if self.comparison not in _COMPARISONS:
            raise ValueError(
                f"Rule {self.name}: unknown comparison {self.comparison!r}"
            )

    @property
    def is_aggregate(self) -> bool:
        return isinstance(self.observed, Column)

    def is_met_by(self, observed: Column) -> Column:
        """Return whether the observed metric satisfies the rule. A null metric always fails."""
        return F.coalesce(
            _COMPARISONS[self.comparison](observed, self.limit), F.lit(False)
        )


class GateError(RuntimeError):
    """Raised when at least one rule fails. ``failures`` holds each failed rule's outcome."""

    def __init__(self, failures: Sequence[Row]):
        self.failures = list(failures)
        descriptions = (
            f"{row.rule} (observed {row.observed})" for row in self.failures
        )
        super().__init__(f"Quality rules failed: {', '.join(descriptions)}")


def completeness(column: str, above: float) -> Rule:
    """Require the non-null ratio to be strictly above a threshold. An empty dataset counts as complete."""
    non_null_ratio = F.coalesce(F.try_divide(F.count(column), F.count("*")), F.lit(1.0))
    return Rule(f"completeness_{column}", non_null_ratio, ">", above)


def is_complete(column: str) -> Rule:
    return no_rows(f"is_complete_{column}", F.col(column).isNull())


def has_type(column: str, data_type: str) -> Rule:
    """Require every non-null value to be castable to ``data_type``."""
    cast_failed = F.col(column).isNotNull() & F.col(column).try_cast(data_type).isNull()
    return no_rows(f"type_{column}", cast_failed)


def no_rows(name: str, condition: Column) -> Rule:
    """Require that no row matches the condition. The metric is the number of matching rows."""
    return Rule(name, F.count_if(condition))


def all_rows(name: str, condition: Column) -> Rule:
    """Require every row to match the condition. The metric counts rows where it is false or null."""
    return no_rows(name, ~F.coalesce(condition, F.lit(False)))


def is_unique(column: str) -> Rule:
    """Require non-null values to be unique. The metric counts duplicates after the first occurrence."""
    return Rule(f"unique_{column}", F.count(column) - F.count_distinct(column))


def has_no_duplicate_rows(column: str) -> Rule:
    """Like ``is_unique``, but the metric also counts the first occurrence of each duplicated value."""

    def count_duplicate_rows(df: DataFrame) -> DataFrame:
        counts_df = df.filter(F.col(column).isNotNull()).groupBy(column).count()
        return counts_df.filter(F.col("count") > 1).agg(
            F.coalesce(F.sum("count"), F.lit(0))
        )

    return Rule(f"unique_{column}", count_duplicate_rows)


def custom_sql(name: str, query: str, comparison: str, limit: float) -> Rule:
    """Build a rule from a SQL query that returns one number and refers to the dataset as ``primary``."""
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    statement = f"WITH `primary` AS (SELECT * FROM {{rows}}) SELECT * FROM (\n{escaped_query}\n)"
    return Rule(
        name, lambda df: df.sparkSession.sql(statement, rows=df), comparison, limit
    )


def default_load_rules() -> list[Rule]:
    """Return the rules that every delivery must pass before any of its data is written."""
    return [
        completeness("employeeid", above=0.99),
        has_type("salary", "double"),
        no_rows("no_negative_salary", F.col("salary") < 0),
        is_unique("employeeid"),
    ]


def outcome(passed: Column) -> Column:
    return F.when(passed, PASSED).otherwise(FAILED)


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per rule, and per group if ``by`` is given. A failed rule does not stop the others.

    The output has the ``by`` columns, followed by ``total_rows``, ``gate_passed`` (whether all of
    the group's rules passed), ``rule``, ``observed`` and ``outcome``.
    """
    if not rules:
        raise ValueError("There are no rules to evaluate")
    if by and not all(rule.is_aggregate for rule in rules):
        raise ValueError("Only aggregate rules can be evaluated per group")

    rules_by_alias = {f"_rule_{index}": rule for index, rule in enumerate(rules)}
    aggregates = [
        rule.observed.alias(alias)
        for alias, rule in rules_by_alias.items()
        if rule.is_aggregate
    ]
    metrics_df = df.groupBy(*by).agg(F.count("*").alias("total_rows"), *aggregates)
    for alias, rule in rules_by_alias.items():
        if not rule.is_aggregate:
            metrics_df = metrics_df.withColumn(
                alias, _to_scalar_column(rule.name, rule.observed(df))
            )

    passed = {
        alias: rule.is_met_by(F.col(alias)) for alias, rule in rules_by_alias.items()
    }
    outcomes = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.col(alias).cast("double").alias("observed"),
            outcome(passed[alias]).alias("outcome"),
        )
        for alias, rule in rules_by_alias.items()
    ]
    gate_passed = reduce(operator.and_, passed.values()).alias("gate_passed")
    return metrics_df.select(
        *by, "total_rows", gate_passed, F.inline(F.array(*outcomes))
    )


def enforce_quality_gate(outcomes_df: DataFrame) -> None:
    """Raise ``GateError`` if any of the evaluated rules failed."""
    failures = outcomes_df.filter(F.col("outcome") == FAILED).collect()
    if failures:
        raise GateError(failures)


def _to_scalar_column(rule_name: str, result_df: DataFrame) -> Column:
    """Convert the result to a scalar subquery. The schema is validated eagerly, the row count on execution."""
    if len(result_df.schema) != 1 or not isinstance(
        result_df.schema[0].dataType, NumericType
    ):
        raise ValueError(
            f"Rule {rule_name} must give one number, not {result_df.schema.simpleString()}"
        )
    row_count_error = F.raise_error(
        F.lit(f"Rule {rule_name} must give exactly one row")
    )
    scalar_value = F.when(F.count("*") == 1, F.max("value")).otherwise(row_count_error)
    return result_df.toDF("value").limit(2).agg(scalar_value).scalar()
