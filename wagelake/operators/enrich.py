"""Enrich raw employee records for downstream sinks and reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.functions import pay
from wagelake.functions.dates import parse_leading_date
from wagelake.operators.columns import cast_columns
from wagelake.operators.joins import lookup_join
from wagelake.operators.skew import WEIGHT_COLUMN, is_small, settled
from wagelake.scratch import materialize_for_step

_PUBLISHED_TYPES = {
    "deptid": "string",
    "managerid": "string",
    "salary": "double",
    "maxsalaryrange": "double",
    "minsalaryrange": "double",
    "highesttitlesalary": "double",
    "budget": "bigint",
}


def with_department(
    df: DataFrame, departments: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add the department name, pay band and budget, or nulls if no department matches."""
    columns = ("deptid", "departmentname", "maxsalaryrange", "minsalaryrange", "budget")
    return lookup_join(df, departments.select(*columns), "deptid", keys_from=keys_from)


def with_manager(
    df: DataFrame, managers: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add the manager name, active flag and level, or nulls if no manager matches."""
    columns = ("managerid", "managername", "isactive", "level")
    return lookup_join(df, managers.select(*columns), "managerid", keys_from=keys_from)


def with_title_ceiling(
    df: DataFrame, peers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``highesttitlesalary``: the maximum salary among ``peers`` with exactly the same job title.

    Null titles form their own group. Uses an aggregate and a join because a window would sort all
    rows with the most common title in a single task. ``peers`` must include the rows of ``df``.
    """
    keys = [*by, "jobtitle"]
    max_salaries = settled(
        peers.groupBy(*keys).agg(F.max("salary").alias("highesttitlesalary"))
    )
    return lookup_join(df, max_salaries, keys, nulls_match=True, keys_from=peers)


def get_clean_rows(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the rows a load would publish, in their raw types, with department columns and compa-ratio."""
    paid_employees = with_department(
        employees.filter(pay.is_paid_employee()), departments
    )
    return paid_employees.filter(pay.has_salary_band()).withColumn(
        "comparatio", pay.compa_ratio()
    )


def enrich(
    employees: DataFrame,
    departments: DataFrame,
    managers: DataFrame,
    *,
    peers: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add all lookup and derived columns and cast to the published types. No rows are dropped.

    ``reason`` holds the reject reason and is null for valid rows. The maximum salary per title is
    computed over ``peers`` (by default ``employees``, including rejected rows), separately for each
    ``by`` group.
    """
    if peers or is_small(employees):
        df = with_manager(with_department(employees, departments), managers)
        df = with_title_ceiling(df, peers or employees, by)
    else:
        df = _join_lookups_skew_aware(
            employees, departments, managers, [*by, "jobtitle"]
        )
    return cast_columns(df, _PUBLISHED_TYPES).withColumns(
        {
            "hiredate": parse_leading_date("hiredate"),
            "comparatio": pay.compa_ratio(),
            "requiresreview": pay.requires_review(pay.compa_ratio()),
            "reason": pay.reject_reason(),
        }
    )


def _join_lookups_skew_aware(
    employees: DataFrame,
    departments: DataFrame,
    managers: DataFrame,
    title_keys: list[str],
) -> DataFrame:
    """Run the three lookup joins on a large input, precomputing maximum salaries and hot keys in one pass."""
    keys = [*title_keys, "deptid", "managerid"]
    key_stats = employees.groupingSets(
        [title_keys, ["deptid"], ["managerid"]], *keys
    ).agg(
        F.count("*").alias(WEIGHT_COLUMN),
        F.max("salary").alias("highesttitlesalary"),
        *((F.grouping(key) == 0).alias(f"by_{key}") for key in keys[-3:]),
    )
    key_stats = materialize_for_step(key_stats)
    title_stats = key_stats.filter("by_jobtitle")
    max_salaries = materialize_for_step(
        title_stats.select(*title_keys, "highesttitlesalary")
    )
    df = with_department(employees, departments, key_stats.filter("by_deptid"))
    df = with_manager(df, managers, key_stats.filter("by_managerid"))
    return lookup_join(
        df, max_salaries, title_keys, nulls_match=True, keys_from=title_stats
    )


def filter_accepted(enriched_df: DataFrame) -> DataFrame:
    """Return the rows with no reject reason, using a predicate that can be pushed down to the scan."""
    return enriched_df.filter(pay.is_paid_employee() & pay.has_salary_band()).drop(
        "reason"
    )


def filter_rejected(enriched_df: DataFrame) -> DataFrame:
    return enriched_df.filter(F.col("reason").isNotNull())
