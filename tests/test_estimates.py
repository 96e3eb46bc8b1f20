"""Tests that sketch-based approximations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from wagelake.plans.reports.departments import (
    PERCENTILES,
    approx_salary_percentiles,
    read_paid_employees,
)
from wagelake.plans.serving.usage import approx_distinct_lookups
from wagelake.sources.tables import read_table


@pytest.fixture(params=["training_dir", "repeated_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_actual_salaries_within_one_percent_rank_error(
    spark, data_dir
):
    salaries_by_group = defaultdict(list)
    paid_df = read_paid_employees(spark, data_dir).select("deptid", "salary")
    for deptid, salary in paid_df.orderBy("salary").collect():
        salaries_by_group["department", deptid].append(salary)
        salaries_by_group["company", None].append(salary)

    rows = approx_salary_percentiles(spark, data_dir).collect()
    assert len(rows) == len(salaries_by_group) * len(PERCENTILES)
    for row in rows:
        salaries = salaries_by_group[row.scope, row.deptid]
        min_rank = bisect_left(salaries, row.salary) + 1
        max_rank = bisect_right(salaries, row.salary)
        target_rank = len(salaries) * row.percentile / 100
        tolerance = len(salaries) / 100 + 1
        assert row.headcount == len(salaries)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_approx_distinct_id_count_is_within_five_percent(spark, data_dir):
    requests_by_period = defaultdict(list)
    for request in read_table(spark, data_dir, "lookup_requests").collect():
        day = request.requested_at.date()
        if request.employee_id:
            for period in (
                ("day", day),
                ("week", day - timedelta(days=day.weekday())),
                ("all", None),
            ):
                requests_by_period[period].append(request)

    rows = approx_distinct_lookups(spark, data_dir).collect()
    assert len(rows) == len(requests_by_period)
    for row in rows:
        requests = requests_by_period[row.period, row.period_start]
        timestamps = [request.requested_at for request in requests]
        exact_count = len({request.employee_id for request in requests})
        assert row.distinct_ids == pytest.approx(exact_count, rel=0.05, abs=2)
        assert (row.first_request, row.last_request) == (
            min(timestamps),
            max(timestamps),
        )
