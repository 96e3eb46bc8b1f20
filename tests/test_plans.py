"""Tests for the physical plan properties the jobs need to scale, and for report sort order."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.operators.enrich import enrich
from wagelake.operators.joins import lookup_join
from wagelake.plans.loading.batch import Inputs
from wagelake.queries import QUERIES


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_descriptions(configure):
    configure("spark.sql.maxMetadataStringLength", "5000")


def load_enriched_employees(spark, data_dir: str) -> DataFrame:
    inputs = Inputs.from_directory(spark, data_dir)
    return enrich(inputs.employees, inputs.departments, inputs.managers)


def test_enrichment_does_not_shuffle_employees_when_lookups_are_small(
    spark, sample_dir
):
    plan = get_executed_plan(load_enriched_employees(spark, sample_dir))
    assert plan.count("BroadcastHashJoin") == 3
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["jobtitle"]
    assert "partial_max(salary" in plan
    assert "Window" not in plan


def test_enrichment_salts_hot_keys_without_forcing_broadcast(
    spark, repeated_dir, large_input_plans
):
    plan = get_executed_plan(load_enriched_employees(spark, repeated_dir))
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(managerid#\w+, _salt", plan)


def test_small_lookup_is_broadcast_when_planner_overestimates_size(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "50k")
    df = spark.range(100_000).select(F.least("id", F.lit(500)).alias("key"))
    lookup_df = spark.range(1000).toDF("key").join(spark.range(1000).toDF("key"), "key")
    result_df = lookup_join(df, lookup_df, "key", "inner")
    assert "hashpartitioning" not in get_executed_plan(result_df)
    assert result_df.count() == 100_000


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_executed_plan(QUERIES["department_summary"](spark, sample_dir))
    assert "ReadSchema: struct<employeeid:bigint,deptid:bigint,salary:int>" in plan
    assert "GreaterThan(salary,0)" in plan


def test_lake_scan_prunes_partitions(spark, odd_dir):
    df = QUERIES["lake_scan"](spark, odd_dir)
    assert re.search(
        r"PartitionFilters: \[[^\]]*dept#\d+ = 7101", get_executed_plan(df)
    )
    assert "(1 paths)" in get_executed_plan(df)


@pytest.mark.parametrize("name", ["top_earners", "profile_sample"])
def test_top_k_reports_avoid_global_sort(spark, sample_dir, name):
    assert "TakeOrderedAndProject" in get_executed_plan(
        QUERIES[name](spark, sample_dir)
    )


def test_audit_sample_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(QUERIES["stratified_audit_sample"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("review_queue", lambda row: -row.comparatio),
        ("department_summary", lambda row: -row.avg_salary),
        ("top_earners", lambda row: (-row.pct_of_title_max, row.employeeid)),
        ("hiring_trend", lambda row: (-(row.year or 0), -row.hires)),
        (
            "list_partitions",
            lambda row: (row.year is None, row.year, row.month, row.dept),
        ),
    ],
)
def test_reports_are_sorted(spark, sample_dir, name, key):
    keys = list(map(key, QUERIES[name](spark, sample_dir).collect()))
    assert keys == sorted(keys)
