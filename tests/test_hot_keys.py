"""Tests that skew handling distributes hot keys across tasks without changing results."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from wagelake.operators.joins import join_on, lookup_join
from wagelake.operators.ordered import (
    sort_globally,
    with_next_event,
    with_previous,
    with_running_total,
)
from wagelake.operators.quantiles import histogram, quantile
from wagelake.operators.skew import build_hot_key_predicate

NUM_ROWS = 6000


@pytest.fixture
def rows(spark, large_input_plans):
    """Return a skewed DataFrame in which key 0 and the null key each hold a third of the rows."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 400 + 1)
    value = F.when(row_id % 11 > 0, row_id * 7919 % 1000)
    return spark.range(0, NUM_ROWS, 1, 8).select(
        "id", key.cast("bigint").alias("key"), value.alias("value")
    )


@pytest.fixture
def table(spark):
    return spark.range(300).select(
        F.nullif("id", F.lit(299)).alias("key"), (F.col("id") * 2).alias("extra")
    )


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_only_keys_exceeding_average_rows_per_task_are_hot(rows):
    assert {
        row.key for row in rows.filter(build_hot_key_predicate(rows, ["key"])).collect()
    } == {0, None}
    assert build_hot_key_predicate(rows, ["id"]) is None


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(rows, table, how, nulls_match):
    expected_df = join_on(rows, table, ["key"], how, nulls_match=nulls_match)
    assert_same_rows(
        lookup_join(rows, table, "key", how, nulls_match=nulls_match).collect(),
        expected_df.collect(),
    )


def test_lookup_join_distributes_identical_rows_across_partitions(
    spark, table, large_input_plans, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    single_key_df = spark.range(0, NUM_ROWS, 1, 32).select(
        F.floor(F.col("id") / NUM_ROWS).alias("key")
    )
    assert max_partition_rows(single_key_df.join(table, "key")) == NUM_ROWS
    assert (
        max_partition_rows(lookup_join(single_key_df, table, "key", "inner"))
        <= NUM_ROWS / 2
    )


def test_lookup_join_rejects_mismatched_key_types(rows, table):
    with pytest.raises(ValueError, match="different types"):
        lookup_join(rows, table.withColumn("key", F.col("key").cast("string")), "key")


def test_global_sort_distributes_ties_across_partitions(rows, configure):
    configure("spark.sql.adaptive.enabled", "false")
    sorted_rows = (
        sort_globally(rows, "key")
        .select("key", F.spark_partition_id().alias("task"))
        .collect()
    )
    keys = [row.key or 0 for row in sorted_rows]
    assert keys == sorted(keys)
    assert max(Counter(row.task for row in sorted_rows).values()) < NUM_ROWS / 4


def test_running_totals_match_window_sum(rows):
    window = Window.partitionBy("key").orderBy("id")
    amount = F.zeroifnull("value")
    total = F.sum(amount).over(Window.partitionBy("key"))
    expected_df = rows.withColumns(
        {"before": F.sum(amount).over(window) - amount, "total": total}
    )
    assert_same_rows(
        with_running_total(rows, ["key"], ["id"], amount).collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_with_previous_matches_window_lag_and_lead(rows, backwards):
    offset_fn = F.lead if backwards else F.lag
    expected_df = rows.withColumn(
        "previous",
        offset_fn(F.struct("value")).over(Window.partitionBy("key").orderBy("id")),
    )
    actual_df = with_previous(rows, ["key"], ["id"], ["value"], backwards=backwards)
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_next_event_is_earliest_at_or_after_each_row(rows):
    events_df = rows.filter(F.col("id") % 50 == 0).select("key", "id")
    times_by_key = defaultdict(list)
    for event in events_df.collect():
        times_by_key[event.key].append(event.id)
    actual_rows = with_next_event(rows, events_df, ["key"], "id", "next").collect()
    assert len(actual_rows) == NUM_ROWS
    for row in actual_rows:
        expected = min(
            (time for time in times_by_key[row.key] if time >= row.id), default=None
        )
        assert (row.next.id if row.next else None) == expected


def test_quantiles_from_histograms_are_exact(rows):
    non_null_df = rows.filter(F.col("value").isNotNull())
    quartiles = histogram(non_null_df, ["key"], "value").groupBy("key")
    quartiles = quartiles.agg(
        *(quantile("value", fraction) for fraction in (0.25, 0.5, 0.75))
    )
    groups = non_null_df.groupBy("key").agg(F.collect_list("value")).collect()
    expected = [
        (key, *np.quantile(values, [0.25, 0.5, 0.75])) for key, values in groups
    ]
    assert_same_rows(quartiles.collect(), expected)
