"""Skew-safe sorting, running totals, lag/lead values and as-of joins.

A window sorts each group in a single task, so only non-skewed groups use a plain window. Rows
with hot keys are range-partitioned by the sort order, each range is processed by its own task,
and a summary with one row per range propagates state across range boundaries.

Rows in a window must be unique on the combination of group keys and order columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelake.operators.joins import join_on, lookup_join
from wagelake.operators.skew import (
    build_hot_key_predicate,
    settled,
    get_shuffle_partitions,
)
from wagelake.scratch import materialize_for_step

_RANGE_COLUMN = "_range"


def sort_globally(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort all rows, breaking ties by input partition so equal keys can be spread across tasks."""
    return df.orderBy(*order_by, F.spark_partition_id())


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows (``before``) and all its rows (``total``)."""

    def with_window_sums(
        input_df: DataFrame,
        partition_cols: Sequence[str],
        order_cols: Sequence[str],
        amount: Column,
    ):
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        preceding_sum = F.coalesce(F.sum(amount).over(preceding_window), F.lit(0))
        return input_df.withColumns(
            {"before": preceding_sum, "total": F.sum(amount).over(full_window)}
        )

    non_skewed_df, skewed_df = _split_hot_groups(df, keys, order_by)
    result_df = with_window_sums(non_skewed_df, keys, order_by, value)
    if skewed_df is None:
        return result_df

    range_keys = [*keys, _RANGE_COLUMN]
    range_sums_df = skewed_df.groupBy(*range_keys).agg(F.sum(value).alias("_sum"))
    offsets_df = with_window_sums(range_sums_df, keys, [_RANGE_COLUMN], F.col("_sum"))
    offsets_df = offsets_df.select(
        *range_keys, F.col("before").alias("_carried"), "total"
    )
    joined_df = join_on(
        with_window_sums(skewed_df, range_keys, order_by, value).drop("total"),
        offsets_df,
        range_keys,
    )
    joined_df = joined_df.withColumn("before", F.col("before") + F.col("_carried"))
    return result_df.unionByName(joined_df.drop(_RANGE_COLUMN, "_carried"))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    output_col: str = "previous",
    *,
    backwards: bool = False,
) -> DataFrame:
    """Add a struct of the previous row's ``columns``, null on a group's first row.

    With ``backwards``, the struct holds the next row's values instead.
    """
    values = F.struct(*columns)
    offset_fn = F.lead if backwards else F.lag

    def adjacent_value(
        value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        return offset_fn(value).over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )

    non_skewed_df, skewed_df = _split_hot_groups(df, keys, order_by)
    result_df = non_skewed_df.withColumn(
        output_col, adjacent_value(values, keys, order_by)
    )
    if skewed_df is None:
        return result_df

    range_keys = [*keys, _RANGE_COLUMN]
    boundary_value = (F.min_by if backwards else F.max_by)(values, F.struct(*order_by))
    boundaries_df = skewed_df.groupBy(*range_keys).agg(boundary_value.alias("_edge"))
    carryover_df = boundaries_df.select(
        *range_keys,
        adjacent_value(F.col("_edge"), keys, [_RANGE_COLUMN]).alias("_carried"),
    )
    joined_df = join_on(
        skewed_df.withColumn(output_col, adjacent_value(values, range_keys, order_by)),
        carryover_df,
        range_keys,
    )
    joined_df = joined_df.withColumn(output_col, F.coalesce(output_col, "_carried"))
    return result_df.unionByName(joined_df.drop(_RANGE_COLUMN, "_carried"))


def with_next_event(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Forward as-of join: add a struct of the group's first event at or after each row's time.

    Rows and events are unioned, sorted and numbered by the count of preceding events. Each row
    then has the same number as its next event, so an equi-join replaces pairwise comparison.
    """
    is_event = F.col(output_col).isNotNull()
    left_df = df.select(*keys, time_col, F.struct("*").alias("_row"))
    right_df = events_df.select(*keys, time_col, F.struct("*").alias(output_col))
    combined_df = left_df.unionByName(right_df, allowMissingColumns=True).withColumn(
        "_event", is_event.cast("int")
    )
    numbered_df = settled(
        with_running_total(combined_df, keys, [time_col, "_event"], F.col("_event"))
    )
    next_events_df = numbered_df.filter(is_event).select(*keys, "before", output_col)
    joined_df = lookup_join(
        numbered_df.filter(~is_event).drop(output_col),
        next_events_df,
        [*keys, "before"],
        nulls_match=True,
    )
    return joined_df.select("_row.*", output_col)


def _split_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-skewed rows, and the hot-key rows with a range id (None if no key is hot)."""
    is_hot_key = build_hot_key_predicate(df, keys)
    if is_hot_key is None:
        return df, None
    skewed_df = df.filter(is_hot_key).repartitionByRange(
        get_shuffle_partitions(df), *keys, *order_by
    )
    # Range boundaries are resampled on every evaluation, so materialize to keep the range ids stable.
    return df.filter(~is_hot_key), materialize_for_step(
        skewed_df.withColumn(_RANGE_COLUMN, F.spark_partition_id())
    )
