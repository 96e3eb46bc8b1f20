"""Exact ranks and quantiles computed from histograms, without collecting a group's values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake.operators.ordered import with_running_total
from wagelake.operators.skew import settled


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct value, with its frequency and cumulative count.

    ``count`` is the number of rows with the value (or their summed ``weight``), ``before`` is the
    number with a smaller value, and ``total`` is the size of the group.
    """
    frequency = F.count("*") if weight is None else F.sum(weight)
    counts_df = settled(df.groupBy(*keys, value_col).agg(frequency.alias("count")))
    return with_running_total(counts_df, keys, [value_col], F.col("count"))


def quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate for the linearly interpolated quantile of a group's ``histogram`` rows."""

    def fractional_rank(total: Column) -> Column:
        return (total - 1) * probability

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("before") <= index, F.col(value_col).cast("double")))

    lower = value_at(F.floor(fractional_rank(F.col("total"))))
    upper = value_at(F.ceil(fractional_rank(F.col("total"))))
    return lower + (upper - lower) * (fractional_rank(F.max("total")) % 1)
