"""Deduplicate rows by key.

These operators use aggregations rather than windows, so duplicates are combined map-side before
the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.operators.columns import drop_null_keys

# Columns that sort employee updates in arrival order.
ARRIVAL_ORDER = ("delivery", "line_id")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row that sorts last by ``order_by`` for each key. Nulls sort first."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each employee, by arrival order."""
    return get_latest_records(drop_null_keys(updates_df), ["employeeid"], ARRIVAL_ORDER)


def deduplicate_with_counts(df: DataFrame, key: str = "employeeid") -> DataFrame:
    """Return one row per non-null key, with the key's original row count in ``copies``.

    Values come from an arbitrary duplicate, so they are only meaningful where ``copies`` is 1.
    """
    value_cols = [name for name in df.columns if name != key]
    grouped = drop_null_keys(df, key).groupBy(key)
    deduplicated_df = grouped.agg(
        F.first(F.struct(*value_cols)).alias("_row"), F.count("*").alias("copies")
    )
    return deduplicated_df.select(key, "_row.*", "copies").select(*df.columns, "copies")


def filter_unique_keys(df: DataFrame, key: str = "employeeid") -> DataFrame:
    """Return the rows whose key is non-null and occurs exactly once."""
    return deduplicate_with_counts(df, key).filter(F.col("copies") == 1).drop("copies")
