"""Data skew detection: find hot keys that have too many rows for one task.

Aggregations need no skew handling because Spark combines rows map-side before the shuffle. Joins
and windows send every row of a key to the same task, so ``joins`` and ``ordered`` use
``build_hot_key_predicate`` to choose keys to split. Small inputs skip detection and keep the plain plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake.scratch import materialize_for_step

_UNKNOWN_SIZE = 2**63 - 1
_SAMPLED_BYTES = 256 << 20

# Marks a DataFrame as a weighted summary of a larger one; holds the number of rows each row represents.
WEIGHT_COLUMN = "_stands_for_rows"


def input_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's total input size without executing it. Unknown sizes yield a huge value."""

    def sum_leaf_bytes(plan) -> int:
        leaves = plan.collectLeaves()
        return sum(
            int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
        )

    query_execution = df._jdf.queryExecution()
    size_bytes = sum_leaf_bytes(query_execution.analyzed())
    # A catalog table has no size estimate until the optimizer has pruned its partitions.
    return (
        size_bytes
        if size_bytes < _UNKNOWN_SIZE
        else sum_leaf_bytes(query_execution.optimizedPlan())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame's total input size is within the session's broadcast threshold.

    Such a DataFrame fits in a single task, so it needs no skew handling.
    """
    return input_bytes(df) <= _get_broadcast_threshold(df)


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's output size estimate is within the session's broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= _get_broadcast_threshold(df)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def settled(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary of a large input so that downstream steps see its actual size.

    The planner assumes an aggregate is as large as its input. It would otherwise shuffle a whole
    fact table to join it with a few thousand summary rows, and recompute the summary on every use.
    """
    return summary_df if is_small(summary_df) else materialize_for_step(summary_df)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    spark = df.sparkSession
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with more rows than an average partition, or None if there are none.

    Frequencies are estimated from a sample, and hot keys never outnumber shuffle partitions. The
    predicate only affects how rows are routed: results do not depend on which keys it matches.
    """
    if WEIGHT_COLUMN not in df.columns and is_small(df):
        return None
    num_partitions = get_shuffle_partitions(df)
    size_bytes = input_bytes(df)
    fraction = (
        _SAMPLED_BYTES / size_bytes
        if _SAMPLED_BYTES < size_bytes < _UNKNOWN_SIZE
        else 1.0
    )
    key_hash = F.xxhash64(*keys)
    if WEIGHT_COLUMN in df.columns:
        sample_df = df.select(key_hash.alias("key"), WEIGHT_COLUMN)
    else:
        sample_df = df.select(
            key_hash.alias("key"), F.lit(1).alias(WEIGHT_COLUMN)
        ).sample(fraction=fraction, seed=0)
    counts_df = sample_df.rollup("key").agg(F.sum(WEIGHT_COLUMN).alias("count"))
    key_counts = dict(counts_df.orderBy(F.desc("count")).take(num_partitions + 1))
    total = key_counts.pop(None, 0)
    hot_key_hashes = [
        key
        for key, count in key_counts.items()
        if count > max(total / num_partitions, 1)
    ]
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else None
