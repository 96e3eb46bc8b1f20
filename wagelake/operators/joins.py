"""Many-to-one joins that handle skewed join keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake.operators.skew import (
    WEIGHT_COLUMN,
    build_hot_key_predicate,
    is_small,
    get_shuffle_partitions,
    will_be_broadcast,
)
from wagelake.scratch import materialize_for_step

_SALT_COLUMN = "_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has few rows per join key, usually one.

    No broadcast is forced: Spark broadcasts ``lookup_df`` if it is under the session's threshold.
    Otherwise the join shuffles, and hot keys are salted across all tasks, with their lookup rows
    replicated for each salt value. Adaptive query execution (AQE) cannot be relied on for this,
    because it skips skew handling when the other side comes directly from an aggregation.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``keys_from`` is an optional,
    cheaper DataFrame for hot key detection. It holds either the same keys as ``df`` or their row
    counts in ``WEIGHT_COLUMN``.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        if df.schema[key].dataType != lookup_df.schema[key].dataType:
            raise ValueError(f"The two sides hold {key} in different types")

    is_hot_key = None
    if (keys_from and WEIGHT_COLUMN in keys_from.columns) or not is_small(
        keys_from or df
    ):
        if is_small(lookup_df) and not will_be_broadcast(lookup_df):
            # The planner estimates a join's size as the product of its inputs; materialize to get the actual size.
            lookup_df = materialize_for_step(lookup_df)
        if not will_be_broadcast(lookup_df):
            is_hot_key = build_hot_key_predicate(keys_from or df, keys)
    if is_hot_key is None:
        return join_on(df, lookup_df, keys, how, nulls_match=nulls_match)

    # Salt by input partition id, which is stable across task retries and also distributes identical rows.
    num_salts = get_shuffle_partitions(df)
    salted_df = df.withColumn(
        _SALT_COLUMN,
        F.when(is_hot_key, F.spark_partition_id() % num_salts).otherwise(0),
    )
    salt_values = F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
    replicated_df = lookup_df.withColumn(_SALT_COLUMN, F.explode(salt_values))
    return join_on(
        salted_df, replicated_df, [*keys, _SALT_COLUMN], how, nulls_match=nulls_match
    ).drop(_SALT_COLUMN)


def lookup_join_within_partitions(
    df: DataFrame, lookup_df: DataFrame, partition_by: Sequence[str], key: str
) -> DataFrame:
    """Perform a null-safe left join on ``partition_by`` and ``key``, keeping each partition in a single task.

    A regular join would redistribute the rows by key, forcing another shuffle on write. Each partition
    must be small enough for one task.
    """
    keys = [*partition_by, key]
    lookup_struct = F.struct(
        *(name for name in lookup_df.columns if name not in keys)
    ).alias("_found")
    union_df = df.unionByName(
        lookup_df.select(*keys, lookup_struct), allowMissingColumns=True
    ).repartition(*partition_by)
    matched_df = union_df.withColumn(
        "_matches", F.collect_list("_found").over(Window.partitionBy(*keys))
    )
    return matched_df.filter(F.col("_found").isNull()).select(
        *df.columns, F.inline_outer("_matches")
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = True,
) -> DataFrame:
    """Join on the named columns, using null-safe equality by default. Preserves the column order of ``left``."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    equals = F.equal_null if nulls_match else operator.eq
    conditions = [
        equals(F.col(key), F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = left.join(
        right.withColumnsRenamed(key_aliases), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*key_aliases.values())
