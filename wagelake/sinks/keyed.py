"""Point lookups on keyed tables, at a cost that scales with the number of keys rather than table size."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wagelake.files import Folder
from wagelake.functions.statements import join_with_or, sql_text
from wagelake.sinks.layout import Layout

# Maximum number of keys to push down into the scan. Larger sets fall back to a join, with the same result.
MOST_PUSHED_KEYS = 1_000
_MOST_SCANS = 16
# Parquet prunes pages per value for IN lists up to this size, and only by min/max range for longer lists.
_VALUES_PER_LIST = 10


def fetch_by_keys(
    layout: Layout, folder: Folder, keys_df: DataFrame
) -> DataFrame | None:
    """Return the rows matching the single-column ``keys_df``, or None if there are too many keys to push down.

    Only the keys' buckets are listed. Within each file, Bloom filters prune row groups and the page index
    prunes pages, so a key costs about one page per column in every file that contains it.
    """
    key_rows = _collect_pushdown_keys(_assign_buckets(layout, keys_df))
    if len(key_rows) > MOST_PUSHED_KEYS:
        return None
    parent_partitions = [()]
    for _ in layout.partition_by[:-1]:
        parent_partitions = [
            child
            for partition in parent_partitions
            for child in layout.below(folder, partition)
        ]
    df = layout.read(
        folder,
        {
            (*partition, str(row.bucket))
            for partition in parent_partitions
            for row in key_rows
        },
    )

    # Any key falls within some page's min/max range in every file, so give each scan only its own buckets' keys.
    keys_by_scan = defaultdict(list)
    for row in key_rows:
        keys_by_scan[row.bucket % _MOST_SCANS].append(row)
    return reduce(
        DataFrame.union,
        [
            df.filter(_build_key_predicate(layout, scan_keys))
            for scan_keys in keys_by_scan.values()
        ]
        or [df],
    )


def build_bucket_predicate(layout: Layout, keys_df: DataFrame) -> Column:
    """Build a predicate matching the buckets that may contain a key from the single-column ``keys_df``."""
    return F.col("bucket").isin(
        [
            row.bucket
            for row in _assign_buckets(layout, keys_df)
            .select("bucket")
            .distinct()
            .collect()
        ]
    )


def read_candidate_rows(
    layout: Layout, folder: Folder, keys_df: DataFrame
) -> DataFrame:
    """Return a superset of the rows matching the keys, for any number of keys."""
    return fetch_by_keys(layout, folder, keys_df) or layout.read(folder).filter(
        build_bucket_predicate(layout, keys_df)
    )


def _collect_pushdown_keys(keys_df: DataFrame) -> list[Row]:
    """Collect distinct keys, up to one over the pushdown limit. The first rows usually suffice, avoiding a shuffle."""
    first_rows = keys_df.take(MOST_PUSHED_KEYS + 1)
    distinct_rows = list(dict.fromkeys(first_rows))
    if len(first_rows) <= MOST_PUSHED_KEYS or len(distinct_rows) > MOST_PUSHED_KEYS:
        return distinct_rows
    return keys_df.distinct().take(MOST_PUSHED_KEYS + 1)


def _assign_buckets(layout: Layout, keys_df: DataFrame) -> DataFrame:
    return layout.placed(keys_df.toDF(layout.bucket_by).dropna())


def _build_key_predicate(layout: Layout, key_rows: Sequence[Row]) -> str:
    key_type = layout.schema[layout.bucket_by].dataType.simpleString()
    literals = [f"CAST({sql_text(str(key))} AS {key_type})" for key, _ in key_rows]
    chunks = (
        literals[start : start + _VALUES_PER_LIST]
        for start in range(0, len(literals), _VALUES_PER_LIST)
    )
    buckets = ", ".join({str(bucket) for _, bucket in key_rows})
    return f"bucket IN ({buckets}) AND " + join_with_or(
        [f"`{layout.bucket_by}` IN ({', '.join(chunk)})" for chunk in chunks]
    )
