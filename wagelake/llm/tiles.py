"""Split inverted lists of any length into tiles that a single task can compare in bounded memory.

A list holds the entries that are ``indexed`` under a key and those that are ``probing`` it; an entry
may be both. Each side of a long list is hash-partitioned into blocks, and a tile pairs one probe block
with one index block. Every (probe, indexed entry) pair therefore falls in exactly one tile, hot keys
are spread across the cluster, and no join has to materialize the pairs.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.llm.arrays import group_bounds, rebatch_by_group
from wagelake.operators.joins import lookup_join
from wagelake.scratch import materialize

TileComparator = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]


def compare_in_tiles(
    entries: DataFrame,
    keys: Sequence[str],
    compare: TileComparator,
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Run ``compare(rows, bounds)`` on batches of complete tiles, where ``bounds`` holds the tile offsets.

    ``entries`` must contain the non-null ``keys``, the ``probing`` and ``indexed`` flags, a ``node`` id and
    any other columns the comparison needs. Each block is limited to roughly ``block_rows`` entries.
    """
    block_counts = entries.groupBy(*keys).agg(
        F.ceil(F.count_if("probing") / block_rows).alias("probe_blocks"),
        F.ceil(F.count_if("indexed") / block_rows).alias("index_blocks"),
    )
    block_counts = materialize(
        block_counts.filter(F.greatest("probe_blocks", "index_blocks") > 1)
    )
    with_block_counts = lookup_join(entries, block_counts, keys)

    height = F.greatest("probe_blocks", F.lit(1))
    width = F.greatest("index_blocks", F.lit(1))
    tile_row = F.pmod(F.xxhash64("node"), height)
    tile_column = F.pmod(F.xxhash64("node"), width)
    no_tiles = F.array().cast("array<long>")
    probe_tiles = F.when(
        F.col("probing"), F.sequence(tile_row * width, tile_row * width + width - 1)
    ).otherwise(no_tiles)
    index_tiles = F.when(
        F.col("indexed"), F.sequence(tile_column, height * width - 1, width)
    ).otherwise(no_tiles)
    tiled = with_block_counts.withColumn(
        "tile", F.explode(F.array_union(probe_tiles, index_tiles))
    ).withColumns(
        {
            "probing": F.col("probing")
            & (F.col("tile").between(tile_row * width, tile_row * width + width - 1)),
            "indexed": F.col("indexed") & (F.col("tile") % width == tile_column),
        }
    )
    tile_keys = [*keys, "tile"]

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, tile_keys):
            yield from compare(rows, group_bounds(rows, tile_keys))

    sorted_entries = (
        tiled.drop("probe_blocks", "index_blocks")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
    )
    return sorted_entries.mapInArrow(compare_batches, schema)


def split_probe_and_index(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for the probe rows and the indexed rows in a batch of tiles."""
    return batch["probing"].to_numpy(zero_copy_only=False), batch["indexed"].to_numpy(
        zero_copy_only=False
    )
