"""Near-duplicate detection with SimHash (Charikar, 2002) and a generalised pigeonhole index.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so a
group of exact duplicates costs the same as one document. The search is exact: it finds every pair
of fingerprints within the maximum Hamming distance.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelake.llm import graph, pigeonhole
from wagelake.llm.arrays import expand_ranges, split_by_weight, lengths_to_offsets
from wagelake.llm.inputs import repartition_small_input, configure_workers
from wagelake.llm.pigeonhole import (
    FINGERPRINT_BITS,
    CELL_BITS,
    PigeonholeIndex,
    unpack_bits,
)
from wagelake.llm.tiles import compare_in_tiles, split_probe_and_index
from wagelake.operators.joins import lookup_join
from wagelake.scratch import Scratch, materialize

SEED = 42
_SHINGLES_AT_ONCE = 65_535
_PAIRS_AT_ONCE = 1 << 20
_SPLIT_AT_ONCE = 1 << 22
_WORD = re.compile(rb"\S+")
_ENTRY_SCHEMA = (
    "signature long, fingerprint long, node long, probing boolean, indexed boolean"
)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text, as a signed long.

    ASCII letters are lower-cased and the text is split on ASCII whitespace. Every shingle of
    ``shingle_words`` words, including duplicates, is joined with spaces and hashed with XXH64. A bit is
    set if it is set in more than half of the hashes. A shorter text forms a single shingle. Null text
    and text with no words have fingerprint zero.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        hashes = (
            _compute_simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.fromiter(hashes, np.uint64, len(texts)).view(np.int64))

    return fingerprints((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    text = text.lower()
    if len(text) <= _SPLIT_AT_ONCE:
        words = text.split()
        shifted_words = [
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    else:
        width = len(list(islice(_WORD.finditer(text), shingle_words)))
        shifted_words = [
            islice(map(re.Match.group, _WORD.finditer(text)), offset, None)
            for offset in range(width)
        ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)
    )

    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), np.uint64)):
        bit_counts += unpack_bits(hash_batch).sum(axis=0, dtype=np.uint16)
        num_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes(),
        "little",
    )


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum id in the connected component. Null and empty texts share fingerprint
    zero and are linked like any others. Rows with the same id count as one document, which can match on
    any of its texts. Rows with a null id create no links and get a null component. Texts are never
    truncated before hashing. Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    configure_workers(docs.sparkSession)
    texts = repartition_small_input(
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column))
    )
    fingerprints = materialize(
        texts.select("id", simhash(text_column, shingle_words).alias("fingerprint"))
    )
    return cluster_fingerprints(fingerprints, max_distance).select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the minimum id in each near-duplicate cluster.

    Among rows with the same id, the one whose text sorts first is kept. All rows with a null id are
    kept. Other columns pass through regardless of their names.
    """
    clusters = find_near_duplicates(
        docs,
        shingle_words=shingle_words,
        max_distance=max_distance,
        id_column=id_column,
        text_column=text_column,
    )
    key = F.col(id_column).cast(docs.schema[id_column].dataType).alias("id")
    duplicate_flags = clusters.groupBy(key).agg(
        F.bool_or(F.col("component_id") != F.col(id_column)).alias("copy"),
        (F.count("component_id") > 1).alias("repeated"),
    )
    flagged, metrics = Scratch(docs.sparkSession).keep_and_measure(
        duplicate_flags.filter(F.col("copy") | F.col("repeated")),
        repeated=F.count_if("repeated"),
    )
    rows = docs.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    deduped = lookup_join(rows, flagged.select("id"), "id", "left_anti")
    if metrics["repeated"]:
        duplicate_id_rows = lookup_join(
            rows, flagged.filter(~F.col("copy")).select("id"), "id", "left_semi"
        )
        rank = F.row_number().over(
            Window.partitionBy("id").orderBy(F.col("row")[text_column])
        )
        deduped = deduped.unionByName(
            duplicate_id_rows.withColumn("rank", rank)
            .filter(F.col("rank") == 1)
            .drop("rank")
        )
    return deduped.select("row.*")


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    block_rows: int = 1024,
    links_per_task: int = graph.LINKS_PER_TASK,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``id`` and 64-bit ``fingerprint``."""
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"The distance must be from 0 to {FINGERPRINT_BITS // 2 - 1} bits"
        )
    spark = fingerprints.sparkSession
    configure_workers(spark)
    rows_with_id = fingerprints.filter(F.col("id").isNotNull())
    distinct = materialize(
        rows_with_id.groupBy("fingerprint").agg(
            F.min("id").alias("node"), (F.max("id") > F.min("id")).alias("shared")
        )
    )
    nodes = distinct.select("fingerprint", "node")
    entries = nodes.mapInArrow(
        partial(_entries, _fit_index(nodes, max_distance)), _ENTRY_SCHEMA
    )
    verify = partial(_verify_candidates, max_distance)
    links = compare_in_tiles(
        entries, ["signature"], verify, graph.LINK_SCHEMA, block_rows
    )

    representatives = materialize(
        distinct.filter("shared").select("fingerprint", "node")
    )
    node = F.when(F.col("id").isNotNull(), F.coalesce("node", "id"))
    members = materialize(
        lookup_join(fingerprints, representatives, "fingerprint").withColumn(
            "node", node
        )
    )
    return graph.with_component_id(members, links, links_per_task).drop("node")


def _fit_index(fingerprints: DataFrame, distance: int) -> PigeonholeIndex:
    """Fit the index by computing bit correlations, then cell histograms, over all distinct fingerprints."""

    def count_bit_pairs(bits: np.ndarray) -> np.ndarray:
        with_constant = np.column_stack([bits, np.ones(len(bits))])
        return with_constant.T @ with_constant

    cooccurrence = _sum_batch_counts(
        fingerprints, count_bit_pairs, (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1)
    )
    total = int(cooccurrence[FINGERPRINT_BITS, FINGERPRINT_BITS])
    count = pigeonhole.choose_partition_count(total, distance)
    partitions = pigeonhole.group_correlated_bits(
        cooccurrence[:FINGERPRINT_BITS, :FINGERPRINT_BITS], total, count
    )
    cells = [
        cell
        for partition in partitions
        for cell in pigeonhole.split_into_cells(partition)
    ]

    def count_cell_values(bits: np.ndarray) -> np.ndarray:
        values = [pigeonhole.cell_values(bits, cell) for cell in cells]
        return np.stack(
            [np.bincount(value, minlength=1 << CELL_BITS) for value in values]
        )

    histograms = _sum_batch_counts(
        fingerprints, count_cell_values, (len(cells), 1 << CELL_BITS)
    )
    return PigeonholeIndex.from_histograms(distance, total, partitions, histograms)


def _sum_batch_counts(
    fingerprints: DataFrame, count, shape: tuple[int, int]
) -> np.ndarray:
    """Apply ``count`` to each batch of fingerprints and sum the resulting fixed-size matrices."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            sums += count(unpack_bits(batch["fingerprint"].to_numpy()))
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"slot": nonzero_indices, "amount": sums.ravel()[nonzero_indices]}
        )

    partial_sums = fingerprints.select("fingerprint").mapInArrow(
        sum_partition, "slot long, amount double"
    )
    totals = partial_sums.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    matrix = np.zeros(shape)
    matrix.flat[totals["slot"].to_numpy()] = totals["amount"].to_numpy()
    return matrix


def _entries(
    index: PigeonholeIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        fingerprints = batch["fingerprint"].to_numpy()
        nodes = batch["node"].to_numpy()
        for rows, signatures, is_probe, is_indexed in index.entries(
            fingerprints.view(np.uint64)
        ):
            yield pa.record_batch(
                {
                    "signature": signatures.view(np.int64),
                    "fingerprint": fingerprints[rows],
                    "node": nodes[rows],
                    "probing": is_probe,
                    "indexed": np.full(len(rows), is_indexed),
                }
            )


def _verify_candidates(
    distance: int, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Filter candidate pairs by Hamming distance and yield a spanning forest of the matches."""
    fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
    nodes = rows["node"].to_numpy()
    is_probe, is_indexed = split_probe_and_index(rows)
    probe_rows = np.flatnonzero(is_probe)
    indexed_rows = np.flatnonzero(is_indexed)
    probe_tiles = np.searchsorted(bounds, probe_rows, side="right") - 1
    indexed_bounds = lengths_to_offsets(is_indexed)[bounds]
    starts = indexed_bounds[probe_tiles]
    counts = np.diff(indexed_bounds)[probe_tiles]

    for probe_slice in split_by_weight(counts, _PAIRS_AT_ONCE):
        left = np.repeat(probe_rows[probe_slice], counts[probe_slice])
        right = indexed_rows[expand_ranges(starts[probe_slice], counts[probe_slice])]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= distance
        )
        # Every match is found from both sides, so keep only one direction of each link.
        high = nodes[left[is_match]]
        low = nodes[right[is_match]]
        high, low = graph.build_spanning_forest(high[high > low], low[high > low])
        yield pa.record_batch({"high": high, "low": low})
