"""Measure term-distribution divergence between the sources of a language and find each source's distinctive terms.

The metric is Pearson's chi-squared on add-one smoothed frequencies in fixed point (scale 10^9), so results are
exact and independent of summation order. For a vocabulary of V terms with N occurrences in a group,

    p = 1 + floor(10^9 (count + 1) / (N + V))        f(p, q) = floor((p - q)^2 / q).

With smoothing, absent terms also contribute, so comparing two sources requires a sum over the whole vocabulary.
The count matrix is sparse, however, so it is split into tiles, each stored as a k-squared tree. Wherever one
of two sources is all zero, the divergence has a closed form in their baselines (p at a count of zero) and
the histogram of the other's counts. The joint tree traversal visits only the leaves that both sources share.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelake.llm.arrays import group_bounds, rebatch_by_group
from wagelake.llm.inputs import repartition_small_input, sanitize_text
from wagelake.llm.quadtree import QuadTree
from wagelake.llm.terms import count_terms
from wagelake.operators.joins import lookup_join
from wagelake.scratch import materialize

FIXED_POINT_SCALE = 10**9

_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["lang", "strip", "first_band", "second_band"]


def audit_sources(
    docs: DataFrame,
    *,
    min_documents: int = 3,
    top_terms: int = 200,
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
    strip_terms: int = 2_048,
    band_sources: int = 256,
) -> DataFrame:
    """Return two rankings per ``lang`` and ``source``, with columns ``part``, ``item``, ``value`` and ``rank``.

    A language's vocabulary is the terms in at least ``min_documents`` of its documents. Part ``pair`` lists
    every other source of the language, with f summed over the vocabulary. Part ``term`` lists the source's
    ``top_terms`` among those overrepresented relative to its language. Items are ranked by descending
    value, with ties broken by the item's UTF-8 bytes.

    A null text, language or source is treated as an empty string. A source without terms is still compared,
    and a language with an empty vocabulary has pairs of value 0. Duplicate rows count as separate documents.
    Texts are never truncated. Other columns are ignored, and empty input returns no rows.

    A tile spans about ``strip_terms`` terms and two bands of ``band_sources`` sources. These settings bound
    per-task memory and do not affect the result.
    """
    if min(min_documents, top_terms, strip_terms, band_sources) < 1:
        raise ValueError("The limits and the sides of a tile must be at least 1")
    column_mapping = {
        "lang": language_column,
        "source": source_column,
        "text": text_column,
    }
    docs = docs.select(
        *(sanitize_text(column).alias(name) for name, column in column_mapping.items())
    )
    term_counts = materialize(
        _filter_by_document_frequency(
            count_terms(repartition_small_input(docs)), min_documents
        )
    )
    group_totals = materialize(_compute_group_totals(docs, term_counts))
    freqs = lookup_join(term_counts, group_totals, _GROUP_KEYS, "inner").withColumn(
        "p", _smoothed_frequency(F.col("count"), "group_total")
    )

    terms = freqs.withColumn(
        "q", _smoothed_frequency(F.col("lang_count"), "lang_total")
    ).filter("p > q")
    terms = terms.select(
        *_GROUP_KEYS,
        F.col("term").alias("item"),
        F.expr("(p - q) * (p - q) div q").alias("value"),
    )
    pairs = _compare_sources(freqs, group_totals, strip_terms, band_sources)
    # Spark pushes rank limits of up to 1,000 down to each task before the shuffle.
    return _rank_items(pairs, "pair").union(_rank_items(terms, "term", top_terms))


def _filter_by_document_frequency(
    term_counts: DataFrame, min_documents: int
) -> DataFrame:
    """Keep the nonzero counts of terms that meet ``min_documents``, adding each term's language-wide count.

    ``leads`` is true for exactly one row per language and term.
    """
    term_window = Window.partitionBy("lang", "term")
    term_stats = {
        "lang_documents": F.sum("documents").over(term_window),
        "lang_count": F.sum("count").over(term_window),
        "leads": F.col("source") == F.min("source").over(term_window),
    }
    frequent_terms = term_counts.withColumns(term_stats).filter(
        F.col("lang_documents") >= min_documents
    )
    return frequent_terms.select(*_GROUP_KEYS, "term", "count", "lang_count", "leads")


def _compute_group_totals(docs: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return N + V for every group and for its language, plus the language's vocabulary size and source count."""
    entries = term_counts.select(*_GROUP_KEYS, "count", "leads").union(
        docs.select(*_GROUP_KEYS, F.lit(0), F.lit(False))
    )
    group_counts = entries.groupBy(*_GROUP_KEYS).agg(
        F.sum("count").alias("count"), F.count_if("leads").alias("led")
    )
    lang_window = Window.partitionBy("lang")
    vocab_size = F.sum("led").over(lang_window)
    return group_counts.select(
        *_GROUP_KEYS,
        vocab_size.alias("vocabulary"),
        F.count("*").over(lang_window).alias("sources"),
        (F.col("count") + vocab_size).alias("group_total"),
        (F.sum("count").over(lang_window) + vocab_size).alias("lang_total"),
    )


def _smoothed_frequency(count: Column, total_column: str) -> Column:
    """Compute the smoothed frequency p. Counts above about nine billion fall back to decimals to avoid overflow."""
    as_long = F.try_multiply(count.cast("long") + 1, F.lit(FIXED_POINT_SCALE))
    as_decimal = (count + 1).cast("decimal(20,0)") * FIXED_POINT_SCALE
    return 1 + F.coalesce(
        *(
            F.call_function("div", scaled, F.nullifzero(total_column))
            for scaled in (as_long, as_decimal)
        )
    )


def _rank_items(items: DataFrame, part: str, limit: int | None = None) -> DataFrame:
    ranked = items.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item")
        ),
    )
    if limit:
        ranked = ranked.filter(F.col("rank") <= limit)
    return ranked.select(
        *_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", "rank"
    )


def _compare_sources(
    freqs: DataFrame, group_totals: DataFrame, strip_terms: int, band_sources: int
) -> DataFrame:
    """Compute the divergence ``value`` for every ordered pair of sources in a language, summed over tiles.

    A tile receives its nonzero cells, plus a null-term row with the baseline of each of its sources. The first
    strip also contributes the divergence of the language's all-zero matrix; every strip adds its cells' corrections.
    """
    num_strips = F.greatest(F.ceil(F.col("vocabulary") / strip_terms), F.lit(1))
    num_bands = F.ceil(F.col("sources") / band_sources)
    cells = freqs.select(
        *_GROUP_KEYS,
        "sources",
        "term",
        "p",
        F.pmod(F.xxhash64("term"), num_strips).alias("strip"),
    )
    baselines = group_totals.withColumn(
        "strip", F.explode(F.sequence(F.lit(0), num_strips - 1))
    ).select(
        *_GROUP_KEYS,
        "sources",
        "strip",
        F.coalesce(_smoothed_frequency(F.lit(0), "group_total"), F.lit(1)).alias("p"),
        F.when(F.col("strip") == 0, F.col("vocabulary")).otherwise(0).alias("width"),
    )
    entries = cells.unionByName(baselines, allowMissingColumns=True)
    entries = entries.withColumn("band", F.pmod(F.xxhash64("source"), num_bands))
    entries = entries.withColumn(
        "other_band", F.explode(F.sequence(F.lit(0), num_bands - 1))
    )
    band_pair = {
        "first_band": F.least("band", "other_band"),
        "second_band": F.greatest("band", "other_band"),
    }
    tiles = entries.withColumns(band_pair).select(
        *_TILE_KEYS, "band", "source", "term", "p", "width"
    )
    tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    partial_sums = tiles.mapInArrow(
        _compute_divergence_batches,
        "lang string, source string, item string, value long",
    )
    return partial_sums.groupBy(*_GROUP_KEYS, "item").agg(F.sum("value").alias("value"))


def _compute_divergence_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _TILE_KEYS):
        bounds = group_bounds(batch, _TILE_KEYS)
        for start, stop in zip(bounds[:-1], bounds[1:]):
            yield _compute_tile_divergence(batch[start:stop])


def _compute_tile_divergence(tile: pa.RecordBatch) -> pa.RecordBatch:
    baselines = tile.filter(tile["term"].is_null())
    cells = tile.filter(tile["term"].is_valid())
    divergence = compute_divergence_matrix(
        baselines["p"].to_numpy(),
        baselines["width"][0].as_py(),
        pc.index_in(cells["source"], baselines["source"]).to_numpy(),
        cells["term"].dictionary_encode().indices.to_numpy(),
        cells["p"].to_numpy(),
    )
    # Emit same-band pairs only from that band's diagonal tile to avoid double counting.
    band = baselines["band"].to_numpy()
    is_diagonal = tile["first_band"][0] == tile["second_band"][0]
    left, right = np.nonzero(
        ~np.eye(len(band), dtype=bool) if is_diagonal else band[:, None] != band
    )
    sources = baselines["source"]
    return pa.record_batch(
        [
            baselines["lang"].take(left),
            sources.take(left),
            sources.take(right),
            divergence[left, right],
        ],
        [*_GROUP_KEYS, "item", "value"],
    )


def compute_divergence_matrix(
    baselines: np.ndarray,
    width: int,
    rows: np.ndarray,
    columns: np.ndarray,
    p: np.ndarray,
) -> np.ndarray:
    """Sum f over ``width`` columns for every pair of rows. Unspecified cells default to the row's baseline."""

    def chi2(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    baseline_chi2 = chi2(baselines[:, None], baselines)
    divergence = width * baseline_chi2
    if not len(p):
        return divergence

    # Against an all-zero quadrant, a row's divergence depends only on the histogram of its values.
    for row in np.unique(rows):
        values, counts = np.unique(p[rows == row], return_counts=True)
        divergence[row] += counts @ (
            chi2(values[:, None], baselines) - baseline_chi2[row]
        )
        divergence[:, row] += counts @ (
            chi2(baselines, values[:, None]) - baseline_chi2[:, row]
        )

    for cells in QuadTree(rows, columns).cells_sharing_a_column():
        sides = [(rows[cell], baselines[rows[cell]], p[cell]) for cell in cells]
        for (left, left_baseline, left_p), (right, right_baseline, right_p) in (
            sides,
            sides[::-1],
        ):
            pair_idx = left * len(baselines) + right
            already_counted = (
                chi2(left_p, right_baseline)
                + chi2(left_baseline, right_p)
                - baseline_chi2.ravel()[pair_idx]
            )
            np.add.at(
                divergence.ravel(), pair_idx, chi2(left_p, right_p) - already_counted
            )
    np.fill_diagonal(divergence, 0)
    return divergence
