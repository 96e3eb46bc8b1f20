"""Find near-duplicate vectors with a pivot-permutation index (Chavez et al., 2008; Amato and Savino, 2008).

Each vector is represented by its nearest pivots, in order, and added to the inverted lists of the first
few. Vectors that co-occur in a list and share enough pivots are candidate pairs, verified by exact cosine
similarity. There are no false positives, but a few links near the threshold may be missed; ``measure_recall``
reports how many. Exact duplicates are collapsed first. A cluster of m distinct near-duplicates takes m * m
comparisons, which are distributed over tiles without materializing the full list of pairs.

The inverted lists store quantized codes (``vector_codes``). A full vector is shuffled only to the lists where
the codes indicate a possible match. This prefilter loses no links and eliminates most vectors entirely.

Many models produce anisotropic embeddings, which lie in a narrow cone and would all select the same pivots.
Vectors are therefore centred before pivots are ranked. Cosine similarity always uses the original vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake.llm import graph, vector_codes
from wagelake.llm.arrays import expand_ranges, split_by_weight
from wagelake.llm.inputs import configure_workers
from wagelake.llm.tiles import compare_in_tiles, split_probe_and_index
from wagelake.operators.joins import lookup_join
from wagelake.scratch import Scratch, materialize

_SCORES_AT_ONCE = 1 << 22
_EXAMPLES = 2_048
# Below this cosine similarity, unrelated vectors spread over the pivots well enough without centring.
_LEAST_SHARED_COSINE = 0.2
_LEAST_TRIAL_RECALL = 0.97
_LIST = ["label", "length", "pivot"]
_FOUND_SCHEMA = "vector_key binary, partners long, high long, low long"


@dataclass(frozen=True)
class PivotSettings:
    """Configuration for the pivot-permutation index.

    A vector is indexed under the first ``listed`` of its ``nearest`` pivots, and candidate pairs must share
    at least ``min_shared``. There are ``listed * sqrt(n)`` pivots for n distinct vectors, which balances the cost
    of pivot assignment against list search. They come from a sample of that size, capped at ``max_pivots``.
    The first 2,048 vectors in sampling order are also used to detect anisotropy.
    """

    nearest: int = 16
    listed: int = 7
    min_shared: int = 3
    max_pivots: int = 32_768
    block_rows: int = 256
    links_per_task: int = graph.LINKS_PER_TASK

    def widened(self, factor: float) -> "PivotSettings":
        return replace(
            self,
            nearest=round(self.nearest * factor),
            listed=round(self.listed * factor),
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    settings: PivotSettings = PivotSettings(),
) -> DataFrame:
    """Cluster near-duplicates and return each input row's id, ``n_links``, ``component_id`` and ``kept`` flag.

    Rows with the same label and dimension are linked if their double-precision cosine similarity is at least
    ``threshold``. Without a label column all rows are compared. The component id is the minimum id in the
    connected component, and that row is kept. A row has no links if its id or label is null, or its
    vector is null, empty, zero or has a null or non-finite element. Duplicate rows are linked to
    each other, and rows with the same id share a component. Other columns are ignored, and empty input
    returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    spark = vectors.sparkSession
    configure_workers(spark)
    rows = _with_vector_key(vectors, id_column, vector_column, label_column)
    members = materialize(rows.select("id", "vector_key"))
    distinct_vectors, metrics = Scratch(spark).keep_and_measure(
        rows.filter(F.col("vector_key").isNotNull())
        .groupBy("vector_key")
        .agg(
            F.min("id").alias("node"),
            F.count("*").alias("copies"),
            F.any_value("label").alias("label"),
            F.any_value("vector").alias("vector"),
        )
        .withColumns(
            {"serial": F.monotonically_increasing_id(), "length": F.size("vector")}
        ),
        vectors=F.count("*"),
    )

    centre, pivots, settings = _fit_pivot_index(
        distinct_vectors, metrics["vectors"], threshold, settings
    )
    pivots = spark.sparkContext.broadcast(pivots)

    @F.arrow_udf("pivots array<int>, code binary")
    def encode_batch(batch: pa.Array) -> pa.Array:
        return _encode_vectors(batch, pivots.value, centre, settings.nearest)

    encoded = distinct_vectors.withColumn("description", encode_batch("vector"))
    encoded = materialize(encoded.select("serial", "label", "length", "description.*"))
    entries = _explode_pivot_lists(
        distinct_vectors.join(
            _prefilter_vectors(encoded, threshold, settings), "serial"
        )
    )
    search = partial(_search_tiles, threshold, settings)
    matches = materialize(
        compare_in_tiles(entries, _LIST, search, _FOUND_SCHEMA, settings.block_rows)
    )

    duplicate_counts = distinct_vectors.filter(F.col("copies") > 1).select(
        "vector_key", (F.col("copies") - 1).alias("partners"), "node"
    )
    match_counts = matches.filter(F.col("vector_key").isNotNull()).select(
        "vector_key", "partners"
    )
    link_counts = materialize(
        match_counts.unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy("vector_key")
        .agg(F.sum("partners").alias("n_links"), F.min("node").alias("node"))
    )
    members = lookup_join(members, link_counts, "vector_key").select(
        "id", "n_links", F.coalesce("node", "id").alias("node")
    )
    links = matches.filter(F.col("high").isNotNull()).select("high", "low")
    return graph.with_component_id(
        materialize(members), links, settings.links_per_task
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        "component_id",
        F.col("component_id").eqNullSafe(F.col("id")).alias("kept"),
    )


def measure_recall(
    vectors: DataFrame,
    result: DataFrame,
    query_filter: Column,
    *,
    threshold: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    block_rows: int = 1024,
) -> DataFrame:
    """Return a single row of ``true_links``, ``found`` and ``recall`` for the rows matching ``query_filter``.

    The ground truth comes from comparing each query with every row of its label, in blocks. ``result`` is the
    output of ``find_near_duplicate_vectors`` on rows with unique ids. Recall is 1 if there are no true links.
    """
    configure_workers(vectors.sparkSession)
    rows = _with_vector_key(
        vectors, id_column, vector_column, label_column, query_filter.alias("probing")
    )
    entries = rows.filter(F.col("vector_key").isNotNull()).select(
        "label",
        F.size("vector").alias("length"),
        F.col("id").alias("node"),
        "vector",
        F.coalesce("probing", F.lit(False)).alias("probing"),
        F.lit(True).alias("indexed"),
    )
    count_links = partial(_count_exact_links, threshold)
    ground_truth = compare_in_tiles(
        entries,
        ["label", "length"],
        count_links,
        "node long, partners long",
        block_rows,
    )
    ground_truth = ground_truth.groupBy(F.col("node").alias(id_column)).agg(
        F.sum("partners").alias("partners")
    )
    totals = ground_truth.join(result, id_column).agg(
        F.coalesce(F.sum("partners"), F.lit(0)).alias("true_links"),
        F.coalesce(F.sum("n_links"), F.lit(0)).alias("found"),
    )
    return totals.withColumn(
        "recall", F.coalesce(F.try_divide("found", "true_links"), F.lit(1.0))
    )


def _with_vector_key(
    vectors: DataFrame,
    id_column: str,
    vector_column: str,
    label_column: str | None,
    *extra_columns,
) -> DataFrame:
    """Add ``vector_key``, a hash shared by exact duplicates with the same label. It is null for invalid rows."""
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        (F.col(label_column) if label_column else F.lit(0)).alias("label"),
        F.col(vector_column).alias("vector"),
        *extra_columns,
    )
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists("vector", lambda x: x != 0)
    )
    key = F.unhex(F.sha2(F.to_json(F.struct("label", "vector")), 256))
    return rows.withColumn("vector_key", F.when(is_valid, key))


def _explode_pivot_lists(rows: DataFrame) -> DataFrame:
    """Explode ``lists`` into one inverted-list entry per pivot."""
    entries = rows.withColumn("pivot", F.explode("lists")).drop("lists")
    return entries.withColumns({"probing": F.lit(True), "indexed": F.lit(True)})


def _prefilter_vectors(
    encoded: DataFrame, threshold: float, settings: PivotSettings
) -> DataFrame:
    """Return the ``serial`` and ``pivots`` of vectors that may have a match, and the ``lists`` to search."""
    lists = F.slice("pivots", 1, settings.listed).alias("lists")
    entries = _explode_pivot_lists(
        encoded.select(F.col("serial").alias("node"), "label", "length", "code", lists)
    )
    prefilter = partial(_prefilter_tiles, threshold)
    candidates = compare_in_tiles(
        entries, _LIST, prefilter, "serial long, pivot int", settings.block_rows
    )
    candidate_lists = candidates.groupBy("serial").agg(
        F.collect_set("pivot").alias("lists")
    )
    return materialize(
        candidate_lists.join(encoded.select("serial", "pivots"), "serial")
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Scaling by the largest magnitude first avoids overflow and underflow when squaring."""
    tiny = np.finfo(np.float64).smallest_subnormal
    matrix = matrix / np.maximum(np.abs(matrix).max(axis=1, keepdims=True), tiny)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), tiny)


def _to_unit_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return unit rows with ``dim`` columns. Longer vectors wrap around and are summed; shorter ones are zero-padded."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = pc.list_value_length(vectors).to_numpy()
    if (lengths == dim).all():
        return _normalize_rows(values.reshape(-1, dim))
    matrix = np.zeros((len(vectors), dim))
    columns = expand_ranges(np.zeros(len(lengths), np.int64), lengths) % dim
    np.add.at(matrix, (np.repeat(np.arange(len(lengths)), lengths), columns), values)
    return _normalize_rows(matrix)


def _sample_vectors(distinct_vectors: DataFrame, count: int) -> pa.Array:
    return (
        distinct_vectors.orderBy("vector_key")
        .limit(count)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )


def _fit_pivot_index(
    distinct_vectors: DataFrame, total: int, threshold: float, settings: PivotSettings
) -> tuple[np.ndarray, np.ndarray, PivotSettings]:
    """Return the centre used to rank pivots, the pivots, and the adjusted settings.

    A centre other than the origin is used only if its estimated recall is high enough.
    """

    def build_index(
        centre: np.ndarray, scale_factor: float
    ) -> tuple[np.ndarray, np.ndarray, PivotSettings]:
        # More lists per vector preserve recall; scaling the pivots quadratically keeps the candidate count stable.
        scaled_settings = settings.widened(scale_factor)
        count = round(settings.listed * math.sqrt(total) * scale_factor**2)
        count = min(settings.max_pivots, max(4 * scaled_settings.nearest, count))
        return (
            centre,
            _choose_pivots(distinct_vectors, count, threshold, centre),
            scaled_settings,
        )

    raw_sample = _sample_vectors(distinct_vectors, _EXAMPLES)
    sample = _to_unit_matrix(
        raw_sample,
        (
            int(np.median(pc.list_value_length(raw_sample).to_numpy()))
            if len(raw_sample)
            else 1
        ),
    )
    if centre_and_scale := _find_pivot_centre(sample, threshold):
        centred_index = build_index(*centre_and_scale)
        if _estimate_recall(sample, threshold, *centred_index) >= _LEAST_TRIAL_RECALL:
            return centred_index
    return build_index(np.zeros(sample.shape[1]), 1.0)


def _find_pivot_centre(
    sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, float] | None:
    """Return a centre and a settings scale factor for anisotropic vectors, or None if centring does not apply.

    The centre lies towards the mean, but far enough from every sampled vector that linked vectors still have a
    cosine similarity of 0.6 after centring. The exponent was tuned by simulation for 0.99 recall in 64 dimensions.
    """
    if (
        len(sample) > 1
        and np.median((sample[1:] * sample[:-1]).sum(axis=1)) >= _LEAST_SHARED_COSINE
    ):
        for centre in np.linspace(sample.mean(axis=0), 0, 20, endpoint=False):
            squared_distances = ((sample - centre) ** 2).sum(axis=1)
            if squared_distances.min() >= max((1 - threshold) / (1 - 0.6), 0.1):
                return centre, max(1.0, np.quantile(squared_distances, 0.05) ** -0.75)
    return None


def _estimate_recall(
    sample: np.ndarray,
    threshold: float,
    centre: np.ndarray,
    pivots: np.ndarray,
    settings: PivotSettings,
) -> float:
    """Estimate recall by pairing each vector with a copy rotated towards another vector, to the similarity threshold."""
    targets = np.roll(sample, 1, axis=0)
    orthogonal = _normalize_rows(
        targets - (targets * sample).sum(axis=1, keepdims=True) * sample
    )
    rotated = threshold * sample + math.sqrt(1 - threshold**2) * orthogonal
    sample_pivots, rotated_pivots = (
        _find_nearest_pivots(rows - centre, pivots, settings.nearest)
        for rows in (sample, rotated)
    )
    shared = sample_pivots[:, :, None] == rotated_pivots[:, None, :]
    shares_list = shared[:, : settings.listed, : settings.listed].any(axis=(1, 2))
    return float(
        (shares_list & (shared.sum(axis=(1, 2)) >= settings.min_shared)).mean()
    )


def _choose_pivots(
    distinct_vectors: DataFrame, count: int, threshold: float, centre: np.ndarray
) -> np.ndarray:
    """Sample pivot directions from the vectors, replacing any too close to an earlier one with a random direction.

    Multiple pivots inside one near-duplicate cluster would give its members different permutations.
    """
    pivots = _normalize_rows(
        np.random.default_rng(0).standard_normal((count, len(centre)))
    ).astype(np.float32)
    sample = _normalize_rows(
        _to_unit_matrix(_sample_vectors(distinct_vectors, count), len(centre)) - centre
    ).astype(np.float32)
    cos_double_angle = 2 * threshold**2 - 1
    for batch in split_by_weight(np.full(len(sample), len(sample)), _SCORES_AT_ONCE):
        too_close = np.tril(
            sample[batch] @ sample[: batch.stop].T >= cos_double_angle, batch.start - 1
        ).any(axis=1)
        pivots[batch] = np.where(too_close[:, None], pivots[batch], sample[batch])
    return pivots


def _find_nearest_pivots(
    matrix: np.ndarray, pivots: np.ndarray, nearest: int
) -> np.ndarray:
    """Return the indices of each row's nearest pivots, nearest first."""
    nearest = min(nearest, len(pivots))
    matrix = matrix.astype(np.float32)
    pivot_ids = np.empty((len(matrix), nearest), np.int32)
    for batch in split_by_weight(np.full(len(matrix), len(pivots)), _SCORES_AT_ONCE):
        distances = -(matrix[batch] @ pivots.T)
        top_k = np.argpartition(distances, nearest - 1, axis=1)[:, :nearest]
        order = np.take_along_axis(distances, top_k, axis=1).argsort(axis=1)
        pivot_ids[batch] = np.take_along_axis(top_k, order, axis=1)
    return pivot_ids


def _encode_vectors(
    vectors: pa.Array, pivots: np.ndarray, centre: np.ndarray, nearest: int
) -> pa.StructArray:
    """Return each vector's nearest ``pivots`` and quantized ``code``. Wrapping longer vectors does not preserve distances."""
    matrix = _to_unit_matrix(vectors, len(centre)) - centre
    pivot_ids = _find_nearest_pivots(matrix, pivots, nearest)
    permutations = pa.ListArray.from_arrays(
        np.arange(len(pivot_ids) + 1, dtype=np.int32) * pivot_ids.shape[1],
        pivot_ids.ravel(),
    )
    codes = vector_codes.encode(
        matrix, pc.list_value_length(vectors).to_numpy() <= len(centre)
    )
    return pa.StructArray.from_arrays([permutations, codes], ["pivots", "code"])


def _iter_tiles(
    rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the probe-side and index-side row indices of each tile."""
    is_probe, is_indexed = split_probe_and_index(rows)
    for start, stop in zip(bounds[:-1], bounds[1:]):
        yield start + np.flatnonzero(is_probe[start:stop]), start + np.flatnonzero(
            is_indexed[start:stop]
        )


def _prefilter_tiles(
    threshold: float, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    codes = vector_codes.QuantizedVectors(rows["code"])
    max_distance = math.sqrt(2 - 2 * threshold)
    has_candidate = np.zeros(len(rows), bool)
    for left, right in _iter_tiles(rows, bounds):
        has_candidate[left] = (
            codes.may_be_within(left, right, max_distance) & (left[:, None] != right)
        ).any(axis=1)
    yield pa.record_batch({"serial": rows["node"], "pivot": rows["pivot"]}).filter(
        has_candidate
    )


def _cosine_similarities(
    rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    dim = rows["length"][int(left[0])].as_py()
    return (
        _to_unit_matrix(rows["vector"].take(left), dim)
        @ _to_unit_matrix(rows["vector"].take(right), dim).T
    )


def _candidate_pair_mask(
    left: np.ndarray, right: np.ndarray, current_pivot: int, settings: PivotSettings
) -> np.ndarray:
    """Return a mask of permutation pairs that share enough pivots and no inverted list before ``current_pivot``'s.

    The second condition deduplicates pairs by assigning each to exactly one of the lists it appears in.
    """
    nearest = left.shape[1]
    order = right.ravel().argsort()
    probes = left.ravel()
    sorted_pivots = right.ravel()[order]
    starts = np.searchsorted(sorted_pivots, probes)
    counts = np.where(
        probes == current_pivot,
        0,
        np.searchsorted(sorted_pivots, probes, side="right") - starts,
    )
    left_idx = np.repeat(np.arange(len(probes)), counts)
    right_idx = order[expand_ranges(starts, counts)]
    in_earlier_list = (probes[left_idx] < current_pivot) & (
        np.maximum(left_idx % nearest, right_idx % nearest) < settings.listed
    )
    pair_idx = left_idx // nearest * len(right) + right_idx // nearest
    extra_shared_counts = np.bincount(
        pair_idx, np.where(in_earlier_list, -nearest, 1), len(left) * len(right)
    )
    return extra_shared_counts.reshape(len(left), len(right)) >= settings.min_shared - 1


def _search_tiles(
    threshold: float, settings: PivotSettings, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidate pairs, then emit per-vector match counts and a spanning forest."""
    nodes, copies, pivot_ids = (
        rows[name].to_numpy() for name in ("node", "copies", "pivot")
    )
    permutations = rows["pivots"].flatten().to_numpy().reshape(len(rows), -1)
    match_counts = np.zeros(len(rows), np.int64)
    forests = [(nodes[:0], nodes[:0])]
    for left, right in _iter_tiles(rows, bounds):
        if not len(left) or not len(right):
            continue
        is_candidate = _candidate_pair_mask(
            permutations[left], permutations[right], pivot_ids[left[0]], settings
        )
        is_candidate &= left[:, None] != right
        if not is_candidate.any():
            continue
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        left = left[left_mask]
        right = right[right_mask]
        is_candidate = is_candidate[np.ix_(left_mask, right_mask)]
        is_match = is_candidate & (_cosine_similarities(rows, left, right) >= threshold)
        match_counts[left] += is_match @ copies[right]
        left_idx, right_idx = np.nonzero(is_match & (nodes[left, None] > nodes[right]))
        if len(left_idx):
            forests.append(
                graph.build_spanning_forest(
                    nodes[left[left_idx]], nodes[right[right_idx]]
                )
            )

    high, low = graph.build_spanning_forest(*map(np.concatenate, zip(*forests)))
    matched_idx = np.flatnonzero(match_counts)
    keys = rows["vector_key"].take(matched_idx)
    null_links = pa.nulls(len(matched_idx), pa.int64())
    null_counts = pa.nulls(len(high), pa.int64())
    column_names = ["vector_key", "partners", "high", "low"]
    yield pa.record_batch(
        [keys, match_counts[matched_idx], null_links, null_links], column_names
    )
    yield pa.record_batch(
        [pa.nulls(len(high), keys.type), null_counts, high, low], column_names
    )


def _count_exact_links(
    threshold: float, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    nodes = rows["node"].to_numpy()
    for left, right in _iter_tiles(rows, bounds):
        if len(left) and len(right):
            is_match = (_cosine_similarities(rows, left, right) >= threshold) & (
                left[:, None] != right
            )
            yield pa.record_batch(
                {"node": nodes[left], "partners": is_match.sum(axis=1)}
            )
