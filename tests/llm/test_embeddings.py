"""Test the pivot index against a brute-force comparison of all vector pairs."""

import math
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import brute_force_components, table
from wagelake.llm import embeddings, vector_codes
from wagelake.llm.embeddings import (
    PivotSettings,
    measure_recall,
    find_near_duplicate_vectors,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vector_at_cosine(rng, vector: np.ndarray, cosine: float) -> np.ndarray:
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def true_links(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    normalized = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    return (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )


def collect_sorted_by_id(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=lambda row: (row[0] is None, row))


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(0)
    bases = rng.standard_normal((1_200, 64))
    bases /= np.linalg.norm(bases, axis=1, keepdims=True)
    neighbors = [
        make_vector_at_cosine(rng, base, 0.9301 if i % 2 else 0.9299)
        for i, base in enumerate(bases)
    ]
    vectors = np.vstack([bases, neighbors]).astype(np.float32)
    labels = np.arange(2_400) % 3
    df = table(
        spark,
        list(zip(range(2_400), vectors.tolist(), labels.tolist())),
        EMBEDDINGS_SCHEMA,
    )

    result_df = find_near_duplicate_vectors(df)
    actual = np.array([row[1] for row in collect_sorted_by_id(result_df)])
    expected = true_links(vectors, labels).sum(axis=1)
    assert expected.sum() == 1_200 and (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum()

    recall_stats = measure_recall(
        df, result_df, F.col("vec_id") % 5 == 0, block_rows=100
    ).first()
    assert (recall_stats.true_links, recall_stats.found) == (
        expected[::5].sum(),
        actual[::5].sum(),
    )


def test_anisotropic_vectors_keep_short_posting_lists_and_high_recall(spark):
    rng = np.random.default_rng(2)
    direction = np.full(64, 1 / 8)
    bases = [
        make_vector_at_cosine(rng, direction, math.sqrt(0.75)) for _ in range(9_000)
    ]
    vectors = np.array(
        [*bases, *(make_vector_at_cosine(rng, base, 0.9301) for base in bases[:1_000])],
        np.float32,
    )
    df = table(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    with mock.patch.object(
        embeddings, "compare_in_tiles", wraps=embeddings.compare_in_tiles
    ) as compare_spy:
        result_df = find_near_duplicate_vectors(df)

    postings_df, candidates_df = (call.args[0] for call in compare_spy.call_args_list)
    assert (
        "vector" not in postings_df.columns
        and candidates_df.count() < postings_df.count() / 10
    )
    pivot_counts_df = postings_df.groupBy("pivot").count()
    compared_fraction = (
        pivot_counts_df.agg(F.sum(F.col("count") ** 2)).first()[0] / len(vectors) ** 2
    )
    n_matches = result_df.filter(
        "vec_id >= 9000 AND component_id = vec_id - 9000"
    ).count()
    assert (
        compared_fraction < 0.1
        and n_matches >= 970
        and result_df.agg(F.sum("n_links")).first()[0] == 2 * n_matches
    )


@pytest.mark.parametrize("width", [1, 3, 64, 769])
def test_quantized_prefilter_has_no_false_negatives(width):
    rng = np.random.default_rng(width)
    indices = np.arange(121)
    # Heavy tails concentrate a vector's norm in a few components, the worst case for 4-bit quantization.
    bases = np.vstack(
        [rng.standard_normal((20, width)), rng.standard_cauchy((20, width))]
    )
    vectors = np.vstack([bases, bases, bases + 0.4 * rng.standard_normal(bases.shape)])
    vectors = np.vstack(
        [vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros(width)]
    )
    codes = vector_codes.QuantizedVectors(vector_codes.encode(vectors, indices != 7))
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    for max_distance in (0, 0.1, 0.37, 1):
        is_candidate = codes.may_be_within(indices, indices, max_distance)
        assert (
            is_candidate[distances <= max_distance].all()
            and is_candidate[7].all()
            and not is_candidate.all()
        )


def test_large_near_and_exact_duplicate_clusters_are_counted_once_across_tiles(
    spark, both_plans
):
    rng = np.random.default_rng(1)
    bases = rng.standard_normal((150, 32))
    bases /= np.linalg.norm(bases, axis=1, keepdims=True)
    chain = [bases[2]]
    for _ in range(20):
        chain.append(make_vector_at_cosine(rng, chain[-1], 0.98))
    near_duplicates = [
        3 * make_vector_at_cosine(rng, bases[0], 0.995) for _ in range(130)
    ]
    vectors = np.vstack(
        [bases, near_duplicates, [bases[1]] * 100, [near_duplicates[0]] * 5, chain]
    ).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    df = table(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in zip(ids, vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )

    adjacency = true_links(vectors, np.zeros(len(ids)))
    component_ids = brute_force_components(ids, adjacency)
    expected = sorted(
        zip(
            ids,
            adjacency.sum(axis=1).tolist(),
            component_ids,
            np.equal(ids, component_ids).tolist(),
        )
    )
    assert (
        collect_sorted_by_id(
            find_near_duplicate_vectors(df, settings=PivotSettings(block_rows=32))
        )
        == expected
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (10 * i + offset, vector, 1)
        for i, vector in enumerate(invalid_vectors, 2)
        for offset in (0, 1)
    ]
    rows += [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e30, 2e30], 1),
        (3, [1.0, 2.0], 2),
        (None, [1.0, 2.0], 1),
    ]
    rows += [
        (4, [1.0, 2.0], None),
        (5, [1.0, 2.0], None),
        (6, [1.0, 2.0, 0.0], 1),
        (7, [2.0, 4.0, 0.1], 1),
    ]
    df = table(
        spark,
        [(*row, "clash", 9) for row in rows],
        f"{EMBEDDINGS_SCHEMA}, kept string, node int",
    )

    unmatched = [
        (vec_id, 0, vec_id, True)
        for vec_id in (3, 4, 5, *(row[0] for row in rows[:12]))
    ]
    matched = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (6, 1, 6, True),
        (7, 1, 6, False),
    ]
    assert collect_sorted_by_id(find_near_duplicate_vectors(df)) == [
        *sorted(unmatched + matched),
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_rows_and_zero_threshold_raises(spark):
    assert (
        find_near_duplicate_vectors(
            table(spark, [], EMBEDDINGS_SCHEMA), label_column=None
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        find_near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA), threshold=0)
