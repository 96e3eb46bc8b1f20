"""Tests that SimHash clusters match a brute-force pairwise comparison."""

import itertools
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, brute_force_components, prose, table
from wagelake.llm import graph, pigeonhole, simhash
from wagelake.llm.pigeonhole import PigeonholeIndex


def reference_simhash(text: str | None, width: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_clustered_fingerprints(
    seed: int, num_clusters: int = 25, cluster_size: int = 12
) -> np.ndarray:
    """Generate fingerprints by random walks of a few bit flips. Near-constant high bits skew one index partition."""
    rng = np.random.default_rng(seed)
    fingerprints = []
    for value in rng.integers(1 << 44, size=num_clusters).tolist():
        for _ in range(cluster_size):
            for bit in rng.integers(64, size=rng.integers(5)).tolist():
                value ^= 1 << bit
            fingerprints.append(value)
    return np.array(fingerprints, np.uint64)


def test_fingerprints_and_clusters_for_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b a b a b",
        "a b",
        prose(1, 3_000),
        prose(1, 3_000) + " more",
        prose(2, 300),
    ]
    rows = [(100 - i, text, "clash", 7) for i, text in enumerate(texts)]
    docs_df = table(
        spark, rows, "doc_id long, text string, fingerprint string, component_id long"
    )
    results_by_id = {
        row.doc_id: row for row in simhash.find_near_duplicates(docs_df).collect()
    }

    fingerprints = np.array([reference_simhash(text) for text in texts], np.uint64)
    components = brute_force_components(
        [row[0] for row in rows],
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2,
    )
    assert [tuple(results_by_id[row[0]]) for row in rows] == [
        (row[0], f"{value:016x}", component)
        for row, value, component in zip(rows, fingerprints.tolist(), components)
    ]
    assert (
        results_by_id[100].fingerprint == "0" * 16
        and results_by_id[100].component_id == 98
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_chunked_hashing_of_long_text_matches_reference(monkeypatch, width):
    monkeypatch.setattr(simhash, "_SPLIT_AT_ONCE", 10)
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 7)
    for text in [*EDGE_CASE_TEXTS[1:], prose(3, 200)]:
        assert simhash._compute_simhash(text.encode(), width) == reference_simhash(
            text, width
        )


@pytest.mark.parametrize(
    ("distance", "block_rows", "links_per_task"),
    [(0, 1024, 10**6), (2, 8, 150), (5, 16, 10**6)],
)
def test_clusters_match_brute_force(spark, distance, block_rows, links_per_task):
    fingerprints = make_clustered_fingerprints(distance)
    fingerprints = np.concatenate([fingerprints, np.full(150, fingerprints[0])])
    ids = np.random.default_rng(1).permutation(len(fingerprints)).tolist()
    fingerprints_df = table(
        spark,
        list(zip(ids, fingerprints.view(np.int64).tolist())),
        "id long, fingerprint long",
    )
    result_df = simhash.cluster_fingerprints(
        fingerprints_df, distance, block_rows, links_per_task
    )
    expected = brute_force_components(
        ids, np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    )
    assert dict(result_df.select("id", "component_id").collect()) == dict(
        zip(ids, expected)
    )


def test_exact_duplicates_are_excluded_from_graph_unless_id_bridges_clusters(
    spark, both_plans, monkeypatch
):
    hash_a, hash_b = 0xFF00, 0xFF0000
    # ID 50 has three fingerprints and is not the minimum ID for any of them.
    rows = [
        (1, 0),
        (2, hash_a),
        (3, hash_b),
        (4, hash_b | 1),
        (50, 0),
        (50, hash_a),
        (50, hash_b | 1),
        (None, 0),
    ]
    rows += [(doc_id, -1) for doc_id in (5, *range(100, 400))]
    captured_edges = []
    original_components = graph.components

    def spy_components(links, links_per_task):
        captured_edges.extend(map(tuple, links.distinct().collect()))
        return original_components(links, links_per_task)

    monkeypatch.setattr(graph, "components", spy_components)
    results = simhash.cluster_fingerprints(
        table(spark, rows, "id long, fingerprint long"), 2
    ).collect()
    assert sorted(captured_edges) == [(2, 1), (4, 1), (4, 3)]
    assert len(results) == len(rows)
    assert {(row.id, row.component_id) for row in results} == {
        (doc_id, doc_id and (5 if fingerprint == -1 else 1))
        for doc_id, fingerprint in rows
    }


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(
    spark, both_plans
):
    first, second, third = (prose(seed, 200) for seed in range(3))
    rows = [
        (5, first),
        (2, first),
        (2, first),
        (9, second),
        (9, third),
        (11, third),
        (None, first),
        (7, None),
        (8, ""),
    ]
    docs_df = table(
        spark, [(*row, "mine") for row in rows], "doc_id long, text string, rank string"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.collect(), key=lambda row: row.doc_id or 0) == [
        (None, first, "mine"),
        (2, first, "mine"),
        (7, None, "mine"),
        (9, min(second, third), "mine"),
    ]


def test_preserves_columns_that_collide_with_internal_join_columns(
    spark, large_input_plans
):
    internal_names = ["id", "row", "copy", "_salt", "_right_doc_id", "_stands_for_rows"]
    rows = [(doc_id, prose(doc_id // 2, 50), *internal_names) for doc_id in range(4)]
    schema = ", ".join(
        ["doc_id long, text string", *(f"{name} string" for name in internal_names)]
    )
    assert (
        sorted(simhash.drop_near_duplicates(table(spark, rows, schema)).collect())
        == rows[::2]
    )


def test_deduplicating_empty_table_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(table(spark, [])).collect() == []


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs_df = table(spark, [(1, "Just Three words")])
    simhash.configure_workers(spark)
    assert docs_df.select(
        simhash.simhash("text") == F.xxhash64(F.lower("text"))
    ).first()[0]


def test_threshold_allocation_has_minimum_feasible_cost():
    costs = np.sort(np.random.default_rng(0).exponential(size=(3, 5, 40)) ** 3, axis=1)
    costs[:, 0] = 0
    thresholds = pigeonhole.allocate_thresholds(costs, 3)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    for query in range(40):
        feasible = (
            levels
            for levels in itertools.product(range(5), repeat=3)
            if sum(levels) == 4
        )
        min_cost = min(costs[range(3), levels, query].sum() for levels in feasible)
        assert costs[range(3), thresholds[:, query] + 1, query].sum() == pytest.approx(
            min_cost
        )


def test_correlated_bits_are_grouped_and_skewed_partition_is_skipped():
    rng = np.random.default_rng(0)
    bits = rng.integers(2, size=(20_000, 64))
    correlated_bits = list(range(0, 64, 3))
    bits[:, correlated_bits] = bits[:, [0]]
    partitions = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 3)
    assert sorted(partitions[0]) == correlated_bits and sorted(
        sum(partitions, [])
    ) == list(range(64))

    cells = [
        cell
        for partition in partitions
        for cell in pigeonhole.split_into_cells(partition)
    ]
    histograms = np.stack(
        [
            np.bincount(pigeonhole.cell_values(bits, cell), minlength=2048)
            for cell in cells
        ]
    )
    index = PigeonholeIndex.from_histograms(2, len(bits), partitions, histograms)
    fingerprints = (
        np.packbits(bits[:100], axis=1, bitorder="little").view(np.uint64).ravel()
    )
    thresholds = pigeonhole.allocate_thresholds(index.costs(fingerprints), 2)
    assert (thresholds[0] == -1).all() and (thresholds[1:].sum(axis=0) == 1).all()


def test_spanning_forest_preserves_connectivity_of_long_chain():
    nodes = np.random.default_rng(0).permutation(5_000)
    children, roots = graph.build_spanning_forest(nodes[:-1], nodes[1:])
    assert (sorted(children), set(roots)) == (list(range(1, 5_000)), {0})
