"""Test the source divergence audit against a dense brute-force implementation and the reference SQL."""

import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, prose, table
from wagelake.llm import divergence
from wagelake.llm.quadtree import QuadTree
from wagelake.llm.queries import source_divergence
from wagelake.llm.sql import SOURCE_DIVERGENCE

DOCS_SCHEMA = "text string, lang string, source string"


def extract_terms(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def brute_force_divergence(
    rows: list[tuple], min_documents: int = 3, top_terms: int = 200
) -> list[tuple]:
    docs = [
        (lang or "", source or "", extract_terms(text or ""))
        for text, lang, source in rows
    ]

    def compute_frequencies(
        lang: str, source: str | None
    ) -> tuple[Counter, dict[str, int]]:
        doc_freqs = Counter(
            term
            for doc_lang, _, terms in docs
            if doc_lang == lang
            for term in set(terms)
        )
        vocabulary = [
            term for term, doc_freq in doc_freqs.items() if doc_freq >= min_documents
        ]
        counts = Counter(
            t
            for doc_lang, src, terms in docs
            if doc_lang == lang and source in (None, src)
            for t in terms
        )
        total = sum(counts[term] + 1 for term in vocabulary)
        return counts, {
            term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary
        }

    groups = {group: compute_frequencies(*group) for group in {doc[:2] for doc in docs}}
    result = []
    for (lang, source), (counts, p) in groups.items():
        other_freqs = {
            src: q
            for (other_lang, src), (_, q) in groups.items()
            if other_lang == lang and src != source
        }
        pair_scores = {
            src: sum((p[term] - q[term]) ** 2 // q[term] for term in p)
            for src, q in other_freqs.items()
        }
        q = compute_frequencies(lang, None)[1]
        term_scores = {
            term: (p[term] - q[term]) ** 2 // q[term]
            for term in p
            if counts[term] and p[term] > q[term]
        }
        for part, scores, limit in (
            ("pair", pair_scores, None),
            ("term", term_scores, top_terms),
        ):
            ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))[
                :limit
            ]
            result += [
                (lang, source, part, item, scores[item], rank)
                for rank, item in enumerate(ranked, 1)
            ]
    return sorted(result)


@given(
    st.sets(st.tuples(st.integers(0, 12), st.integers(0, 40)), min_size=1, max_size=150)
)
def test_quadtree_yields_each_same_column_cell_pair_once(cells):
    rows, columns = np.array(list(cells)).T
    pairs = [
        tuple(sorted(pair))
        for batch in QuadTree(rows, columns).cells_sharing_a_column()
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == [
        (a, b)
        for a, b in combinations(range(len(cells)), 2)
        if columns[a] == columns[b]
    ]


def test_empty_quadrant_uses_one_bit_regardless_of_size():
    tree = QuadTree(np.array([0, 1_023]), np.array([0, 1_023]))
    assert [len(bits) for bits in tree.levels] == [1] + [2] * 9


@pytest.mark.parametrize("density", [0, 0.01, 0.5, 1])
def test_sparse_tile_divergence_matches_dense_computation(density):
    rng = np.random.default_rng(0)
    baselines, (rows, columns) = rng.integers(1, 90, 33), np.nonzero(
        rng.random((33, 700)) < density
    )
    dense = np.repeat(baselines[:, None], 700, axis=1)
    dense[rows, columns] *= rng.integers(2, 3_000, len(rows))
    expected = ((dense[:, None] - dense) ** 2 // dense).sum(axis=2)
    assert (
        divergence.compute_divergence_matrix(
            baselines, 700, rows, columns, dense[rows, columns]
        )
        == expected
    ).all()


@pytest.mark.parametrize("tile", [{}, {"strip_terms": 40, "band_sources": 2}])
def test_audit_matches_brute_force_regardless_of_tile_size(spark, both_plans, tile):
    rng = random.Random(0)
    sources = ["hot"] * 4 + ["a", "B", "é", "🙂", "￿", "", None]
    langs = rng.choices(list(SYLLABLES), k=120)
    rows = [
        (prose(seed, rng.randrange(80), lang), lang, rng.choice(sources))
        for seed, lang in enumerate(langs)
    ]
    rows += [
        (text, lang, source)
        for text in EDGE_CASE_TEXTS
        for lang, source in ((None, "a"), ("", None), ("", "b"))
    ]
    rows += [("😀 ￿ ÀB Àb", "", "b")] * 3 + [
        (None, "north", "silent"),
        (prose(0, 60_000), "north", "long"),
    ]
    rows += [
        ("only once", "bare", "a"),
        ("12", "bare", "b"),
        *[("alone", "single", "a")] * 3,
    ]
    docs = table(
        spark,
        [(*row, "clash", 1) for row in rows],
        f"{DOCS_SCHEMA}, term string, count int",
    )
    assert sorted(
        divergence.audit_sources(docs, top_terms=15, **tile).collect()
    ) == brute_force_divergence(rows, top_terms=15)


def test_audit_supports_custom_column_names(spark):
    rows = [("x y", "g", "a"), ("x x", "g", "b")]
    docs = table(spark, rows, "lang string, source string, text string")
    columns = {
        "text_column": "lang",
        "language_column": "source",
        "source_column": "text",
    }
    assert sorted(
        divergence.audit_sources(docs, min_documents=1, **columns).collect()
    ) == brute_force_divergence(rows, 1)


def test_smoothed_frequency_is_exact_for_very_large_counts(spark):
    rows = [
        (count, 3 * count + 7)
        for count in (0, 9_223_372_035, 9_223_372_036, 10**15 + 1)
    ]
    result_df = table(spark, rows, "n long, total long").select(
        "n", divergence._smoothed_frequency(F.col("n"), "total")
    )
    assert sorted(result_df.collect()) == [
        (count, 1 + 10**9 * (count + 1) // total) for count, total in rows
    ]


def test_audit_returns_no_rows_for_empty_input(spark):
    assert divergence.audit_sources(table(spark, [], DOCS_SCHEMA)).collect() == []


def test_source_divergence_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{sample_dir}/documents.parquet'"
        )
        expected = conn.sql(SOURCE_DIVERGENCE).fetchall()
    result_df = source_divergence(spark, sample_dir)
    assert result_df.dtypes[3:] == [
        ("item", "string"),
        ("value", "bigint"),
        ("rank", "int"),
    ]
    assert sorted(result_df.collect()) == sorted(expected)
