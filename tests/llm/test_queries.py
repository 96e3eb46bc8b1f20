"""Tests that compare corpus query output with values recomputed from the input tables."""

import base64
import hashlib
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    plain_ids,
    prose,
    write_table,
)
from tests.llm.test_quality import junk
from wagelake.llm import queries

TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(0, 4_000),
    prose(0, 4_000) + " ing",
    "ONE",
    *(prose(seed, 50) for seed in range(1, 9)),
]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    return write_table(
        spark,
        tmp_path,
        "documents",
        [(n, text, None, None, None) for n, text in enumerate(TEXTS)],
    )


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def in_fold(doc_id: int, num_folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def test_simhash_groups(spark, data_dir):
    def compute_fingerprint(text: str | None) -> int:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [
            b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
        ]
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )

    fingerprints = list(map(compute_fingerprint, TEXTS))
    components = brute_force_components(
        range(len(TEXTS)),
        np.array(
            [[(a ^ b).bit_count() <= 2 for a in fingerprints] for b in fingerprints]
        ),
    )
    result_df = queries.simhash_groups(spark, data_dir).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert sorted(result_df.collect()) == [
        (n, f"{value:016x}", components[n]) for n, value in enumerate(fingerprints)
    ]


def test_token_length_histogram(spark, data_dir):
    lengths = np.array([len(plain_ids(text)) for text in TEXTS])
    expected = [
        {
            "length": limit,
            "n_docs": (lengths == limit).sum(),
            "docs_at_least": (lengths >= limit).sum(),
            "tokens_at_least": lengths[lengths >= limit].sum(),
            "total_docs": len(lengths),
            "total_tokens": lengths.sum(),
            "quantile": (lengths <= limit).mean(),
            "truncated_tokens": np.minimum(lengths, limit).sum(),
        }
        for limit in np.unique(lengths)
    ]
    assert [
        row.asDict()
        for row in sorted(queries.token_length_histogram(spark, data_dir).collect())
    ] == expected


def test_token_store_digests(spark, data_dir):
    encoded = list(map(plain_ids, TEXTS))
    starts = list(accumulate(map(len, encoded), initial=0))
    expected = [
        (n, starts[n], len(ids), checksum(ids)) for n, ids in enumerate(encoded)
    ]
    assert sorted(queries.token_store_digests(spark, data_dir).collect()) == expected


def test_packed_pieces(spark, data_dir):
    expected = [
        (
            n,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            checksum(ids[start : start + 4096]),
        )
        for n, ids in enumerate(map(plain_ids, TEXTS))
        for start in range(0, len(ids), 4096)
    ]
    pieces = queries.packed_pieces(spark, data_dir).orderBy("offset").collect()
    sequence_lengths = Counter()
    assert (
        sorted(
            (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
            for row in pieces
        )
        == expected
    )
    for row in pieces:
        assert row.offset == sequence_lengths[row.sequence_id] <= 4096 - row.length
        sequence_lengths[row.sequence_id] += row.length


def test_embedding_groups(spark, tmp_path):
    # The cosine similarity threshold corresponds to an angle of 21.57 degrees.
    rotated = [
        ([np.cos(angle), np.sin(angle)], 1) for angle in np.radians([0, 21, 42, 64])
    ]
    vectors = [
        *rotated,
        ([1.0, 0.0], 2),
        ([1.0, 0.0], None),
        ([0.0, 0.0], 1),
        (None, 1),
    ]
    data_dir = write_table(
        spark, tmp_path, "embeddings", [(n, *row) for n, row in enumerate(vectors)]
    )
    chain = [(0, 1, 0, True), (1, 2, 0, False), (2, 1, 0, False)]
    singletons = [(n, 0, n, True) for n in range(3, 8)]
    assert (
        sorted(queries.embedding_groups(spark, data_dir).collect())
        == chain + singletons
    )


def test_domain_ties_are_broken_alphabetically(spark, tmp_path):
    docs = [
        (n, prose(n // 2, 30), ("twin", "other")[n % 2], None, None) for n in range(8)
    ]
    rates = queries.domain_mixing_rates(
        spark, write_table(spark, tmp_path, "documents", docs)
    ).collect()
    assert [(row.domain, row.posterior) for row in rates] == [
        ("other", pytest.approx(0.5))
    ] * 8


def test_archived_pages(spark, tmp_path):
    pages = [
        (n, f"https://example.test/{n}", html)
        for n, html in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    payloads = [(html or "").encode() for *_, html in pages]
    expected = []
    for page_id, payload in enumerate(payloads):
        original_id = payloads.index(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_reference))
    assert (
        sorted(
            queries.archived_pages(
                spark, write_table(spark, tmp_path, "pages", pages)
            ).collect()
        )
        == expected
    )


def test_held_out_labels_do_not_leak_into_quality_or_language_models(spark, tmp_path):
    def run_queries(relabel: bool) -> list[list]:
        langs = [("north", "south")[n % 2] for n in range(60)]
        texts = [
            junk(n, 30) if n % 3 == 0 else prose(n, 30, lang)
            for n, lang in enumerate(langs)
        ]
        docs = [
            (
                n,
                texts[n],
                "east" if relabel and in_fold(n, 3, 1) else langs[n],
                None,
                None,
            )
            for n in range(60)
        ]
        labels = [
            (n, int((n % 3 > 0) != (relabel and in_fold(n, 4, 2))), 0)
            for n in range(60)
        ]
        write_table(
            spark,
            tmp_path / str(relabel),
            "documents",
            [*docs, (60, None, "north", None, None)],
        )
        data_dir = write_table(spark, tmp_path / str(relabel), "labels", labels)
        model_queries = queries.quality_scores, queries.language_predictions
        return [sorted(query(spark, data_dir).collect()) for query in model_queries]

    quality_rows, language_rows = run_queries(relabel=False)
    assert run_queries(relabel=True) == [quality_rows, language_rows]
    assert all(
        (row.held_out, row.predicted) == (in_fold(row.doc_id, 4, 2), row.score >= 0.7)
        for row in quality_rows
    )
    assert [row.held_out for row in language_rows] == [
        in_fold(n, 3, 1) for n in range(61)
    ]
    assert len(quality_rows) == 61 and language_rows[60].lang_pred == "und"
