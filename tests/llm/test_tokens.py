"""Tests for encoding, the length histogram and the token store, using the tokenizer library as the reference."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    plain_ids,
    prose,
    table,
    get_tokenizer_path,
)
from wagelake.llm import token_counts, tokens
from wagelake.llm.token_store import TokenStore, write_token_store
from wagelake.llm.tokens import Encoder
from wagelake.llm.wavelet import Shard, WaveletMatrix
from wagelake.metering import metered

CHARACTERS = st.characters(codec="utf-8") | st.sampled_from(" \n\t'sEÞß×Éÿ,<Σ.1́ ")
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(seed % 20, 5 + 30 * (seed % 20)) for seed in range(30)),
    prose(99, 20_000),
]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Path(get_tokenizer_path()).read_text())


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    batches = encoder.encode(pa.array(texts, pa.string()), 1)
    return [
        encoded.tolist()
        for _, ids, lengths in batches
        for encoded in np.split(ids, np.cumsum(lengths)[:-1])
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(CHARACTERS), max_size=5))
def test_per_word_encoding_matches_reference(encoder, texts):
    assert encode_texts(encoder, texts) == [plain_ids(text) for text in texts]


def test_latin_code_points_match_reference_in_each_context(encoder):
    templates = (
        "{}",
        "a{}b,",
        "{}'s",
        "A{}!?'",
        "<|endoftext|>{}.",
        "{}<|endoftext|>",
        "{}<|ENDOFTEXT|>",
    )
    texts = [
        " ".join(template.format(chr(code_point)) for template in templates)
        for code_point in range(0x250)
    ]
    assert encode_texts(encoder, texts) == [plain_ids(text) for text in texts]


@pytest.mark.parametrize(
    ("name", "wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_small_batches_and_full_word_cache_preserve_token_ids(
    monkeypatch, name, wordwise
):
    monkeypatch.setattr(tokens, "_BYTES_AT_ONCE", 2_000)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 3_000)
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text())
    texts = [text or "" for text in TEXTS]
    assert encoder.wordwise == wordwise
    assert encode_texts(encoder, texts) == [plain_ids(text, name) for text in texts]


def test_length_histogram_totals_quantiles_and_truncation(spark):
    docs_df = table(
        spark,
        [(None, text, 1, 2) for text in TEXTS],
        "doc_id long, text string, length int, n_tokens int",
    )
    lengths = np.array([len(plain_ids(text)) for text in TEXTS])
    histogram_df = token_counts.compute_length_histogram(docs_df)
    assert sorted(histogram_df.collect()) == [
        (
            length,
            (lengths == length).sum(),
            (lengths >= length).sum(),
            lengths[lengths >= length].sum(),
            len(lengths),
            lengths.sum(),
            (lengths <= length).mean(),
            np.minimum(lengths, length).sum(),
        )
        for length in np.unique(lengths)
    ]

    limits = [0, 1, 2, 100, int(lengths[-2]), 4096, 10**9]
    assert sorted(
        token_counts.compute_truncation_totals(histogram_df, limits).collect()
    ) == [
        (
            limit,
            (lengths > limit).sum(),
            np.minimum(lengths, limit).sum(),
            np.maximum(lengths - limit, 0).sum(),
        )
        for limit in sorted(limits)
    ]
    quantiles = [0, 0.25, 0.5, 0.99, 1]
    assert dict(
        token_counts.compute_length_quantiles(histogram_df, quantiles).collect()
    ) == {
        quantile: np.quantile(lengths, quantile, method="inverted_cdf")
        for quantile in quantiles
    }


def test_empty_table_gives_empty_histogram_and_store(spark, tmp_path):
    assert token_counts.compute_length_histogram(table(spark, [])).collect() == []
    store = write_token_store(table(spark, []), str(tmp_path))
    assert (
        store.total_tokens,
        store.documents().collect(),
        store.occurrences(1).collect(),
    ) == (0, [], [])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 70_000)), max_size=400))
def test_wavelet_matrix_access_rank_and_occurrences_match_numpy(values):
    values = np.array(values, np.uint32)
    shard_bytes = Shard(
        np.array([7]), 0, np.array([len(values)]), WaveletMatrix.build(values)
    ).to_bytes()
    matrix = Shard.from_bytes(shard_bytes).tokens
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(len(values))).tolist()
        == values.tolist()
    )
    for token in {0, 1, 70_001, *values[:5].tolist()}:
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(values == token).tolist()
        )
        assert matrix.rank(token, np.arange(len(values) + 1)).tolist() == [
            0,
            *np.cumsum(values == token),
        ]


@pytest.mark.parametrize("symbols", [255, 256, 257, 65_536, 65_537])
def test_alphabet_sizes_at_integer_type_boundaries(symbols):
    values = np.random.default_rng(0).permutation(symbols).astype(np.uint32)
    assert (WaveletMatrix.build(values).decode() == values).all()


def test_rejects_corrupt_shard():
    shard_bytes = Shard(
        np.array([7]), 0, np.array([3]), WaveletMatrix.build(np.array([4, 5, 4]))
    ).to_bytes()
    for corrupt_bytes in (b"", b"x" + shard_bytes[1:], shard_bytes[:-5]):
        with pytest.raises(ValueError):
            Shard.from_bytes(corrupt_bytes)


def test_store_round_trips_in_id_order_and_supports_in_place_search(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [((i * 37) % 41 - 5, text) for i, text in enumerate(TEXTS)]
    rows += [rows[12], (None, "nobody's text"), (2**62, "last")]
    docs_df = table(
        spark,
        [(*row, "clash") for row in rows],
        "doc_id long, text string, hash string",
    )
    write_token_store(docs_df, str(tmp_path), shard_tokens=2_000)
    store = TokenStore(spark, str(tmp_path))

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected = [plain_ids(text) for _, text in rows]
    starts = np.cumsum([0, *map(len, expected)])
    stream = np.concatenate(expected)
    stored = store.documents().orderBy("start").collect()
    assert [
        (row.doc_id, row.start, row.n_tokens, unpack_token_ids(row.token_ids))
        for row in stored
    ] == [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, expected)
    ]
    files = [tmp_path / row.file for row in store.manifest().orderBy("start").collect()]
    assert len(files) > 8 and sum(file.stat().st_size for file in files) < 2 * len(
        stream
    )
    assert set(files) == set(tmp_path.glob("shards-*/**/part-*"))
    assert np.array_equal(
        np.concatenate(
            [Shard.from_bytes(f.read_bytes()).tokens.decode() for f in files]
        ),
        stream,
    )
    with metered(spark) as metrics:
        assert store.tokens_at(0, 1).collect() == [(0, stream[0])]
    assert metrics.rows_read == 1

    assert (
        sorted(store.tokens_at(1_500, 9_000).collect())
        == list(enumerate(stream))[1_500:9_000]
    )
    assert store.tokens_at(len(stream), len(stream) + 5).collect() == []
    token = int(np.bincount(stream).argmax())
    assert sorted(store.token_counts([token, 49_000]).collect()) == [
        (token, (stream == token).sum(), sum(token in ids for ids in expected)),
        (49_000, 0, 0),
    ]
    assert sorted(store.occurrences(token).collect()) == [
        (start + offset, row[0], offset)
        for row, start, ids in zip(rows, starts, expected)
        for offset in np.flatnonzero(np.equal(ids, token))
    ]


def test_store_rejects_overwrites_and_reads_of_partial_writes(spark, tmp_path):
    failing_df = table(spark, [(1, "text")]).withColumn(
        "text", F.raise_error("made to fail").cast("string")
    )
    with pytest.raises(Exception, match="made to fail"):
        write_token_store(failing_df, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, str(tmp_path))
    write_token_store(table(spark, [(1, "text")]), str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_store(table(spark, [(2, "other")]), str(tmp_path))
