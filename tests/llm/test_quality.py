"""Tests for the byte-level CNN quality classifier: gradients, full-text scoring and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table
from wagelake.llm import byte_cnn, quality
from wagelake.llm.arrays import byte_lengths, concat_bytes
from wagelake.llm.byte_cnn import BLOCK, WIDTH, ByteCnn, Chunks
from wagelake.llm.inputs import read_corpus_table
from wagelake.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed: int, words: int) -> str:
    """Generate synthetic low-quality text by corrupting clean prose."""
    clean_words = prose(seed, words).split()
    return [
        " | ".join(clean_words),
        "!! ".join(clean_words).upper(),
        " ".join([clean_words[0]] * words),
    ][seed % 3]


def make_chunks(*texts: str) -> Chunks:
    return Chunks(concat_bytes(pa.array(texts)), byte_lengths(pa.array(texts)))


def make_random_network() -> ByteCnn:
    rng = np.random.default_rng(0)
    return ByteCnn(
        *(
            rng.normal(0, 0.2, weight.shape)
            for weight in vars(ByteCnn.untrained(rng)).values()
        )
    )


def reference_probability(network: ByteCnn, text: str) -> float:
    num_blocks = max(2, -(-(len(text.encode()) + 1) // BLOCK))
    padded = (b"\xff" + text.encode()).ljust(num_blocks * BLOCK + WIDTH, b"\xff")
    activations = [
        sum(network.filters[k, padded[pos + k]] for k in range(WIDTH))
        for pos in range(num_blocks * BLOCK)
    ]
    pooled = [
        np.max(activations[block * BLOCK : (block + 2) * BLOCK], axis=0)
        for block in range(num_blocks - 1)
    ]
    logits = (
        np.maximum(pooled @ network.hidden + network.hidden_bias, 0) @ network.output
        + network.output_bias
    )
    return 1 / (1 + np.exp(-logits.mean()))


def test_batched_scores_match_per_window_reference():
    network = make_random_network()
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("y" * size for size in (2 * BLOCK - 2, 2 * BLOCK - 1, 2 * BLOCK)),
        prose(0, 400),
    ]
    expected = [reference_probability(network, text) for text in texts]
    assert network.probabilities(make_chunks(*texts)) == pytest.approx(
        expected, abs=1e-5
    )


def test_gradients_match_finite_differences():
    network = make_random_network()
    labels = np.array([1.0, 0.0])
    texts = [prose(0, 25)[: 2 * BLOCK - 1], junk(1, 25)[: 2 * BLOCK - 1]]

    def compute_loss() -> float:
        clean_score, junk_score = (
            reference_probability(network, text) for text in texts
        )
        return -(np.log(clean_score) + np.log(1 - junk_score)) / 2

    gradients = network.gradients(
        make_chunks(*texts).blocks.reshape(2, 1, 2, -1), labels
    )
    for weight, gradient in zip(vars(network).values(), gradients):
        for i in np.argsort(-np.abs(gradient).ravel())[:3]:
            base_loss = compute_loss()
            weight.flat[i] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient.flat[i], rel=1e-3
            )
            weight.flat[i] -= 1e-6


def test_unseen_documents_are_scored_on_full_text(spark):
    rows = [
        (seed, (prose if seed % 4 else junk)(seed, 30 + seed % 200))
        for seed in range(400)
    ]
    labels = [(seed, int(seed % 4 > 0)) for seed in range(400)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (999, 0),
    ]
    docs_df = table(spark, [*rows, rows[5], (None, "nobody's text"), (400, None)])
    model = quality.train_quality_model(docs_df, table(spark, labels, LABELS_SCHEMA))

    unseen = [
        (seed, (prose if seed % 2 else junk)(seed, 120)) for seed in range(500, 560)
    ]
    unseen += [
        (601, prose(1, 100_000)),
        (602, prose(1, 300) + junk(3, 3_000)),
        (604, junk(3, 3_000) + prose(1, 300)),
    ]
    edge_cases = [(-i, text) for i, text in enumerate(EDGE_CASE_TEXTS, 1)]
    docs_df = table(
        spark,
        [(*row, "clash") for row in unseen + edge_cases],
        "doc_id long, text string, score string",
    )
    scored = {row.doc_id: row for row in quality.with_quality(docs_df, model).collect()}
    assert [scored[doc_id].predicted for doc_id, _ in unseen] == [
        doc_id % 2 for doc_id, _ in unseen
    ]
    assert (
        all(0 <= row.score <= 1 for row in scored.values())
        and scored[-1].score == scored[-2].score
    )

    filtered = (
        quality.filter_by_quality(docs_df, model).select("doc_id", "score").collect()
    )
    assert sorted(filtered) == sorted(
        (doc_id, "clash") for doc_id, row in scored.items() if row.predicted
    )


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        byte_cnn,
        "train",
        lambda chunks, labels, steps: sample_sizes.append(len(labels)),
    )
    docs_df = table(
        spark, [(doc_id, "x" * 100) for doc_id in range(50)] + [(50, "x" * 5_000)]
    )
    labels_df = docs_df.select("doc_id", F.lit(1).alias("quality"))
    quality.train_quality_model(docs_df, labels_df, max_documents=20)
    quality.train_quality_model(docs_df, labels_df, max_bytes=1_050)
    assert sample_sizes == [20, 10]


def test_empty_training_data_gives_neutral_score(spark):
    model = quality.train_quality_model(
        table(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert (
        not model.trained
        and quality.with_quality(table(spark, []), model).collect() == []
    )
    assert quality.with_quality(table(spark, [(1, "text")]), model).collect() == [
        (1, "text", 0.5, 0)
    ]


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(spark, label):
    docs_df = table(
        spark,
        [
            *((seed, prose(seed, 20)) for seed in range(12)),
            (12, junk(12, 20)),
            (13, None),
        ],
    )
    model = quality.train_quality_model(
        docs_df, table(spark, [(seed, label) for seed in range(10)], LABELS_SCHEMA)
    )
    assert {
        row.predicted for row in quality.with_quality(docs_df, model).collect()
    } == {label}


def test_held_out_recall_on_sample_data(spark, training_dir):
    scored_df = quality_scores(spark, training_dir).join(
        read_corpus_table(spark, training_dir, "labels"), "doc_id"
    )
    accuracy = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    recalls = dict(
        scored_df.filter("held_out").groupBy("quality").agg(accuracy).collect()
    )
    assert recalls[1] >= 0.97 and recalls[0] >= 0.85
