"""Tests that training samples stay within their size limits regardless of duplicates and text length."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import prose, table
from wagelake.llm import byte_cnn, language, mixing, quality
from wagelake.llm.inputs import sample_by_label

DOCS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture
def rows() -> list[tuple]:
    return [
        (seed, prose(seed, 30, lang), lang)
        for lang in ("north", "south")
        for seed in range(30)
    ]


def test_sample_downsamples_common_label_and_keeps_rare_label(spark):
    rows = [(n, f"text {n}", "common") for n in range(2_000)]
    rows += [
        (1, None, "rare"),
        (2, "", "rare"),
        (3, "seldom", "rare"),
        (4, "unlabelled", None),
    ]
    label_counts, sample_df = sample_by_label(
        table(spark, rows, DOCS_SCHEMA), "lang", "text", 200, 2
    )
    sampled_rows = sample_df.collect()
    assert list(label_counts.items()) == [("common", 2_000), ("rare", 3)]
    assert sum(row.label == 0 for row in sampled_rows) == pytest.approx(200, rel=0.25)
    assert sorted(row.text for row in sampled_rows if row.label == 1) == ["", "seldom"]
    with pytest.raises(ValueError, match="more than 1 values"):
        sample_by_label(table(spark, rows, DOCS_SCHEMA), "lang", "text", 200, 1)


def test_empty_table_gives_empty_sample(spark):
    label_counts, sample_df = sample_by_label(
        table(spark, [], DOCS_SCHEMA), "lang", "text", 10, 10
    )
    assert (label_counts, sample_df.collect()) == ({}, [])


def test_duplicate_rows_do_not_change_model_weights(spark, rows):
    mislabelled = (0, prose(99, 30, "south"), "north")
    unique_df, duplicated_df = (
        table(spark, [*rows, *[mislabelled] * copies], DOCS_SCHEMA)
        for copies in (1, 1_000)
    )

    assert np.allclose(
        language.train_language_model(unique_df).weights,
        language.train_language_model(duplicated_df).weights,
    )
    models = [
        mixing.train_domain_model(df, domain_column="lang")
        for df in (unique_df, duplicated_df)
    ]
    assert models[0].log_likelihoods == models[1].log_likelihoods


@pytest.mark.parametrize(
    ("max_documents", "max_bytes", "expected"), [(70, 10_000, 70), (70, 1_250, 12)]
)
def test_quality_sample_respects_limits_with_duplicate_rows(
    spark, monkeypatch, max_documents, max_bytes, expected
):
    docs = [(n, f"{n:0100}") for n in range(20)] * 50 + [(20, "x" * 20_000)]
    labels_df = table(
        spark, [(n, n % 2) for n in range(21)], "doc_id long, quality int"
    )
    monkeypatch.setattr(byte_cnn, "train", lambda chunks, labels, steps: labels)
    sampled_labels = quality.train_quality_model(
        table(spark, docs), labels_df, max_documents=max_documents, max_bytes=max_bytes
    )
    assert len(sampled_labels) == expected


def test_rare_language_is_learned_despite_heavily_duplicated_text(spark, rows):
    east_rows = [(seed, prose(seed, 12, "east"), "east") for seed in range(21)]
    duplicates_df = spark.range(300_000).select(
        "id", F.lit(east_rows[0][1]), F.lit("east")
    )
    docs_df = table(spark, rows + east_rows, DOCS_SCHEMA).union(duplicates_df)
    label_counts, sample_df = sample_by_label(docs_df, "lang", "text", 100, 3)
    assert (
        label_counts["east"] == 300_021 and sample_df.filter("label = 0").count() == 21
    )
    unseen_df = table(spark, [(0, prose(50, 30, "east"))])
    assert (
        language.with_language(unseen_df, language.train_language_model(docs_df))
        .first()
        .lang_pred
        == "east"
    )
