"""End-to-end tests of each stage's effect on the packed sequences and its handling of edge-case inputs."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, unpack_token_ids, plain_ids, prose, table
from tests.llm.test_quality import junk
from wagelake.llm.inputs import SCHEMAS
from wagelake.scratch import materialize


def write_corpus(spark, data_dir, documents: list[tuple], labels: list[tuple]) -> str:
    table(spark, documents, SCHEMAS["documents"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, SCHEMAS["labels"]).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    lang_by_id = {
        doc_id: ("south" if doc_id % 5 == 0 else "north") for doc_id in range(300)
    }
    texts = {
        doc_id: prose(doc_id, 80 + doc_id, lang) for doc_id, lang in lang_by_id.items()
    }
    low_quality = {doc_id: junk(doc_id, 150) for doc_id in range(300, 390)}
    letters_to_digits = str.maketrans("thingerwouasly", "01234567890123")
    numeric = {
        doc_id: prose(doc_id, 100).translate(letters_to_digits)
        for doc_id in range(390, 420)
    }
    texts[299] = prose(299, 6_000)
    duplicates = {
        420: texts[1],
        421: texts[1].replace(" ", "  "),
        422: texts[299] + "ing",
    }
    rows = [
        (n, text, lang_by_id.get(n), "web", len(text))
        for n, text in (texts | low_quality | numeric | duplicates).items()
    ]
    labels = [(n, int(n not in low_quality), 0) for n in range(420) if n % 4]
    data_dir = write_corpus(spark, tmp_path, rows, labels)

    docs, ids_after = (
        table(
            spark,
            [(*row, "mine") for row in rows],
            f"{SCHEMAS['documents']}, score string",
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes and docs.exceptAll(input_df).isEmpty()
        ids_after[name] = {row.doc_id for row in docs.collect()}
    assert ids_after["quality"] == {*texts, *numeric, *duplicates}
    assert ids_after["language"] == {*texts, *duplicates}
    assert ids_after["near_dedup"] == {*texts}
    assert (
        {n for n, lang in lang_by_id.items() if lang == "south"}
        < ids_after["mixing"]
        < ids_after["near_dedup"]
    )

    pieces = (
        corpus_pipeline.pack_sequences(spark, docs, data_dir)
        .orderBy("doc_id", "piece")
        .collect()
    )
    assert all(
        row.ids_crc32 == zlib.crc32(row.token_ids) and row.offset + row.length <= 4096
        for row in pieces
    )
    packed_tokens = [
        token for row in pieces for token in unpack_token_ids(row.token_ids)
    ]
    assert packed_tokens == [
        token
        for doc_id in sorted(ids_after["mixing"])
        for token in plain_ids(texts[doc_id])
    ]


@pytest.mark.parametrize("name", ["quality", "language", "mixing"])
def test_model_stages_handle_edge_cases_and_treat_duplicates_consistently(
    spark, tmp_path, name
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(junk(seed, 30) if seed % 3 == 0 else prose(seed, 30) for seed in range(60)),
    ]
    rows = [
        (n, text, ("north", "south", None)[n % 3], None, None)
        for n, text in enumerate(texts)
    ]
    labels = [
        (len(EDGE_CASE_TEXTS) + seed, int(seed % 3 > 0), None) for seed in range(60)
    ]
    data_dir = write_corpus(
        spark, tmp_path, [], [*labels, (None, 1, None), (0, None, None)]
    )
    docs = table(spark, rows * 2, SCHEMAS["documents"])
    row_counts = Counter(
        map(tuple, dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir).collect())
    )
    assert set(row_counts.values()) == {2} and set(row_counts) < set(rows)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_pipeline_handles_empty_tables_and_null_values(spark, tmp_path, texts):
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    data_dir = write_corpus(spark, tmp_path, rows + rows[3:5], [])
    first_pieces = corpus_pipeline.run(spark, data_dir).filter("piece = 0").collect()
    # The empty and blank texts are dropped as duplicates of the null text.
    assert sorted(row.doc_id for row in first_pieces) == [
        doc_id for doc_id in range(len(texts)) if doc_id not in (1, 2)
    ]


def test_mixing_stage_is_robust_to_label_noise_and_rare_language(spark):
    langs = ["north"] * 3 + ["south"]
    rows = [
        (seed, prose(seed, 40, langs[seed % 4]), langs[seed % 4], "web", None)
        for seed in range(2_000)
    ]
    noisy_rows = [
        (0, rows[0][1], "NORTH", None, None),
        (1, prose(1, 40, "east"), "east", None, None),
        (2, *[None] * 4),
    ]
    dfs = (
        table(spark, docs, SCHEMAS["documents"])
        for docs in (rows, noisy_rows + rows[3:] + rows[3:5])
    )
    baseline_ids, noisy_ids = (
        {row.doc_id for row in corpus_pipeline.mix_domains(spark, df, "").collect()}
        for df in dfs
    )
    assert (
        len(baseline_ids) == pytest.approx(1_500, rel=0.04)
        and len(baseline_ids ^ noisy_ids) < len(baseline_ids) / 100
    )
