"""Test the multiset hash against a reference implementation and verify its algebraic properties."""

import hashlib
import re
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, table
from wagelake.llm import fingerprints
from wagelake.llm.fingerprints import LANES, fingerprint


def reference_fingerprint(text: str | None) -> list[int]:
    digests = [
        hashlib.sha256(line.encode()).digest()
        for line in re.findall(r"[^\r\n]+", text or "")
    ]

    def compute_lane_hash(lane: int, digest: bytes) -> int:
        seed = xxhash.xxh64_intdigest(struct.pack("<i", lane), 42)
        return int.from_bytes(xxhash.xxh64_digest(digest, seed), signed=True) >> 48

    return [
        sum(compute_lane_hash(lane, digest) for digest in digests) % 2**32
        for lane in range(LANES)
    ]


def make_paragraphs(start: int, stop: int) -> str:
    return "\n".join(f"paragraph {i}" for i in range(start, stop))


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "same\n" * 300, make_paragraphs(0, 3_000)]
    docs = table(
        spark,
        [(None, text, "clash") for text in texts * 2],
        "doc_id long, text string, fingerprint string",
    )
    result_df = fingerprints.with_fingerprint(docs)
    rows = result_df.withColumn(
        "again", fingerprints.from_hex(fingerprints.to_hex(F.col("fingerprint")))
    ).collect()
    assert len(rows) == 2 * len(texts)
    assert all(
        row.fingerprint == row.again == reference_fingerprint(row.text) for row in rows
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_fingerprint_ignores_paragraph_order_but_not_duplicates(spark):
    texts = ["a\nb\nc", "c\r\n\r\na\nb\n", "a\nb\nc\nc", "a\nb c"]
    original, reordered, duplicated, merged = (
        spark.range(1).select(*(fingerprint(F.lit(text)) for text in texts)).first()
    )
    assert (
        original == reordered
        and len({str(original), str(duplicated), str(merged)}) == 3
    )


def test_apply_edits_updates_fingerprints_without_original_text(spark):
    stored_df = fingerprints.with_fingerprint(
        table(spark, [(1, "a\nb"), (1, "a\nb"), (2, "c"), (3, "d"), (None, "e")])
    )
    edits = [
        (1, None, "x"),
        (1, "x\ny", "a"),
        (1, "y", None),
        (2, None, "c"),
        (4, "new", None),
    ]
    edited_df = fingerprints.apply_edits(
        stored_df, table(spark, edits, "doc_id long, inserted string, deleted string")
    )
    expected_texts = {1: "b\ny\ny", 2: "", 3: "d", 4: "new", None: "e"}
    assert dict(edited_df.collect()) == {
        doc_id: reference_fingerprint(text) for doc_id, text in expected_texts.items()
    }


def test_splice_update_matches_fingerprint_of_edited_text(spark):
    edits = [
        (text, start, length, replacement)
        for text in (None, "", "a🙂\r\nb\n\na🙂\rcd", make_paragraphs(0, 5))
        for start in (None, -1, *range(13), 2**40)
        for length in (None, 1, 3, 2**40)
        for replacement in (None, "x", "\n", "y\rb\nz")
    ]
    df = fingerprints.with_fingerprint(
        table(spark, edits, "text string, start long, length long, new string")
    )
    spliced = fingerprints.update_for_splice(
        F.col("fingerprint"), "text", F.col("start"), F.col("length"), "new"
    )
    rows = df.withColumn("fingerprint", spliced).collect()
    assert len(rows) == len(edits)
    for text, start, length, replacement, actual in rows:
        text, start = text or "", max(start or 0, 0)
        assert actual == reference_fingerprint(
            text[:start] + (replacement or "") + text[start + (length or 0) :]
        )


def test_aggregate_fingerprint_matches_fingerprint_of_all_paragraphs(spark):
    docs = fingerprints.with_fingerprint(
        table(spark, [(n, make_paragraphs(10 * n, 10 * n + 10)) for n in range(5)])
    )
    assert fingerprints.aggregate_fingerprints(docs).first()[
        0
    ] == reference_fingerprint(make_paragraphs(0, 50))
    empty_df = fingerprints.with_fingerprint(table(spark, []))
    assert (
        empty_df.collect() == []
        and fingerprints.aggregate_fingerprints(empty_df).first()[0] == [0] * LANES
    )


def test_similarity_estimates_paragraph_overlap(spark):
    pairs = [
        (
            make_paragraphs(start, start + 40),
            make_paragraphs(start + shift, start + shift + 40),
            1 - shift / 40,
        )
        for shift in (4, 20, 40)
        for start in range(0, 2_000, 100)
    ]
    pairs += [("", None, 1.0), ("a\nb", "b\na", 1.0), ("", "a", 0.0)]
    df = table(spark, pairs, "one string, other string, shared double")
    df = df.select(
        "shared", fingerprint("one").alias("one"), fingerprint("other").alias("other")
    )
    sim = fingerprints.estimate_similarity(F.col("one"), F.col("other"))
    for overlap, mean_sim, min_sim, max_sim in (
        df.groupBy("shared").agg(F.avg(sim), F.min(sim), F.max(sim)).collect()
    ):
        assert (
            mean_sim == pytest.approx(overlap, abs=0.08)
            and 0 <= min_sim <= max_sim <= 1
        )
