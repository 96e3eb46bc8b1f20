"""Tests for column operators and expressions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.tables import NO_BREAK_SPACE, make_df, sha256
from wagelake.functions.dates import timestamp_literal, period_start
from wagelake.functions.keys import employee_id_in
from wagelake.functions.privacy import digest_once
from wagelake.functions.text import fold, strip, whole_number
from wagelake.operators import columns
from wagelake.operators.typos import with_typo_keys, within_one_typo
from wagelake.operators.versions import get_latest_records, filter_unique_keys


def apply_column_function(spark, func, texts: list) -> list:
    df = make_df(
        spark,
        [{"n": n, "text": text} for n, text in enumerate(texts)],
        "n int, text string",
    )
    return [row[1] for row in sorted(df.select("n", func("text")).collect())]


def test_lowercases_column_names_and_raises_on_collision(spark):
    assert columns.lowercase_columns(
        make_df(spark, [], "DeptID int, x int")
    ).columns == ["deptid", "x"]
    with pytest.raises(ValueError, match="differ only in case"):
        columns.lowercase_columns(spark.range(1).select("id", F.col("id").alias("ID")))


@pytest.mark.parametrize("operator", [columns.drop_null_keys, columns.pseudonymize])
def test_missing_column_raises(spark, operator):
    with pytest.raises(ValueError, match="Unknown columns"):
        operator(spark.range(1))


def test_invalid_cast_returns_null(spark):
    df = make_df(spark, [{"pay": "12.5"}, {"pay": "N/A"}], "pay string")
    assert {
        row.pay for row in columns.cast_columns(df, {"pay": "double"}).collect()
    } == {12.5, None}


def test_fills_nulls_only_in_string_and_double_columns(spark):
    df = make_df(spark, [{}], "text string, pay double, budget bigint, flag boolean")
    assert tuple(columns.fill_nulls_by_type(df).first()) == ("", 0.0, None, None)


def test_pseudonymize_applies_salt_and_preserves_nulls(spark):
    df = make_df(spark, [{"lastname": "Zoë "}], "lastname string, email string")
    assert tuple(columns.pseudonymize(df).first()) == (sha256("Zoë "), None)
    assert columns.pseudonymize(df, ["lastname"], "pepper").first().lastname == sha256(
        "pepperZoë "
    )


def test_existing_digest_is_not_rehashed(spark):
    digest = sha256("Fenwick")
    texts = ["Fenwick", digest, digest.upper(), digest + "\n", None]
    assert apply_column_function(spark, digest_once, texts) == [
        digest,
        digest,
        *map(sha256, texts[2:4]),
        None,
    ]


def test_fold_normalizes_case_accents_and_punctuation(spark):
    texts = ["Zoë", "Zoe\N{COMBINING DIAERESIS}", " O'Neil-Łuk ", "李", "--"]
    assert apply_column_function(spark, fold, texts) == [
        "zoe",
        "zoe",
        "oneil luk",
        "李",
        "",
    ]


def test_strip_trims_unicode_whitespace(spark):
    assert apply_column_function(spark, strip, [f"\t a b{NO_BREAK_SPACE}\n", None]) == [
        "a b",
        None,
    ]


def test_integer_parsing_is_strict(spark):
    texts = ["007", "-5", "7.0", " 7", "+7", "7\n", "1" * 19, "٥"]
    assert apply_column_function(spark, whole_number, texts) == [7, -5, *[None] * 6]


def test_extracts_employee_id_only_from_canonical_keys(spark):
    assert apply_column_function(
        spark, employee_id_in, ["EMP#7", "EMP#007", "emp#7", "EMP#"]
    ) == [7, None, None, None]


def test_period_start_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/St_Johns")
    start = period_start(timestamp_literal("2026-03-08 02:59:59.999999"), 3600)
    assert spark.range(1).select(start).first()[0] == datetime(2026, 3, 8, 2)


@pytest.mark.parametrize(
    ("other", "near"),
    [
        ("marsh", True),
        ("mash", True),
        ("marshy", True),
        ("mersh", True),
        ("masrh", True),
        ("moth", False),
    ],
)
def test_strings_within_one_edit_share_typo_key(spark, other, near):
    df = make_df(
        spark,
        [{"n": 1, "text": "marsh"}, {"n": 2, "text": other}],
        "n int, text string",
    )
    key_counts_df = (
        with_typo_keys(df, "text")
        .groupBy("typo_key")
        .agg(F.count_distinct("n").alias("texts"))
    )
    assert (key_counts_df.agg(F.max("texts")).first()[0] == 2) == near
    assert (
        spark.range(1).select(within_one_typo(F.lit("marsh"), F.lit(other))).first()[0]
        == near
    )


def test_get_latest_records_returns_entire_row(spark):
    rows = [
        (1, None, "undated"),
        (1, 1, "old"),
        (1, 2, None),
        (2, None, "only"),
        (None, 1, "no id"),
    ]
    column_names = ("employeeid", "at", "text")
    df = make_df(
        spark,
        [dict(zip(column_names, row)) for row in rows],
        "employeeid int, at int, text string",
    )
    assert set(get_latest_records(df, ["employeeid"], ["at"]).collect()) == set(
        rows[2:]
    )
    assert filter_unique_keys(df).collect() == [(2, None, "only")]


def test_typo_keys_match_iff_deletion_variants_match(spark):
    texts = [
        "",
        "a",
        "aa",
        "ab",
        "ba",
        "abab",
        "aabb",
        "🙂b",
        "ab" * 600 + "c",
        "ab" * 300 + "b" + "ab" * 299 + "c",
    ]
    keyed_rows = with_typo_keys(
        make_df(spark, [{"text": text} for text in [*texts, None]], "text string"),
        "text",
    ).collect()
    keys = {
        text: {row.typo_key for row in keyed_rows if row.text == text} for text in texts
    }
    deletion_variants = {
        text: {text[:i] + text[i + 1 :] for i in range(len(text) + 1)} for text in texts
    }
    assert len(keyed_rows) == sum(len(text) + 1 for text in texts)
    for left in texts:
        for right in texts:
            assert len(keys[left] & keys[right]) == len(
                deletion_variants[left] & deletion_variants[right]
            )
