"""Tests for resolving each employee's current version within the bucketed history table."""

from dataclasses import replace
from unittest import mock

from tests.tables import make_df
from wagelake.scratch import Scratch
from wagelake.sinks import warehouse as warehouse_module
from wagelake.sinks.history import PUBLISHED, WITHDRAWN, LedgerEntry
from wagelake.sinks.warehouse import Warehouse


def published(spark, history, delivery: int | None, *employee_ids: int) -> LedgerEntry:
    entry = LedgerEntry(
        f"run-{delivery}", delivery, "rows", 1, PUBLISHED, f"run-{delivery}.a", 1
    )
    versions = [
        {"employeeid": key, "place": delivery, "turn": 0, "edition": entry.edition}
        for key in employee_ids
    ]
    history.add(
        make_df(spark, versions, "employeeid long, place int, turn int, edition string")
    )
    return entry


def test_resolves_versions_without_shuffle(spark, warehouse, large_input_plans):
    history = warehouse.history
    scratch = mock.Mock(Scratch, keep=lambda df: df)
    export, first, second = (
        published(spark, history, *run)
        for run in ((None, 1, 2), (1, 2, 3, 4), (2, 4, 5))
    )
    loaded_df = history.decide(
        [export, first, second], scratch, [export.edition, first.edition]
    )
    withdrawn_df = history.decide(
        [export, replace(first, outcome=WITHDRAWN), second], scratch
    )
    for decisions_df, expected in (
        (
            loaded_df,
            [
                (1, None, "written"),
                (2, 1, "written"),
                (3, 1, "written"),
                (4, 2, "superseded"),
            ],
        ),
        (
            withdrawn_df,
            [(2, None, "restored"), (3, None, "removed"), (4, 2, "superseded")],
        ),
    ):
        assert (
            "Exchange"
            not in decisions_df._jdf.queryExecution().executedPlan().toString()
        )
        assert (
            sorted(decisions_df.select("employeeid", "place", "action").collect())
            == expected
        )


def test_bucket_count_scales_with_input_size(spark):
    with mock.patch.object(
        warehouse_module, "input_bytes", side_effect=[300 << 20, 1_800 << 20]
    ):
        small_input_buckets, large_input_buckets = (
            Warehouse.scratch(spark, spark.range(1)).buckets for _ in range(2)
        )
    assert large_input_buckets == 6 * small_input_buckets
