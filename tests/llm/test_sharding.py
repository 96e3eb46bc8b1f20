"""Tests for shard assignment against a reference tree traversal, and for row movement when the tree changes."""

import json
import math
import struct
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, write_table
from wagelake.llm import sharding
from wagelake.llm.queries import shard_assignments
from wagelake.llm.sharding import Shard, ShardTree

NUM_ROWS = 160_000
TREE = ShardTree.regular(24)
UNBALANCED_TREE = ShardTree(
    (
        Shard(7, "east", "a", 3),
        Shard(2, "east", "a"),
        Shard(5, "east", "b", 2),
        Shard(0, "west", "a", 4),
    ),
    seed=9,
)


def descend(tree: ShardTree, key: int) -> int:
    key_hash = xxhash.xxh64_intdigest(
        str(key).encode(), xxhash.xxh64_intdigest(struct.pack("<q", tree.seed), 42)
    )
    seed, weights, path = (
        xxhash.xxh64_intdigest(struct.pack("<Q", key_hash), 42),
        tree.weights(),
        (),
    )

    def compute_rendezvous_score(child: tuple) -> float:
        child_hash = xxhash.xxh64_intdigest(json.dumps(child).encode(), seed)
        return -math.log(((child_hash >> 12) + 0.5) / 2**52) / weights[child]

    while len(path) < 3:
        path = min(
            (child for child in weights if child[:-1] == path),
            key=compute_rendezvous_score,
        )
    return path[-1]


def count_shard_moves(
    spark, before: ShardTree, after: ShardTree
) -> dict[tuple[int, int], int]:
    return {
        row[:2]: row.rows
        for row in sharding.plan_moves(
            spark.range(NUM_ROWS), before, after, "id"
        ).collect()
    }


def get_shard_fractions(spark, tree: ShardTree) -> dict[int, float]:
    counts_df = spark.range(NUM_ROWS).groupBy(tree.shard_of(F.col("id"))).count()
    return {shard: row_count / NUM_ROWS for shard, row_count in counts_df.collect()}


@pytest.mark.parametrize(
    "tree", [TREE, UNBALANCED_TREE, UNBALANCED_TREE.with_shard("west", "b", 0.5)]
)
def test_shard_expression_matches_reference_traversal(spark, tree):
    assigned_df = spark.range(-50, 500).select("id", tree.shard_of(F.col("id")))
    assert all(shard == descend(tree, key) for key, shard in assigned_df.collect())
    plan = assigned_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_assignment_follows_weights_regardless_of_shard_order(spark):
    assert get_shard_fractions(spark, UNBALANCED_TREE) == pytest.approx(
        {7: 0.3, 2: 0.1, 5: 0.2, 0: 0.4}, rel=0.03
    )
    assert (
        count_shard_moves(
            spark, UNBALANCED_TREE, ShardTree(UNBALANCED_TREE.shards[::-1], seed=9)
        )
        == {}
    )


@pytest.mark.parametrize(
    ("region", "rack", "relieved", "share"),
    [
        ("new", "rack-0", range(24), 1 / 25),
        ("region-1", "new", range(8, 16), 1 / 27),
        ("region-0", "rack-1", range(4, 8), 1 / 30),
    ],
)
def test_adding_shard_moves_rows_only_to_new_shard(
    spark, region, rack, relieved, share
):
    expanded = TREE.with_shard(region, rack)
    move_counts = count_shard_moves(spark, TREE, expanded)
    assert move_counts.keys() == {(shard, 24) for shard in relieved}
    assert sum(move_counts.values()) / NUM_ROWS == pytest.approx(share, rel=0.05)
    assert get_shard_fractions(spark, expanded.rebalanced()) == pytest.approx(
        dict.fromkeys(range(25), 1 / 25), rel=0.06
    )


def test_draining_shard_moves_no_rows_between_unchanged_subtrees(spark):
    drained = TREE.reweighted({1: 0})
    assert get_shard_fractions(spark, drained) == pytest.approx(
        {shard: 1 / 23 for shard in range(24) if shard != 1}, rel=0.06
    )
    for old_shard, new_shard in count_shard_moves(spark, TREE, drained):
        assert (
            old_shard == 1
            or (old_shard < 4 <= new_shard)
            or (old_shard < 8 <= new_shard)
        )


def test_slots_are_contiguous_and_ordered_when_shards_and_hot_key_span_partitions(
    spark, configure, both_plans
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "23")
    keys = [*range(2_000), *[5] * 1_000, None, None]
    rows = [
        (key, EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)], "clash", 1, 2)
        for i, key in enumerate(keys)
    ]
    docs_df = table(
        spark, rows, "doc_id long, text string, Slot string, `row` int, `a.b` int"
    )
    assigned = (
        sharding.assign_shards(docs_df, UNBALANCED_TREE)
        .orderBy("shard", "slot")
        .collect()
    )

    assert Counter(row[:4] for row in assigned) == Counter(
        (*row[:2], *row[3:]) for row in rows
    )
    assert len({row.shard for row in assigned if row.doc_id is None}) == 1
    for shard in (0, 2, 5, 7):
        shard_rows = [row for row in assigned if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        doc_ids = [row.doc_id for row in shard_rows if row.doc_id is not None]
        assert doc_ids == sorted(
            key
            for key in keys
            if key is not None and descend(UNBALANCED_TREE, key) == shard
        )


@pytest.mark.parametrize("texts", [[], [*EDGE_CASE_TEXTS, prose(0, 100_000)] * 3])
def test_shards_round_trip_and_colocate_duplicates(spark, tmp_path, texts):
    sharding.write_shards(
        table(spark, list(enumerate(texts))),
        TREE,
        str(tmp_path / "out"),
        key_column="text",
    )
    stored_df = sharding.read_shards(spark, str(tmp_path / "out"))
    rows = stored_df.orderBy("doc_id").collect()
    assert (
        stored_df.columns == ["doc_id", "text", "shard", "slot"]
        and [row.text for row in rows] == texts
    )
    assert len({(row.text, row.shard) for row in rows}) == len(set(texts))


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [1, math.nan], [1, math.inf]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        ShardTree(
            tuple(
                Shard(shard_id, "east", "a", weight)
                for shard_id, weight in enumerate(weights)
            )
        )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 200])
def test_shard_assignments_reports_sizes_checksums_and_shard_after_expansion(
    spark, tmp_path, texts
):
    data_dir = write_table(
        spark,
        tmp_path,
        "documents",
        [(n, text, None, None, None) for n, text in enumerate(texts)],
    )
    result_df = shard_assignments(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    expected, shard_counts = [], Counter()
    for key, content in enumerate((text or "").encode() for text in texts):
        shard, new_shard = (
            descend(ShardTree.regular(num_shards), key) for num_shards in (16, 17)
        )
        assert new_shard in (shard, 16)
        expected.append(
            (
                key,
                len(content) + 1,
                zlib.crc32(content),
                "key",
                shard,
                shard_counts[shard],
                new_shard,
            )
        )
        shard_counts[shard] += 1
    assert result_df.orderBy("doc_id").collect() == expected
