"""Test packing plans against exhaustive search, and packed pieces against their source texts."""

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, unpack_token_ids, plain_ids, prose, table
from wagelake.llm import packing, packing_plan
from wagelake.llm.packing_plan import PackingPlan, find_dominant_set, plan_packing

CAPACITY = 30
small_instances = st.lists(
    st.integers(1, CAPACITY) | st.integers(7, 16), min_size=1, max_size=9
)


def optimal_sequence_count(lengths: list[int]) -> int:
    @cache
    def search(remaining: tuple[int, ...], free: int) -> int:
        if not remaining:
            return 0
        counts = []
        for i, length in enumerate(remaining):
            rest = remaining[:i] + remaining[i + 1 :]
            counts.append(
                search(rest, free - length)
                if length <= free
                else 1 + search(rest, CAPACITY - length)
            )
        return min(counts)

    return search(tuple(sorted(lengths)), 0)


def expand_plan(plan: PackingPlan) -> list[list[int]]:
    lengths_by_sequence = defaultdict(list)
    for run in plan.runs:
        for sequence_id in range(
            run.first_sequence, run.first_sequence + run.sequences
        ):
            assert sum(lengths_by_sequence[sequence_id]) == run.offset
            lengths_by_sequence[sequence_id] += [run.length] * run.per_sequence
    assert sorted(lengths_by_sequence) == list(range(plan.sequences))
    return list(lengths_by_sequence.values())


@settings(max_examples=400, deadline=None)
@given(small_instances)
def test_dominant_set_reduction_preserves_optimality(lengths):
    for length in set(lengths):
        if dominant_set := find_dominant_set(
            np.bincount(lengths, minlength=CAPACITY + 1), length
        ):
            assert sum(dominant_set) <= CAPACITY and not Counter(
                dominant_set
            ) - Counter(lengths)
            remaining = list((Counter(lengths) - Counter(dominant_set)).elements())
            assert 1 + optimal_sequence_count(remaining) == optimal_sequence_count(
                lengths
            )


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, CAPACITY), st.integers(1, 40)))
def test_plan_assigns_every_piece_and_best_fit_matches_reference(histogram):
    sequences = expand_plan(plan_packing(histogram, CAPACITY))
    assert Counter(sum(sequences, [])) == histogram and all(
        sum(lengths) <= CAPACITY for lengths in sequences
    )

    loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    plan = PackingPlan()
    packing_plan._pack_best_fit_decreasing(
        np.array([histogram.get(length, 0) for length in range(CAPACITY + 1)]), plan
    )
    assert sorted(map(sum, expand_plan(plan))) == sorted(loads)


def test_reduction_finds_dominant_pairs_and_triples():
    plan = plan_packing({99: 2, 94: 1, 60: 1, 35: 1, 20: 1, 16: 5, 6: 1}, 100)
    assert expand_plan(plan)[: plan.fixed_sequences] == [[99], [99], [94, 6]]
    assert find_dominant_set(np.bincount([60, 38, 20, 17], minlength=101), 60) == [
        60,
        38,
    ]
    assert find_dominant_set(np.bincount([50, 30, 19, 18, 17], minlength=101), 50) == [
        50,
        30,
        19,
    ]


def test_large_corpus_plan_is_compact_with_minimal_padding():
    lengths = np.arange(1, 4097)
    counts = (1e12 * np.exp(-(np.log(lengths / 700) ** 2) / 2) / lengths).astype(
        int
    ) + 1
    plan = plan_packing(dict(zip(lengths.tolist(), counts.tolist())), 4096)
    assert len(plan.runs) < 10 * 4096
    assert plan.sequences < 1.001 * (lengths * counts).sum() / 4096


def test_packed_sequences_preserve_all_tokens(spark):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(prose(seed, seed * 3) for seed in range(40)),
                "a " * 127,
                "a " * 128,
            ]
        )
    )
    rows += [rows[15], (None, "nobody's text")] + [
        (1_000 + i, prose(0, 9)) for i in range(60)
    ]
    docs = table(
        spark, [(*row, -1) for row in rows], "doc_id long, text string, length int"
    )
    packed_df = packing.pack(packing.split_into_pieces(docs, 128), 128)
    pieces = packed_df.orderBy("sequence_id", "offset").collect()

    expected = Counter(
        (doc_id, start // 128, start, tuple(token_ids[start : start + 128]))
        for doc_id, token_ids in ((doc_id, plain_ids(text)) for doc_id, text in rows)
        for start in range(0, len(token_ids), 128)
    )
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, tuple(unpack_token_ids(row.token_ids)))
            for row in pieces
        )
        == expected
    )
    sequences = defaultdict(list)
    for row in pieces:
        assert row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += unpack_token_ids(row.token_ids)
    assert max(map(len, sequences.values())) == 128
    assert len(sequences) <= sum(row.length for row in pieces) // 128 + 2

    assembled = packing.assemble_sequences(packed_df).collect()
    assert {
        row.sequence_id: unpack_token_ids(row.token_ids) for row in assembled
    } == sequences
    assert sum(len(row.segments) for row in assembled) == len(pieces)


def test_pack_preserves_extra_columns_and_overwrites_offset(spark):
    pieces_df = table(
        spark,
        [(6, 1, 2, 3), (4, 4, 5, 6)],
        "length int, rank int, bucket int, offset int",
    )
    assert sorted(packing.pack(pieces_df, 10).collect()) == [
        (4, 4, 5, 0, 6),
        (6, 1, 2, 0, 0),
    ]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack(table(spark, [(3,), (length,)], "length int"), 10)


def test_pack_returns_no_rows_for_empty_input(spark):
    assert packing.pack(packing.split_into_pieces(table(spark, []))).collect() == []
