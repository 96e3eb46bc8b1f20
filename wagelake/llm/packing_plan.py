"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best-fit decreasing.

Pieces of equal length are interchangeable, so the plan stores runs of identical sequences rather than
individual pieces. Plan size and planning cost depend only on the capacity, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np


class Run(NamedTuple):
    """Consecutive sequences that each hold ``per_sequence`` pieces of the same length, starting at ``offset``."""

    length: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


@dataclass
class PackingPlan:
    """A packing whose first ``fixed_sequences`` sequences come from dominance reduction and the rest from best fit."""

    runs: list[Run] = field(default_factory=list)
    sequences: int = 0
    fixed_sequences: int = 0


def plan_packing(histogram: dict[int, int], capacity: int) -> PackingPlan:
    """Build a packing plan for ``histogram[length]`` pieces of each length. Lengths must be from 1 to ``capacity``."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must be from 1 to {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    plan = PackingPlan()
    _pack_dominant_sets(counts, plan)
    plan.fixed_sequences = plan.sequences
    _pack_best_fit_decreasing(counts, plan)
    return plan


def find_dominant_set(counts: np.ndarray, length: int) -> list[int] | None:
    """Return up to three lengths, starting with ``length``, that share a sequence in some optimal packing.

    Set A dominates set B if B can be partitioned so that each group fits in the space of a distinct piece
    of A (Martello and Toth, 1990). Returns None if no dominant set of up to three pieces is found.
    """
    residual = len(counts) - 1 - length
    other_counts = counts[: residual + 1].copy()
    if length <= residual:
        other_counts[length] -= 1
    candidates = np.flatnonzero(other_counts)
    if not len(candidates):
        return [length]
    largest = int(candidates[-1])
    smallest = _smallest_lengths(other_counts, candidates, 3)
    if largest == residual or len(smallest) < 2 or sum(smallest[:2]) > residual:
        return [length, largest]
    if len(smallest) == 3 and sum(smallest) <= residual:
        return None

    # At most two more pieces fit. Pair each candidate with the longest other piece that fits alongside it.
    pair_idx = np.searchsorted(candidates, residual - candidates, side="right") - 1
    pair_idx -= (pair_idx == np.arange(len(candidates))) & (
        other_counts[candidates] == 1
    )
    max_pair_length = np.where(
        pair_idx >= 0, candidates + candidates[pair_idx], 0
    ).max()
    if largest >= max_pair_length:
        return [length, largest]
    if pair_idx[-1] < 0:
        return None
    second = int(candidates[pair_idx[-1]])
    alternatives = _smallest_lengths(other_counts, candidates[candidates > second], 2)
    return (
        [length, largest, second]
        if len(alternatives) < 2 or sum(alternatives) > residual
        else None
    )


def _smallest_lengths(
    counts: np.ndarray, candidates: np.ndarray, limit: int
) -> list[int]:
    return np.repeat(candidates[:limit], np.minimum(counts[candidates[:limit]], limit))[
        :limit
    ].tolist()


def _pack_dominant_sets(counts: np.ndarray, plan: PackingPlan) -> None:
    """Pack dominant sets, longest pieces first, until a full pass finds none.

    Removing pieces creates no new alternatives, so each dominant set is packed as many times as the counts allow.
    """
    previous_sequences = -1
    while plan.sequences > previous_sequences:
        previous_sequences = plan.sequences
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (
                dominant_set := find_dominant_set(counts, length)
            ):
                members, offset = Counter(dominant_set), 0
                num_sequences = min(
                    int(counts[member]) // per_sequence
                    for member, per_sequence in members.items()
                )
                for member, per_sequence in members.items():
                    plan.runs.append(
                        Run(member, plan.sequences, num_sequences, per_sequence, offset)
                    )
                    counts[member] -= num_sequences * per_sequence
                    offset += member * per_sequence
                plan.sequences += num_sequences


def _pack_best_fit_decreasing(counts: np.ndarray, plan: PackingPlan) -> None:
    """Assign each piece, longest first, to the fullest sequence with enough residual capacity."""
    capacity = len(counts) - 1
    open_bins: list[tuple[int, int, int]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_fit_idx = bisect_left(open_bins, (length, 0, 0))
            if best_fit_idx < len(open_bins):
                residual, first_id, num_sequences = open_bins.pop(best_fit_idx)
            else:
                residual = capacity
                first_id = plan.sequences
                num_sequences = -(-remaining // (capacity // length))
                plan.sequences += num_sequences
            # Once chosen, a sequence stays the best fit for this length until no more pieces fit.
            per_sequence = min(residual // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            plan.runs.append(
                Run(length, first_id, num_used, per_sequence, capacity - residual)
            )
            remaining -= num_used * per_sequence
            if residual > per_sequence * length:
                insort(
                    open_bins, (residual - per_sequence * length, first_id, num_used)
                )
            if num_sequences > num_used:
                insort(
                    open_bins, (residual, first_id + num_used, num_sequences - num_used)
                )
