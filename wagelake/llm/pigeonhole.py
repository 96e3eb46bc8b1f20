"""Hamming distance search using the generalised pigeonhole principle (Qin et al., ICDE 2018).

Split the 64 bits into m partitions and assign partition i a threshold t_i >= -1, with
sum(t_i) = distance - m + 1. Two fingerprints within the distance then differ in at most t_i bits of
some partition i. Any such allocation finds all neighbours, so each fingerprint uses the one with the
fewest estimated candidates. A threshold of -1 skips an unselective partition entirely.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FINGERPRINT_BITS = 64
# Maximum bits per cell (sub-partition). Candidate counts are estimated from exact per-cell histograms.
CELL_BITS = 11


def unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    octets = np.ascontiguousarray(fingerprints).view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little")


def choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Choose a partition count that gives about log2(n) bits per partition, so most signatures are selective."""
    target_count = round(FINGERPRINT_BITS / math.log2(max(num_fingerprints, 2)))
    return min(distance + 1, max(target_count, 2, distance // 2 + 1))


def group_correlated_bits(
    cooccurrence: np.ndarray, total: int, num_partitions: int
) -> list[list[int]]:
    """Greedily group the most correlated bits into evenly sized partitions.

    ``cooccurrence[a, b]`` counts the fingerprints with both bits set. Concentrating low-information
    bits in one partition keeps the other partitions selective.
    """
    mean = np.diag(cooccurrence) / max(total, 1)
    std = np.sqrt(mean * (1 - mean))
    scale = np.outer(std, std)
    covariance = cooccurrence / max(total, 1) - np.outer(mean, mean)
    correlation = np.abs(
        np.divide(covariance, scale, out=np.ones_like(scale), where=scale > 0)
    )

    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for size in map(len, np.array_split(unassigned, num_partitions)):
        group = [
            unassigned.pop(
                int(correlation[np.ix_(unassigned, unassigned)].sum(axis=1).argmax())
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    int(correlation[np.ix_(unassigned, group)].sum(axis=1).argmax())
                )
            )
        groups.append(group)
    return groups


def split_into_cells(partition: list[int]) -> list[list[int]]:
    return [
        cell.tolist()
        for cell in np.array_split(partition, -(-len(partition) // CELL_BITS))
    ]


def cell_values(bits: np.ndarray, cell: list[int]) -> np.ndarray:
    return bits[:, cell] @ (1 << np.arange(len(cell)))


def allocate_thresholds(costs: np.ndarray, distance: int) -> np.ndarray:
    """Find the minimum-cost threshold allocation for each query by dynamic programming over partitions.

    ``costs[i, t + 1, q]`` is the cost of threshold t in partition i for query q. The levels
    (t + 1, where 0 skips the partition) must sum to ``distance + 1``.
    """
    num_partitions, num_levels, num_queries = costs.shape
    min_costs, best_levels = costs[0], []
    for cost in costs[1:]:
        total_costs = np.full((num_levels, num_levels, num_queries), np.inf)
        for level in range(num_levels):
            total_costs[level, level:] = min_costs[: num_levels - level] + cost[level]
        min_costs = total_costs.min(axis=0)
        best_levels.append(total_costs.argmin(axis=0))

    thresholds = np.empty((num_partitions, num_queries), np.int64)
    remaining = np.full(num_queries, distance + 1)
    for partition in range(num_partitions - 1, 0, -1):
        thresholds[partition] = best_levels[partition - 1][
            remaining, np.arange(num_queries)
        ]
        remaining -= thresholds[partition]
    thresholds[0] = remaining
    return thresholds - 1


@dataclass(frozen=True)
class PigeonholeIndex:
    """Bit partitions and the Hamming distance distributions (``rings``) of their cells."""

    distance: int
    total: int
    partitions: list[list[int]]
    rings: list[list[np.ndarray]]

    @classmethod
    def from_histograms(
        cls,
        distance: int,
        total: int,
        partitions: list[list[int]],
        histograms: np.ndarray,
    ) -> "PigeonholeIndex":
        """Build an index from per-cell value ``histograms``, ordered by partition and then by cell."""
        cell_probs = iter(histograms / max(total, 1))
        distributions = [
            [
                _hamming_distance_distribution(next(cell_probs), len(cell), distance)
                for cell in split_into_cells(partition)
            ]
            for partition in partitions
        ]
        return cls(distance, total, partitions, distributions)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the cost (probes plus candidates) per partition and threshold, assuming independent cells."""
        bits = unpack_bits(fingerprints)
        radii = range(self.distance + 1)
        costs = np.zeros((len(self.partitions), self.distance + 2, len(fingerprints)))
        for cost, partition, distributions in zip(costs, self.partitions, self.rings):
            probs = np.zeros_like(cost[1:])
            probs[0] = 1
            for cell, distribution in zip(split_into_cells(partition), distributions):
                cell_probs = distribution[:, cell_values(bits, cell)]
                probs = np.stack(
                    [(probs[: r + 1] * cell_probs[r::-1]).sum(axis=0) for r in radii]
                )
            probes = np.array([float(math.comb(len(partition), r)) for r in radii])
            cost[1:] = np.cumsum(self.total * probs + probes[:, None], axis=0)
        return costs

    def entries(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bool]]:
        """Yield inverted index entries for the fingerprints as ``(rows, signatures, probing, indexed)``.

        In every partition, each fingerprint is indexed under its own signature and probes all signatures
        within that partition's threshold.
        """
        thresholds = allocate_thresholds(self.costs(fingerprints), self.distance)
        for partition, threshold in zip(self.partitions, thresholds):
            signatures = fingerprints & _bit_mask(partition)
            yield np.arange(len(fingerprints)), signatures, threshold >= 0, True
            for radius in range(1, threshold.max() + 1):
                rows = np.flatnonzero(threshold >= radius)
                for flipped_bits in combinations(partition, radius):
                    yield rows, signatures[rows] ^ _bit_mask(flipped_bits), np.ones(
                        len(rows), bool
                    ), False


def _bit_mask(bits) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _hamming_distance_distribution(
    value_probs: np.ndarray, width: int, distance: int
) -> np.ndarray:
    """Return ``result[r, v]``, the fraction of fingerprints whose cell differs from v in exactly r bits."""
    values = np.arange(1 << width)
    distribution = np.zeros((distance + 1, len(values)))
    distribution[0] = value_probs[: len(values)]
    for bit in range(width):
        distribution[1:] += distribution[:-1, values ^ (1 << bit)]
    return distribution
