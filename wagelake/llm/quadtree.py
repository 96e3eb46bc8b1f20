"""A k-squared tree with k = 2 (Brisaboa, Ladra and Navarro, 2009), for one tile of a sparse matrix.

The matrix is padded to a square and recursively split into quadrants. Each node has four bits that mark
its non-empty quadrants. An all-zero quadrant takes a single unset bit regardless of its size, and the
child of a non-empty quadrant is located by rank (the number of set bits before its own).
"""

from collections.abc import Iterator

import numpy as np

_PAIRS_PER_BATCH = 1 << 15
# The eight quadrant pairs, one quadrant from each of two nodes, that share a column half.
# Quadrant index = 2 * row half + column half.
_FIRST_QUADRANTS = np.array([0, 0, 2, 2, 1, 1, 3, 3])
_SECOND_QUADRANTS = np.array([0, 2, 0, 2, 1, 3, 1, 3])


class QuadTree:
    """A quadtree over the cells at ``rows`` and ``columns``. Requires at least one cell and no duplicates.

    ``levels`` holds the node bitmaps of each level, and ``cells`` maps each leaf to its input cell index.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray):
        height = max(int(max(rows.max(), columns.max())).bit_length(), 1)
        morton_codes = _spread_bits(rows) << 1 | _spread_bits(columns)
        self.cells = np.argsort(morton_codes)
        self.levels: list[np.ndarray] = []
        morton_codes = morton_codes[self.cells]
        for _ in range(height):
            is_node_start = np.diff(morton_codes >> 2, prepend=-1) != 0
            bits = np.zeros((is_node_start.sum(), 4), bool)
            bits[np.cumsum(is_node_start) - 1, morton_codes & 3] = True
            self.levels.insert(0, bits)
            morton_codes = morton_codes[is_node_start] >> 2

    def cells_sharing_a_column(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair of cells in the same column exactly once, in batches of bounded size.

        Traverses the tree against itself, comparing whole row ranges at a time. A pair of row ranges is
        pruned as soon as either is empty in the current column range, which skips all of its cell pairs.
        """
        children = [
            np.where(bits, np.cumsum(bits, dtype=np.int32).reshape(-1, 4) - 1, -1)
            for bits in self.levels
        ]
        root = np.zeros(1, np.int32)
        stack = [(0, root, root)]
        while stack:
            level, upper, lower = stack.pop()
            upper = children[level][upper][:, _FIRST_QUADRANTS]
            lower = children[level][lower][:, _SECOND_QUADRANTS]
            if level + 1 == len(children):
                is_valid_pair = (upper >= 0) & (upper < lower)
                yield self.cells[upper[is_valid_pair]], self.cells[lower[is_valid_pair]]
                continue
            is_valid_pair = (upper >= 0) & (upper <= lower)
            upper = upper[is_valid_pair]
            lower = lower[is_valid_pair]
            for start in range(0, len(upper), _PAIRS_PER_BATCH):
                batch_slice = slice(start, start + _PAIRS_PER_BATCH)
                stack.append((level + 1, upper[batch_slice], lower[batch_slice]))


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Move bit i of each value to position 2i, for Morton (Z-order) encoding."""
    all_values = np.arange(int(values.max()) + 1, dtype=np.int64)
    lookup_table = sum(
        (all_values >> bit & 1) << 2 * bit
        for bit in range(len(all_values).bit_length())
    )
    return lookup_table[values]
