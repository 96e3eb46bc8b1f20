"""4-bit vector quantization for pruning distant pairs, using an eighth of the original vector size.

Each code stores its quantization error. The distance between two vectors is at least the distance between
their codes minus both errors, so pruning never produces false negatives.
"""

import numpy as np
import pyarrow as pa

from wagelake.llm.arrays import pack_binary_runs, concat_bytes

_MIDDLE_LEVEL = 7.5
# Two float32 values: the quantization scale and the quantization error.
_HEADER_BYTES = 8
# Allows for float32 rounding error in squared distances, assuming vectors of roughly unit length.
_TOLERANCE = 1e-3


def encode(vectors: np.ndarray, is_accurate: np.ndarray) -> pa.Array:
    """Quantize each row to one code.

    ``is_accurate`` marks rows that accurately represent their source vector. All other rows get an
    infinite error, so they are never pruned.
    """
    vectors = np.pad(vectors, ((0, 0), (0, vectors.shape[1] % 2)))
    scales = np.abs(vectors).max(axis=1, keepdims=True) / _MIDDLE_LEVEL
    scales = np.maximum(scales, np.finfo(np.float32).tiny).astype(np.float32)
    levels = np.rint(vectors / scales + _MIDDLE_LEVEL).clip(0, 15).astype(np.uint8)
    errors = np.where(
        is_accurate,
        np.linalg.norm(vectors - (levels - _MIDDLE_LEVEL) * scales, axis=1),
        np.inf,
    )
    header = np.column_stack([scales, errors]).astype("<f4").view(np.uint8)
    codes = np.hstack([header, levels[:, ::2] << 4 | levels[:, 1::2]])
    return pack_binary_runs(codes.ravel(), np.full(len(codes), codes.shape[1]))


class QuantizedVectors:
    """A non-empty batch of quantized vectors with the same dimension."""

    def __init__(self, codes: pa.Array):
        header, packed = np.hsplit(
            concat_bytes(codes).reshape(len(codes), -1), [_HEADER_BYTES]
        )
        scales, self._errors = np.ascontiguousarray(header).view("<f4").T
        self._rows = (
            np.hstack([packed >> 4, packed & 15]).astype(np.float32) - _MIDDLE_LEVEL
        ) * scales[:, None]
        self._squares = (self._rows**2).sum(axis=1)

    def may_be_within(
        self, left: np.ndarray, right: np.ndarray, max_distance: float
    ) -> np.ndarray:
        """Return a mask over ``left`` x ``right`` indices, False only if the true distance exceeds ``max_distance``."""
        squared_distances = (
            self._squares[left, None]
            + self._squares[right]
            - 2 * self._rows[left] @ self._rows[right].T
        )
        return (
            squared_distances
            <= (max_distance + self._errors[left, None] + self._errors[right]) ** 2
            + _TOLERANCE
        )
