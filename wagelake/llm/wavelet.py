"""Wavelet matrix (Claude and Navarro, 2012) and its shard file format.

A sequence over s symbols is stored as log2(s) bit planes. Plane 0 holds the most significant bit of each
symbol. The symbols are then stably partitioned by that bit, zeros first, plane 1 holds the next bit, and
so on. With rank and select on the planes, reading, counting and locating a token take one step per plane.

A shard file consists of a header, a table of section sizes, the sections (one Zstandard frame each) and a
trailing zero byte. The sections are the document ids, document lengths, alphabet and bit planes. All
numbers are little-endian. The alphabet lists the shard's token ids by descending frequency, so that the
high-order planes are sparse and compress well.
"""

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard

from wagelake.llm.arrays import lengths_to_offsets
from wagelake.llm.tokens import TOKEN

_MAGIC = b"WAVELET1"
# Magic bytes, token count, number of leading documents without an id, section count.
_HEADER = struct.Struct("<8sQQQ")


class BitPlane:
    """A bit vector packed into 64-bit words, with a lazily built rank/select index."""

    def __init__(self, packed: bytes, size: int):
        self.packed, self.size = packed, size
        self._words = np.frombuffer(packed.ljust(size // 64 * 8 + 8, b"\0"), "<u8")

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._words))

    @property
    def zeros(self) -> int:
        return self.size - int(self._ones_before[-1])

    def unpack(self) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._ones_before)) - self._ones_before
        )
        idx = np.searchsorted(prefix_counts, ranks, side="right") - 1
        bits = self._words[idx] if bit else ~self._words[idx]
        remaining = ranks - prefix_counts[idx]
        positions = 64 * idx
        for width in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(
                np.int64
            )
            in_upper_half = remaining >= lower_count
            bits = np.where(in_upper_half, bits >> np.uint64(width), bits)
            remaining = remaining - in_upper_half * lower_count
            positions = positions + in_upper_half * width
        return positions

    def descend(self, positions: np.ndarray, bits: np.ndarray | bool) -> np.ndarray:
        """Map ``positions`` to the next plane, given their ``bits`` in this plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    size: int
    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def build(cls, tokens: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(tokens, minlength=1)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = token_to_symbol[tokens], []
        for shift in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            bits = (symbols & (1 << shift)) != 0
            planes.append(
                BitPlane(np.packbits(bits, bitorder="little").tobytes(), len(tokens))
            )
            symbols = np.concatenate(
                [
                    symbols.take(np.flatnonzero(~bits)),
                    symbols.take(np.flatnonzero(bits)),
                ]
            )
        return cls(len(tokens), alphabet.astype(TOKEN), planes)

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, last plane first."""
        symbols = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack()
            restored = np.empty_like(symbols)
            restored[np.flatnonzero(~bits)] = symbols[: plane.zeros]
            restored[np.flatnonzero(bits)] = symbols[plane.zeros :] | (1 << shift)
            symbols = restored
        return self.alphabet[symbols]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            symbols = 2 * symbols + bits
            positions = plane.descend(positions, bits)
        return self.alphabet[symbols]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        if (path := self._path(token)) is None:
            return np.zeros(len(positions), np.int64)
        leaf_positions = _map_positions(path, np.concatenate([[0], positions]))
        return leaf_positions[1:] - leaf_positions[0]

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order."""
        if (path := self._path(token)) is None:
            return np.zeros(0, np.int64)
        positions = np.arange(*_map_positions(path, np.array([0, self.size])))
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _path(self, token: int) -> list[tuple[BitPlane, bool]] | None:
        if not len(symbol := np.flatnonzero(self.alphabet == token)):
            return None
        shifts = reversed(range(len(self.planes)))
        return [
            (plane, bool(symbol[0] >> shift & 1))
            for plane, shift in zip(self.planes, shifts)
        ]


def _map_positions(
    path: list[tuple[BitPlane, bool]], positions: np.ndarray
) -> np.ndarray:
    for plane, bit in path:
        positions = plane.descend(positions, bit)
    return positions


@dataclass(frozen=True)
class Shard:
    """Consecutive documents and their tokens. The first ``unnamed`` documents have no id."""

    doc_ids: np.ndarray
    unnamed: int
    lengths: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        arrays = [
            self.doc_ids.astype("<i8"),
            self.lengths.astype("<i8"),
            self.tokens.alphabet,
        ]
        sections = [array.tobytes() for array in arrays] + [
            plane.packed for plane in self.tokens.planes
        ]
        frames = list(
            map(zstandard.ZstdCompressor(write_checksum=True).compress, sections)
        )
        header = _HEADER.pack(_MAGIC, self.tokens.size, self.unnamed, len(frames))
        return b"".join(
            [
                header,
                np.array([len(frame) for frame in frames], "<u8").tobytes(),
                *frames,
                b"\0",
            ]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shard":
        if len(data) < _HEADER.size or not data.startswith(_MAGIC):
            raise ValueError("Not a token shard")
        _, size, unnamed, count = _HEADER.unpack_from(data)
        offsets = (
            _HEADER.size
            + 8 * count
            + lengths_to_offsets(np.frombuffer(data, "<i8", count, _HEADER.size))
        )
        if offsets[-1] + 1 != len(data):
            raise ValueError("The token shard is cut short or has bytes after its end")
        decompress = zstandard.ZstdDecompressor().decompress
        doc_ids, lengths, alphabet, *planes = (
            decompress(data[start:end]) for start, end in zip(offsets, offsets[1:])
        )
        tokens = WaveletMatrix(
            size,
            np.frombuffer(alphabet, TOKEN),
            [BitPlane(plane, size) for plane in planes],
        )
        return cls(
            np.frombuffer(doc_ids, "<i8"),
            unnamed,
            np.frombuffer(lengths, "<i8"),
            tokens,
        )
