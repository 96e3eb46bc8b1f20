"""Vectorized word tokenization, script detection and character n-gram hashing for batches of text."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wagelake.llm.arrays import (
    pack_binary_runs,
    byte_lengths,
    concat_bytes,
    lengths_to_offsets,
)

# Unicode code point ranges for each script. All remaining letters share a catch-all script.
SCRIPT_RANGES = {
    "Latin": [
        (0x41, 0x2FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
NGRAM_ORDERS = 4
NGRAM_BITS = 17

_NO_LETTER = 0
_OTHER = NUM_SCRIPTS - 1
_MARK = 255
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@cache
def _build_script_lookup() -> np.ndarray:
    categories = np.frombuffer(
        "".join(map(unicodedata.category, map(chr, range(0x40000)))).encode(), np.uint8
    )[::2]
    scripts = np.full(len(categories), _OTHER, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    scripts = np.select(
        [categories == ord("L"), categories == ord("M")],
        [scripts, np.uint8(_MARK)],
        _NO_LETTER,
    )
    # The higher Unicode planes contain no letters.
    return np.pad(scripts.astype(np.uint8), (0, sys.maxunicode + 1 - len(scripts)))


class Words:
    """Words extracted from non-null texts. A word is a run of same-script letters and their combining marks.

    ``start`` and ``length`` give each word's span within its text, in code points, and ``counts`` is the
    word count per text. ``form`` dictionary-encodes the lowercased words, so each is analysed only once.
    """

    def __init__(self, texts: pa.Array):
        padded_texts = pc.binary_join_element_wise(
            pc.utf8_lower(texts.cast(pa.string())), "", " "
        )
        code_points = np.frombuffer(
            str(concat_bytes(padded_texts), "utf-8").encode("utf-32-le"), np.uint32
        )
        scripts = _build_script_lookup().take(code_points)
        if len(mark_positions := np.flatnonzero(scripts == _MARK)):
            # Combining marks inherit the script of the preceding base character.
            is_run_start = np.diff(mark_positions, prepend=-2) > 1
            scripts[mark_positions] = scripts[
                np.maximum.accumulate(np.where(is_run_start, mark_positions, 0)) - 1
            ]

        boundaries = np.flatnonzero(np.diff(scripts, prepend=np.uint8(_NO_LETTER)) != 0)
        start_indices = np.flatnonzero(scripts[boundaries] != _NO_LETTER)
        word_starts = boundaries[start_indices]
        self.length = boundaries[start_indices + 1] - word_starts
        text_offsets = lengths_to_offsets(pc.utf8_length(padded_texts).to_numpy())
        self.counts = np.diff(np.searchsorted(word_starts, text_offsets))
        self.start = word_starts - np.repeat(text_offsets[:-1], self.counts)

        encoded_words = pack_binary_runs(
            code_points[scripts != _NO_LETTER], self.length
        ).dictionary_encode()
        self.form = encoded_words.indices.to_numpy()
        self.form_length = byte_lengths(encoded_words.dictionary) // 4
        self._form_points = concat_bytes(encoded_words.dictionary).view(np.uint32)
        self.form_script = _build_script_lookup()[
            self._form_points[lengths_to_offsets(self.form_length)[:-1]]
        ]

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield the hash buckets of the word forms' character n-grams, one array per order.

        An n-gram ends at each letter and at the end-of-word marker, giving ``form_length + 1`` n-grams
        per form and order. N-grams never cross word boundaries.
        """
        code_points = np.insert(self._form_points, np.cumsum(self.form_length), 0)
        hashes = np.zeros(len(code_points), np.uint32)
        form_starts = lengths_to_offsets(self.form_length + 1)[:-1]
        for order in range(1, NGRAM_ORDERS + 1):
            prev_hashes = np.roll(hashes, 1)
            prev_hashes[form_starts] = order
            hashes = (
                (prev_hashes ^ (prev_hashes >> 15))
                + code_points
                + np.uint32(order << 24)
            ) * _HASH_MULTIPLIER
            yield hashes >> (32 - NGRAM_BITS)
