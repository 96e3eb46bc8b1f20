"""Tokenize text on executors using a ``tokenizers`` vocabulary file.

Token ids are represented in Spark as binary values of little-endian unsigned 32-bit integers, which
``numpy.frombuffer(value, "<u4")`` reads without a copy.
"""

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from wagelake.llm.arrays import (
    pack_binary_runs,
    byte_lengths,
    expand_ranges,
    concat_bytes,
    split_by_weight,
    lengths_to_offsets,
)
from wagelake.llm.inputs import configure_workers

DEFAULT_VOCABULARY = "word_bpe_49k.json"
END_ID = 1
TOKEN = np.dtype("<u4")

_BYTES_AT_ONCE = 4 << 20
_EXPANDED_AT_ONCE = 1 << 16
_WORDS_AT_ONCE = 1_000
_REMEMBERED_BYTES = 32 << 20
_LONGEST_REMEMBERED = 64

# Tokenizer steps that process each whitespace-delimited word independently of its context.
_WORDWISE_NORMALIZERS = ("NFC", "NFD", "Lowercase", "StripAccents")
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_SPLIT_WORDS = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_TO_BYTES = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}

# ASCII and Latin-1 letters. NFC normalization leaves them unchanged, and lowercasing changes only one byte.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_IS_PLAIN = np.isin(np.arange(256), list(_PLAIN_LETTERS.encode()))
_LOWER_CASE = np.frombuffer(
    bytes.maketrans(_PLAIN_LETTERS.encode(), _PLAIN_LETTERS.lower().encode()), np.uint8
)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file to the executors. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    configure_workers(spark)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the worker's cached encoder, so its word cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation.

    If the tokenizer drops whitespace and encodes words independently, each distinct word is encoded once
    and stored in a bounded cache. If it also lowercases and splits letters from punctuation, ``Word``,
    ``word,`` and ``word.`` share one cache entry. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        config = json.loads(definition) | {"model": None}
        self.wordwise = _encodes_words_independently(config)
        self._stemwise = _encodes_stems_independently(config)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Stems of lowercase ASCII and Latin-1 letters need no normalization or splitting.
        self._for_stems = Tokenizer(self._tokenizer.model)
        self._for_stems.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._words = pa.array([], pa.string())
        self._lengths = np.zeros(0, np.int32)
        self._ids = np.zeros(
            0, np.min_scalar_type(max(self._tokenizer.get_vocab().values(), default=0))
        )

    def encode(
        self, texts: pa.Array, end_id: int | None
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield ``(row_slice, ids, lengths)`` per batch of non-null texts, appending ``end_id`` to each text if set."""
        for row_slice in split_by_weight(byte_lengths(texts) + 1, _BYTES_AT_ONCE):
            ids, lengths = (self._by_word if self.wordwise else self._by_text)(
                texts[row_slice]
            )
            if end_id is not None:
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                lengths = lengths + 1
            yield row_slice, ids, lengths

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        ids_per_text = [np.array(encoding.ids, TOKEN) for encoding in encodings]
        return np.concatenate(ids_per_text), np.fromiter(
            map(len, ids_per_text), np.int64
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words_per_text = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = words_per_text.flatten().dictionary_encode()
        parts = self._stems_and_endings(words.dictionary).dictionary_encode()
        part_ids, part_lengths = _gather_runs(
            *self._look_up(parts.dictionary), parts.indices.to_numpy()
        )
        ids, lengths = _gather_runs(
            part_ids, part_lengths[::2] + part_lengths[1::2], words.indices.to_numpy()
        )
        text_offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(pc.list_value_length(words_per_text).to_numpy())
        ]
        return ids.astype(TOKEN), np.diff(text_offsets)

    def _stems_and_endings(self, words: pa.Array) -> pa.Array:
        """Split each word into a lowercase ASCII/Latin-1 stem and trailing punctuation, or else itself and ''."""
        data = concat_bytes(words)
        lengths = byte_lengths(words)
        stem_lengths = lengths
        if self._stemwise:
            trimmed = pc.ascii_rtrim(words, string.punctuation)
            is_plain = _is_plain(trimmed)
            data = np.where(np.repeat(is_plain, lengths), _LOWER_CASE[data], data)
            stem_lengths = np.where(is_plain, byte_lengths(trimmed), lengths)
        return pack_binary_runs(
            data, np.column_stack([stem_lengths, lengths - stem_lengths]).ravel()
        ).view(pa.string())

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-word token counts for distinct words, encoding cache misses."""
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        is_cache_miss = np.ones(len(words), bool)
        is_cache_miss[input_indices[cache_hits]] = False
        is_stem = _is_plain(words) & self._stemwise
        result_indices = [input_indices[cache_hits]]
        results = [_gather_runs(self._ids, self._lengths, cache_hits)]
        for tokenizer, mask in (
            (self._for_stems, is_stem),
            (self._tokenizer, ~is_stem),
        ):
            result_indices.append(np.flatnonzero(is_cache_miss & mask))
            results.append(self._learn(words.take(result_indices[-1]), tokenizer))
        return _gather_runs(
            *map(np.concatenate, zip(*results)),
            np.argsort(np.concatenate(result_indices)),
        )

    def _learn(
        self, words: pa.Array, tokenizer: Tokenizer
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._ids[:0]]
        lengths = [self._lengths[:0]]
        for start in range(0, len(words), _WORDS_AT_ONCE):
            batch = words[start : start + _WORDS_AT_ONCE].to_pylist()
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self._ids.dtype))
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, int), minlength=len(batch)
                ).astype(np.int32)
            )
        ids = np.concatenate(ids)
        lengths = np.concatenate(lengths)
        if len(words) and self._words.nbytes + self._ids.nbytes < _REMEMBERED_BYTES:
            is_cacheable = byte_lengths(words) <= _LONGEST_REMEMBERED
            self._words = pa.concat_arrays([self._words, words.filter(is_cacheable)])
            self._lengths = np.concatenate([self._lengths, lengths[is_cacheable]])
            self._ids = np.concatenate(
                [self._ids, ids[np.repeat(is_cacheable, lengths)]]
            )
        return ids, lengths


def _gather_runs(
    ids: np.ndarray, lengths: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ids and the lengths of the runs at ``indices``, in that order."""
    offsets = lengths_to_offsets(lengths)
    batches = (
        indices[start : start + _EXPANDED_AT_ONCE]
        for start in range(0, len(indices), _EXPANDED_AT_ONCE)
    )
    gathered = [ids[expand_ranges(offsets[batch], lengths[batch])] for batch in batches]
    return np.concatenate([ids[:0], *gathered]), lengths[indices]


def _is_plain(words: pa.Array) -> np.ndarray:
    offsets = lengths_to_offsets(byte_lengths(words))
    non_plain_positions = np.flatnonzero(~_IS_PLAIN[concat_bytes(words)])
    return (np.diff(np.searchsorted(non_plain_positions, offsets)) == 0) & (
        np.diff(offsets) > 0
    )


def _get_preprocessing_steps(definition: dict) -> tuple[list[dict], list[dict]]:
    """Return the normalizers and the pre-tokenizers, each in pipeline order."""
    stages = (
        (definition.get("normalizer"), "normalizers"),
        (definition.get("pre_tokenizer"), "pretokenizers"),
    )
    return tuple(
        [] if stage is None else stage.get(steps_key, [stage])
        for stage, steps_key in stages
    )


def _encodes_words_independently(definition: dict) -> bool:
    normalizers, pretokenizers = _get_preprocessing_steps(definition)
    return (
        all(
            step["type"] in _WORDWISE_NORMALIZERS or step == _COLLAPSE_SPACE
            for step in normalizers
        )
        and bool(pretokenizers)
        and (
            pretokenizers[0] == _SPLIT_WORDS
            or pretokenizers[0]["type"] in ("Whitespace", "WhitespaceSplit")
        )
        and all(step["type"] == "ByteLevel" for step in pretokenizers[1:])
        and all(
            len(token["content"].split()) == 1
            for token in definition.get("added_tokens", [])
        )
    )


def _encodes_stems_independently(definition: dict) -> bool:
    normalizers, pretokenizers = _get_preprocessing_steps(definition)
    added_tokens = [token["content"] for token in definition.get("added_tokens", [])]
    return (
        normalizers == [{"type": "NFC"}, _COLLAPSE_SPACE, {"type": "Lowercase"}]
        and pretokenizers == [_SPLIT_WORDS, _TO_BYTES]
        # Added tokens of this form cannot match within a word made of letters and trailing punctuation.
        and all(
            token[0] in string.punctuation and token.strip(string.punctuation)
            for token in added_tokens
        )
    )
