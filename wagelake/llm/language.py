"""Span-level language identification for mixed-language text.

Each word's script determines its candidate languages, which are scored on the word's character n-grams.
Viterbi decoding then finds the highest-scoring label sequence, with a penalty for each language switch.
Inference is a single pass over untruncated texts and requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake.llm.arrays import (
    byte_lengths,
    expand_ranges,
    split_by_weight,
    lengths_to_offsets,
)
from wagelake.llm.inputs import configure_workers, sample_by_label, sanitize_text
from wagelake.llm.words import NGRAM_BITS, NGRAM_ORDERS, NUM_SCRIPTS, Words

UNDETERMINED = "und"
SWITCH_PENALTY = 20.0

_NUM_BUCKETS = 1 << NGRAM_BITS
_NUM_SLOTS = _NUM_BUCKETS + NUM_SCRIPTS
# A language is a candidate for any script that accounts for at least this fraction of its letters.
_MIN_SCRIPT_FRACTION = 0.01
# Interpolation weight of the background (all-language) n-gram distribution in each language's model.
_BACKGROUND_WEIGHT = 0.02
_SCRIPT_MISMATCH_PENALTY = 1000.0
_MAX_CELLS_PER_BATCH = 6 << 20
_BLOCK_WORDS = 1024
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram scores (``weights[language, bucket]``) and a candidate mask (``written_in[language, script]``)."""

    languages: list[str]
    weights: np.ndarray
    written_in: np.ndarray

    def form_scores(self, words: Words) -> np.ndarray:
        """Return log-likelihoods by language and distinct word, relative to each word's best language."""
        offsets = lengths_to_offsets(words.form_length + 1)[:-1]
        ngrams = list(words.ngrams())
        scores = np.stack(
            [
                np.add.reduceat(sum(map(row.take, ngrams)), offsets)
                for row in self.weights
            ]
        )
        candidates = self.written_in[:, words.form_script]
        best = np.where(candidates, scores, -np.inf).max(axis=0)
        # If no known language uses a word's script, the word scores 0 for every language.
        return np.where(
            candidates, scores - best, -_SCRIPT_MISMATCH_PENALTY * np.isfinite(best)
        ).astype(np.float32)


def train_language_model(
    docs: DataFrame,
    *,
    documents_per_language: int = 3_000,
    max_languages: int = 500,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model from per-language n-gram and script counts in a sample of untruncated, labelled texts.

    Samples about ``documents_per_language`` distinct texts per language by text hash, or all of them if
    there are fewer. Counting runs on the executors, and only a fixed-size table per language is collected.
    Raises ``ValueError`` if there are more than ``max_languages`` labels. Rows with a null or ``und`` label
    are ignored, as are languages whose texts contain no letters. A model with no languages always predicts
    ``und``.
    """
    configure_workers(docs.sparkSession)
    train_df = docs.filter(F.col(label_column).cast("string") != UNDETERMINED)
    row_counts, sample_df = sample_by_label(
        train_df, label_column, text_column, documents_per_language, max_languages
    )

    counts = np.zeros((len(row_counts), _NUM_SLOTS))
    if row_counts:
        partial_counts_df = sample_df.mapInArrow(
            _count_ngrams, "slot long, amount double"
        )
        slot_counts = (
            partial_counts_df.groupBy("slot")
            .agg(F.sum("amount").alias("amount"))
            .toArrow()
        )
        counts.flat[slot_counts["slot"].to_numpy()] = slot_counts["amount"].to_numpy()

    has_counts = counts.any(axis=1)
    ngram_counts = counts[has_counts, :_NUM_BUCKETS]
    letter_counts = counts[has_counts, _NUM_BUCKETS:]
    ngram_probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    background = (ngram_probs.sum(axis=0) + 1 / _NUM_BUCKETS) / (len(ngram_probs) + 1)
    # Each letter contributes one n-gram per order, so average over the orders instead of summing.
    weights = (
        np.log((1 - _BACKGROUND_WEIGHT) * ngram_probs / background + _BACKGROUND_WEIGHT)
        / NGRAM_ORDERS
    )
    written_in = letter_counts >= _MIN_SCRIPT_FRACTION * letter_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        [name for name, keep in zip(row_counts, has_counts) if keep],
        weights.astype(np.float32),
        written_in,
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[int, np.ndarray] = {}
    for batch in batches:
        languages = batch["label"].to_numpy()
        for language in np.unique(languages).tolist():
            texts = batch["text"].filter(languages == language)
            counts = counts_by_language.setdefault(language, np.zeros(_NUM_SLOTS))
            for chunk in split_by_weight(
                byte_lengths(texts) + 1, _MAX_CELLS_PER_BATCH // 4
            ):
                words = Words(texts[chunk])
                freqs = np.bincount(words.form, minlength=len(words.form_length))
                for buckets in words.ngrams():
                    counts[:_NUM_BUCKETS] += np.bincount(
                        buckets, np.repeat(freqs, words.form_length + 1), _NUM_BUCKETS
                    )
                counts[_NUM_BUCKETS:] += np.bincount(
                    words.form_script, freqs * words.form_length, NUM_SCRIPTS
                )
    for language, counts in counts_by_language.items():
        slots = np.flatnonzero(counts)
        yield pa.record_batch(
            {"slot": language * _NUM_SLOTS + slots, "amount": counts[slots]}
        )


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    switch_penalty: float = SWITCH_PENALTY,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``spans`` columns, based only on each row's text.

    A span runs from its first word's ``start`` to its last word's ``end``, in code points. The prediction
    is the language with the most letters, with ties broken by name. The score is that language's fraction
    of the letters times the probability that its spans are in that language; letters in unknown scripts
    lower it. Null texts and texts without letters get ``und``, a score of 0 and no spans.
    Texts are never truncated, other columns pass through, and empty input produces no rows.
    """
    prediction = _predict_language(docs, model, switch_penalty, text_column)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "spans")}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    *,
    min_score: float = 0.3,
    switch_penalty: float = SWITCH_PENALTY,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any known language) with at least ``min_score``."""
    prediction = _predict_language(docs, model, switch_penalty, text_column)
    is_target_language = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return docs.filter(is_target_language & (prediction["score"] >= min_score))


def _predict_language(
    docs: DataFrame, model: LanguageModel, penalty: float, text_column: str
) -> Column:
    spark = docs.sparkSession
    configure_workers(spark)
    model_bc = spark.sparkContext.broadcast(model)

    @F.arrow_udf(_RESULT_SCHEMA)
    def identify_language(texts: pa.Array) -> pa.Array:
        # Batch texts of similar length so the Viterbi steps vectorise efficiently.
        lengths = byte_lengths(texts)
        order = np.argsort(lengths, kind="stable")
        predict = partial(label_texts, model_bc.value, penalty)
        chunks = split_by_weight(
            lengths[order] + 1,
            _MAX_CELLS_PER_BATCH // max(len(model_bc.value.languages), 4),
        )
        return pa.concat_arrays(
            [predict(texts.take(order[chunk])) for chunk in chunks]
        ).take(np.argsort(order))

    return identify_language(sanitize_text(text_column))


def label_texts(
    model: LanguageModel, penalty: float, texts: pa.Array
) -> pa.StructArray:
    """Return the predicted language, score and spans for each text. Texts must be non-null."""
    names = pa.array([*model.languages, UNDETERMINED])
    pred_label = np.full(len(texts), len(model.languages))
    score = np.zeros(len(texts))
    span_counts = np.zeros(len(texts), np.int64)
    start = end = span_label = np.zeros(0, np.int64)
    if model.languages and len((words := Words(texts)).form):
        scores = model.form_scores(words).take(words.form, axis=1)
        labels = viterbi(scores, words.counts, penalty)
        text_idx = np.repeat(np.arange(len(texts)), words.counts)
        first_words = np.flatnonzero(
            (np.diff(labels, prepend=-1) != 0) | (np.diff(text_idx, prepend=-1) != 0)
        )
        last_words = np.append(first_words[1:], len(labels)) - 1
        start = words.start[first_words]
        end = words.start[last_words] + words.length[last_words]
        span_text_idx = text_idx[first_words]
        span_label = labels[first_words]
        span_counts = np.bincount(span_text_idx, minlength=len(texts))

        in_known_script = model.written_in.any(axis=0)[words.form_script][words.form]
        n_letters = np.zeros((len(texts), len(model.languages)))
        np.add.at(
            n_letters,
            (span_text_idx, span_label),
            np.add.reduceat(words.length * in_known_script, first_words),
        )
        pred_label = np.where(words.counts > 0, n_letters.argmax(axis=1), pred_label)
        matches_pred = span_label == pred_label[span_text_idx]
        logits = np.zeros_like(n_letters)
        np.add.at(
            logits,
            span_text_idx[matches_pred],
            np.add.reduceat(scores, first_words, axis=1, dtype=np.float64).T[
                matches_pred
            ],
        )
        likelihoods = np.exp(logits - logits.max(axis=1, keepdims=True))
        confidence = likelihoods[
            np.arange(len(texts)), n_letters.argmax(axis=1)
        ] / likelihoods.sum(axis=1)
        score = (
            confidence
            * n_letters.max(axis=1)
            / np.maximum(np.bincount(text_idx, words.length, len(texts)), 1)
        )

    spans = pa.StructArray.from_arrays(
        [start, end, names.take(span_label)], ["start", "end", "lang"]
    )
    spans = pa.ListArray.from_arrays(
        lengths_to_offsets(span_counts).astype(np.int32), spans
    )
    return pa.StructArray.from_arrays(
        [names.take(pred_label), score, spans], ["lang_pred", "score", "spans"]
    )


def viterbi(
    scores: np.ndarray,
    counts: np.ndarray,
    penalty: float,
    block_words: int = _BLOCK_WORDS,
) -> np.ndarray:
    """Return each word's label on the optimal path, given ``scores[label, word]`` and per-text word ``counts``.

    Texts are split into blocks that are decoded in parallel. A block is recomputed until its initial scores
    agree with the previous block's final scores, so the result matches a sequential pass. Two passes are
    usually enough, since the penalty bounds each label's gap to the best score (based on Maleki et al., 2014).
    """
    text_offsets = lengths_to_offsets(counts)
    block_counts = -(-counts // block_words)
    block_offsets = (
        expand_ranges(np.zeros_like(block_counts), block_counts) * block_words
    )
    starts = np.repeat(text_offsets[:-1], block_counts) + block_offsets
    lengths = np.diff(starts, append=text_offsets[-1])
    dependent_blocks = np.flatnonzero(block_offsets)

    path_scores = np.empty_like(scores)
    initial_scores = np.zeros((len(scores), len(starts)), scores.dtype)
    stale = np.arange(len(starts))
    while len(stale):
        stale = stale[np.argsort(-lengths[stale], kind="stable")]
        word_idx, new_scores = _forward_pass(
            scores, starts[stale], lengths[stale], initial_scores[:, stale], penalty
        )
        for row, values in zip(path_scores, new_scores):
            row[word_idx] = values
        boundary_scores = np.maximum(
            path_scores[:, starts[dependent_blocks] - 1], -penalty
        )
        stale = dependent_blocks[
            (boundary_scores != initial_scores[:, dependent_blocks]).any(axis=0)
        ]
        initial_scores[:, dependent_blocks] = boundary_scores
    return _backtrack(path_scores, text_offsets[1:][counts > 0] - 1, penalty)


def _forward_pass(
    scores: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    previous_scores: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and path scores for blocks sorted longest first. Step t processes word t of each block."""
    n_active = np.searchsorted(-lengths, -np.arange(lengths[0]))
    word_idx = starts[expand_ranges(np.zeros_like(n_active), n_active)] + np.repeat(
        np.arange(len(n_active)), n_active
    )

    # Path scores are relative to the best score at each word, so a switch always starts from -penalty.
    path_scores = scores.take(word_idx, axis=1)
    for offset, size in zip(lengths_to_offsets(n_active).tolist(), n_active.tolist()):
        current_scores = path_scores[:, offset : offset + size]
        current_scores += np.maximum(previous_scores[:, :size], -penalty)
        current_scores -= current_scores.max(axis=0)
        previous_scores = current_scores
    return word_idx, path_scores


def _backtrack(
    path_scores: np.ndarray, last_words: np.ndarray, penalty: float
) -> np.ndarray:
    """Recover word labels by backtracking through each text's spans with pointer jumping.

    Each span takes the best label of its last word and extends back to where switching to that label is cheaper.
    """
    best_labels = path_scores.argmax(axis=0)
    is_span_end = np.zeros(len(best_labels), bool)
    backpointers = np.empty_like(best_labels)
    is_span_end[last_words] = True
    for label, row in enumerate(path_scores):
        # The first span's backpointer wraps around to the final word, which is always a span end.
        boundaries = np.flatnonzero((row < -penalty) | is_span_end)
        word_idx = np.flatnonzero(best_labels == label)
        backpointers[word_idx] = boundaries[np.searchsorted(boundaries, word_idx) - 1]
    while not is_span_end[predecessors := backpointers[is_span_end]].all():
        is_span_end[predecessors] = True
        backpointers = backpointers[backpointers]
    return np.repeat(
        best_labels[is_span_end], np.diff(np.flatnonzero(is_span_end), prepend=-1)
    )
