"""A small byte-level convolutional text classifier, implemented in NumPy.

    bytes -> convolution (WIDTH bytes) -> max pool per chunk -> hidden layer -> chunk logit -> mean -> sigmoid

Chunks are two blocks long with a stride of one block, so they overlap by half and cover the whole text.
Each block is convolved only once, and a chunk's pooled value is the maximum over its two blocks.
"""

from dataclasses import dataclass

import numpy as np

from wagelake.llm.arrays import expand_ranges, lengths_to_offsets

BLOCK = 96
WIDTH = 4
FILTERS = 32
HIDDEN = 32
# This byte never occurs in UTF-8, so filters can detect where a text begins and ends.
PADDING = 0xFF

_BLOCKS_AT_ONCE = 32
_TEXTS_PER_STEP = 48
_CHUNKS_PER_TEXT = 3
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.2


class Chunks:
    """Texts padded to whole blocks. Each block includes WIDTH - 1 lookahead bytes for its last filter windows."""

    def __init__(self, data: np.ndarray, lengths: np.ndarray):
        block_counts = np.maximum(-(-(lengths + 1) // BLOCK), 2)
        block_offsets = lengths_to_offsets(block_counts)
        byte_offsets = lengths_to_offsets(lengths)
        padded = np.full((block_offsets[-1] + 1) * BLOCK + WIDTH, PADDING, np.uint8)
        for offset, start, stop in zip(
            block_offsets * BLOCK + 1, byte_offsets, byte_offsets[1:]
        ):
            padded[offset : offset + stop - start] = data[start:stop]
        self.blocks = np.lib.stride_tricks.sliding_window_view(
            padded, BLOCK + WIDTH - 1
        )[::BLOCK][:-1].copy()
        # Mask the lookahead of each text's last block so bytes from the next text do not leak in.
        self.blocks[block_offsets[1:] - 1, BLOCK:] = PADDING
        self.first_block = block_offsets[:-1]
        self.counts = block_counts - 1


@dataclass(frozen=True)
class ByteCnn:
    """Byte-level CNN. ``filters[k, b]`` holds every filter's weight for byte b at kernel offset k."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteCnn":
        """Initialize a model with random weights and a zero output layer, so every text scores 0.5."""
        weights = [
            rng.normal(0, 0.3, (WIDTH, 256, FILTERS)),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            np.zeros(HIDDEN),
            np.zeros(HIDDEN),
            np.zeros(1),
        ]
        return cls(*(weight.astype(np.float32) for weight in weights))

    @property
    def trained(self) -> bool:
        return bool(self.output.any())

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        block_max = np.empty((len(chunks.blocks), FILTERS), np.float32)
        for start in range(0, len(block_max), _BLOCKS_AT_ONCE):
            batch = slice(start, start + _BLOCKS_AT_ONCE)
            block_max[batch] = self._convolve(chunks.blocks[batch]).max(axis=0)
        chunk_starts = expand_ranges(chunks.first_block, chunks.counts)
        _, logits = self._head(
            np.maximum(block_max[chunk_starts], block_max[chunk_starts + 1]).astype(
                np.float64
            )
        )
        # Round because the low-order bits of a matrix product depend on the row's position in the batch.
        return _sigmoid(
            np.add.reduceat(logits, lengths_to_offsets(chunks.counts)[:-1])
            / chunks.counts
        ).round(7)

    def _convolve(self, blocks: np.ndarray) -> np.ndarray:
        """Return filter activations indexed by position, block and filter."""
        columns = np.ascontiguousarray(blocks.T, np.intp)
        activations = self.filters[0].take(columns[:BLOCK], axis=0)
        for offset in range(1, WIDTH):
            activations += self.filters[offset].take(
                columns[offset : offset + BLOCK], axis=0
            )
        return activations

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return hidden, hidden @ self.output + self.output_bias

    def gradients(self, blocks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss for ``blocks[text, chunk, 0 or 1]``, in field order."""
        num_texts, chunks_per_text = blocks.shape[:2]
        blocks = blocks.reshape(-1, blocks.shape[-1])
        argmax, block_max = (
            np.empty((len(blocks), FILTERS), dtype)
            for dtype in (np.intp, self.filters.dtype)
        )
        for start in range(0, len(blocks), _BLOCKS_AT_ONCE):
            batch = slice(start, start + _BLOCKS_AT_ONCE)
            activations = self._convolve(blocks[batch])
            block_max[batch] = activations.max(axis=0)
            positions = np.arange(BLOCK, dtype=np.uint8)[:, None, None]
            argmax[batch] = ((activations == block_max[batch]) * positions).max(axis=0)
        best_block = np.arange(0, len(blocks), 2)[:, None] + (
            block_max[1::2] > block_max[::2]
        )
        pooled = np.take_along_axis(block_max, best_block, 0)
        argmax = np.take_along_axis(argmax, best_block, 0)

        hidden, logits = self._head(pooled)
        errors = (
            _sigmoid(logits.reshape(num_texts, chunks_per_text).mean(axis=1)) - labels
        )
        grad_logits = np.repeat(errors, chunks_per_text) / (num_texts * chunks_per_text)
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling propagates the gradient only to each filter's argmax window.
        offsets = np.arange(WIDTH)[:, None, None]
        flat_indices = (
            offsets * 256 + blocks[best_block, argmax + offsets]
        ) * FILTERS + np.arange(FILTERS)
        grad_filters = np.bincount(
            flat_indices.ravel(), np.tile(grad_pooled.ravel(), WIDTH), self.filters.size
        )
        return [
            grad_filters.reshape(self.filters.shape),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        ]


def train(chunks: Chunks, labels: np.ndarray, steps: int, seed: int = 0) -> ByteCnn:
    """Train with AdamW. Each step samples a mini-batch of texts and estimates their mean logits from random chunks."""
    rng = np.random.default_rng(seed)
    model = ByteCnn.untrained(rng)
    weights = list(vars(model).values())
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1 if len(labels) else 0):
        text_idx = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        chunk_idx = rng.integers(
            chunks.counts[text_idx, None], size=(len(text_idx), _CHUNKS_PER_TEXT)
        )
        blocks = chunks.blocks[
            (chunks.first_block[text_idx, None] + chunk_idx)[..., None] + [0, 1]
        ]
        learning_rate = _LEARNING_RATE * min(1, 2 * (steps + 1 - step) / steps)
        for weight, m, v, grad in zip(
            weights,
            first_moments,
            second_moments,
            model.gradients(blocks, labels[text_idx]),
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            weight -= learning_rate * (update + _WEIGHT_DECAY * weight)
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
