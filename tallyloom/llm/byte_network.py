"""A small byte-level convolutional text classifier and its training loop, implemented in NumPy.

Each text is split into overlapping chunks that cover it fully. Every chunk passes through a byte embedding, a 1D
convolution, max pooling and a hidden layer. The hidden activations are averaged to produce one probability per text.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

CHUNK, STRIDE = 128, 120
EMBEDDING, WIDTH, FILTERS, HIDDEN = 8, 4, 32, 32
PADDING_ID = 256
CHUNKS_PER_BATCH = 32


class ByteNetwork(NamedTuple):
    """Network weights, ordered from the input layer to the output layer."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _responses(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and convolution outputs, both indexed by position and then by chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = (
            sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[:, ::EMBEDDING]
            .transpose(1, 0, 2)
            .copy()
        )
        return windows, (windows.reshape(-1, WIDTH * EMBEDDING) @ self.filters).reshape(
            len(windows), len(chunks), -1
        )

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict each text's probability of label 1 from all its chunks, using small batches to limit memory."""
        lengths = np.diff(offsets)
        chunk_counts = 1 + -(-np.maximum(lengths - CHUNK, 0) // STRIDE)
        text_idx = offsets_to_parent_indices(lengths_to_offsets(chunk_counts))
        starts = offsets[text_idx] + np.minimum(
            concat_ranges(0, chunk_counts) * STRIDE,
            np.maximum(lengths - CHUNK, 0)[text_idx],
        )
        logits = np.empty(len(starts))
        windows = _sliding_windows(data)
        for batch_start in range(0, len(starts), CHUNKS_PER_BATCH):
            batch = slice(batch_start, batch_start + CHUNKS_PER_BATCH)
            pooled = (
                self._responses(
                    _chunks(windows, starts[batch], lengths[text_idx[batch]])
                )[1]
                .max(axis=0)
                .astype(np.float64)
            )
            logits[batch] = (
                np.tanh(pooled @ self.hidden + self.hidden_bias) @ self.output
            )
        return _sigmoid(np.bincount(text_idx, logits) / chunk_counts + self.output_bias)

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute gradients of the mean log loss. Each labeled text must have the same number of consecutive chunks."""
        windows, feature_maps = self._responses(chunks)
        max_idx = feature_maps.argmax(axis=0), np.arange(len(chunks))[:, None]
        pooled = feature_maps[(*max_idx, np.arange(FILTERS))]
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        mean_activations = activations.reshape(len(labels), -1, HIDDEN).mean(axis=1)
        grad_logits = (
            _sigmoid(mean_activations @ self.output + self.output_bias) - labels
        ) / len(labels)

        chunks_per_text = len(chunks) // len(labels)
        grad_hidden = (
            np.repeat(grad_logits / chunks_per_text, chunks_per_text)[:, None]
            * self.output
            * (1 - activations**2)
        )
        grad_pooled = grad_hidden @ self.hidden.T
        max_window_bytes = sliding_window_view(chunks, WIDTH, axis=1)[max_idx[::-1]]
        flat_idx = max_window_bytes[..., None] * EMBEDDING + np.arange(EMBEDDING)
        grad_embedding = np.bincount(
            flat_idx.ravel(),
            (grad_pooled[:, :, None] * self.filters.T).ravel(),
            self.embedding.size,
        )
        return ByteNetwork(
            grad_embedding.reshape(self.embedding.shape),
            np.einsum("cfw,cf->wf", windows[max_idx], grad_pooled),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ mean_activations,
            grad_logits.sum(keepdims=True),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _sliding_windows(data: np.ndarray) -> np.ndarray:
    return sliding_window_view(np.append(data, np.zeros(CHUNK, np.uint8)), CHUNK)


def _chunks(
    windows: np.ndarray, starts: np.ndarray, text_lengths: np.ndarray
) -> np.ndarray:
    return np.where(
        np.arange(CHUNK) < text_lengths[:, None], windows[starts], np.intp(PADDING_ID)
    )


def train_network(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train with AdamW on 4 random chunks from each of 32 texts per step. With no data, the model predicts 0.5."""
    rng = np.random.default_rng(seed)
    shapes = (
        (PADDING_ID + 1, EMBEDDING),
        (WIDTH * EMBEDDING, FILTERS),
        (FILTERS, HIDDEN),
        HIDDEN,
        HIDDEN,
        1,
    )
    init_stds = 0.3, 0.2, 0.2, 0, 0.1 if len(labels) else 0, 0
    network = ByteNetwork(
        *[rng.normal(0, *spec).astype(np.float32) for spec in zip(init_stds, shapes)]
    )
    network.output_bias[:] = np.log(
        (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    )
    moments = [np.zeros((2, *weights.shape), np.float32) for weights in network]
    windows = _sliding_windows(data)
    lengths = np.diff(offsets)
    for step in range(1, steps + 1) if len(labels) else ():
        sample_idx = rng.integers(len(labels), size=32)
        text_idx = np.repeat(sample_idx, 4)
        starts = offsets[text_idx] + rng.integers(
            np.maximum(lengths[text_idx] - CHUNK, 0) + 1
        )
        gradients = network.gradients(
            _chunks(windows, starts, lengths[text_idx]),
            labels[sample_idx].astype(np.float32),
        )
        learning_rate = 0.01 * (1 - step / (steps + 1))
        for weights, gradient, (m, v) in zip(network, gradients, moments):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= learning_rate * (
                m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                + 0.05 * weights
            )
    return network
