"""A small character-level CNN that classifies a string together with its surrounding context.

Characters in the string and in the context use separate embeddings. The embedding layer is followed
by one convolution with ReLU, global max and mean pooling, and a linear output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lendlake.llm.arrays import Ragged
from lendlake.llm.learning import optimize_adam, sigmoid

CONTEXT_CHARS = 16
_TILE_CHARS = 48
_INPUT_WIDTH = _TILE_CHARS + 2 * CONTEXT_CHARS
_KERNEL, _DIMENSIONS, _FILTERS = 5, 8, 32
_BATCH_SIZE = 64
_VALUE_MARKER_TABLE = bytes(code | 128 for code in range(256))


class Snippet(NamedTuple):
    before: str
    value: str
    after: str


def encode_tiles(snippets: Sequence[Snippet]) -> Ragged:
    """Encode each snippet as tiles of character codes. Long values span overlapping tiles."""
    tiles, tile_counts = [], []
    for snippet in snippets:
        before, value, after = (part.encode("ascii", "replace") for part in snippet)
        codes = before[-CONTEXT_CHARS:].rjust(CONTEXT_CHARS, b"\0")
        codes += value.translate(_VALUE_MARKER_TABLE) + after[:CONTEXT_CHARS]
        last_start = max(len(value) - _TILE_CHARS, 0)
        starts = [*range(0, last_start, _TILE_CHARS), last_start]
        tiles += (
            codes[start : start + _INPUT_WIDTH].ljust(_INPUT_WIDTH, b"\0")
            for start in starts
        )
        tile_counts.append(len(starts))
    return Ragged.of_lengths(
        np.frombuffer(b"".join(tiles), np.uint8).reshape(-1, _INPUT_WIDTH), tile_counts
    )


@dataclass(frozen=True)
class CharCnn:
    embeddings: np.ndarray
    kernels: np.ndarray
    kernel_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "CharCnn":
        scales_and_shapes = [
            (0.5, (256, _DIMENSIONS)),
            (0.2, (_DIMENSIONS * _KERNEL, _FILTERS)),
            (0.0, _FILTERS),
            (0.05, 2 * _FILTERS),
            (0.0, 1),
        ]
        return cls(
            *(rng.normal(0, *spec).astype(np.float32) for spec in scales_and_shapes)
        )

    @classmethod
    def trained(
        cls, snippets: Sequence[Snippet], labels: np.ndarray, steps: int
    ) -> "CharCnn":
        """Train a new model on mini-batches drawn with class-balanced sampling."""
        rng = np.random.default_rng(0)
        model = cls.untrained(rng)
        inputs = encode_tiles(snippets)
        sample_probs = 0.5 / np.bincount(labels)[labels]

        def compute_batch_gradients() -> list[np.ndarray]:
            batch_indices = rng.choice(len(labels), _BATCH_SIZE, p=sample_probs)
            rows = rng.integers(
                inputs.bounds[batch_indices], inputs.bounds[batch_indices + 1]
            )
            return model.gradients(inputs.values[rows], labels[batch_indices])

        optimize_adam(model.parameters, compute_batch_gradients, steps, rate=0.01)
        return model

    @property
    def parameters(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def logits(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the maximum logit across each snippet's tiles."""
        inputs = encode_tiles(snippets)
        outputs = np.zeros(len(inputs.values))
        for start in range(0, len(outputs), _BATCH_SIZE):
            *_, pooled = self._layers(inputs.values[start : start + _BATCH_SIZE])
            outputs[start : start + _BATCH_SIZE] = pooled @ self.weights + self.bias
        return np.maximum.reduceat(outputs, inputs.bounds[:-1])

    def _layers(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        windows = sliding_window_view(self.embeddings[codes], _KERNEL, axis=1)
        windows = windows.reshape(-1, _DIMENSIONS * _KERNEL)
        activations = np.maximum(windows @ self.kernels + self.kernel_biases, 0)
        activations = activations.reshape(len(codes), -1, _FILTERS)
        return (
            windows,
            activations,
            np.hstack([activations.max(axis=1), activations.mean(axis=1)]),
        )

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean logistic loss with respect to each of ``parameters``."""
        windows, activations, pooled = self._layers(codes)
        seq_len = activations.shape[1]
        d_logits = (sigmoid(pooled @ self.weights + self.bias) - labels) / len(labels)
        d_logits = d_logits.astype(pooled.dtype)
        d_max, d_mean = np.hsplit(np.outer(d_logits, self.weights), 2)
        max_mask = np.arange(seq_len)[:, None] == activations.argmax(axis=1)[:, None]
        d_conv = (activations > 0) * (
            max_mask * d_max[:, None] + d_mean[:, None] / seq_len
        )
        d_conv = d_conv.reshape(-1, _FILTERS)

        d_windows = (d_conv @ self.kernels.T).reshape(
            len(codes), seq_len, _DIMENSIONS, _KERNEL
        )
        d_chars = np.zeros((*codes.shape, _DIMENSIONS), pooled.dtype)
        for offset in range(_KERNEL):
            d_chars[:, offset : offset + seq_len] += d_windows[..., offset]
        d_embeddings = np.zeros_like(self.embeddings)
        np.add.at(d_embeddings, codes, d_chars)
        d_kernels = windows.T @ d_conv
        return [
            d_embeddings,
            d_kernels,
            d_conv.sum(axis=0),
            d_logits @ pooled,
            d_logits.sum(),
        ]
