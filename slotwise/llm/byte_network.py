"""A convolutional classifier for byte windows: embeddings, filters of several widths, max pooling and softmax.

Applies the architecture from Kim, "Convolutional neural networks for sentence classification", 2014, to bytes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from slotwise.llm.fitting import minimise_with_adam, softmax

# This byte never occurs in UTF-8.
PADDING = b"\xff"


@dataclass(frozen=True)
class NetworkConfig:
    """Model and training hyperparameters. Increase ``filters_per_width`` and ``steps`` for dozens of classes."""

    window_bytes: int = 128
    embedding_size: int = 8
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    steps: int = 500
    windows_per_step: int = 96
    seed: int = 0


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. Filters are zero-padded columns of one matrix, so a single matmul applies them all."""

    window_bytes: int
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        return self._classify(self._convolve(windows)[2].max(axis=0))[1]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte patches, their embeddings and the feature maps, indexed by position and window."""
        max_width = len(self.filters) // self.embeddings.shape[1]
        padded = np.pad(
            windows.T, ((0, max_width - 1), (0, 0)), constant_values=PADDING[0]
        )
        patches = sliding_window_view(padded, max_width, axis=0)
        embedded = self.embeddings.take(patches, axis=0).reshape(*patches.shape[:2], -1)
        feature_maps = embedded.reshape(-1, len(self.filters)) @ self.filters
        return patches, embedded, feature_maps.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, softmax(hidden @ self.weights + self.bias)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.weights,
            self.bias,
        ]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradient per parameter. Max pooling backpropagates only to the argmax."""
        patches, embedded, feature_maps = self._convolve(windows)
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        row_indices = np.arange(len(windows))
        grad_logits[row_indices, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.weights.T) * (hidden > 0)

        max_indices = (feature_maps.argmax(axis=0), row_indices[:, None])
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, self.embeddings.shape[1]
        )
        byte_ids = patches[max_indices].ravel()
        grad_embeddings = np.stack(
            [
                np.bincount(byte_ids, column, len(self.embeddings))
                for column in grad_patches.T
            ],
            axis=1,
        )
        grad_filters = np.einsum("wfk,wf->kf", embedded[max_indices], grad_pooled) * (
            self.filters != 0
        )
        return [
            grad_embeddings,
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    @classmethod
    def fit(
        cls,
        examples: Sequence[Sequence[bytes]],
        config: NetworkConfig = NetworkConfig(),
    ) -> Self:
        """Train on one list of texts per class, using uniform class sampling and random crops of varying length."""
        rng = np.random.default_rng(config.seed)
        fan_in = (
            np.repeat(config.widths, config.filters_per_width) * config.embedding_size
        )
        filters = (
            rng.normal(size=(fan_in.max(), len(fan_in)))
            / np.sqrt(fan_in)
            * (np.arange(fan_in.max())[:, None] < fan_in)
        )
        initial_parameters = (
            rng.normal(scale=0.3, size=(256, config.embedding_size)),
            filters,
            np.zeros(len(fan_in)),
            rng.normal(scale=0.1, size=(len(fan_in), len(examples))),
            np.zeros(len(examples)),
        )
        network = cls(
            config.window_bytes,
            *(parameter.astype(np.float32) for parameter in initial_parameters)
        )

        def crop(
            texts: Sequence[bytes],
            index_fraction: float,
            offset_fraction: float,
            length: int,
        ) -> bytes:
            text = texts[int(index_fraction * len(texts))]
            offset = int(offset_fraction * max(1, len(text) - length + 1))
            return text[offset : offset + length].ljust(config.window_bytes, PADDING)

        def compute_batch_gradients() -> list[np.ndarray]:
            labels = rng.integers(len(examples), size=config.windows_per_step)
            index_fractions, offset_fractions, length_factors = rng.random(
                (3, len(labels))
            )
            lengths = np.minimum(
                4 + (3 * length_factors) ** 2 * config.window_bytes, config.window_bytes
            ).astype(int)
            crops = b"".join(
                map(
                    crop,
                    (examples[label] for label in labels),
                    index_fractions,
                    offset_fractions,
                    lengths,
                )
            )
            return network.gradients(
                np.frombuffer(crops, np.uint8).reshape(len(labels), -1), labels
            )

        minimise_with_adam(
            network.parameters, compute_batch_gradients, config.steps, rate=0.02
        )
        return network
