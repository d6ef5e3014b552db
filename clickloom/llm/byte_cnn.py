"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks, which are convolved and max-pooled. A hidden layer takes the pooled
activations plus a count of how many equal the previous chunk's, which captures repetition that narrow filters cannot
detect. The hidden features are then mean- and max-pooled across chunks to produce one probability per text.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickloom.llm.arrays import offsets_from_sizes, flatten_bytes, expand_sizes
from clickloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

CHUNK_BYTES = 48
CHUNK_STRIDE = 44
# Any window of this many bytes is fully contained in at least one chunk.
MAX_FILTER_WIDTH = CHUNK_BYTES - CHUNK_STRIDE + 1

_PAST_END = 256
_SYMBOLS = 257
_CHUNKS_IN_CACHE = 64
_CHUNKS_IN_MEMORY = 8192


class Network(NamedTuple):
    """The learned weights. ``filters`` is indexed by kernel position, byte value and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class TrainingSettings:
    """Network and training hyperparameters. ``steps`` is a minimum; training always covers every text at least once."""

    filters: int = 24
    filter_width: int = 5
    hidden_units: int = 32
    steps: int = 400
    texts_per_class: int = 8
    learning_rate: float = 0.005
    weight_decay: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.filter_width <= MAX_FILTER_WIDTH:
            raise ValueError(f"A filter must be 1 to {MAX_FILTER_WIDTH} bytes wide.")


class _Chunks:
    """Overlapping chunks covering every byte of a batch of texts. An empty text gets a single all-padding chunk."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = flatten_bytes(texts)
        self.per_text = 1 + np.maximum(
            0, -((CHUNK_BYTES - np.diff(offsets)) // CHUNK_STRIDE)
        )
        self.text, positions = expand_sizes(self.per_text)
        self.follows = (positions > 0)[:, None]
        self._data = data if len(data) else np.zeros(1, np.uint8)
        self._starts, self._ends = (
            offsets[self.text] + CHUNK_STRIDE * positions,
            offsets[self.text + 1],
        )

    def symbols(self, chunk_slice: slice = slice(None)) -> np.ndarray:
        """Return the padded bytes of the selected chunks, with one column per chunk."""
        indices = self._starts[chunk_slice] + np.arange(CHUNK_BYTES)[:, None]
        return np.where(
            indices < self._ends[chunk_slice],
            self._data.take(indices, mode="clip"),
            np.int16(_PAST_END),
        )


def predict_probabilities(network: Network, texts: pa.Array) -> np.ndarray:
    """Return each text's probability of class 1. Long texts are pooled incrementally to bound memory usage."""
    chunks = _Chunks(texts)
    sums, maxima = np.zeros((2, len(texts), len(network.hidden_bias)))
    for start in range(0, len(chunks.text), _CHUNKS_IN_MEMORY):
        overlap = min(start, 1)
        chunk_slice = slice(start - overlap, start + _CHUNKS_IN_MEMORY)
        pooled, _ = _convolve_and_pool(network.filters, chunks.symbols(chunk_slice))
        features = _chunk_features(
            network,
            _append_repetition_feature(pooled, chunks.follows[chunk_slice])[overlap:],
        )
        text_ids, text_starts = np.unique(
            chunks.text[chunk_slice][overlap:], return_index=True
        )
        sums[text_ids] += np.add.reduceat(features, text_starts)
        maxima[text_ids] = np.maximum(
            maxima[text_ids], np.maximum.reduceat(features, text_starts)
        )
    return _output_layer(network, np.hstack([sums / chunks.per_text[:, None], maxima]))


def fit(
    texts: pa.Array, labels: np.ndarray, settings: TrainingSettings = TrainingSettings()
) -> Network:
    """Train with AdamW on class-balanced batches, then correct the output bias for the class priors.

    If either class has no examples, the network always predicts the smoothed prior of class 1.
    """
    rng = np.random.default_rng(settings.seed)
    network = initialize_network(settings, rng)
    classes = [np.flatnonzero(labels == label) for label in (0, 1)]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    batches = (
        _balanced_batches(classes, settings, rng) if all(map(len, classes)) else []
    )
    for step, batch in enumerate(batches, 1):
        lr = settings.learning_rate * min(1.0, 2 * (1 - (step - 1) / len(batches)))
        grads = compute_gradient(network, texts.take(batch), labels[batch])
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights *= 1 - lr * settings.weight_decay
            weights -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
    return network._replace(
        output_bias=network.output_bias
        + np.log((len(classes[1]) + 1) / (len(classes[0]) + 1))
    )


def _balanced_batches(
    classes: list[np.ndarray], settings: TrainingSettings, rng: np.random.Generator
) -> np.ndarray:
    """Return one row of text indices per step, reshuffling and repeating each class as needed."""
    steps = max(settings.steps, -(-max(map(len, classes)) // settings.texts_per_class))
    num_samples = steps * settings.texts_per_class
    shuffled = (
        np.concatenate([rng.permutation(ids) for _ in range(0, num_samples, len(ids))])
        for ids in classes
    )
    return np.hstack([indices[:num_samples].reshape(steps, -1) for indices in shuffled])


def initialize_network(settings: TrainingSettings, rng: np.random.Generator) -> Network:
    """Initialize random filter and hidden weights. The output layer starts at zero, so every prediction is 0.5."""
    return Network(
        filters=rng.normal(
            0, 0.1, (settings.filter_width, _SYMBOLS, settings.filters)
        ).astype(np.float32),
        hidden=rng.normal(
            0, settings.filters**-0.5, (settings.filters + 1, settings.hidden_units)
        ),
        hidden_bias=np.full(settings.hidden_units, 0.1),
        output=np.zeros(2 * settings.hidden_units),
        output_bias=np.zeros(1),
    )


def compute_gradient(network: Network, texts: pa.Array, labels: np.ndarray) -> Network:
    """Return the gradient of the mean cross-entropy loss with respect to each weight."""
    chunks = _Chunks(texts)
    symbols = chunks.symbols()
    text_starts = offsets_from_sizes(chunks.per_text)[:-1]
    pooled, argmax = _convolve_and_pool(network.filters, symbols, with_peaks=True)
    inputs = _append_repetition_feature(pooled, chunks.follows)
    features = _chunk_features(network, inputs)
    maxima = np.maximum.reduceat(features, text_starts)
    text_features = np.hstack(
        [np.add.reduceat(features, text_starts) / chunks.per_text[:, None], maxima]
    )

    grad_logits = (_output_layer(network, text_features) - labels) / len(labels)
    grad_mean, grad_max = np.hsplit(np.outer(grad_logits, network.output), 2)
    is_max = features == maxima[chunks.text]
    grad_max = grad_max / np.add.reduceat(is_max, text_starts, dtype=np.int32)
    grad_features = (grad_mean / chunks.per_text[:, None])[
        chunks.text
    ] + is_max * grad_max[chunks.text]
    grad_features *= features > 0
    grad_pooled = (grad_features @ network.hidden[:-1].T).ravel()
    width, _, num_filters = network.filters.shape
    chunk_ids = np.arange(len(argmax))[:, None]
    flat_indices = [
        symbols[argmax + i, chunk_ids].astype(np.intp) * num_filters
        + np.arange(num_filters)
        for i in range(width)
    ]
    grad_filters = np.stack(
        [
            np.bincount(idx.ravel(), grad_pooled, _SYMBOLS * num_filters)
            for idx in flat_indices
        ]
    )
    return Network(
        filters=grad_filters.reshape(network.filters.shape),
        hidden=inputs.T @ grad_features,
        hidden_bias=grad_features.sum(axis=0),
        output=text_features.T @ grad_logits,
        output_bias=grad_logits.sum(keepdims=True),
    )


def _convolve_and_pool(
    filters: np.ndarray, symbols: np.ndarray, with_peaks: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's maximum activation per chunk and, if ``with_peaks`` is set, its argmax position.

    The input is one-hot, so the convolution reduces to a sum of table lookups.
    """
    width, _, num_filters = filters.shape
    num_positions = CHUNK_BYTES - width + 1
    pooled = np.empty((symbols.shape[1], num_filters))
    argmax = np.zeros((symbols.shape[1], num_filters), np.uint8)
    for start in range(0, symbols.shape[1], _CHUNKS_IN_CACHE):
        tile = slice(start, start + _CHUNKS_IN_CACHE)
        indices = symbols[:, tile].astype(np.intp)
        activations = filters[0].take(indices[:num_positions], axis=0)
        for i in range(1, width):
            activations += filters[i].take(indices[i : i + num_positions], axis=0)
        pooled[tile] = activations.max(axis=0)
        if with_peaks:
            argmax[tile] = activations.argmax(axis=0)
    return pooled, argmax


def _append_repetition_feature(
    pooled: np.ndarray, has_previous: np.ndarray
) -> np.ndarray:
    """Append the number of pooled activations that equal those of the previous chunk in the same text."""
    matches_previous = (pooled == np.roll(pooled, 1, axis=0)) & has_previous
    return np.hstack([pooled, matches_previous.sum(axis=1, keepdims=True)])


def _chunk_features(network: Network, inputs: np.ndarray) -> np.ndarray:
    return np.maximum(inputs @ network.hidden + network.hidden_bias, 0)


def _output_layer(network: Network, text_features: np.ndarray) -> np.ndarray:
    return np.exp(
        -np.logaddexp(0, -(text_features @ network.output + network.output_bias))
    )
