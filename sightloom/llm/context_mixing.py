"""Online logistic context mixing over the bits of a text (Mahoney, 2005).

Six predictors count the zeros and ones seen after every context of zero to five bytes. Their log
odds are combined using a weight set that a gate selects from the confidence of the longer contexts,
and an adaptive probability map (APM) refines the sum. The weights and the APM are trained online:
text is predicted before it is added to the counts.

Text is normalized to lowercase words, each followed by a space, then an end-of-text marker.
Contexts span word boundaries, back to the start of the text. A byte's cost therefore depends only
on its *window* (the byte and the five before it), so windows are deduplicated within each chunk.

All counts are exact. This module runs within one task; ``context_table`` distributes it over a
corpus.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sightloom.llm.texts import lengths_to_offsets, get_bytes_and_offsets

# A chunk holds at most 2 ** 16 rows, so a window and its row index can be packed into 64 bits.
CHUNK_BYTES = 3 << 20

_N_ORDERS = 6
_SPACE, _END = b" \n"
_FOLD = np.frombuffer(
    bytes.maketrans(string.whitespace.encode(), b" " * len(string.whitespace)).lower(),
    np.uint8,
)
_MASKS = np.array([(1 << 8 * size) - 1 for size in range(_N_ORDERS + 1)], np.uint64)

# Lookup tables by byte and bit position: the preceding bits with a leading 1, and the bit itself.
_KNOWN = np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)
_BITS = np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1

# A gate encodes the context bytes in the current word and the confidence levels of orders 3 and 5.
_LEVELS = 7
_N_GATES = _N_ORDERS * _LEVELS * _LEVELS

# The APM has one cell per bit prefix and integer log-odds bucket.
_KNOTS = 24
_N_MIXING = _N_ORDERS * _N_GATES
_N_WEIGHTS = _N_MIXING + 256 * _KNOTS

_PRIOR_COUNT = np.float32(0.3)
_RATE = 0.05
_BATCH_WINDOWS = 1024
_FIRST_STRETCH = 1 << 10

# Maximum number of distinct windows passed to the predictors at a time.
_BLOCK_WINDOWS = 1 << 18

# At this many distinct windows, a task flushes its counts and starts a new model to bound memory.
_WINDOWS_PER_MODEL = 1 << 21


class ContextCounts(NamedTuple):
    """One predictor's sorted n-grams (``cases``) and their cumulative counts (``totals``).

    An n-gram is a context plus its next byte. N-grams that share a context and a bit prefix are
    contiguous, so the zero and one counts at any bit are differences of the cumulative counts.
    """

    cases: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray) -> ContextCounts:
        """Aggregate the counts of n-grams that may be unsorted and contain duplicates."""
        sort_indices = np.argsort(ngrams, kind="stable")
        distinct, run_lengths = run_length_encode(ngrams.take(sort_indices))
        return cls(
            distinct,
            lengths_to_offsets(counts.take(sort_indices)).take(
                lengths_to_offsets(run_lengths)
            ),
        )

    @property
    def amounts(self) -> np.ndarray:
        """The occurrence count of each n-gram."""
        return np.diff(self.totals)

    def plus(self, ngrams: np.ndarray, counts: np.ndarray) -> ContextCounts:
        """Return a new instance with the given n-gram counts merged in."""
        return ContextCounts.of(
            np.append(self.cases, ngrams), np.append(self.amounts, counts)
        )

    def zeros_and_ones(self, ngrams: np.ndarray) -> np.ndarray:
        """Count the zeros and ones seen after the same context and bit prefix, per n-gram and bit."""
        starts = ngrams >> 8 << 8
        first, last = self.cases.searchsorted(
            np.array([starts.min(), starts.max() + 256])
        )
        candidates = self.cases[first:last]
        totals = self.totals[first : last + 1]
        low, high = (
            totals.take(candidates.searchsorted(edges))
            for edges in (starts, starts + 256)
        )
        bit_counts = np.empty((2, len(ngrams), 8), np.float32)
        for bit_index, shift in enumerate(range(7, -1, -1)):
            ones_start = (ngrams >> shift | 1) << shift
            middle = totals.take(candidates.searchsorted(ones_start))
            is_one = ngrams >= ones_start
            bit_counts[0, :, bit_index], bit_counts[1, :, bit_index] = (
                middle - low,
                high - middle,
            )
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return bit_counts


class _PredictorOutput(NamedTuple):
    """One predictor's output for a set of windows.

    Windows are truncated to the predictor's order and deduplicated into ``cases``. ``case_of`` maps
    each window to its row in the other arrays. ``log_odds`` and ``confidence`` have a column per bit.
    """

    case_of: np.ndarray
    cases: np.ndarray
    log_odds: np.ndarray
    confidence: np.ndarray


class _Prediction(NamedTuple):
    """Forward-pass arrays indexed by window and bit; ``inputs`` holds one array per order."""

    bits: np.ndarray
    logits: np.ndarray
    inputs: list[np.ndarray]
    gates: np.ndarray
    cells: np.ndarray


@dataclass(frozen=True)
class MixingModel:
    """Context counts per order, and a vector of the gated mixer weights followed by the APM."""

    counts: list[ContextCounts]
    weights: np.ndarray

    @classmethod
    def untrained(cls) -> MixingModel:
        """Create a model that predicts a probability of 0.5 for every bit."""
        weights = np.zeros(_N_WEIGHTS, np.float32)
        weights[:_N_MIXING] = 1.5 / _N_ORDERS
        return cls(
            counts_by_order(np.empty(0, np.uint64), np.empty(0, np.int64)), weights
        )

    def window_bits(self, windows: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each window's last byte."""
        costs = np.empty(len(windows))
        for start in range(0, len(windows), _BLOCK_WINDOWS):
            block = slice(start, start + _BLOCK_WINDOWS)
            costs[block] = self._block_bits(windows[block])
        return costs

    def _block_bits(self, windows: np.ndarray) -> np.ndarray:
        outputs = self._consult(windows)
        costs = np.empty(len(windows))
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            bits, logits, *_ = self._mix(windows, outputs, batch)
            error_logits = np.clip(logits * (1 - 2 * bits), -30, 30)
            costs[batch] = np.einsum(
                "wb->w", np.log2(1 + np.exp(error_logits)), dtype=np.float64
            )
        return costs

    def learn(self, windows: np.ndarray, squared_grads: np.ndarray) -> None:
        """Predict a text segment, update the weights with Adagrad, and only then update the counts."""
        distinct, repeats = run_length_encode(np.sort(windows))
        n_blocks = 1 + len(distinct) // _BLOCK_WINDOWS
        for i in range(n_blocks):
            self._learn_block(
                distinct[i::n_blocks], repeats[i::n_blocks], squared_grads
            )

    def _learn_block(
        self, windows: np.ndarray, repeats: np.ndarray, squared_grads: np.ndarray
    ) -> None:
        outputs = self._consult(windows)
        n_batches = max(1 + len(windows) // _BATCH_WINDOWS, min(len(windows), 16))
        for i in range(n_batches):
            batch = slice(i, None, n_batches)
            grad = _gradient(self._mix(windows, outputs, batch), repeats[batch])
            squared_grads += grad * grad
            self.weights[:] += _RATE * grad / np.sqrt(squared_grads + 1e-6)
        for order, output in enumerate(outputs):
            ngram_counts = np.bincount(output.case_of, repeats).astype(np.int64)
            self.counts[order] = self.counts[order].plus(output.cases, ngram_counts)

    def _consult(self, windows: np.ndarray) -> list[_PredictorOutput]:
        """Return each predictor's output, ordered from the shortest context to the longest."""
        outputs = []
        ngrams = windows
        ngram_indices = np.arange(len(windows))
        for order in reversed(range(_N_ORDERS)):
            if outputs:
                ngrams, inverse = np.unique(
                    ngrams & _MASKS[order + 1], return_inverse=True
                )
                ngram_indices = inverse.take(ngram_indices)
            batches = np.array_split(ngrams, 1 + len(ngrams) // (4 * _BATCH_WINDOWS))
            results = (self._read_counts(batch, order) for batch in batches)
            outputs.insert(
                0,
                _PredictorOutput(
                    ngram_indices, ngrams, *map(np.concatenate, zip(*results))
                ),
            )
        return outputs

    def _read_counts(self, ngrams: np.ndarray, order: int) -> tuple[np.ndarray, ...]:
        """Return the log odds and confidence level for each bit."""
        zeros, ones = self.counts[order].zeros_and_ones(ngrams) + _PRIOR_COUNT
        # Quantize the total count to one level per factor of four, using the float's exponent.
        levels = np.minimum(
            ((zeros + ones).view(np.int32) >> 23) - 125 >> 1, _LEVELS - 1
        )
        return np.log(ones / zeros), levels.astype(np.uint8)

    def _mix(
        self, windows: np.ndarray, outputs: list[_PredictorOutput], batch: slice
    ) -> _Prediction:
        windows = windows[batch]
        inputs = [
            output.log_odds.take(output.case_of[batch], axis=0) for output in outputs
        ]
        order3_conf, order5_conf = (
            output.confidence.take(output.case_of[batch], axis=0)
            for output in outputs[3::2]
        )
        gates = _word_prefix_lengths(windows)[:, None] * _LEVELS**2 + (
            order3_conf * _LEVELS + order5_conf
        )
        mixer_weights = self.weights[:_N_MIXING].reshape(_N_ORDERS, _N_GATES)
        mixed = sum(
            weights.take(gates) * values
            for weights, values in zip(mixer_weights, inputs)
        )

        last_bytes = (windows & 255).view(np.int64)
        knots = np.clip(mixed + _KNOTS // 2, 0, _KNOTS - 1).astype(np.int64)
        cells = (_KNOWN * _KNOTS).take(last_bytes, axis=0) + knots
        logits = mixed + self.weights[_N_MIXING:].take(cells)
        bits = _BITS.astype(np.float32).take(last_bytes, axis=0)
        return _Prediction(bits, logits, inputs, gates, cells)


def _word_prefix_lengths(windows: np.ndarray) -> np.ndarray:
    """Count the context bytes after the last space or end-of-text marker in each window."""
    context_bytes = (
        windows.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 1 : _N_ORDERS + 1]
    )
    is_delimiter = (context_bytes == _SPACE) | (context_bytes == _END)
    is_delimiter[:, -1] = True
    return is_delimiter.argmax(axis=1)


def _gradient(prediction: _Prediction, repeats: np.ndarray) -> np.ndarray:
    bits, logits, inputs, gates, cells = prediction
    errors = (bits - (1 + np.tanh(logits / 2)) / 2) * (repeats / repeats.sum())[:, None]
    mixer_grads = [
        np.bincount(gates.ravel(), (errors * x).ravel(), _N_GATES) for x in inputs
    ]
    return np.concatenate(
        [*mixer_grads, np.bincount(cells.ravel(), errors.ravel(), 256 * _KNOTS)]
    )


def extract_windows(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the window of every normalized byte and the number of windows per text.

    Each window is packed into an integer whose lowest byte is the byte to predict.
    """
    data, offsets = get_bytes_and_offsets(texts)
    terminators = np.tile(np.array([_SPACE, _END], np.uint8), len(texts))
    stream = np.insert(_FOLD[data], np.repeat(offsets[1:], 2), terminators)
    stream = np.concatenate([np.full(7, _END, np.uint8), stream])
    is_delimiter = (stream == _SPACE) | (stream == _END)
    stream = stream[~((stream == _SPACE) & np.roll(is_delimiter, 1))]

    starts = np.flatnonzero(stream[6:] == _END)
    window_sizes = np.full(len(stream) - 7, _N_ORDERS, np.uint8)
    # Truncate contexts at the previous text's end-of-text marker.
    for position in range(_N_ORDERS - 2):
        window_sizes[starts[:-1][np.diff(starts) > position] + position] = position + 2
    windows = np.ndarray(len(window_sizes), ">u8", stream, strides=(1,)).astype(
        np.uint64
    )
    windows &= _MASKS[window_sizes]
    return windows, np.diff(starts)


def counts_by_order(
    windows: np.ndarray, counts: np.ndarray, orders: slice = slice(None)
) -> list[ContextCounts]:
    """Aggregate window counts into context counts for each of the selected ``orders``."""
    return [ContextCounts.of(windows & mask, counts) for mask in _MASKS[1:][orders]]


def train_new_model(chunks: Iterator[pa.StringArray]) -> tuple[MixingModel, np.ndarray]:
    """Train a new model on the next chunks and return it with its accumulated squared gradients."""
    model = MixingModel.untrained()
    squared_grads = np.zeros(_N_WEIGHTS)
    n_seen = 0
    for texts in chunks:
        windows, _ = extract_windows(texts)
        # Cap each segment at the amount of text counted so far, so predictions have enough history.
        while len(windows):
            segment, windows = np.split(windows, [max(n_seen, _FIRST_STRETCH)])
            model.learn(segment, squared_grads)
            n_seen += len(segment)
        if len(model.counts[-1].cases) >= _WINDOWS_PER_MODEL:
            break
    return model, squared_grads


def run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    run_starts = np.flatnonzero(
        np.concatenate(
            [[len(sorted_values) > 0], sorted_values[1:] != sorted_values[:-1]]
        )
    )
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))
