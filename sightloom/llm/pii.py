"""PII detection and redaction using gradient-boosted trees over candidate spans.

High-recall generators propose overlapping spans, boosted trees score each by its format and
context, and calibrated thresholds select among them. Base spans, whose format is unambiguous, are
always redacted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from sightloom.llm.boosting import BoostedTrees, fit_calibration, sigmoid
from sightloom.llm.pii_candidates import (
    PREFILTER_PATTERN,
    KINDS,
    Span,
    base_spans,
    extract_features,
    generate_candidates,
)
from sightloom.llm.pii_examples import SPANS_SCHEMA
from sightloom.llm.texts import add_text_columns, iter_text_chunks
from sightloom.operators.arrow import map_partitions, to_matrix

# One in this many texts is held out from training and used for calibration.
_CALIBRATION_STRIDE = 4

# Lower bound on each kind's threshold, regardless of its precision on the calibration set.
_MIN_THRESHOLD = 0.3

_CANDIDATE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with linear calibration coefficients and a probability threshold per kind."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def find(self, text: str) -> tuple[list[Span], list[Span]]:
        """Return the base spans and the predicted spans, the latter by descending probability.

        A predicted span never overlaps another span, except that it may contain a base span of the
        same kind. A full secret takes priority over its fragments.
        """
        base = base_spans(text)
        candidates = generate_candidates(text)
        probs = {}
        for offset in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
            spans = candidates[offset : offset + _CANDIDATE_BATCH_SIZE]
            scores = self.trees.score(
                np.array([extract_features(text, span) for span in spans], float)
            )
            probs.update(zip(spans, sigmoid(np.polyval(self.calibration, scores))))
        _boost_full_secrets(probs, self.thresholds["secret"])
        selected = [
            (-prob, span.start - span.end, span)
            for span, prob in probs.items()
            if prob >= self.thresholds[span.kind]
        ]
        # Per-character bitmask of the span kinds that may no longer cover that character.
        blocked = np.zeros(len(text), np.int16)
        predicted = []
        base_set = set(base)
        for kind, start, end in base:
            blocked[start:end] |= ~(1 << KINDS.index(kind))
        for *_, span in sorted(selected):
            kind, start, end = span
            splits_span = any(
                0 < pos < len(text) and blocked[pos - 1] and blocked[pos]
                for pos in (start, end)
            )
            is_blocked = (blocked[start:end] & 1 << KINDS.index(kind)).any()
            if not (splits_span or is_blocked or span in base_set):
                blocked[start:end] = -1
                predicted.append(span)
        return base, predicted


def fit_pii_model(
    examples: DataFrame, min_precision: float = 0.95, max_candidates: int = 50_000
) -> PiiModel:
    """Fit a model on up to ``max_candidates`` candidates from ``text`` and labelled ``spans``.

    A candidate is positive if it exactly matches a labelled span; null ``spans`` is treated as
    empty. Each kind gets the lowest threshold that meets ``min_precision`` on held-out texts.
    Raises ValueError if there are too few candidates to both train and calibrate.
    """

    def label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch, texts in iter_text_chunks(batches):
            records = []
            for text, row in zip(
                texts.to_pylist(), batch.select(["draw", "spans"]).to_pylist()
            ):
                true_spans = {Span(**span) for span in row["spans"] or ()}
                records += [
                    (row["draw"], extract_features(text, s), s in true_spans)
                    for s in generate_candidates(text)
                ]
            if records:
                yield list(zip(*records))

    hashed_df = examples.select("text", "spans", xxhash64("text").alias("draw"))
    candidates = map_partitions(
        hashed_df,
        label_candidates,
        "draw bigint, features array<double>, label boolean",
    )
    sample = candidates.orderBy(*candidates.columns).limit(max_candidates).toArrow()
    held_out = sample["draw"].to_numpy() % _CALIBRATION_STRIDE == 0
    if held_out.all() or not held_out.any():
        raise ValueError(
            "the examples hold too few candidates to train and calibrate on"
        )
    features, labels = (
        to_matrix(sample["features"].combine_chunks()),
        sample["label"].to_numpy(),
    )

    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    features, labels = features[held_out], labels[held_out]
    calibration = fit_calibration(trees.score(features), labels)
    probs = sigmoid(np.polyval(calibration, trees.score(features)))
    # The leading feature columns are a one-hot encoding of the candidate's kind.
    thresholds = {
        kind: _select_threshold(
            probs[indicator > 0], labels[indicator > 0], min_precision
        )
        for kind, indicator in zip(KINDS, features.T)
    }
    return PiiModel(trees, calibration, thresholds)


def find_pii(
    docs: DataFrame, model: PiiModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``base_spans`` and ``spans`` to every row, without a shuffle.

    Both are arrays of ``kind``, ``start`` and ``end``, with offsets in code points, sorted by kind
    in ``KINDS`` order and then by start. ``spans`` holds both base and predicted spans; probability
    ties go to the longer candidate. Texts are never truncated, and a null or empty text has no
    spans.
    """

    def detect_batch(texts: pa.StringArray) -> list[list]:
        detections = list(_detect_spans(texts, model))
        return [
            [base for base, _ in detections],
            [_sort_spans(base + predicted) for base, predicted in detections],
        ]

    return add_text_columns(
        docs, detect_batch, f"base_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}", keep
    )


def redact_pii(
    docs: DataFrame, model: PiiModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``redacted``, the text with each span replaced by a placeholder such as ``[EMAIL]``.

    The column is null for texts with no spans, including null and empty texts. Overlapping base
    spans are merged into one placeholder that uses the first span's kind.
    """

    def redact_batch(texts: pa.StringArray) -> list[list]:
        spans_per_text = (
            base + predicted for base, predicted in _detect_spans(texts, model)
        )
        return [
            [
                redact(text.as_py(), spans) if spans else None
                for text, spans in zip(texts, spans_per_text)
            ]
        ]

    return add_text_columns(docs, redact_batch, "redacted string", keep)


def redact(text: str, spans: list[Span]) -> str:
    """Return ``text`` with each span replaced by a placeholder."""
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def _detect_spans(
    texts: pa.StringArray, model: PiiModel
) -> Iterator[tuple[list[Span], list[Span]]]:
    for i, passes_prefilter in enumerate(
        pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    ):
        yield model.find(texts[i].as_py()) if passes_prefilter else ([], [])


def _boost_full_secrets(probs: dict[Span, float], threshold: float) -> None:
    """Propagate probabilities from secret fragments to their enclosing spans, in place.

    An enclosing span is raised to the probability of its leading fragment and, if it then meets
    ``threshold``, to that of any fragment it contains. Otherwise a fragment selected first would
    block the full secret and leave the rest of it unredacted.
    """
    active_spans, secrets = [], (span for span in probs if span.kind == "secret")
    for fragment in sorted(secrets, key=lambda span: (span.start, -span.end)):
        active_spans = [outer for outer in active_spans if outer.end > fragment.start]
        for outer in active_spans:
            should_inherit = outer.start == fragment.start or probs[outer] >= threshold
            if should_inherit and outer.end >= fragment.end:
                probs[outer] = max(probs[outer], probs[fragment])
        active_spans.append(fragment)


def _sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold that meets ``min_precision``, or infinity if none does."""
    for threshold in np.arange(_MIN_THRESHOLD, 1, 0.01):
        selected = labels[probs >= threshold]
        if len(selected) and selected.mean() >= min_precision:
            return float(threshold)
    return np.inf
