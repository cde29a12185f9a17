"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on word-level labels. When only document-level labels are available, weak word
labels are derived first: a word in a toxic document is tagged as toxic if the word or its stem is
significantly over-represented in toxic documents and rare in clean ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sightloom.llm.boosting import sigmoid
from sightloom.llm.chain import TRAINING_STEPS, LinearChainCRF, batch_sequences
from sightloom.llm.labelled import (
    SampleLimits,
    sample_labelled_documents,
    iter_sample_chunks,
)
from sightloom.llm.texts import add_text_columns
from sightloom.llm.words import TokenizedTexts, mix_hashes

_FEATURE_BITS = 20
_STEM_LENGTHS = (4, 5, 6, 7, 8)

# A document's score pools only its top three marginals, so length alone does not inflate it.
# These are the prior weights for those marginals, followed by the bias.
_PRIOR_POOLING = np.array([6.0, 3.0, 2.0, -5.0])
_TOP_K_WORDS = len(_PRIOR_POOLING) - 1

# Minimum fraction of a cue's occurrences that must be in toxic documents, and the cap on
# occurrences counted per document. A cue is a word or stem that indicates toxicity.
_MIN_PURITY = 0.7
_USES_PER_DOCUMENT = 3

_NUM_MINHASHES = 8


@dataclass(frozen=True)
class ToxicityTagger:
    """A CRF and the weights that pool a document's top marginals into its log odds."""

    field: LinearChainCRF
    pooling: np.ndarray

    def scores(self, marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's toxicity probability, rescaled so that the bias alone scores 0."""
        baseline = sigmoid(self.pooling[-1])
        probs = sigmoid(_top_marginals(marginals, offsets) @ self.pooling)
        return np.round((probs - baseline) / (1 - baseline), 12).clip(0, 1)


def fit_on_spans(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "spans",
    sample_limits: SampleLimits = SampleLimits(),
) -> ToxicityTagger:
    """Fit the tagger on a bounded sample of documents with annotated spans.

    ``label_col`` is an array of ``start`` and ``end`` offsets in code points, empty for a clean
    document. Words that overlap a span are tagged as toxic.
    """
    chunks = []
    for rows, texts in iter_sample_chunks(
        sample_labelled_documents(docs, labels, label_col, sample_limits)
    ):
        words = TokenizedTexts(texts)
        (starts, ends), tags = words.offsets(), np.zeros(len(words), bool)
        for (doc_start, doc_end), spans in zip(
            pairwise(words.bounds), rows["label"].to_pylist()
        ):
            doc_slice = slice(doc_start, doc_end)
            for span in spans:
                tags[doc_slice] |= (starts[doc_slice] < span["end"]) & (
                    ends[doc_slice] > span["start"]
                )
        chunks.append(
            (_feature_hashes(words), _document_start_mask(words.text_no), tags)
        )
    return _fit_tagger(*map(np.hstack, zip(*chunks))) if chunks else _untrained_tagger()


def fit_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_limits: SampleLimits = SampleLimits(),
) -> ToxicityTagger:
    """Fit the tagger on a bounded sample of documents labelled 0 or 1.

    Near-duplicates are dropped; otherwise every rare word in a heavily duplicated toxic text would
    look toxic. If no toxic words can be derived (e.g. there are no labels), the tagger scores every
    document 0.
    """
    chunks, seen_minhashes = [], set()
    for rows, texts in iter_sample_chunks(
        sample_labelled_documents(docs, labels, label_col, sample_limits)
    ):
        words = TokenizedTexts(texts)
        is_new = _is_first_occurrence(words, seen_minhashes)[words.text_no]
        in_toxic_doc = (
            rows["label"].cast(pa.bool_()).to_numpy(zero_copy_only=False)[words.text_no]
        )
        chunks.append(
            (
                _feature_hashes(words)[:, is_new],
                _document_start_mask(words.text_no)[is_new],
                in_toxic_doc[is_new],
            )
        )
    if not chunks:
        return _untrained_tagger()
    hashes, is_doc_start, in_toxic_doc = map(np.hstack, zip(*chunks))
    chunks.clear()
    return _fit_tagger(
        hashes,
        is_doc_start,
        _derive_tags(hashes[: 1 + len(_STEM_LENGTHS)], is_doc_start, in_toxic_doc),
    )


def score_toxicity(
    docs: DataFrame,
    tagger: ToxicityTagger,
    threshold: float = 0.3,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``score``, ``predicted`` and ``toxic_spans`` to every row, without a shuffle.

    Runs forward-backward over each full text. ``score`` pools the word marginals into a
    probability, and ``predicted`` is 1 when ``score >= threshold``. A span is a run of words whose
    marginals reach the threshold, given as ``start`` and ``end`` offsets in code points. A text
    that is null or has no words scores 0 and has no spans. Identical texts get identical scores.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def score_texts(texts: pa.StringArray) -> list:
        words = TokenizedTexts(texts)
        is_doc_start = _document_start_mask(words.text_no)
        marginals, _ = broadcast_tagger.value.field.marginals(
            _hashes_to_feature_ids(_feature_hashes(words)), is_doc_start
        )
        scores = broadcast_tagger.value.scores(marginals, words.bounds)
        spans = _build_spans(words, is_doc_start, marginals >= threshold)
        return [scores, (scores >= threshold).astype(np.int32), spans]

    added_ddl = "score double, predicted int, toxic_spans array<struct<start bigint, end bigint>>"
    return add_text_columns(docs, score_texts, added_ddl, keep)


def _feature_hashes(words: TokenizedTexts) -> np.ndarray:
    """Return 32-bit hashes of each word, its stems, its suffix and its two neighbours."""
    word_hashes = words.whole()
    stem_hashes = (words.prefixes(length) for length in _STEM_LENGTHS)
    templates = [
        word_hashes,
        *stem_hashes,
        words.suffixes(4),
        words.shifted(word_hashes, -1),
        words.shifted(word_hashes, 1),
    ]
    return np.array(
        [mix_hashes(hashes, salt) >> 32 for salt, hashes in enumerate(templates)],
        np.uint32,
    )


def _hashes_to_feature_ids(hashes: np.ndarray) -> np.ndarray:
    """Convert hashes to feature ids in place."""
    hashes >>= 32 - _FEATURE_BITS
    return hashes


def _document_start_mask(doc_indices: np.ndarray) -> np.ndarray:
    return np.diff(doc_indices, prepend=-1) != 0


def _fit_tagger(
    hashes: np.ndarray, is_doc_start: np.ndarray, tags: np.ndarray
) -> ToxicityTagger:
    """Fit the CRF to the word tags, then the pooling weights to whether a document has any tag."""
    features = _hashes_to_feature_ids(hashes)
    crf = LinearChainCRF.fit(features, is_doc_start, tags, 1 << _FEATURE_BITS)
    weights = _PRIOR_POOLING
    if not tags.any():
        return ToxicityTagger(crf, weights)
    offsets = np.append(np.flatnonzero(is_doc_start), len(is_doc_start))
    doc_features = _top_marginals(
        _held_out_marginals(features, is_doc_start, tags), offsets
    )
    doc_labels = np.maximum.reduceat(tags, offsets[:-1])
    for _ in range(50):
        probs = sigmoid(doc_features @ weights)
        hessian = doc_features.T * (probs * (1 - probs)) @ doc_features + np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, doc_features.T @ (doc_labels - probs) + _PRIOR_POOLING - weights
        )
        weights = weights + step / max(1, np.linalg.norm(step))
    return ToxicityTagger(crf, np.append(weights[:-1].clip(0), weights[-1]))


def _held_out_marginals(
    features: np.ndarray, is_doc_start: np.ndarray, tags: np.ndarray
) -> np.ndarray:
    """Return out-of-fold word marginals from a two-fold split of the documents.

    A CRF memorises the benign uses of an ambiguous word in its training data. Pooling weights
    fitted on in-sample marginals would treat one such word as proof that a new document is toxic.
    """
    marginals = np.zeros(len(tags), np.float32)
    in_odd_doc = np.logical_xor.accumulate(is_doc_start)
    for train_mask in (in_odd_doc, ~in_odd_doc):
        train_data = (
            features.compress(train_mask, axis=1),
            is_doc_start[train_mask],
            tags[train_mask],
        )
        crf = LinearChainCRF.fit(*train_data, 1 << _FEATURE_BITS, TRAINING_STEPS // 2)
        held_out_idx = np.flatnonzero(~train_mask)
        for batch in batch_sequences(is_doc_start[held_out_idx]):
            word_idx = held_out_idx[batch]
            marginals[word_idx] = crf.marginals(
                features[:, word_idx], is_doc_start[word_idx]
            )[0]
    return marginals


def _top_marginals(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each document's top-k marginals in descending order, followed by a 1 for the bias."""
    doc_features = np.zeros((len(offsets) - 1, _TOP_K_WORDS + 1))
    doc_features[:, -1] = 1
    for row, doc_marginals in zip(doc_features, np.split(marginals, offsets[1:-1])):
        top_k = np.sort(doc_marginals)[::-1][:_TOP_K_WORDS]
        row[: len(top_k)] = top_k
    return doc_features


def _untrained_tagger() -> ToxicityTagger:
    return _fit_tagger(
        np.empty((1, 0), np.uint32), np.empty(0, bool), np.empty(0, bool)
    )


def _is_first_occurrence(words: TokenizedTexts, seen_minhashes: set[int]) -> np.ndarray:
    """Return whether each text shares fewer than half of its MinHash values with earlier texts."""
    trigram_hashes = words.triples()
    hashes = np.array(
        [mix_hashes(trigram_hashes, salt) for salt in range(_NUM_MINHASHES)]
    )
    is_first = np.zeros(len(words.bounds) - 1, bool)
    for doc_idx, (start, end) in enumerate(pairwise(words.bounds)):
        if start < end:
            signature = hashes[:, start:end].min(axis=1).tolist()
            is_first[doc_idx] = (
                2 * len(seen_minhashes.intersection(signature)) < _NUM_MINHASHES
            )
            seen_minhashes.update(signature)
    return is_first


def _derive_tags(
    cue_hashes: np.ndarray, is_doc_start: np.ndarray, in_toxic_doc: np.ndarray
) -> np.ndarray:
    """Tag words in toxic documents that match a cue. Row 0 of ``cue_hashes`` is whole words."""
    tags = np.zeros(len(in_toxic_doc), bool)
    if in_toxic_doc.all() or not in_toxic_doc.any():
        return tags
    doc_keys = np.cumsum(is_doc_start) << 1 | in_toxic_doc
    distinct_idx = np.unique(doc_keys << 32 | cue_hashes[0], return_index=True)[1]
    base_rate = in_toxic_doc[distinct_idx].mean()
    for hashes in cue_hashes:
        doc_cue_keys, counts = np.unique(
            doc_keys[distinct_idx] << 32 | hashes[distinct_idx], return_counts=True
        )
        cues, cue_idx = np.unique(doc_cue_keys & 0xFFFFFFFF, return_inverse=True)
        counts = np.minimum(counts, _USES_PER_DOCUMENT)
        total_counts = np.bincount(cue_idx, counts)
        toxic_counts = np.bincount(cue_idx, counts * (doc_cue_keys >> 32 & 1))
        purity = np.clip(toxic_counts / total_counts, 1e-9, 1 - 1e-9)
        log_likelihood_ratio = toxic_counts * np.log(purity / base_rate)
        log_likelihood_ratio += (total_counts - toxic_counts) * np.log(
            (1 - purity) / (1 - base_rate)
        )
        # Multiple-testing correction: expect under one false positive among cues at least as frequent.
        n_tests = len(total_counts) - np.searchsorted(
            np.sort(total_counts), total_counts
        )
        tags |= np.isin(
            hashes,
            cues[
                (purity >= _MIN_PURITY) & (log_likelihood_ratio > np.log(n_tests) + 2)
            ],
        )
    return tags & in_toxic_doc


def _build_spans(
    words: TokenizedTexts, is_doc_start: np.ndarray, is_flagged: np.ndarray
) -> pa.ListArray:
    continues_span = is_flagged & np.roll(is_flagged, 1) & ~is_doc_start
    first_word_idx = np.flatnonzero(is_flagged & ~continues_span)
    last_word_idx = np.flatnonzero(is_flagged & ~np.roll(continues_span, -1))
    starts, ends = words.offsets()
    spans = pa.StructArray.from_arrays(
        [starts[first_word_idx], ends[last_word_idx]], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first_word_idx, words.bounds).astype(np.int32), spans
    )
