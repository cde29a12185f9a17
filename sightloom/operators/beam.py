"""Batched beam search over the rows of a DataFrame.

Each step extends every partial caption with its most probable next tokens. Candidates that emit
the end token are added to the complete pool, and the rest replace the partial pool. Each pool keeps
its top candidates, ordered by score, then by the log probability before the last token, then by
lowest token ids. Partial captions are returned only if no caption was completed.

The decoder runs only on partial captions that can still enter their complete pool, and captions
that differ only in their last token share one row of decoder state.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, explode, struct

from sightloom.operators.arrow import extend, map_batches, to_matrix
from sightloom.operators.caption_models import Decoder
from sightloom.operators.ordering import top_n
from sightloom.session import pin

MIN_PROBABILITY = 1e-12

_IMAGE_BATCH_SIZE = 128
_CAPTION_SCHEMA = "rank_no int, token_ids array<bigint>, logprob double, score double"


@dataclass(frozen=True)
class BeamConfig:
    """Beam search settings. A complete caption scores ``logprob / length ** length_power``."""

    start_id: int
    end_id: int
    size: int = 4
    max_length: int = 20
    length_power: float = 0.0


def search_with_decoder(
    images: DataFrame, decoder: Decoder, beam: BeamConfig
) -> DataFrame:
    """Replace ``embedding`` with one row per caption: ``rank_no, token_ids, logprob, score``.

    Images are independent, so no shuffle is needed. Each task decodes its images in batches.
    """
    passthrough_cols = [column for column in images.columns if column != "embedding"]

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        for start in range(0, len(batch), _IMAGE_BATCH_SIZE):
            chunk = batch.slice(start, _IMAGE_BATCH_SIZE)
            rows, *captions = _flatten_pools(
                _beam_search(to_matrix(chunk["embedding"]), decoder, beam)
            )
            yield [*chunk.select(passthrough_cols).take(rows).columns, *captions]

    return map_batches(
        images, decode_batch, extend(images, passthrough_cols, _CAPTION_SCHEMA)
    )


def search_transitions(
    transitions: DataFrame, beam: BeamConfig, prefetch: int = 512
) -> DataFrame:
    """Generate captions for each context of a transition table ``context, prev_id, next_id, p``.

    The table may be of any size. For each context, only the successors of the ``prefetch`` tokens
    with the highest top-k probability mass are loaded up front. If the search reaches other tokens,
    their successors are joined in and the search is rerun, advancing at least one more step.
    """

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        for row in batch.to_pylist():
            decoder = _PartialTableDecoder(row["known"], beam)
            _, ranks, local_ids, *scores = _flatten_pools(
                _beam_search(np.zeros((1, 1)), decoder, decoder.beam)
            )
            if decoder.missed:
                yield [[row["context"]], [sorted(decoder.missed)], *[[None]] * 4]
            else:
                token_ids = [decoder.ids[indices] for indices in local_ids]
                yield [
                    [row["context"]] * len(local_ids),
                    [None] * len(local_ids),
                    ranks,
                    token_ids,
                    *scores,
                ]

    token_keys = ["context", "prev_id"]
    top_transitions = top_n(
        transitions, beam.size, [desc("p"), "next_id"], token_keys
    ).groupBy(*token_keys)
    successors = collect_list(struct("next_id", "p")).alias("successors")
    successors_df = pin(top_transitions.agg(successors, F.sum("p").alias("mass")))
    loaded_df = top_n(
        successors_df, prefetch, [desc("mass"), "prev_id"], ["context"]
    ).drop("rank_no")
    schema = extend(
        successors_df, ["context"], f"missed array<bigint>, {_CAPTION_SCHEMA}"
    )
    while True:
        entries = collect_list(struct("prev_id", "successors")).alias("known")
        results = pin(
            map_batches(loaded_df.groupBy("context").agg(entries), decode_batch, schema)
        )
        missing_df = results.select("context", explode("missed").alias("prev_id"))
        if missing_df.isEmpty():
            return results.drop("missed")
        loaded_df = pin(
            loaded_df.unionByName(missing_df.join(successors_df, token_keys, "left"))
        )


class _PartialTableDecoder:
    """A decoder over the loaded part of one context's transitions that records lookup misses.

    Token ids are remapped to dense indices in the same order, which preserves tie-breaking.
    """

    def __init__(self, entries: list[dict], beam: BeamConfig):
        self.successors = {
            entry["prev_id"]: entry["successors"] or () for entry in entries
        }
        next_ids = [
            successor["next_id"]
            for successors in self.successors.values()
            for successor in successors
        ]
        self.ids = np.unique([beam.start_id, beam.end_id, *next_ids])
        self.missed = set()
        start_id, end_id = self.ids.searchsorted([beam.start_id, beam.end_id])
        self.beam = replace(beam, start_id=start_id, end_id=end_id)

    def start(self, embeddings: np.ndarray) -> np.ndarray:
        return embeddings

    def step(
        self,
        state: np.ndarray,
        prev_ids: np.ndarray,
        parents: np.ndarray | slice = slice(None),
    ) -> tuple[np.ndarray, np.ndarray]:
        log_p = np.full((len(prev_ids), len(self.ids)), -np.inf)
        for row, token_id in enumerate(self.ids[prev_ids].tolist()):
            if token_id not in self.successors and prev_ids[row] != self.beam.end_id:
                self.missed.add(token_id)
            for successor in self.successors.get(token_id, ()):
                index = self.ids.searchsorted(successor["next_id"])
                log_p[row, index] = (
                    math.log(successor["p"]) if successor["p"] else -np.inf
                )
        return log_p, state[parents]


def _flatten_pools(pools: np.ndarray) -> tuple:
    """Return the pool's row index and the ``_CAPTION_SCHEMA`` columns for every caption."""
    rows, ranks = np.nonzero(pools["score"] > -np.inf)
    captions = pools[rows, ranks]
    ids = [
        tokens[:length].tolist()
        for tokens, length in zip(captions["tokens"], captions["length"])
    ]
    return rows, ranks, ids, captions["logprob"], captions["score"]


def _beam_search(
    embeddings: np.ndarray, decoder: Decoder, beam: BeamConfig
) -> np.ndarray:
    """Return a pool of captions for each image, best first. Empty slots score ``-inf``."""
    # Big-endian ids sort in the same order whether compared as bytes or as lists.
    fields = [("tokens", ">u4", (beam.max_length,)), ("length", int)]
    caption_dtype = np.dtype(
        fields + [(name, float) for name in ("logprob", "before", "score")]
    )
    image_idx = np.arange(len(embeddings))[:, None]

    def top_k_indices(pools: np.ndarray) -> np.ndarray:
        ids = np.ascontiguousarray(pools["tokens"], ">u4").view(
            f"S{4 * beam.max_length}"
        )[..., 0]
        return np.lexsort(
            (ids, -_quantise_scores(pools["before"]), -_quantise_scores(pools["score"]))
        )[:, : beam.size]

    partial, complete = np.zeros((2, len(embeddings), beam.size), caption_dtype)
    partial["tokens"][..., 0], partial["length"] = beam.start_id, 1
    partial["score"][:, 1:] = complete["score"] = -np.inf
    state = decoder.start(embeddings)
    state_rows = image_idx.repeat(beam.size, axis=1)
    active = partial["score"] > -np.inf
    for length in range(2, beam.max_length + 1):
        unique_rows, parents = np.unique(state_rows[active], return_inverse=True)
        state = state[unique_rows]
        log_p, state = decoder.step(
            state, partial["tokens"][active, length - 2], parents
        )
        next_ids = np.zeros((*active.shape, beam.size), int)
        next_log_p = np.full(next_ids.shape, -np.inf)
        next_ids[active], next_log_p[active] = _top_k_words(log_p, beam.size)
        state_rows[active] = np.arange(len(state))

        candidates = partial.repeat(beam.size, axis=1)
        candidates["tokens"][..., length - 1], candidates["length"] = (
            next_ids.reshape(candidates.shape),
            length,
        )
        candidates["before"] = candidates["score"]
        candidates["logprob"] = candidates["score"] + next_log_p.reshape(
            candidates.shape
        )
        finished = candidates["tokens"][..., length - 1] == beam.end_id

        candidates["score"] = np.where(
            finished, candidates["logprob"] / length**beam.length_power, -np.inf
        )
        complete = np.concatenate([complete, candidates], axis=1)
        complete = complete[image_idx, top_k_indices(complete)]
        candidates["score"] = np.where(finished, -np.inf, candidates["logprob"])
        selected = top_k_indices(candidates)
        partial = candidates[image_idx, selected]
        state_rows = state_rows[image_idx, selected // beam.size]

        upper_bound = partial["score"] / beam.max_length ** max(beam.length_power, 0)
        worst_score = complete["score"][:, -1:]
        active = (upper_bound > -np.inf) & (
            _quantise_scores(upper_bound) >= _quantise_scores(worst_score)
        )
        if not np.any((active & (upper_bound >= worst_score))[:, 0]):
            break
    return np.where(complete["score"][:, :1] > -np.inf, complete, partial)


def _quantise_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores to 38 bits so that equally likely captions tie despite floating-point error."""
    mantissas, exponents = np.frexp(scores)
    return np.ldexp(np.rint(np.ldexp(mantissas, 38)), exponents - 38)


def _top_k_words(log_p: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` token ids and log probabilities. Ties go to the lowest id."""
    log_p = np.where(log_p < math.log(MIN_PROBABILITY), -np.inf, log_p)
    rows = np.arange(len(log_p))
    top_ids = []
    top_log_p = []
    for _ in range(k):
        top_ids.append(log_p.argmax(axis=1))
        top_log_p.append(log_p[rows, top_ids[-1]])
        log_p[rows, top_ids[-1]] = -np.inf
    return np.column_stack(top_ids), np.column_stack(top_log_p)
