"""Tests that compare the caption jobs with per-caption reference implementations."""

import math
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pytest
from sightloom.plans.captions import next_word
from sightloom.sources.tables import load
from tests import brute_force
from tests.support import (
    assert_rows,
    group,
    rows,
)

CAPTION_KEY = ("entry_id", "caption_no")


class Corpus:
    """Reference corpus: entries with their splits, the vocabulary, and captions with an image."""

    def __init__(self, tables):
        self.entries = sorted(
            tables.rows("caption_entries"), key=itemgetter("entry_id")
        )
        n, captions = len(self.entries), []
        for position, entry in enumerate(self.entries):
            split_index = (position >= 17 * n // 20) + (position >= 9 * n // 10)
            entry["split"] = ("train", "val", "test")[split_index]
            entry["context"] = next(
                iter(tables.head_scores.get(entry["filename"], [None]))
            )
            for caption_no, sentence in enumerate(entry["sentences"] or []):
                if sentence and sentence["raw"] is not None:
                    tokens = brute_force.tokens(sentence["raw"])
                    captions.append(
                        {**entry, "caption_no": caption_no, "tokens": tokens}
                    )
        counts = Counter(
            t for c in captions if c["split"] == "train" for t in c["tokens"]
        )
        ranked = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
        self.counts = {word: count for word, count in ranked if count > 1}
        self.words = [*self.counts, "<UNK>"]
        ids = {word: word_id for word_id, word in enumerate(self.words)}
        self.captions = [
            {
                **caption,
                "token_ids": [
                    ids.get(token, ids["<UNK>"]) for token in caption["tokens"]
                ],
            }
            for caption in captions
            if caption["context"]
        ]
        self.pairs = defaultdict(Counter)
        for caption in group(self.captions, "split")["train"]:
            for prev_id, next_id in pairwise(caption["token_ids"]):
                self.pairs[caption["context"], prev_id][next_id] += 1

    def probability(self, context, prev_id, next_id):
        next_counts = self.pairs.get((context, prev_id), Counter())
        return (next_counts[next_id] + 1) / (next_counts.total() + len(self.words))


@pytest.fixture(scope="module")
def corpus(tables):
    return Corpus(tables)


def load_supplied_model(tables):
    """Return the vocabulary and a function from (image path, previous ID) to next-word probabilities."""
    (vectors, words), (decoder, _) = tables.tensor("word_vectors"), tables.tensor(
        "decoder"
    )

    @cache
    def next_word_probs(path, prev_id):
        logits = brute_force.layer(
            decoder, [*vectors[prev_id], *tables.embeddings[path]]
        )
        return dict(enumerate(brute_force.softmax(logits).tolist()))

    return words, next_word_probs


def select_fields(row, *names):
    return {name: row[name] for name in names}


def test_bigram_model_matches_reference(spark, tables, corpus):
    expected = [
        {
            "context": c,
            "prev_id": a,
            "next_id": b,
            "n": n,
            "p": corpus.probability(c, a, b),
        }
        for (c, a), next_counts in corpus.pairs.items()
        for b, n in next_counts.items()
    ]
    actual = next_word.next_word_model(spark, tables.dir)
    assert_rows(actual, expected, "context", "prev_id", "next_id")


def test_bigram_model_scores_held_out_captions(spark, tables, corpus):
    def score(caption):
        bigrams = list(pairwise(caption["token_ids"]))
        loss = -sum(
            math.log(corpus.probability(caption["context"], *bigram))
            for bigram in bigrams
        )
        metrics = {
            "n_targets": len(bigrams),
            "loss": loss,
            "perplexity": math.exp(loss / len(bigrams)),
        }
        return {**select_fields(caption, *CAPTION_KEY, "split", "context"), **metrics}

    expected = [
        score(caption) for caption in corpus.captions if caption["split"] != "train"
    ]
    assert_rows(
        next_word.next_word_perplexity(spark, tables.dir), expected, *CAPTION_KEY
    )


def test_bigram_model_captions_test_images(spark, tables, corpus):
    start = corpus.words.index("<S>")
    end = corpus.words.index("</S>")

    def generate_caption(entry):
        def next_word_probs(prev_id):
            observed = corpus.pairs.get((entry["context"], prev_id), ())
            allowed = (
                next_id for next_id in observed if (prev_id, next_id) != (start, end)
            )
            return {
                next_id: corpus.probability(entry["context"], prev_id, next_id)
                for next_id in allowed
            }

        ids, logprob, _ = next(
            iter(brute_force.beam_search(next_word_probs, start, end)), [None] * 3
        )
        sentence = ids and " ".join(corpus.words[id_] for id_ in ids[1:-1])
        return {
            **select_fields(entry, "entry_id", "context"),
            "sentence": sentence,
            "logprob": logprob,
        }

    expected = [
        generate_caption(e)
        for e in corpus.entries
        if e["split"] == "test" and e["context"]
    ]
    assert_rows(next_word.next_word_captions(spark, tables.dir), expected, "entry_id")


def test_bigram_model_returns_null_sentences_without_training_captions(
    spark, tables, tmp_path
):
    entries = [
        {"entry_id": n, "filename": next(iter(tables.pictures))} for n in range(10)
    ]
    uncaptioned = tables.replace(tmp_path, caption_entries=entries)
    [row] = next_word.next_word_captions(spark, uncaptioned.dir).collect()
    assert (row.entry_id, row.sentence, row.logprob) == (9, None, None)


class CheckpointModel:
    """Reference LSTM for a run's latest checkpoint, predicting each word from the full prefix."""

    def __init__(self, tables, checkpoint_rows):
        self.step = max(row["global_step"] for row in checkpoint_rows)
        latest_rows = sorted(
            group(checkpoint_rows, "global_step")[self.step], key=itemgetter("row_no")
        )
        tensors = group(latest_rows, "tensor")
        self.embeddings = tables.embeddings
        self.layers = {
            name: np.array([row["weights"] for row in tensor_rows])
            for name, tensor_rows in tensors.items()
        }
        self.words = [row["row_name"] for row in tensors["words"]]
        self.state = cache(self.state)

    def state(self, path, ids):
        if ids:
            (cell, hidden), inputs = (
                self.state(path, ids[:-1]),
                self.layers["words"][ids[-1]],
            )
        else:
            inputs = brute_force.layer(self.layers["picture"], self.embeddings[path])
            cell = hidden = np.zeros_like(inputs)
        gates = ("input_gate", "candidate", "forget_gate", "output_gate")
        i, j, f, o = (
            brute_force.layer(self.layers[gate], np.append(inputs, hidden))
            for gate in gates
        )
        cell = cell / (1 + np.exp(-f - 1)) + np.tanh(j) / (1 + np.exp(-i))
        return cell, np.tanh(cell) / (1 + np.exp(-o))

    def next_words(self, path, ids):
        logits = brute_force.layer(self.layers["logits"], self.state(path, ids)[1])
        return dict(enumerate(brute_force.softmax(logits).tolist()))


@pytest.fixture(scope="module")
def saved_models(tables):
    runs = group(tables.rows("caption_checkpoints"), "run_name")
    return {
        name: CheckpointModel(tables, checkpoint_rows)
        for name, checkpoint_rows in runs.items()
    }
