"""Test queries on the standard tables against libraries, Python references and held-out labels."""

import zlib
from hashlib import sha256
from operator import itemgetter

import numpy as np
import pyarrow.parquet as pq
import pytest

from sightloom.llm import queries
from tests.llm.test_host_rules import reference_measures
from tests.llm.test_language_model import get_baseline_metrics, reference_baseline
from tests.llm.test_neighbours import brute_force_knn, compute_recall
from tests.llm.test_pii import PATTERNS, reference_pii_spans
from tests.llm.test_simhash import reference_connected_components, reference_simhash
from tests.support import assert_rows, group, index_by, rows, share


def read_column(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_column(data_dir, "documents", "text")


@pytest.fixture(scope="module")
def encoded(texts, word_ids):
    return {doc_id: word_ids(text) for doc_id, text in texts.items()}


@pytest.fixture
def per_document(spark, data_dir, texts):
    def run_query(query):
        result = index_by(rows(query(spark, data_dir)), "doc_id")
        assert result.keys() == texts.keys()
        return result

    return run_query


def test_token_store(spark, data_dir, encoded):
    offsets = np.cumsum([0] + [len(ids) + 1 for ids in encoded.values()])
    expected = [
        dict(
            doc_id=doc_id,
            start=start,
            n_tokens=len(ids) + 1,
            ids_crc32=zlib.crc32(pack_token_ids([*ids, 1])),
        )
        for start, (doc_id, ids) in zip(offsets, encoded.items())
    ]
    assert_rows(queries.grammar_token_store(spark, data_dir), expected, "doc_id")


def test_packed_pieces(spark, data_dir, encoded):
    pieces = rows(queries.packed_pieces(spark, data_dir))
    by_document = group(sorted(pieces, key=itemgetter("start")), "doc_id")
    for doc_id, ids in encoded.items():
        ids, start = [*ids, 2], 0
        for piece in by_document[doc_id]:
            assert (piece["start"], piece["doc_tokens"]) == (start, len(ids))
            assert piece["ids_crc32"] == zlib.crc32(
                pack_token_ids(ids[start : start + piece["length"]])
            )
            start += piece["length"]
        assert start == len(ids)
    sizes = [
        sum(piece["length"] for piece in sequence)
        for sequence in group(pieces, "sequence_id").values()
    ]
    assert max(sizes) <= 4096
    assert sum(4096 - size for size in sizes if size.bit_count() > 1) < 0.01 * sum(
        sizes
    )


def test_piece_round_trip(per_document, texts, piece_library):
    for doc_id, row in per_document(queries.piece_round_trip).items():
        ids = piece_library.encode(texts[doc_id] or "", add_bos=True, add_eos=True)
        digests = [
            sha256(data).hexdigest()
            for data in (pack_token_ids(ids), piece_library.decode(ids).encode())
        ]
        assert list(row.values()) == [doc_id, len(ids), *digests]


def test_simhash_groups(per_document, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = reference_connected_components(fingerprints, 4)
    for doc_id, row in per_document(queries.simhash_groups).items():
        assert (row["fingerprint"], row["component_id"]) == (
            f"{fingerprints[doc_id]:016x}",
            components[doc_id],
        )


def test_language_model_scores(per_document, texts):
    baseline = reference_baseline(
        text for doc_id, text in texts.items() if assign_fold(doc_id, 5) != 1
    )
    scored = per_document(queries.language_model_scores)
    for doc_id, row in scored.items():
        assert row["held_out"] == (assign_fold(doc_id, 5) == 1) and row["score"] < 0
        assert get_baseline_metrics(row) == baseline(texts[doc_id])
    assert (
        np.median([row["bits_per_byte"] for row in scored.values() if row["held_out"]])
        < 2.6
    )


def test_nearest_embeddings(spark, data_dir):
    vectors = read_column(data_dir, "embeddings", "embedding")
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert (
        compute_recall(rows(queries.nearest_embeddings(spark, data_dir)), expected)
        >= 0.95
    )


def test_quality_verdicts(per_document, data_dir, texts):
    results = per_document(queries.quality_verdicts)
    assert all(
        reference_measures(texts[doc_id]).items() <= row.items()
        for doc_id, row in results.items()
    )
    for doc_id, quality in read_column(data_dir, "labels", "quality").items():
        assert results[doc_id]["kept"] == (
            quality and not results[doc_id]["base_failed"]
        )


@pytest.mark.parametrize(
    ("query", "label", "verdict", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", "predicted", 0.92),
        (queries.quality_grades, "quality", "kept", 0.97),
    ],
)
def test_classifier_accuracy_on_held_out_labels(
    per_document, data_dir, query, label, verdict, accuracy
):
    scored = per_document(query)
    labels = read_column(data_dir, "labels", label)
    assert all(
        row["held_out"] == (assign_fold(doc_id, 4) == 2)
        for doc_id, row in scored.items()
    )
    held_out_ids = [doc_id for doc_id in labels if assign_fold(doc_id, 4) == 2]
    assert (
        share(scored[doc_id][verdict] == labels[doc_id] for doc_id in held_out_ids)
        >= accuracy
    )


def test_personal_data_spans(per_document, texts):
    for doc_id, row in per_document(queries.personal_data_spans).items():
        expected = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_pii_spans(texts[doc_id])
        ]
        assert row["base_sha256"] == sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in row["spans"].split(",") if span in expected
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(s.startswith(kind) for s in expected)
            for kind in PATTERNS
        )
