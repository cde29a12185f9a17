"""Tests that annotation operators preserve all rows and columns of edge-case inputs."""

from collections import Counter

import pytest
from pyspark.sql.functions import array, lit, repeat

from sightloom.llm import host_rules, language_model, ordinal, pieces, pii, toxicity
from sightloom.llm.pii_examples import generate_synthetic_examples
from sightloom.llm.queries import PIECE_MODEL_FILE
from sightloom.llm.simhash import with_fingerprints
from sightloom.llm.texts import BATCH_BYTES, map_texts
from sightloom.llm.tokens import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_partitioned_df


def empty_labels(docs):
    return make_partitioned_df(
        docs.sparkSession, [], "doc_id bigint, toxic int, grade int"
    )


def score_toxicity(docs):
    return toxicity.score_toxicity(
        docs, toxicity.fit_on_documents(docs, empty_labels(docs))
    )


def score_documents(docs):
    return language_model.score_documents(
        docs, language_model.fit_language_model(docs, 12)
    )


def grade_documents(docs):
    return ordinal.grade_documents(
        docs, ordinal.fit_ordinal(docs, empty_labels(docs)), 1
    )


def encode_pieces(docs):
    return pieces.encode_pieces(docs, get_tokenizer_path(PIECE_MODEL_FILE))


def find_pii(docs):
    return pii.find_pii(
        docs, pii.fit_pii_model(generate_synthetic_examples(docs.sparkSession, 100))
    )


# Maps each operator to one of its output columns.
OPERATORS = {
    score_toxicity: "score",
    score_documents: "score",
    grade_documents: "kept",
    encode_pieces: "n_tokens",
    find_pii: "spans",
    with_fingerprints: "fingerprint",
    host_rules.apply_quality_rules: "kept",
}


@pytest.mark.parametrize("operator", OPERATORS)
@pytest.mark.parametrize(
    "docs", [[], [*EDGE_CASE_DOCUMENTS, *[(None, "twice")] * 2]], ids=["empty", "odd"]
)
def test_preserves_rows_and_passthrough_columns(spark, operator, docs):
    extra_columns = {
        "source": lit(None),
        "a.b `c`": lit(1),
        "row": array(lit(2)),
        "_0": lit(3),
    }
    input_df = make_partitioned_df(spark, docs).withColumns(extra_columns)
    output_col = OPERATORS[operator]
    result_df = operator(input_df.withColumn(output_col.upper(), lit("replaced")))
    assert (
        result_df.columns[:6] == input_df.columns
        and output_col.upper() not in result_df.columns
    )
    actual = result_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(docs)
    assert all(row[2:6] == (None, 1, [2], 3) for row in actual)
    assert all(row[output_col] not in (None, "replaced") for row in actual)


def test_invalid_utf8_is_treated_as_replacement_characters(spark):
    # The first text is deliberately invalid UTF-8.
    docs = spark.sql("select explode(array(cast(x'61ff' as string), 'a�')) as text")
    first, second = with_fingerprints(docs, keep=[]).collect()
    assert first == second


def test_map_texts_limits_batch_size_for_long_texts(spark):
    def measure_batches(batches):
        return (([len(batch)], [batch.nbytes]) for batch in batches)

    docs = spark.range(3000, numPartitions=1).select(
        repeat(lit("word "), 2000).alias("text")
    )
    row_counts, byte_sizes = zip(
        *map_texts(docs, measure_batches, "n bigint, size bigint").collect()
    )
    assert sum(row_counts) == 3000 and max(byte_sizes) < 1.1 * BATCH_BYTES
