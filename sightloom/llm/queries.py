"""Queries that run each operator over a full standard table with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from sightloom.llm import (
    host_rules,
    language_model,
    neighbours,
    ordinal,
    packing,
    pieces,
    pii,
    simhash,
    token_store,
    toxicity,
)
from sightloom.llm.pii_candidates import BASE_KINDS
from sightloom.llm.pii_examples import generate_synthetic_examples
from sightloom.llm.tokens import get_tokenizer_path
from sightloom.session import new_scratch_dir
from sightloom.sources import storage
from sightloom.sources.tables import repartition_small_scan, table_path

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the table ``name`` from ``data_dir``."""
    return spark.read.parquet(storage.escape_glob(table_path(data_dir, name)))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it across all cores if it has few files."""
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` of ``n_folds``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def grammar_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids and read back each document's range and checksum."""
    store_dir = new_scratch_dir(spark, "token-store")
    docs = read_corpus_table(spark, data_dir, "documents")
    token_store.write_token_store(
        docs, store_dir, get_tokenizer_path(WORD_VOCABULARY_FILE), end_id=1
    )
    return token_store.read_documents(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans, holding out a quarter of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    tagger = toxicity.fit_on_documents(docs, train_labels)
    flagged_docs = docs.withColumn("held_out", held_out)
    return toxicity.score_toxicity(flagged_docs, tagger, keep=["doc_id", "held_out"])


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability, holding out a fifth of the corpus from training."""
    held_out = in_fold(1, 5)
    train_docs = read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    model = language_model.fit_language_model(train_docs)
    flagged_docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    return language_model.score_documents(
        flagged_docs, model, keep=["doc_id", "held_out"]
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, k=10)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_documents(spark, data_dir)
    model_path = get_tokenizer_path(PIECE_MODEL_FILE)
    return pieces.encode_pieces(
        docs, model_path, round_trip=True, keep=["doc_id"]
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 4,096 tokens."""
    return packing.pack_documents(
        docs, get_tokenizer_path(WORD_VOCABULARY_FILE), end_id=2, capacity=4096
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing.explode_pieces(
        build_training_sequences(read_corpus_table(spark, data_dir, "documents"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and document and host keep flags."""
    return host_rules.apply_quality_rules(
        read_documents(spark, data_dir), keep=["doc_id"]
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is likely to be at least grade 1.

    The ``quality`` and ``toxic`` labels map to three grades: 0 for low quality, 1 for good quality
    but toxic, and 2 for good quality and non-toxic. A quarter of the labels is held out of training.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, 2 - col("toxic"))
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = ordinal.fit_ordinal(docs, train_labels.withColumn("grade", grade))
    flagged_docs = docs.withColumn("held_out", held_out)
    return ordinal.grade_documents(
        flagged_docs, model, min_grade=1, keep=["doc_id", "held_out"]
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, plus base span counts and digest."""

    def format_spans(column_name: str) -> Column:
        formatted = transform(
            column_name, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    model = pii.fit_pii_model(generate_synthetic_examples(spark))
    return pii.find_pii(read_documents(spark, data_dir), model, keep=["doc_id"]).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
