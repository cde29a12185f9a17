"""Extract parameters, intents and entities from logged requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, first, lit

from sightloom.operators.chat import match_intent, parse_requests, resolve_entities
from sightloom.plans.chat.replies import read_requests
from sightloom.session import new_scratch_dir
from sightloom.sources.tables import load, repartition_small_scan, table_path


def request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request and parameter, for arbitrary parameter names."""
    log_path = table_path(data_dir, "web_requests")
    output_path = new_scratch_dir(spark, "parameters")
    exploded_params = explode("parameters").alias("param_name", "param_value")
    requests = read_requests(spark, log_path, output_path, lit(True))
    return requests.select("request_id", exploded_params, "endpoint")


def intent_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each utterance to the intent with the most similar example phrase, or the fallback."""
    best_intent = match_intent(load(spark, data_dir, "agent_rules"))
    return (
        _load_utterances(spark, data_dir)
        .withColumn("best", best_intent)
        .select("request_id", "best.*")
    )


def entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the entity synonyms in each utterance to their canonical values."""
    return resolve_entities(
        _load_utterances(spark, data_dir), load(spark, data_dir, "agent_rules")
    )


def _load_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one utterance per request.

    Deduplication partitions the rows by ``request_id``, which a later aggregation reuses.
    """
    requests = parse_requests(
        repartition_small_scan(load(spark, data_dir, "web_requests"))
    )
    return (
        requests.groupBy("request_id")
        .agg(first("utterance").alias("utterance"))
        .dropna()
    )
