"""Chat request parsing, rule-based routing, intent matching and entity extraction."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    col,
    count_distinct,
    explode,
    flatten,
    get,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from sightloom.functions.common import bind_once, complex_literal
from sightloom.functions.requests import parse_body
from sightloom.functions.text import words
from sightloom.operators.joins import (
    MAX_LITERAL_BYTES,
    collect_small_table,
    lookup_join,
)

FALLBACK_INTENT = "fallback"

_RULES_SCHEMA = (
    "array<struct<rule_id bigint, rule_name string, rule_value string,"
    " entries array<string>, reply string>>"
)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``is_json``, ``utterance`` and ``parameters`` to a batch or streaming DataFrame."""
    parsed = requests.withColumn("parsed", parse_body("body"))
    return parsed.select(
        *requests.columns, isnotnull("parsed").alias("is_json"), "parsed.*"
    )


def match_gallery_rule(rules: DataFrame) -> Column:
    """Return the first gallery rule that matches a row's ``parameters`` as a struct, or null.

    The rules are inlined as a literal, so routing needs no join and works on any stream.
    """
    gallery_rules = rules.filter(col("kind") == "gallery")
    table = collect_small_table(
        gallery_rules, "the set of gallery rules", MAX_LITERAL_BYTES
    )
    sorted_rules = complex_literal(table.sort_by("rule_id").to_pylist(), _RULES_SCHEMA)

    def find_first_match(params: Column) -> Column:
        matches = F.filter(
            sorted_rules, lambda rule: params[rule["rule_name"]] == rule["rule_value"]
        )
        return get(matches, 0)

    return bind_once("parameters", find_first_match)


def match_intent(rules: DataFrame, min_score: float = 0.2) -> Column:
    """Return ``struct<intent, score>`` for ``utterance`` by Jaccard similarity to example phrases.

    An inverted index from words to phrases is inlined as a literal, so an utterance is compared
    only with phrases that share a word with it, and no join or shuffle is needed.
    """
    examples = rules.filter(col("kind") == "intent").withColumn(
        "phrase", explode("entries")
    )
    examples = examples.select(
        "rule_id", "rule_name", _distinct_words("phrase").alias("words")
    )
    table = collect_small_table(
        examples, "the set of example phrases", MAX_LITERAL_BYTES
    )
    phrases = table.sort_by("rule_id").to_pylist()
    phrase_ids_by_word = defaultdict(list)
    for phrase_id, phrase in enumerate(phrases):
        for word in phrase["words"]:
            phrase_ids_by_word[word].append(phrase_id)
    inverted_index = complex_literal(phrase_ids_by_word, "map<string, array<int>>")
    phrase_sizes = complex_literal(
        [len(phrase["words"]) for phrase in phrases], "array<int>"
    )
    intents = complex_literal(
        [phrase["rule_name"] for phrase in phrases], "array<string>"
    )

    def find_best_phrase(tokens: Column) -> Column:
        def select_top_hit(hits: Column) -> Column:
            def score_phrase(phrase_id: Column) -> Column:
                overlap = size(hits) - size(array_remove(hits, phrase_id))
                score = overlap / (size(tokens) + phrase_sizes[phrase_id] - overlap)
                return struct(score.alias("score"), (-phrase_id).alias("earliness"))

            return array_max(transform(array_distinct(hits), score_phrase))

        hits = transform(tokens, lambda word: coalesce(inverted_index[word], array()))
        return bind_once(flatten(hits), select_top_hit)

    def resolve_intent(best: Column) -> Column:
        intent = when(best["score"] >= min_score, intents[-best["earliness"]])
        score = coalesce(best["score"], lit(0.0))
        return struct(
            intent.otherwise(FALLBACK_INTENT).alias("intent"), score.alias("score")
        )

    return bind_once(
        bind_once(_distinct_words("utterance"), find_best_phrase), resolve_intent
    )


def _distinct_words(text_col: str) -> Column:
    return array_distinct(words(text_col))


def resolve_entities(utterances: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the entity values in each utterance, with their mention count and first position.

    Utterances are split into n-grams up to the length of the longest synonym. These are joined to
    the synonyms on their first word, then filtered to those that start with the whole synonym.
    """
    synonyms = (
        rules.filter((col("kind") == "entity") & col("rule_value").isNotNull())
        .select(
            col("rule_name").alias("entity"),
            col("rule_value").alias("entity_value"),
            explode(array_distinct(transform("entries", words))).alias("synonym"),
        )
        .withColumn("word", get("synonym", 0))
    )
    max_synonym_length = synonyms.agg(F.max(size("synonym"))).collect()[0][0] or 1

    def build_ngrams(tokens: Column) -> Column:
        return transform(
            tokens, lambda _, i: F.slice(tokens, i + 1, max_synonym_length)
        )

    ngrams = utterances.select(
        "request_id",
        posexplode(bind_once(words("utterance"), build_ngrams)).alias(
            "place", "stretch"
        ),
    )
    return (
        lookup_join(ngrams.withColumn("word", col("stretch")[0]), synonyms, ["word"])
        .filter(F.slice("stretch", 1, size("synonym")) == col("synonym"))
        .groupBy("request_id", "entity", "entity_value")
        .agg(
            count_distinct("place").cast("int").alias("mentions"),
            F.min("place").alias("first_word"),
        )
    )
