"""Document- and host-level quality filters, implemented entirely in Spark SQL.

If most of a host's pages fail the rules, its remaining pages are rejected too. Raw failure rates
could reject a host for a single bad page, so each rate is shrunk towards the corpus-wide rate using
a beta prior fitted to all hosts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from sightloom.functions.common import bind_once
from sightloom.llm.texts import passthrough_columns, named
from sightloom.operators.joins import lookup_join
from sightloom.session import pin

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_OUTPUT_COLUMNS = (
    *METRIC_COLUMNS,
    "base_failed",
    "kept",
    "failed_rules",
    "host",
    "host_rate",
    "host_kept",
)

# Minimum and maximum strength of the prior, as an equivalent number of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. Ratios are given as percentages."""

    min_words: int = 50
    max_repeat_words: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_lines: int = 50
    max_host_failures: int = 50

    def broken(self) -> dict[str, Column]:
        """Map each document rule's name to its failure condition on the metric columns."""
        n_words = col("n_words")
        n_symbols = col("n_symbols")
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * col("n_repeat_words")
            > self.max_repeat_words * n_words,
            "symbols": 100 * n_symbols > self.max_symbols_per_100_words * n_words,
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_dup_lines * col("n_lines"),
        }


def extract_host(source: Column) -> Column:
    """Extract a URL's lowercase domain without ``www.``. A bare name is treated as the host."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/:?#]*)"
    return nullif(regexp_extract(lower(trim(source)), pattern, 1), lit(""))


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    source: str = "source",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add text metrics and document- and host-level rule results to every document.

    Besides ``METRIC_COLUMNS``, each row gets ``failed_rules``; ``base_failed``, true if the text is
    too short or too repetitive; ``host``, with its smoothed ``host_rate`` and ``host_kept``; and
    ``kept``, true if the document passes every rule and its host is kept. A value exactly at a
    threshold passes.

    A null or empty text has no words and is too short. A row with a null or blank ``source`` has no
    host, so only the document rules apply. Duplicate rows each count towards their host's rate.
    Metrics are computed once on the full text, without truncation. Empty input gives empty output.
    """
    passthrough_cols = passthrough_columns(docs, keep, _OUTPUT_COLUMNS)
    input_df = docs.select(
        struct(*map(named, passthrough_cols)).alias("row"),
        extract_host(named(source).cast("string")).alias("host"),
        coalesce("text", lit("")).alias("text"),
    )
    violations = rules.broken()
    failed_rules = array_compact(
        array(*(when(condition, name) for name, condition in violations.items()))
    )
    evaluated_df = pin(_compute_text_metrics(input_df)).withColumns(
        {
            "failed_rules": failed_rules,
            "base_failed": violations["too_short"] | violations["repeated_words"],
        }
    )
    host_results_df = evaluate_hosts(evaluated_df, rules).select(
        "host", "host_rate", "host_kept"
    )
    return (
        lookup_join(evaluated_df, host_results_df, ["host"], "left")
        .withColumn("host_kept", coalesce("host_kept", lit(True)))
        .withColumn("kept", col("host_kept") & (F.size("failed_rules") == 0))
        .select("row.*", *_OUTPUT_COLUMNS)
    )


def evaluate_hosts(
    evaluated_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into counts, a smoothed failure rate and a keep flag."""
    host_counts_df = pin(
        evaluated_df.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("n_docs"),
            count_if(F.size("failed_rules") > 0).alias("n_failed"),
        )
    )
    alpha, beta = fit_beta_prior(host_counts_df)
    failure_rate = (col("n_failed") + alpha) / (col("n_docs") + (alpha + beta))
    is_kept = 100 * failure_rate <= rules.max_host_failures
    return host_counts_df.withColumns({"host_rate": failure_rate, "host_kept": is_kept})


def fit_beta_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta prior on host failure rates using Kleinman's method of moments.

    Returns ``(alpha, beta)``. The greater the overdispersion between hosts, the weaker the prior.
    """
    size = col("n_docs").cast("double")
    failures = col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, squared_sizes, weighted_squared_rates = (
        host_counts_df.agg(
            count("*"),
            F.sum(size),
            F.sum(failures),
            F.sum(size * size),
            F.sum(failures * failures / size),
        ).first()
    )
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    mean = n_failed / n_docs if n_hosts else 0.0
    strength = max_strength
    if n_docs and 1 < n_hosts < n_docs and 0 < mean < 1:
        overdispersion = (weighted_squared_rates - n_docs * mean**2) / (
            mean * (1 - mean)
        ) - (n_hosts - 1)
        if overdispersion > 0:
            max_overdispersion = n_docs - squared_sizes / n_docs - (n_hosts - 1)
            strength = min(
                max(max_overdispersion / overdispersion - 1, min_strength), max_strength
            )
    return mean * strength, (1 - mean) * strength


def _compute_text_metrics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its metric columns, using only per-row expressions to avoid a shuffle."""
    words, lines = col("words"), col("lines")
    temp_cols = {
        "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
        "lines": F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    metrics = {
        "n_words": F.size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    metrics = {name: metric.cast("bigint") for name, metric in metrics.items()}
    return df.withColumns(temp_cols).withColumns(metrics).drop("text", *temp_cols)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once."""

    def get_trigram(position: Column) -> list[Column]:
        return [get(words, position + offset) for offset in range(3)]

    def decode_key(key: Column) -> Column:
        position = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(position)).alias("words"), position.alias("at")
        )

    # Sort packed (hash, position) keys so only trigrams with equal hashes are compared as strings.
    keys = transform(
        F.slice(words, 1, greatest(F.size(words) - 2, lit(0))),
        lambda _, i: shiftleft(F.hash(*get_trigram(i)).cast("bigint"), 32) + i,
    )
    candidates = transform(
        _filter_duplicated(keys, lambda key: shiftright(key, 32)), decode_key
    )
    starts = _filter_duplicated(candidates, lambda candidate: candidate["words"])["at"]
    covered_positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return F.size(array_distinct(covered_positions))


def _filter_duplicated(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` is not unique. Items must sort by that key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return bind_once(sort_array(items), filter_adjacent_duplicates)
