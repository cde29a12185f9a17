"""DuckDB reference SQL for the evaluation queries."""

_OUTPUTS = "(SELECT DISTINCT * REPLACE (logits::DOUBLE[] AS logits) FROM eval_outputs)"

_PREDICTIONS = f"""(
    SELECT *, (list_position(logits, list_max(logits)) - 1)::INT AS prediction
    FROM {_OUTPUTS}
    WHERE len(logits) = 10 AND len(list_filter(logits, lambda z: isfinite(z))) = 10
)"""

_SCORABLE = f"(SELECT * FROM {_PREDICTIONS} WHERE label BETWEEN 0 AND 9)"

WEIGHTED_LOSSES = f"""(
    SELECT *,
        ln(list_sum(list_transform(logits, lambda z: exp(z - list_max(logits)))))
            + (list_max(logits) - logits[label + 1]) AS loss
    FROM {_SCORABLE}
    WHERE isfinite(weight) AND weight > 0
)"""

_VALUES = f"""(
    SELECT * FROM (SELECT run_id, global_step, unnest(logits) AS v FROM {_OUTPUTS})
    WHERE isfinite(v)
)"""

CLASSIFICATION_METRICS = f"""
SELECT run_id, global_step, count(*) AS n, count(*) FILTER (prediction = label) AS n_correct,
    n_correct / n AS accuracy, (n - n_correct) / n AS error_rate, n_correct / n AS f_measure
FROM {_SCORABLE}
GROUP BY run_id, global_step
"""

CONFUSION_MATRIX = f"""
WITH newest AS (
    SELECT * FROM {_SCORABLE} QUALIFY global_step = max(global_step) OVER (PARTITION BY run_id)
), cells AS (
    SELECT run_id, (cell // 10)::INT AS label, (cell % 10)::INT AS prediction
    FROM (SELECT run_id, unnest(range(100)) AS cell FROM (SELECT DISTINCT run_id FROM newest))
)
SELECT run_id, label, prediction, count(output_id) AS n
FROM cells LEFT JOIN newest USING (run_id, label, prediction)
GROUP BY ALL
"""

EXAMPLE_VOTES = f"""
WITH ballots AS (
    SELECT run_id, global_step, example_id, count(*) AS n, list(prediction) AS choices
    FROM {_PREDICTIONS} GROUP BY ALL
), tallies AS (
    SELECT *,
        list_transform(range(10), lambda c: len(list_filter(choices, lambda p: p = c))) AS votes
    FROM ballots
)
SELECT run_id, global_step, example_id, n, list_transform(votes, lambda v: 100 * v / n) AS pct,
    (10 - list_position(list_reverse(votes), list_max(votes)))::INT AS winner
FROM tallies
"""

CHECKPOINT_PERPLEXITY = f"""
SELECT run_id, global_step, count(*) AS n, sum(weight) AS total_weight,
    sum(loss * weight) / sum(weight) AS cross_entropy, exp(cross_entropy) AS perplexity
FROM {WEIGHTED_LOSSES}
GROUP BY run_id, global_step
"""

CHECKPOINT_RETENTION = """
SELECT run_id, global_step,
    row_number() OVER (PARTITION BY run_id ORDER BY global_step DESC) AS recency,
    recency = 1 AS is_latest, recency = 1 AND global_step >= 5 AS to_evaluate,
    recency <= 5 AS to_keep
FROM (SELECT DISTINCT run_id, global_step FROM eval_outputs)
"""

ACTIVATION_SUMMARY = f"""
SELECT run_id, global_step, count(*) AS n, avg(v) AS mean, stddev_pop(v) AS stddev,
    min(v) AS min_value, max(v) AS max_value
FROM {_VALUES}
GROUP BY ALL
"""

ACTIVATION_HISTOGRAM = f"""
WITH binned AS (
    SELECT run_id, global_step, min(v) OVER own AS lo, max(v) OVER own AS hi,
        CASE WHEN hi = lo THEN 0 ELSE least(floor(30 * (v - lo) / (hi - lo)), 29) END::INT AS bin
    FROM {_VALUES}
    WINDOW own AS (PARTITION BY run_id, global_step)
)
SELECT run_id, global_step, bin, lo + bin * (hi - lo) / 30 AS bin_start,
    lo + (bin + 1) * (hi - lo) / 30 AS bin_end, count(*) AS n
FROM binned
GROUP BY ALL
"""
