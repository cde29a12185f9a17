"""DuckDB batch queries that define the expected final output of each streaming job."""

from sightloom.plans.chat.sql import GALLERY_REPLY_JOB, REQUESTS
from sightloom.plans.evaluation.sql import WEIGHTED_LOSSES

_COMMANDS = f"""(
    SELECT request_id, session_id, sent_at, links
    FROM ({GALLERY_REPLY_JOB}) JOIN {REQUESTS} USING (request_id)
    WHERE rule_id IS NOT NULL AND session_id IS NOT NULL AND sent_at IS NOT NULL
)"""

PERPLEXITY_MONITOR_STREAM = f"""
SELECT run_id, time_bucket(INTERVAL 10 MINUTES, logged_at) AS window_start, count(*) AS n,
    sum(weight) AS total_weight, exp(sum(loss * weight) / sum(weight)) AS perplexity
FROM {WEIGHTED_LOSSES}
WHERE logged_at IS NOT NULL
GROUP BY ALL
"""

CURRENT_SELECTION_STREAM = f"""
SELECT session_id, request_id, sent_at, links
FROM {_COMMANDS}
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY sent_at DESC, request_id DESC) = 1
"""

SELECTION_CHANGES_STREAM = f"""
SELECT *
FROM {_COMMANDS}
QUALIFY links IS DISTINCT FROM
    lag(links) OVER (PARTITION BY session_id ORDER BY sent_at, request_id)
"""

EMBEDDING_SCORE_STREAM = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, list_append(embedding::DOUBLE[], 1) AS inputs
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda v: isfinite(v))) = 64
), units AS (
    SELECT vec_id, row_no, row_name, list_dot_product(inputs, weights) AS logit,
        exp(logit - max(logit) OVER (PARTITION BY vec_id)) AS power
    FROM usable JOIN model_weights ON tensor = 'head'
), scored AS (
    SELECT vec_id, list(logit ORDER BY row_no) AS logits, list(score ORDER BY row_no) AS scores,
        first(row_no ORDER BY logit DESC, row_no)::INT AS class_id,
        first(row_name ORDER BY logit DESC, row_no) AS class_name
    FROM (SELECT *, power / sum(power) OVER (PARTITION BY vec_id) AS score FROM units)
    GROUP BY vec_id
)
SELECT vec_id, logits, scores, class_id, class_name FROM embeddings LEFT JOIN scored USING (vec_id)
"""
