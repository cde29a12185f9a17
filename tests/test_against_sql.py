"""Queries that can be expressed in SQL return the same rows as DuckDB."""

import pytest

from sightloom.plans.captions import encoding
from sightloom.plans.captions import sql as captions_sql
from sightloom.plans.chat import language, replies
from sightloom.plans.chat import sql as chat_sql
from sightloom.plans.corpus import counts
from sightloom.plans.evaluation import checkpoints
from sightloom.plans.evaluation import sql as evaluation_sql
from sightloom.plans.numeric import regression
from sightloom.plans.numeric import sql as numeric_sql
from sightloom.plans.video import frames
from sightloom.plans.video import sql as video_sql
from tests.support import assert_rows

# (query, module with the reference SQL under the query's upper-cased name, result key columns)
QUERIES_WITH_LOOKUPS = [
    (encoding.caption_encode_decode, captions_sql, "entry_id caption_no"),
    (encoding.caption_word_vectors, captions_sql, "entry_id caption_no"),
    (language.entity_resolution, chat_sql, "request_id entity entity_value"),
    (language.intent_matching, chat_sql, "request_id"),
    (replies.image_tag_reply_job, chat_sql, "request_id"),
    (checkpoints.activation_histogram, evaluation_sql, "run_id global_step bin"),
    (regression.stopping_line_fit_job, numeric_sql, "file_path"),
    (frames.adjacent_frame_matches, video_sql, "video_id frame_no kp_no"),
]


def cases(query_specs):
    return pytest.mark.parametrize(
        ("query", "sql", "key"),
        [
            pytest.param(
                query, getattr(module, query.__name__.upper()), key, id=query.__name__
            )
            for query, module, key in query_specs
        ],
    )


@cases(QUERIES_WITH_LOOKUPS)
@pytest.mark.usefixtures("as_if_large")
def test_large_table_plan_matches_reference_sql(spark, tables, query, sql, key):
    assert_rows(query(spark, tables.dir), tables.sql(sql), *key.split())
