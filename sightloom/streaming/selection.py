"""Streaming jobs that track the images selected in each chat session.

A command is a gallery request that matches a rule. Commands within a session are ordered by event
time (``sent_at``) and then by ``request_id``, regardless of how late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit, struct

from sightloom.operators.chat import match_gallery_rule, parse_requests
from sightloom.operators.joins import lookup_join, union_all
from sightloom.operators.ordering import with_row_index, with_lag_columns
from sightloom.session import pin, new_scratch_dir
from sightloom.sources.keyed_table import KeyedTable, hash_partitioner
from sightloom.sources.tables import has_low_parallelism, read_table, table_paths
from sightloom.streaming.runner import TriggerConfig

_ORDER_COLUMNS = ("sent_at", "request_id")


def selection_table(output_path: str) -> KeyedTable:
    """Return the table that stores the latest command for each session."""
    schema = "session_id string, request_id bigint, sent_at timestamp_ntz, links array<string>"
    return KeyedTable(f"{output_path}/selections", schema, ("session_id",))


def command_table(output_path: str) -> KeyedTable:
    """Return the table of all commands and their selection-change flags, bucketed by session."""
    schema = (
        "request_id bigint, session_id string, sent_at timestamp_ntz, links array<string>,"
        " is_change boolean"
    )
    return KeyedTable(
        f"{output_path}/commands",
        schema,
        ("request_id",),
        bucket=hash_partitioner("session_id"),
    )


def track_selections(
    spark: SparkSession,
    requests_path: str,
    rules_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each session's current selection, keeping one state row per session."""
    latest_df = _latest_per_session(
        _read_command_stream(spark, requests_path, rules_path, pace)
    )
    table = selection_table(output_path)
    writer = latest_df.writeStream.outputMode("update")
    pace.run(
        writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df)), output_path
    )
    return table.read(spark)


def track_selection_changes(
    spark: SparkSession,
    requests_path: str,
    rules_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track the commands whose images differ from those of the session's previous command.

    A late-arriving command can flip the ``is_change`` flag of the next command, so the full history
    is needed. It is stored in a table because a state row would grow too large for a busy session.
    Each micro-batch recomputes the flags from its earliest command in each session onward, reading
    only the buckets that contain those sessions.
    """
    table = command_table(output_path)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = pin(batch_df)
        table.upsert(
            _flag_changes(incoming_df, table.read_around(incoming_df).drop("is_change"))
        )

    commands_df = _read_command_stream(spark, requests_path, rules_path, pace)
    pace.run(commands_df.writeStream.foreachBatch(upsert_batch), output_path)
    return table.read(spark).filter("is_change").drop("is_change")


def current_selection_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full request log and return each session's latest command and image links."""
    return track_selections(
        spark, *_input_paths(data_dir), new_scratch_dir(spark, "selections")
    )


def selection_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full request log and return the commands that changed a selection."""
    return track_selection_changes(
        spark, *_input_paths(data_dir), new_scratch_dir(spark, "changes")
    )


def _input_paths(data_dir: str) -> list[str]:
    return table_paths(data_dir, "web_requests", "agent_rules")


def _read_command_stream(
    spark: SparkSession, requests_path: str, rules_path: str, pace: TriggerConfig
) -> DataFrame:
    requests_df = pace.read(spark, requests_path, "web_requests").filter(
        "endpoint = 'gallery'"
    )
    if has_low_parallelism(read_table(spark, requests_path, "web_requests")):
        requests_df = requests_df.repartition(spark.sparkContext.defaultParallelism)
    links = match_gallery_rule(read_table(spark, rules_path, "agent_rules"))["entries"]
    return parse_requests(requests_df.dropna(subset=["session_id", "sent_at"])).select(
        "request_id",
        "session_id",
        "sent_at",
        explode(array_compact(array(links))).alias("links"),
    )


def _latest_per_session(commands_df: DataFrame) -> DataFrame:
    latest = F.max(struct(*_ORDER_COLUMNS, "links")).alias("last")
    return commands_df.groupBy("session_id").agg(latest).select("session_id", "last.*")


def _flag_changes(incoming_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compute ``is_change`` for incoming commands and stored ones that follow them in a session."""
    sort_key = struct(*_ORDER_COLUMNS)
    start_keys_df = incoming_df.groupBy("session_id").agg(
        F.min(sort_key).alias("start")
    )
    affected_df = lookup_join(history_df, start_keys_df, ["session_id"])
    recompute_df = union_all(
        incoming_df, affected_df.filter(sort_key >= col("start")).drop("start")
    ).distinct()
    # The command preceding each session's recomputed range only supplies the lag values.
    preceding_df = _latest_per_session(affected_df.filter(sort_key < col("start")))
    combined_df = recompute_df.withColumn("open", lit(True)).unionByName(
        preceding_df, allowMissingColumns=True
    )

    indexed_df = with_row_index(combined_df, ["session_id", *_ORDER_COLUMNS])
    is_unchanged = col("session_id").eqNullSafe(col("prev_session_id")) & (
        col("links") == col("prev_links")
    )
    lagged_df = with_lag_columns(indexed_df, ["session_id", "links"]).filter("open")
    return lagged_df.select(*incoming_df.columns, (~is_unchanged).alias("is_change"))
