"""Track each training run's perplexity over time by streaming its evaluation log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_dt_interval,
    pmod,
    unix_date,
    unix_seconds,
)

from sightloom.operators.joins import prefilter_by_key_hash
from sightloom.operators.metrics import perplexity_report
from sightloom.plans.evaluation.checkpoints import compute_weighted_losses
from sightloom.session import pin, new_scratch_dir
from sightloom.sources.keyed_table import KeyedTable
from sightloom.sources.tables import table_path
from sightloom.streaming.runner import TriggerConfig

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_WINDOW = ("run_id", "window_start")


def window_metrics_table(output_path: str) -> KeyedTable:
    """Return the table of metrics keyed by run and window."""
    schema = (
        "run_id bigint, window_start timestamp_ntz,"
        " n bigint, total_weight double, perplexity double"
    )
    return KeyedTable(f"{output_path}/windows", schema, _WINDOW, bucket=_day_bucket)


def output_loss_table(output_path: str) -> KeyedTable:
    """Return the table of losses for all outputs processed so far, bucketed by day."""
    schema = "output_id bigint, run_id bigint, window_start timestamp_ntz, weight double, loss double"
    return KeyedTable(f"{output_path}/seen", schema, ("output_id",), bucket=_day_bucket)


def monitor_perplexity(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    window_seconds: int = 600,
    max_late_hours: int | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update each run's perplexity per tumbling window.

    By default the stream is stateless and counts each row once, however late it arrives. Processed
    rows are stored in a table bucketed by day, and each micro-batch reads only its own days to
    recompute the affected windows. Setting ``max_late_hours`` adds a watermark to drop later rows.
    """
    outputs_df = pace.read(spark, log_path, "eval_outputs").dropna(subset=["logged_at"])
    # Log timestamps are naive UTC. Converting via the epoch avoids using the session time zone.
    event_time = expr(
        f"timestamp_seconds(cast(logged_at - {_EPOCH} as decimal(20, 6)))"
    )
    losses_df = compute_weighted_losses(outputs_df, "run_id", "logged_at").withColumn(
        "logged_at", event_time
    )
    if max_late_hours is not None:
        losses_df = losses_df.withWatermark("logged_at", f"{max_late_hours} hours")
        losses_df = losses_df.dropDuplicates(["output_id", "logged_at"])
    epoch_seconds = unix_seconds("logged_at")
    window_offset = make_dt_interval(
        secs=epoch_seconds - pmod(epoch_seconds, lit(window_seconds))
    )
    losses_df = losses_df.withColumn("window_start", expr(_EPOCH) + window_offset).drop(
        "logged_at"
    )
    loss_table = output_loss_table(output_path)
    metrics_table = window_metrics_table(output_path)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        deduplicated_df = pin(batch_df.dropDuplicates(["output_id"]))
        loss_table.upsert(deduplicated_df)
        affected_df = prefilter_by_key_hash(
            loss_table.read_around(deduplicated_df), deduplicated_df, _WINDOW
        )
        report_df = perplexity_report(affected_df, _WINDOW)
        metrics_table.upsert(
            report_df.select(*_WINDOW, "n", "total_weight", "perplexity")
        )

    pace.run(losses_df.writeStream.foreachBatch(upsert_batch), output_path)
    return metrics_table.read(spark)


def perplexity_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full evaluation log and return each run's perplexity in ten-minute windows."""
    log_path = table_path(data_dir, "eval_outputs")
    return monitor_perplexity(spark, log_path, new_scratch_dir(spark, "monitor"))


def _day_bucket(_: int) -> Column:
    return unix_date(col("window_start").cast("date"))
