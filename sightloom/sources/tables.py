"""The standard input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightloom.sources import storage

_CONCEPTS_FIELD = "concepts array<struct<tag string, score double>>"

SCHEMAS = {
    "agent_rules": (
        "rule_id bigint, kind string, rule_name string, rule_value string,"
        " entries array<string>, reply string"
    ),
    "caption_checkpoints": (
        "run_name string, global_step bigint,"
        " tensor string, row_no bigint, row_name string, weights array<double>"
    ),
    "caption_entries": (
        "entry_id bigint, imgid bigint, filename string, sentences array<struct<raw string>>"
    ),
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "eval_outputs": (
        "output_id bigint, run_id bigint, global_step bigint, example_id bigint,"
        " logged_at timestamp_ntz, label int, weight double, logits array<float>"
    ),
    "feature_cache": "file_path string, model_version string, line string",
    "frame_keypoints": (
        "video_id bigint, frame_no bigint, kp_no bigint, x float, y float,"
        " descriptor array<smallint>"
    ),
    "full_frames": "video_id bigint, frame_no bigint, content binary",
    "image_files": f"file_path string, content binary, {_CONCEPTS_FIELD}",
    "lookup_docs": (
        "record_id bigint, collection_name string, doc_name string, prerequisite string,"
        " held_on string, description string, url string"
    ),
    "model_weights": "tensor string, row_no bigint, row_name string, weights array<double>",
    "object_templates": (
        "template_id bigint, object_name string, width int, height int,"
        " keypoints array<struct<x float, y float, descriptor array<smallint>>>"
    ),
    "template_pictures": "template_id bigint, object_name string, content binary",
    "text_lines": "file_path string, line_no bigint, dataset string, line string",
    "video_frames": f"video_id bigint, frame_no bigint, fps double, content binary, {_CONCEPTS_FIELD}",
    "web_requests": (
        "request_id bigint, session_id string, sent_at timestamp_ntz, endpoint string, body string"
    ),
}

# Default Parquet row group size. Parquet scans are split by row group.
_ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a standard table in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def table_paths(data_dir: str, *table_names: str) -> list[str]:
    """Return the paths of several standard tables, in the order given."""
    return [table_path(data_dir, table_name) for table_name in table_names]


def is_parquet_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet table rather than a directory of raw files."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    return any(storage.find(spark, storage.resolve_read_path(spark, path), "*.parquet"))


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of the standard table ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        storage.escape_glob(storage.resolve_read_path(spark, path))
    )


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a standard table from a data directory."""
    return read_table(spark, table_path(data_dir, table_name), table_name)


def has_low_parallelism(scan_df: DataFrame) -> bool:
    """Return whether a file scan has both fewer files and fewer full row groups than cores."""
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        size_bytes < n_cores * _ROW_GROUP_BYTES and len(scan_df.inputFiles()) < n_cores
    )


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a low-parallelism file scan across all cores before expensive per-row work.

    Large scans are returned unchanged to avoid a large shuffle. Predicate pushdown and column
    pruning still apply.
    """
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return scan_df.repartition(n_cores) if has_low_parallelism(scan_df) else scan_df
