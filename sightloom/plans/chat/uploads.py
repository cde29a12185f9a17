"""Decode and save files uploaded as base64 request bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, sha1, when

from sightloom.functions.requests import decode_payload, encode_payload
from sightloom.operators.joins import deduplicate_by_key
from sightloom.session import run_concurrently, pin, new_scratch_dir
from sightloom.sources import storage
from sightloom.sources.files import write_files
from sightloom.sources.tables import read_table, table_path


def decode_uploads(requests: DataFrame) -> DataFrame:
    """Deduplicate uploads and decode each body into ``content``; ``ok`` flags non-null content."""
    uploads = requests.filter("endpoint = 'upload'").select("request_id", "body")
    decoded = deduplicate_by_key(uploads, ["request_id"]).withColumn(
        "content", decode_payload("body")
    )
    return decoded.withColumn("ok", isnotnull("content"))


def save_uploads(
    spark: SparkSession, requests_path: str, output_path: str
) -> DataFrame:
    """Write each payload to a file named after its request id, and return the manifest."""
    uploads = decode_uploads(read_table(spark, requests_path, "web_requests"))
    uploads = pin(uploads.withColumn("body", when(~col("ok"), col("body"))))
    files = uploads.select(
        col("request_id").cast("string").alias("file_path"), "content"
    )
    rejected = uploads.filter("not ok").select("request_id", "body")
    run_concurrently(
        spark,
        lambda: write_files(files, f"{output_path}/payloads"),
        lambda: storage.quarantine(rejected, output_path, "uploads"),
    )
    return uploads.select(
        "request_id",
        "ok",
        length("content").cast("bigint").alias("n_bytes"),
        sha1("content").alias("sha1"),
        encode_payload("content").alias("encoded"),
    )


def upload_payload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, checksum and canonical base64 encoding of every uploaded payload."""
    return save_uploads(
        spark, table_path(data_dir, "web_requests"), new_scratch_dir(spark, "uploads")
    )
