"""Read standard tables as streams and run streaming queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sightloom.sources import storage
from sightloom.sources.tables import SCHEMAS


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: run until stopped if ``poll_seconds`` is set, otherwise until caught up."""

    poll_seconds: int | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, path: str, table_name: str) -> DataFrame:
        """Stream the Parquet files at ``path`` with the standard schema for ``table_name``."""
        reader = spark.readStream.schema(SCHEMAS[table_name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not storage.is_file(spark, path):
            return reader.parquet(storage.escape_glob(path))
        # The file source only accepts directories and globs, so pass a single file as a glob.
        parent_dir, _, file_name = storage.escape_glob(
            storage.qualify_path(spark, path)
        ).rpartition("/")
        return reader.parquet(f"{parent_dir}/{{{file_name}}}")

    def run(self, writer: DataStreamWriter, output_path: str) -> None:
        """Start the query, or resume it from its checkpoint, and block until it terminates."""
        if self.poll_seconds:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        query = writer.option("checkpointLocation", f"{output_path}/progress").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
