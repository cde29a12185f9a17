"""Image embedding cache that avoids rerunning inference on previously processed photos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nvl2

from sightloom.functions.numeric_lines import LineLayout, format_vector_line
from sightloom.operators.embedding import Network, embed_images, load_network
from sightloom.operators.joins import lookup_join
from sightloom.operators.labels import select_class_photos
from sightloom.operators.pictures import filter_and_quarantine_corrupt
from sightloom.session import pin, new_scratch_dir
from sightloom.sources import storage
from sightloom.sources.keyed_table import KeyedTable
from sightloom.sources.pictures import read_images
from sightloom.sources.tables import SCHEMAS, read_table, table_paths

MODEL_VERSION = "v2"


def get_cache_table(output_path: str) -> KeyedTable:
    """Return the job's own copy of the cache table under ``output_path``."""
    keys = ("file_path", "model_version")
    return KeyedTable(f"{output_path}/cache", SCHEMAS["feature_cache"], keys)


def read_cached_vectors(
    cache_df: DataFrame, width: int, version: str = MODEL_VERSION
) -> DataFrame:
    """Return ``file_path`` and ``vector`` for one model version; corrupt vectors are null."""
    vector = LineLayout(width, separator=",").parse("line")["features"]
    version_df = cache_df.filter(col("model_version") == version)
    return version_df.select("file_path", vector.alias("vector"))


def refresh(
    photos: DataFrame,
    network: Network,
    cache_path: str,
    output_path: str,
    version: str = MODEL_VERSION,
) -> DataFrame:
    """Upsert missing or corrupt embeddings and return each photo's ``vector`` and ``status``.

    The status is ``kept``, ``replaced`` or ``added``. The first run copies the source cache, if it
    exists, and later runs update that copy. Cache misses are found by joining only the file
    paths, and inference runs only on those photos.
    """
    spark = photos.sparkSession
    cache_table = get_cache_table(output_path)
    if not cache_table.exists(spark) and storage.exists(spark, cache_path):
        cache_table.upsert(read_table(spark, cache_path, "feature_cache"))
    cached_df = read_cached_vectors(cache_table.read(spark), network.width, version)
    cached_df = cached_df.withColumn(
        "status", nvl2("vector", lit("kept"), lit("replaced"))
    )
    status_df = photos.select("file_path").join(cached_df, "file_path", "left")
    status_df = pin(
        status_df.fillna({"status": "added"}).select("file_path", "status", "vector")
    )

    files = photos.select("file_path", "content")
    cache_misses = status_df.filter("status != 'kept'")
    if cached_df.isEmpty():
        files_to_embed = files.withColumn("status", lit("added"))
    else:
        files_to_embed = lookup_join(
            files, cache_misses.drop("vector"), ["file_path"], selective=True
        )
    embedded_df = filter_and_quarantine_corrupt(
        embed_images(files_to_embed, network), output_path
    )
    embedded_df = embedded_df.withColumnRenamed("embedding", "vector")
    if not embedded_df.isEmpty():
        line = format_vector_line("vector", ",").alias("line")
        cache_table.upsert(
            embedded_df.select("file_path", lit(version).alias("model_version"), line)
        )
    return status_df.filter("status = 'kept'").unionByName(embedded_df)


def refresh_cache(
    spark: SparkSession,
    pictures_path: str,
    cache_path: str,
    model_path: str,
    output_path: str,
    model_version: str = MODEL_VERSION,
) -> DataFrame:
    """Refresh a copy of the embedding cache for all class photos."""
    photos = select_class_photos(read_images(spark, pictures_path))
    return refresh(
        photos, load_network(spark, model_path), cache_path, output_path, model_version
    )


def feature_cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class photo's embedding and cache status (kept, replaced or added)."""
    input_paths = table_paths(data_dir, "image_files", "feature_cache", "model_weights")
    return refresh_cache(spark, *input_paths, new_scratch_dir(spark, "feature-cache"))
