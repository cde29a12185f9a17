"""Rankings based on image tags from an external tagging service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, inline, size

from sightloom.functions.tags import rank_tags
from sightloom.operators.ordering import top_n
from sightloom.sources.tables import load


def image_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's distinct tag count and its top five tags with confidence scores."""
    tagged_df = load(spark, data_dir, "image_files").withColumn(
        "ranked", rank_tags("concepts")
    )
    top_tags = F.slice("ranked", 1, 5)
    return tagged_df.select(
        "file_path",
        size("ranked").alias("n_tags"),
        top_tags["tag"].alias("tags"),
        top_tags["score"].alias("scores"),
    )


def top_images_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten images for each tag by confidence score."""
    files = load(spark, data_dir, "image_files")
    tags = files.select("file_path", inline(rank_tags("concepts")))
    top_images = top_n(tags, 10, [desc("score"), "file_path"], ["tag"])
    return top_images.select("tag", "rank_no", "file_path", "score")
