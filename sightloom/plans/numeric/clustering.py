"""K-means clustering of points read from text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sightloom.functions.common import complex_literal
from sightloom.functions.numeric_lines import LineLayout
from sightloom.operators.arrow import create_small_df
from sightloom.operators.centres import assign_nearest
from sightloom.operators.kmeans import fit_kmeans
from sightloom.session import pin, new_scratch_dir
from sightloom.sources import storage
from sightloom.sources.tables import table_path
from sightloom.sources.text_files import LINE_KEYS, read_points
from sightloom.sources.weights import Tensor, load_weights, save_weights


def cluster_points(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    k: int = 2,
    iterations: int = 20,
    width: int = 3,
) -> DataFrame:
    """Fit k-means, save the centroids, and assign points to clusters with the reloaded model."""
    points = read_points(
        spark, input_path, "points", model_path, LineLayout(width)
    ).drop("label")
    if points.isEmpty():
        schema = "file_path string, line_no long, cluster int, center array<double>, sq_dist double"
        return create_small_df(spark, [], schema)
    fitted_centroids = fit_kmeans(points, "features", k, iterations)
    save_weights(spark, f"{model_path}/model", {"centres": Tensor(fitted_centroids)})

    centroids = load_weights(spark, f"{model_path}/model", "centres")["centres"].values
    assignments = pin(assign_nearest(points, "features", centroids))
    storage.write_table(
        assignments.agg(F.sum("sq_dist").alias("cost")), f"{model_path}/cost"
    )
    centroid_col = complex_literal(centroids.tolist(), "array<array<double>>")[
        col("cluster")
    ]
    return assignments.select(
        *LINE_KEYS, "cluster", centroid_col.alias("center"), "sq_dist"
    )


def point_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two clusters and return each valid point with its nearest centroid."""
    lines_path = table_path(data_dir, "text_lines")
    return cluster_points(spark, lines_path, new_scratch_dir(spark, "point-clusters"))
