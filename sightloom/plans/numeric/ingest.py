"""Ingestion of vector and labelled-point text files into a single typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_replace, when

from sightloom.functions.numeric_lines import format_labelled_line, format_vector_line
from sightloom.functions.paths import path_root
from sightloom.session import run_concurrently
from sightloom.sources import storage
from sightloom.sources.text_files import LAYOUTS, LINE_KEYS, read_numbered_lines


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line using its ``dataset`` layout, keeping raw text only for malformed lines."""
    dataset = col("dataset")
    point = coalesce(
        *(
            when(dataset == name, layout.parse("line"))
            for name, layout in LAYOUTS.items()
        )
    )
    is_valid = col("point").isNotNull()
    return (
        lines.filter(dataset.isin(*LAYOUTS))
        .withColumn("point", point)
        .withColumn("line", when(~is_valid, col("line")))
        .select(*LINE_KEYS, dataset, is_valid.alias("ok"), "point.*", "line")
    )


def ingest_vector_files(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Parse the dataset folders under ``input_path`` and export the valid lines as text.

    Outputs completed by a previous run are not rebuilt.
    """

    def read_and_parse() -> DataFrame:
        lines = read_numbered_lines(spark, input_path)
        return parse_lines(lines.withColumn("dataset", path_root("file_path")))

    parsed_df = storage.materialize(spark, f"{output_path}/lines", read_and_parse)
    valid_df = parsed_df.filter("ok").drop("ok", "line")
    malformed_df = parsed_df.filter("not ok").select(*LINE_KEYS, "dataset", "line")
    # Strip the trailing ".0" because the layout requires integer class labels.
    label = regexp_replace(col("label").cast("string"), r"\.0$", "")
    text_df = valid_df.select(
        "dataset",
        coalesce(
            format_labelled_line(label, "features"), format_vector_line("features")
        ),
    )
    run_concurrently(
        spark,
        lambda: storage.materialize(spark, f"{output_path}/points", lambda: valid_df),
        lambda: storage.materialize(
            spark, f"{output_path}/quarantine/lines", lambda: malformed_df
        ),
        lambda: storage.write_if_absent(
            spark,
            f"{output_path}/text",
            lambda path: storage.write_lines(text_df, path, ["dataset"]),
        ),
    )
    return parsed_df.drop("line")
