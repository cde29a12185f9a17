"""Text file I/O for numbered lines, numeric datasets, vocabularies and label lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    get,
    inline,
    monotonically_increasing_id,
    split,
    when,
)

from sightloom.functions.numeric_lines import NUMBER_PATTERN, LineLayout
from sightloom.functions.paths import relative_to
from sightloom.operators.joins import lookup_join
from sightloom.operators.ordering import with_row_index
from sightloom.session import pin
from sightloom.sources import storage
from sightloom.sources.tables import (
    is_parquet_table,
    read_table,
    repartition_small_scan,
)

# Line layout of each numeric text dataset.
LAYOUTS = {
    "points": LineLayout(3),
    "regression": LineLayout(8, label=NUMBER_PATTERN),
    "descriptors_train": LineLayout(128, label="[012]"),
    "descriptors_test": LineLayout(128, label="[012]"),
}
LINE_KEYS = ("file_path", "line_no")


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files, glob patterns or directories (recursively) into a ``line`` column."""
    resolved_paths = [storage.resolve_read_path(spark, path) for path in paths]
    return spark.read.text(resolved_paths, recursiveFileLookup=True).toDF("line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_path, line_no, line`` from a text file or from all files under a directory.

    Large files are still read in parallel splits; cumulative line counts over the splits convert
    each row index to a 1-based line number within its file. The scan is materialized with ``pin``
    because split boundaries depend on the current cluster size.
    """
    path = storage.qualify_path(spark, storage.resolve_read_path(spark, path))
    base_dir = path.rpartition("/")[0] if storage.is_file(spark, path) else path
    scan_df = spark.read.text(
        storage.escape_glob(path), recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("index"),
        col("value").alias("line"),
    )
    scan_df = pin(scan_df)
    splits_df = scan_df.groupBy("uri", "split").agg(
        F.max("index").alias("last"), count("*").alias("n")
    )
    cumulative_lines = F.sum("n").over(Window.partitionBy("uri").orderBy("split"))
    offsets_df = splits_df.withColumns(
        {
            "file_path": relative_to(base_dir, "uri"),
            "offset": cumulative_lines - col("last"),
        }
    )
    line_no = (col("index") + col("offset")).alias("line_no")
    return lookup_join(scan_df, offsets_df, ["uri", "split"]).select(
        "file_path", line_no, "line"
    )


def read_dataset_lines(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read a dataset's numbered lines from a ``text_lines`` table or from raw text files."""
    if not is_parquet_table(spark, path):
        return read_numbered_lines(spark, path)
    lines_df = repartition_small_scan(read_table(spark, path, "text_lines"))
    return lines_df.filter(col("dataset") == dataset).drop("dataset")


def parse_valid_lines(lines_df: DataFrame, layout: LineLayout) -> DataFrame:
    """Parse ``line`` into ``label`` and ``features``, dropping malformed lines."""
    passthrough_columns = [column for column in lines_df.columns if column != "line"]
    return lines_df.select(
        *passthrough_columns, inline(array_compact(array(layout.parse("line"))))
    )


def read_points(
    spark: SparkSession,
    path: str,
    dataset: str,
    output_path: str,
    layout: LineLayout | None = None,
) -> DataFrame:
    """Parse a dataset once, quarantine its malformed lines and return the materialized points."""
    lines_df = read_dataset_lines(spark, path, dataset)
    parsed_df = lines_df.withColumn("point", (layout or LAYOUTS[dataset]).parse("line"))
    is_malformed = col("point").isNull()
    parsed_df = pin(parsed_df.withColumn("line", when(is_malformed, col("line"))))
    storage.quarantine(
        parsed_df.filter(is_malformed).drop("point"), output_path, dataset
    )
    return parsed_df.filter(~is_malformed).select(*LINE_KEYS, "point.*")


def write_labels(spark: SparkSession, path: str, labels: Sequence[str]) -> None:
    """Write labels to a single text file whose 0-based line numbers are the label ids."""
    with storage.new_version(spark, path) as version_dir:
        text = "".join(f"{label}\n" for label in labels)
        storage.write_bytes(spark, f"{version_dir}/labels.txt", text.encode())


def read_labels(spark: SparkSession, path: str) -> list[str]:
    """Read the labels written by ``write_labels``, preserving leading and trailing spaces."""
    text = storage.read_bytes(
        spark, f"{storage.resolve_read_path(spark, path)}/labels.txt"
    ).decode()
    return text.split("\n")[:-1]


def write_word_counts(
    vocab_df: DataFrame, path: str, single_file: bool = False
) -> None:
    """Write a vocabulary as ``word count`` lines, sorted by ``word_id`` across part files."""
    partitioned_df = (
        vocab_df.repartition(1)
        if single_file
        else vocab_df.repartitionByRange("word_id")
    )
    sorted_df = partitioned_df.sortWithinPartitions("word_id")
    storage.write_lines(sorted_df.select(concat_ws(" ", "word", "word_count")), path)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word, word_count, word_id``; the id is the 0-based line index across part files."""
    fields = split("line", " ")
    return with_row_index(
        read_numbered_lines(spark, path), LINE_KEYS, name="word_id"
    ).select(
        fields[0].alias("word"),
        get(fields, 1).try_cast("bigint").alias("word_count"),
        "word_id",
    )
