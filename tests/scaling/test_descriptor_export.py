"""Test that descriptor export runs in small tasks and matches Spark's array join formatting."""

from sightloom.functions.numeric_lines import format_vector_line
from sightloom.operators.arrow import create_small_df
from sightloom.operators.keypoints import format_descriptors
from sightloom.plans.visual_words.photos import export_descriptors
from tests.scaling.pictures import write_large_image_table
from tests.support import rows, read_output_lines


def test_export_task_count_scales_with_table_size(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    path = f"{tmp_path}/photos.parquet"
    write_large_image_table(spark, path)
    counts = [
        row["n_descriptors"]
        for row in rows(export_descriptors(spark, path, str(tmp_path)))
    ]
    assert len(counts) == 30 * n_cores
    assert len(read_output_lines(tmp_path / "descriptors")) == sum(counts) > 0
    assert len(list((tmp_path / "descriptors").rglob("part-*"))) > 2 * n_cores


def test_packed_descriptors_are_formatted_like_arrays(spark):
    vectors = [[(offset + i) % 256 for i in range(128)] for offset in range(256)] + [
        [0] * 128
    ]
    records = zip(vectors, map(bytes, vectors))
    df = create_small_df(spark, records, "listed array<smallint>, descriptor binary")
    lines = (
        format_descriptors(df)
        .select("descriptor", format_vector_line("listed"))
        .collect()
    )
    assert len(lines) == len(vectors)
    assert all(actual == expected for actual, expected in lines)
