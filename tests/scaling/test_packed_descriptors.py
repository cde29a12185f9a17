"""Training descriptors are packed as bytes and produce the same model as array descriptors."""

import numpy as np
import pytest
from pyspark.sql.functions import format_string, length

from sightloom.operators.keypoints import extract_keypoints
from sightloom.plans.visual_words.codebooks import load_codebook
from sightloom.plans.visual_words.photos import train_visual_words
from sightloom.sources import storage
from sightloom.sources.pictures import read_class_photos
from tests import brute_force
from tests.scaling.pictures import mixed_image_files
from tests.support import index_by, rows, read_output_rows


def test_packed_and_array_descriptors_give_same_codebook_and_histograms(
    spark, tmp_path
):
    images_df = mixed_image_files(spark)[0]
    path = f"{tmp_path}/photos.parquet"
    labelled_path = format_string(
        "train/kind%d/%s", length("file_path") % 2, "file_path"
    )
    images_df.withColumn("file_path", labelled_path).write.parquet(path)
    keypoints_df = extract_keypoints(read_class_photos(spark, path, "train"))
    storage.write_table(keypoints_df, f"{tmp_path}/arrays/descriptors")

    def train(output_dir):
        histograms = rows(
            train_visual_words(spark, path, str(output_dir), "bayes", words=20)
        )
        stored = index_by(
            read_output_rows(spark, output_dir / "descriptors"), "file_path", "kp_no"
        )
        descriptors = {
            key: row["descriptor"] for key, row in stored.items() if row["descriptor"]
        }
        centres = load_codebook(spark, f"{output_dir}/codebook").tolist()
        return descriptors, (centres, index_by(histograms, "file_path"))

    (unpacked, expected), (packed, actual) = train(tmp_path / "arrays"), train(
        tmp_path / "bytes"
    )
    assert len(unpacked) > 100
    assert packed == {key: bytes(values) for key, values in unpacked.items()}
    assert actual == expected
    _, distances = brute_force.nearest(
        np.array([*unpacked.values()], float), np.array(expected[0])
    )
    (cost_row,) = read_output_rows(spark, tmp_path / "bytes/codebook_cost")
    assert cost_row["cost"] == pytest.approx(distances.sum(), rel=1e-9)
