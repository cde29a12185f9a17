"""Test that batching images does not change their detected keypoints."""

from sightloom.operators.keypoints import _detect_keypoints, extract_keypoints
from sightloom.operators.pictures import map_image_batches
from tests.scaling.pictures import mixed_image_files
from tests.support import group, rows


def test_keypoints_are_independent_of_other_images_in_batch(spark):
    df, images = mixed_image_files(spark)
    rows_by_path = group(rows(extract_keypoints(df)), "file_path")
    assert len(rows_by_path) == df.count()
    for path, pixels in images.items():
        locations, descriptors, _ = _detect_keypoints(pixels)
        actual = [row for row in rows_by_path[path] if row["kp_no"] is not None]
        assert [row["kp_no"] for row in actual] == list(range(len(locations)))
        assert [
            [row["x"], row["y"], row["scale"], row["angle"]] for row in actual
        ] == locations.tolist()
        assert [row["descriptor"] for row in actual] == descriptors.tolist()


def test_batches_contain_multiple_images_but_not_all(spark):
    df, images = mixed_image_files(spark)
    batch_sizes_df = map_image_batches(
        df, lambda batch: [[len(batch)] * len(batch)], "size int"
    )
    assert 10 < batch_sizes_df.selectExpr("max(size)").first()[0] < len(images)
