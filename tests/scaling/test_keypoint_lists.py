"""Test that keypoint arrays come directly from the detector without per-element rebuilding."""

from sightloom.operators.keypoints import _detect_keypoints, extract_keypoint_arrays
from tests.scaling.pictures import mixed_image_files
from tests.support import rows


def test_keypoint_arrays_are_built_without_higher_order_functions(spark, capsys):
    df, images = mixed_image_files(spark)
    keypoints_df = extract_keypoint_arrays(df)
    keypoints_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    for row in rows(keypoints_df):
        if (pixels := images.get(row["file_path"])) is None:
            assert row["defect"] and row["keypoints"] is row["height"] is None
        else:
            assert (row["height"], row["width"], row["defect"]) == (
                *pixels.shape[:2],
                None,
            )
            assert len(row["keypoints"]) == len(_detect_keypoints(pixels)[0])
