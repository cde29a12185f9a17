"""Directory trees of small image files are decoded in a bounded number of tasks."""

import struct

from sightloom.session import get_task_count
from sightloom.sources.pictures import read_images_as_png
from sightloom.sources.png import decode_png
from tests.support import group, rows


def test_small_files_are_coalesced_into_few_tasks(spark, tmp_path):
    header = struct.pack("<2sI4xIIiiHH24x", b"BM", 58, 54, 40, 1, 1, 1, 24)
    grey_levels = {f"{i}.bmp": i % 256 for i in range(64 * get_task_count(spark))}
    for name, grey_level in grey_levels.items():
        (tmp_path / name).write_bytes(header + bytes([grey_level] * 4))
    actual = rows(
        read_images_as_png(spark, str(tmp_path)).selectExpr(
            "*", "spark_partition_id() task"
        )
    )
    assert {
        row["file_path"]: decode_png(row["content"])[0, 0, 0] for row in actual
    } == grey_levels
    assert len(actual) == len(grey_levels) and len(
        group(actual, "task")
    ) <= get_task_count(spark)
