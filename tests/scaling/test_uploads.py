"""Uploads are distributed across tasks regardless of the input file layout."""

import pyarrow as pa
import pyarrow.parquet as pq

from sightloom.streaming.runner import TriggerConfig
from sightloom.streaming.scoring import _run_upload_stream
from tests.support import group, rows


def test_single_row_group_spanning_many_splits_uses_all_cores(spark, tmp_path, request):
    # The payloads are synthetic.
    bodies = [f"{i:0200d}" for i in range(2000)]
    log = pa.table(
        {"request_id": range(2000), "endpoint": ["upload"] * 2000, "body": bodies}
    )
    pq.write_table(log, tmp_path / "log.parquet", compression="none")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))

    def build_responses(uploads_df):
        return uploads_df.selectExpr(
            "request_id", "'ok' as status", "spark_partition_id() as task"
        )

    paths = f"{tmp_path}/log.parquet", f"{tmp_path}/output"
    responses = rows(
        _run_upload_stream(spark, *paths, TriggerConfig(), build_responses, "task int")
    )
    assert sorted(row["request_id"] for row in responses) == list(range(2000))
    assert len(group(responses, "task")) == spark.sparkContext.defaultParallelism
