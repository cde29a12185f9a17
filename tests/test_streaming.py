"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

import base64
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from sightloom.plans.chat.sql import UPLOAD_PAYLOAD_FILES
from sightloom.streaming import monitor, scoring, selection, sql
from sightloom.streaming.runner import TriggerConfig
from tests import brute_force
from tests.support import assert_rows, group, index_by, rows, share


def run_in_micro_batches(job, tables, table_name, work_dir: Path, repeats: int = 200):
    """Run a streaming job over a shuffled table split into three files, one per micro-batch.

    The last file includes ``repeats`` duplicate rows from the first. The second batch's commit log
    entry is deleted to simulate a crash just after its output was written.
    """
    table = pq.read_table(tables.path(table_name))
    source = work_dir / "source"
    output = work_dir / "output"
    splits = np.array_split(np.random.default_rng(0).permutation(len(table)), 3)
    source.mkdir()
    for batch_id in (0, 1):
        pq.write_table(table.take(splits[batch_id]), source / f"{batch_id}.parquet")
    job(str(source), str(output), TriggerConfig(files_per_batch=1))
    for commit_file in ("1", ".1.crc"):
        (output / "progress/commits" / commit_file).unlink()
    pq.write_table(
        table.take(np.append(splits[2], splits[0][:repeats])), source / "2.parquet"
    )
    return job(str(source), str(output), TriggerConfig(files_per_batch=1))


@pytest.fixture(scope="module")
def uploads(tables):
    """Map each upload's request ID to its expected status and decoded pixels."""
    decoded = {}
    for row in tables.sql(UPLOAD_PAYLOAD_FILES):
        pixels = brute_force.decode(base64.b64decode(row["encoded"] or ""))
        status = (
            "ok"
            if pixels is not None
            else "bad_picture" if row["ok"] else "bad_payload"
        )
        decoded[row["request_id"]] = status, pixels
    return decoded


def test_perplexity_monitor_matches_batch_query(spark, tables, tmp_path):
    def job(source, output, trigger):
        return monitor.monitor_perplexity(spark, source, output, pace=trigger)

    actual = run_in_micro_batches(job, tables, "eval_outputs", tmp_path)
    assert_rows(
        actual, tables.sql(sql.PERPLEXITY_MONITOR_STREAM), "run_id", "window_start"
    )
    assert not (tmp_path / "output/progress/state").exists()
    pruned_df = monitor.output_loss_table(f"{tmp_path}/output").read_around(
        actual.orderBy("window_start").limit(1)
    )
    assert len({Path(file).parent.name for file in pruned_df.inputFiles()}) == 1


def test_perplexity_monitor_drops_only_rows_past_lateness_threshold(
    spark, tables, tmp_path
):
    table = pq.read_table(tables.path("eval_outputs"))
    source = tmp_path / "source"
    row = {"run_id": 1, "label": 0, "weight": 1.0, "logits": [0.0] * 10}
    source.mkdir()
    for batch_id, hours in enumerate(([0, 9], [0, 8])):
        event_times = (
            np.datetime64("2024-03-01T00:00") + np.array(hours) * 60
        ).tolist()
        batch = [
            dict(row, output_id=n, logged_at=ts)
            for n, ts in enumerate(event_times, 2 * batch_id)
        ]
        pq.write_table(
            table.from_pylist(batch, table.schema), source / f"{batch_id}.parquet"
        )
        result = monitor.monitor_perplexity(
            spark, str(source), str(tmp_path), max_late_hours=2
        )
    assert {row["window_start"].hour: row["n"] for row in rows(result)} == {
        0: 1,
        8: 1,
        9: 1,
    }


@pytest.mark.parametrize(
    ("track", "expected", "key"),
    [
        (selection.track_selections, sql.CURRENT_SELECTION_STREAM, "session_id"),
        (selection.track_selection_changes, sql.SELECTION_CHANGES_STREAM, "request_id"),
    ],
    ids=["current", "changes"],
)
def test_selection_tracking_matches_batch_query(
    spark, tables, tmp_path, track, expected, key
):
    def job(source, output, trigger):
        return track(spark, source, tables.path("agent_rules"), output, trigger)

    assert_rows(
        run_in_micro_batches(job, tables, "web_requests", tmp_path),
        tables.sql(expected),
        key,
    )


def test_vector_scores_match_batch_query(spark, tables, tmp_path):
    def job(source, output, trigger):
        return scoring.score_vectors(
            spark, source, tables.path("model_weights"), output, trigger
        )

    actual = run_in_micro_batches(job, tables, "embeddings", tmp_path, repeats=0)
    assert_rows(actual, tables.sql(sql.EMBEDDING_SCORE_STREAM), "vec_id")


def test_upload_labels_match_reference(spark, tables, uploads, tmp_path):
    def job(source, output, trigger):
        return scoring.label_uploads(
            spark, source, tables.path("model_weights"), output, trigger
        )

    (network, _), head, expected = tables.tensor("embed"), tables.tensor("head"), []
    for request_id, (status, pixels) in uploads.items():
        ranking = {"labels": None, "scores": None}
        if status == "ok":
            scores = brute_force.rank(brute_force.embed(pixels, network), *head)
            ranking = {"labels": list(scores), "scores": list(scores.values())}
        expected.append({"request_id": request_id, "status": status, **ranking})
    assert_rows(
        run_in_micro_batches(job, tables, "web_requests", tmp_path),
        expected,
        "request_id",
    )


def test_random_forest_classifies_uploaded_photos(spark, tables, uploads):
    actual = index_by(
        rows(scoring.upload_forest_stream(spark, tables.dir)), "request_id"
    )
    assert {key: row["status"] for key, row in actual.items()} == {
        key: status for key, (status, _) in uploads.items()
    }
    predictions = []
    for key, row in actual.items():
        if row["status"] == "ok":
            assert row["reply"] == f"Test image predicted as : {row['prediction']}"
            predictions.append((uploads[key][1].tobytes(), row["prediction"]))
        else:
            assert row["reply"] is row["prediction"] is None
    assert all(
        len(set(image_predictions)) == 1
        for image_predictions in group(predictions, 0).values()
    )
    true_labels = {
        tables.pictures[path].tobytes(): label
        for path, label in tables.photos().items()
    }
    assert (
        share(
            true_labels[pixels] == pred
            for pixels, pred in predictions
            if pixels in true_labels
        )
        >= 0.4
    )
