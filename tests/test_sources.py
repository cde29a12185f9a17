"""Tests for readers, writers and the CLI, using synthetic files."""

import json

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from sightloom import cli
from sightloom.operators.arrow import create_small_df
from sightloom.plans.chat import replies, uploads
from sightloom.plans.photos.catalogue import (
    decode_pictures,
    import_pictures,
    ingest_class_folders,
)
from sightloom.sources import storage
from sightloom.sources.files import scan_files, write_files
from sightloom.sources.keyed_table import KeyedTable
from sightloom.sources.pictures import read_class_photos, read_images
from sightloom.sources.text_files import read_numbered_lines
from tests import brute_force
from tests.support import (
    assert_rows,
    index_by,
    rows,
    read_output_rows,
    read_output_lines,
)

FILE_SCHEMA = "file_path string, content binary"


def make_file_tree(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root)


def test_failed_write_is_ignored_and_committed_versions_are_preserved(spark, tmp_path):
    path = str(tmp_path / "out [1]")
    storage.write_table(spark.range(2), path)
    with pytest.raises(PySparkException):
        storage.write_table(
            spark.range(9).filter(assert_true(col("id") < 8).isNull()), path
        )
    assert storage.materialize(spark, path, lambda: spark.range(5)).count() == 2
    assert storage.write_table(spark.range(3), path).count() == 3
    assert len(storage.list_committed_versions(spark, path)) == 2


def test_upserts_are_idempotent_and_preserved_across_snapshots(spark, tmp_path):
    schema, expected = "key int, value int", {}
    table = KeyedTable(str(tmp_path), schema, ["key"], snapshot_every=2)
    assert table.read(spark).count() == 0
    for changes in ({1: 1, 2: 1}, {2: None, 3: 2}, {2: None, 3: 2}, {}, {1: 4}, {3: 5}):
        table.upsert(create_small_df(spark, changes.items(), schema))
        expected |= changes
        assert sorted(map(tuple, table.read(spark).collect())) == sorted(
            expected.items()
        )


def test_small_upsert_reads_and_compacts_only_affected_bucket(spark, tmp_path):
    table = KeyedTable(str(tmp_path), "id bigint, value int", ["id"], snapshot_every=2)
    table.upsert(spark.range(200).withColumn("value", lit(0)))
    for value in (1, 2):
        table.upsert(spark.range(1).withColumn("value", lit(value)))
    versions = sorted(tmp_path.iterdir())
    assert [len(list(version.glob("rows/bucket=*"))) for version in versions] == [
        16,
        1,
        1,
        1,
    ]
    [file] = table.read_around(spark.range(1)).inputFiles()
    assert "/v00004/" in file
    assert dict(table.read(spark).collect()) == dict.fromkeys(range(200), 0) | {0: 2}


def test_write_and_scan_files_round_trip(spark, tmp_path):
    files = {"_a/.b": b"1", "é [x]/deep/c d:%20.png": b"\x00\xff", "empty": b""}
    for _ in range(2):
        write_files(
            create_small_df(spark, [*files.items(), ("none", None)], FILE_SCHEMA),
            f"{tmp_path}/tree",
        )
    assert dict(map(tuple, scan_files(spark, f"{tmp_path}/tree").collect())) == files
    assert [child.name for child in tmp_path.iterdir()] == ["tree"]


@pytest.mark.parametrize("name", ["../escaped", "a/../../escaped", "/escaped", "a/"])
def test_write_files_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(PySparkException, match="leaves the output folder"):
        write_files(
            create_small_df(spark, [(name, b"1")], FILE_SCHEMA), f"{tmp_path}/tree"
        )
    assert not list(tmp_path.rglob("escaped"))


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "a+b %/é.txt": [f"line {n}" * (n % 3) for n in range(900)],
        "c.txt": ["only"],
    }
    root = make_file_tree(
        tmp_path, {name: "\r\n".join(lines) for name, lines in files.items()}
    )
    expected = [
        {"file_path": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert_rows(read_numbered_lines(spark, root), expected, "file_path", "line_no")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_read_class_photos_derives_labels_from_directories(spark, tmp_path):
    files = {
        "Red_Rose/a.JPG": b"1",
        "Red_Rose/notes.txt": b"2",
        "Red_Rose/old/b.png": b"3",
    }
    (photo,) = rows(read_class_photos(spark, make_file_tree(tmp_path, files), "test"))
    assert (photo["file_path"], photo["label"]) == ("test/Red_Rose/a.JPG", "red rose")


def test_jpeg_files_are_imported_into_image_table(spark, tmp_path):
    pixels = np.full((16, 24, 3), (200, 90, 10), np.uint8)
    files = {"a b/plain.png": brute_force.encode(pixels), "bad.jpg": b"?"}
    root = make_file_tree(tmp_path / "in", files)
    image_io = spark._jvm.javax.imageio.ImageIO
    java_file = spark._jvm.java.io.File
    image_io.write(
        image_io.read(java_file(f"{root}/a b/plain.png")),
        "jpg",
        java_file(f"{root}/lossy.jpg"),
    )
    import_pictures(spark, root, str(tmp_path / "table"))
    images = dict(map(tuple, read_images(spark, str(tmp_path / "table")).collect()))
    assert images["bad.jpg"] is None
    assert np.array_equal(brute_force.decode(images["a b/plain.png"]), pixels)
    assert np.allclose(brute_force.decode(images["lossy.jpg"]), pixels, atol=3)


def test_every_input_file_is_decoded_or_quarantined(spark, tmp_path):
    pixels = np.full((16, 24, 3), (200, 90, 10), np.uint8)
    java_io = spark._jvm.java.io
    png = brute_force.encode(pixels)
    image_io = spark._jvm.javax.imageio.ImageIO
    stream = java_io.ByteArrayOutputStream()
    image_io.write(image_io.read(java_io.ByteArrayInputStream(png)), "jpg", stream)
    names = [
        "a/é [1]+%.JPG",
        "a/_DSC0001.jpg",
        ".b/" + "c" * 150 + ".jpeg",
        "a/12:30.jpg",
    ]
    valid = dict.fromkeys(names, bytes(stream.toByteArray())) | {
        "a/_DSC0002.png": png,
        "a/b.png": png,
    }
    invalid = {
        "a/empty.jpg": b"",
        "a/_broken.jpg": b"?",
        "a/broken.jpg": b"?",
        "notes.txt": b"?",
    }
    root = make_file_tree(tmp_path / "in", valid | invalid)
    for job in (decode_pictures, ingest_class_folders):
        report = index_by(rows(job(spark, root, f"{tmp_path}/out")), "file_path")
        assert {name: row["width"] for name, row in report.items()} == dict.fromkeys(
            valid, 24
        ) | dict.fromkeys(invalid)
        quarantined = read_output_rows(spark, tmp_path / "out/quarantine/undecodable")
        assert index_by(quarantined, "file_path").keys() == invalid.keys()
    assert read_images(spark, f"{tmp_path}/out/pictures").count() == len(
        valid | invalid
    )


def test_gallery_responses_are_written_as_json(spark, tables, tmp_path):
    paths = tables.path("web_requests"), tables.path("agent_rules"), str(tmp_path)
    responses = rows(replies.answer_gallery_requests(spark, *paths))
    expected_replies = [
        dict(
            request_id=row["request_id"],
            speech=text,
            displayText=text,
            source="image database",
        )
        for row in responses
        if (text := row["speech"]) is not None
    ]
    expected_selections = [
        {"request_id": r["request_id"], "data": r["links"]}
        for r in responses
        if r["rule_id"]
    ]
    for name, expected in (
        ("replies", expected_replies),
        ("selections", expected_selections),
    ):
        assert_rows(
            [*map(json.loads, read_output_lines(tmp_path / name))],
            expected,
            "request_id",
        )
    malformed = tables.sql(
        "SELECT DISTINCT request_id, body FROM web_requests"
        " WHERE endpoint = 'gallery' AND json_valid(body) IS NOT TRUE"
    )
    assert_rows(
        read_output_rows(spark, tmp_path / "quarantine/bodies"), malformed, "request_id"
    )


def test_save_uploads_writes_one_file_per_valid_payload(spark, tables, tmp_path):
    manifest = rows(
        uploads.save_uploads(spark, tables.path("web_requests"), str(tmp_path))
    )
    sizes = {
        file.name: file.stat().st_size for file in (tmp_path / "payloads").iterdir()
    }
    assert sizes == {
        str(row["request_id"]): row["n_bytes"] for row in manifest if row["ok"]
    }
    assert len(read_output_rows(spark, tmp_path / "quarantine/uploads")) == len(
        manifest
    ) - len(sizes)


@pytest.fixture
def run_command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_count_initials(run_command, tmp_path):
    corpus = make_file_tree(
        tmp_path / "in", {"a.txt": "The the  (tall) tree\n\n", "b.txt": "tea\tpot"}
    )
    run_command("count-initials", corpus, tmp_path / "out")
    assert sorted(read_output_lines(tmp_path / "out")) == ["((,1)", "(T,1)", "(t,3)"]


def test_cli_count_initials_reads_subdirectories_and_extra_globs(run_command, tmp_path):
    make_file_tree(
        tmp_path,
        {"in/a.txt": "a", "in/deep/er/b.txt": "b", "more/c.txt": "c", "more/d.md": "d"},
    )
    run_command(
        "count-initials",
        tmp_path / "in",
        tmp_path / "out",
        "--more-paths",
        tmp_path / "more/*.txt",
    )
    assert sorted(read_output_lines(tmp_path / "out")) == ["(a,1)", "(b,1)", "(c,1)"]


def test_cli_fit_lines_fits_each_csv_file(spark, run_command, tmp_path):
    files = {
        "a.csv": "v,d\n1,3\n2,5\nv,d\n3,9\n",
        "b.csv": "d,road,v\n0,wet,0\n6,dry,2\n",
    }
    input_dir = make_file_tree(tmp_path / "in", files)
    run_command(
        "fit-lines", input_dir, tmp_path / "out", "--x", "v", "--y", "d", "--n-train", 2
    )
    fits = index_by(read_output_rows(spark, tmp_path / "out/fits"), "file_path")
    assert [fits["a.csv"][name] for name in ("slope", "intercept", "test_sse")] == [
        2,
        1,
        4,
    ]
    assert [fits["b.csv"][name] for name in ("slope", "intercept", "test_sse")] == [
        3,
        0,
        None,
    ]
    assert [
        row["line_no"]
        for row in read_output_rows(spark, tmp_path / "out/quarantine/lines")
    ] == [4]


def test_cli_run_query_writes_output(spark, tables, run_command, tmp_path):
    query = "plans.photos.tags.image_top_tags"
    run_command("run-query", query, tables.dir, "--output-path", tmp_path)
    assert len(read_output_rows(spark, tmp_path)) == len(tables.rows("image_files"))


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_cli_prints_help_for_every_job(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "_path" in capsys.readouterr().out
