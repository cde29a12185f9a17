"""Helpers for building tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sightloom.sources import storage
from sightloom.sources.tables import SCHEMAS
from tests import brute_force


class LocalTables:
    """A directory of Parquet tables that can be read without Spark."""

    def __init__(self, data_dir: Path):
        self.dir = str(data_dir)

    @classmethod
    def extend(
        cls, source: Path, target: Path, extra_rows: Mapping[str, list[dict]]
    ) -> LocalTables:
        """Copy the standard tables to ``target``, appending ``extra_rows``."""
        for name in SCHEMAS:
            table = pq.read_table(source / f"{name}.parquet")
            extra_table = pa.Table.from_pylist(extra_rows.get(name, []), table.schema)
            pq.write_table(
                pa.concat_tables([table, extra_table]), target / f"{name}.parquet"
            )
        return cls(target)

    def replace(self, target: Path, **overrides: list[dict]) -> LocalTables:
        """Copy the tables to ``target``, overwriting the named ones with the given rows."""
        target.mkdir(exist_ok=True)
        for name in SCHEMAS:
            table = pq.read_table(self.path(name))
            if name in overrides:
                table = pa.Table.from_pylist(overrides[name], table.schema)
            pq.write_table(table, target / f"{name}.parquet")
        return LocalTables(target)

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}.parquet"

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(self.path(name)).to_pylist()

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(self.path(name)).create_view(name)
            result = connection.execute(query)
            column_names = [column[0] for column in result.description]
            return [dict(zip(column_names, row)) for row in result.fetchall()]

    def tensor(self, name: str) -> tuple[np.ndarray, list[str]]:
        rows = sorted(
            group(self.rows("model_weights"), "tensor")[name], key=itemgetter("row_no")
        )
        return np.array([row["weights"] for row in rows]), [
            row["row_name"] for row in rows
        ]

    @cached_property
    def pictures(self) -> dict[str, np.ndarray]:
        """Pixel arrays of the decodable image files, keyed by path."""
        files = self.rows("image_files")
        decoded = {
            row["file_path"]: brute_force.decode(row["content"]) for row in files
        }
        return {path: pixels for path, pixels in decoded.items() if pixels is not None}

    @cached_property
    def embeddings(self) -> dict[str, np.ndarray]:
        weights, _ = self.tensor("embed")
        return {
            path: brute_force.embed(pixels, weights)
            for path, pixels in self.pictures.items()
        }

    @cached_property
    def head_scores(self) -> dict[str, dict[str, float]]:
        """Label scores for each image, in descending score order."""
        head = self.tensor("head")
        return {
            path: brute_force.rank(vector, *head)
            for path, vector in self.embeddings.items()
        }

    def photos(self, root: str = "") -> dict[str, str]:
        """Return the label of each decodable class photo under ``root``, keyed by path."""
        labels = {
            path: brute_force.label(path)
            for path in self.pictures
            if path.startswith(root)
        }
        return {path: label for path, label in labels.items() if label is not None}


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_output_rows(spark: SparkSession, path: Path | str) -> list[dict]:
    """Read the rows of the latest version of a job's output table."""
    return rows(spark.read.parquet(storage.resolve_read_path(spark, str(path))))


def read_output_lines(path: Path) -> list[str]:
    """Read the lines of all text files that a job wrote under ``path``."""
    files = sorted(path.rglob("[!._]*.txt"))
    return [line for file in files for line in file.read_text().split("\n")[:-1]]


def group(items: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[itemgetter(*keys)(item)].append(item)
    return dict(groups)


def index_by(items: Iterable[dict], *keys: str) -> dict:
    """Index rows by key, asserting that the key is unique."""
    groups = group(items, *keys)
    assert all(len(members) == 1 for members in groups.values())
    return {key: members[0] for key, members in groups.items()}


def is_close(actual, expected, tolerance: float = 1e-9) -> bool:
    if isinstance(expected, dict):
        same_keys = list(actual) == list(expected)
        return same_keys and is_close(
            [*actual.values()], [*expected.values()], tolerance
        )
    if actual is None or expected is None:
        return actual is expected
    if isinstance(expected, list | tuple | np.ndarray):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def assert_rows(
    actual: DataFrame | list[dict],
    expected: Iterable[dict],
    *keys: str,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both results have the same keys, columns and values, ignoring row order."""
    actual = index_by(rows(actual) if isinstance(actual, DataFrame) else actual, *keys)
    expected = index_by(expected, *keys)
    assert expected, "the comparison would be empty"
    assert actual.keys() == expected.keys(), list(actual.keys() ^ expected.keys())[:5]
    for key, row in expected.items():
        assert is_close(actual[key], row, tolerance), (actual[key], row)


def assert_beats_majority_baseline(
    predictions: list[dict], tables: LocalTables, margin: float
) -> None:
    """Assert one row per test photo and accuracy at least ``margin`` over the majority baseline."""
    train_counts = Counter(tables.photos("train/").values())
    test_labels = tables.photos("test/")
    assert {
        path: row["label"] for path, row in index_by(predictions, "file_path").items()
    } == test_labels
    assert all(row["prediction"] in train_counts for row in predictions)
    assert all(
        row["correct"] == (row["prediction"] == row["label"]) for row in predictions
    )
    baseline = share(
        label == train_counts.most_common(1)[0][0] for label in test_labels.values()
    )
    assert share(row["correct"] for row in predictions) >= baseline + margin


def share(flags: Iterable[bool]) -> float:
    flags = list(flags)
    return sum(flags) / len(flags)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_row_counts(df: DataFrame, column: str) -> list[int]:
    """Execute ``df`` and return the row count of each shuffle whose output includes ``column``."""

    def walk(node) -> Iterable[int]:
        name = node.nodeName()
        if name == "Exchange" and f"{column}#" in node.output().toString():
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk(node.plan())
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))
