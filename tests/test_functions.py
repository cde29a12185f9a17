"""Edge-case tests for column expressions. The malformed strings are synthetic."""

import pytest
from pyspark.sql.functions import col, lit, size

from sightloom.functions import geometry, paths, requests, text, vectors
from sightloom.functions.numeric_lines import LineLayout
from sightloom.operators.arrow import create_small_df
from tests.support import rows


@pytest.fixture
def evaluate(spark):
    def run(expression, data_type, values):
        df = create_small_df(spark, [(value,) for value in values], f"v {data_type}")
        return [row["result"] for row in rows(df.select(expression.alias("result")))]

    return run


def test_is_json_requires_exactly_one_valid_value(evaluate):
    valid = ["{}", ' {"a": [1]}\n', "12", "null", '"x"', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "{} {}",
        "{},{}",
        "{}]",
        '{},"x"]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    expected = [True] * len(valid) + [False] * len(invalid)
    assert evaluate(requests.is_json("v"), "string", valid + invalid) == expected


def test_tokenize_caption_handles_unicode_case_and_whitespace(evaluate):
    (tokens,) = evaluate(
        text.tokenize_caption("v"), "string", ["ΟΔΟΣ\u0085İx\u3000a_1"]
    )
    assert tokens == ["<S>", "οδος", "i", "\u0307", "x", "a", "_", "1", "</S>"]


def test_long_line_is_parsed_without_truncation(evaluate):
    feature_count = size(LineLayout(50_000).parse("v")["features"])
    assert evaluate(
        feature_count, "string", ["1.5e0 " * 50_000, "1.5e0 " * 50_001]
    ) == [50_000, None]


def test_near_duplicates_have_same_hash_percent(evaluate):
    file_paths = [
        "photos/rose/a.jpg",
        "photos/rose/leaf_nohash_1.jpg",
        "photos/rose/leaf_nohash_2.jpg",
    ]
    percents = evaluate(paths.hash_percent("v"), "string", file_paths)
    assert percents == pytest.approx([49.008838, 15.780549, 15.780549])


def test_densify(evaluate):
    dense = vectors.densify("v", 4)
    entries = [[(3, 1.0), (1, 2.0)], [(0, 5.0)], [], None]
    actual = evaluate(dense, "array<struct<index int, value double>>", entries)
    assert actual == [[0, 2, 0, 1], [5, 0, 0, 0], [0] * 4, [0] * 4]


def test_convexity(evaluate):
    square = [[0, 4, 4, 0], [0, 0, 4, 4]]
    mirrored = [[0, 0, 4, 4], [0, 4, 4, 0]]
    concave = [[0, 4, 1, 0], [0, 0, 1, 4]]
    self_intersecting = [[0, 4, 0, 4], [0, 0, 4, 4]]
    degenerate = [[1] * 4] * 2
    convex = geometry.is_convex(col("v")[0], col("v")[1])
    actual = evaluate(
        convex,
        "array<array<double>>",
        [square, mirrored, concave, self_intersecting, degenerate],
    )
    assert actual == [True, True, False, False, False]


def test_point_in_polygon_with_vertices_truncated_toward_zero(evaluate):
    xs, ys = (
        geometry.truncate_values(lit(v))
        for v in ([-1.9, 4.9, 4.9, -1.9], [0.0, 0.0, 4.0, 2.0])
    )
    inside = geometry.contains(xs, ys, col("v")[0], col("v")[1])
    points = [[-0.5, 1], [3, 2], [-1.5, 1], [4.5, 1], [0, 3]]
    assert evaluate(inside, "array<double>", points) == [
        True,
        True,
        False,
        False,
        False,
    ]
