"""Tests for the correctness and skew handling of the general-purpose operators."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number, spark_partition_id

from sightloom.operators import joins, sampling
from sightloom.operators.arrow import create_small_df
from sightloom.operators.grouping import find_skewed_groups, collect_group_members
from sightloom.operators.ordering import top_n, with_row_index, with_lag_columns
from sightloom.plans.photos import catalogue
from sightloom.session import pin
from tests import brute_force
from tests.support import (
    assert_rows,
    group,
    index_by,
    physical_plan,
    rows,
    shuffle_row_counts,
)


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame (keys 1/3 zero, 1/6 null), with coalescing and auto-broadcast off."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark.range(0, 6000, 1, 24).withColumn(
        "key", expr("case when id % 3 = 0 then 0 when id % 6 > 1 then id % 500 end")
    )
    for name in settings:
        spark.conf.unset(name)


def largest_task_share(df):
    sizes = Counter(
        row["task"] for row in rows(df.withColumn("task", spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


def class_photo_labels(tables):
    labels = {
        r["file_path"]: brute_force.label(r["file_path"])
        for r in tables.rows("image_files")
    }
    return {path: label for path, label in sorted(labels.items()) if label}


@pytest.mark.parametrize("group_by", [[], ["key"]])
def test_row_index_matches_row_number_without_partition_skew(skewed, group_by):
    indexed_df = with_row_index(skewed, [desc("id")], group_by)
    expected_index = (
        row_number().over(Window.partitionBy(*group_by).orderBy(desc("id"))) - 1
    )
    assert_rows(indexed_df, rows(skewed.withColumn("position", expected_index)), "id")
    assert largest_task_share(indexed_df) < 0.25


def test_lag_columns_match_window_lag(skewed):
    non_null_df = skewed.dropna()
    lagged_df = with_lag_columns(
        with_row_index(non_null_df, ["id"], ["key"]), ["id"], ["key"]
    )
    lag = F.lag("id").over(Window.partitionBy("key").orderBy("id")).alias("prev_id")
    assert_rows(
        lagged_df.select("id", "prev_id"), rows(non_null_df.select("id", lag)), "id"
    )


def test_top_n_limits_groups_before_shuffle(skewed):
    pre_shuffle_plan = physical_plan(top_n(skewed, 3, ["id"], ["key"])).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_join_matches_plain_join_without_partition_skew(
    spark, skewed, how
):
    lookup_df = spark.range(500).selectExpr("id % 400 as key", "id as value")
    joined_df = joins.lookup_join(skewed, lookup_df, ["key"], how)
    assert_rows(joined_df, rows(skewed.join(lookup_df, "key", how)), *joined_df.columns)
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.usefixtures("as_if_large")
def test_collect_group_members_bounds_array_size_and_keeps_all_ids(skewed):
    duplicated_df = skewed.dropna().union(skewed.dropna())
    chunks = rows(
        collect_group_members(
            duplicated_df, ["key"], ["id"], find_skewed_groups(duplicated_df, ["key"])
        )
    )
    assert max(len(chunk["members"]) for chunk in chunks) <= 32
    ids = sorted(member["id"] for chunk in chunks for member in chunk["members"])
    assert ids == [i for i in range(6000) if i % 6 != 1]


@pytest.mark.usefixtures("as_if_large")
def test_selective_lookup_join_shuffles_only_matching_payloads(spark, skewed):
    facts_df = pin(skewed.selectExpr("id", "sha1(string(id)) as payload"))
    joined_df = joins.lookup_join(
        facts_df, spark.range(5950, 6100), ["id"], selective=True
    )
    assert shuffle_row_counts(joined_df, "payload") == [50]
    assert_rows(joined_df, rows(facts_df.filter("id >= 5950")), "id")


def test_deduplicate_by_key_shuffles_only_duplicate_rows(spark):
    df = pin(
        spark.range(0, 1010, 1, 2).selectExpr("id % 1000 as id", "id % 10 as payload")
    )
    deduplicated_df = joins.deduplicate_by_key(df, ["id"])
    assert shuffle_row_counts(deduplicated_df, "first") == [20]
    assert_rows(deduplicated_df, rows(df.distinct()), "id")


def test_negative_batch_size_returns_all_rows(spark):
    df = spark.range(7).selectExpr("id", "id % 2 as label")
    samples = rows(
        sampling.sample_balanced_batches(df, "id", steps=2, batch_size=-1, seed=0)
    )
    assert index_by(samples, "step", "id").keys() == {*np.ndindex(2, 7)}
    assert index_by(samples, "step", "slot").keys() == {*np.ndindex(2, 7)}


def test_oversized_model_is_rejected_before_collect(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_MODEL_BYTES", 1000)
    df = spark.range(1).selectExpr(
        "array(named_struct('text', repeat('x', 2000))) as nested"
    )
    with pytest.raises(ValueError, match="the model takes"):
        joins.collect_small_table(df, "the model")


@pytest.mark.parametrize(
    ("n", "sizes"), [(0, {}), (1, {"c": 1}), (20, {"a": 17, "b": 1, "c": 2})]
)
def test_ordered_split_rounds_boundaries_down(spark, n, sizes):
    df = create_small_df(spark, [(i**2 - 50,) for i in range(n)], "id bigint")
    actual = rows(
        sampling.ordered_split(df, {"a": 85, "b": 5, "c": 10}, "id").orderBy("id")
    )
    assert [row["split"] for row in actual] == list(Counter(sizes).elements())


def test_bernoulli_batches_sample_photos_at_expected_rate(spark, tables):
    photos = {
        p: label
        for p, label in class_photo_labels(tables).items()
        if p.startswith("train")
    }
    samples = rows(catalogue.bernoulli_batches(spark, tables.dir))
    n = len(photos)
    assert abs(len(index_by(samples, "step", "file_path")) - 15 * n) < 5 * math.sqrt(
        12.75 * n
    )
    assert all(photos[row["file_path"]] == row["label"] for row in samples)
    batch_sizes = np.bincount([row["step"] for row in samples], minlength=100)
    assert 0.7 < batch_sizes.std() / math.sqrt(0.1275 * n) < 1.3
    assert max(map(len, group(samples, "file_path").values())) <= 50


def test_balanced_batches_sample_labels_uniformly_and_photos_by_index(spark, tables):
    photos = class_photo_labels(tables).items()
    classes = group(
        [item for item in photos if brute_force.stable_split(item[0]) == "training"], 1
    )
    samples = rows(catalogue.balanced_batches(spark, tables.dir))
    assert index_by(samples, "step", "slot").keys() == set(np.ndindex(200, 100))
    for sample in samples:
        members = classes[sample["label"]]
        assert sample["file_path"] == members[sample["pick_index"] % len(members)][0]
    label_counts = Counter(sample["label"] for sample in samples)
    bucket_counts = Counter(sample["pick_index"] >> 25 for sample in samples)
    assert label_counts.keys() == classes.keys() and sorted(bucket_counts) == [
        0,
        1,
        2,
        3,
    ]
    for counts in (label_counts, bucket_counts):
        expected = len(samples) / len(counts)
        assert all(
            abs(count - expected) < 4.5 * math.sqrt(expected)
            for count in counts.values()
        )
