"""Tests for the shared checkpoint directory and resilience to executor loss."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from sightloom.operators.sampling import ordered_split
from sightloom.plans.numeric.classification import random_split
from sightloom.plans.photos.catalogue import stable_hash_split
from sightloom.session import pin, get_shared_dir
from sightloom.sources.tables import load
from tests.support import physical_plan


def cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_configured_checkpoint_dir():
    assert get_shared_dir(cluster_session("hdfs:///shared/")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session(None))


def test_pin_writes_checkpoint_to_shared_dir(spark):
    get_shared_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    pin(spark.range(5))
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


@pytest.fixture
def scan_of(spark):
    """Yield a function that extracts the untruncated FileScan node from a physical plan."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield lambda df: physical_plan(df).split("FileScan")[1]
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_filters_and_projections_are_pushed_down(spark, tables, scan_of):
    assert "ReadSchema: struct<file_path:string>" in scan_of(
        stable_hash_split(spark, tables.dir)
    )
    assert "EqualTo(dataset,descriptors_train)" in scan_of(
        random_split(spark, tables.dir)
    )


def test_ordered_split_avoids_shuffles_and_joins(spark, tables):
    split_df = ordered_split(
        load(spark, tables.dir, "caption_entries"), {"a": 1, "b": 1}, "entry_id"
    )
    assert "Exchange" not in physical_plan(split_df)
