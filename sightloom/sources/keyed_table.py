"""Merge-on-read upserts on plain Parquet."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, regexp_extract, xxhash64

from sightloom.operators.arrow import create_small_df
from sightloom.operators.ordering import first_per_key
from sightloom.session import get_table_buckets
from sightloom.sources import storage

_MANIFEST_FILE = "_manifest.json"


def hash_partitioner(*columns: str) -> Callable[[int], Column]:
    """Return a partitioner that assigns buckets by the hash of ``columns``."""
    return lambda n_buckets: pmod(xxhash64(*columns), lit(n_buckets))


@dataclass
class KeyedTable:
    """A table with one row per key, split into buckets that are read and compacted independently.

    An upsert writes only the incoming rows and is atomic and idempotent. That makes the table a
    safe sink for a stream, which may replay its last batch after a restart. Each version's manifest
    lists the live versions of every bucket. Only a single writer is supported.

    ``bucket`` takes the table's number of hash buckets and returns an integer bucket expression,
    which must be the same for all rows with the same key. By default it hashes the key columns.
    """

    path: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 16
    bucket: Callable[[int], Column] | None = None
    _written: dict | None = field(default=None, init=False, repr=False)

    def exists(self, spark: SparkSession) -> bool:
        """Return whether any upsert has been committed."""
        return self._manifest(spark)["version"] > 0

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the rows of ``df``, which must have unique keys."""
        live_versions = self._write(df, replaced=())
        buckets_to_compact = [
            bucket
            for bucket in live_versions
            if len(live_versions[bucket]) > self.snapshot_every
        ]
        if buckets_to_compact:
            self._write(
                self._read(df.sparkSession, buckets_to_compact),
                replaced=buckets_to_compact,
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        return self._read(spark, None)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key, reading only the buckets that ``df`` maps to."""
        buckets_df = df.select(
            self._bucket_of(self._manifest(df.sparkSession))
        ).distinct()
        return self._read(
            df.sparkSession, [str(bucket_id) for (bucket_id,) in buckets_df.collect()]
        )

    def _manifest(self, spark: SparkSession) -> dict:
        if self._written:
            return self._written
        if version_dir := storage.get_latest_version(spark, self.path):
            return json.loads(
                storage.read_bytes(spark, f"{version_dir}/{_MANIFEST_FILE}")
            )
        return {"version": 0, "n_buckets": get_table_buckets(spark), "live": {}}

    def _bucket_of(self, manifest: dict) -> Column:
        return (self.bucket or hash_partitioner(*self.keys))(manifest["n_buckets"])

    def _write(self, df: DataFrame, replaced: Iterable[str]) -> dict[str, list[int]]:
        spark = df.sparkSession
        manifest = self._manifest(df.sparkSession)
        live_versions = manifest["live"] | dict.fromkeys(replaced, [])
        bucketed_df = df.withColumn("bucket", self._bucket_of(manifest)).hint(
            "rebalance", "bucket"
        )
        with storage.new_version(
            spark, self.path, after=manifest["version"]
        ) as version_dir:
            bucketed_df.write.partitionBy("bucket").parquet(f"{version_dir}/rows")
            version = storage.version_number(version_dir)
            for partition_path in storage.find(
                spark, f"{version_dir}/rows", "bucket=*"
            ):
                bucket = partition_path.rpartition("=")[2]
                live_versions[bucket] = [*live_versions.get(bucket, ()), version]
            manifest = manifest | {"version": version, "live": live_versions}
            storage.write_bytes(
                spark, f"{version_dir}/{_MANIFEST_FILE}", json.dumps(manifest).encode()
            )
        self._written = manifest
        return live_versions

    def _read(self, spark: SparkSession, buckets: Iterable[str] | None) -> DataFrame:
        live_versions = self._manifest(spark)["live"]
        base_paths = []
        delta_paths = []
        for bucket in live_versions if buckets is None else buckets:
            version_dirs = (
                storage.version_folder(self.path, number)
                for number in live_versions.get(bucket, ())
            )
            partition_paths = [
                storage.escape_glob(f"{version_dir}/rows/bucket={bucket}")
                for version_dir in version_dirs
            ]
            base_paths += partition_paths[:1]
            delta_paths += partition_paths[1:]
        if not base_paths:
            return create_small_df(spark, [], self.schema)
        snapshot_df = spark.read.schema(self.schema).parquet(*base_paths)
        if not delta_paths:
            return snapshot_df
        changes_df = spark.read.schema(self.schema).parquet(*delta_paths)
        version = regexp_extract(
            "_metadata.file_path", r"/v([0-9]+)/rows/[^/]+/[^/]+$", 1
        )
        latest_df = first_per_key(
            changes_df.withColumn("_age", -version.cast("int")), self.keys, "_age"
        )
        unchanged_df = snapshot_df.join(changes_df, list(self.keys), "anti")
        return unchanged_df.unionByName(latest_df.drop("_age")).select(
            *snapshot_df.columns
        )
