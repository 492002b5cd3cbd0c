"""Idempotent appends and upserts on plain Parquet, safe to retry after a failure.

None of these tables support concurrent writers.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from tallycast import files
from tallycast.functions import clock
from tallycast.operators.counts import sum_partial_counts
from tallycast.operators.skew import rebalance_for_write, lookup

# Bucket IDs are taken modulo this value, which bounds the bucket count regardless of the data.
NUM_BUCKETS = 4096


def bucket_of(value: Column) -> Column:
    return pmod(value, lit(NUM_BUCKETS)).cast("int")


def time_bucket(column: str, interval_seconds: int) -> Column:
    return bucket_of(clock.interval_index(col(column), interval_seconds))


def get_affected_buckets(df: DataFrame, bucket: Column) -> set[int]:
    """Return the distinct bucket IDs of the rows in ``df``."""
    return {row[0] for row in df.select(bucket).distinct().collect()}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and can prune from joins."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


def _parse_version(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])


class _BucketedTable:
    """A Parquet table partitioned into numbered buckets.

    Rows are partitioned by the ``bucket`` expression so that a job can read only the buckets it
    needs; without one there is a single bucket. A ``section`` expression adds a partition level
    that separates categories of rows, such as valid and quarantined, in a single write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        bucket: Column | None = None,
        section: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.bucket = bucket
        self.section = section
        self.schema = StructType.fromDDL(schema)

    def _write_buckets(
        self, df: DataFrame, folder: str, expected_buckets: int = 0
    ) -> list[int]:
        df, partition_cols = df.to(self.schema), []
        if self.bucket is not None:
            df = rebalance_for_write(
                df.withColumn("bucket", self.bucket), "bucket", expected_buckets
            )
            partition_cols.append("bucket")
        if self.section is not None:
            df = df.withColumn("section", self.section)
            partition_cols.append("section")
        target_path = folder if "bucket" in partition_cols else f"{folder}/bucket=0"
        df.write.parquet(target_path, partitionBy=partition_cols)
        return files.list_partition_values(self.spark, folder, "bucket")

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        paths = (f"{self.path}/{folder}" for folder in folders)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


class BatchLog(_BucketedTable):
    """An append-only table with idempotent writes per micro-batch ID."""

    def write(self, df: DataFrame, batch_id: int) -> set[int]:
        """Stage the rows, move them into the table and return the affected buckets."""
        staging = files.ManagedFolder(self.spark, self.path, "_draft")
        buckets = self._write_buckets(df, staging.path)
        for bucket in buckets:
            target_path = f"{self.path}/{self._part(bucket, batch_id)}"
            if not files.exists(self.spark, target_path):
                files.move(self.spark, f"{staging.path}/bucket={bucket}", target_path)
        staging.remove()
        return set(buckets)

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets, or the whole table by default."""
        bucket_ids = (
            files.list_partition_values(self.spark, self.path, "bucket")
            if buckets is None
            else buckets
        )
        existing_ids = (
            n for n in bucket_ids if files.exists(self.spark, f"{self.path}/bucket={n}")
        )
        return self._read_folders([f"bucket={n}" for n in existing_ids])

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows that one micro-batch wrote to a single-bucket table."""
        return self._read_folders([self._part(0, batch_id)])

    def read_sums(
        self, *count_cols: str, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Sum counts across micro-batches, skipping the shuffle for buckets with a single batch."""
        bucket_ids = set(
            files.list_partition_values(self.spark, self.path, "bucket")
            if buckets is None
            else buckets
        )
        multi_batch_buckets = {n for n in bucket_ids if self.batches(n) > 1}
        return self.read(bucket_ids - multi_batch_buckets).unionByName(
            sum_partial_counts(self.read(multi_batch_buckets), *count_cols)
        )

    def batches(self, bucket: int = 0) -> int:
        """Return the number of micro-batches that have written to a bucket."""
        return files.count(self.spark, f"{self.path}/bucket={bucket}")

    @staticmethod
    def _part(bucket: int, batch_id: int) -> str:
        return f"bucket={bucket}/micro_batch={batch_id}"


class VersionedTable(_BucketedTable):
    """A table whose changes are committed atomically as versions.

    Each version is a new folder. Its manifest maps each bucket to a folder and is written last, so
    readers see only committed versions. A write for a version that is already committed is treated
    as a replay and ignored.
    """

    _written: Sequence[files.ManagedFolder] = ()

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return self._current()[0]

    def exists(self) -> bool:
        return self.has(0)

    def has(self, version: int | None) -> bool:
        return version is not None and version <= self.version()

    def is_empty(self) -> bool:
        return not self._current()[1]

    def _next_folder(self, version: int | None) -> files.ManagedFolder:
        version = self._current()[0] + 1 if version is None else version
        return files.ManagedFolder(self.spark, self.path, f"{version:012d}")

    def _current(self) -> tuple[int, dict[int, str]]:
        """Return the latest committed version and its bucket-to-path mapping."""
        for name in sorted(files.names(self.spark, self.path), reverse=True):
            manifest_path = f"{self.path}/{name}/_manifest.json"
            if files.exists(self.spark, manifest_path):
                manifest = json.loads(files.read_text(self.spark, manifest_path))
                return _parse_version(name), {
                    int(n): path for n, path in manifest.items()
                }
        return -1, {}

    def _commit(
        self,
        folder: files.ManagedFolder,
        written: list[int],
        replaced: Collection[int] | None,
    ) -> None:
        previous = self._current()[1]
        manifest = {
            n: previous[n]
            for n in previous
            if replaced is not None and n not in replaced
        }
        manifest |= {bucket: f"{folder.name}/bucket={bucket}" for bucket in written}
        files.write_text(
            self.spark, f"{folder.path}/_manifest.json", json.dumps(manifest)
        )

        # Vacuum this writer's unreferenced versions. Retain the previous one for active readers.
        in_use = {
            path.partition("/")[0] for path in (*previous.values(), *manifest.values())
        }
        for superseded in (old for old in self._written if old.name not in in_use):
            superseded.remove()
        self._written = [*(old for old in self._written if old.name in in_use), folder]


class CopyOnWriteTable(VersionedTable):
    """A table that applies changes by rewriting the affected buckets.

    Suitable for backfills and small state. Use ``bucket_of`` to keep the manifest small.
    """

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        manifest = self._current()[1]
        return self._read_folders(
            [manifest[n] for n in manifest if buckets is None or n in buckets]
        )

    def last_rewritten(self) -> set[int]:
        """Return the buckets that the latest version wrote rows to."""
        version, manifest = self._current()
        return {
            bucket
            for bucket, path in manifest.items()
            if _parse_version(path) == version
        }

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Rewrite the affected buckets by applying ``combine`` to their rows plus ``changes``."""
        if not self.has(version):
            buckets = self._buckets_to_rewrite(changes)
            unioned = changes.to(self.schema).unionByName(self.read(buckets))
            self.replace(combine(unioned), version, buckets)

    def upsert(
        self, df: DataFrame, keys_df: DataFrame, version: int | None = None
    ) -> None:
        """Delete existing rows that match ``keys_df`` on all of its columns, and insert ``df``."""
        if self.is_empty():
            self.replace(df, version)
        elif not self.has(version):
            buckets = self._buckets_to_rewrite(keys_df)
            unmatched = lookup(
                self.read(buckets), keys_df, keys_df.columns, "left_anti", salts=1
            )
            self.replace(df.to(self.schema).unionByName(unmatched), version, buckets)

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        buckets: Collection[int] | None = None,
    ) -> None:
        """Overwrite the given buckets, or the whole table by default, with ``df``."""
        if self.has(version):
            return
        folder = self._next_folder(version)
        self._commit(
            folder, self._write_buckets(df, folder.path, len(buckets or ())), buckets
        )

    def clear(self) -> None:
        """Truncate the table by committing an empty version."""
        self._commit(self._next_folder(None), [], None)

    def _buckets_to_rewrite(self, changes: DataFrame) -> set[int] | None:
        return (
            None if self.bucket is None else get_affected_buckets(changes, self.bucket)
        )
