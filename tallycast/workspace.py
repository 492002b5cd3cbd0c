"""Shared storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from tallycast.files import ManagedFolder


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallycast-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, path: str | None, label: str) -> str:
    """Return ``path`` if given, otherwise a new output folder under the shared root."""
    return path or ManagedFolder(spark, get_shared_root(spark), label).path


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a new shared folder that is removed when the application exits."""
    folder = ManagedFolder(spark, get_shared_root(spark), "scratch")
    folder.remove_at_exit()
    return folder.path


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as a new Parquet table and return that table."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_quarantine(
    rows: DataFrame, folder: str, is_rejected: Column
) -> tuple[DataFrame, DataFrame]:
    """Write the accepted and quarantine tables in one pass and return both."""
    labeled_df = rows.withColumn(
        "table", when(is_rejected, "quarantine").otherwise("accepted")
    )
    labeled_df.write.parquet(folder, partitionBy="table")
    stored_df = rows.sparkSession.read.schema(labeled_df.schema).parquet(folder)
    accepted_df = stored_df.filter("table = 'accepted'")
    quarantine_df = stored_df.filter("table = 'quarantine'")
    return accepted_df.drop("table"), quarantine_df.drop("table")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows in shared storage to truncate lineage and give Spark size statistics."""
    return store(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for reuse across several writes and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
