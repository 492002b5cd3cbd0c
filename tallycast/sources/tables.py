"""Readers for the archived tables, each a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallycast import files
from tallycast.operators.skew import repartition_small_scan
from tallycast.sinks.tables import CopyOnWriteTable

SCHEMAS = {
    "flow_records": (
        "topic string, partition_id bigint, record_offset bigint, logged_at timestamp_ntz, "
        "sensor string, payload binary"
    ),
    "queue_messages": (
        "message_id bigint, topic string, channel string, attempt int, "
        "published_at timestamp_ntz, received_at timestamp_ntz, body binary"
    ),
    "sensor_readings": (
        "sensor string, slot_end timestamp_ntz, reading_id bigint, flow int, "
        "reported_at timestamp_ntz"
    ),
    "sensors": "sensor string, road string, capacity int, model_name string",
    "model_weights": (
        "model_name string, layer_no int, kind string, activation string, tensor string, "
        "shape array<int>, weights array<double>"
    ),
    "app_settings": (
        "app_name string, topic string, channel string, batch_seconds bigint, output_folder string"
    ),
    "documents": "doc_id bigint, text string",
}

_MICRO_BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read a topic's archived records, including replayed duplicates."""
    return read_table(spark, data_dir, "flow_records").filter(col("topic") == topic)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files, oldest first, without copying them.

    Use this for jobs whose result does not depend on row order.
    """
    path = table_path(data_dir, name)
    stream = stream_files(spark, path, SCHEMAS[name], micro_batch_bytes(spark))
    return repartition_small_scan(stream, like=read_table(spark, data_dir, name))


def stream_files(
    spark: SparkSession, path: str, schema: str, max_bytes: int | None
) -> DataFrame:
    """Stream a Parquet file, or files arriving under a folder, up to ``max_bytes`` per trigger."""
    if files.is_file(spark, path):
        # Spark's file source rejects a single-file path but accepts a glob that matches it.
        folder, _, name = path.rpartition("/")
        path = f"{folder}/{{{name}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
    ).parquet(path)


def read_modified_files(
    spark: SparkSession, data_dir: str, name: str, progress_folder: str
) -> DataFrame | None:
    """Read the table's files modified since an earlier call, or return None if there are none.

    A file stream tracks files by name, so it would miss in-place changes and reprocess rows that
    were rewritten under a new name. A deleted file therefore counts as modified, with no rows.
    """
    schema = "path string, length bigint, modificationTime timestamp"
    seen_files = CopyOnWriteTable(spark, f"{progress_folder}/files_seen", schema)
    listing = spark.read.load(
        table_path(data_dir, name), "binaryFile", recursiveFileLookup=True
    )
    seen_files.merge(listing, lambda df: df.distinct())
    outdated = seen_files.read().subtract(listing.to(seen_files.schema))
    if outdated.isEmpty():
        return None
    paths = [
        row.path
        for row in listing.select("path").join(outdated, "path", "semi").collect()
    ]
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)


def micro_batch_bytes(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * _MICRO_BATCH_BYTES_PER_CORE
