"""Subscribe to a partitioned topic backed by Kafka or a folder of Parquet files."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tallycast.config import ConsumerSettings
from tallycast.functions import clock
from tallycast.functions.text import decode_text
from tallycast.operators.skew import lookup
from tallycast.sinks.tables import CopyOnWriteTable
from tallycast.sources.tables import SCHEMAS, stream_files

KAFKA_FORMAT = "kafka"
_MAX_SCAN_FILTERS = 32


def open_topic(
    spark: SparkSession,
    consumer: ConsumerSettings,
    progress_folder: str,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Return the topic's records as a stream with the ``flow_records`` schema.

    The first run starts after the ``last_offset`` of each ``partition_id`` in ``positions``, and
    at the earliest offset of all other partitions. Without ``positions``, the offset reset policy
    applies. Saved progress takes precedence over both.

    Kafka requires Spark's Kafka connector on the classpath. In a file-backed topic, each
    partition's records must arrive in offset order, though duplicates of earlier records are safe.
    File-backed topics have no consumer groups: every consumer with its own progress folder
    receives the entire topic.
    """
    if consumer.kafka_servers:
        last_offsets = (
            None
            if positions is None
            else dict(_get_end_offsets(positions, "last_offset").collect())
        )
        options = kafka_consumer_options(consumer, last_offsets)
        return from_kafka(
            spark.readStream.format(KAFKA_FORMAT).options(**options).load()
        )

    record_schema = SCHEMAS["flow_records"]
    topic_filter = col("topic") == consumer.topic
    offset_schema = "partition_id bigint, skipped_to bigint"
    skipped_offsets = CopyOnWriteTable(
        spark, f"{progress_folder}/skipped", offset_schema
    )
    if not skipped_offsets.exists():
        if positions is not None:
            skipped_offsets.replace(_get_end_offsets(positions, "last_offset"))
        elif consumer.reset == "latest":
            existing = spark.read.schema(record_schema).parquet(
                consumer.address, recursiveFileLookup=True
            )
            skipped_offsets.replace(
                _get_end_offsets(existing.filter(topic_filter), "record_offset")
            )
        else:
            skipped_offsets.clear()
    stream = stream_files(
        spark, consumer.address, record_schema, consumer.max_bytes_per_batch
    )
    stream = stream.filter(topic_filter)
    return (
        stream
        if skipped_offsets.is_empty()
        else _beyond(stream, skipped_offsets.read())
    )


def _get_end_offsets(df: DataFrame, offset_col: str) -> DataFrame:
    return df.groupBy("partition_id").agg(F.max(offset_col).alias("skipped_to"))


def _beyond(records: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Keep records after their partition's end offset. Coarse filters enable predicate pushdown."""
    sorted_offsets = end_offsets.orderBy("skipped_to").collect()
    chunk_size = len(sorted_offsets) // _MAX_SCAN_FILTERS + 1
    for start in range(0, len(sorted_offsets), chunk_size):
        partitions, offsets = zip(*sorted_offsets[start : start + chunk_size])
        is_skipped = col("partition_id").isin(*partitions) & (
            col("record_offset") <= offsets[0]
        )
        records = records.filter(~is_skipped)
    joined = lookup(records, end_offsets, ["partition_id"], "left")
    return joined.filter("skipped_to IS NULL OR record_offset > skipped_to").drop(
        "skipped_to"
    )


def kafka_consumer_options(
    consumer: ConsumerSettings, last_offsets: Mapping[int, int] | None = None
) -> dict[str, str]:
    """Build options for Spark's Kafka source, which checkpoints offsets but never commits them."""
    starting_offsets = consumer.reset if last_offsets is None else "earliest"
    if last_offsets:
        # Spark requires an offset for every partition; -2 means earliest.
        offsets = dict.fromkeys(range(consumer.partitions or max(last_offsets)), -2)
        offsets |= {partition: offset + 1 for partition, offset in last_offsets.items()}
        starting_offsets = json.dumps({consumer.topic: offsets})
    return {
        "kafka.bootstrap.servers": consumer.kafka_servers,
        "kafka.group.id": consumer.group_id,
        "subscribe": consumer.topic,
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": str(consumer.max_records_per_batch),
    }


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``flow_records`` schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("record_offset"),
        clock.from_epoch_micros(unix_micros("timestamp")).alias("logged_at"),
        decode_text(col("key")).alias("sensor"),
        col("value").alias("payload"),
    )
