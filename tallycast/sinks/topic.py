"""Sink that publishes to a topic backed by Kafka or a folder of Parquet files."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    encode,
    expr,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    try_element_at,
)

from tallycast import files
from tallycast.config import ConfigError, ProducerSettings
from tallycast.sinks.tables import BatchLog
from tallycast.sources.tables import SCHEMAS
from tallycast.workspace import materialize

KAFKA_FORMAT = "kafka"
_HEADERS_TYPE = "array<struct<key: string, value: binary>>"
_RECORD_SCHEMA = f"topic string, key string, value string, headers {_HEADERS_TYPE}"


def kafka_producer_options(producer: ProducerSettings) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": producer.kafka_servers,
        "kafka.acks": producer.acks,
        "kafka.retries": str(producer.retries),
        "kafka.batch.size": str(producer.batch_size),
        "kafka.buffer.memory": str(producer.buffer_memory),
    }


def to_kafka_records(
    messages: DataFrame, topic: str, key: str | None = None, headers: Sequence[str] = ()
) -> DataFrame:
    """Convert ``message`` rows to Spark's Kafka sink schema, with the given columns as headers."""
    header_exprs = (
        f"named_struct('key', '{name}', 'value', binary(string({name})))"
        for name in headers
    )
    return messages.select(
        lit(topic).alias("topic"),
        (col(key) if key else lit(None)).cast("string").alias("key"),
        col("message").alias("value"),
        array(*map(expr, header_exprs)).cast(_HEADERS_TYPE).alias("headers"),
    )


def get_header(name: str, data_type: str) -> Column:
    """Extract the named header as a column of type ``data_type``."""
    value = try_element_at(map_from_entries("headers"), lit(name))
    return value.cast("string").cast(data_type).alias(name)


def append_new_messages(
    messages: DataFrame, folder: str, topic: str, num_partitions: int
) -> DataFrame:
    """Append missing messages to a file-backed topic for subscribers, and return all its records.

    Input rows need ``message``, ``sensor`` (the partition key) and ``logged_at``. New records get
    higher offsets than all existing ones, in no particular order and with gaps.
    """
    log = BatchLog(messages.sparkSession, folder, SCHEMAS["flow_records"])
    incoming = messages.select(
        "sensor", "logged_at", encode("message", "UTF-8").alias("payload")
    )
    existing = log.read().filter(col("topic") == topic)
    max_offset = existing.agg(F.max("record_offset")).first()[0]
    new_records = (
        incoming
        if max_offset is None
        else incoming.exceptAll(existing.select(*incoming.columns))
    )
    metadata_cols = {
        "topic": lit(topic),
        "partition_id": pmod(F.hash("sensor"), lit(num_partitions)),
        "record_offset": monotonically_increasing_id()
        + (0 if max_offset is None else max_offset + 1),
    }
    log.write(new_records.withColumns(metadata_cols), log.batches())
    return log.read().filter(col("topic") == topic)


class TopicSink:
    """Publishes batches of messages, and fails the batch if they cannot be delivered.

    Writes to a file-backed topic are idempotent per ``publisher`` and batch. Kafka delivery is
    at-least-once: a batch may be resent after a crash, so pass the columns that identify a message
    as headers to let consumers deduplicate.
    """

    def __init__(self, spark: SparkSession, producer: ProducerSettings, publisher: str):
        self.spark, self.producer = spark, producer
        self._folder = f"{producer.address}/{producer.topic}"
        publisher_hash = hashlib.sha256(publisher.encode()).hexdigest()[:16]
        self._log = BatchLog(
            spark, f"{self._folder}/publisher={publisher_hash}", _RECORD_SCHEMA
        )

    def publish(
        self,
        messages: DataFrame,
        batch_id: int,
        key: str | None = None,
        headers: Sequence[str] = (),
    ) -> None:
        records = to_kafka_records(messages, self.producer.topic, key, headers)
        if self.producer.kafka_servers:
            writer = records.write.format(KAFKA_FORMAT).mode("append")
            writer.options(**kafka_producer_options(self.producer)).save()
        else:
            self._log.write(records, batch_id)

    def catch_up(
        self,
        messages: DataFrame,
        key: str | None = None,
        headers: Sequence[str] = (),
        revisable: bool = False,
    ) -> DataFrame:
        """Publish this publisher's messages that are missing from a file-backed topic.

        Returns the records for all of ``messages``. The topic is append-only, so a published
        message that is no longer in ``messages`` raises ``ConfigError``, unless ``revisable``
        indicates that consumers let later messages supersede earlier ones.
        """
        if self.producer.kafka_servers:
            raise ValueError(
                "only a topic in a folder can be compared with what it should hold"
            )
        num_batches = self._log.batches()
        records = to_kafka_records(messages, self.producer.topic, key, headers)
        if not num_batches:
            self._log.write(records, 0)
            return self._log.read()
        records = materialize(records)
        existing = self._log.read()
        if not revisable and (outdated_count := existing.exceptAll(records).count()):
            raise ConfigError(
                f"{outdated_count} published messages are outdated: use a new topic"
            )
        self._log.write(records.exceptAll(existing), num_batches)
        return records

    def published(self) -> DataFrame:
        """Read all publishers' records from a file-backed topic."""
        if self.producer.kafka_servers:
            raise ValueError(
                "a Kafka topic is read through Spark's Kafka source, not this sink"
            )
        files.make_folder(self.spark, self._folder)
        return self.spark.read.schema(_RECORD_SCHEMA).parquet(
            self._folder, recursiveFileLookup=True
        )
