"""Completeness and latency checks for queue deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import deliveries
from tallycast.sources.tables import read_table


def channel_missing_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List messages delivered to some of their topic's channels but missing from others.

    Every channel should receive the whole topic, so each row is a gap in a consumer's counts.
    """
    return deliveries.find_missing_messages(
        read_table(spark, data_dir, "queue_messages")
    )


def queue_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and data quality issues per subscription and minute.

    Duplicates and redeliveries inflate word counts, and empty or malformed bodies indicate a faulty
    publisher.
    """
    return deliveries.delivery_health(read_table(spark, data_dir, "queue_messages"))


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscription's message backlog at the end of every minute.

    A steadily growing backlog means the consumer is too slow. A negative backlog indicates clock
    skew between the consumer and the broker.
    """
    return deliveries.backlog(read_table(spark, data_dir, "queue_messages"))


def queue_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p95 and p99 delivery latency per subscription, in microseconds.

    These show how long an aggregation by publish time must wait for late-arriving messages.
    """
    return deliveries.delay_percentiles(
        read_table(spark, data_dir, "queue_messages"), [50, 95, 99]
    )
