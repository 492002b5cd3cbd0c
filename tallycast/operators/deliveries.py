"""Data quality checks and metrics for message queue deliveries.

A message is delivered to each channel of its topic in one or more attempts, and each delivery may
have duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    is_valid_utf8,
    lit,
    min_by,
    octet_length,
    struct,
    zeroifnull,
)

from tallycast.functions import clock
from tallycast.functions.text import decode_text
from tallycast.operators.ranks import approximate_percentiles
from tallycast.operators.skew import lookup
from tallycast.workspace import materialize

SUBSCRIPTION_KEY = ("topic", "channel")
MESSAGE_KEY = (*SUBSCRIPTION_KEY, "message_id")
DELIVERY_KEY = (*MESSAGE_KEY, "attempt")


def decode_bodies(deliveries: DataFrame) -> DataFrame:
    """Replace ``body`` with its decoded text in a ``message`` column."""
    return deliveries.withColumn("message", decode_text(col("body"))).drop("body")


def subscribe(deliveries: DataFrame, topic: str, channel: str) -> DataFrame:
    return deliveries.filter((col("topic") == topic) & (col("channel") == channel))


def get_first_attempts(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return the lowest attempt per message and channel, with that attempt's ``columns``."""
    first_values = (min_by(column, "attempt").alias(column) for column in columns)
    return deliveries.groupBy(*MESSAGE_KEY).agg(
        F.min("attempt").alias("attempt"), *first_values
    )


def find_missing_messages(deliveries: DataFrame) -> DataFrame:
    """Find messages that were never delivered to one of their topic's channels.

    Only partially delivered messages are joined to their topic's channels.
    """
    channels = materialize(deliveries.select(*SUBSCRIPTION_KEY).distinct())
    channel_counts = channels.groupBy("topic").agg(count("*").alias("channels"))
    received = deliveries.groupBy(*MESSAGE_KEY).agg(
        F.min("published_at").alias("published_at")
    )
    messages = received.groupBy("topic", "message_id").agg(
        F.min("published_at").alias("published_at"),
        count("*").alias("channels_reached"),
    )
    partially_delivered = lookup(messages, channel_counts, ["topic"]).filter(
        "channels_reached < channels"
    )
    return (
        lookup(partially_delivered, channels, ["topic"])
        .join(received, list(MESSAGE_KEY), "left_anti")
        .select(*MESSAGE_KEY, "published_at", "channels_reached")
    )


def delivery_health(deliveries: DataFrame) -> DataFrame:
    """Summarize volume, duplicates, redeliveries and invalid bodies per subscription and minute.

    Message bodies are never shuffled.
    """
    deduplicated = deliveries.groupBy(
        *DELIVERY_KEY,
        "received_at",
        zeroifnull(octet_length("body")).alias("bytes"),
        is_valid_utf8(col("body").cast("string")).alias("decodes"),
    ).count()
    minute_start = clock.interval_start(col("received_at"), clock.MINUTE)
    return deduplicated.groupBy(
        *SUBSCRIPTION_KEY, minute_start.alias("minute_start")
    ).agg(
        count("*").alias("deliveries"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        count_if(col("attempt") > 1).alias("redeliveries"),
        count_if(col("bytes") == 0).alias("no_body"),
        count_if(~col("decodes")).alias("malformed"),
        F.sum("bytes").alias("body_bytes"),
    )


def backlog(deliveries: DataFrame) -> DataFrame:
    """Count published and received messages and the running backlog per subscription and minute."""

    def build_event(timestamp_column: str, published: int, received: int) -> Column:
        return struct(
            clock.interval_index(col(timestamp_column), clock.MINUTE).alias("minute"),
            lit(published).alias("published"),
            lit(received).alias("received"),
        )

    events = array(build_event("published_at", 1, 0), build_event("received_at", 0, 1))
    minute_counts = (
        get_first_attempts(deliveries, "published_at", "received_at")
        .select(*SUBSCRIPTION_KEY, inline(events))
        .groupBy(*SUBSCRIPTION_KEY, "minute")
        .agg(F.sum("published").alias("published"), F.sum("received").alias("received"))
    )
    # Each window partition has one row per minute, regardless of message volume.
    cumulative_window = Window.partitionBy(*SUBSCRIPTION_KEY).orderBy("minute")
    return minute_counts.select(
        *SUBSCRIPTION_KEY,
        clock.from_epoch_seconds(col("minute") * clock.MINUTE).alias("minute_start"),
        "published",
        "received",
        F.sum(col("published") - col("received"))
        .over(cumulative_window)
        .alias("backlog"),
    )


def delay_percentiles(deliveries: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate publish-to-receive latency percentiles per subscription, in microseconds."""
    delays = (
        deliveries.select(*DELIVERY_KEY, "published_at", "received_at")
        .distinct()
        .withColumn(
            "delay_us", clock.micros_between(col("published_at"), col("received_at"))
        )
    )
    return approximate_percentiles(
        delays, SUBSCRIPTION_KEY, "delay_us", percentiles, "deliveries"
    )
