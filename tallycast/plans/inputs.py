"""Subscriptions, models and derived tables used as inputs by the built-in jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallycast.config import ModelSettings, ProducerSettings
from tallycast.functions import clock
from tallycast.models import scoring
from tallycast.models.network import Network
from tallycast.models.weights import load_network
from tallycast.operators import deliveries, frames, outcomes, readings
from tallycast.operators.records import RECORD, deduplicate_records
from tallycast.operators.skew import repartition_small_scan
from tallycast.sources.replay import Replay
from tallycast.sources.tables import (
    read_table,
    read_topic,
    read_modified_files,
    stream_table,
    table_path,
)
from tallycast.streaming.job import StreamJob

POSTS_TOPIC, COUNTER_CHANNEL = "posts", "counter"
FLOWS_TOPIC = "flows"
FORECASTS_TOPIC = "forecasts"
LIVE_MODEL = "live"
BATCH_SECONDS = 1
# Train/test cutoff: earlier slots are used for training and the rest for testing.
TEST_PERIOD_START = datetime(2024, 3, 6)

FRAME_KEY = ("partition_id", "frame_no")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.decode_bodies(
        repartition_small_scan(read_table(spark, data_dir, "queue_messages"))
    )


def filter_posts(rows: DataFrame) -> DataFrame:
    return deliveries.subscribe(rows, POSTS_TOPIC, COUNTER_CHANNEL)


def only_flows(rows: DataFrame) -> DataFrame:
    return rows.filter(col("topic") == FLOWS_TOPIC)


def run_on_files(
    job: StreamJob,
    data_dir: str,
    table: str,
    subscription_filter: Callable[[DataFrame], DataFrame],
    resumable: bool,
    stream_df: DataFrame | None = None,
) -> DataFrame:
    """Run an order-independent job directly on a table's files, or on a given stream of them.

    A ``resumable`` run also reprocesses files that were modified since a previous run.
    """
    if stream_df is None:
        stream_df = subscription_filter(stream_table(job.spark, data_dir, table))
    modified_df = (
        read_modified_files(job.spark, data_dir, table, job.folder)
        if resumable
        else None
    )
    job.run_available(stream_df)
    if modified_df is not None:
        job.take_again(job.prepare(subscription_filter(modified_df)))
    return job.result()


def read_raw_flow_records(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the flows topic without deduplicating, including any extra ``columns``."""
    raw_df = repartition_small_scan(
        read_topic(spark, data_dir, FLOWS_TOPIC), light_work=True
    )
    return raw_df.select(*RECORD, *columns, "payload")


def flow_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return deduplicate_records(read_raw_flow_records(spark, data_dir, *columns))


def read_complete_frames(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return frames.complete_frames(frames.cut(flow_records(spark, data_dir, *columns)))


def valid_frames(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_complete_frames(spark, data_dir, *columns).filter("valid")


def live_model_settings(data_dir: str) -> ModelSettings:
    return ModelSettings(table_path(data_dir, "model_weights"), LIVE_MODEL)


def reliable_producer_settings(address: str, topic: str) -> ProducerSettings:
    return ProducerSettings(
        address,
        topic,
        acks="all",
        retries=5,
        batch_size=64 << 10,
        buffer_memory=32 << 20,
    )


def load_live_network(spark: SparkSession, data_dir: str) -> Network:
    return load_network(read_table(spark, data_dir, "model_weights"), LIVE_MODEL)


def compute_live_forecasts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    network = load_live_network(spark, data_dir)
    return scoring.forecast(valid_frames(spark, data_dir, *columns), network.sequence)


def good_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    reports_df = repartition_small_scan(
        read_table(spark, data_dir, "sensor_readings"), light_work=True
    )
    return readings.good_readings(readings.current_readings(reports_df))


def replay_flows(spark: SparkSession, data_dir: str, replay_dir: str | None) -> Replay:
    return Replay.in_offset_order(read_topic(spark, data_dir, FLOWS_TOPIC), replay_dir)


def replay_reports(
    spark: SparkSession, data_dir: str, replay_dir: str | None, least_slices: int = 2
) -> Replay:
    reports_df = read_table(spark, data_dir, "sensor_readings")
    arrival_time = col("reported_at")
    return Replay.in_order_of(
        reports_df, clock.epoch_seconds(arrival_time), replay_dir, least_slices
    )


def read_labeled_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid frames to the good reading for their next slot, dropping unmatched frames."""
    frames_df = outcomes.with_target_slot(valid_frames(spark, data_dir, "sensor"))
    features_df = frames_df.select(*FRAME_KEY, *readings.SLOT_KEY, "flows")
    return outcomes.join_observed(features_df, good_readings(spark, data_dir))


def compute_live_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's forecast errors, joining first to avoid scoring unlabeled frames."""
    network = load_live_network(spark, data_dir)
    return outcomes.with_error(
        scoring.forecast(read_labeled_frames(spark, data_dir), network.sequence)
    )
