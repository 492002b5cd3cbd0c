"""Batch forecast jobs for frames from the archived flows topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, split, substring_index

from tallycast.functions import calibration
from tallycast.functions.calibration import DEFAULT_CALIBRATION, DEFAULT_SCALE
from tallycast.functions.numbers import (
    FLOWS_PER_FRAME,
    SEPARATOR,
    format_forecast_message,
)
from tallycast.models import scoring
from tallycast.models.weights import load_networks, require_models
from tallycast.operators import traffic
from tallycast.plans import inputs
from tallycast.plans.inputs import FRAME_KEY
from tallycast.sinks.backfills import ForecastTable
from tallycast.sinks.topic import TopicSink, get_header, to_kafka_records
from tallycast.sources.tables import read_table
from tallycast.workspace import output_folder


def traffic_forecast(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Backfill a forecast for every valid archived frame and return the forecast table.

    ``raw`` is the network's prediction for the next five minutes and ``forecast`` is the calibrated
    value. Invalid frames are quarantined. Rerunning into the same folder overwrites existing
    forecasts for the same frames.
    """
    network = inputs.load_live_network(spark, data_dir)
    table = ForecastTable(spark, output_folder(spark, out_dir, "forecasts"))
    table.backfill(
        inputs.read_complete_frames(spark, data_dir, "sensor", "logged_at"),
        network.sequence,
    )
    return table.forecasts()


def scale_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's flows scaled for model input."""
    scaled = calibration.scale_flows(col("flows"))
    return inputs.valid_frames(spark, data_dir).select(
        *FRAME_KEY, scaled.alias("scaled")
    )


def lstm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live network's uncalibrated output for each frame.

    Each frame's flows are scaled and passed in as one sequence. ``last_output`` is the output at
    the 12th time step, and ``raw`` is that value converted back to a vehicle count.
    """
    return inputs.compute_live_forecasts(spark, data_dir).select(
        *FRAME_KEY, "last_output", "raw"
    )


def unscale_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live network's unscaled output at each time step, with the last as ``raw``."""
    network = inputs.load_live_network(spark, data_dir)
    unscaled = scoring.unscaled_outputs(col("flows"), network.sequence)
    step_outputs = inputs.valid_frames(spark, data_dir).select(
        *FRAME_KEY, unscaled.alias("unscaled")
    )
    return step_outputs.withColumn("raw", get("unscaled", FLOWS_PER_FRAME - 1))


def calibrate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw forecast with its calibration rule and calibrated value."""
    branch = DEFAULT_CALIBRATION.branch(col("raw")).alias("branch")
    return inputs.compute_live_forecasts(spark, data_dir).select(
        *FRAME_KEY, "raw", branch, "forecast"
    )


def lstm_score_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each frame's flows both as 12 independent samples and as one sequence.

    A runtime that treats the time axis as the batch axis does the former, so only the latest flow
    affects its forecast. Compare ``forecast`` with ``sequence_forecast`` to measure the impact.
    """
    network = inputs.load_live_network(spark, data_dir)
    sequence_scored = scoring.forecast(
        inputs.valid_frames(spark, data_dir), network.sequence
    )
    frames = sequence_scored.select(
        *FRAME_KEY, "flows", col("forecast").alias("sequence_forecast")
    )
    scored = scoring.forecast(frames, network.independent)
    return scored.select(*FRAME_KEY, "raw", "forecast", "sequence_forecast")


def forecast_custom_predictor(
    spark: SparkSession,
    data_dir: str,
    *,
    predictor: scoring.Predictor = scoring.persistence,
    scale: float = DEFAULT_SCALE,
) -> DataFrame:
    """Forecast with a custom predictor function instead of a stored network.

    The predictor receives scaled flows, and its 12th output is unscaled and calibrated as usual.
    The default is a persistence baseline, which repeats the latest flow.
    """
    scored = scoring.forecast(inputs.valid_frames(spark, data_dir), predictor, scale)
    scaled = calibration.scale_flows(col("flows"), scale)
    return scored.select(*FRAME_KEY, scaled.alias("scaled"), "raw", "forecast")


def forecast_model_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each frame with the model assigned to its sensor in the ``sensors`` table.

    This allows testing a model on a subset of roads. Frames with an unknown sensor or model fall
    back to the live model. ``model_name`` identifies the model used.
    """
    networks = load_networks(read_table(spark, data_dir, "model_weights"))
    require_models(networks, [inputs.LIVE_MODEL])
    sensors = read_table(spark, data_dir, "sensors").filter(
        col("model_name").isin(*networks)
    )
    frames = inputs.valid_frames(spark, data_dir, "sensor").select(
        *FRAME_KEY, "sensor", "flows"
    )
    enriched = traffic.with_sensor_details(frames, sensors, "model_name")
    scored = scoring.forecast_by_model(
        enriched.fillna(inputs.LIVE_MODEL, "model_name"),
        {name: scoring.Model(network.sequence) for name, network in networks.items()},
    )
    return scored.select(*FRAME_KEY, "sensor", "model_name", "forecast")


def forecast_multi_step(
    spark: SparkSession, data_dir: str, *, steps: int = 6
) -> DataFrame:
    """Recursively forecast ``steps`` slots ahead of each frame (30 minutes by default).

    The network predicts only one slot ahead, so each ``step`` uses the previous forecast as its
    latest input flow.
    """
    network = inputs.load_live_network(spark, data_dir)
    forecasts = scoring.forecast_ahead(
        inputs.valid_frames(spark, data_dir), network.sequence, steps
    )
    return forecasts.select(*FRAME_KEY, "step", "forecast")


def forecast_messages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish all forecasts to the output topic as unkeyed messages and read them back.

    Each message is the input frame with the forecast as its 13th field, so consumers can parse it
    like any other frame. The result also includes the parsed message fields. Reruns publish only
    new frames.
    """
    folder = output_folder(spark, out_dir, "topics")
    sink = TopicSink(
        spark,
        inputs.reliable_producer_settings(folder, inputs.FORECASTS_TOPIC),
        str(data_dir),
    )
    published = sink.catch_up(
        _build_forecast_messages(spark, data_dir), headers=FRAME_KEY
    )
    message = col("value")
    return published.select(
        *(get_header(name, "bigint") for name in FRAME_KEY),
        "topic",
        message.alias("message"),
        substring_index(message, SEPARATOR, FLOWS_PER_FRAME).alias("flows_text"),
        get(split(message, SEPARATOR), FLOWS_PER_FRAME)
        .cast("double")
        .alias("forecast"),
        substring_index(message, SEPARATOR, -1).alias("time_text"),
    )


def kafka_sink_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Kafka records for the forecasts without publishing them."""
    records = to_kafka_records(
        _build_forecast_messages(spark, data_dir), inputs.FORECASTS_TOPIC
    )
    return records.select("topic", "key", "value")


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each frame's predicted flow, latest actual flow and timestamp."""
    return traffic.report(inputs.compute_live_forecasts(spark, data_dir))


def road_forecast_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecasts by road and hour, counting those above their sensor's capacity.

    The result is small enough for a dashboard. Forecasts with no matching road are grouped under
    'unknown' so that none are dropped.
    """
    forecasts = inputs.compute_live_forecasts(spark, data_dir, "sensor", "logged_at")
    projected = forecasts.select(*FRAME_KEY, "sensor", "logged_at", "forecast")
    return traffic.aggregate_hourly_by_road(
        projected, read_table(spark, data_dir, "sensors")
    )


def _build_forecast_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    message = format_forecast_message(col("flows"), col("forecast"), col("frame_time"))
    return inputs.compute_live_forecasts(spark, data_dir).select(
        *FRAME_KEY, message.alias("message")
    )
