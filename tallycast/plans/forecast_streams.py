"""Streaming forecast jobs that run on a replay of the archived topic log."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, coalesce, col, lit, try_add, when

from tallycast.config import ConsumerSettings, ForecastConfig, ModelSettings, Rollout
from tallycast.functions import clock
from tallycast.functions.numbers import FRAME_LENGTH, count_fields
from tallycast.functions.text import decode_text
from tallycast.models.network import Layer, Network, dense
from tallycast.models.scoring import Predictor
from tallycast.models.weights import ModelStore, InferenceSettings
from tallycast.operators import frames, readings
from tallycast.operators.records import deduplicate_records
from tallycast.plans import inputs
from tallycast.plans.inputs import FRAME_KEY
from tallycast.sinks.backfills import ForecastTable
from tallycast.sinks.topic import get_header, append_new_messages
from tallycast.sources.replay import PAUSE, Replay, OrderingRequirement
from tallycast.sources.tables import read_table, read_topic, table_path
from tallycast.streaming import monitors
from tallycast.streaming.forecast import ForecastJob
from tallycast.streaming.framing import open_positions_table
from tallycast.streaming.job import running
from tallycast.workspace import output_folder, create_scratch_folder

# These layers replace calibration by amplifying the live network's output outside a middle range.
_STRETCHING_LAYERS = (
    dense("relu", [[1, -1]], [-0.5, 0.4]),
    dense("tanh", [[0.4], [-0.25]], [0.05]),
    dense("linear", [[8]], [0.06]),
)
_READINGS_PARTITIONS = 16


def traffic_forecast_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    report: Callable[[DataFrame], None] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the forecast job on the flows topic and return the published forecasts.

    Each forecast is stored with its message, the latest ``actual`` flow and the frame time. The
    ``report`` callback also receives the results of each micro-batch.
    """
    job = _build_job(spark, _build_config(spark, data_dir, out_dir), report=report)
    forecasts = job.run_replay(inputs.replay_flows(spark, data_dir, out_dir))
    return forecasts.select(
        *FRAME_KEY, "flows", "forecast", "actual", "frame_time", "message"
    )


def traffic_forecast_single_buffer(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run the forecast job with a single buffer shared by all partitions.

    Any one-second batch containing a malformed number is dropped entirely. This mode matches the
    behaviour of a single consumer loop. Frames may mix partitions, so results are only correct if
    every record contains complete frames.
    """
    config = replace(
        _build_config(spark, data_dir, out_dir),
        buffer="single",
        bad_number="skip_batch",
    )
    epoch_second = clock.epoch_seconds(col("logged_at"))
    ordering = OrderingRequirement(["topic"], epoch_second)
    replay = Replay.in_order_of(
        _read_flows(spark, data_dir), epoch_second, out_dir, strict=ordering
    )
    forecasts = _build_job(spark, config).run_replay(replay)
    return forecasts.select(
        "frame_no", "batch_start", "flows", "forecast", "frame_time"
    )


def traffic_forecast_stream_restart(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Test recovery by restarting the forecast job mid-frame, and return the stored forecasts.

    Each partition pauses after its first record with a partial frame, or halfway if it has none.
    The micro-batch before the pause is also interrupted, so the restarted job must reprocess it.
    """
    has_partial_frame = count_fields(decode_text(col("payload"))) % FRAME_LENGTH != 0
    offset = col("record_offset")
    offset_after_partial = try_add(F.min(when(has_partial_frame, offset)), lit(1))
    resume_offset = coalesce(offset_after_partial, ceil(avg(offset)))
    replay = Replay.with_pause(_read_flows(spark, data_dir), resume_offset, out_dir)
    config = _build_config(spark, data_dir, out_dir)
    if replay.has_slice(before=PAUSE - 1):
        _build_job(spark, config).run_replay(replay, before=PAUSE - 1)
    _build_job(spark, config).run_until_interrupted(replay)
    return (
        _build_job(spark, config)
        .run_replay(replay)
        .select(*FRAME_KEY, "flows", "forecast", "frame_time")
    )


def traffic_forecast_stream_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    joined_at: datetime = datetime(2024, 3, 4, 8),
    out_dir: str | None = None,
) -> DataFrame:
    """Run the forecast job as a new consumer that skips the topic's backlog at ``joined_at``.

    This uses the 'latest' offset reset policy. Framing starts at the first field consumed, even if
    the producer was mid-frame at that point.
    """
    replay = Replay.with_pause(
        _read_flows(spark, data_dir), _first_offset_from(joined_at), out_dir
    )
    replay.release_until_pause()
    forecasts = _build_job(
        spark, _build_config(spark, data_dir, out_dir, reset="latest")
    ).run_replay(replay)
    return forecasts.select(*FRAME_KEY, "record_offset", "frame_time", "forecast")


def forecast_model_swap_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    rollout: Rollout = Rollout("deep", datetime(2024, 3, 5, 12)),
    out_dir: str | None = None,
) -> DataFrame:
    """Restart the forecast job to roll out a second model at a given log timestamp.

    Offsets and partial frames persist across the restart, so every frame is scored exactly once.
    ``model_name`` identifies the model used.
    """
    replay = Replay.with_pause(
        _read_flows(spark, data_dir), _first_offset_from(rollout.start), out_dir
    )
    config = _build_config(spark, data_dir, out_dir)
    _build_job(spark, config).run_replay(replay, before=PAUSE)
    config = replace(config, model=replace(config.model, rollout=rollout))
    return (
        _build_job(spark, config)
        .run_replay(replay)
        .select(*FRAME_KEY, "model_name", "forecast")
    )


def forecast_own_network_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    layers: Sequence[Layer] | None = None,
    usage: InferenceSettings = InferenceSettings(scale=0.005, calibrated=False),
    out_dir: str | None = None,
) -> DataFrame:
    """Save a custom network and its inference settings, then forecast with the saved model.

    Unknown activations and mismatched shapes are rejected before any record is read. ``layers``
    defaults to the live model's layers followed by relu, tanh and linear layers.
    """
    layers = layers or [
        *inputs.load_live_network(spark, data_dir).layers,
        *_STRETCHING_LAYERS,
    ]
    config = _build_config(spark, data_dir, out_dir)
    store = ModelStore(spark, f"{config.output_folder}/weights")
    job = _build_job(
        spark, replace(config, model=store.release("own", Network(layers), usage))
    )
    forecasts = job.run_replay(inputs.replay_flows(spark, data_dir, out_dir))
    return forecasts.select(*FRAME_KEY, "frame_time", "forecast")


def forecast_any_lag_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    lag: int = 24,
    predictor: Predictor | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Replay the archived readings through the forecast job in frames of ``lag`` flows.

    Use this to test a predictor that needs more or less history than sensors send. Each window of
    ``lag`` consecutive readings becomes a message. The default predictor smooths the flows.
    """
    smoothing_model = ModelSettings(predictor="tallycast.models.scoring:smoothing")
    config = replace(
        _build_config(spark, data_dir, out_dir), lag=lag, model=smoothing_model
    )
    windows = readings.windows(inputs.good_readings(spark, data_dir), lag)
    messages = readings.windows_to_messages(windows, whole_seconds=False)
    messages = messages.withColumnRenamed("slot_end", "logged_at")
    folder = f"{config.output_folder}/input_topic"
    records = append_new_messages(
        messages, folder, inputs.FLOWS_TOPIC, _READINGS_PARTITIONS
    )
    job = _build_job(spark, config, predictor=predictor)
    forecasts = job.run_replay(Replay.in_offset_order(records, out_dir))
    return forecasts.select("sensor", "frame_time", "flows", "raw", "forecast")


def traffic_forecast_handover(
    spark: SparkSession,
    data_dir: str,
    *,
    handed_over_at: datetime = datetime(2024, 3, 6),
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill historical records, then start streaming from the backfill's final positions.

    Every valid frame gets one forecast, with ``made_by`` set to 'backfill' or 'stream'.
    """
    folder = output_folder(spark, out_dir, "handover")
    replay = Replay.with_pause(
        _read_flows(spark, data_dir), _first_offset_from(handed_over_at), out_dir
    )
    backfill_table = ForecastTable(spark, f"{folder}/backfill")
    positions = open_positions_table(spark, f"{folder}/backfill_positions")
    if not positions.exists():
        replay.release_until_pause()
        historical_records = deduplicate_records(replay.released())
        network = inputs.load_live_network(spark, data_dir)
        backfill_table.backfill(
            frames.complete_frames(frames.cut(historical_records)), network.sequence
        )
        positions.replace(frames.final_positions(historical_records))

    replay.release()
    config = replace(
        _build_config(spark, data_dir, f"{folder}/stream"), start_from=positions.path
    )
    streamed = _build_job(spark, config).run_replay(replay)
    columns = (*FRAME_KEY, "frame_time", "forecast")
    backfilled = backfill_table.forecasts().selectExpr(
        *columns, "'backfill' AS made_by"
    )
    return backfilled.unionByName(streamed.selectExpr(*columns, "'stream' AS made_by"))


def traffic_forecast_live_topics(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run the forecast job in real time while feeding its input topic, then read its output topic.

    Both topics are local folders here. With ``kafka://`` addresses, the same job uses Kafka brokers.
    """
    replay = inputs.replay_flows(spark, data_dir, out_dir)
    config = _build_config(spark, data_dir, out_dir)
    job = _build_job(
        spark, replace(config, consumer=replace(config.consumer, address=replay.inbox))
    )
    with running(job.start_live()) as query:
        replay.feed(query)
    key_columns = (get_header(name, "bigint") for name in FRAME_KEY)
    return job.sink.published().select(
        *key_columns, "topic", col("value").alias("message")
    )


def latest_forecast_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the forecast for each sensor's latest frame into a table keyed by sensor.

    This allows the current forecast to be looked up without scanning the full history.
    """
    folder = output_folder(spark, out_dir, "latest-forecasts")
    job = monitors.LatestForecastJob(
        spark, folder, inputs.live_model_settings(data_dir)
    )
    return job.run_replay(inputs.replay_flows(spark, data_dir, out_dir))


def congestion_episodes_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each sensor's over-capacity forecasts into congestion episodes.

    One alert per episode is more useful than one per forecast. An episode ends after more than ten
    minutes with no over-capacity forecast. Each row includes the forecast count and ``peak``.
    """
    folder = output_folder(spark, out_dir, "congestion")
    sensors = read_table(spark, data_dir, "sensors")
    job = monitors.CongestionJob(
        spark, folder, inputs.live_model_settings(data_dir), sensors
    )
    return job.run_replay(inputs.replay_flows(spark, data_dir, out_dir))


def forecast_outcomes_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Join the forecast stream to the stream of observed readings.

    Each row has the ``observed`` count for the target slot and the forecast ``error``. The row is
    updated if the count is later corrected, and deleted if the count is retracted.
    """
    records = inputs.replay_flows(spark, data_dir, out_dir)
    reports = inputs.replay_reports(spark, data_dir, out_dir and f"{out_dir}/reports")
    folder = output_folder(spark, out_dir, "outcomes")
    job = monitors.OutcomeJob(spark, folder, inputs.live_model_settings(data_dir))
    return job.run_in_steps(
        job.combine(records.stream(), reports.stream()), records, reports
    )


def _read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, data_dir, inputs.FLOWS_TOPIC)


def _first_offset_from(time: datetime) -> Column:
    return F.min(
        when(col("logged_at") >= clock.timestamp_literal(time), col("record_offset"))
    )


def _build_config(
    spark: SparkSession, data_dir: str, out_dir: str | None, reset: str = "earliest"
) -> ForecastConfig:
    folder = output_folder(spark, out_dir, "forecast-stream")
    log_path = table_path(data_dir, "flow_records")
    return ForecastConfig(
        app_name="traffic_forecast",
        batch_seconds=inputs.BATCH_SECONDS,
        output_folder=folder,
        consumer=ConsumerSettings(log_path, inputs.FLOWS_TOPIC, "forecasters", reset),
        producer=inputs.reliable_producer_settings(
            f"{folder}/topics", inputs.FORECASTS_TOPIC
        ),
        model=inputs.live_model_settings(data_dir),
    )


def _build_job(spark: SparkSession, config: ForecastConfig, **options) -> ForecastJob:
    """Save ``config`` to a file and build the job from it, the same way the CLI does."""
    config_file = config.save(spark, f"{create_scratch_folder(spark)}/forecast.json")
    return ForecastJob.from_file(spark, config_file, **options)
