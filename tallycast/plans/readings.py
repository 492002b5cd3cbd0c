"""Jobs that maintain the archived sensor readings and use them for forecasting and training."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallycast.functions import clock
from tallycast.functions.calibration import DEFAULT_SCALE, UNCALIBRATED
from tallycast.models import baselines, scoring, training
from tallycast.models.release import CANDIDATE, LIVE, RELEASED, ModelRelease
from tallycast.models.weights import InferenceSettings, load_network, to_weights_table
from tallycast.operators import alignment, readings, repair
from tallycast.operators.readings import SLOT_KEY
from tallycast.plans import inputs
from tallycast.sinks.tables import CopyOnWriteTable
from tallycast.sinks.topic import TopicSink, get_header
from tallycast.streaming.readings import ReadingsJob, RollingForecastJob, FineTuningJob
from tallycast.workspace import materialize, output_folder, store

# Minimum number of consecutive identical readings for a counter to be considered stuck.
_STUCK_READINGS = 6


def readings_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert the latest report for each sensor and slot into a table.

    Handles late, duplicate and corrected reports. A reading is ``good`` unless it was retracted or
    is a fault code.
    """
    job = ReadingsJob(spark, output_folder(spark, out_dir, "readings"))
    return job.run_replay(
        inputs.replay_reports(spark, data_dir, out_dir, least_slices=3)
    )


def readings_repair(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a gap-filled table of readings, recording the ``source`` of each value.

    Good readings come from the 'archive'. Missing slots use the most frequent value in the frames
    sent to the 'topic'. Remaining gaps of up to three slots are 'interpolated', and longer gaps are
    left unfilled.
    """
    runs_df = alignment.split_at_timestamps(
        inputs.flow_records(spark, data_dir, "sensor")
    )
    votes_df = repair.count_flow_votes(alignment.recover_frames(runs_df))
    reconciled_df = repair.reconcile_flows(
        inputs.good_readings(spark, data_dir), votes_df
    )
    schema = "sensor string, slot_end timestamp_ntz, flow double, source string"
    repaired_table = CopyOnWriteTable(
        spark, output_folder(spark, out_dir, "repaired-readings"), schema
    )
    repaired_table.replace(repair.interpolate_gaps(reconciled_df))
    return repaired_table.read()


def readings_to_messages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish each complete one-hour window of readings as a frame, keyed by sensor.

    This gives the forecast job realistic input for any period that the archive covers. A rerun
    publishes only frames that are new or were changed by a correction.
    """
    messages_df = readings.windows_to_messages(
        readings.windows(inputs.good_readings(spark, data_dir))
    )
    folder = output_folder(spark, out_dir, "topics")
    sink = TopicSink(
        spark,
        inputs.reliable_producer_settings(folder, inputs.FLOWS_TOPIC),
        str(data_dir),
    )
    published_df = sink.catch_up(
        messages_df, key="sensor", headers=["slot_end"], revisable=True
    )
    keyed_df = published_df.select(
        "key", get_header("slot_end", "timestamp_ntz"), "value"
    )
    return keyed_df.toDF(*SLOT_KEY, "message")


def forecast_from_readings_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Forecast directly from sensor reports, for each complete one-hour window of readings.

    This removes the need for sensors to assemble frames. Stored forecasts are updated on late
    reports, corrections and retractions.
    """
    folder = output_folder(spark, out_dir, "rolling-forecasts")
    job = RollingForecastJob(spark, folder, inputs.live_model_settings(data_dir))
    return job.run_replay(inputs.replay_reports(spark, data_dir, out_dir))


def stuck_counters(
    spark: SparkSession, data_dir: str, *, least_readings: int = _STUCK_READINGS
) -> DataFrame:
    """Find sensors with a constant count for 30 minutes or more, which is rare in real traffic."""
    return readings.find_stuck_runs(
        inputs.good_readings(spark, data_dir), least_readings
    )


def fit_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the factors that would map each sensor's flows, and everyone's, onto 0 to 1.

    ``above_fixed`` counts the readings that the fixed factor of 1/197 takes beyond 1.
    """
    return readings.fit_scales(inputs.good_readings(spark, data_dir))


def time_of_day_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test period using each sensor's historical mean for the same hour of day.

    It needs no recent flows, so it can serve as a fallback while a sensor is inactive. ``basis``
    indicates whether the hourly mean or the sensor's overall mean was used, or neither existed.
    """
    readings_df = inputs.good_readings(spark, data_dir)
    train_df, test_df = readings.train_test_split(readings_df, inputs.TEST_PERIOD_START)
    return baselines.apply_daily_profiles(
        test_df, baselines.fit_daily_profiles(train_df)
    )


def train_linear_per_sensor(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fit and store a ridge regression per sensor, and forecast the test period with it.

    It uses the same 12 flows as the LSTM at a fraction of the cost, so it serves as a baseline.
    """
    train_df, test_df = _split_examples(spark, data_dir)
    folder = output_folder(spark, out_dir, "linear-models")
    return baselines.apply_ridge(
        test_df, store(baselines.fit_ridge(train_df), f"{folder}/models")
    )


def train_lstm(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "trained",
    out_dir: str | None = None,
) -> DataFrame:
    """Train one LSTM for all sensors, store its weights, and forecast the test period.

    The forecasts use the stored weights, which a forecast job can also load. The network is trained
    to predict the counts directly, so it must be run without calibration.
    """
    train_df, test_df = _split_examples(spark, data_dir)
    network = training.train(train_df, training.init_network())
    folder = output_folder(spark, out_dir, "trained-lstm")
    weights_df = store(
        to_weights_table(spark, name, network), f"{folder}/model_weights.parquet"
    )
    scored_df = scoring.forecast(
        test_df, load_network(weights_df, name).sequence, calibration=UNCALIBRATED
    )
    return scored_df.select(*SLOT_KEY, "observed", "forecast")


def retrain_and_release(
    spark: SparkSession,
    data_dir: str,
    *,
    trial_start: datetime = datetime(2024, 3, 5),
    trial_end: datetime = inputs.TEST_PERIOD_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a candidate model, excluding stuck readings, and release it if it beats the live model.

    The candidate is trained on examples before the trial period and evaluated on those within it.
    Each output row is an example with forecasts from both models and from the ``released`` one. Its
    ``phase`` is 'trial' during the trial and 'served' afterwards. No candidate is trained if the
    training set is empty.
    """
    readings_df = materialize(inputs.good_readings(spark, data_dir))
    clean_df = readings.drop_stuck_runs(
        readings_df, readings.find_stuck_runs(readings_df, _STUCK_READINGS)
    )
    train_df, test_df = readings.train_test_split(
        materialize(readings.examples(clean_df)), trial_start
    )

    release = ModelRelease(spark, output_folder(spark, out_dir, "release"))
    release.enter(
        LIVE,
        inputs.load_live_network(spark, data_dir),
        InferenceSettings(DEFAULT_SCALE, calibrated=True),
    )
    scored_df = release.with_forecast(test_df, LIVE, "live_forecast")
    if train_df.isEmpty():
        scored_df = scored_df.withColumn("candidate_forecast", lit(None).cast("double"))
    else:
        network = training.train(train_df, training.init_network())
        release.enter(
            CANDIDATE, network, InferenceSettings(DEFAULT_SCALE, calibrated=False)
        )
        scored_df = release.with_forecast(scored_df, CANDIDATE, "candidate_forecast")

    scored_df = materialize(scored_df)
    in_trial_period = col("slot_end") < clock.timestamp_literal(trial_end)
    released_model = release.decide(scored_df.filter(in_trial_period))
    return release.with_forecast(scored_df, RELEASED, "forecast").select(
        *SLOT_KEY,
        "observed",
        when(in_trial_period, "trial").otherwise("served").alias("phase"),
        "live_forecast",
        "candidate_forecast",
        lit(released_model).alias("released"),
        "forecast",
    )


def lstm_online_update_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fine-tune the live model on incoming reports so that it adapts to changing traffic.

    Each row holds a micro-batch's candidate ``version``, its error on held-out examples before and
    after fine-tuning, and whether it was ``published`` to the forecast job.
    """
    job = FineTuningJob(
        spark,
        output_folder(spark, out_dir, "tuning"),
        inputs.live_model_settings(data_dir),
    )
    return job.run_replay(inputs.replay_reports(spark, data_dir, out_dir))


def _split_examples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    examples_df = materialize(readings.examples(inputs.good_readings(spark, data_dir)))
    return readings.train_test_split(examples_df, inputs.TEST_PERIOD_START)
