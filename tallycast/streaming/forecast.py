"""Streaming traffic forecast job that reads a sensor topic and publishes to a forecast topic."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from pkgutil import resolve_name
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallycast.config import ConsumerSettings, ForecastConfig, ModelSettings
from tallycast.functions import clock
from tallycast.functions.numbers import format_forecast_message
from tallycast.models.scoring import Model, Predictor, forecast_by_model
from tallycast.models.weights import ModelStore
from tallycast.operators import records, traffic
from tallycast.operators.frames import BUFFERINGS
from tallycast.sinks.tables import BatchLog
from tallycast.sinks.topic import TopicSink
from tallycast.sources.replay import Replay
from tallycast.sources.topic import open_topic
from tallycast.streaming.framing import FramingJob

_CUSTOM_MODEL_NAME = "predictor"
_FAILURE_SCHEMA = "batch_start timestamp_ntz, partition_id bigint, record_offset bigint, pos int, field string"


class Forecaster:
    """Scores frames with the configured models.

    Stored models are loaded eagerly and reloaded when a new version appears. An explicit
    ``predictor`` overrides both the predictor named in the settings and the stored models.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: ModelSettings,
        predictor: Predictor | None = None,
    ):
        self.settings = settings
        self.store = ModelStore(spark, settings.weights)
        self._own = predictor or (
            settings.predictor and resolve_name(settings.predictor)
        )
        self._loaded_from = None
        if self._own:
            self._models = {
                _CUSTOM_MODEL_NAME: Model(
                    self._own, settings.scale, settings.calibration
                )
            }
        else:
            self._refresh()

    def __call__(self, frames: DataFrame) -> DataFrame:
        """Score each frame, adding ``model_name``, ``raw`` and ``forecast`` columns."""
        model_name = lit(_CUSTOM_MODEL_NAME)
        if not self._own:
            self._refresh()
            model_name = lit(self.settings.name)
            if rollout := self.settings.rollout:
                rollout_started = col("logged_at") >= clock.timestamp_literal(
                    rollout.start
                )
                model_name = when(rollout_started, rollout.name).otherwise(model_name)
        return forecast_by_model(
            frames.withColumn("model_name", model_name), self._models
        )

    def _refresh(self) -> None:
        settings = self.settings
        path = self.store.current_path()
        if path != self._loaded_from:
            names = {settings.name, (settings.rollout or settings).name}
            self._models = {
                name: self.store.model(replace(settings, name=name)) for name in names
            }
            self._loaded_from = path


class ForecastJob(FramingJob):
    """Scores every valid frame, stores the forecast and publishes it as an unkeyed message.

    Frames with non-numeric or non-finite values are quarantined. If the ``bad_number`` policy
    fails the entire batch (a window on ``logged_at``), it is recorded in ``failed_batches``. With
    such a policy, or with a single buffer, records are held until their batch is complete.
    ``report`` is called with each micro-batch's predicted and actual flows and their timestamps.
    """

    also_stored = (
        "batch_start timestamp_ntz, flows array<double>, slot13 double, model_name string, "
        "raw double, forecast double, actual double, message string"
    )

    def __init__(
        self,
        spark: SparkSession,
        config: ForecastConfig,
        report: Callable[[DataFrame], None] | None = None,
        predictor: Predictor | None = None,
    ):
        super().__init__(
            spark,
            config.output_folder,
            BUFFERINGS[config.buffer],
            config.start_from,
            config.batch_seconds,
            config.lag,
            config.wait_seconds,
        )
        self.config, self.report = config, report
        self.forecaster = Forecaster(spark, config.model, predictor)
        self.sink = TopicSink(spark, config.producer, publisher=self.folder)
        self.failed_batches = BatchLog(
            spark, f"{self.folder}/failed_batches", _FAILURE_SCHEMA
        )

    @classmethod
    def from_file(cls, spark: SparkSession, config_file: str, **options) -> Self:
        return cls(spark, ForecastConfig.load(spark, config_file), **options)

    def start_live(self) -> StreamingQuery:
        """Subscribe to the configured topic and trigger a micro-batch every ``batch_seconds``."""
        stream = self.subscribe(self.config.consumer)
        return self.start(stream, processingTime=f"{self.config.batch_seconds} seconds")

    def open_replay(self, replay: Replay) -> DataFrame:
        """Subscribe to a replayed log instead of the configured address."""
        consumer = replace(
            self.config.consumer, address=replay.inbox, max_bytes_per_batch=None
        )
        return self.subscribe(consumer)

    def subscribe(self, consumer: ConsumerSettings) -> DataFrame:
        """Stream the topic, resuming after the backfill's offsets if ``start_from`` is set."""
        positions = self.inherited.read() if self.config.start_from else None
        return open_topic(self.spark, consumer, self.folder, positions)

    def fixed_settings(self) -> dict:
        return {**super().fixed_settings(), "topic": self.config.consumer.topic}

    def needs_whole_batches(self) -> bool:
        return super().needs_whole_batches() or self.config.bad_number != "skip_frame"

    def admit(self, df: DataFrame, step: int) -> DataFrame:
        if self.config.bad_number == "skip_frame":
            return df
        self.failed_batches.write(
            records.failed_batches(df.filter("spoiled IS NOT FALSE")), step
        )
        failures = self.failed_batches.read_batch(step)
        if self.config.bad_number == "stop":
            records.raise_on_failed_batch(failures)
        return records.drop_failed_batches(df.drop("spoiled"), failures)

    def enrich(self, frames: DataFrame) -> DataFrame:
        message = format_forecast_message(
            col("flows"), col("forecast"), col("frame_time")
        )
        actual = get("flows", self.lag - 1)
        output_cols = {"actual": actual, "message": when(col("valid"), message)}
        return self.forecaster(frames).withColumns(output_cols)

    def pass_on(self, valid_frames: DataFrame, step: int) -> None:
        self.sink.publish(
            valid_frames, step, headers=[*self.buffering.keys, "frame_no"]
        )
        if self.report:
            self.report(traffic.report(valid_frames))

    def result(self) -> DataFrame:
        return super().result().filter("valid")
