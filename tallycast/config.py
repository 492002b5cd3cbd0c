"""Configuration for the two streaming jobs, loaded from TOML or JSON files."""

from __future__ import annotations

import json
import tomllib
from dataclasses import MISSING, asdict, dataclass, fields, is_dataclass
from datetime import UTC, datetime
from typing import Self, get_args, get_type_hints

from pyspark.sql import SparkSession

from tallycast import files
from tallycast.functions.calibration import (
    DEFAULT_CALIBRATION,
    DEFAULT_SCALE,
    Calibration,
)
from tallycast.functions.numbers import FLOWS_PER_FRAME

KAFKA_SCHEME = "kafka://"
WAIT_SECONDS = 5


class ConfigError(ValueError):
    """Raised when a configuration is missing, empty, incomplete or invalid."""


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ConfigError(message)


def _require_choice(name: str, value: str, *choices: str) -> None:
    _require(
        value in choices, f"{name} must be one of {', '.join(choices)}, not {value!r}"
    )


def _build_settings(cls: type, raw_values: dict, prefix: str = ""):
    """Build a settings dataclass from a mapping, rejecting unknown or missing required keys."""
    hints = get_type_hints(cls)
    data = {name: value for name, value in raw_values.items() if value is not None}
    unknown = [prefix + name for name in data if name not in hints]
    required = [field.name for field in fields(cls) if field.default is MISSING]
    missing = [prefix + name for name in required if data.get(name, "") == ""]
    _require(not unknown, f"unknown settings: {', '.join(unknown)}")
    _require(not missing, f"missing settings: {', '.join(missing)}")
    return cls(
        **{
            name: _convert_value(hints[name], data[name], prefix + name)
            for name in data
        }
    )


def _convert_value(hint, value, name: str):
    target_type = (get_args(hint) or [hint])[0]
    if is_dataclass(target_type):
        _require(isinstance(value, dict), f"{name} must be a section of settings")
        return _build_settings(target_type, value, f"{name}.")
    if target_type is datetime:
        try:
            timestamp = datetime.fromisoformat(str(value))
        except ValueError:
            raise ConfigError(
                f"{name} must be a date and time, not {value!r}"
            ) from None
        return (
            timestamp.astimezone(UTC).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )
    type_matches = type(value) is target_type or (
        target_type is float and type(value) is int
    )
    _require(
        type_matches, f"{name} must be of type {target_type.__name__}, not {value!r}"
    )
    return target_type(value)


@dataclass(frozen=True, kw_only=True)
class JobConfig:
    """Base job configuration. Output, state and progress are stored under ``output_folder``."""

    app_name: str
    batch_seconds: int
    output_folder: str

    def __post_init__(self):
        _require(self.batch_seconds >= 1, "batch_seconds must be at least 1")

    @classmethod
    def parse(cls, text: str) -> Self:
        try:
            values = (
                json.loads(text)
                if text.lstrip().startswith("{")
                else tomllib.loads(text)
            )
        except ValueError as error:
            raise ConfigError(f"the configuration cannot be read: {error}") from None
        _require(bool(values), "the configuration is empty")
        return _build_settings(cls, values)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        _require(files.exists(spark, path), f"there is no configuration file at {path}")
        return cls.parse(files.read_text(spark, path))

    def save(self, spark: SparkSession, path: str) -> str:
        files.write_text(spark, path, json.dumps(asdict(self), indent=2, default=str))
        return path


@dataclass(frozen=True)
class QueueSettings:
    """Broker discovery settings for a queue, and its client factory as ``module:name``."""

    client: str
    lookup_address: str
    consumers_per_broker: int = 2

    def __post_init__(self):
        _require(":" in self.client, "queue.client must have the form module:name")
        _require(
            self.consumers_per_broker >= 1,
            "queue.consumers_per_broker must be at least 1",
        )


@dataclass(frozen=True, kw_only=True)
class WordCountConfig(JobConfig):
    """Configuration for a word count over one channel.

    Each output folder holds ``batches_per_folder`` consecutive batches and is rewritten whenever
    one of them changes. Use a small value for a live queue and a large one for an archive.
    """

    topic: str
    channel: str
    batches_per_folder: int = 10
    queue: QueueSettings | None = None

    def __post_init__(self):
        super().__post_init__()
        _require(self.batches_per_folder >= 1, "batches_per_folder must be at least 1")


@dataclass(frozen=True)
class TopicSettings:
    """A topic whose ``address`` is either ``kafka://host:port,...`` or a folder path."""

    address: str
    topic: str

    @property
    def kafka_servers(self) -> str | None:
        is_kafka = self.address.startswith(KAFKA_SCHEME)
        return self.address.removeprefix(KAFKA_SCHEME) if is_kafka else None


@dataclass(frozen=True)
class ConsumerSettings(TopicSettings):
    """Input topic settings. ``reset`` sets the starting offsets when there is no checkpoint.

    ``max_records_per_batch`` limits each Kafka micro-batch; remaining records go to the next one.
    ``max_bytes_per_batch`` does the same for a file source, in whole files. For framing, set it
    only if each partition's offsets increase from file to file, not just from write to write.
    Kafka needs the topic's number of ``partitions`` to resume from a backfill that read no
    records from the highest-numbered partitions.
    """

    group_id: str
    reset: str
    max_records_per_batch: int = 100_000_000
    max_bytes_per_batch: int | None = None
    partitions: int | None = None

    def __post_init__(self):
        _require_choice("consumer.reset", self.reset, "earliest", "latest")
        _require(
            self.max_records_per_batch >= 1,
            "consumer.max_records_per_batch must be positive",
        )


@dataclass(frozen=True)
class ProducerSettings(TopicSettings):
    """Output topic settings and Kafka producer options. Sizes are in bytes.

    A file sink needs no producer options: Spark retries writes, and only committed batches count.
    """

    acks: str
    retries: int
    batch_size: int
    buffer_memory: int

    def __post_init__(self):
        _require_choice("producer.acks", self.acks, "all", "-1", "0", "1")
        lowest = min(self.retries, self.batch_size, self.buffer_memory)
        _require(
            lowest >= 0,
            "producer.retries, batch_size and buffer_memory must not be negative",
        )


@dataclass(frozen=True)
class Rollout:
    """A replacement model for frames logged at or after ``start``."""

    name: str
    start: datetime


@dataclass(frozen=True)
class ModelSettings:
    """Settings for model ``name``, stored in the weights table or versioned folder at ``weights``.

    If the model was stored with a scale or as uncalibrated, that overrides these settings.
    To use a function instead of a stored model, set ``predictor`` to its ``module:name``.
    """

    weights: str | None = None
    name: str | None = None
    predictor: str | None = None
    layout: str = "sequence"
    scale: float = DEFAULT_SCALE
    calibration: Calibration = DEFAULT_CALIBRATION
    rollout: Rollout | None = None

    def __post_init__(self):
        if self.predictor:
            _require(
                ":" in self.predictor, "model.predictor must have the form module:name"
            )
            no_conflict = not (self.weights or self.rollout)
            _require(
                no_conflict,
                "model.predictor leaves no use for model.weights or model.rollout",
            )
        else:
            missing = [
                f"model.{name}"
                for name in ("weights", "name")
                if not getattr(self, name)
            ]
            _require(not missing, f"missing settings: {', '.join(missing)}")
        _require_choice("model.layout", self.layout, "sequence", "independent")
        _require(self.scale > 0, "model.scale must be positive")


@dataclass(frozen=True, kw_only=True)
class ForecastConfig(JobConfig):
    """Configuration for a forecast job that reads one topic and writes to another.

    ``buffer`` selects how frames are buffered: per partition, per sensor or in one global buffer.
    ``bad_number`` handles non-numeric values: skip the frame, skip the batch or stop the job.
    ``start_from`` names a table of the offsets at which a backfill ended.
    ``lag`` is the number of flows in a frame.
    ``wait_seconds`` is the allowed delay between partitions when batches must be complete.
    """

    consumer: ConsumerSettings
    producer: ProducerSettings
    model: ModelSettings
    buffer: str = "partition"
    bad_number: str = "skip_frame"
    start_from: str | None = None
    lag: int = FLOWS_PER_FRAME
    wait_seconds: int = WAIT_SECONDS

    def __post_init__(self):
        super().__post_init__()
        _require(self.lag >= 1, "lag must be at least 1")
        _require(self.wait_seconds >= 0, "wait_seconds must not be negative")
        _require_choice("buffer", self.buffer, "partition", "sensor", "single")
        _require_choice(
            "bad_number", self.bad_number, "skip_frame", "skip_batch", "stop"
        )
        has_offsets = self.buffer != "single" or not self.start_from
        _require(
            has_offsets,
            "start_from needs offsets by partition, which a single buffer lacks",
        )
