"""Run a table of word-count app configurations in a single streaming query."""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import col, collect_set, concat, concat_ws, count, lit, when

from tallycast.config import WordCountConfig
from tallycast.functions import clock
from tallycast.operators import words
from tallycast.operators.deliveries import SUBSCRIPTION_KEY
from tallycast.operators.skew import lookup
from tallycast.sinks import text
from tallycast.sinks.tables import BatchLog
from tallycast.streaming.job import StreamJob
from tallycast.workspace import cached

log = logging.getLogger(__name__)

_SETTING_COLUMNS = ("topic", "channel", "batch_seconds", "output_folder")
_COUNTS_SCHEMA = "app_name string, batch_start timestamp_ntz, word string, n bigint"
_ROUTE_COLUMN_TYPES = {
    "app_name": "string",
    "topic": "string",
    "channel": "string",
    "batch_seconds": "int64",
}


def validate_apps(settings: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each app's rejection reason, or null if the app is valid.

    Apps sharing a channel would each receive only some of its messages, so all are rejected.
    """
    missing = concat_ws(
        ", ", *(when(col(name).isNull(), name) for name in _SETTING_COLUMNS)
    )
    subscriber_count = count("*").over(Window.partitionBy("topic", "channel"))
    return settings.withColumn(
        "reason",
        when(missing != "", concat(lit("missing settings: "), missing))
        .when(col("batch_seconds") < 1, "batch_seconds must be at least 1")
        .when(subscriber_count > 1, "another app names the same topic and channel"),
    )


def configure_apps(validated_apps: DataFrame, root: str) -> list[WordCountConfig]:
    """Log rejected apps and return configs for the valid ones, with output under ``root``."""
    configs = []
    for app in validated_apps.toLocalIterator():
        if app.reason:
            log.warning("app %s is refused: %s", app.app_name, app.reason)
        else:
            route = {name: app[name] for name in _ROUTE_COLUMN_TYPES}
            configs.append(
                WordCountConfig(**route, output_folder=f"{root}/{_get_app_folder(app)}")
            )
    return configs


def _get_app_folder(app: Row) -> str:
    """Return a unique path under the app's output folder, sanitized to prevent path traversal."""
    subfolder = (
        f"{app.app_name[:64]}-{hashlib.sha256(app.app_name.encode()).hexdigest()[:8]}"
    )
    parts = [*filter(None, app.output_folder.split("/")), subfolder]
    return "/".join(
        re.sub(r"^[._]|[^\w.-]", "-", part[:99], flags=re.ASCII) for part in parts
    )


class AppsJob(StreamJob):
    """Counts words for any number of apps in one scan by joining deliveries to app settings.

    Each app's lines are written under its own output folder, with one subfolder per window of
    ``folder_seconds``. A micro-batch rewrites only the apps and windows it has deliveries for.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        configs: Sequence[WordCountConfig],
        folder_seconds: int,
    ):
        super().__init__(spark, folder)
        self.configs = {config.app_name: config for config in configs}
        self.folder_seconds = folder_seconds
        routes = pa.Table.from_pylist(
            list(map(vars, configs)), pa.schema(_ROUTE_COLUMN_TYPES)
        )
        self._routes = spark.createDataFrame(routes)
        self._parts = BatchLog(
            spark, f"{folder}/counts", _COUNTS_SCHEMA, text.stretch(folder_seconds)
        )

    def fixed_settings(self) -> dict:
        config_hash = hashlib.sha256(
            repr(sorted(self.configs.items())).encode()
        ).hexdigest()
        return {"apps": config_hash, "folder_seconds": self.folder_seconds}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*SUBSCRIPTION_KEY, "received_at", "message")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        start = clock.round_down(
            clock.epoch_seconds(col("received_at")), col("batch_seconds")
        )
        routed = lookup(batch, self._routes, SUBSCRIPTION_KEY)
        routed = routed.withColumn("batch_start", clock.from_epoch_seconds(start))
        batch_counts = words.count_words(routed, ["app_name", "batch_start"])
        updated_buckets = self._parts.write(batch_counts, batch_id)

        bucket = text.stretch(self.folder_seconds)
        buckets_by_app = routed.groupBy("app_name").agg(collect_set(bucket))
        totals = self._parts.read_sums(
            "n", buckets=updated_buckets
        ).sortWithinPartitions("app_name")
        with cached(totals) as counts:
            for app_name, buckets in buckets_by_app.collect():
                app_counts = counts.filter(
                    (col("app_name") == app_name) & bucket.isin(buckets)
                )
                lines_folder = f"{self.configs[app_name].output_folder}/lines"
                text.write_lines(app_counts, lines_folder, self.folder_seconds)

    def result(self) -> DataFrame:
        return self._parts.read_sums("n")
