"""Result tables that support idempotent backfills from an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, struct, when

from tallycast.functions import clock
from tallycast.models.scoring import Predictor, forecast
from tallycast.operators import words
from tallycast.operators.deliveries import SUBSCRIPTION_KEY
from tallycast.sinks.tables import CopyOnWriteTable, bucket_of, time_bucket
from tallycast.sinks.text import clear_stale_partitions, write_lines
from tallycast.workspace import materialize


class CountsTable(CopyOnWriteTable):
    """Word counts per subscription and batch, bucketed by hour, with a path per batch interval."""

    def __init__(self, spark: SparkSession, path: str, batch_seconds: int):
        schema = "topic string, channel string, batch_start timestamp_ntz, word string, n bigint"
        hour_bucket = time_bucket("batch_start", clock.HOUR)
        super().__init__(spark, f"{path}/every_{batch_seconds}s", schema, hour_bucket)
        self.batch_seconds = batch_seconds
        self._covered = None

    def backfill(self, deliveries: DataFrame) -> None:
        """Overwrite the batches present in ``deliveries`` and preserve the rest."""
        batch_key = [*SUBSCRIPTION_KEY, "batch_start"]
        batched = words.with_batch_start(deliveries, self.batch_seconds)
        self._covered = batched.select(*batch_key).distinct()
        self.upsert(words.count_words(batched, batch_key), self._covered)

    def export_lines(self, folder: str) -> None:
        """Sync a folder of ``(word,count)`` lines with the latest backfill."""
        counts = self.read(self.last_rewritten())
        if self._covered is not None:
            clear_stale_partitions(self._covered, counts, folder, clock.HOUR)
        write_lines(counts, folder, clock.HOUR)


class ForecastTable(CopyOnWriteTable):
    """Forecasts for valid frames, with invalid frames stored in a quarantine partition.

    Both are written in one pass and committed as one version, so each frame is always in exactly
    one of the two.
    """

    _FRAME = ("partition_id", "frame_no", "sensor", "logged_at", "frame_time")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            "partition_id bigint, frame_no bigint, record_offset bigint, sensor string, "
            "logged_at timestamp_ntz, frame_time double, valid boolean, raw double, "
            "forecast double, refused struct<flows: array<double>, slot13: double>",
            bucket=bucket_of(floor(col("frame_no") / 1_000_000)),
            section=expr("if(valid, 'forecasts', 'quarantine')"),
        )

    def backfill(self, frames: DataFrame, predictor: Predictor) -> None:
        """Score the given frames and upsert the results, preserving all other frames."""
        invalid_inputs = when(~col("valid"), struct("flows", "slot13"))
        scored = (
            forecast(frames, predictor)
            .withColumn("refused", invalid_inputs)
            .to(self.schema)
        )
        if not self.is_empty():
            scored = materialize(scored)
        self.upsert(scored, scored.select("partition_id", "frame_no"))

    def forecasts(self) -> DataFrame:
        return self.read().filter("valid").select(*self._FRAME, "raw", "forecast")

    def quarantine(self) -> DataFrame:
        return (
            self.read()
            .filter("NOT valid")
            .select(*self._FRAME, "record_offset", "refused.*")
        )
