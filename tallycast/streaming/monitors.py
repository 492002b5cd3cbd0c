"""Streaming jobs that incrementally maintain tables derived from a topic's forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallycast.config import ModelSettings
from tallycast.functions import clock
from tallycast.operators import outcomes
from tallycast.operators.readings import SLOT_KEY, slot_index
from tallycast.operators.spans import IntervalMerger
from tallycast.operators.traffic import with_sensor_details
from tallycast.sinks.changes import MergeOnReadTable
from tallycast.streaming.forecast import Forecaster
from tallycast.streaming.framing import FramingJob
from tallycast.streaming.readings import ReadingsTable


class ScoringJob(FramingJob):
    """Stores a forecast for every valid frame, without the frame's flows."""

    also_stored = "forecast double"

    def __init__(self, spark: SparkSession, folder: str, model: ModelSettings):
        super().__init__(spark, folder)
        self.forecaster = Forecaster(spark, model)

    def enrich(self, frames_df: DataFrame) -> DataFrame:
        return self.forecaster(frames_df)


class LatestForecastJob(ScoringJob):
    """Maintains the latest forecast per sensor. A late frame never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: str, model: ModelSettings):
        super().__init__(spark, folder, model)
        self.latest = MergeOnReadTable(
            spark,
            f"{folder}/latest",
            "sensor string, partition_id bigint, frame_no bigint, frame_time double, "
            "forecast double",
            self._newest,
        )

    def pass_on(self, valid_frames_df: DataFrame, step: int) -> None:
        self.latest.add(
            self._newest(valid_frames_df.filter("sensor IS NOT NULL")), step
        )

    @staticmethod
    def _newest(forecasts_df: DataFrame) -> DataFrame:
        latest = F.max(struct("frame_time", "partition_id", "frame_no", "forecast"))
        return (
            forecasts_df.groupBy("sensor")
            .agg(latest.alias("newest"))
            .select("sensor", "newest.*")
        )

    def result(self) -> DataFrame:
        return self.latest.read()


class CongestionJob(ScoringJob):
    """Groups each sensor's over-capacity forecasts into congestion episodes.

    Forecasts at most ``gap_seconds`` apart belong to the same episode, so a late frame may
    merge two episodes into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: ModelSettings,
        sensors: DataFrame,
        gap_seconds: int = 10 * clock.MINUTE,
    ):
        super().__init__(spark, folder, model)
        self.sensors = sensors
        self.spans = IntervalMerger(
            ["sensor"], gap_seconds, clock.DAY, {"forecasts": F.sum, "peak": F.max}
        )
        self.episodes = MergeOnReadTable(
            spark,
            f"{folder}/episodes",
            "sensor string, first double, last double, forecasts bigint, peak double",
            self.spans.merge,
        )

    def pass_on(self, valid_frames_df: DataFrame, step: int) -> None:
        congested_df = (
            with_sensor_details(valid_frames_df, self.sensors, "capacity")
            .filter("forecast > capacity")
            .selectExpr("sensor", "frame_time", "1 AS forecasts", "forecast AS peak")
        )
        intervals_df = self.spans.from_points(congested_df, col("frame_time"))
        self.episodes.add(self.spans.merge(intervals_df), step)

    def result(self) -> DataFrame:
        episodes_df = self.spans.stitch(self.episodes.read())
        return episodes_df.withColumnsRenamed(
            {"first": "first_time", "last": "last_time"}
        )


class OutcomeJob(ScoringJob):
    """Joins forecasts to their observed readings, regardless of arrival order or lateness.

    Each micro-batch uses a single join to match new forecasts to the stored reports for their
    slots, and new reports to stored forecasts. The latest report determines a forecast's outcome.
    Matches with invalid readings are also stored, as tombstones for earlier outcomes.
    """

    def __init__(self, spark: SparkSession, folder: str, model: ModelSettings):
        super().__init__(spark, folder, model)
        self.readings = ReadingsTable(spark, f"{folder}/readings")
        forecast_schema = (
            "partition_id bigint, frame_no bigint, sensor string, slot_end timestamp_ntz, "
            "forecast double"
        )
        outcome_schema = f"{forecast_schema}, observed int, error double, reported_at timestamp_ntz, reading_id bigint"
        self.forecasts = MergeOnReadTable(
            spark, f"{folder}/forecasts", forecast_schema, order=slot_index()
        )
        self.outcomes = MergeOnReadTable(
            spark, f"{folder}/outcomes", outcome_schema, self._latest_pairs
        )

    def fixed_settings(self) -> dict:
        return {**super().fixed_settings(), "revised_by": "report"}

    @staticmethod
    def combine(records_df: DataFrame, reports_df: DataFrame) -> DataFrame:
        """Union the record and report streams so that a single query updates the tables."""
        nested_records_df = records_df.select(struct("*").alias("record"))
        nested_reports_df = reports_df.select(struct("*").alias("report"))
        return nested_records_df.unionByName(
            nested_reports_df, allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(
            batch_df.filter("record IS NOT NULL").select("record.*"), batch_id
        )
        self.forecasts.add(outcomes.with_target_slot(self.newest_frames()), batch_id)
        self.readings.apply(
            batch_df.filter("report IS NOT NULL").select("report.*"), batch_id
        )

        forecasts_df = self._new_and_near(
            self.forecasts, self.readings, batch_id, "new_forecast"
        )
        reports_df = self._new_and_near(
            self.readings, self.forecasts, batch_id, "new_report"
        )
        joined_df = outcomes.join_observed(forecasts_df, reports_df).filter(
            "new_forecast OR new_report"
        )
        self.outcomes.add(outcomes.with_error(joined_df), batch_id)

    @staticmethod
    def _new_and_near(
        table: MergeOnReadTable,
        other_table: MergeOnReadTable,
        batch_id: int,
        flag_col: str,
    ) -> DataFrame:
        """Return ``table``'s new rows plus earlier rows that may match new ``other_table`` rows.

        ``flag_col`` is true for new rows. The lookup reads only those new ``other_table`` rows
        that fall within the range covered by ``table``'s earlier batches.
        """
        scan_range = other_table.newest_extent().overlap(table.extent(before=batch_id))
        existing_df = table.near(
            other_table.newest(scan_range), before=batch_id, extent=scan_range
        )
        new_df = table.newest().withColumn(flag_col, lit(True))
        return new_df.union(existing_df.withColumn(flag_col, lit(False)))

    @staticmethod
    def _latest_pairs(outcomes_df: DataFrame) -> DataFrame:
        outcome = struct(
            "reported_at", "reading_id", "observed", *SLOT_KEY, "forecast", "error"
        )
        # Spark uses a sort-based aggregate here, which is fastest with a high-cardinality first key.
        frame_key = ["frame_no", "partition_id"]
        return (
            outcomes_df.groupBy(*frame_key)
            .agg(F.max(outcome).alias("latest"))
            .select(*frame_key, "latest.*")
        )

    def result(self) -> DataFrame:
        return (
            self.outcomes.read()
            .filter("observed >= 0")
            .drop("reported_at", "reading_id")
        )
