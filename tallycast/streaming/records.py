"""Streaming jobs that process a topic's records without framing, so order does not matter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tallycast.functions import clock
from tallycast.operators.records import RECORD, deduplicate_records
from tallycast.operators.sequences import SequenceOrder, with_preceding_max
from tallycast.operators.spans import IntervalMerger
from tallycast.sinks.changes import MergeOnReadTable
from tallycast.streaming.job import StreamJob


class RecordLog(MergeOnReadTable):
    """Stores a topic's records as text, deduplicated regardless of arrival order."""

    layout = (
        "partition_id bigint, record_offset bigint, logged_at timestamp_ntz, sensor string, "
        "message string"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, self.layout, order=clock.epoch_seconds(col("logged_at"))
        )

    def add_unseen(self, batch_df: DataFrame, version: int | None = None) -> DataFrame:
        """Append the records that are not already in the log and return them as stored.

        Duplicates share the same ``logged_at``, so only the batch's time ranges are scanned.
        """
        if not self.has(version):
            existing_df = self.near(batch_df.filter(self.order.between(*self.extent())))
            self.add(
                deduplicate_records(batch_df).join(existing_df, list(RECORD), "anti"),
                version,
            )
        return self.newest()


class LandingJob(StreamJob):
    """Writes deduplicated records to a landing table as text."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = RecordLog(spark, f"{folder}/records")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.take_again(batch_df)

    def take_again(self, df: DataFrame) -> None:
        self.records.add_unseen(df)

    def result(self) -> DataFrame:
        return self.records.read()


class InactivityDetectionJob(StreamJob):
    """Detects periods in which a sensor sent no records for more than ``quiet_seconds``.

    The job stores each sensor's activity intervals, which a late record can extend or merge.
    It reports the gaps between them, and between the last one and the topic's latest record.
    """

    def __init__(
        self, spark: SparkSession, folder: str, quiet_seconds: int = 15 * clock.MINUTE
    ):
        super().__init__(spark, folder)
        micros_per_second = clock.MICROS_PER_SECOND
        self.spans = IntervalMerger(
            ["sensor"],
            gap=quiet_seconds * micros_per_second,
            block_width=clock.DAY * micros_per_second,
        )
        schema = "sensor string, first bigint, last bigint"
        self.spells = MergeOnReadTable(
            spark, f"{folder}/spells", schema, self.spans.merge
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("sensor", "logged_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.take_again(batch_df)

    def take_again(self, df: DataFrame) -> None:
        intervals_df = self.spans.from_points(df, clock.epoch_micros(col("logged_at")))
        self.spells.add(self.spans.merge(intervals_df))

    def result(self) -> DataFrame:
        intervals_df = self.spells.read()
        topic_end = intervals_df.agg(F.max("last")).scalar()
        # Negating timestamps reverses the sort order, so the preceding row is the next interval.
        reversed_df = intervals_df.filter("sensor IS NOT NULL").withColumn(
            "negated", -col("first")
        )
        order = SequenceOrder(
            [col("sensor")], [-self.spans.block().cast("long")], ["negated"]
        )
        next_start = -col("next_negated")
        return (
            with_preceding_max(reversed_df, order, next_negated="negated")
            .filter(coalesce(next_start, topic_end) - col("last") > self.spans.gap)
            .select(
                "sensor",
                clock.from_epoch_micros(col("last")).alias("last_heard"),
                clock.from_epoch_micros(next_start).alias("heard_again"),
            )
        )
