"""Buffer a topic's records into complete batches, regardless of micro-batch boundaries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallycast.functions.numbers import count_fields, has_non_number, parse_numbers
from tallycast.sinks.changes import MergeOnReadTable, OrderRange
from tallycast.streaming.records import RecordLog

log = logging.getLogger(__name__)

_MIN_TIMESTAMP = -(2**62)


class ValidatedRecordLog(RecordLog):
    """A record log that adds a ``fields`` count and a ``spoiled`` flag for non-numeric values.

    Files are sorted by ``spoiled`` so that scans for invalid records can skip the valid ones. Both
    columns are null for records that were written without them.
    """

    layout = f"{RecordLog.layout}, fields int, spoiled boolean"
    sorted_first_by = ("spoiled",)

    def add(self, df: DataFrame, version: int | None = None) -> None:
        message = col("message")
        validation_cols = {
            "fields": count_fields(message),
            "spoiled": has_non_number(parse_numbers(message)),
        }
        super().add(df.withColumns(validation_cols), version)


class CompleteBatchBuffer:
    """Emits each record once, when its batch (a tumbling window on ``logged_at``) is complete.

    A batch closes when the maximum ``logged_at`` seen is ``wait_seconds`` past its end. Records
    that arrive after that trigger a warning and are emitted immediately as a separate batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, batch_seconds: int, wait_seconds: int
    ):
        self.spark = spark
        self.batch_seconds = batch_seconds
        self.wait_seconds = wait_seconds
        self.records = ValidatedRecordLog(spark, f"{folder}/records")
        self._progress = MergeOnReadTable(
            spark,
            f"{folder}/open_batches",
            "newest bigint, open_from bigint",
            lambda df: df.agg(*(F.max(name).alias(name) for name in df.columns)),
        )

    def release(
        self, incoming: DataFrame, step: int, close_all: bool = False
    ) -> DataFrame:
        """Store incoming records and return those ready to process. Idempotent for each step."""
        max_ts, prev_open_from = (
            self._progress.read(before=step).first() or [_MIN_TIMESTAMP] * 2
        )
        self.records.add_unseen(incoming, step)
        new_range = self.records.newest_extent()
        if new_range.low < prev_open_from:
            late_count = self.records.newest(
                OrderRange(new_range.low, prev_open_from - 1)
            ).count()
            log.warning(
                "%d records came after their batch had closed: raise wait_seconds",
                late_count,
            )
        max_ts = max(max_ts, new_range.high)
        watermark = (
            max_ts + self.batch_seconds if close_all else max_ts - self.wait_seconds
        )
        open_from = max(prev_open_from, watermark - watermark % self.batch_seconds)
        self._progress.add(
            self.spark.sql(f"SELECT {max_ts} newest, {open_from} open_from"), step
        )
        buffered = self.records.within([(prev_open_from, open_from - 1)], before=step)
        return self.records.newest(OrderRange(new_range.low, open_from - 1)).union(
            buffered
        )
