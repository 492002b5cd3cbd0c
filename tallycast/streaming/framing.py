"""Streaming frame assembly that carries each buffer's partial frame across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.types import StructType

from tallycast.config import WAIT_SECONDS, ConfigError
from tallycast.functions.numbers import FLOWS_PER_FRAME, count_fields
from tallycast.operators import frames
from tallycast.operators.records import deduplicate_records, with_batch_start
from tallycast.sinks.tables import BatchLog, CopyOnWriteTable, create_empty_df
from tallycast.sources.tables import SCHEMAS
from tallycast.streaming.batches import CompleteBatchBuffer
from tallycast.streaming.job import StreamJob

_BASE_FRAME_SCHEMA = (
    "partition_id bigint, frame_no bigint, record_offset bigint, sensor string, frame_time double, "
    "valid boolean, pending array<double>"
)


def open_positions_table(
    spark: SparkSession, path: str, buffering: frames.Buffering = frames.PER_PARTITION
) -> CopyOnWriteTable:
    """Open the table that stores the output of ``frames.get_buffer_positions``."""
    key_ddl = "".join(
        f"{name} {data_type}, " for name, data_type in buffering.keys.items()
    )
    schema = f"{key_ddl}last_offset bigint, frames_done bigint, pending array<double>"
    return CopyOnWriteTable(spark, path, schema)


class FramingJob(StreamJob):
    """Assembles and stores the frames of one topic. Each partition must arrive in offset order.

    Valid, quarantined and unfinished frames are written to separate folders in one pass. Buffer
    positions are committed last in each micro-batch. If the job crashes before that commit, the
    micro-batch is reprocessed from the previous positions and produces the same frames. A job
    with no positions of its own resumes from the table at ``start_from``, if given.

    Tables are versioned by step. Micro-batch n is step 2n, and odd steps are reserved for
    flushing open batches whenever the input ends.
    """

    also_stored = "pos int, logged_at timestamp_ntz, flows array<double>, slot13 double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buffering: frames.Buffering = frames.PER_PARTITION,
        start_from: str | None = None,
        batch_seconds: int = 1,
        lag: int = FLOWS_PER_FRAME,
        wait_seconds: int = WAIT_SECONDS,
    ):
        super().__init__(spark, folder)
        self.buffering = buffering
        self.batch_seconds = batch_seconds
        self.lag = lag
        self._batches = CompleteBatchBuffer(spark, folder, batch_seconds, wait_seconds)
        self.positions = open_positions_table(spark, f"{folder}/positions", buffering)
        self.inherited = open_positions_table(
            spark, start_from or self.positions.path, buffering
        )
        if start_from and not self.inherited.exists():
            raise ConfigError(f"there is no table of positions at {start_from}")
        self.frames = BatchLog(
            spark,
            f"{folder}/frames",
            f"{_BASE_FRAME_SCHEMA}, {self.also_stored}",
            section=expr(
                "if(valid, 'valid', if(pending IS NULL, 'quarantine', 'unfinished'))"
            ),
        )

    def fixed_settings(self) -> dict:
        return {"buffer": list(self.buffering.keys), "lag": self.lag}

    def needs_whole_batches(self) -> bool:
        """Return whether buffers span partitions and therefore require complete batches."""
        return "partition_id" not in self.buffering.keys

    def admit(self, records_df: DataFrame, step: int) -> DataFrame:
        """Select which of a step's records to buffer. Each record includes ``batch_start``."""
        return records_df

    def enrich(self, frames_df: DataFrame) -> DataFrame:
        """Add columns to the frames before they are stored."""
        return frames_df

    def pass_on(self, valid_frames_df: DataFrame, step: int) -> None:
        """Run downstream processing on a step's valid frames after they are stored."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.positions.has(step := 2 * batch_id):
            return
        # Records buffered under a previous configuration must still be processed.
        if self.needs_whole_batches() or self._batches.records.exists():
            if self._batches.records.version() == step - 1:
                self.finish()
            self._cut(self._whole_batches(batch_df, step), step)
        else:
            self._cut(deduplicate_records(batch_df), step)

    def finish(self) -> None:
        """Flush the open batches. If this is interrupted, the next micro-batch completes it."""
        step = self.positions.version() + 1
        if step % 2 and self._batches.records.version() in (step - 1, step):
            empty_df = create_empty_df(
                self.spark, StructType.fromDDL(SCHEMAS["flow_records"])
            )
            self._cut(self._whole_batches(empty_df, step, close_all=True), step)

    def _whole_batches(
        self, incoming_df: DataFrame, step: int, close_all: bool = False
    ) -> DataFrame:
        ready_df = self._batches.release(incoming_df, step, close_all)
        return ready_df.withColumn(
            "fields", coalesce("fields", count_fields(col("message")))
        )

    def _cut(self, records_df: DataFrame, step: int) -> None:
        positions_table = self.positions if self.positions.exists() else self.inherited
        positions_df = None if positions_table.is_empty() else positions_table.read()
        accepted_df = self.admit(with_batch_start(records_df, self.batch_seconds), step)
        self.frames.write(
            self.enrich(
                frames.cut(accepted_df, self.buffering, positions_df, self.lag)
            ),
            step,
        )
        stored_df = self.frames.read_batch(step)
        self.pass_on(stored_df.filter("valid"), step)
        self.positions.replace(
            frames.get_buffer_positions(stored_df, self.buffering), step
        )

    def newest_frames(self) -> DataFrame:
        """Return the valid frames from the latest committed step."""
        return self.frames.read_batch(self.positions.version()).filter("valid")

    def result(self) -> DataFrame:
        return frames.complete_frames(self.frames.read())

    def quarantine(self) -> DataFrame:
        """Return the complete frames that contain non-numeric or non-finite values."""
        return frames.complete_frames(self.frames.read()).filter("NOT valid")
