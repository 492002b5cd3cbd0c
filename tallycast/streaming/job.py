"""Base class and helpers for streaming jobs.

These jobs never drop late rows, so they cannot bound their state with a watermark. Instead of
using Spark's state store, which would also assign each key to a single task, they merge every
micro-batch into Parquet tables with the same operators used for batch processing.
"""

from __future__ import annotations

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallycast import files
from tallycast.config import ConfigError
from tallycast.sources.replay import Replay

# Applied to each query's cloned session. These let a micro-batch write several output partitions
# concurrently without sorting, and let adaptive query execution resize cached partitions.
_QUERY_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class StreamJob(ABC):
    """A resumable streaming job that keeps its checkpoint, state and output in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def fixed_settings(self) -> dict:
        """Return the settings that stored state depends on, which must not change on restart."""
        return {}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply filters and projections early so they can be pushed down to the source."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and persist one micro-batch. Retrying the latest one must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has stored so far."""

    def take_again(self, df: DataFrame) -> None:
        """Process and persist prepared rows, some of which may already have been processed."""
        raise ConfigError(
            f"the input of {self.folder} was rewritten: use a new output folder"
        )

    def finish(self) -> None:
        """Flush any rows that are still buffered at the end of the input."""

    def start(
        self,
        stream_df: DataFrame,
        after_batch: Callable[[int], None] | None = None,
        **trigger,
    ) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is forwarded to ``DataStreamWriter.trigger``.

        ``after_batch`` is called after a micro-batch is written but before Spark commits it.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for name, value in _QUERY_SETTINGS.items():
                batch_df.sparkSession.conf.set(name, value)
            self.process(batch_df, batch_id)
            if after_batch:
                after_batch(batch_id)

        writer = self.prepare(stream_df).writeStream.foreachBatch(process_batch)
        writer.option("checkpointLocation", self._checkpoint())
        return (writer.trigger(**trigger) if trigger else writer).start()

    def run_available(
        self, stream_df: DataFrame, timeout: float | None = None
    ) -> DataFrame:
        """Process the available data for up to ``timeout`` seconds and return the result."""
        with running(self.start(stream_df, availableNow=True)) as query:
            query.awaitTermination(timeout)
        return self.result()

    def open_replay(self, replay: Replay) -> DataFrame:
        return replay.stream()

    def run_replay(
        self, replay: Replay, before: float = math.inf, timeout: float = math.inf
    ) -> DataFrame:
        """Process a replay's slices and return the result. See ``Replay.feed`` for the limits."""
        with running(self.start(self.open_replay(replay))) as query:
            replay.feed(query, before=before, seconds=timeout)
        if not replay.has_slice():
            self.finish()
        return self.result()

    def run_in_steps(self, stream_df: DataFrame, *replays: Replay) -> DataFrame:
        """Process one slice of each replay per query run until all replays are exhausted."""
        while True:
            for replay in replays:
                replay.release()
            result_df = self.run_available(stream_df)
            if not any(replay.has_slice() for replay in replays):
                return result_df

    def run_until_interrupted(self, replay: Replay) -> None:
        """Simulate a crash after a micro-batch is written but before Spark commits it.

        The next run must reprocess that micro-batch, which exercises failure recovery.
        """
        interrupted_batch_ids = []

        def inject_failure(batch_id: int) -> None:
            interrupted_batch_ids.append(batch_id)
            raise InterruptedError(
                f"recovery drill: stopped after micro-batch {batch_id}"
            )

        try:
            with running(self.start(self.open_replay(replay), inject_failure)) as query:
                replay.feed(query)
        except StreamingQueryException:
            if not interrupted_batch_ids:
                raise

    def _checkpoint(self) -> str:
        """Initialize or validate the job's folder and return the checkpoint path."""
        checkpoint_path = f"{self.folder}/checkpoint"
        marker_path = f"{self.folder}/_job.json"
        job_metadata = json.dumps({"job": type(self).__name__, **self.fixed_settings()})
        if not files.exists(self.spark, marker_path):
            files.make_folder(self.spark, checkpoint_path)
            files.write_text(self.spark, marker_path, job_metadata)
        elif (
            stored_metadata := files.read_text(self.spark, marker_path)
        ) != job_metadata:
            raise ConfigError(
                f"{self.folder} belongs to {stored_metadata}: use a new output folder"
            )
        elif not files.exists(self.spark, checkpoint_path):
            # A new checkpoint would restart batch IDs at 0, so new batches would look like retries.
            raise ConfigError(
                f"{checkpoint_path} is gone: restore it, or use a new output folder"
            )
        return checkpoint_path


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the query and stop it on exit, even if an exception is raised."""
    try:
        yield query
    finally:
        query.stop()
