"""Streaming word count that reads one channel and writes ``(word,count)`` lines per batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pkgutil import resolve_name
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallycast.config import ConfigError, WordCountConfig
from tallycast.operators import words
from tallycast.operators.deliveries import subscribe
from tallycast.operators.skew import lookup
from tallycast.sinks import text
from tallycast.sinks.tables import BatchLog
from tallycast.sources.queue import QueueSource, Subscription
from tallycast.streaming.job import StreamJob, running


class WordCountJob(StreamJob):
    """Counts words per batch, where a batch is a tumbling window over ``received_at``.

    Batches are independent of Spark's micro-batches. Each micro-batch appends its partial counts
    to a table and rewrites the affected text folders from that table, so a batch split across
    micro-batches still has one line per word. The ``preview`` callback receives the ten most
    frequent words of every batch that a micro-batch changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: WordCountConfig,
        preview: Callable[[DataFrame], None] | None = None,
    ):
        super().__init__(spark, config.output_folder)
        self.config, self.preview = config, preview
        self.lines_folder = f"{self.folder}/lines"
        self._folder_seconds = config.batch_seconds * config.batches_per_folder
        self._parts = BatchLog(
            spark,
            f"{self.folder}/counts",
            "batch_start timestamp_ntz, word string, n bigint",
            text.stretch(self._folder_seconds),
        )

    @classmethod
    def from_file(cls, spark: SparkSession, config_file: str, **options) -> Self:
        return cls(spark, WordCountConfig.load(spark, config_file), **options)

    @contextmanager
    def live(self) -> Iterator[tuple[QueueSource, StreamingQuery]]:
        """Consume the configured queue with a processing-time trigger until the context exits."""
        config, queue = self.config, self.config.queue
        if queue is None:
            raise ConfigError("missing settings: queue")
        client = resolve_name(queue.client)()
        subscription = Subscription(
            client,
            queue.lookup_address,
            config.topic,
            config.channel,
            queue.consumers_per_broker,
        )
        batch_seconds = config.batch_seconds
        with (
            QueueSource(
                self.spark, subscription, f"{self.folder}/received", batch_seconds
            ) as source,
            running(
                self.start(source.stream(), processingTime=f"{batch_seconds} seconds")
            ) as query,
        ):
            yield source, query

    def fixed_settings(self) -> dict:
        names = ("topic", "channel", "batch_seconds", "batches_per_folder")
        return {name: getattr(self.config, name) for name in names}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        deliveries_df = subscribe(stream_df, self.config.topic, self.config.channel)
        batched_df = words.with_batch_start(deliveries_df, self.config.batch_seconds)
        return batched_df.select("batch_start", "message")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_buckets = self._parts.write(
            words.count_words(batch_df, ["batch_start"]), batch_id
        )
        counts_df = self._parts.read_sums("n", buckets=changed_buckets)
        text.write_lines(counts_df, self.lines_folder, self._folder_seconds)
        if self.preview:
            batch_starts_df = batch_df.select("batch_start").distinct()
            changed_counts_df = lookup(
                counts_df, batch_starts_df, ["batch_start"], "left_semi"
            )
            self.preview(words.preview(changed_counts_df))

    def result(self) -> DataFrame:
        return self._parts.read_sums("n")
