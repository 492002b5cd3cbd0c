"""Consume a channel of a message queue that supports acknowledgements but not offsets.

The queue discards acknowledged messages, but Spark needs a replayable source. Consumers on the
executors therefore write each delivery batch to a shared landing folder before acknowledging it.
Jobs read that folder as a regular, replayable file stream.
"""

from __future__ import annotations

import hashlib
import logging
import threading
import time
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Protocol, Self
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallycast import files
from tallycast.sources.tables import micro_batch_bytes, stream_files
from tallycast.workspace import create_scratch_folder

log = logging.getLogger(__name__)

_LANDING_SCHEMA = (
    "message_id bigint, attempt int, published_at timestamp_ntz, received_at timestamp_ntz, "
    "message string"
)
_LANDING_ARROW_SCHEMA = pa.schema(
    {
        "message_id": pa.int64(),
        "attempt": pa.int32(),
        "published_at": pa.timestamp("us"),
        "received_at": pa.timestamp("us"),
        "message": pa.string(),
    }
)


class QueueError(RuntimeError):
    """Raised when consumers fail repeatedly or the source is not running."""


@dataclass(frozen=True)
class DeliveryBatch:
    """A batch of deliveries that are acknowledged together.

    The table has ``message_id``, ``attempt``, ``published_at`` and a binary ``body``. The optional
    ``received_at`` column defaults to the current time. ``receipt`` uniquely identifies these
    deliveries on their broker and is used to deduplicate redelivered batches.
    """

    receipt: str
    deliveries: pa.Table


class Consumer(Protocol):
    def poll(self) -> DeliveryBatch | None:
        """Return the next batch, or None if no messages are pending."""

    def acknowledge(self, batch: DeliveryBatch) -> None:
        """Acknowledge the batch so the broker can discard its deliveries."""

    def close(self) -> None:
        """Disconnect. The broker will redeliver unacknowledged messages."""


class QueueClient(Protocol):
    """Caller-supplied interface to a queue. It is pickled and sent to the executors."""

    def lookup(self, address: str, topic: str) -> Sequence[str]:
        """Query the lookup service at ``address`` for the brokers that host the topic."""

    def subscribe(
        self, broker: str, topic: str, channel: str, slot: int, slots: int
    ) -> Consumer:
        """Connect as consumer number ``slot`` of the ``slots`` consumers sharing this broker."""


@dataclass(frozen=True)
class Subscription:
    client: QueueClient
    lookup_address: str
    topic: str
    channel: str
    consumers_per_broker: int = 2


class QueueSource:
    """Ingests a channel's deliveries into a folder as text, polling every ``tick_seconds``.

    Brokers are rediscovered on each tick. A consumer failure is logged and recorded in ``errors``.
    The consumer is replaced on the next tick, when its broker redelivers unacknowledged messages.
    A lookup that returns no brokers is also treated as an error, not as an empty channel.
    """

    def __init__(
        self,
        spark: SparkSession,
        subscription: Subscription,
        folder: str,
        tick_seconds: int = 1,
    ):
        self.spark = spark
        self.subscription = subscription
        self.tick_seconds = tick_seconds
        self.folder = folder
        self.errors: deque[str] = deque(maxlen=100)
        self._ticks = None
        self._tick_done = threading.Condition()
        self._found_empty = False
        self._failed_ticks = 0
        self._stopping = False
        files.make_folder(spark, folder)

    def start(self) -> Self:
        """Start consuming. This is a no-op if the source is already running."""
        if self._ticks is not None:
            log.info("the source for %s is already running", self.folder)
            return self
        self._stopping = False
        timer = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        self._ticks = (
            timer.writeStream.foreachBatch(lambda *_: self._tick())
            .option("checkpointLocation", create_scratch_folder(self.spark))
            .trigger(processingTime=f"{self.tick_seconds} seconds")
            .start()
        )
        return self

    def stop(self) -> None:
        """Stop once consumers finish the current tick. This is a no-op if already stopped."""
        if self._ticks is None:
            log.info("the source for %s is not running", self.folder)
            return
        self._stopping = True
        with self._tick_done:
            query, self._ticks = self._ticks, None
        query.stop()

    def __enter__(self) -> Self:
        return self.start()

    def __exit__(self, *_) -> None:
        self.stop()

    def wait_until_empty(self, tolerated_failures: int = 5) -> None:
        """Block until the channel is drained, or raise if too many consecutive ticks fail."""
        with self._tick_done:
            self._found_empty, self._failed_ticks = False, 0
            while not self._found_empty:
                if self._ticks is None or not self._ticks.isActive:
                    cause = self._ticks and self._ticks.exception()
                    raise QueueError("the source is not running") from cause
                if self._failed_ticks > tolerated_failures:
                    raise QueueError(self.errors[-1])
                self._tick_done.wait(self.tick_seconds)

    def stream(self) -> DataFrame:
        """Return the stored deliveries as a stream that any number of jobs can read."""
        max_bytes = micro_batch_bytes(self.spark)
        return self._labelled(
            stream_files(self.spark, self.folder, _LANDING_SCHEMA, max_bytes)
        )

    def stored(self) -> DataFrame:
        return self._labelled(
            self.spark.read.schema(_LANDING_SCHEMA).parquet(self.folder)
        )

    def _labelled(self, deliveries: DataFrame) -> DataFrame:
        labels = {
            "topic": self.subscription.topic,
            "channel": self.subscription.channel,
        }
        return deliveries.withColumns(
            {column: lit(value) for column, value in labels.items()}
        )

    def _tick(self) -> None:
        if self._stopping:
            return
        with self._tick_done:
            try:
                drained, errors = self._run_consumers()
            except Exception as exc:
                address = self.subscription.lookup_address
                drained, errors = False, [f"a tick for {address} failed: {exc!r}"]
            for error in errors:
                log.error("consuming %s: %s", self.subscription.topic, error)
            self.errors.extend(errors)
            self._failed_ticks = self._failed_ticks + 1 if errors else 0
            self._found_empty |= drained
            self._tick_done.notify_all()

    def _run_consumers(self) -> tuple[bool, list[str]]:
        """Run one task per consumer. Return whether the channel was drained, and any errors."""
        subscription = self.subscription
        brokers = subscription.client.lookup(
            subscription.lookup_address, subscription.topic
        )
        if not brokers:
            return False, [
                f"{subscription.lookup_address} knows no broker with this topic"
            ]
        folder = files.to_uri(self.spark, self.folder)
        consume = partial(
            _consume, subscription, list(brokers), folder, self.tick_seconds
        )
        num_consumers = len(brokers) * subscription.consumers_per_broker
        tasks = self.spark.range(num_consumers, numPartitions=num_consumers)
        results = tasks.mapInArrow(consume, "emptied boolean, error string").collect()
        return all(row.emptied for row in results), [
            row.error for row in results if row.error
        ]


def _consume(
    subscription: Subscription,
    brokers: list[str],
    folder: str,
    seconds: float,
    tasks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write and acknowledge delivery batches until none remain or ``seconds`` have elapsed."""
    slots = subscription.consumers_per_broker
    channel = (subscription.topic, subscription.channel)
    for task_id in (
        task_id for task_batch in tasks for task_id in task_batch["id"].to_pylist()
    ):
        broker = brokers[task_id // slots]
        slot = task_id % slots
        drained, error = False, ""
        try:
            with closing(
                subscription.client.subscribe(broker, *channel, slot, slots)
            ) as consumer:
                deadline = time.monotonic() + seconds
                while (batch := consumer.poll()) is not None:
                    _write_delivery_batch(batch, broker, folder)
                    consumer.acknowledge(batch)
                    if time.monotonic() > deadline:
                        break
            drained = batch is None
        except Exception as exc:
            error = f"consumer {slot} of {broker} failed: {exc!r}"
        yield pa.record_batch({"emptied": [drained], "error": [error]})


def _write_delivery_batch(batch: DeliveryBatch, broker: str, folder: str) -> None:
    filesystem, path = fs.FileSystem.from_uri(folder)
    digest = hashlib.sha256(f"{broker} {batch.receipt}".encode()).hexdigest()
    target_path = f"{path}/{digest}.parquet"
    temp_path = f"{path}/.{uuid4().hex}"
    if filesystem.get_file_info(target_path).is_file:
        return
    table = batch.deliveries
    table = table.append_column("message", _decode(table["body"]))
    if "received_at" not in table.column_names:
        now = datetime.now(UTC).replace(tzinfo=None)
        table = table.append_column("received_at", pa.repeat(now, len(table)))
    table = table.select(_LANDING_ARROW_SCHEMA.names).cast(_LANDING_ARROW_SCHEMA)
    pq.write_table(table, temp_path, filesystem=filesystem)
    filesystem.move(temp_path, target_path)


def _decode(bodies: pa.ChunkedArray):
    try:
        return bodies.cast(pa.string())
    except pa.ArrowInvalid:
        decoded = (
            b if b is None else b.decode(errors="replace") for b in bodies.to_pylist()
        )
        return pa.array(decoded, pa.string())
