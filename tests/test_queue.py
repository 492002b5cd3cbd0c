import sys
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark import cloudpickle

from tallycast.plans import word_streams
from tallycast.sources.queue import QueueError, QueueSource, Subscription
from tallycast.sources.spool import SpoolClient, write_spool
from tallycast.sources.tables import SCHEMAS
from tests.rows import START, table, collect_sorted_tuples

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Synthetic test data: one body has an invalid UTF-8 byte between valid ones.
MESSAGE_BODIES = {1: b"a\xffb", 2: b"", 3: None, 4: b"\xef\xbb\xbf x "}
DECODED_MESSAGES = [(1, "a�b"), (2, ""), (3, None), (4, "﻿ x ")]
TOPIC = "odd topic/=%"


class RecordingClient(SpoolClient):
    """Log consumer events to a file and fail the first `crashes` acknowledgement attempts."""

    def __init__(self, folder: Path, crashes: int = 0):
        self.diary = folder / "diary"
        self.store = folder / "stored"
        self.crashes = crashes
        self.diary.touch()

    def entries(self) -> list[str]:
        return self.diary.read_text().splitlines()

    def note(self, entry: str) -> None:
        with self.diary.open("a") as log_file:
            print(entry, file=log_file)

    def subscribe(self, *args):
        consumer = super().subscribe(*args)
        acknowledge = consumer.acknowledge

        def record_and_acknowledge(batch):
            if self.entries().count("crash") < self.crashes:
                self.note("crash")
                raise ConnectionResetError("lost the broker")
            self.note(
                f"acknowledge with {len(list(self.store.glob('*.parquet')))} stored"
            )
            acknowledge(batch)

        self.note("open")
        consumer.acknowledge, consumer.close = (
            record_and_acknowledge,
            lambda: self.note("close"),
        )
        return consumer


@pytest.fixture
def archive(spark):
    rows = [
        (message_id, TOPIC, channel, 1, START, START, body)
        for message_id, body in MESSAGE_BODIES.items()
        for channel in ("counter", "Counter")
    ]
    return table(spark, SCHEMAS["queue_messages"], rows).coalesce(1)


def create_queue_source(archive, tmp_path, client, num_brokers=1, num_consumers=1):
    address = write_spool(archive, f"{tmp_path}/the spool", num_brokers, parcel_rows=2)
    subscription = Subscription(client, address, TOPIC, "counter", num_consumers)
    return QueueSource(archive.sparkSession, subscription, f"{tmp_path}/stored")


def test_multiple_consumers_store_every_delivery_on_their_channel(archive, tmp_path):
    with create_queue_source(
        archive.union(archive), tmp_path, SpoolClient(), 2, 3
    ) as source:
        source.wait_until_empty()
    assert collect_sorted_tuples(source.stored(), "message_id", "message") == sorted(
        DECODED_MESSAGES * 2
    )
    assert set(collect_sorted_tuples(source.stored(), "received_at")) == {(START,)}


def test_message_batch_is_stored_exactly_once_before_acknowledgement(archive, tmp_path):
    client = RecordingClient(tmp_path, crashes=1)
    with create_queue_source(archive.drop("received_at"), tmp_path, client) as source:
        source.wait_until_empty()
    assert [entry for entry in client.entries() if entry not in ("open", "close")] == [
        "crash",
        "acknowledge with 1 stored",
        "acknowledge with 2 stored",
    ]
    assert client.entries().count("open") == client.entries().count("close")
    assert len(source.errors) == 1 and "lost the broker" in source.errors[0]
    assert (
        collect_sorted_tuples(source.stored(), "message_id", "message")
        == DECODED_MESSAGES
    )
    for (received_at,) in collect_sorted_tuples(source.stored(), "received_at"):
        assert abs(datetime.now(UTC) - received_at.replace(tzinfo=UTC)) < timedelta(
            minutes=10
        )


def test_start_and_stop_are_idempotent(spark, archive, tmp_path):
    source = create_queue_source(archive, tmp_path, SpoolClient())
    for _ in range(2):
        source.stop()
        source.start().start().wait_until_empty()
        assert len(spark.streams.active) == 1
        source.stop()
    assert spark.streams.active == []
    assert (
        collect_sorted_tuples(source.stored(), "message_id", "message")
        == DECODED_MESSAGES
    )
    with pytest.raises(QueueError, match="not running"):
        source.wait_until_empty()


def test_draining_archive_is_idempotent(spark, sample_dir, folder):
    first_count = word_streams.queue_source(spark, sample_dir, out_dir=folder).count()
    assert (
        word_streams.queue_source(spark, sample_dir, out_dir=folder).count()
        == first_count
        > 0
    )


def test_wait_until_empty_raises_on_persistent_failures(spark, folder):
    subscription = Subscription(
        SpoolClient(), f"file://{folder}/absent", TOPIC, "counter"
    )
    with QueueSource(spark, subscription, folder) as source:
        with pytest.raises(QueueError, match="absent failed: FileNotFoundError"):
            source.wait_until_empty(tolerated_failures=1)


def test_wait_until_empty_raises_when_lookup_finds_no_brokers(spark, folder):
    subscription = Subscription(SpoolClient(), f"file://{folder}", TOPIC, "counter")
    with QueueSource(spark, subscription, f"{folder}/stored") as source:
        with pytest.raises(QueueError, match="knows no broker"):
            source.wait_until_empty(tolerated_failures=0)
