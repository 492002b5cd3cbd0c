"""End-to-end CLI tests, running both streaming jobs from config file to output with Kafka faked."""

import json
import re
import sys
from datetime import UTC
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import encode
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.streaming import StreamingQuery

from tallycast import cli
from tallycast.plans.catalog import PLANS
from tallycast.sources.spool import write_spool
from tallycast.sources.tables import table_path
from tests.rows import START, deliveries, numbers

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXAMPLES = Path(__file__).parents[1] / "examples"
PAYLOADS = [numbers(1, 9).encode(), numbers(10, 15).encode()]


class FakeKafkaDataSource(DataSource):
    """Fake connector with the Kafka schema that records its options and output in a directory."""

    notes: Path

    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, timestampType int"
        )

    def streamReader(self, schema):
        (self.notes / "consumer.json").write_text(json.dumps(dict(self.options)))
        return FakeKafkaStreamReader()

    def writer(self, schema, overwrite):
        (self.notes / "producer.json").write_text(json.dumps(dict(self.options)))
        return FakeKafkaWriter(self.notes / "sent.txt")


class FakeKafkaStreamReader(DataSourceStreamReader):
    def initialOffset(self):
        return {"offset": 0}

    def latestOffset(self):
        return {"offset": len(PAYLOADS)}

    def partitions(self, start, end):
        return [InputPartition(range(start["offset"], end["offset"]))]

    def read(self, partition):
        for offset in partition.value:
            yield b"a", PAYLOADS[offset], "flows", 0, offset, START.replace(
                tzinfo=UTC
            ), 0


class FakeKafkaWriter(DataSourceWriter):
    def __init__(self, file):
        self.file = file

    def write(self, iterator):
        with self.file.open("a") as output_file:
            for row in iterator:
                headers = {
                    header.key: bytes(header.value).decode() for header in row.headers
                }
                print(
                    json.dumps([row.topic, row.key, row.value, headers]),
                    file=output_file,
                )
        return WriterCommitMessage()


@pytest.fixture
def waits(monkeypatch):
    """Patch awaitTermination to record its timeout and return once available input is processed."""
    timeouts = []

    def fake_await_termination(query, timeout=None):
        timeouts.append(timeout)
        while not any(progress.numInputRows for progress in query.recentProgress):
            query.processAllAvailable()

    monkeypatch.setattr(StreamingQuery, "awaitTermination", fake_await_termination)
    return timeouts


def example(filename, tmp_path, weights_path=""):
    text = (
        (EXAMPLES / filename)
        .read_text()
        .replace("/shared/tallycast/model_weights.parquet", weights_path)
    )
    (tmp_path / filename).write_text(text.replace("/shared/tallycast", str(tmp_path)))
    return str(tmp_path / filename)


def test_word_count_from_queue_to_files(spark, tmp_path, waits, capsys):
    posts_df = deliveries(spark, [(1, 1, 0, "to be or not to be")])
    spool_df = posts_df.withColumn("body", encode("message", "UTF-8")).drop(
        "message", "received_at"
    )
    write_spool(spool_df, f"{tmp_path}/spool", brokers=1)

    assert (
        cli.main(["word-count", "--config", example("word_count.toml", tmp_path)]) == 0
    )
    lines = "".join(
        file.read_text() for file in tmp_path.glob("post_words/lines/*/*.txt")
    )
    assert sorted(lines.split()) == ["(be,2)", "(not,1)", "(or,1)", "(to,2)"]
    assert "|    1|  be|  2|" in capsys.readouterr().out
    assert waits == [None] and spark.streams.active == []


def test_forecast_from_kafka_to_kafka(
    spark, tmp_path, sample_dir, waits, monkeypatch, capsys
):
    FakeKafkaDataSource.notes = tmp_path
    spark.dataSource.register(FakeKafkaDataSource)
    for module in ("sources", "sinks"):
        monkeypatch.setattr(
            f"tallycast.{module}.topic.KAFKA_FORMAT", FakeKafkaDataSource.name()
        )
    config_file = example(
        "forecast.toml", tmp_path, table_path(sample_dir, "model_weights")
    )

    assert cli.main(["forecast", "--config", config_file, "--timeout", "90"]) == 0
    assert json.loads((tmp_path / "consumer.json").read_text()) == {
        "kafka.bootstrap.servers": "broker1.example.org:9092,broker2.example.org:9092",
        "kafka.group.id": "forecasters",
        "subscribe": "flows",
        "startingoffsets": "earliest",
        "maxoffsetspertrigger": "100000000",
    }
    assert json.loads((tmp_path / "producer.json").read_text()) == {
        "kafka.bootstrap.servers": "broker1.example.org:9092",
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.batch.size": "65536",
        "kafka.buffer.memory": "33554432",
    }
    topic, key, message, headers = json.loads((tmp_path / "sent.txt").read_text())
    assert (topic, key, headers) == (
        "forecasts",
        None,
        {"partition_id": "0", "frame_no": "0"},
    )
    assert message.startswith("1.0;2.0;") and message.endswith(";14.0")
    assert "predicted|actual|time|" in capsys.readouterr().out
    assert waits == [90] and spark.streams.active == []


@pytest.mark.parametrize("command", ["word-count", "forecast"])
def test_missing_or_empty_config_exits_with_error(tmp_path, command, capsys):
    argv = [command, "--config", str(tmp_path / "job.toml")]
    assert cli.main(argv) == 1
    assert "no configuration file" in capsys.readouterr().err
    (tmp_path / "job.toml").touch()
    assert cli.main(argv) == 1
    assert "is empty" in capsys.readouterr().err


def test_every_batch_job_is_documented():
    jobs_doc = (EXAMPLES.parent / "JOBS.md").read_text()
    assert re.findall(r"(?m)^- `(\w+)`", jobs_doc) == list(PLANS)


def test_batch_jobs_can_be_listed_and_run(spark, sample_dir, folder, capsys):
    assert cli.main(["list"]) == 0
    assert "fit_scale: Find the factors that would map" in capsys.readouterr().out
    assert (
        cli.main(
            ["run", "fit_scale", "--data", sample_dir, "--out", f"{folder}/scales"]
        )
        == 0
    )
    assert spark.read.parquet(f"{folder}/scales").count() > 0


@pytest.mark.parametrize("limit", [None, 3])
def test_prints_all_rows_unless_limit_is_set(spark, sample_dir, capsys, limit):
    options = ["--limit", str(limit)] if limit else []
    assert cli.main(["run", "forecast_report", "--data", sample_dir, *options]) == 0
    rows = [
        line for line in capsys.readouterr().out.splitlines() if "predicted" not in line
    ]
    assert len(rows) == (limit or PLANS["forecast_report"](spark, sample_dir).count())
