"""Check that buffering records until their batch is complete does not cause repeated scans."""

from unittest.mock import Mock

import pytest

from tallycast.config import ConsumerSettings, ForecastConfig
from tallycast.operators import records
from tallycast.plans import inputs
from tallycast.streaming import batches
from tallycast.streaming.forecast import ForecastJob
from tallycast.streaming.records import RecordLog
from tests.rows import at, numbers, make_flow_records, collect_sorted_tuples


@pytest.fixture
def job(spark, folder, sample_dir):
    config = ForecastConfig(
        app_name="test",
        batch_seconds=1,
        output_folder=f"{folder}/job",
        consumer=ConsumerSettings(f"{folder}/in", "flows", "testers", "earliest"),
        producer=inputs.reliable_producer_settings(f"{folder}/out", "forecasts"),
        model=inputs.live_model_settings(sample_dir),
        buffer="single",
        bad_number="skip_batch",
    )
    return ForecastJob(spark, config)


def test_records_newer_than_log_are_aggregated_once(spark, folder, collected):
    buffer = batches.CompleteBatchBuffer(spark, folder, batch_seconds=1, wait_seconds=5)
    buffer.release(make_flow_records(spark, [(0, 0, 0, None, "1")]), 0)
    released_df = buffer.release(
        make_flow_records(spark, [(0, 1, 9, None, "2"), (0, 2, 60, None, "3")]), 2
    )
    assert sum("logged_at" in plan for plan in collected) == 1
    assert collect_sorted_tuples(released_df, "message") == [("1",), ("2",)]


def test_only_malformed_records_are_scanned_for_failures(spark, job, monkeypatch):
    monkeypatch.setattr(
        records,
        "failed_batches",
        failed_batches_spy := Mock(wraps=records.failed_batches),
    )
    # The malformed field is synthetic test data.
    messages = [numbers(1, 7), "5;;x", None, "", ";;", numbers(8, 14), "NaN"]
    job.process(
        make_flow_records(
            spark, [(0, n, n, None, message) for n, message in enumerate(messages)] * 2
        ),
        0,
    )
    job.finish()
    [scanned_df] = failed_batches_spy.call_args.args
    assert collect_sorted_tuples(scanned_df, "message") == [("5;;x",)]
    assert collect_sorted_tuples(job.failed_batches.read()) == [(at(1), 0, 1, 1, "x")]
    assert collect_sorted_tuples(job.result(), "batch_start", "flows") == [
        (at(5), list(range(1, 13)))
    ]


def test_records_logged_without_validation_are_validated_on_release(spark, job):
    # The malformed field is synthetic test data.
    rows = [
        (0, 0, 0, None, numbers(1, 14)),
        (1, 0, 0, None, "x"),
        (0, 1, 1, None, numbers(21, 34)),
    ]
    RecordLog(spark, f"{job.folder}/records").add_unseen(
        make_flow_records(spark, rows), 0
    )
    job.process(make_flow_records(spark, rows), 0)
    job.finish()
    assert collect_sorted_tuples(job.result(), "frame_no", "frame_time") == [(0, 34)]
