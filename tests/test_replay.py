from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallycast.plans import (
    forecast_streams,
    forecast_streams_sql,
    word_streams,
    word_streams_sql,
)
from tallycast.sources import replay, tables
from tallycast.sources.replay import Replay
from tallycast.streaming.word_stats import WordTotalsJob
from tests.compare import assert_same_rows, run_sql
from tests.rows import make_flow_records, collect_sorted_tuples


def released(source: Replay) -> list[tuple]:
    return collect_sorted_tuples(source.released(), "partition_id", "record_offset")


@pytest.fixture
def log(spark):
    offsets = [(0, 0), (0, 1), (0, 1), (0, 2), (1, -(2**62)), (1, 2**62)]
    return make_flow_records(
        spark, [(*record, 0, None, None) for record in reversed(offsets)]
    )


def test_each_slice_contains_next_offset_range_of_every_partition(log):
    source = Replay.in_offset_order(log, least_slices=3)
    assert released(source) == []
    source.release()
    assert released(source) == [(0, 0), (1, -(2**62))]
    while source.has_slice():
        source.release()
    assert released(source) == collect_sorted_tuples(
        log, "partition_id", "record_offset"
    )


def test_large_single_file_slice_is_read_by_multiple_tasks(spark, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4m"})
    payloads_df = spark.range(200_000, numPartitions=1).selectExpr(
        "sha2(string(id), 512) AS payload"
    )
    source = Replay(payloads_df, lambda df: df.withColumn("slice", lit(0)))
    source.release()
    rows_per_task = collect_sorted_tuples(
        source.released().groupBy(spark_partition_id()).count(), "count"
    )
    assert (
        len(rows_per_task) > 1 and sum(count for (count,) in rows_per_task) == 200_000
    )


def test_pause_offset_applies_per_partition(log):
    source = Replay.with_pause(log, F.min(when(col("partition_id") == 0, 1)))
    source.release_until_pause()
    assert released(source) == [(0, 0), (1, -(2**62)), (1, 2**62)]


def test_replayed_job_can_be_resumed_and_rerun(spark, sample_dir, folder, monkeypatch):
    original_process = WordTotalsJob.process

    def fail_second_batch(job, batch_df, batch_id):
        assert batch_id == 0, "the second micro-batch fails"
        original_process(job, batch_df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="second"
    ):
        patch.setattr(WordTotalsJob, "process", fail_second_batch)
        word_streams.word_totals_upsert(spark, sample_dir, out_dir=folder)
    expected = run_sql(word_streams_sql.WORD_TOTALS_UPSERT, sample_dir)
    for _ in range(2):
        totals_df = word_streams.word_totals_upsert(spark, sample_dir, out_dir=folder)
        assert_same_rows(totals_df.toArrow(), expected)


def test_timed_out_run_can_be_resumed(spark, sample_dir, folder):
    assert word_streams.word_count_stream(
        spark, sample_dir, timeout=0, out_dir=folder
    ).isEmpty()
    counts_df = word_streams.word_count_stream(spark, sample_dir, out_dir=folder)
    assert_same_rows(
        counts_df.toArrow(), run_sql(word_streams_sql.WORD_COUNT_STREAM, sample_dir)
    )


def test_slice_count_scales_with_archive_size(spark, sample_dir, folder, monkeypatch):
    size_bytes = Path(tables.table_path(sample_dir, "flow_records")).stat().st_size
    monkeypatch.setattr(replay, "micro_batch_bytes", lambda _: size_bytes * 0.6)
    forecasts_df = forecast_streams.traffic_forecast_stream_restart(
        spark, sample_dir, out_dir=folder
    )
    expected = run_sql(forecast_streams_sql.TRAFFIC_FORECAST_STREAM_RESTART, sample_dir)
    assert_same_rows(forecasts_df.toArrow(), expected)
    assert len(list(Path(folder).glob("frames/*/micro_batch=*"))) == 4


def test_multi_file_table_is_streamed_one_file_per_micro_batch(
    spark, sample_dir, folder, monkeypatch
):
    deliveries_df = tables.read_table(spark, sample_dir, "queue_messages")
    deliveries_df.repartition(3).write.parquet(
        tables.table_path(folder, "queue_messages")
    )
    monkeypatch.setattr(tables, "micro_batch_bytes", lambda _: 1)
    counts_df = word_streams.word_count_event_time_stream(
        spark, folder, out_dir=f"{folder}/job"
    )
    expected = run_sql(word_streams_sql.WORD_COUNT_EVENT_TIME_STREAM, sample_dir)
    assert_same_rows(counts_df.toArrow(), expected)
    assert len(list(Path(folder).glob("job/checkpoint/commits/[0-9]"))) == 3
