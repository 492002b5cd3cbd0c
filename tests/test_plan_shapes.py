"""Tests for physical plan properties that the jobs rely on to scale."""

import re

import pytest

from tallycast.plans import evaluation, forecasts, frames, queue_checks, words
from tests.rows import get_executed_plan


@pytest.fixture(autouse=True)
def full_plan_text(settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})


def test_word_count_reads_one_column_and_shuffles_partial_counts_once(
    spark, sample_dir
):
    plan = get_executed_plan(words.word_count(spark, sample_dir))
    assert "ReadSchema: struct<text:string>" in plan
    assert plan.count("Exchange") == 1 and "partial_count" in plan


def test_subscription_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_executed_plan(words.word_count_preview(spark, sample_dir))
    assert "EqualTo(topic,posts), EqualTo(channel,counter)" in plan


def test_queue_backlog_prunes_body_column(spark, sample_dir):
    assert "body" not in get_executed_plan(
        queue_checks.queue_backlog(spark, sample_dir)
    )


def test_framing_scans_once_and_splits_topic_partitions_across_tasks(spark, sample_dir):
    plan = get_executed_plan(frames.frames_table(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Broadcast|SinglePartition", plan)
    shuffle_keys = re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\)", plan)
    # The only shuffle keyed on topic partition alone moves just one row per block.
    assert sum("," not in keys for keys in shuffle_keys) == 1


@pytest.mark.parametrize("columns", [["*"], ["frame_time"]])
def test_records_are_not_reshuffled_after_partitioning_by_block(
    spark, sample_dir, columns
):
    plan = get_executed_plan(frames.frames_table(spark, sample_dir).select(*columns))
    assert "Exchange" not in plan.partition("SortMergeJoin")[0]
    assert re.search(
        r"ReusedExchange .*message.*Exchange hashpartitioning\(_stretch0", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        forecasts.calibrate_forecast,
        forecasts.forecast_multi_step,
        forecasts.road_forecast_hourly,
        evaluation.fit_calibration,
        evaluation.model_comparison,
    ],
)
def test_frames_are_scored_in_one_python_udf_pass(spark, sample_dir, job):
    assert get_executed_plan(job(spark, sample_dir)).count("EvalPython") == 1
