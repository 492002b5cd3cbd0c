"""Tests for the side outputs that built-in jobs write in addition to their returned result."""

from pathlib import Path

import pytest

from tallycast.operators.records import BadNumberError
from tallycast.plans import (
    forecasts,
    frames,
    frames_sql,
    records,
    word_streams,
    words,
    words_sql,
)
from tallycast.sinks.backfills import ForecastTable
from tallycast.sinks.text import read_lines
from tests.compare import assert_same_rows, run_sql
from tests.rows import collect_sorted_tuples


def test_every_record_is_accepted_or_quarantined_with_raw_payload(
    spark, awkward_dir, folder
):
    quarantined_df = records.flow_record_quarantine(spark, awkward_dir, out_dir=folder)
    stored_df = spark.read.parquet(f"{folder}/records")
    columns = ["partition_id", "record_offset", "payload"]
    all_records_sql = (
        f"SELECT DISTINCT {', '.join(columns)} FROM flow_records WHERE topic = 'flows'"
    )
    assert_same_rows(
        stored_df.select(*columns).toArrow(), run_sql(all_records_sql, awkward_dir)
    )
    assert (
        stored_df.filter("table = 'quarantine'").count() == quarantined_df.count() > 0
    )


def test_nonempty_record_is_either_framed_or_quarantined(spark, awkward_dir, folder):
    frames_df = frames.frames_aligned(spark, awkward_dir, out_dir=folder)
    accepted_keys, quarantined_keys, nonempty_keys = (
        set(collect_sorted_tuples(df, "partition_id", "record_offset"))
        for df in (
            frames_df,
            spark.read.parquet(f"{folder}/quarantine"),
            records.nonempty_fields(spark, awkward_dir),
        )
    )
    assert accepted_keys ^ quarantined_keys == nonempty_keys


def test_strict_parsing_can_raise_after_writing_failed_batches(
    spark, awkward_dir, folder
):
    with pytest.raises(BadNumberError, match="not a number"):
        records.numbers_strict(spark, awkward_dir, stop_at_failure=True, out_dir=folder)
    assert spark.read.parquet(f"{folder}/failed_batches").count() > 0


def test_malformed_lines_are_quarantined(spark, awkward_dir, folder):
    totals_df = words.word_totals_from_files(spark, awkward_dir, out_dir=folder)
    malformed_lines = [
        line
        for (line,) in collect_sorted_tuples(spark.read.parquet(f"{folder}/quarantine"))
    ]
    written_count = sum(
        run_sql(words_sql.WORD_COUNT_TEXT_SINK, awkward_dir)["copies"].to_pylist()
    )
    assert "(head" in malformed_lines
    assert (
        len(malformed_lines) + sum(row.line_count for row in totals_df.collect())
        == written_count
    )


def test_forecast_backfill_is_idempotent(spark, awkward_dir, folder):
    first = forecasts.traffic_forecast(spark, awkward_dir, out_dir=folder).toArrow()
    second = forecasts.traffic_forecast(spark, awkward_dir, out_dir=folder).toArrow()
    assert_same_rows(second, first, tolerance=0)
    invalid_frames_sql = f"SELECT partition_id, frame_no FROM ({frames_sql.FRAMES_TABLE}) WHERE NOT valid"
    quarantined_df = (
        ForecastTable(spark, folder).quarantine().select("partition_id", "frame_no")
    )
    assert_same_rows(quarantined_df.toArrow(), run_sql(invalid_frames_sql, awkward_dir))


def test_each_app_writes_lines_to_its_own_output_directory(spark, sample_dir, folder):
    counts_df = word_streams.word_count_all_apps(spark, sample_dir, out_dir=folder)
    [lines_dir] = Path(folder).glob("output/counts/searches/search_words-*/lines")
    expected_text = "\n".join(
        f"({r.word},{r.n})" for r in counts_df.collect() if r.app_name == "search_words"
    )
    lines = [
        line for (line,) in collect_sorted_tuples(read_lines(spark, str(lines_dir)))
    ]
    assert lines == sorted(expected_text.split("\n"))
