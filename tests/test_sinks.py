from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from tallycast.models.scoring import persistence
from tallycast.operators import frames
from tallycast.operators.counts import sum_partial_counts
from tallycast.operators.records import deduplicate_records
from tallycast.plans.inputs import reliable_producer_settings
from tallycast.sinks import changes, text
from tallycast.sinks.backfills import CountsTable, ForecastTable
from tallycast.sinks.tables import BatchLog, CopyOnWriteTable
from tallycast.sinks.topic import TopicSink, get_header
from tests.rows import (
    at,
    deliveries,
    get_executed_plan,
    numbers,
    table,
    make_flow_records,
    collect_sorted_tuples,
)

SCHEMA = "day int, n bigint"


def summed(rows):
    return sum_partial_counts(rows, "n")


def test_batch_log_stores_each_micro_batch_once(spark, folder):
    log = BatchLog(spark, folder, SCHEMA, col("day"))
    assert collect_sorted_tuples(log.read()) == []
    assert log.write(table(spark, SCHEMA, [(1, 1), (2, 2)]), 0) == {1, 2}
    for _ in range(2):
        assert log.write(table(spark, SCHEMA, [(2, 5)]), 1) == {2}
    assert collect_sorted_tuples(log.read({2, 3})) == [(2, 2), (2, 5)]
    assert collect_sorted_tuples(log.read()) == [(1, 1), (2, 2), (2, 5)]
    assert collect_sorted_tuples(log.read_sums("n")) == [(1, 1), (2, 7)]


def test_merge_rewrites_only_affected_buckets_and_ignores_replayed_batch(spark, folder):
    totals = CopyOnWriteTable(spark, folder, SCHEMA, col("day"))
    totals.merge(table(spark, SCHEMA, [(1, 1), (2, 2)]), summed, 0)
    unaffected_files = totals.read({1}).inputFiles()
    for _ in range(2):
        totals.merge(table(spark, SCHEMA, [(2, 5), (3, 3)]), summed, 1)
    assert collect_sorted_tuples(totals.read()) == [(1, 1), (2, 7), (3, 3)]
    assert totals.read({1}).inputFiles() == unaffected_files
    assert totals.last_rewritten() == {2, 3}

    totals.replace(table(spark, SCHEMA, []), buckets={2})
    assert collect_sorted_tuples(totals.read()) == [(1, 1), (3, 3)]


def test_failed_merge_leaves_table_unchanged(spark, folder):
    totals = CopyOnWriteTable(spark, folder, SCHEMA)
    increment_df = spark.range(1).selectExpr("1 day", "1 n")
    totals.merge(increment_df, summed, 0)
    with pytest.raises(PySparkException, match="disk trouble"):
        totals.merge(
            increment_df.filter(raise_error(lit("disk trouble")).isNull()), summed, 1
        )
    assert collect_sorted_tuples(totals.read()) == [(1, 1)]
    totals.merge(increment_df, summed, 1)
    assert collect_sorted_tuples(totals.read()) == [(1, 2)]


def test_writer_removes_only_its_own_superseded_versions(spark, folder):
    Path(folder, "notes.txt").touch()
    df = table(spark, SCHEMA, [(1, 1)])
    CopyOnWriteTable(spark, folder, SCHEMA).replace(df)
    writer = CopyOnWriteTable(spark, folder, SCHEMA)
    for _ in range(4):
        writer.replace(df)
    remaining_entries = sorted(
        path.name.split("-")[0].lstrip("0") for path in Path(folder).iterdir()
    )
    assert remaining_entries == ["", "3", "4", "notes.txt"]


def test_tiered_compaction_loses_no_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(changes, "_LOADS_PER_TIER", 2)
    totals = changes.MergeOnReadTable(spark, folder, SCHEMA, summed, order=col("day"))
    for version in [*range(9), 8]:
        totals.add(
            table(spark, SCHEMA, [(version % 3, 2**version)]).coalesce(1), version
        )
    assert collect_sorted_tuples(totals.read()) == [(0, 73), (1, 146), (2, 292)]
    assert collect_sorted_tuples(totals.read(before=8)) == [(0, 73), (1, 146), (2, 36)]
    assert collect_sorted_tuples(totals.newest()) == [(2, 256)]
    assert (
        len(totals.read().inputFiles()) == 3 and len(list(Path(folder).iterdir())) <= 4
    )


def test_outlier_row_does_not_widen_range_scan(spark, folder):
    target_table = changes.MergeOnReadTable(spark, folder, SCHEMA, order=col("day"))
    target_table.add(table(spark, SCHEMA, [(day, 0) for day in range(1000)]))
    in_range_df = target_table.near(
        table(spark, "day int", [(3,), (990,), (992,)]), margin=1
    )
    assert collect_sorted_tuples(in_range_df, "day") == [
        (day,) for day in (2, 3, 4, *range(989, 994))
    ]
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(_order," in get_executed_plan(
        in_range_df
    )


def test_upserted_rows_are_shuffled_only_where_loads_overlap(spark, folder):
    target_table = changes.UpsertTable(spark, folder, SCHEMA, ["day"], col("day"))
    for rows in ([(1, 0), (3, 0)], [], [(5, 0), (9, 0)], [(3, 1), (4, 1), (5, 1)]):
        target_table.add(table(spark, SCHEMA, rows))
    target_table.combine = Mock(wraps=target_table.combine)
    assert collect_sorted_tuples(target_table.read()) == [
        (1, 0),
        (3, 1),
        (4, 1),
        (5, 1),
        (9, 0),
    ]
    assert collect_sorted_tuples(*target_table.combine.call_args.args, "day") == [
        (3,),
        (3,),
        (5,),
        (5,),
    ]
    assert (target_table.extent(), target_table.newest_extent()) == ((1, 9), (3, 5))


def test_upsert_updates_rows_stored_without_sort_key(spark, folder):
    changes.UpsertTable(spark, folder, SCHEMA, ["day"]).add(
        table(spark, SCHEMA, [(1, 0), (2, 0)])
    )
    target_table = changes.UpsertTable(spark, folder, SCHEMA, ["day"], col("day"))
    for revision in (1, 2):
        target_table.add(
            table(spark, SCHEMA, [(None, revision), (1 + revision, revision)])
        )
    assert collect_sorted_tuples(target_table.read()) == [
        (None, 2),
        (1, 0),
        (2, 1),
        (3, 2),
    ]


def test_export_removes_lines_for_hour_emptied_by_backfill(spark, folder):
    for rows in ([(1, 1, 0, "gone"), (2, 1, 7200, "kept")], [(1, 1, 0, None)]):
        counts = CountsTable(spark, f"{folder}/counts", 60)
        counts.backfill(deliveries(spark, rows))
        counts.export_lines(f"{folder}/lines")
    assert collect_sorted_tuples(text.read_lines(spark, f"{folder}/lines")) == [
        ("(kept,1)",)
    ]


def test_text_lines_are_unescaped_and_written_once(spark, folder):
    schema = "batch_start timestamp_ntz, word string, n bigint"
    text.write_lines(
        table(spark, schema, [(at(0), "x,y", 1), (at(0), "", 2)]), folder, 1
    )
    for _ in range(2):
        text.write_lines(table(spark, schema, [(at(1), "a\r\n\nb", 3)]), folder, 1)
    lines = [line for (line,) in collect_sorted_tuples(text.read_lines(spark, folder))]
    assert lines == ["", "(,2)", "(a\r", "(x,y,1)", "b,3)"]


def test_publishers_can_share_file_backed_topic(spark, folder):
    for publisher in ("first", "second", "first"):
        sink = TopicSink(spark, reliable_producer_settings(folder, "news"), publisher)
        sink.publish(
            table(spark, "message string, n int", [(publisher, 7)]), 0, "n", ["n"]
        )
    published_df = sink.published().select(
        "topic", "key", "value", get_header("n", "int")
    )
    assert collect_sorted_tuples(published_df) == [
        ("news", "7", "first", 7),
        ("news", "7", "second", 7),
    ]


def test_count_backfill_overwrites_only_affected_batches(spark, folder):
    counts = CountsTable(spark, f"{folder}/counts", 60)
    for rows in (
        [(1, 1, 0, "a b"), (2, 1, 60, "kept"), (3, 1, 120, "gone")],
        [(1, 1, 5, "a a"), (3, 1, 120, None), (4, 1, 7200, "new")],
    ):
        counts.backfill(deliveries(spark, rows))
        counts.export_lines(f"{folder}/lines")
    lines_df = text.read_lines(spark, f"{folder}/lines")
    assert collect_sorted_tuples(lines_df) == [("(a,2)",), ("(kept,1)",), ("(new,1)",)]
    assert collect_sorted_tuples(counts.read(), "batch_start", "word", "n") == [
        (at(0), "a", 2),
        (at(60), "kept", 1),
        (at(7200), "new", 1),
    ]


def test_forecast_backfill_overwrites_only_affected_frames(spark, folder):
    def backfill(*messages):
        records_df = make_flow_records(
            spark, [(n, 0, 0, None, message) for n, message in enumerate(messages)]
        )
        forecast_table.backfill(
            frames.complete_frames(frames.cut(deduplicate_records(records_df))),
            persistence,
        )

    forecast_table = ForecastTable(spark, folder)
    invalid_message = f"NA;{numbers(2, 14)}"
    backfill(numbers(1, 14), invalid_message, numbers(1, 14))
    backfill(invalid_message, numbers(79, 92))
    assert collect_sorted_tuples(
        forecast_table.forecasts(), "partition_id", F.round("raw")
    ) == [(1, 90), (2, 12)]
    assert collect_sorted_tuples(
        forecast_table.quarantine(), "partition_id", "flows"
    ) == [(0, [None, *range(2, 13)])]
