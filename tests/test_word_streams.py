import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tallycast.config import ConfigError, WordCountConfig
from tallycast.plans import inputs, word_streams, word_streams_sql
from tallycast.sinks.text import read_lines
from tallycast.sources.tables import SCHEMAS, read_table
from tallycast.streaming import apps, word_stats
from tallycast.streaming.word_count import WordCountJob
from tests.compare import assert_same_rows, run_sql
from tests.rows import at, deliveries, table, collect_sorted_tuples


def test_counts_reset_per_interval_and_merge_across_micro_batches(spark, folder):
    config = WordCountConfig(
        app_name="test",
        topic="posts",
        channel="counter",
        batch_seconds=1,
        output_folder=folder,
    )
    previews = []
    job = WordCountJob(
        spark, config, preview=lambda df: previews.append(collect_sorted_tuples(df))
    )
    job.process(
        job.prepare(deliveries(spark, [(1, 1, 0.1, "a b a"), (2, 1, 60, "a")])), 0
    )
    for _ in range(2):
        job.process(job.prepare(deliveries(spark, [(3, 1, 0.9, "b c")])), 1)
    job.process(job.prepare(deliveries(spark, [(4, 1, 99, None)])), 2)

    lines = [
        line for (line,) in collect_sorted_tuples(read_lines(spark, job.lines_folder))
    ]
    assert lines == ["(a,1)", "(a,2)", "(b,2)", "(c,1)"]
    assert previews[1] == [(at(0), 1, "a", 2), (at(0), 2, "b", 2), (at(0), 3, "c", 1)]


def test_restart_replays_micro_batch(spark, sample_dir, folder, monkeypatch):
    batch_ids = []
    original_process = WordCountJob.process

    def process_spy(job, batch_df, batch_id):
        batch_ids.append(batch_id)
        original_process(job, batch_df, batch_id)

    monkeypatch.setattr(WordCountJob, "process", process_spy)
    counts_df = word_streams.word_count_stream_restart(
        spark, sample_dir, out_dir=folder
    )
    assert batch_ids == [0, 0, 1]
    expected = "\n".join(f"({row.word},{row.n})" for row in counts_df.collect()).split(
        "\n"
    )
    lines = read_lines(spark, f"{folder}/lines").collect()
    assert Counter(row.line for row in lines) == Counter(expected)

    with pytest.raises(ConfigError, match="belongs to .*WordCountJob"):
        word_streams.word_totals_upsert(spark, sample_dir, out_dir=folder)
    Path(folder, "checkpoint").rename(Path(folder, "mislaid"))
    with pytest.raises(ConfigError, match="checkpoint is gone"):
        word_streams.word_count_stream(spark, sample_dir, out_dir=folder)


@pytest.mark.parametrize(
    "kind, sql",
    [
        (word_stats.WordTotalsJob, word_streams_sql.WORD_TOTALS_UPSERT),
        (word_stats.DeduplicatedWordCountJob, word_streams_sql.WORD_COUNT_ONCE_STREAM),
        (word_stats.EventTimeCountJob, word_streams_sql.WORD_COUNT_EVENT_TIME_STREAM),
        (word_stats.TopWordsJob, word_streams_sql.TOP_WORDS_SLIDING_STREAM),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_matches_sql_with_out_of_order_data_and_replays(
    spark, awkward_dir, folder, kind, sql
):
    df = inputs.read_deliveries(spark, awkward_dir)
    df = df if kind is word_stats.DeduplicatedWordCountJob else inputs.filter_posts(df)
    for batch_id in (0, 1, 1, 2, 3):
        job = kind(spark, folder)
        batch_df = df.filter(pmod(F.hash("message_id", "attempt"), lit(3)) == batch_id)
        job.process(job.prepare(batch_df), batch_id)
    assert_same_rows(job.result().toArrow(), run_sql(sql, awkward_dir))


def test_job_leaves_session_state_unchanged(spark, sample_dir):
    original_conf = spark.conf.getAll
    word_streams.word_count_once_stream(spark, sample_dir)
    assert spark.conf.getAll == original_conf
    assert (
        spark.streams.active == [] and not spark.sparkContext._jsc.getPersistentRDDs()
    )


def test_late_deliveries_go_to_a_side_output(spark, folder):
    job = word_stats.EventTimeCountJob(spark, folder)
    job.process(
        deliveries(spark, [(1, 1, -5, "a"), (2, 1, 119.9, "a"), (3, 1, 120, "a")]), 0
    )
    assert collect_sorted_tuples(job.result()) == [(at(0), "a", 2, 1)]
    assert collect_sorted_tuples(job.late_deliveries.read(), "message_id") == [(3,)]


def test_frequent_words_summary_has_bounded_size_and_error(spark, folder):
    rng, exact_counts = random.Random(4), Counter()
    job = word_stats.FrequentWordsJob(spark, folder, share=0.05, counters=50)
    for batch_id in range(3):
        words = [str(int(rng.paretovariate(0.4)) + batch_id) for _ in range(3000)]
        exact_counts.update(words)
        job.process(
            job.prepare(deliveries(spark, [(0, 1, 0, " ".join(words))])), batch_id
        )
        assert job.summary.read().count() == 51
    estimates = {
        word: estimate for word, estimate, _ in collect_sorted_tuples(job.result())
    }
    assert {
        word for word in exact_counts if exact_counts[word] >= 0.05 * 9000
    } <= estimates.keys()
    assert all(
        0 <= exact_counts[word] - estimates[word] <= 9000 / 50 for word in estimates
    )


def test_words_that_occur_once_in_420_are_not_frequent(spark, folder):
    job = word_stats.FrequentWordsJob(spark, folder)
    job.process(
        job.prepare(deliveries(spark, [(0, 1, 0, " ".join(map(str, range(420))))])), 0
    )
    assert collect_sorted_tuples(job.result()) == []


def test_apps_job_scales_to_many_apps(spark, folder):
    rows = [(f"app{n}", "posts", f"channel{n}", n % 2, "counts") for n in range(1200)]
    settings = table(
        spark, SCHEMAS["app_settings"], [*rows, ("busy", "posts", "counter", 7, "a")]
    )
    configs = apps.configure_apps(apps.validate_apps(settings), folder)
    job = apps.AppsJob(spark, f"{folder}/job", configs, folder_seconds=60)
    job.process(job.prepare(deliveries(spark, [(1, 1, 0, "a a")])), 0)
    assert len(configs) == 601 and collect_sorted_tuples(
        job.result(), "app_name", "n"
    ) == [("busy", 2)]


def test_rejects_invalid_apps_with_reason_and_keeps_output_under_root(
    spark, awkward_dir, caplog
):
    validated_df = apps.validate_apps(read_table(spark, awkward_dir, "app_settings"))
    assert collect_sorted_tuples(
        validated_df.filter("reason IS NOT NULL"), "app_name", "reason"
    ) == [
        ("blank", "missing settings: topic, channel, batch_seconds, output_folder"),
        ("broken rival", "batch_seconds must be at least 1"),
        ("rival", "another app names the same topic and channel"),
    ]
    configs = apps.configure_apps(validated_df, "/counts")
    folders = {Path(config.output_folder).resolve() for config in configs}
    assert len(folders) == 4 and all(
        folder.is_relative_to("/counts") for folder in folders
    )
    assert "app rival is refused" in caplog.text
