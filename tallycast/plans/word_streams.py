"""Streaming word count jobs that run over archived queue deliveries."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise
from statistics import median_low

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from tallycast import files
from tallycast.config import WordCountConfig
from tallycast.functions import clock
from tallycast.operators.deliveries import decode_bodies
from tallycast.plans import inputs
from tallycast.sinks.tables import CopyOnWriteTable
from tallycast.sources.queue import QueueSource, Subscription
from tallycast.sources.replay import Replay, compute_slice_count
from tallycast.sources.spool import SpoolClient, find_unspooled_deliveries, write_spool
from tallycast.sources.tables import read_table
from tallycast.streaming import apps, word_stats
from tallycast.streaming.job import StreamJob
from tallycast.streaming.word_count import WordCountJob
from tallycast.workspace import output_folder, create_scratch_folder


def word_count_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    preview: Callable[[DataFrame], None] | None = None,
    timeout: float = math.inf,
    out_dir: str | None = None,
) -> DataFrame:
    """Count words in the posts stream in one-second batches and write the counts to text files.

    Each row has a ``batch_start``, a word and its count within that second. ``preview`` is called
    with each batch's top ten words. A run stopped by ``timeout`` can be resumed.
    """
    config_file = _write_word_count_config(spark, data_dir, out_dir)
    job = WordCountJob.from_file(spark, config_file, preview=preview)
    return job.run_replay(_replay_posts(spark, data_dir, out_dir), timeout=timeout)


def word_count_stream_restart(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Exercise failure recovery: interrupt the word count job, restart it and return its output.

    The restarted job reprocesses the last micro-batch without losing, duplicating or splitting
    any count.
    """
    config_file = _write_word_count_config(spark, data_dir, out_dir)
    replay = _replay_posts(spark, data_dir, out_dir)
    WordCountJob.from_file(spark, config_file).run_until_interrupted(replay)
    return WordCountJob.from_file(spark, config_file).run_replay(replay)


def word_count_all_apps(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run a word count for every valid row of the app settings.

    Apps with a missing setting, a batch interval below 1 or a channel shared with another app are
    rejected up front, with the reason recorded in the ``verdicts`` table. The result contains the
    remaining apps' counts by ``app_name``.
    """
    folder = output_folder(spark, out_dir, "apps")
    validation_results = apps.validate_apps(read_table(spark, data_dir, "app_settings"))
    validation_table = CopyOnWriteTable(
        spark, f"{folder}/verdicts", validation_results.schema.toDDL()
    )
    validation_table.replace(validation_results)
    configs = apps.configure_apps(validation_table.read(), f"{folder}/output")
    deliveries = _read_deliveries(spark, data_dir)
    folder_seconds = _folder_seconds(
        deliveries, folder, compute_slice_count(deliveries)
    )
    job = apps.AppsJob(spark, folder, configs, folder_seconds)
    return job.run_replay(_replay_in_arrival_order(deliveries, out_dir))


def word_totals_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of running totals for each word in posts.

    Unlike per-batch counts, the totals are cumulative. The table also records when each word was
    first and last received.
    """
    job = word_stats.WordTotalsJob(spark, output_folder(spark, out_dir, "word-totals"))
    return job.run_replay(_replay_posts(spark, data_dir, out_dir))


def word_count_once_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Count words per subscription after deduplicating redelivered messages.

    At-least-once delivery inflates raw counts. ``n`` is the number of occurrences of a word, and
    ``messages`` is the number of messages that contain it.
    """
    job = word_stats.DeduplicatedWordCountJob(
        spark, output_folder(spark, out_dir, "once-per-message")
    )
    return job.run_replay(
        _replay_in_arrival_order(_read_deliveries(spark, data_dir), out_dir)
    )


def word_count_event_time_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Count words in posts in one-minute windows, using the publish time as event time.

    This keeps consumer lag from shifting words into later batches. Words received two minutes or
    more after their window starts are counted in ``late_n``, and their deliveries are stored.
    """
    job = word_stats.EventTimeCountJob(
        spark, output_folder(spark, out_dir, "event-time-counts")
    )
    return _run_on_posts(job, data_dir, out_dir)


def top_words_sliding_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rank the top twenty words in posts over five-minute windows that slide by one minute.

    Overlapping windows give more stable rankings than single batches. A late delivery updates the
    rankings of all five windows it belongs to.
    """
    job = word_stats.TopWordsJob(spark, output_folder(spark, out_dir, "top-words"))
    return job.run_replay(_replay_posts(spark, data_dir, out_dir))


def frequent_words_approx_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Find heavy hitters (at least 0.5% of all words in posts) using fixed-size state.

    Use this instead of exact totals when the vocabulary is too large to store. An ``estimate``
    never overcounts, and undercounts by at most 1/2000 of the ``total``.
    """
    job = word_stats.FrequentWordsJob(
        spark, output_folder(spark, out_dir, "frequent-words")
    )
    return _run_on_posts(job, data_dir, out_dir)


def queue_source(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Consume all posts from a spool of the archive and return the stored deliveries.

    This exercises the queue source without a broker: parallel consumers persist each delivery as
    text before acknowledging it. A rerun ingests the deliveries added to the archive since.
    """
    spool_dir = f"{out_dir or create_scratch_folder(spark)}/spool"
    posts = inputs.filter_posts(read_table(spark, data_dir, "queue_messages"))
    num_brokers = max(spark.sparkContext.defaultParallelism // 2, 1)
    address = write_spool(
        find_unspooled_deliveries(posts, spool_dir), spool_dir, num_brokers
    )
    subscription = Subscription(
        SpoolClient(), address, inputs.POSTS_TOPIC, inputs.COUNTER_CHANNEL
    )
    folder = output_folder(spark, out_dir, "queue")
    with QueueSource(spark, subscription, f"{folder}/received") as source:
        source.wait_until_empty()
    return source.stored().select("message_id", "attempt", "received_at", "message")


def _folder_seconds(deliveries: DataFrame, job_folder: str, num_slices: int) -> int:
    """Return the seconds per text output partition: the median time span of a third of a slice.

    Each micro-batch then rewrites only a fraction of the previous one's output, regardless of the
    archive's message rate. The value is persisted so that reruns use the same partitioning.
    """
    spark = deliveries.sparkSession
    metadata_path = f"{job_folder}/_folder_seconds"
    if not files.exists(spark, metadata_path):
        num_bins = 3 * num_slices
        received_epoch = clock.epoch_seconds(col("received_at"))
        quantiles = deliveries.agg(
            percentile_approx(
                received_epoch, [i / num_bins for i in range(num_bins + 1)]
            )
        )
        durations = [
            end - start for start, end in pairwise(quantiles.first()[0] or [0, 0])
        ]
        files.write_text(spark, metadata_path, str(max(median_low(durations), 1)))
    return int(files.read_text(spark, metadata_path))


def _write_word_count_config(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> str:
    folder = output_folder(spark, out_dir, "word-count")
    posts = inputs.filter_posts(_read_deliveries(spark, data_dir))
    folder_seconds = _folder_seconds(posts, folder, compute_slice_count(posts))
    config = WordCountConfig(
        app_name="post_words",
        topic=inputs.POSTS_TOPIC,
        channel=inputs.COUNTER_CHANNEL,
        batch_seconds=inputs.BATCH_SECONDS,
        batches_per_folder=math.ceil(folder_seconds / inputs.BATCH_SECONDS),
        output_folder=folder,
    )
    return config.save(spark, f"{create_scratch_folder(spark)}/word_count.json")


def _run_on_posts(job: StreamJob, data_dir: str, out_dir: str | None) -> DataFrame:
    """Run an order-independent job on the posts in the source files, without sorting them."""

    def extract_posts(df: DataFrame) -> DataFrame:
        return inputs.filter_posts(decode_bodies(df))

    return inputs.run_on_files(
        job, data_dir, "queue_messages", extract_posts, bool(out_dir)
    )


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_bodies(read_table(spark, data_dir, "queue_messages"))


def _replay_in_arrival_order(deliveries: DataFrame, keep_in: str | None) -> Replay:
    return Replay.in_order_of(
        deliveries, clock.epoch_micros(col("received_at")), keep_in
    )


def _replay_posts(spark: SparkSession, data_dir: str, keep_in: str | None) -> Replay:
    return _replay_in_arrival_order(
        inputs.filter_posts(_read_deliveries(spark, data_dir)), keep_in
    )
