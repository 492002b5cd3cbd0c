"""Batch word count jobs over stored messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycast.functions import clock
from tallycast.operators import sketches, words
from tallycast.operators.deliveries import SUBSCRIPTION_KEY
from tallycast.operators.skew import repartition_small_scan
from tallycast.plans import inputs
from tallycast.sinks.backfills import CountsTable
from tallycast.sinks.text import read_lines
from tallycast.sources.tables import read_table
from tallycast.workspace import output_folder, store


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents.

    All documents are processed as one batch, which makes this the simplest check of the
    tokenization rules. Each row has a word and its count ``n``.
    """
    documents = repartition_small_scan(read_table(spark, data_dir, "documents"))
    return words.count_words(documents.selectExpr("text AS message"))


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every delivery into words with their zero-based positions.

    Useful for debugging counts. Redeliveries are not deduplicated.
    """
    deliveries = inputs.read_deliveries(spark, data_dir)
    return words.tokens(
        deliveries.select("message_id", *SUBSCRIPTION_KEY, "attempt", "message")
    )


def word_count_per_interval(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_seconds: int = clock.MINUTE,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill a table of word counts per subscription and batch, and return its contents.

    This reproduces what a live streaming job would have written. A rerun into the same folder
    overwrites the batches present in its input and preserves the rest.
    """
    table = CountsTable(
        spark, output_folder(spark, out_dir, "interval-counts"), batch_seconds
    )
    table.backfill(inputs.read_deliveries(spark, data_dir))
    return table.read()


def word_count_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten words in each one-second batch of posts.

    Useful for previewing a batch. Ties are broken by code point order, so the ranking is
    deterministic.
    """
    posts = inputs.filter_posts(inputs.read_deliveries(spark, data_dir))
    counts = words.count_words(
        words.with_batch_start(posts, inputs.BATCH_SECONDS), ["batch_start"]
    )
    return words.preview(counts)


def word_count_text_sink(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the posts' per-second word counts as text, and count the occurrences of each line.

    Words are not escaped, so a word containing a line feed spans several lines. A rerun into the
    same folder is idempotent and preserves the lines of other batches.
    """
    lines = _write_and_read_lines(
        spark, data_dir, output_folder(spark, out_dir, "count-lines")
    )
    return lines.groupBy("line").count().withColumnRenamed("count", "copies")


def word_totals_from_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the posts' word counts as text, then aggregate the lines into totals per word.

    This is how a downstream consumer of the text output computes totals. Lines that are malformed
    because a word contains a line feed are written to a quarantine table.
    """
    folder = output_folder(spark, out_dir, "line-totals")
    lines = _write_and_read_lines(spark, data_dir, folder)
    store(words.find_malformed_lines(lines), f"{folder}/quarantine")
    return words.aggregate_totals_from_lines(lines)


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten trending words per topic and ten-minute window.

    Common words always dominate raw counts, whereas ``lift`` over the previous window highlights
    words whose usage has just increased.
    """
    deliveries = inputs.read_deliveries(spark, data_dir)
    counter_deliveries = deliveries.filter(deliveries.channel == inputs.COUNTER_CHANNEL)
    return words.rank_trending_words(
        counter_deliveries, interval_seconds=10 * clock.MINUTE, places=10
    )


def distinct_words_approx(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct words per subscription, hourly and overall.

    Exact distinct counts are not additive. The stored hourly sketches are mergeable, so longer
    periods can be estimated without rescanning the text.
    """
    hourly_sketches = sketches.build_hourly_word_sketches(
        inputs.read_deliveries(spark, data_dir)
    )
    folder = output_folder(spark, out_dir, "vocabulary")
    return sketches.estimate_vocabulary_sizes(
        store(hourly_sketches, f"{folder}/hourly_sketches")
    )


def _write_and_read_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Export the posts' word counts as text and read the lines back.

    The counts are staged in a table, which tracks the batches that each text partition contains.
    """
    table = CountsTable(spark, f"{folder}/counts", inputs.BATCH_SECONDS)
    table.backfill(inputs.filter_posts(inputs.read_deliveries(spark, data_dir)))
    table.export_lines(f"{folder}/lines")
    return read_lines(spark, f"{folder}/lines")
