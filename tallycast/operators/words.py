"""Word count and ranking transformations for DataFrames with a ``message`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    regexp_extract,
    struct,
)

from tallycast.functions import clock
from tallycast.functions.text import COUNT_LINE_PATTERN, split_words
from tallycast.operators.counts import sum_partial_counts
from tallycast.operators.ranks import top_n_per_group


def tokens(messages: DataFrame) -> DataFrame:
    """Explode ``message`` into one ``(pos, word)`` row per word, keeping the other columns."""
    words = posexplode(split_words(col("message"))).alias("pos", "word")
    return messages.select("*", words).drop("message")


def count_words(messages: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count each word per group as ``n``, with partial aggregation before the shuffle."""
    return tokens(messages).groupBy(*keys, "word").agg(F.count("*").alias("n"))


def with_batch_start(deliveries: DataFrame, batch_seconds: int) -> DataFrame:
    start = clock.interval_start(col("received_at"), batch_seconds)
    return deliveries.withColumn("batch_start", start)


def get_top_words(counts: DataFrame, keys: Sequence[str], places: int) -> DataFrame:
    """Return the most frequent words per group, breaking ties by code point order."""
    return top_n_per_group(counts, keys, [desc("n"), asc("word")], places)


def preview(counts: DataFrame) -> DataFrame:
    """Return the ten most frequent words in each batch."""
    return get_top_words(counts, ["batch_start"], places=10)


def assign_sliding_windows(
    df: DataFrame, batch_seconds: int, num_batches: int
) -> DataFrame:
    """Replace ``batch_start`` with the ``window_start`` of each sliding window containing it."""
    starts = [
        clock.add_seconds(col("batch_start"), -i * batch_seconds)
        for i in range(num_batches)
    ]
    return df.withColumn("window_start", explode(array(*starts))).drop("batch_start")


def rank_trending_words(
    deliveries: DataFrame, interval_seconds: int, places: int
) -> DataFrame:
    """Return the top words per topic and interval by count growth over the previous interval.

    ``lift`` uses add-one smoothing on both counts so that new words have a finite ratio.
    """

    def build_count_struct(
        interval_offset: int, n: Column, previous_n: Column
    ) -> Column:
        interval = col("interval") + interval_offset
        return struct(
            interval.alias("interval"), n.alias("n"), previous_n.alias("previous_n")
        )

    interval = clock.interval_index(col("received_at"), interval_seconds)
    counts = count_words(
        deliveries.withColumn("interval", interval), ["topic", "interval"]
    )
    n = col("n")
    previous_n = col("previous_n")
    zero = lit(0).cast("long")
    partial_counts = inline(
        array(build_count_struct(0, n, zero), build_count_struct(1, zero, n))
    )
    trending = (
        sum_partial_counts(
            counts.select("topic", "word", partial_counts), "n", "previous_n"
        )
        .filter(n > previous_n)
        .withColumn("lift", (n + 1) / (previous_n + 1))
    )
    order_by = [desc("lift"), desc("n"), asc("word")]
    return (
        top_n_per_group(trending, ["topic", "interval"], order_by, places)
        .withColumn(
            "interval", clock.from_epoch_seconds(col("interval") * interval_seconds)
        )
        .withColumnRenamed("interval", "interval_start")
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines that do not match ``(word,count)``, e.g. because a word contains a newline."""
    return lines.filter(~col("line").rlike(COUNT_LINE_PATTERN))


def aggregate_totals_from_lines(lines: DataFrame) -> DataFrame:
    """Compute each word's total count and line count, ignoring malformed lines."""
    word = regexp_extract("line", COUNT_LINE_PATTERN, 1)
    count = regexp_extract("line", COUNT_LINE_PATTERN, 2).cast("long")
    return (
        lines.filter(col("line").rlike(COUNT_LINE_PATTERN))
        .groupBy(word.alias("word"))
        .agg(F.sum(count).alias("n"), F.count("*").alias("line_count"))
    )
