"""Bounded-size sketches for estimating distinct word counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring_index,
    when,
    xxhash64,
)

from tallycast.functions import clock
from tallycast.operators.counts import sum_partial_counts
from tallycast.operators.words import tokens

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def build_hourly_word_sketches(deliveries: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch and an exact word count per subscription and hour."""
    hour_start = clock.interval_start(col("received_at"), clock.HOUR)
    # The sketch skips empty strings, so hash the words first to count the empty word too.
    sketch = hll_sketch_agg(xxhash64("word"), _HLL_LG_CONFIG_K)
    return (
        tokens(deliveries.withColumn("hour_start", hour_start))
        .groupBy("topic", "channel", "hour_start")
        .agg(count("*").alias("words"), sketch.alias("sketch"))
    )


def estimate_vocabulary_sizes(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct words per subscription, for each hour and overall (period 'all')."""
    hour = substring_index(col("hour_start").cast("string"), ":", 1)
    return (
        hourly_sketches.withColumn("period", explode(array(hour, lit("all"))))
        .groupBy("topic", "channel", "period")
        .agg(
            F.sum("words").alias("words"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_words"),
        )
    )


class MisraGriesSketch:
    """A Misra-Gries summary stored as rows of ``word`` and ``n``.

    Each update keeps the top ``counters`` counts, minus the smallest of them. Estimates therefore
    never overcount, and undercount by at most total/counters however the input is batched
    (Agarwal et al., Mergeable Summaries, 2012). An extra row with a null word stores the total.
    """

    def __init__(self, counters: int):
        self.counters = counters

    def update(self, summary: DataFrame, counts: DataFrame) -> DataFrame:
        merged = sum_partial_counts(self._estimates(summary).unionByName(counts), "n")
        top_counts = merged.orderBy(desc("n"), "word").limit(self.counters)
        total = (
            summary.filter("word IS NULL")
            .unionByName(counts)
            .agg(F.sum("n").alias("n"))
        )
        return top_counts.unionByName(total, allowMissingColumns=True)

    def report(self, summary: DataFrame, share: float) -> DataFrame:
        """Return heavy hitters: all words with at least ``share`` of the total, none below half that."""
        if share * self.counters < 2:
            raise ValueError(
                f"a share of {share} needs {2 / share:.0f} counters or more"
            )
        total = summary.filter("word IS NULL").agg(F.sum("n")).scalar()
        estimates = self._estimates(summary).select(
            "word", col("n").alias("estimate"), total.alias("total")
        )
        return estimates.filter(col("estimate") >= col("total") * share / 2)

    def _estimates(self, summary: DataFrame) -> DataFrame:
        word_counts = summary.filter("word IS NOT NULL")
        decrement = word_counts.agg(
            when(count("*") == self.counters, F.min("n")).otherwise(0)
        )
        return word_counts.withColumn("n", col("n") - decrement.scalar()).filter(
            "n > 0"
        )
