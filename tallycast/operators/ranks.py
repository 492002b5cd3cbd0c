"""Top-N rows and percentiles per group, without shuffling a whole group to one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    row_number,
    when,
)

from tallycast.operators.skew import lookup, with_size_stats

# Spark's quantile sketch has a relative rank error of at most 1/PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
_PERCENTILE_MARGIN = 3 / PERCENTILE_ACCURACY


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark applies a limit on ``row_number`` before the shuffle, so a large group shuffles only
    ``n`` rows from each input task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    non_key_cols = [column for column in df.columns if column not in keys]
    return df.select(*keys, rank.alias("place"), *non_key_cols).filter(
        col("place") <= n
    )


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    count_col: str,
) -> DataFrame:
    """Return one row per group and ``pct``, with the exact row count and estimated percentile."""
    estimates = percentile_approx(
        value_col, [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    group_stats = df.groupBy(*keys).agg(
        count("*").alias(count_col), estimates.alias("_estimates")
    )
    estimates_by_pct = map_from_arrays(lit(list(percentiles)), "_estimates")
    exploded = group_stats.select(
        "*", explode(estimates_by_pct).alias("pct", value_col)
    )
    return exploded.select(*keys, "pct", count_col, value_col)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per group and ``pct`` (1 to 99), with the values bounding that percentile.

    Among a group's n finite values, ``lower`` has rank ceil(n*pct/100) and ``upper`` has rank
    floor(n*pct/100) + 1. A quantile sketch first brackets these ranks. Values outside the
    bracket are only counted, which leaves less than 0.1% of a group to be sorted. The input is
    scanned twice, so pass a materialized table.
    """
    quantile_bounds = [
        min(max(pct / 100 + sign * _PERCENTILE_MARGIN, 0.0), 1.0)
        for pct in percentiles
        for sign in (-1, 1)
    ]
    brackets = (
        df.groupBy(*keys)
        .agg(
            percentile_approx(value_col, quantile_bounds, PERCENTILE_ACCURACY).alias(
                "_bounds"
            )
        )
        .select("*", posexplode(lit(list(percentiles))).alias("_index", "pct"))
        .selectExpr(
            *keys, "pct", "_bounds[2 * _index] _from", "_bounds[2 * _index + 1] _to"
        )
    )
    value = col(value_col)
    binned_value = (
        when(value < col("_from"), -math.inf)
        .when(value > col("_to"), math.inf)
        .otherwise(value)
    )
    with_brackets = lookup(df, with_size_stats(brackets), keys)
    value_counts = with_brackets.groupBy(
        *keys, "pct", binned_value.alias(value_col)
    ).count()

    group_window = Window.partitionBy(*keys, "pct")
    scaled_rank = F.sum("count").over(group_window.orderBy(value_col)) * 100
    scaled_target_rank = F.sum("count").over(group_window) * col("pct")
    return (
        value_counts.withColumn("_beyond", scaled_rank - scaled_target_rank)
        .groupBy(*keys, "pct")
        .agg(
            F.min(when(col("_beyond") >= 0, value)).alias("lower"),
            F.min(when(col("_beyond") > 0, value)).alias("upper"),
        )
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's exact median, averaging the two middle values for an even count."""
    median = col("lower") / 2 + col("upper") / 2
    return exact_percentiles(df, keys, value_col, [50]).select(
        *keys, median.alias(output_col)
    )
