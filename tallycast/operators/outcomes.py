"""Evaluate forecasts against observed vehicle counts.

An outcome is a forecast joined to its sensor's valid reading for the next slot. Its ``error``
is the forecast minus that ``observed`` count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    covar_pop,
    desc,
    explode,
    floor,
    greatest,
    hour,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tallycast.functions import clock
from tallycast.functions.calibration import DEFAULT_CALIBRATION, Calibration
from tallycast.operators.ranks import approximate_percentiles, exact_percentiles
from tallycast.operators.readings import SLOT_KEY, SLOT_SECONDS, train_test_split
from tallycast.operators.skew import lookup, with_size_stats

# A misaligned frame can have any number as its time. Larger values would overflow a timestamp.
_MAX_FRAME_TIME = 9e12


def with_target_slot(frames: DataFrame, slots_ahead: int | Column = 1) -> DataFrame:
    """Add the target ``slot_end``, dropping frames with no sensor or an out-of-range time."""
    slot_start = clock.round_down(floor("frame_time"), SLOT_SECONDS)
    return frames.filter(
        col("sensor").isNotNull() & (F.abs("frame_time") < _MAX_FRAME_TIME)
    ).withColumn(
        "slot_end", clock.from_epoch_seconds(slot_start + slots_ahead * SLOT_SECONDS)
    )


def join_observed(df: DataFrame, valid_readings: DataFrame) -> DataFrame:
    """Inner join each row to the valid reading for its target slot, added as ``observed``."""
    return lookup(
        df, valid_readings.withColumnRenamed("flow", "observed"), SLOT_KEY, salts=1
    )


def with_error(df: DataFrame) -> DataFrame:
    return df.withColumn("error", col("forecast") - col("observed"))


def root_mean_square(values: Column) -> Column:
    return sqrt(avg(values * values))


def compute_error_metrics(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute error metrics per group. ``mape`` excludes slots with an observed count of zero."""
    return outcomes.groupBy(*keys).agg(
        F.count("*").alias("outcomes"),
        avg("error").alias("bias"),
        avg(F.abs("error")).alias("mae"),
        root_mean_square(col("error")).alias("rmse"),
        avg(try_divide(F.abs("error"), "observed")).alias("mape"),
    )


def hourly_error_percentiles(
    outcomes: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    errors = outcomes.select(
        hour("slot_end").alias("hour_of_day"), F.abs("error").alias("abs_error")
    )
    return approximate_percentiles(
        errors, ["hour_of_day"], "abs_error", percentiles, "outcomes"
    )


def calibration_effect(
    outcomes: DataFrame, calibration: Calibration = DEFAULT_CALIBRATION
) -> DataFrame:
    """Compute bias and MAE before and after calibration, per calibration branch."""
    raw_error = col("raw") - col("observed")
    return outcomes.groupBy(calibration.branch(col("raw")).alias("branch")).agg(
        F.count("*").alias("outcomes"),
        avg(raw_error).alias("raw_bias"),
        avg(F.abs(raw_error)).alias("raw_mae"),
        avg("error").alias("bias"),
        avg(F.abs("error")).alias("mae"),
    )


def fit_calibration_gains(
    outcomes: DataFrame, calibration: Calibration = DEFAULT_CALIBRATION
) -> DataFrame:
    """Fit a least-squares gain for each side of the calibration's middle band."""
    raw = col("raw")
    is_below = raw < calibration.low
    is_above = raw > calibration.high
    distance = raw - when(is_below, calibration.low).otherwise(calibration.high)
    residual = col("observed") - raw
    moments = outcomes.groupBy(
        when(is_below, "low").when(is_above, "high").alias("side")
    ).agg(
        count_if(is_below | is_above).alias("outcomes"),
        avg(distance * distance).alias("distance_squared"),
        avg(distance * residual).alias("product"),
        avg(residual * residual).alias("miss_squared"),
        root_mean_square(col("error")).alias("current_rmse"),
    )
    return moments.filter("outcomes > 0").selectExpr(
        "side",
        "outcomes",
        "product / distance_squared AS gain",
        "sqrt(greatest(miss_squared - gain * product, 0D)) AS rmse",
        "current_rmse",
    )


def with_prediction_intervals(
    outcomes: DataFrame,
    cutoff: datetime,
    tail_percent: int = 5,
    calibration: Calibration = DEFAULT_CALIBRATION,
) -> DataFrame:
    """Return the outcomes at or after the cutoff, with prediction intervals.

    The intervals come from percentiles of the pre-cutoff errors in the same calibration branch.
    The outcomes are scanned three times, so pass a materialized table.
    """
    with_branch = outcomes.withColumn("branch", calibration.branch(col("raw")))
    train_df, test_df = train_test_split(with_branch, cutoff)
    error_bounds = (
        exact_percentiles(
            train_df, ["branch"], "error", [tail_percent, 100 - tail_percent]
        )
        .groupBy("branch")
        .agg(F.min("lower").alias("small_error"), F.max("lower").alias("large_error"))
    )
    return lookup(
        test_df, with_size_stats(error_bounds), ["branch"], "left"
    ).selectExpr(
        *test_df.columns,
        "forecast - large_error AS band_low",
        "forecast - small_error AS band_high",
    )


def detect_anomalies(
    outcomes: DataFrame,
    lookback_seconds: int = 6 * clock.HOUR,
    min_samples: int = 12,
    threshold: float = 3.0,
) -> DataFrame:
    """Return the outcomes whose error has an absolute z-score above ``threshold``.

    ``score`` is the z-score against the sensor's recent errors, with the standard deviation
    floored at one vehicle. The outcomes are scanned twice, so pass a materialized table.
    """
    baseline = _rolling_error_stats(outcomes, lookback_seconds // SLOT_SECONDS)
    baseline = baseline.filter(col("history") >= min_samples)
    z_score = (col("error") - col("mean")) / sqrt(greatest("variance", lit(1.0)))
    scored = lookup(outcomes, baseline, SLOT_KEY, salts=1).select(
        *outcomes.columns, z_score.alias("score")
    )
    return scored.filter(F.abs("score") > threshold)


def _rolling_error_stats(outcomes: DataFrame, lookback_slots: int) -> DataFrame:
    """Compute the count, mean and sample variance of the errors in the slots before each slot.

    Spark recomputes a sliding window for every row. To avoid that, time is split into blocks of
    ``lookback_slots``. Each lookback is then a suffix of the previous block plus a prefix of the
    current one, which takes two running aggregates: one descending and one ascending.
    """
    slot_stats = outcomes.groupBy(*SLOT_KEY).agg(
        F.count("*").alias("n"),
        avg("error").alias("slot_mean"),
        (var_pop("error") * F.count("*")).alias("squares"),
    )
    step = clock.interval_index(col("slot_end"), SLOT_SECONDS)
    with_blocks = slot_stats.withColumn(
        "is_copy", explode(lit([False, True]))
    ).withColumns(
        {
            "block": floor(step / lookback_slots) + col("is_copy").cast("int"),
            "place": pmod(step, lit(lookback_slots)),
        }
    )
    block_window = Window.partitionBy("sensor", "block")
    prefix_window = block_window.orderBy("place").rangeBetween(
        Window.unboundedPreceding, -1
    )
    partial_moments = {
        "older": _moments(col("is_copy"), block_window.orderBy(desc("place"))),
        "newer": _moments(~col("is_copy"), prefix_window),
    }
    with_moments = with_blocks.withColumns(partial_moments).filter("NOT is_copy")
    return with_moments.selectExpr(
        *SLOT_KEY,
        "older.n + newer.n AS history",
        "try_divide(older.n * older.mean + newer.n * newer.mean, history) AS mean",
        "try_divide(pow(older.mean - newer.mean, 2) * older.n * newer.n, history) AS apart",
        "try_divide(older.squares + newer.squares + apart, history - 1) AS variance",
    ).drop("apart")


def _moments(condition: Column, window: WindowSpec) -> Column:
    """Return the error count, mean and sum of squared deviations for a window's matching slots."""
    n, slot_mean, squares = (
        when(condition, col(c)) for c in ("n", "slot_mean", "squares")
    )
    count = F.sum(n).over(window)
    mean = F.sum(n * slot_mean).over(window) / count
    # Compute sum(n * (slot_mean - mean)^2) from covariances. A difference of squares would suffer
    # catastrophic cancellation when a stuck counter makes the errors huge but nearly constant.
    between_slot_squares = F.count(n).over(window) * (
        covar_pop(n * slot_mean, slot_mean).over(window)
        - mean * covar_pop(n, slot_mean).over(window)
    )
    moments = {
        "n": count,
        "mean": mean,
        "squares": F.sum(squares).over(window) + between_slot_squares,
    }
    return struct(*(zeroifnull(value).alias(name) for name, value in moments.items()))
