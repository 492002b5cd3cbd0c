"""Five-minute vehicle counts, derived from initial reports, corrections and retractions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tallycast.functions import clock
from tallycast.functions.calibration import SCALED_RANGE
from tallycast.functions.numbers import FLOWS_PER_FRAME, SEPARATOR
from tallycast.operators.sequences import assign_overlapping_blocks
from tallycast.operators.spans import IntervalMerger

SLOT_KEY = ("sensor", "slot_end")
SLOT_SECONDS = 5 * clock.MINUTE


def slot_index() -> Column:
    """Return the index, since the epoch, of the five-minute interval containing ``slot_end``."""
    return clock.interval_index(col("slot_end"), SLOT_SECONDS)


def current_readings(reports: DataFrame) -> DataFrame:
    """Return the latest report for each sensor and slot, breaking ties by highest reading_id."""
    latest = F.max(struct("reported_at", "reading_id", "flow")).alias("newest")
    return (
        reports.groupBy("slot_end", "sensor")
        .agg(latest)
        .select(*SLOT_KEY, "newest.reading_id", "newest.flow", "newest.reported_at")
    )


def with_valid_flag(readings: DataFrame) -> DataFrame:
    """Flag readings as ``good`` unless they are retracted (null) or a fault code (negative)."""
    return readings.withColumn("good", coalesce(col("flow") >= 0, lit(False)))


def good_readings(readings: DataFrame) -> DataFrame:
    return with_valid_flag(readings).filter("good").select(*SLOT_KEY, "flow")


def windows(
    valid_readings: DataFrame,
    length: int = FLOWS_PER_FRAME,
    holding: Column | None = None,
) -> DataFrame:
    """Build sliding windows of ``flows`` over consecutive slots, keyed by their last reading.

    Gaps are never filled. Readings off the five-minute grid form windows with those at the same
    offset. ``holding`` keeps only the windows in which at least one reading meets that condition.
    """
    indexed = valid_readings.withColumn("step", slot_index())
    grid_offset = col("slot_end") - clock.from_epoch_seconds(col("step") * SLOT_SECONDS)
    block_window = Window.partitionBy("sensor", "block", "phase").orderBy("step")
    flows = array(
        *(F.lag("flow", lag).over(block_window) for lag in reversed(range(length)))
    )
    steps_spanned = col("step") - F.lag("step", length - 1).over(block_window) + 1
    should_keep = steps_spanned == length
    if holding is not None:
        window_start = clock.add_seconds(col("slot_end"), (1 - length) * SLOT_SECONDS)
        should_keep &= (
            F.max(when(holding, col("slot_end"))).over(block_window) >= window_start
        )
    return (
        assign_overlapping_blocks(
            indexed.withColumn("phase", grid_offset), "step", length - 1
        )
        .withColumns({"flows": flows, "wanted": should_keep})
        .filter("wanted AND NOT is_copy")
        .select(*SLOT_KEY, "flows")
    )


def examples(valid_readings: DataFrame) -> DataFrame:
    """Build examples with a reading as the ``observed`` label and 12 prior ``flows`` as features."""
    return windows(valid_readings, FLOWS_PER_FRAME + 1).select(
        *SLOT_KEY,
        get("flows", FLOWS_PER_FRAME).alias("observed"),
        F.slice("flows", 1, FLOWS_PER_FRAME).alias("flows"),
    )


def train_test_split(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``slot_end`` into a training set (before the cutoff) and a test set."""
    is_train = col("slot_end") < clock.timestamp_literal(cutoff)
    return df.filter(is_train), df.filter(~is_train)


def windows_to_messages(windows_df: DataFrame, whole_seconds: bool = True) -> DataFrame:
    """Serialize each window as a frame message, with the sensor's estimate set to 0 (absent)."""
    fractional_seconds = (col("slot_end") - clock.timestamp_literal(clock.EPOCH)).cast(
        "decimal(19,6)"
    )
    frame_time = (
        clock.epoch_seconds(col("slot_end")) if whole_seconds else fractional_seconds
    )
    message = concat_ws(
        SEPARATOR, col("flows").cast("array<string>"), lit("0"), frame_time
    )
    return windows_df.select(*SLOT_KEY, message.alias("message"))


def find_stuck_runs(valid_readings: DataFrame, min_readings: int) -> DataFrame:
    """Find runs of consecutive slots in which a sensor reported the same positive count."""
    merger = IntervalMerger(
        ["sensor", "flow"], SLOT_SECONDS, clock.DAY, {"readings": F.sum}
    )
    slot_epoch = clock.epoch_seconds(col("slot_end"))
    intervals = valid_readings.filter("flow > 0").withColumns(
        {"first": slot_epoch, "last": slot_epoch, "readings": lit(1)}
    )
    return (
        merger.stitch(merger.merge(intervals))
        .filter(col("readings") >= min_readings)
        .select(
            "sensor",
            clock.from_epoch_seconds(col("first")).alias("first_slot_end"),
            clock.from_epoch_seconds(col("last")).alias("last_slot_end"),
            "flow",
            "readings",
        )
    )


def drop_stuck_runs(valid_readings: DataFrame, stuck_runs: DataFrame) -> DataFrame:
    """Drop readings in the runs from ``find_stuck_runs``, using a range anti join binned by day."""
    run_start, run_end, slot_epoch = (
        clock.epoch_seconds(col(name))
        for name in ("first_slot_end", "last_slot_end", "slot_end")
    )
    days = explode(sequence(floor(run_start / clock.DAY), floor(run_end / clock.DAY)))
    runs_by_day = stuck_runs.withColumn("day", days).withColumnsRenamed(
        {"sensor": "stuck", "flow": "at"}
    )
    keys_match = expr("sensor = stuck AND flow = at") & (
        floor(slot_epoch / clock.DAY) == col("day")
    )
    return valid_readings.join(
        runs_by_day, keys_match & slot_epoch.between(run_start, run_end), "left_anti"
    )


def fit_scales(valid_readings: DataFrame) -> DataFrame:
    """Compute the per-sensor and overall scale factors that normalize flows to [0, 1]."""
    sensor_stats = valid_readings.groupBy("sensor").agg(
        count("*").alias("readings"),
        F.max("flow").alias("max_flow"),
        count_if(col("flow") > SCALED_RANGE).alias("above_fixed"),
    )
    overall_max = sensor_stats.agg(F.max("max_flow")).scalar()
    return sensor_stats.select(
        "*",
        try_divide(lit(1.0), "max_flow").alias("sensor_scale"),
        try_divide(lit(1.0), overall_max).alias("overall_scale"),
    )
