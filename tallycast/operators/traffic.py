"""Aggregate frames and forecasts by sensor and by road."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    unix_date,
)

from tallycast.functions import clock
from tallycast.functions.calibration import SCALED_RANGE
from tallycast.functions.numbers import FLOWS_PER_FRAME
from tallycast.operators.ranks import exact_median
from tallycast.operators.skew import lookup
from tallycast.workspace import materialize


def with_sensor_details(
    df: DataFrame, sensors: DataFrame, *detail_cols: str
) -> DataFrame:
    """Left join columns from the sensor dimension table. They are null for an unknown sensor."""
    return lookup(df, sensors.select("sensor", *detail_cols), ["sensor"], "left")


def report(forecasts: DataFrame) -> DataFrame:
    """Select each forecast as ``predicted``, with its latest input flow and frame time."""
    output_exprs = {
        "predicted": "forecast",
        "actual": "element_at(flows, -1)",
        "time": "frame_time",
    }
    id_cols = [
        column for column in ("partition_id", "frame_no") if column in forecasts.columns
    ]
    return forecasts.selectExpr(
        *id_cols, *(f"{expr} AS {name}" for name, expr in output_exprs.items())
    )


def aggregate_hourly_by_road(forecasts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Aggregate forecasts by road and hour of ``logged_at``."""
    return (
        with_sensor_details(forecasts, sensors, "road", "capacity")
        .groupBy(
            coalesce("road", lit("unknown")).alias("road"),
            clock.interval_start(col("logged_at"), clock.HOUR).alias("hour_start"),
        )
        .agg(
            count("*").alias("forecasts"),
            count_distinct("sensor").alias("sensor_count"),
            count_if(col("forecast") > col("capacity")).alias("over_capacity"),
            avg("forecast").alias("mean_forecast"),
            F.max("forecast").alias("peak_forecast"),
        )
    )


def compare_with_sensor_estimates(
    forecasts: DataFrame, tolerance: float = 10.0
) -> DataFrame:
    """Compare forecasts with each sensor's own estimates, where it provides them."""
    with_estimates = forecasts.filter("sensor IS NOT NULL AND slot13 != 0")
    differences = materialize(
        with_estimates.selectExpr("sensor", "frame_no", "forecast - slot13 AS gap")
    )
    frame_counts = differences.groupBy("sensor").agg(
        count("*").alias("frames"),
        count_if(F.abs("gap") <= tolerance).alias("close_frames"),
    )
    return frame_counts.join(
        exact_median(differences, ["sensor"], "gap", "median_gap"), "sensor"
    )


def compute_range_drift(frames: DataFrame) -> DataFrame:
    """Compute drift metrics per sensor and day.

    These are the number of frames outside the models' input range, the median flow and its
    day-over-day change.
    """
    is_out_of_range = (array_min("flows") < 0) | (array_max("flows") > SCALED_RANGE)
    frame_stats = materialize(
        frames.filter("sensor IS NOT NULL").select(
            "sensor",
            "frame_no",
            col("logged_at").cast("date").alias("log_date"),
            is_out_of_range.alias("outside"),
            get("flows", FLOWS_PER_FRAME - 1).alias("flow"),
        )
    )
    group_cols = ["sensor", "log_date"]
    daily_stats = (
        frame_stats.groupBy(*group_cols)
        .agg(count("*").alias("frames"), count_if("outside").alias("out_of_range"))
        .join(exact_median(frame_stats, group_cols, "flow", "median_flow"), group_cols)
    )
    prev_day_window = (
        Window.partitionBy("sensor").orderBy(unix_date("log_date")).rangeBetween(-1, -1)
    )
    median_shift = col("median_flow") - F.max("median_flow").over(prev_day_window)
    return daily_stats.withColumn("median_shift", median_shift)
