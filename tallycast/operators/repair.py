"""Backfill missing readings from the sensors' frames in the topic, or by interpolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    lit,
    posexplode,
    reverse,
    sequence,
    struct,
    when,
)

from tallycast.functions import clock
from tallycast.operators.readings import SLOT_KEY, SLOT_SECONDS, slot_index
from tallycast.operators.sequences import assign_overlapping_blocks

_START_OF_YEAR_10000 = 253_402_300_800


def count_flow_votes(frames: DataFrame) -> DataFrame:
    """Count the frames reporting each ``flow`` per slot. Overlapping frames repeat it 12 times.

    Only frames with a sensor and a time on the five-minute grid count. Fault codes are excluded.
    """
    frame_time = col("frame_time")
    is_on_grid = (frame_time % SLOT_SECONDS == 0) & frame_time.between(
        0, _START_OF_YEAR_10000 - 1
    )
    reported_flows = frames.filter(col("sensor").isNotNull() & is_on_grid).select(
        "sensor",
        frame_time.cast("long"),
        posexplode(reverse("flows")).alias("age", "flow"),
    )
    slot_end = clock.from_epoch_seconds(frame_time - col("age") * SLOT_SECONDS).alias(
        "slot_end"
    )
    return (
        reported_flows.filter("flow >= 0").groupBy("sensor", slot_end, "flow").count()
    )


def reconcile_flows(valid_readings: DataFrame, flow_votes: DataFrame) -> DataFrame:
    """Select each slot's archived flow, falling back to the most voted (the smallest on a tie)."""
    archived = valid_readings.selectExpr(
        *SLOT_KEY, "double(flow) AS flow", "0 AS count", "'archive' AS source"
    )
    candidates = archived.unionByName(flow_votes.withColumn("source", lit("topic")))
    sort_key = struct(col("source") != "archive", -col("count"), "flow", "source")
    best = candidates.groupBy(*SLOT_KEY).agg(F.min(sort_key).alias("best"))
    return best.select(*SLOT_KEY, "best.flow", "best.source")


def interpolate_gaps(readings: DataFrame, max_missing: int = 3) -> DataFrame:
    """Fill gaps of up to ``max_missing`` whole slots by linear interpolation."""
    block_window = Window.partitionBy("sensor", "block").orderBy("slot_end")
    elapsed_micros = clock.micros_between(
        lag("slot_end").over(block_window), col("slot_end")
    )
    slots_apart = elapsed_micros / (SLOT_SECONDS * clock.MICROS_PER_SECOND)
    with_previous = (
        assign_overlapping_blocks(
            readings.withColumn("step", slot_index()), "step", max_missing + 1
        )
        .withColumns({"apart": slots_apart, "earlier": lag("flow").over(block_window)})
        .filter("NOT is_copy")
    )
    slots_apart = col("apart")
    slots_back = col("back")
    num_missing = when(
        slots_apart.isin(*range(1, max_missing + 2)), slots_apart.cast("int") - 1
    ).otherwise(0)
    interpolated = col("earlier") + (col("flow") - col("earlier")) * (
        (slots_apart - slots_back) / slots_apart
    )
    return with_previous.withColumn(
        "back", explode(sequence(lit(0), num_missing))
    ).select(
        "sensor",
        clock.add_seconds(col("slot_end"), -slots_back * SLOT_SECONDS).alias(
            "slot_end"
        ),
        when(slots_back > 0, interpolated).otherwise(col("flow")).alias("flow"),
        when(slots_back > 0, "interpolated").otherwise(col("source")).alias("source"),
    )
