"""Assembly of a topic's numbers into frames (14 fields by default) across record boundaries.

A field's frame is determined by the number of preceding fields. Records are grouped into blocks to
spread a skewed partition over many tasks. Blocks exchange only their field counts and trailing
numbers, which give each block its start position and the partial frame carried into it. Each frame
is then assembled in the block where it ends, without shuffling the records again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    desc,
    expr,
    flatten,
    lead,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from tallycast.functions import clock
from tallycast.functions.numbers import (
    FLOWS_PER_FRAME,
    FRAME_LENGTH,
    SEPARATOR,
    all_finite,
    frame_fields,
    parse_numbers,
)
from tallycast.operators.ranks import top_n_per_group
from tallycast.operators.records import BLOCK_BITS, RECORD, offset_order
from tallycast.operators.sequences import SequenceOrder
from tallycast.operators.skew import has_small_input, lookup

_CUMULATIVE_BOUNDS = (Window.unboundedPreceding, Window.currentRow)


class PerPartition:
    """Buffers each partition separately, assembling frames in offset order."""

    keys = {"partition_id": "bigint"}

    def order(self, records: DataFrame) -> SequenceOrder:
        return offset_order(records, col("partition_id"))

    def resume(self, records: DataFrame, carryover: DataFrame) -> DataFrame:
        """Drop already processed records and prepend each buffer's carryover."""
        last_offsets = carryover.select(*self.keys, col("record_offset").alias("_seen"))
        new_records = lookup(records, last_offsets, list(self.keys), "left").filter(
            "_seen IS NULL OR record_offset > _seen"
        )
        return new_records.drop("_seen").unionByName(
            carryover, allowMissingColumns=True
        )


class PerSensor(PerPartition):
    """Buffers each sensor in a partition separately, with one buffer for null sensors."""

    keys = {"partition_id": "bigint", "sensor": "string"}

    def order(self, records: DataFrame) -> SequenceOrder:
        return offset_order(records, col("partition_id"), struct("sensor"))


class SingleBuffer:
    """Buffers all partitions together, ordered by ``batch_start``, partition and offset."""

    keys: dict[str, str] = {}

    def order(self, records: DataFrame) -> SequenceOrder:
        hour = clock.interval_index(col("batch_start"), clock.HOUR)
        offset_block = struct(
            "batch_start", "partition_id", shiftright("record_offset", BLOCK_BITS)
        )
        batch_level = [] if has_small_input(records) else [col("batch_start")]
        return SequenceOrder(
            [], [hour, *batch_level, offset_block], ["batch_start", *RECORD]
        )

    def resume(self, records: DataFrame, carryover: DataFrame) -> DataFrame:
        min_sort_keys = {
            "batch_start": clock.timestamp_literal(datetime.min),
            "partition_id": lit(-1),
        }
        return records.unionByName(
            carryover.withColumns(min_sort_keys), allowMissingColumns=True
        )


Buffering = PerPartition | SingleBuffer
PER_PARTITION = PerPartition()
BUFFERINGS = {
    "partition": PER_PARTITION,
    "sensor": PerSensor(),
    "single": SingleBuffer(),
}


def cut(
    records: DataFrame,
    buffering: Buffering = PER_PARTITION,
    positions: DataFrame | None = None,
    lag: int = FLOWS_PER_FRAME,
) -> DataFrame:
    """Return one row per frame of ``lag`` + 2 fields, including each buffer's partial frame.

    Each row has the ``frame_no``, the frame's fields, and the ``pos`` and source record columns of
    its last field. A complete frame is ``valid`` if all its numbers are finite. ``pending`` holds
    the numbers of a partial frame and is null otherwise. Pass the ``positions`` from a previous
    run to resume from them.
    """
    frame_length = lag + 2
    order = buffering.order(records)
    if positions is not None:
        records = buffering.resume(
            records, _positions_to_records(positions, buffering, frame_length)
        )
    buffer_keys = {f"_buffer{i}": key for i, key in enumerate(order.keys)}
    levels = {f"_stretch{i}": level for i, level in enumerate(order.blocks)}
    block_keys = [*reversed(levels), *buffer_keys]
    # Dropping empty records ensures that a frame has at most one fragment per field.
    record_filter = " AND ".join(
        ["fields > 0", *(f"{name} IS NOT NULL" for name in block_keys)]
    )
    # Both sides of the join below get the same filter, and sorting by every column gives them the
    # same columns, so Spark reuses one shuffle.
    sort_columns = [
        *order.by,
        *(column for column in records.columns if column not in order.by),
    ]
    block_window = Window.partitionBy(*block_keys).orderBy(*sort_columns)
    position_columns = {
        "within": F.sum("fields").over(block_window.rowsBetween(*_CUMULATIVE_BOUNDS))
        - col("fields"),
        "near_end": lead("fields", frame_length).over(block_window).isNull(),
    }
    positioned = (
        records.withColumns(buffer_keys | levels)
        .filter(record_filter)
        .withColumns(position_columns)
    )
    last_messages = sort_array(collect_list(struct("within", "message")))["message"]
    block_summaries = (
        positioned.filter("near_end")
        .groupBy(*block_keys)
        .agg(
            expr("max(within + fields) AS fields"),
            parse_numbers(array_join(last_messages, SEPARATOR)).alias("tail"),
        )
    )
    block_starts = _with_buffer_context(
        block_summaries, list(buffer_keys), list(levels), frame_length
    ).select(
        *block_keys,
        "before",
        expr(_last("earlier", f"before % {frame_length}")).alias("carried"),
        expr("if(is_last, before + fields, NULL) AS buffer_end"),
    )
    fragments = _split_records_into_frames(
        positioned.join(block_starts.hint("merge"), block_keys), frame_length
    )

    frame_window = (
        Window.partitionBy("frame_no", *block_keys)
        .orderBy("within")
        .rowsBetween(*_CUMULATIVE_BOUNDS)
    )
    numbers = col("numbers")
    is_complete = array_size(numbers) == frame_length
    frames = fragments.withColumn(
        "numbers", flatten(collect_list(numbers).over(frame_window))
    )
    frames = frames.filter(is_complete | col("ends_buffer"))
    return frames.select(
        *(column for column in records.columns if column not in ("message", "fields")),
        "frame_no",
        "pos",
        *frame_fields(numbers, lag),
        (is_complete & all_finite(numbers)).alias("valid"),
        when(~is_complete, numbers).alias("pending"),
    )


def _positions_to_records(
    positions: DataFrame, buffering: Buffering, frame_length: int
) -> DataFrame:
    """Convert saved positions to records that count all prior fields but hold only pending ones."""
    return positions.select(
        *buffering.keys,
        col("last_offset").alias("record_offset"),
        array_join(col("pending").cast("array<string>"), SEPARATOR, "?").alias(
            "message"
        ),
        (col("frames_done") * frame_length + array_size("pending")).alias("fields"),
    )


def _with_buffer_context(
    blocks: DataFrame,
    buffer_keys: Sequence[str],
    levels: Sequence[str],
    frame_length: int,
) -> DataFrame:
    """Run a hierarchical prefix scan over the ``fields`` count and ``tail`` of a buffer's blocks.

    Adds the count (``before``) and tail (``earlier``) of preceding fields, and an ``is_last`` flag.
    """
    parent_keys = [*reversed(levels[:-1]), *buffer_keys]
    window = Window.partitionBy(*parent_keys).orderBy(levels[-1])
    positioned = blocks.withColumn(
        "tail", expr(_last("tail", frame_length))
    ).withColumns(
        {
            "before": F.sum("fields").over(window.rowsBetween(*_CUMULATIVE_BOUNDS))
            - col("fields"),
            "earlier": flatten(
                collect_list("tail").over(window.rowsBetween(-frame_length, -1))
            ),
            "is_last": lead("fields").over(window).isNull(),
        }
    )
    if len(levels) == 1:
        return positioned
    summary_exprs = ("before + fields AS fields", "concat(earlier, tail) AS tail")
    parent_blocks = positioned.filter("is_last").selectExpr(
        *parent_keys, *summary_exprs
    )
    parent_context = _with_buffer_context(
        parent_blocks, buffer_keys, levels[:-1], frame_length
    )
    parent_context = parent_context.selectExpr(
        *parent_keys, "struct(before, earlier, is_last) AS whole"
    )
    return positioned.join(parent_context.hint("merge"), parent_keys).selectExpr(
        *parent_keys,
        levels[-1],
        "fields",
        "whole.before + before AS before",
        "concat(whole.earlier, earlier) AS earlier",
        "whole.is_last AND is_last AS is_last",
    )


def _last(array_expr: str, count: int | str) -> str:
    slice_length = f"int(least({count}, array_size({array_expr})))"
    return f"slice({array_expr}, array_size({array_expr}) - {slice_length} + 1, {slice_length})"


def _split_records_into_frames(positioned: DataFrame, frame_length: int) -> DataFrame:
    """Split each record's numbers by frame, prepending the carryover to a block's first record."""
    record_numbers = parse_numbers(col("message"))
    frame_range = f"sequence(start DIV {frame_length}, greatest(start, end - 1) DIV {frame_length})"
    return (
        positioned.withColumn("carried", expr("if(within = 0, carried, array())"))
        .withColumn("numbers", concat("carried", record_numbers))
        .selectExpr(
            "*", "before + within + fields AS end", "end - array_size(numbers) AS start"
        )
        .selectExpr("*", f"explode({frame_range}) AS frame_no")
        .selectExpr(
            "*",
            f"int(greatest(frame_no * {frame_length}, start) - start) AS skipped",
            f"int(least((frame_no + 1) * {frame_length}, end) - start) AS used",
            "used - array_size(carried) - 1 AS pos",
            "start + used <=> buffer_end AS ends_buffer",
        )
        .withColumn("numbers", expr("slice(numbers, skipped + 1, used - skipped)"))
    )


def complete_frames(frames: DataFrame) -> DataFrame:
    return frames.filter("pending IS NULL").drop("pending")


def get_buffer_positions(
    frames: DataFrame, buffering: Buffering = PER_PARTITION
) -> DataFrame:
    """Return each buffer's last non-empty record offset, complete frame count and partial frame."""
    return (
        frames.groupBy(*buffering.keys)
        .agg(
            expr("max(record_offset) AS last_offset"),
            expr("max(frame_no + int(pending IS NULL)) AS frames_done"),
            expr("flatten(collect_list(pending)) AS pending"),
        )
        .filter("frames_done IS NOT NULL")
    )


def final_positions(records: DataFrame) -> DataFrame:
    """Compute each partition's end position without assembling its frames.

    A partial frame has at most 13 numbers, so it lies within the last 13 non-empty records.
    """
    # The join would infer this filter for one side only, and Spark would read the records twice.
    records = records.filter("partition_id IS NOT NULL")
    totals = records.groupBy("partition_id").agg(
        F.max("record_offset").alias("last_offset"), F.sum("fields").alias("total")
    )
    newest_first = [desc("record_offset")]
    tails = (
        top_n_per_group(
            records.filter("fields > 0"),
            ["partition_id"],
            newest_first,
            FRAME_LENGTH - 1,
        )
        .groupBy("partition_id")
        .agg(sort_array(collect_list(struct("record_offset", "message"))).alias("tail"))
    )
    numbers = parse_numbers(array_join("tail.message", SEPARATOR))
    num_pending = col("total") % FRAME_LENGTH
    return totals.join(tails, "partition_id", "left").select(
        "partition_id",
        "last_offset",
        expr(f"total DIV {FRAME_LENGTH} AS frames_done"),
        F.slice(numbers, array_size(numbers) - num_pending + 1, num_pending).alias(
            "pending"
        ),
    )
