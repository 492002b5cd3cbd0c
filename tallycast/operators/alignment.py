"""Detection of and recovery from frame misalignment caused by missing or duplicated fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_or,
    col,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
    transform,
    when,
)

from tallycast.functions.numbers import (
    FRAME_LENGTH,
    all_finite,
    frame_fields,
    is_finite,
    parse_numbers,
)
from tallycast.operators.frames import PER_PARTITION
from tallycast.operators.records import RECORD
from tallycast.operators.sequences import with_preceding_sum
from tallycast.operators.spans import IntervalMerger

# Far above any flow value, and below any Unix timestamp (in seconds) since September 2001.
TIMESTAMP_THRESHOLD = 1e9

_SHIFTED_SPANS = IntervalMerger(
    keys=["partition_id"],
    gap=0,
    block_width=2**16,
    measures={
        "first_offset": F.min,
        "last_offset": F.max,
        "records": F.sum,
        "whole_records": F.sum,
    },
)


def _rejection_reason(numbers: Column) -> Column:
    """Return the reason a record's numbers cannot be framed on their own, or null if they can."""
    size = array_size(numbers)
    return when(size % FRAME_LENGTH != 0, "partial_frame").when(
        (size > 0) & ~all_finite(numbers), "bad_number"
    )


def extract_aligned_frames(records: DataFrame) -> DataFrame:
    """Extract frames from records containing only complete, finite frames, without a shuffle."""
    numbers = col("numbers")
    last_index = expr(f"int(array_size(numbers) DIV {FRAME_LENGTH}) - 1")
    is_valid = _rejection_reason(numbers).isNull() & (last_index >= 0)
    frame = F.slice(numbers, col("frame_index") * FRAME_LENGTH + 1, FRAME_LENGTH)
    return (
        records.withColumn("numbers", parse_numbers(col("message")))
        .withColumn(
            "frame_index", explode(when(is_valid, sequence(lit(0), last_index)))
        )
        .select(*RECORD, "frame_index", "sensor", *frame_fields(frame))
    )


def find_malformed_records(records: DataFrame) -> DataFrame:
    """Return distinct non-empty records that ``extract_aligned_frames`` rejects, with a ``reason``.

    The input may contain duplicates. Deduplicating last shuffles only the few rejected records.
    """
    reason = _rejection_reason(col("numbers"))
    return (
        records.withColumn("numbers", parse_numbers(col("message")))
        .withColumn("reason", explode(when(reason.isNotNull(), array(reason))))
        .drop("numbers")
        .distinct()
    )


def split_at_timestamps(records: DataFrame) -> DataFrame:
    """Split each partition after every field that can only be a timestamp.

    Each row is a run of fields, from ``first_offset`` and ``first_pos`` to ``record_offset`` and
    ``pos``. If the run is a valid frame, ``reason`` is null and ``numbers`` contains the frame.
    """
    # Runs are unbounded, so they are never collected. Their numbers go into a 14-slot ring buffer,
    # which a run of frame length fills exactly.
    slots = [
        expr(f"max(get(numbers, int(pmod({slot} - start, {FRAME_LENGTH}))))")
        for slot in range(FRAME_LENGTH)
    ]
    runs = (
        _split_records_into_runs(records)
        .groupBy("run_no", "partition_id")
        .agg(
            F.min("start").alias("start"),
            F.sum(array_size("numbers")).alias("fields"),
            F.min("record_offset").alias("first_offset"),
            min_by("first_pos", "start").alias("first_pos"),
            F.max(struct("record_offset", "pos", "sensor")).alias("last"),
            bool_or("closed").alias("closed"),
            array(*slots).alias("ring"),
        )
    )
    numbers = expr(
        f"slice(concat(ring, ring), int(start % {FRAME_LENGTH}) + 1, {FRAME_LENGTH})"
    )
    reason = (
        when(~col("closed"), "no_time_mark")
        .when(col("fields") < FRAME_LENGTH, "too_short")
        .when(col("fields") > FRAME_LENGTH, "too_long")
        .when(~all_finite(col("numbers")), "bad_number")
    )
    range_columns = ["partition_id", "first_offset", "first_pos", "last.*", "fields"]
    return runs.withColumn("numbers", numbers).select(
        *range_columns, "numbers", reason.alias("reason")
    )


def _split_records_into_runs(records: DataFrame) -> DataFrame:
    """Split each record's numbers into one row per timestamp-delimited run."""
    run_ends = transform(
        "numbers",
        lambda number, pos: when(
            (number >= TIMESTAMP_THRESHOLD) & is_finite(number), pos + 1
        ),
    )
    parsed = (
        records.select(
            *RECORD, "sensor", parse_numbers(col("message")).alias("numbers")
        )
        .withColumn("ends", array_compact(run_ends))
        .selectExpr("*", "array_size(numbers) AS fields", "array_size(ends) AS marks")
    )
    order = PER_PARTITION.order(records)
    return (
        with_preceding_sum(parsed, order, fields_before="fields", marks_before="marks")
        .selectExpr("*", "posexplode(array_append(ends, fields)) AS (piece, end)")
        .withColumn("first_pos", expr("zeroifnull(get(ends, piece - 1))"))
        .filter("end > first_pos")
        .selectExpr(
            *RECORD,
            "sensor",
            "first_pos",
            "end - 1 AS pos",
            "marks_before + piece AS run_no",
            "fields_before + first_pos AS start",
            "piece < marks AS closed",
            "slice(numbers, first_pos + 1, end - first_pos) AS numbers",
        )
    )


def recover_frames(runs: DataFrame) -> DataFrame:
    """Return the runs that form valid frames."""
    frames = runs.filter("reason IS NULL")
    return frames.select(*RECORD, "pos", "sensor", *frame_fields(col("numbers")))


def find_misaligned_spans(records: DataFrame) -> DataFrame:
    """Find spans of consecutive records that start in the middle of a frame.

    A span must include a record whose length is a multiple of the frame length, which distinguishes
    misalignment from a frame sent in parts. It is ``healed`` if alignment is restored after it.
    """
    positioned = with_preceding_sum(
        records, PER_PARTITION.order(records), first="fields"
    )
    misaligned = positioned.filter(
        f"fields > 0 AND first % {FRAME_LENGTH} != 0"
    ).selectExpr(
        "partition_id",
        "first",
        "first + fields AS last",
        "record_offset AS first_offset",
        "record_offset AS last_offset",
        "1 AS records",
        f"int(fields % {FRAME_LENGTH} = 0) AS whole_records",
    )
    return (
        _SHIFTED_SPANS.stitch(_SHIFTED_SPANS.merge(misaligned))
        .filter("whole_records > 0")
        .withColumn("healed", col("last") % FRAME_LENGTH == 0)
        .drop("first", "last")
    )
