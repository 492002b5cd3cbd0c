"""Parse and validate the records of a partitioned topic.

A record is identified by its partition and offset. Unless noted otherwise, functions expect the
output of ``deduplicate_records``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    shiftright,
    split,
    struct,
    transform,
    when,
)

from tallycast.functions import clock
from tallycast.functions.numbers import (
    SEPARATOR,
    count_fields,
    has_non_number,
    is_finite,
    parse_numbers,
    split_fields,
)
from tallycast.functions.text import decode_text
from tallycast.operators.sequences import SequenceOrder, with_preceding_max
from tallycast.operators.skew import has_small_input, lookup

RECORD = ("partition_id", "record_offset")

BLOCK_BITS = 12


class BadNumberError(ValueError):
    """Raised for a non-numeric field when the job is configured to fail on one."""


def decode_payloads(raw_records: DataFrame) -> DataFrame:
    """Decode a single topic's ``payload`` into ``message``, dropping ``topic`` and ``payload``."""
    return raw_records.withColumn("message", decode_text(col("payload"))).drop(
        "topic", "payload"
    )


def deduplicate_records(raw_records: DataFrame) -> DataFrame:
    """Decode and deduplicate records, adding the number of non-empty fields as ``fields``.

    Partial aggregation removes duplicates before the shuffle. The field count is an aggregate so
    that it is computed once however many steps read the records, and pruned if none needs it.
    """
    decoded = decode_payloads(raw_records)
    field_count = F.max(count_fields(col("message")))
    return decoded.groupBy(*decoded.columns).agg(field_count.alias("fields"))


def offset_order(records: DataFrame, *keys: Column) -> SequenceOrder:
    """Return a ``SequenceOrder`` that sorts by offset, in blocks of 4096 offsets.

    Large input gets a second level, which groups about a million block summaries per block.
    """
    level_bits = (
        [BLOCK_BITS] if has_small_input(records) else [BLOCK_BITS + 20, BLOCK_BITS]
    )
    blocks = [shiftright("record_offset", bits) for bits in level_bits]
    return SequenceOrder(keys, blocks, ["record_offset"])


def all_fields(records: DataFrame) -> DataFrame:
    """Explode records into one row per field, including empty fields."""
    fields = posexplode(split("message", SEPARATOR)).alias("pos", "field")
    return records.select("*", fields).drop("message", "fields")


def explode_nonempty_fields(records: DataFrame) -> DataFrame:
    """Explode records into one row per non-empty field. ``pos`` does not count empty fields."""
    fields = posexplode(split_fields(col("message"))).alias("pos", "field")
    return records.select("*", fields).drop("message", "fields")


def try_parse_numbers(records: DataFrame) -> DataFrame:
    """Return one row per non-empty field with its parsed ``number``, or null if non-numeric."""
    return explode_nonempty_fields(records).withColumn(
        "number", col("field").try_cast("double")
    )


def with_batch_start(records: DataFrame, batch_seconds: int) -> DataFrame:
    batch_start = clock.interval_start(col("logged_at"), batch_seconds)
    return records.withColumn("batch_start", batch_start)


def failed_batches(records: DataFrame) -> DataFrame:
    """Return the first non-numeric field and its record key for each ``batch_start`` that has one.

    The input does not need to be deduplicated.
    """
    message = col("message")
    invalid_record_fields = when(
        has_non_number(parse_numbers(message)), split_fields(message)
    )
    return (
        records.select("*", posexplode(invalid_record_fields).alias("pos", "field"))
        .filter(col("field").try_cast("double").isNull())
        .groupBy("batch_start")
        .agg(F.min(struct(*RECORD, "pos", "field")).alias("first"))
        .select("batch_start", "first.*")
    )


def drop_failed_batches(records: DataFrame, failures: DataFrame) -> DataFrame:
    return lookup(records, failures.select("batch_start"), ["batch_start"], "left_anti")


def raise_on_failed_batch(failures: DataFrame) -> None:
    """Raise ``BadNumberError`` for the earliest failed batch, if there is one."""
    for failure in failures.orderBy("batch_start").take(1):
        raise BadNumberError(
            f"batch {failure.batch_start} failed: field {failure.pos} at offset {failure.record_offset} "
            f"of partition {failure.partition_id} is {failure.field!r}, not a number"
        )


def validate_records(records: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` (null if valid), field counts and the first invalid position.

    Expects the binary ``payload`` and preserves it, so that a rejected record can be repaired.
    """
    numbers = col("_numbers")
    finite_flags = col("_finite")
    first_invalid_pos = array_position(finite_flags, False)
    reason = (
        when(col("payload").isNull(), "null_payload")
        .when(array_size(numbers) == 0, "no_fields")
        .when(has_non_number(numbers), "not_a_number")
        .when(first_invalid_pos > 0, "not_finite")
    )
    return (
        records.withColumn("_numbers", parse_numbers(decode_text(col("payload"))))
        .withColumn("_finite", transform(numbers, is_finite))
        .select(
            *records.columns,
            reason.alias("reason"),
            array_size(numbers).alias("field_count"),
            array_size(array_remove(finite_flags, True)).alias("bad_count"),
            when(first_invalid_pos > 0, first_invalid_pos - 1)
            .cast("int")
            .alias("first_bad_pos"),
        )
    )


def audit_offsets(raw_records: DataFrame) -> DataFrame:
    """Count replayed records, offset gaps and resent payloads per partition of the raw log."""
    records = (
        raw_records.groupBy("topic", *RECORD, "payload")
        .count()
        .withColumn("record", struct("record_offset", "payload"))
    )
    order = offset_order(raw_records, col("topic"), col("partition_id"))
    first_offset = F.min("record_offset")
    last_offset = F.max("record_offset")
    record_count = count("*")
    return (
        with_preceding_max(records, order, previous="record")
        .groupBy("topic", "partition_id")
        .agg(
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            record_count.alias("records"),
            (F.sum("count") - record_count).alias("replayed"),
            (last_offset - first_offset - record_count + 1).alias("missing_offsets"),
            expr("count_if(record_offset > previous.record_offset + 1)").alias("gaps"),
            expr("count_if(payload = previous.payload AND length(payload) > 0)").alias(
                "resent"
            ),
        )
    )


def compute_load_profile(
    records: DataFrame, batch_intervals: Sequence[int]
) -> DataFrame:
    """Compute peak load, partition skew and failure losses for each batch interval in seconds."""
    records_sum = F.sum("records").alias("records")
    fields_sum = F.sum("fields").alias("fields")
    any_failed = bool_or("failed").alias("failed")
    record_stats = (
        records.withColumn("numbers", parse_numbers(col("message")))
        .select(
            "partition_id",
            clock.epoch_seconds(col("logged_at")).alias("second"),
            lit(1).alias("records"),
            array_size("numbers").alias("fields"),
            has_non_number(col("numbers")).alias("failed"),
        )
        .withColumn("batch_seconds", explode(lit(list(batch_intervals))))
    )
    batch_stats = (
        record_stats.withColumn(
            "batch", clock.round_down(col("second"), col("batch_seconds"))
        )
        .groupBy("batch_seconds", "batch", "partition_id")
        .agg(records_sum, fields_sum, any_failed)
        .groupBy("batch_seconds", "batch")
        .agg(
            records_sum,
            fields_sum,
            any_failed,
            F.max("fields").alias("partition_fields"),
        )
    )
    return batch_stats.groupBy("batch_seconds").agg(
        count("*").alias("batches"),
        F.max("records").alias("max_records"),
        F.max("fields").alias("max_fields"),
        F.max("partition_fields").alias("max_partition_fields"),
        count_if("failed").alias("failed_batches"),
        F.sum(when(col("failed"), col("records")).otherwise(0)).alias("lost_records"),
    )
