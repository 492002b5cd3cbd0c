"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, pmod, timestamp_add, unix_timestamp, when

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    return lit(value.isoformat()).cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column) -> Column:
    return timestamp_add("SECOND", seconds, timestamp_literal(EPOCH))


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(19,6)") * MICROS_PER_SECOND).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(timestamp_literal(EPOCH), timestamp)


def epoch_seconds(timestamp: Column) -> Column:
    """Return epoch seconds, rounded down. ``unix_timestamp`` alone truncates toward zero."""
    epoch = timestamp_literal(EPOCH)
    pre_epoch_seconds = floor((timestamp - epoch).cast("decimal(19,6)")).cast("long")
    return when(timestamp >= epoch, unix_timestamp(timestamp)).otherwise(
        pre_epoch_seconds
    )


def round_down(number: Column, step: int | Column) -> Column:
    return number - pmod(number, lit(step))


def interval_index(timestamp: Column, seconds: int) -> Column:
    """Return the index, from the epoch, of the fixed-length interval containing the timestamp."""
    return floor(epoch_seconds(timestamp) / seconds)


def interval_start(timestamp: Column, seconds: int) -> Column:
    """Round the timestamp down to the start of its epoch-aligned interval."""
    return from_epoch_seconds(interval_index(timestamp, seconds) * seconds)


def add_seconds(timestamp: Column, seconds: int | Column) -> Column:
    return timestamp_add("SECOND", lit(seconds), timestamp)
