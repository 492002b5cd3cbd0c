"""Parsing and formatting of ``;``-separated numeric messages and their frames."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_max,
    array_remove,
    array_size,
    coalesce,
    concat,
    get,
    java_method,
    lit,
    raise_error,
    rint,
    split,
    transform,
    when,
)

# Frame layout: the flows (oldest first), the sender's estimate of the next flow, then a timestamp.
# The number of flows is the lag, which defaults to 12 and can be set per job.
SEPARATOR = ";"
FLOWS_PER_FRAME = 12
FRAME_LENGTH = FLOWS_PER_FRAME + 2

# Before Java 19, casting to string adds extra digits to some doubles: 2e23 becomes
# 1.9999999999999998E23. Jackson, which ships with Spark, always gives the shortest representation.
_NUMBER_FORMATTER_CLASS = "com.fasterxml.jackson.core.io.NumberOutput"


def split_fields(message: Column) -> Column:
    """Split a message into non-empty, untrimmed fields. A null message yields an empty array."""
    return array_remove(split(coalesce(message, lit("")), SEPARATOR), "")


def count_fields(message: Column) -> Column:
    return array_size(split_fields(message))


def parse_numbers(message: Column) -> Column:
    """Parse non-empty fields as doubles. Non-numeric fields become null, preserving positions."""
    return split_fields(message).try_cast("array<double>")


def is_finite(number: Column) -> Column:
    """Return false for null, infinite values and NaN, which Spark orders above infinity."""
    return coalesce(F.abs(number) < math.inf, lit(False))


# Unlike ``forall`` and ``exists``, the next two functions support codegen. Both rely on
# ``array_contains`` returning null instead of false when the array contains a null.


def all_finite(numbers: Column) -> Column:
    """Check whether a non-empty array contains only finite numbers."""
    no_null_or_neg_inf = array_contains(numbers, -math.inf).eqNullSafe(False)
    return no_null_or_neg_inf & (array_max(numbers) < math.inf)


def has_non_number(numbers: Column) -> Column:
    return array_contains(array_remove(numbers, 0.0), 0.0).isNull()


def frame_fields(numbers: Column, lag: int = FLOWS_PER_FRAME) -> list[Column]:
    """Extract the ``flows``, ``slot13`` and ``frame_time`` columns from a frame's numbers."""
    return [
        F.slice(numbers, 1, lag).alias("flows"),
        get(numbers, lag).alias("slot13"),
        get(numbers, lag + 1).alias("frame_time"),
    ]


def format_number(number: Column) -> Column:
    """Format a number as its shortest round-trip string, like ``100.0`` or ``1.7040672E9``."""
    text = java_method(lit(_NUMBER_FORMATTER_CLASS), lit("toString"), number, lit(True))
    null_error = raise_error(
        lit("a missing number would shift the fields of its message")
    )
    # Fast path: nearly every flow is a small integer, which a much cheaper cast formats correctly.
    is_small_integer = (rint(number) == number) & (F.abs(number) < 1e7)
    return (
        when(is_small_integer, number.cast("string"))
        .when(number.isNull(), null_error)
        .otherwise(text)
    )


def format_forecast_message(
    flows: Column, forecast: Column, frame_time: Column
) -> Column:
    """Serialize a frame as text, with the forecast in place of the sender's estimate."""
    numbers = concat(flows, array(forecast, frame_time))
    return array_join(transform(numbers, format_number), SEPARATOR)
