"""Aggregation of partial counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_partial_counts(partial_counts: DataFrame, *count_columns: str) -> DataFrame:
    """Sum the given columns, grouping by all other columns."""
    keys = [column for column in partial_counts.columns if column not in count_columns]
    return partial_counts.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in count_columns)
    )
