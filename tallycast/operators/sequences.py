"""Window functions over sequences that are too long for one task.

A plain window shuffles all rows of a key to one task. These operators split each sequence into
blocks of bounded size, process them in parallel, and pass only aggregates between blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    zeroifnull,
)

_STEPS_PER_BLOCK = 1024


@dataclass(frozen=True)
class SequenceOrder:
    """Partitioning and ordering specification for sequences.

    Rows with equal ``keys`` form a sequence, sorted by the ``by`` columns. ``blocks`` lists block
    ID expressions from coarse to fine; each must be non-decreasing along the sequence. Keys and
    blocks must not be null, so wrap a nullable key in a struct.
    """

    keys: Sequence[Column]
    blocks: Sequence[Column]
    by: Sequence[str]


def with_preceding_sum(
    df: DataFrame, order: SequenceOrder, **outputs: str
) -> DataFrame:
    """For each ``name=column``, add the column's sum over the preceding rows of the sequence."""
    return _scan(
        df, order, outputs, F.sum, lambda *partials: sum(map(zeroifnull, partials))
    )


def with_preceding_max(
    df: DataFrame, order: SequenceOrder, **outputs: str
) -> DataFrame:
    """For each ``name=column``, add the column's maximum over the preceding rows, or null if none.

    For a struct that starts with the sort columns, this is equivalent to ``lag``.
    """
    return _scan(
        df, order, outputs, F.max, lambda *partials: greatest(lit(None), *partials)
    )


def _scan(
    df: DataFrame,
    order: SequenceOrder,
    outputs: Mapping[str, str],
    aggregate: Callable[[str], Column],
    combine: Callable[..., Column],
) -> DataFrame:
    keys = {f"_key{i}": key for i, key in enumerate(order.keys)}
    blocks = {f"_block{i}": block for i, block in enumerate(order.blocks)}

    def scan_level(
        level_df: DataFrame, block_cols: list[str], order_by: Sequence[str]
    ) -> DataFrame:
        group_cols = [*reversed(block_cols), *keys]
        prefix_window = (
            Window.partitionBy(*group_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        local_prefixes = {
            name: aggregate(column).over(prefix_window)
            for name, column in outputs.items()
        }
        if not block_cols:
            return level_df.withColumns(
                {name: combine(value) for name, value in local_prefixes.items()}
            )
        block_totals = level_df.groupBy(*group_cols).agg(
            *(aggregate(c).alias(c) for c in outputs.values())
        )
        carry_cols = {name: f"_carried_{name}" for name in outputs}
        block_prefixes = scan_level(
            block_totals, block_cols[:-1], block_cols[-1:]
        ).select(
            *group_cols, *(col(name).alias(alias) for name, alias in carry_cols.items())
        )
        # Rows are already partitioned and sorted by block, so this join shuffles only block_prefixes.
        return (
            level_df.withColumns(local_prefixes)
            .join(block_prefixes.hint("merge"), group_cols)
            .withColumns(
                {name: combine(name, alias) for name, alias in carry_cols.items()}
            )
            .drop(*carry_cols.values())
        )

    # Spark would infer this filter for only one side of the join. Applying it explicitly gives both
    # sides the same input plan, which Spark then computes once.
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in keys | blocks)
    keyed = df.withColumns(keys | blocks).filter(not_null_filter)
    return scan_level(keyed, list(blocks), order.by).drop(*keys, *blocks)


def assign_overlapping_blocks(df: DataFrame, step_col: str, lookback: int) -> DataFrame:
    """Assign rows to blocks of steps, replicating each to later blocks whose lookback covers it.

    A window partitioned by the new ``block`` column then has ``lookback`` steps of history for
    every row. The copies have ``is_copy`` set, and the caller must drop them afterwards.
    """
    first_block = floor(col(step_col) / _STEPS_PER_BLOCK)
    last_block = floor((col(step_col) + lookback) / _STEPS_PER_BLOCK)
    with_blocks = df.withColumn("block", explode(sequence(first_block, last_block)))
    return with_blocks.withColumn("is_copy", col("block") != first_block)
