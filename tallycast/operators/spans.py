"""Merge overlapping or nearby intervals, such as sessions, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, rint, when


@dataclass(frozen=True)
class IntervalMerger:
    """Merge intervals bounded by the ``first`` and ``last`` columns.

    Intervals with equal ``keys`` merge if they are at most ``gap`` apart, and each column in
    ``measures`` is combined by its aggregate function. The range is split into blocks of
    ``block_width`` so that no task gets a whole key: ``merge`` works within blocks and can be
    applied incrementally, and ``stitch`` merges across block boundaries.
    """

    keys: Sequence[str]
    gap: float
    block_width: float
    measures: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    def block(self) -> Column:
        # rint returns a double, whereas floor would saturate for values beyond 64 bits.
        return rint(col("first") / self.block_width)

    def from_points(self, df: DataFrame, point: Column) -> DataFrame:
        """Pre-aggregate points into bins narrower than the gap, before any shuffle.

        Bins must not cross a block boundary. Otherwise a later point inside such a bin would
        prevent ``stitch`` from identifying the next block's first interval.
        """
        bin_id = rint(col("first") / (0.9 * self.gap)).alias("_cell")
        points = df.withColumn("first", point).withColumn("last", col("first"))
        return self._combine(points, [bin_id, self.block().alias("_block")])

    def merge(self, intervals: DataFrame) -> DataFrame:
        return self._merge_within(intervals.withColumn("_group", self.block()))

    def stitch(self, merged: DataFrame) -> DataFrame:
        """Merge the output of ``merge`` across block boundaries.

        Only a block's first and last intervals can merge with those of another block.
        """
        block_window = Window.partitionBy(*self.keys, self.block()).orderBy("first")
        prev_start = lag("first").over(block_window)
        next_start = lead("first").over(block_window)
        interior_block = when(
            prev_start.isNotNull() & next_start.isNotNull(), self.block()
        )
        return self._merge_within(merged.withColumn("_group", interior_block))

    def _merge_within(self, intervals: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*self.keys, "_group").orderBy("first")
        prev_max_end = F.max("last").over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        interval_id = count_if("_opens").over(group_window)
        with_start_flag = intervals.withColumn(
            "_opens", col("first") - prev_max_end > self.gap
        )
        return self._combine(
            with_start_flag.withColumn("_span", interval_id), ["_group", "_span"]
        )

    def _combine(
        self, intervals: DataFrame, group_cols: Sequence[Column | str]
    ) -> DataFrame:
        aggregates = {"first": F.min, "last": F.max, **self.measures}
        return (
            intervals.groupBy(*self.keys, *group_cols)
            .agg(
                *(aggregate(name).alias(name) for name, aggregate in aggregates.items())
            )
            .select(*self.keys, *aggregates)
        )
