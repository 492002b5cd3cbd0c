"""Replay an archive as a stream in its original arrival order."""

from __future__ import annotations

import math
import time
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, expr, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from tallycast import files
from tallycast.config import ConfigError
from tallycast.operators.skew import (
    rebalance_for_write,
    estimate_input_bytes,
    lookup,
    with_size_stats,
    repartition_small_scan,
)
from tallycast.sources.tables import micro_batch_bytes
from tallycast.workspace import materialize, create_scratch_folder

# In a replay with a pause, slices numbered below this value come before the pause.
PAUSE = 0
_PARTITION = ("topic", "partition_id")
# Keep row groups small: each is read by one task, and a slice may have fewer files than cores.
_ROW_GROUP_BYTES = 8 << 20


@dataclass(frozen=True)
class OrderingRequirement:
    """Requires rows with equal ``keys`` to arrive in ascending ``place`` order, ties together."""

    keys: Sequence[str]
    place: Column

    def refuse_latecomers(self, new_rows: DataFrame, released: DataFrame) -> None:
        watermarks = released.groupBy(*self.keys).agg(F.max(self.place).alias("_end"))
        late_rows = lookup(new_rows, with_size_stats(watermarks), self.keys).filter(
            self.place <= col("_end")
        )
        if late_count := late_rows.drop("_end").subtract(released).count():
            raise ConfigError(
                f"the archive has gained {late_count} rows in places that the job has already passed: "
                "use a new output folder"
            )


class Replay:
    """Replays archived rows, unchanged, into the ``inbox`` folder one slice at a time.

    Archives are unordered, but jobs that buffer partial frames need ordered input. Rows are
    therefore staged in shared storage, partitioned by ``slice``, and each slice is released with a
    single rename. The slice count is chosen so that each slice is a micro-batch of bounded size.

    If ``job_folder`` is given, a later replay contains only unreleased rows, including any added
    to the archive since. This lets a job resume or rerun without receiving a row twice. New rows
    that violate the ``strict`` ordering requirement raise ``ConfigError``.
    """

    def __init__(
        self,
        df: DataFrame,
        assign_slices: Callable[[DataFrame], DataFrame],
        job_folder: str | None = None,
        strict: OrderingRequirement | None = None,
    ):
        self.spark = df.sparkSession
        self.schema = df.schema
        folder = f"{job_folder or create_scratch_folder(self.spark)}/replay"
        self.inbox = f"{folder}/inbox"
        files.make_folder(self.spark, self.inbox)
        if files.count(self.spark, self.inbox):
            df = materialize(df.exceptAll(self.released()))
            if strict:
                strict.refuse_latecomers(df, self.released())
        staging_folder = files.ManagedFolder(self.spark, folder, "waiting")
        staging_folder.remove_at_exit()
        self._waiting = f"{staging_folder.path}/slices"
        sliced = assign_slices(df).select(*df.columns, "slice")
        writer = rebalance_for_write(sliced, "slice").write.partitionBy("slice")
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(self._waiting)
        self._slices = deque(
            files.list_partition_values(self.spark, self._waiting, "slice")
        )

    @classmethod
    def in_order_of(
        cls,
        df: DataFrame,
        key: Column,
        job_folder: str | None = None,
        least_slices: int = 2,
        strict: OrderingRequirement | None = None,
    ) -> Self:
        """Range-partition by a numeric key into similar-sized slices. Equal keys share a slice."""

        def assign_slices(df: DataFrame) -> DataFrame:
            num_slices = compute_slice_count(df, least_slices)
            bounds = percentile_approx(
                key, [i / num_slices for i in range(1, num_slices + 1)]
            )
            keyed = repartition_small_scan(df).withColumns(
                {"_borders": df.agg(bounds).scalar(), "_key": key}
            )
            bounds_below_key = F.filter("_borders", lambda bound: bound < col("_key"))
            return keyed.withColumn("slice", array_size(bounds_below_key))

        return cls(df, assign_slices, job_folder, strict)

    @classmethod
    def in_offset_order(
        cls, records: DataFrame, job_folder: str | None = None, least_slices: int = 2
    ) -> Self:
        """Create a replay where each slice holds the next offset range of every topic partition."""

        def assign_slices(df: DataFrame) -> DataFrame:
            slice_id = _stretch(
                "_first", "_last", compute_slice_count(df, least_slices)
            )
            return _with_offset_range(df).withColumn("slice", slice_id)

        return cls(
            records,
            assign_slices,
            job_folder,
            OrderingRequirement(_PARTITION, col("record_offset")),
        )

    @classmethod
    def with_pause(
        cls, records: DataFrame, resume_offset: Column, job_folder: str | None = None
    ) -> Self:
        """Create a replay in offset order with a slice boundary at ``PAUSE``.

        ``resume_offset`` is an aggregate that returns each partition's first offset after the
        pause, or null if the entire partition precedes it.
        """

        def assign_slices(df: DataFrame) -> DataFrame:
            num_slices = compute_slice_count(df, 1)
            pre_pause = (
                _stretch("_first", "coalesce(_resume, _last)", num_slices) - num_slices
            )
            post_pause = _stretch("_resume", "_last", num_slices)
            relative_slice = when(
                expr("record_offset >= _resume"), post_pause
            ).otherwise(pre_pause)
            with_ranges = _with_offset_range(df, resume_offset.alias("_resume"))
            return with_ranges.withColumn("slice", PAUSE + relative_slice)

        return cls(
            records,
            assign_slices,
            job_folder,
            OrderingRequirement(_PARTITION, col("record_offset")),
        )

    def stream(self) -> DataFrame:
        return self._open(self.spark.readStream)

    def released(self) -> DataFrame:
        """Return the rows released so far as a batch DataFrame."""
        return self._open(self.spark.read)

    def has_slice(self, before: float = math.inf) -> bool:
        """Return whether a slice numbered below ``before`` is still pending."""
        return bool(self._slices) and self._slices[0] < before

    def release(self) -> None:
        """Move the next pending slice, if any, into the inbox."""
        if self._slices:
            slice_id = self._slices.popleft()
            seq_no = files.count(self.spark, self.inbox)
            files.move(
                self.spark,
                f"{self._waiting}/slice={slice_id}",
                f"{self.inbox}/{seq_no}",
            )

    def release_until_pause(self) -> None:
        while self.has_slice(before=PAUSE):
            self.release()

    def feed(
        self,
        *queries: StreamingQuery,
        before: float = math.inf,
        seconds: float = math.inf,
    ) -> None:
        """Release slices one at a time, waiting for the queries to process all earlier slices.

        Stop before slice number ``before``, or at the first slice boundary after ``seconds``.
        """
        deadline = time.monotonic() + seconds
        while True:
            for query in queries:
                query.processAllAvailable()
            if not self.has_slice(before) or time.monotonic() > deadline:
                return
            self.release()

    def _open(self, reader) -> DataFrame:
        return (
            reader.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.inbox)
        )


def compute_slice_count(df: DataFrame, min_slices: int = 2) -> int:
    return max(
        min_slices,
        math.ceil(estimate_input_bytes(df) / micro_batch_bytes(df.sparkSession)),
    )


def _with_offset_range(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Add the ``_first`` and ``_last`` offset of each record's partition, plus ``extra_aggs``."""
    bounds = (
        F.min("record_offset").alias("_first"),
        F.max("record_offset").alias("_last"),
    )
    ranges = records.groupBy(*_PARTITION).agg(*bounds, *extra_aggs)
    return lookup(repartition_small_scan(records), with_size_stats(ranges), _PARTITION)


def _stretch(first: str, last: str, num_buckets: int) -> Column:
    """Return the record's equal-width bucket index in the offset range ``first`` to ``last``."""
    fraction = f"(double(record_offset) - {first}) / (double({last}) - {first} + 1)"
    return expr(f"least(floor({num_buckets} * {fraction}), {num_buckets - 1})")
