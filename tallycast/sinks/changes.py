"""Merge-on-read tables whose write cost scales with the micro-batch size, not the table size."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, max_by, struct

from tallycast import files
from tallycast.sinks.tables import VersionedTable

_LOADS_PER_TIER = 16
_RANGES = 32
_EXTENT_FILE = "_extent.json"


class OrderRange(NamedTuple):
    """The inclusive min/max range of a sort key. The default range is empty and falsy."""

    low: int = 2**63 - 1
    high: int = -(2**63)

    @classmethod
    def of(cls, low: int | None, high: int | None) -> OrderRange:
        return cls() if low is None else cls(low, high)

    def __bool__(self) -> bool:
        return self.low <= self.high

    def overlap(self, other: OrderRange, margin: int = 0) -> OrderRange:
        """Return the intersection of this range with ``other`` widened by ``margin``."""
        return OrderRange(
            max(self.low, other.low - margin), min(self.high, other.high + margin)
        )

    def including(self, other: OrderRange) -> OrderRange:
        return OrderRange(min(self.low, other.low), max(self.high, other.high))


class MergeOnReadTable(VersionedTable):
    """A table that stores each load of changed rows separately and applies ``combine`` on read.

    Sixteen loads are compacted into one load of the next tier, so a row is rewritten once per 16x
    growth and a reader opens at most a few dozen folders. Files are sorted by the integer sort key
    ``order``, which lets Parquet skip data that is not ``near`` a micro-batch. Rows that are merged
    must have the same sort key. Each load's min/max sort key is recorded at write time.
    """

    sorted_first_by: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        order: Column | None = None,
    ):
        super().__init__(spark, path, f"{schema}, _order bigint")
        self.combine, self.order = combine, order
        self._measured: dict[str, OrderRange] = {}

    def add(self, df: DataFrame, version: int | None = None) -> None:
        """Append a load. Its rows must already be merged with one another."""
        if self.has(version):
            return
        loads = self._current()[1]
        folder = self._next_folder(version)
        free_slot = next(slot for slot in count() if slot not in loads)
        new_loads = {free_slot: df}
        if slots_to_compact := range(free_slot - free_slot % _LOADS_PER_TIER):
            new_loads = {
                0: df,
                free_slot: self.combine(self._scan(loads[n] for n in slots_to_compact)),
            }
        for slot, load_df in new_loads.items():
            self._write(load_df, f"{folder.path}/bucket={slot}")
        self._commit(folder, list(new_loads), slots_to_compact)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the merged rows, excluding the latest load if version ``before`` is committed."""
        loads = self._loads(before)
        df = self._scan(loads)
        return self.combine(df).select(*df.columns) if len(loads) > 1 else df

    def newest(self, within: OrderRange | None = None) -> DataFrame:
        """Return the latest load as stored, optionally filtered to the key range ``within``."""
        predicate = (
            "true"
            if within is None
            else _build_range_predicate([within] if within else [])
        )
        return self._scan(self._loads()[-1:], predicate)

    def extent(self, before: int | None = None) -> OrderRange:
        """Return the sort key range of the rows that ``read`` returns."""
        return self._extent(self._loads(before))

    def newest_extent(self) -> OrderRange:
        return self._extent(self._loads()[-1:])

    def near(
        self,
        df: DataFrame,
        margin: int = 0,
        before: int | None = None,
        extent: OrderRange | None = None,
    ) -> DataFrame:
        """Return a superset of the unmerged rows within ``margin`` of any sort key in ``df``.

        The keys in ``df`` are covered by several ranges, so an outlier adds little to the scan.
        Passing their overall range as ``extent`` saves a pass over ``df``.
        """
        if not self._loads(before):
            return self._scan([])
        min_key, max_key = self._measure(df) if extent is None else extent
        if min_key > max_key:
            return self._scan([])
        keys = df.select(self.order.alias("key"))
        key = col("key")
        bin_id = floor(
            (key.cast("double") - min_key) * (_RANGES / (max_key - min_key + 1))
        )
        bin_bounds = keys.groupBy(bin_id).agg(F.min(key), F.max(key)).collect()
        return self.within(
            [(low - margin, high + margin) for _, low, high in bin_bounds], before
        )

    def within(
        self, ranges: Sequence[tuple[int, int]], before: int | None = None
    ) -> DataFrame:
        """Return the unmerged rows whose sort key is in any of the inclusive ranges."""
        return self._scan(self._loads(before), _build_range_predicate(ranges))

    def _loads(self, before: int | None = None) -> list[str]:
        """Return the folder of each load, oldest first."""
        loads = self._current()[1]
        slots_by_age = sorted(
            loads, key=lambda slot: (-(slot // _LOADS_PER_TIER), slot)
        )
        return [
            loads[slot]
            for slot in (slots_by_age[:-1] if self.has(before) else slots_by_age)
        ]

    def _scan(self, loads: Iterable[str], wanted: str = "true") -> DataFrame:
        return self._read_folders(list(loads)).filter(wanted).drop("_order")

    def _write(self, df: DataFrame, path: str) -> None:
        if self.order is None:
            df.to(self.schema).write.parquet(path)
            return
        df = df.withColumn("_order", self.order).to(self.schema)
        observation = Observation()
        df = df.sortWithinPartitions(*self.sorted_first_by, "_order")
        low = F.min("_order").alias("low")
        high = F.max("_order").alias("high")
        df.observe(observation, low, high).write.parquet(path)
        files.write_text(
            self.spark, f"{path}/{_EXTENT_FILE}", json.dumps(observation.get)
        )

    def _extent(self, loads: Iterable[str]) -> OrderRange:
        return reduce(OrderRange.including, map(self._extent_of, loads), OrderRange())

    def _extent_of(self, load: str) -> OrderRange:
        """Return a load's sort key range, computing and caching it if the stats file is missing."""
        stats_path = f"{self.path}/{load}/{_EXTENT_FILE}"
        if files.exists(self.spark, stats_path):
            return OrderRange.of(**json.loads(files.read_text(self.spark, stats_path)))
        if load not in self._measured:
            self._measured[load] = self._measure(self._scan([load]))
        return self._measured[load]

    def _measure(self, df: DataFrame) -> OrderRange:
        return OrderRange.of(*df.agg(F.min(self.order), F.max(self.order)).first())


class UpsertTable(MergeOnReadTable):
    """A table that upserts on ``keys``, keeping the latest row for each key.

    If ``order`` is set, reads shuffle only the rows in sort key ranges where loads overlap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Column | None = None,
    ):
        def get_latest_rows(df: DataFrame) -> DataFrame:
            latest_row = max_by(struct("*"), "_version").alias("row")
            return df.groupBy(*keys).agg(latest_row).select("row.*")

        super().__init__(
            spark, path, f"{schema}, _version bigint", get_latest_rows, order
        )

    def add(self, df: DataFrame, version: int | None = None) -> None:
        super().add(df.withColumn("_version", lit(self.version() + 1)), version)

    def read(self, before: int | None = None) -> DataFrame:
        loads = self._loads(before)
        if self.order is None or len(loads) < 2:
            return super().read(before).drop("_version")
        ranges = sorted(map(self._extent_of, loads))
        overlaps = map(
            OrderRange.overlap, ranges[1:], accumulate(ranges, OrderRange.including)
        )
        needs_merge = (
            f"_order IS NULL OR {_build_range_predicate(filter(None, overlaps))}"
        )
        merged = self.combine(self._scan(loads, needs_merge))
        return (
            self._scan(loads, f"NOT ({needs_merge})")
            .unionByName(merged)
            .drop("_version")
        )


def _build_range_predicate(ranges: Iterable[tuple[int, int]]) -> str:
    return (
        " OR ".join(f"_order >= {low} AND _order <= {high}" for low, high in ranges)
        or "false"
    )
