"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

All keys in an arc between two virtual nodes follow the same probe sequence around the ring.
Overflow is therefore resolved on per-arc counts, whose number is independent of the data size, and
each document is assigned by its rank within its arc.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    floor,
    row_number,
    struct,
    xxhash64,
)

from tallycast.llm.rows import deduplicate_by_id

MAX_RING_NODES = 1 << 21

_RUN_COLUMNS = ("run_arc", "first_rank", "keys", "shard", "first_slot")


def assign_shards(
    docs: DataFrame, num_shards: int, virtual_nodes: int = 256, slack: float = 0.0
) -> DataFrame:
    """Add each document's ``shard``, zero-based ``slot`` within that shard, and ``home_shard``.

    The home shard owns the first virtual node clockwise from the hash of ``doc_id``. If it is full,
    the document overflows clockwise. Shard capacity is ``1 + slack`` times the mean row count,
    rounded up; with no slack, shard sizes differ by at most one. Changing the shard count moves
    only documents whose home shard changes and some of those that overflow.

    Assignment ignores the text, so null texts are assigned normally and duplicate texts spread
    evenly. Rows are deduplicated by id and null ids are dropped. Other columns are preserved,
    except that existing columns named like the three outputs are replaced.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"a ring takes 1 to {MAX_RING_NODES} nodes and a slack of 0 or more"
        )
    node_hashes, node_shards = _build_hash_ring(num_shards, virtual_nodes)

    @arrow_udf("long")
    def find_arc(hashes: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(node_hashes, hashes.to_numpy()) % len(node_hashes)
        )

    id_hash = xxhash64(col("doc_id").cast("long"))
    rows = deduplicate_by_id(docs).drop("shard", "slot", "home_shard")
    rows = rows.select(
        struct("*").alias("row"), "doc_id", find_arc(id_hash).alias("arc")
    )
    arc_counts = dict(sorted(rows.groupBy("arc").count().collect()))
    capacities = _shard_capacities(sum(arc_counts.values()), num_shards, slack)
    rank_ranges = np.array(
        list(_assign_rank_ranges(arc_counts, node_shards.tolist(), capacities)),
        np.int64,
    )
    plan = dict(zip(_RUN_COLUMNS, rank_ranges.reshape(-1, len(_RUN_COLUMNS)).T))
    plan = docs.sparkSession.createDataFrame(
        pa.table(plan | {"home": node_shards[plan["run_arc"]]})
    )

    rank = (
        row_number().over(Window.partitionBy("arc").orderBy(id_hash.desc(), "doc_id"))
        - 1
    )
    offset = col("rank") - col("first_rank")
    in_range = (col("arc") == col("run_arc")) & (offset >= 0) & (offset < col("keys"))
    assigned = rows.withColumn("rank", rank).join(broadcast(plan), in_range, "left")
    return assigned.select(
        "row.*",
        col("shard").cast("int"),
        (col("first_slot") + offset).alias("slot"),
        col("home").cast("int").alias("home_shard"),
    )


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Write a new Parquet dataset partitioned by shard, with a sorted slot range in each file."""
    with_file_index = assigned.withColumn(
        "shard_file", floor(col("slot") / rows_per_file)
    )
    ordered = with_file_index.repartition("shard", "shard_file")
    ordered = ordered.sortWithinPartitions("shard", "shard_file", "slot")
    ordered.write.parquet(path, partitionBy=["shard", "shard_file"])


def _build_hash_ring(
    num_shards: int, virtual_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the virtual node hashes in clockwise order and the shard that owns each node."""
    names = (
        f"{shard}/{node}"
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )
    node_hashes = np.array(
        [xxhash.xxh64_intdigest(name.encode()) for name in names], np.uint64
    )
    order = np.argsort(node_hashes.view(np.int64), kind="stable")
    return node_hashes.view(np.int64)[order], order // virtual_nodes


def _shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _assign_rank_ranges(
    arc_counts: dict[int, int], node_shards: list[int], capacities: list[int]
) -> Iterator[tuple[int, ...]]:
    """Yield ``_RUN_COLUMNS`` rows. All home shards are tried before any overflow is assigned."""
    loads = [0] * len(capacities)
    pending = deque((arc, arc, 0) for arc in arc_counts)
    while pending:
        arc, node, num_assigned = pending.popleft()
        shard = node_shards[node % len(node_shards)]
        if range_size := min(
            arc_counts[arc] - num_assigned, capacities[shard] - loads[shard]
        ):
            yield arc, num_assigned, range_size, shard, loads[shard]
            loads[shard] += range_size
        if num_assigned + range_size < arc_counts[arc]:
            pending.append((arc, node + 1, num_assigned + range_size))
