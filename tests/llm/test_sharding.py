from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallycast.llm import sharding
from tests.llm.corpus import collect_by_id


def copies(spark, count):
    return spark.range(count).selectExpr(
        "id * 1024 AS doc_id", "'the same text' AS text"
    )


@pytest.mark.parametrize(
    "count, shards, nodes", [(3, 7, 4), (1003, 40, 1), (5000, 1, 8)]
)
def test_shards_are_balanced_and_slots_are_contiguous(spark, count, shards, nodes):
    slots_by_shard = defaultdict(list)
    for row in sharding.assign_shards(copies(spark, count), shards, nodes).collect():
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(shards)]
    assert sum(sizes) == count and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_clockwise_ring_probe_skips_only_full_shards(spark):
    assigned_df = sharding.assign_shards(
        copies(spark, 1000), 10, virtual_nodes=3, slack=0.05
    )
    rows = assigned_df.selectExpr(
        "xxhash64(doc_id) AS point", "shard", "home_shard"
    ).collect()
    loads = Counter(row.shard for row in rows)
    ring = list(zip(*sharding._build_hash_ring(10, 3)))
    assert max(loads.values()) == 105
    for row in rows:
        probe_order = [shard for point, shard in ring if point >= row.point] + [
            shard for _, shard in ring
        ]
        assert row.home_shard == probe_order[0]
        assert all(
            loads[skipped] == 105
            for skipped in probe_order[: probe_order.index(row.shard)]
        )


def test_adding_a_shard_moves_few_documents_and_repartitioning_moves_none(spark):
    docs_df = copies(spark, 20_000)
    before, after = (
        collect_by_id(sharding.assign_shards(docs_df, n), "shard") for n in (40, 41)
    )
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 0.08 * len(
        before
    )
    assert (
        collect_by_id(sharding.assign_shards(docs_df.repartition(3), 40), "shard")
        == before
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(copies(spark, 50), 2), f"{tmp_path}/out", 10
    )
    files = sorted(tmp_path.glob("out/shard=1/*/*.parquet"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert slots == [list(range(10)), list(range(10, 20)), list(range(20, 25))]
