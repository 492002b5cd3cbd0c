"""Test operators that split large groups across tasks against Python reference implementations."""

import math
import random
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, shiftright, spark_partition_id, struct

from tallycast.operators import ranks, skew
from tallycast.operators.sequences import (
    SequenceOrder,
    with_preceding_max,
    with_preceding_sum,
)
from tallycast.operators.spans import IntervalMerger
from tallycast.workspace import store
from tests.rows import get_executed_plan, table, collect_sorted_tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("block_bits", [[3], [9, 3]])
def test_running_aggregates_carry_across_block_boundaries(spark, block_bits):
    rng = random.Random(1)
    rows, expected = [], []
    for key in (None, "a"):
        values = []
        for position in sorted(rng.sample(range(-2000, 2000), 600)):
            rows.append((key, position, rng.randint(-5, 500)))
            expected.append((*rows[-1], sum(values), max(values, default=None)))
            values.append(rows[-1][-1])
    rng.shuffle(rows)
    order = SequenceOrder(
        [struct("key")], [shiftright("place", n) for n in block_bits], ["place"]
    )
    input_df = table(spark, "key string, place bigint, value int", rows)
    assert collect_sorted_tuples(
        with_preceding_sum(input_df, order, total="value")
    ) == [row[:4] for row in expected]
    assert collect_sorted_tuples(with_preceding_max(input_df, order, top="value")) == [
        (*r[:3], r[4]) for r in expected
    ]


def test_merged_intervals_are_independent_of_arrival_order(spark):
    rng = random.Random(2)
    points = [("sparse", float(rng.randint(-1500, 1500))) for _ in range(400)]
    points += [("chain", 10.0 * n) for n in range(90)] + [
        ("huge", 1e300),
        ("huge", 2e300),
    ] * 2
    expected = []
    for key, time in sorted(points):
        if expected and expected[-1][0] == key and time - expected[-1][2] <= 10:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))

    merger = IntervalMerger(
        ["key"], gap=10, block_width=100, measures={"points": F.sum}
    )

    def build_intervals(batch_points):
        points_df = table(spark, "key string, time double", batch_points).withColumn(
            "points", lit(1)
        )
        return merger.from_points(points_df, col("time"))

    rng.shuffle(points)
    merged_df = merger.merge(
        merger.merge(build_intervals(points[:250])).unionByName(
            build_intervals(points[250:])
        )
    )
    assert collect_sorted_tuples(merger.stitch(merged_df)) == expected


def test_percentiles_are_exact_for_groups_exceeding_sketch_capacity(spark):
    rng = random.Random(3)
    rows = [("large", 1.7e9 + rng.gauss(0, 1)) for _ in range(200_000)]
    rows += [("ties", float(rng.randint(0, 3))) for _ in range(60_000)]
    rows += [
        (f"of {size}", rng.random()) for size in (1, 2, 3, 20, 41) for _ in range(size)
    ]
    expected = []
    for key, group in groupby(sorted(rows), itemgetter(0)):
        sorted_values = [value for _, value in group]
        for percentile in (5, 50, 95):
            rank = len(sorted_values) * percentile / 100
            expected.append(
                (
                    key,
                    percentile,
                    sorted_values[math.ceil(rank) - 1],
                    sorted_values[math.floor(rank)],
                )
            )
    input_df = table(spark, "key string, value double", rows).repartition(23)
    assert (
        collect_sorted_tuples(
            ranks.exact_percentiles(input_df, ["key"], "value", [5, 50, 95])
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, settings, how):
    facts_df = table(
        spark, "key string, n int", [(k, n) for k in ("a", "b", None) for n in range(9)]
    )
    lookup_df = table(spark, "key string, detail int", [("a", 1), (None, 2), ("z", 3)])
    broadcast_df = skew.lookup(facts_df, lookup_df, ["key"], how)
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_df)
    settings(NO_BROADCAST_CONF)
    salted_df = skew.lookup(facts_df, lookup_df, ["key"], how)
    assert "Broadcast" not in get_executed_plan(salted_df)
    assert salted_df.columns == broadcast_df.columns
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(broadcast_df) != []


def test_salting_distributes_hot_key_across_partitions(spark, settings):
    settings({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    facts_df = spark.range(20_000).selectExpr("id DIV 20000 AS key", "id")
    joined_df = skew.lookup(facts_df, spark.range(10).toDF("key"), ["key"])
    partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
    assert max(row["count"] for row in partition_counts_df.collect()) < 20_000 / 3


def test_unsalted_lookup_against_aggregate_uses_aqe_skew_join(spark, settings):
    settings(NO_BROADCAST_CONF)
    settings({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k"})
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    facts_df = spark.range(100_000).selectExpr("if(id % 10 = 0, id, 7) AS key", "id")
    counts_df = (
        spark.range(100_000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    )
    totals_df = (
        skew.lookup(facts_df, counts_df, ["key"], salts=1).groupBy("key").sum("id")
    )
    assert "skew=true" in get_executed_plan(totals_df)


def test_only_scans_with_few_files_are_repartitioned(spark, folder):
    input_df = spark.range(200_000).selectExpr("xxhash64(id) AS value")
    for num_files in (1, 16):
        stored_df = store(input_df.repartition(num_files), f"{folder}/{num_files}")
        result_df = skew.repartition_small_scan(stored_df)
        assert (result_df is stored_df) == (
            num_files > 1 or spark.sparkContext.defaultParallelism == 1
        )
        assert result_df.distinct().count() == 200_000


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    input_df = spark.range(1000).selectExpr("id % 2 AS key", "id")
    top_df = ranks.top_n_per_group(input_df, ["key"], [desc("id")], 2)
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert collect_sorted_tuples(top_df) == [
        (0, 1, 998),
        (0, 2, 996),
        (1, 1, 999),
        (1, 2, 997),
    ]
