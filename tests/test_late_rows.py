"""Test each streaming job with the worst-case late and out-of-order input it supports."""

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tallycast.plans import inputs
from tallycast.plans.catalog import PLANS
from tallycast.sources.replay import Replay
from tallycast.streaming.monitors import CongestionJob
from tallycast.streaming.records import LandingJob, InactivityDetectionJob
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    START_SECONDS,
    at,
    numbers,
    table,
    make_flow_records,
    collect_sorted_tuples,
)
from tests.test_plans import SQL_PLANS

# Seconds from the start of the test data to noon, a block boundary for interval merging.
NOON_SECONDS = 13 * 3600
OUT_OF_ORDER_PLANS = [
    "word_count_stream",
    "word_count_all_apps",
    "readings_upsert",
    "forecast_from_readings_stream",
    "forecast_outcomes_stream",
]


@pytest.fixture(scope="module")
def shuffled_runs(spark, awkward_dir):
    def replay_out_of_order(rows, key, keep_in=None, *_):
        hash_bucket = pmod(F.hash(*rows.columns), lit(4))
        return Replay(rows, lambda df: df.withColumn("slice", hash_bucket), keep_in)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(Replay, "in_order_of", replay_out_of_order)
        results = pool.map(
            lambda name: PLANS[name](spark, awkward_dir).toArrow(), OUT_OF_ORDER_PLANS
        )
        return dict(zip(OUT_OF_ORDER_PLANS, results))


@pytest.mark.parametrize("name", OUT_OF_ORDER_PLANS)
def test_out_of_order_replay_matches_sql_reference(shuffled_runs, awkward_dir, name):
    assert_same_rows(shuffled_runs[name], run_sql(SQL_PLANS[name], awkward_dir))


def generate_micro_batch_times(seed, gap_seconds):
    """Generate micro-batches of event times clustered around noon, in seconds relative to noon."""
    rng = random.Random(seed)
    return [
        [round(rng.gauss(0, gap_seconds * scale)) for scale in (0.2, 0.5, 2, 5)]
        for _ in range(3)
    ]


def create_records_at_times(spark, batch_id, times):
    flows = numbers(101, 113)
    noon_epoch_seconds = START_SECONDS + NOON_SECONDS
    rows = [
        (
            0,
            100 * batch_id + n,
            NOON_SECONDS + time,
            "a",
            f"{flows};{noon_epoch_seconds + time}",
        )
        for n, time in enumerate(times)
    ]
    return make_flow_records(spark, rows)


@pytest.mark.parametrize(
    "batches",
    [[[-100, 260, 800, 5000, 5100], [10]], generate_micro_batch_times(1, 600)],
)
def test_congestion_episodes_near_block_boundary_match_reference(
    spark, folder, sample_dir, batches
):
    sensors_df = table(spark, "sensor string, capacity int", [("a", 50)])
    job = CongestionJob(
        spark, folder, inputs.live_model_settings(sample_dir), sensors_df
    )
    for batch_id, times in enumerate(batches):
        job.process(create_records_at_times(spark, batch_id, times), batch_id)
    episodes = []
    for time in sorted(
        START_SECONDS + NOON_SECONDS + time for time in sum(batches, [])
    ):
        if not episodes or time - episodes[-1][-1] > 600:
            episodes.append([])
        episodes[-1].append(time)
    expected = [(times[0], times[-1], len(times)) for times in episodes]
    assert (
        collect_sorted_tuples(job.result(), "first_time", "last_time", "forecasts")
        == expected
    )


@pytest.mark.parametrize(
    "batches",
    [
        [[-100, 600, 1200], [10]],
        *(generate_micro_batch_times(seed, 900) for seed in range(6)),
    ],
)
def test_inactivity_periods_near_block_boundary_match_reference(spark, folder, batches):
    job = InactivityDetectionJob(spark, folder)
    for batch_id, times in enumerate(batches):
        job.process(create_records_at_times(spark, batch_id, times), batch_id)
    times = sorted(NOON_SECONDS + time for time in sum(batches, []))
    expected = [
        ("a", at(gap_start), at(gap_end))
        for gap_start, gap_end in pairwise(times)
        if gap_end - gap_start > 900
    ]
    assert collect_sorted_tuples(job.result()) == expected


def test_landing_job_writes_late_and_duplicate_records_exactly_once(spark, folder):
    rng = random.Random(1)
    job = LandingJob(spark, folder)
    rows = [
        (n % 3, n, rng.choice([n, -(10**9), 10**6 + n]), None, str(n))
        for n in range(60)
    ]
    batches = [rng.choices(rows, k=30) for _ in range(4)]
    for batch_id in (0, 1, 1, 2, 3):
        job.process(make_flow_records(spark, batches[batch_id]), batch_id)
    expected = sorted({row[:2] for row in sum(batches, [])})
    assert (
        collect_sorted_tuples(job.result(), "partition_id", "record_offset") == expected
    )
