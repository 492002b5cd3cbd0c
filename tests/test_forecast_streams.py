import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from tallycast.config import ConsumerSettings, ForecastConfig, ModelSettings
from tallycast.models.network import ModelError
from tallycast.models.weights import ModelStore
from tallycast.operators.frames import final_positions
from tallycast.operators.records import BadNumberError, deduplicate_records
from tallycast.plans import forecast_streams, inputs
from tallycast.sinks.tables import CopyOnWriteTable
from tallycast.sources.tables import read_table
from tallycast.sources.topic import kafka_consumer_options, open_topic
from tallycast.streaming import monitors
from tallycast.streaming.forecast import Forecaster, ForecastJob
from tallycast.streaming.framing import open_positions_table
from tallycast.streaming.readings import RollingForecastJob, FineTuningJob
from tallycast.streaming.records import LandingJob, InactivityDetectionJob
from tests.rows import (
    START_SECONDS,
    at,
    get_executed_plan,
    numbers,
    make_sensor_reports,
    table,
    make_flow_records,
    collect_sorted_tuples,
)


@pytest.fixture
def model(sample_dir):
    return inputs.live_model_settings(sample_dir)


@pytest.fixture
def config(folder, model):
    return ForecastConfig(
        app_name="test",
        batch_seconds=1,
        output_folder=f"{folder}/job",
        consumer=ConsumerSettings(f"{folder}/in", "flows", "testers", "earliest"),
        producer=inputs.reliable_producer_settings(f"{folder}/out", "forecasts"),
        model=model,
    )


def create_frames_at_times(spark, seconds_by_offset):
    """Create one complete frame per offset for sensor 'a', timestamped relative to START_SECONDS."""
    rows = [
        (0, offset, 0, "a", f"{numbers(101, 113)};{START_SECONDS + seconds}")
        for offset, seconds in seconds_by_offset.items()
    ]
    return make_flow_records(spark, rows)


def test_crash_before_saving_positions_does_not_publish_duplicates(
    spark, config, monkeypatch
):
    rows = [(0, 0, 0, "a", f"NA;{numbers(2, 20)}"), (0, 1, 1, "a", numbers(21, 30))]
    first_batch_df = make_flow_records(spark, rows[:1])
    second_batch_df = make_flow_records(spark, rows)
    ForecastJob(spark, config).process(first_batch_df, 0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CopyOnWriteTable, "replace", lambda *_: 1 / 0)
        ForecastJob(spark, config).process(second_batch_df, 1)

    reported_rows = []
    job = ForecastJob(
        spark, config, report=lambda df: reported_rows.extend(df.collect())
    )
    job.process(second_batch_df, 1)
    [forecast] = job.result().collect()
    assert (forecast.frame_no, forecast.flows) == (1, list(range(15, 27)))
    assert collect_sorted_tuples(job.sink.published(), "topic", "key", "value") == [
        ("forecasts", None, forecast.message)
    ]
    assert reported_rows == [(0, 1, forecast.forecast, 26, 28)]
    assert collect_sorted_tuples(job.quarantine(), "frame_no", "forecast") == [
        (0, None)
    ]
    assert collect_sorted_tuples(job.positions.read()) == [(0, 1, 2, [29, 30])]


def test_bad_number_policy_stops_job_or_skips_batch(spark, config):
    rows = [(0, 0, 0, None, numbers(1, 7)), (0, 1, 1, None, "0"), (1, 0, 1, None, "NA")]
    batch_df = make_flow_records(spark, [*rows, (1, 1, 2, None, numbers(8, 14))])
    job = ForecastJob(spark, replace(config, buffer="single", bad_number="stop"))
    job.process(batch_df, 0)
    with pytest.raises(BadNumberError, match="'NA'"):
        job.finish()

    job = ForecastJob(spark, replace(config, buffer="single", bad_number="skip_batch"))
    job.process(batch_df, 0)
    job.finish()
    assert collect_sorted_tuples(job.result(), "batch_start", "flows") == [
        (at(2), list(range(1, 13)))
    ]
    assert collect_sorted_tuples(job.failed_batches.read()) == [(at(1), 1, 0, 0, "NA")]


def test_redelivered_record_from_failed_batch_is_ignored(spark, config):
    job = ForecastJob(spark, replace(config, bad_number="skip_batch"))
    valid_payload = numbers(1, 14)
    job.process(
        make_flow_records(
            spark, [(0, 0, 0, None, valid_payload), (1, 0, 0, None, "NA")]
        ),
        0,
    )
    job.process(
        make_flow_records(
            spark, [(0, 0, 0, None, valid_payload), (0, 1, 5, None, valid_payload)]
        ),
        1,
    )
    job.finish()
    assert collect_sorted_tuples(job.result(), "record_offset", "frame_no") == [(1, 0)]


@pytest.mark.parametrize(
    "later_text, oldest_flows", [("NA", [41]), (numbers(21, 34), [21, 1, 41])]
)
def test_batch_interval_spanning_micro_batches_is_processed_atomically(
    spark, config, later_text, oldest_flows
):
    config = replace(config, buffer="single", bad_number="skip_batch")
    rows = [(1, 0, 0.1, None, numbers(1, 14)), (0, 0, 0.9, None, later_text)]
    for batch_id, record in enumerate([*rows, (0, 1, 60, None, numbers(41, 54))]):
        job = ForecastJob(spark, config)
        assert job.sink.published().isEmpty()
        job.process(make_flow_records(spark, [record]), batch_id)
    assert job.sink.published().count() == len(oldest_flows) - 1
    job.finish()
    job.finish()
    assert [
        flows[0]
        for _, flows in collect_sorted_tuples(job.result(), "frame_no", "flows")
    ] == oldest_flows
    assert job.sink.published().count() == len(oldest_flows)


def test_crash_during_finish_does_not_lose_pending_batches(spark, config, monkeypatch):
    job = ForecastJob(spark, replace(config, buffer="single"))
    job.process(make_flow_records(spark, [(0, 0, 0, None, numbers(1, 14))]), 0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ForecastJob, "enrich", lambda *_: 1 / 0)
        job.finish()
    job.process(make_flow_records(spark, [(0, 1, 60, None, "")]), 1)
    assert collect_sorted_tuples(job.result(), "frame_no", "frame_time") == [(0, 14)]


def test_late_record_for_closed_batch_is_logged_and_processed(spark, config, caplog):
    job = ForecastJob(spark, replace(config, buffer="single"))
    job.process(make_flow_records(spark, [(0, 0, 60, None, "")]), 0)
    job.process(make_flow_records(spark, [(1, 0, 0, None, numbers(1, 14))]), 1)
    assert (
        job.result().count() == 1 and "1 records came after their batch" in caplog.text
    )


@pytest.mark.parametrize("reset", ["earliest", "latest"])
def test_resumes_from_backfill_offsets_regardless_of_reset_policy(
    spark, config, folder, reset
):
    rows = [(0, n, n, None, numbers(7 * n + 1, 7 * n + 7)) for n in range(4)]
    backfill_df = make_flow_records(spark, rows[:1])
    new_rows = [*rows[1:], (1, 0, 0, None, numbers(51, 64))]
    positions = open_positions_table(spark, f"{folder}/backfill")
    positions.replace(final_positions(deduplicate_records(backfill_df)))
    for df in (backfill_df, make_flow_records(spark, new_rows)):
        df.write.parquet(config.consumer.address, mode="append")

    consumer = replace(config.consumer, reset=reset)
    job = ForecastJob(
        spark, replace(config, consumer=consumer, start_from=positions.path)
    )
    assert collect_sorted_tuples(
        job.run_available(job.subscribe(consumer)), "frame_time"
    ) == [(14,), (28,), (64,)]
    landed_df = LandingJob(spark, f"{folder}/read").run_available(
        job.subscribe(consumer)
    )
    assert collect_sorted_tuples(landed_df, "partition_id", "record_offset") == [
        row[:2] for row in new_rows
    ]


def test_kafka_starting_offsets_cover_every_partition():
    consumer = ConsumerSettings(
        "kafka://broker:9092", "flows", "testers", "latest", partitions=4
    )
    starting_offsets = kafka_consumer_options(consumer, {0: 41, 2: 7})[
        "startingOffsets"
    ]
    assert json.loads(starting_offsets) == {
        "flows": {"0": 42, "1": -2, "2": 8, "3": -2}
    }
    assert kafka_consumer_options(consumer, {})["startingOffsets"] == "earliest"


def test_max_bytes_per_batch_splits_file_source_backlog(spark, config):
    for offset in range(2):
        create_frames_at_times(spark, {offset: 0}).coalesce(1).write.parquet(
            config.consumer.address, "append"
        )
    job = LandingJob(spark, config.output_folder)
    consumer = config.consumer
    job.run_available(
        open_topic(spark, replace(consumer, max_bytes_per_batch=1), job.folder)
    )
    assert job.records.version() == 1 and job.result().count() == 2


def test_job_supports_custom_lag_and_predictor(spark, config):
    custom_model = ModelSettings(
        predictor="tallycast.models.scoring:smoothing", scale=0.5
    )
    job = ForecastJob(spark, replace(config, lag=2, model=custom_model))
    job.process(make_flow_records(spark, [(0, 0, 0, None, "80;100;0;7;90")]), 0)
    job = ForecastJob(spark, job.config, predictor=lambda scaled: scaled + 1)
    job.process(make_flow_records(spark, [(0, 1, 0, None, "94;0;8")]), 1)
    published = collect_sorted_tuples(job.sink.published(), "value")
    assert published == [("80.0;100.0;90.0;7.0",), ("90.0;94.0;96.0;8.0",)]


def test_missing_model_fails_at_job_initialization(spark, config):
    with pytest.raises(ModelError, match="no model 'absent'"):
        ForecastJob(spark, replace(config, model=replace(config.model, name="absent")))


def test_restart_plan_resumes_with_partial_frame_buffered(
    spark, sample_dir, monkeypatch
):
    pending_at_start = []
    original_process = ForecastJob.process

    def process_spy(job, batch_df, batch_id):
        positions = job.positions.read().collect()
        pending_at_start.append((batch_id, any(row.pending for row in positions)))
        original_process(job, batch_df, batch_id)

    monkeypatch.setattr(ForecastJob, "process", process_spy)
    forecast_streams.traffic_forecast_stream_restart(spark, sample_dir)
    assert pending_at_start == [(0, False), (0, True), (1, True)]


@pytest.mark.parametrize(
    "first, second, offsets",
    [("latest", "earliest", [1]), ("earliest", "latest", [0, 1])],
)
def test_checkpoint_overrides_reset_policy(spark, config, first, second, offsets):
    job = LandingJob(spark, config.output_folder)
    consumer = config.consumer
    for seconds_by_offset, reset in [({0: 0}, first), ({0: 0, 1: 0}, second)]:
        create_frames_at_times(spark, seconds_by_offset).write.parquet(
            consumer.address, mode="append"
        )
        landed_df = job.run_available(
            open_topic(spark, replace(consumer, reset=reset), job.folder)
        )
    assert collect_sorted_tuples(landed_df, "record_offset") == [
        (offset,) for offset in offsets
    ]


def test_late_record_shortens_inactivity_period(spark, folder):
    job = InactivityDetectionJob(spark, folder)
    rows = [(0, 0, 0, "a", None), (0, 1, 4000, "a", None), (0, 2, 4900, None, None)]
    job.process(make_flow_records(spark, rows), 0)
    assert collect_sorted_tuples(job.result()) == [("a", at(0), at(4000))]
    job.process(
        make_flow_records(spark, [(0, 3, 900, "a", ""), (0, 4, 4900.5, None, "")]), 1
    )
    assert collect_sorted_tuples(job.result()) == [
        ("a", at(900), at(4000)),
        ("a", at(4000), None),
    ]


def test_late_frame_does_not_overwrite_newer_forecast(spark, folder, model):
    job = monitors.LatestForecastJob(spark, folder, model)
    job.process(create_frames_at_times(spark, {0: 600, 1: 600}), 0)
    job.process(create_frames_at_times(spark, {2: 300}), 1)
    assert collect_sorted_tuples(job.result(), "sensor", "frame_no") == [("a", 1)]


def test_late_frame_merges_two_congestion_episodes(spark, folder, model):
    sensors_df = table(spark, "sensor string, capacity int", [("a", 50)])
    job = monitors.CongestionJob(spark, folder, model, sensors_df)
    job.process(create_frames_at_times(spark, {0: 0, 1: 1200}), 0)
    assert collect_sorted_tuples(job.result(), "forecasts") == [(1,), (1,)]
    job.process(create_frames_at_times(spark, {2: 600}), 1)
    assert collect_sorted_tuples(job.result(), "last_time", "forecasts") == [
        (START_SECONDS + 1200, 3)
    ]


def test_outcomes_reflect_report_updates_and_retractions(spark, folder, model):
    job = monitors.OutcomeJob(spark, folder, model)
    steps = [
        ({0: 0}, [("a", 1, 1, 80), ("a", 20, 2, 90)], [(0, 80)]),
        ({1: 5999.5}, [("a", 1, 3, 85)], [(0, 85), (1, 90)]),
        ({}, [("a", 1, 0, 70), ("a", 20, 4, None)], [(0, 85)]),
    ]
    for batch_id, (seconds_by_offset, reports, expected) in enumerate(steps):
        batch_df = job.combine(
            create_frames_at_times(spark, seconds_by_offset),
            make_sensor_reports(spark, reports),
        )
        job.process(batch_df, batch_id)
        job.process(batch_df, batch_id)
        assert collect_sorted_tuples(job.result(), "frame_no", "observed") == expected


def test_late_forecast_joins_latest_stored_report(spark, folder, model):
    job = monitors.OutcomeJob(spark, folder, model)
    steps = [
        ({}, [("a", 1, 1, 80), ("a", 2, 2, 90), ("a", 3, 3, None)]),
        ({}, [("a", 1, 5, 85), ("a", 2, 6, None)]),
        ({0: 0, 1: 299, 2: 300, 3: 600}, [("a", 1, 4, 99), ("a", 3, 7, 60)]),
    ]
    for batch_id, (seconds_by_offset, reports) in enumerate(steps):
        job.process(
            job.combine(
                create_frames_at_times(spark, seconds_by_offset),
                make_sensor_reports(spark, reports),
            ),
            batch_id,
        )
    assert collect_sorted_tuples(job.result(), "frame_no", "observed") == [
        (0, 85),
        (1, 85),
        (3, 60),
    ]


def test_outcome_plan_has_one_join_and_no_aggregation(
    spark, folder, model, monkeypatch
):
    job = monitors.OutcomeJob(spark, folder, model)
    plans = []
    job.process(
        job.combine(
            create_frames_at_times(spark, {0: 0}),
            make_sensor_reports(spark, [("a", 2, 1, 80)]),
        ),
        0,
    )
    monkeypatch.setattr(
        job.outcomes, "add", lambda df, _: plans.append(get_executed_plan(df))
    )
    job.process(
        job.combine(
            create_frames_at_times(spark, {1: 300}),
            make_sensor_reports(spark, [("a", 1, 2, 90)]),
        ),
        1,
    )
    assert [(plan.count("Join"), plan.count("Aggregate")) for plan in plans] == [(1, 0)]


def test_outcomes_look_up_history_only_for_late_rows(spark, folder, model, collected):
    job = monitors.OutcomeJob(spark, folder, model)
    collect_counts = []
    steps = [
        ({0: 0}, [("a", 1, 1, 80)]),
        ({1: 300}, [("a", 2, 2, 90)]),
        ({2: 600}, [("a", 1, 3, 85), ("a", 3, 4, 70)]),
    ]
    for batch_id, (seconds_by_offset, reports) in enumerate(steps):
        collected.clear()
        job.process(
            job.combine(
                create_frames_at_times(spark, seconds_by_offset),
                make_sensor_reports(spark, reports),
            ),
            batch_id,
        )
        collect_counts.append(len(collected))
    assert collect_counts == [0, 0, 1]
    assert collect_sorted_tuples(job.result(), "frame_no", "observed") == [
        (0, 85),
        (1, 90),
        (2, 70),
    ]


def test_outcomes_handle_nulls_duplicates_outlier_timestamps_and_empty_batches(
    spark, folder, model
):
    job = monitors.OutcomeJob(spark, folder, model)
    steps = [
        ({}, []),
        ({0: -START_SECONDS, 1: 0, 2: 10**11}, [(None, 1, 1, 60)]),
        ({}, [("a", 1, 2, 80), ("a", 1, 2, 80), (None, 1, 3, 70)]),
    ]
    for batch_id, (seconds_by_offset, reports) in enumerate(steps):
        job.process(
            job.combine(
                create_frames_at_times(spark, seconds_by_offset),
                make_sensor_reports(spark, reports),
            ),
            batch_id,
        )
    assert collect_sorted_tuples(job.result(), "frame_no", "observed") == [(1, 80)]


def test_rolling_forecasts_are_inserted_updated_and_deleted_across_midnight(
    spark, folder, model
):
    job = RollingForecastJob(spark, folder, model)
    steps = [
        ([("a", slot, slot, 50) for slot in range(14) if slot != 1], [(13, 50)]),
        ([("a", 1, 20, 50), ("a", 0, 21, 70)], [(11, 70), (12, 50), (13, 50)]),
        ([("a", 2, 22, -1)], []),
    ]
    for batch_id, (reports, expected) in enumerate(steps):
        job.process(make_sensor_reports(spark, reports), batch_id)
        oldest_flows_df = job.result().selectExpr("slot_end", "flows[0] AS oldest")
        assert collect_sorted_tuples(oldest_flows_df) == [
            (at(300 * slot), flow) for slot, flow in expected
        ]


def test_rolling_forecasts_do_not_shuffle_after_windowing(
    spark, folder, model, monkeypatch
):
    job = RollingForecastJob(spark, folder, model)
    plans = []
    monkeypatch.setattr(
        job.forecasts, "add", lambda df, _: plans.append(get_executed_plan(df))
    )
    job.process(
        make_sensor_reports(spark, [("a", slot, slot, 50) for slot in range(12)]), 0
    )
    job.process(make_sensor_reports(spark, [("a", 3, 20, 60), ("a", 12, 21, 50)]), 1)
    assert plans[0].count("Exchange") == 1 and "Join" not in plans[0]
    assert "Exchange" not in plans[1].partition("Window")[0]


def test_new_reports_rescore_only_affected_windows(spark, folder, model):
    job = RollingForecastJob(spark, folder, model)
    job.process(
        make_sensor_reports(spark, [("a", slot, slot, 50) for slot in range(1, 60)]), 0
    )
    job.process(
        make_sensor_reports(
            spark, [("a", slot, 100 + slot, 70) for slot in (0, 20, 35, 60)]
        ),
        1,
    )
    affected_slots = [11, *range(20, 32), *range(35, 47), 60]
    assert collect_sorted_tuples(job.forecasts.newest(), "slot_end") == [
        (at(300 * slot),) for slot in affected_slots
    ]
    assert job.result().count() == 50


def test_rolling_forecasts_handle_nulls_duplicates_and_empty_batches(
    spark, folder, model
):
    job = RollingForecastJob(spark, folder, model)
    full_hour_rows = [
        (sensor, slot, 10 + slot, 50) for sensor in ("a", None) for slot in range(12)
    ]
    unaligned_rows = [("a", slot + 0.5, 30 + slot, 60) for slot in range(12)]
    null_timestamp_df = make_sensor_reports(spark, full_hour_rows).withColumn(
        "slot_end", lit(None).cast("timestamp_ntz")
    )
    stale_or_invalid_rows = [
        ("a", 0, 0, None),
        ("a", 12, 50, None),
        ("a", 12.5, 51, -1),
    ]
    batches = [
        make_sensor_reports(spark, rows)
        for rows in ([], full_hour_rows * 2, [], unaligned_rows, stale_or_invalid_rows)
    ]
    for batch_id, batch_df in enumerate([null_timestamp_df, *batches]):
        job.process(batch_df, batch_id)
    assert collect_sorted_tuples(job.result(), "sensor", "slot_end", "flows") == [
        ("a", at(3300), [50] * 12),
        ("a", at(3450), [60] * 12),
    ]


def test_running_forecaster_reloads_fine_tuned_weights(
    spark, folder, model, sample_dir
):
    job = FineTuningJob(spark, folder, model)
    forecaster = Forecaster(spark, replace(model, weights=job.store.path))
    frame_df = table(spark, "flows array<double>", [([100.0] * 12,)])
    initial_forecast = forecaster(frame_df).first().forecast
    for _ in range(2):
        job.process(read_table(spark, sample_dir, "sensor_readings"), 0)
    assert ModelStore(spark, job.store.path).versions() == [0, 1]
    assert forecaster(frame_df).first().forecast != initial_forecast
    assert collect_sorted_tuples(job.result(), "version", "published") == [(1, True)]
