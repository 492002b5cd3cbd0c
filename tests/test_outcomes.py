import random
import statistics

import pytest

from tallycast.functions.numbers import frame_fields, parse_numbers
from tallycast.operators import outcomes, readings
from tests.rows import START_SECONDS, at, table, collect_sorted_tuples


def test_forecast_targets_first_slot_ending_after_frame_time(spark):
    times = [START_SECONDS - 0.001, START_SECONDS, START_SECONDS + 299.9, 1e300]
    rows = [("a", float(time)) for time in times] + [(None, 0.0)]
    result_df = outcomes.with_target_slot(
        table(spark, "sensor string, frame_time double", rows)
    )
    assert collect_sorted_tuples(result_df, "slot_end") == [
        (at(0),),
        (at(300),),
        (at(300),),
    ]


def test_anomaly_scores_match_reference_with_counter_stuck_at_extreme_value(spark):
    rng, rows = random.Random(5), []
    for slot in range(330):
        level = -2e9 if 100 <= slot < 220 else 0
        for _ in range(rng.choice([0, 1, 1, 4])):
            rows.append((len(rows), slot, level + rng.gauss(0, 5)))
    expected = {}
    for row_id, slot, error in rows:
        history = [
            past_error
            for _, past_slot, past_error in rows
            if slot - 72 <= past_slot < slot
        ]
        if len(history) >= 12:
            expected[row_id] = (error - statistics.mean(history)) / statistics.stdev(
                history
            )

    schema = "number int, sensor string, slot_end timestamp_ntz, error double"
    errors_df = table(
        spark, schema, [(n, "a", at(300 * slot), error) for n, slot, error in rows]
    )
    scores = dict(
        collect_sorted_tuples(
            outcomes.detect_anomalies(errors_df, threshold=0), "number", "score"
        )
    )
    assert scores == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_reading_windows_span_block_boundaries(spark):
    rng = random.Random(6)
    slots = {slot for slot in range(2500) if rng.random() < 0.97}
    schema = "sensor string, slot_end timestamp_ntz, flow int"
    readings_df = table(spark, schema, [("a", at(300 * slot), slot) for slot in slots])
    windows = [list(range(slot - 11, slot + 1)) for slot in sorted(slots)]
    assert collect_sorted_tuples(readings.windows(readings_df), "flows") == [
        (w,) for w in windows if slots >= set(w)
    ]


def test_window_round_trips_through_message_to_frame(spark):
    schema = "sensor string, slot_end timestamp_ntz, flows array<int>"
    messages_df = readings.windows_to_messages(
        table(spark, schema, [("a", at(0.5), list(range(12)))])
    )
    parsed_df = messages_df.select(*frame_fields(parse_numbers(messages_df.message)))
    assert collect_sorted_tuples(parsed_df) == [(list(range(12)), 0, START_SECONDS)]
