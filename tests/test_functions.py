import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, struct

from tallycast.functions import clock, numbers, text
from tallycast.functions.calibration import DEFAULT_CALIBRATION, UNCALIBRATED
from tests.rows import apply_column_function

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def test_split_words_keeps_only_leading_and_inner_empty_tokens(spark):
    cases = {
        "a b a": ["a", "b", "a"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a b  ": ["a", "b"],
        "": [""],
        "   ": None,
        None: None,
        "a\tb\nc": ["a\tb\nc"],
        "A a a,": ["A", "a", "a,"],
        "a \n": ["a", "\n"],
    }
    assert apply_column_function(spark, text.split_words, "string", cases) == list(
        cases.values()
    )


@hypothesis_settings
@given(st.lists(st.binary(max_size=8), min_size=50))
def test_decode_text_replaces_malformed_sequences_like_python(spark, payloads):
    expected = [payload.decode(errors="replace") for payload in payloads]
    assert (
        apply_column_function(spark, text.decode_text, "binary", payloads) == expected
    )


@pytest.mark.parametrize("generated_code", [True, False])
def test_parse_numbers_returns_null_for_non_numeric_fields(
    spark, settings, generated_code
):
    if not generated_code:
        settings({"spark.sql.codegen.wholeStage": "false"})
        settings({"spark.sql.codegen.factoryMode": "NO_CODEGEN"})
    cases = {
        "1;2.5;1e3": [1.0, 2.5, 1000.0],
        ";1;;2;": [1.0, 2.0],
        "": [],
        None: [],
        "1; ;2": [1.0, None, 2.0],
        "abc;1,5;1_000;٣": [None] * 4,
        " 2.5 ;3\n;+5;.5;5.;007;-Infinity": [2.5, 3.0, 5.0, 0.5, 5.0, 7.0, -math.inf],
    }
    assert apply_column_function(spark, numbers.parse_numbers, "string", cases) == list(
        cases.values()
    )


def test_numeric_checks_handle_null_nan_and_infinity(spark):
    non_finite_values = [None, math.nan, math.inf, -math.inf]
    assert (
        apply_column_function(
            spark, numbers.is_finite, "double", [-1e308, *non_finite_values]
        )
        == [True] + [False] * 4
    )
    arrays = [[1.0, number] for number in (-1e308, *non_finite_values)]
    assert (
        apply_column_function(spark, numbers.all_finite, "array<double>", arrays)
        == [True] + [False] * 4
    )
    arrays = [[0.0, None], [-0.0, None], [0.0, math.nan], []]
    assert apply_column_function(
        spark, numbers.has_non_number, "array<double>", arrays
    ) == [1, 1, 0, 0]


def test_format_number_uses_shortest_round_trip_representation(spark):
    expected = [
        "100.0",
        "-0.0",
        "0.001",
        "4.0E-4",
        "9999999.0",
        "1.0E7",
        "1.7040672E9",
        "2.0E23",
    ]
    assert (
        apply_column_function(
            spark, numbers.format_number, "double", map(float, expected)
        )
        == expected
    )


def test_forecast_message_has_forecast_as_13th_field(spark):
    def format_message(flows):
        return numbers.format_forecast_message(flows, lit(165.0), lit(1704067200.0))

    assert apply_column_function(
        spark, format_message, "array<double>", [list(range(1, 13))]
    ) == ["1.0;2.0;3.0;4.0;5.0;6.0;7.0;8.0;9.0;10.0;11.0;12.0;165.0;1.7040672E9"]
    with pytest.raises(PySparkException, match="missing number"):
        apply_column_function(
            spark, format_message, "array<double>", [[1.0] * 11 + [None]]
        )


def test_calibration_scales_both_tails_and_subtracts_offset_in_top_range(spark):
    raw = [0, 40, 50, 81, 82, 100, 101, 120, 192, 193, 200]
    expected = [-102.5, -12.5, 10, 79.75, 82, 100, 103.25, 165, 399, 382.25, 405]
    assert apply_column_function(
        spark, DEFAULT_CALIBRATION.apply, "double", [*raw, None]
    ) == [*expected, None]
    assert DEFAULT_CALIBRATION.apply_to_array(np.array(raw, float)).tolist() == expected
    assert UNCALIBRATED.apply_to_array(np.array(raw, float)).tolist() == raw
    branches = apply_column_function(
        spark, DEFAULT_CALIBRATION.branch, "double", [81, 82, 100, 192, 193]
    )
    assert branches == ["low", "middle", "middle", "high", "top"]


@hypothesis_settings
@given(
    st.lists(st.datetimes(datetime(2, 1, 1)), min_size=20),
    st.sampled_from([1, 7, 86400]),
)
def test_intervals_align_to_unix_epoch_regardless_of_time_zone(
    spark, timestamps, seconds
):
    timestamps += [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30),
    ]
    interval = timedelta(seconds=seconds)
    microsecond = timedelta(microseconds=1)

    def get_interval_start_and_micros(ts):
        return struct(clock.interval_start(ts, seconds), clock.epoch_micros(ts))

    assert apply_column_function(
        spark, get_interval_start_and_micros, "timestamp_ntz", timestamps
    ) == [
        (ts - (ts - clock.EPOCH) % interval, (ts - clock.EPOCH) // microsecond)
        for ts in timestamps
    ]
