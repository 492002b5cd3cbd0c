"""Check every built-in job against its reference SQL or its guaranteed bounds."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from tallycast.operators import skew
from tallycast.plans import (
    evaluation_sql,
    forecast_streams_sql,
    forecasts_sql,
    queue_checks_sql,
    readings_sql,
    word_streams_sql,
    words_sql,
)
from tallycast.plans.catalog import PLANS
from tests.compare import assert_same_rows, run_sql

SQL_PLANS = {
    name: sql
    for name, plan in PLANS.items()
    if (
        sql := getattr(
            importlib.import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}


class ConcurrentPlanRunner:
    """Run plans concurrently on the same tables, since each mostly waits on small tasks."""

    def __init__(self, session, data_dir, names, pool):
        self.data_dir = data_dir

        def run_plan(name):
            return PLANS[name](session, data_dir).toArrow()

        self._results = {name: pool.submit(run_plan, name) for name in names}

    def __getitem__(self, name):
        return self._results[name].result()

    def sql(self, sql):
        return run_sql(sql, self.data_dir)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def run(request, spark):
    """Yield a plan runner. For "awkward" data, force the large-input paths: salted joins and nested blocks."""
    tests = (item for item in request.session.items if "run" in item.fixturenames)
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    session = spark.newSession()
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        if request.param == "awkward":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
            patch.setattr(skew, "MODEST_INPUT_BYTES", -1)
        yield ConcurrentPlanRunner(
            session, request.getfixturevalue(f"{request.param}_dir"), names, pool
        )
        pool.shutdown(cancel_futures=True)


def parametrize_plans(*names):
    return pytest.mark.parametrize("name", names)


def parse_message_values(message):
    return [float(field) for field in message.split(";")]


@parametrize_plans(*SQL_PLANS)
def test_matches_reference_sql(run, name):
    assert_same_rows(run[name], run.sql(SQL_PLANS[name]))


@parametrize_plans("traffic_forecast_stream")
def test_streamed_forecasts_include_output_message(run, name):
    expected = run.sql(forecast_streams_sql.TRAFFIC_FORECAST_STREAM_RESTART)
    assert_same_rows(run[name].drop_columns(["actual", "message"]), expected)
    for row in run[name].to_pylist():
        assert row["actual"] == row["flows"][-1]
        assert parse_message_values(row["message"]) == [
            *row["flows"],
            row["forecast"],
            row["frame_time"],
        ]


@parametrize_plans("forecast_messages")
def test_published_messages_use_shortest_number_format(run, name):
    expected = run.sql(forecasts_sql.FORECAST_MESSAGE_PARTS)
    assert_same_rows(run[name].drop_columns("message"), expected)


@parametrize_plans("traffic_forecast_live_topics", "kafka_sink_records")
def test_output_topic_gets_one_message_per_forecast(run, name):
    published = sorted(
        message.rsplit(";", 2)[::2] for message in run[name].columns[-1].to_pylist()
    )
    expected = run.sql(forecasts_sql.FORECAST_MESSAGE_PARTS).to_pylist()
    assert published == sorted(
        [row["flows_text"], row["time_text"]] for row in expected
    )


@parametrize_plans("unscale_forecast")
def test_last_of_twelve_unscaled_outputs_equals_raw_forecast(run, name):
    expected = run.sql(forecasts_sql.LSTM_SCORE).drop_columns("last_output")
    assert_same_rows(run[name].drop_columns("unscaled"), expected)
    assert all(row["unscaled"][11:] == [row["raw"]] for row in run[name].to_pylist())


@parametrize_plans("distinct_words_approx")
def test_vocabulary_estimates_are_within_five_percent(run, name):
    expected = run.sql(words_sql.EXACT_VOCABULARY_SIZES).to_pandas()
    joined = (
        run[name]
        .to_pandas()
        .merge(expected, "outer", ["topic", "channel", "period", "words"])
    )
    abs_error = (joined.distinct_words_x - joined.distinct_words_y).abs()
    assert (abs_error <= 0.05 * joined.distinct_words_y).all()


@parametrize_plans("frequent_words_approx_stream")
def test_frequent_word_estimates_are_within_error_bounds(run, name):
    count_rows = run.sql(word_streams_sql.WORD_TOTALS_UPSERT).to_pylist()
    exact_counts = {row["word"]: row["n"] for row in count_rows}
    total = sum(exact_counts.values())
    reported = run[name].to_pylist()
    assert {word for word in exact_counts if exact_counts[word] >= total / 200} <= {
        row["word"] for row in reported
    }
    for row in reported:
        assert row["total"] == total
        assert exact_counts[row["word"]] >= total / 400
        assert abs(row["estimate"] - exact_counts[row["word"]]) <= total / 1000


@pytest.mark.parametrize(
    "name, values_sql",
    [
        ("queue_delay_quantiles", queue_checks_sql.DELIVERY_DELAYS),
        ("forecast_error_quantiles", evaluation_sql.ABSOLUTE_ERRORS_BY_HOUR),
    ],
    ids=["delays", "errors"],
)
def test_percentile_ranks_are_within_tolerance(run, name, values_sql):
    groups = {}
    for *key, value in zip(*run.sql(values_sql).to_pydict().values()):
        groups.setdefault(tuple(key), []).append(value)
    assert run[name].num_rows == 3 * len(groups)
    for *key, percent, count, estimate in zip(*run[name].to_pydict().values()):
        values = np.array(groups[tuple(key)])
        assert count == len(values)
        assert 100 * np.mean(values <= estimate + 1e-9) >= percent - 0.5
        assert 100 * np.mean(values < estimate - 1e-9) <= percent + 0.5


@parametrize_plans("train_linear_per_sensor")
def test_linear_models_match_direct_least_squares_fit(run, name):
    examples = run.sql(readings_sql.LEARNING_EXAMPLES).to_pandas()
    actual = run[name].to_pandas().set_index(["sensor", "slot_end"])
    checked_count = 0
    for _, rows in examples.groupby("sensor"):
        train_mask = rows.for_training.to_numpy()
        if not train_mask.any():
            continue
        inputs = np.column_stack([np.stack(rows.flows), np.ones(len(rows))])
        ridge_matrix = np.vstack([inputs[train_mask], np.eye(12, 13)])
        weights = np.linalg.lstsq(
            ridge_matrix, np.append(rows.observed[train_mask], np.zeros(12))
        )[0]
        forecasts = rows[~train_mask].join(
            actual, ["sensor", "slot_end"], rsuffix="_echoed"
        )
        np.testing.assert_allclose(
            forecasts.forecast, inputs[~train_mask] @ weights, 1e-7, 1e-7
        )
        assert (forecasts.trained_on == train_mask.sum()).all()
        assert (forecasts.observed == forecasts.observed_echoed).all()
        checked_count += len(forecasts)
    assert checked_count == len(actual) > 0


@parametrize_plans("train_lstm")
def test_trained_network_forecasts_every_held_out_example(run, name):
    held_out_sql = f"FROM ({readings_sql.LEARNING_EXAMPLES}) WHERE NOT for_training"
    columns = ["sensor", "slot_end", "observed"]
    assert_same_rows(run[name].select(columns), run.sql(held_out_sql).select(columns))
    assert np.isfinite(run[name]["forecast"]).all()


@parametrize_plans("retrain_and_release")
def test_serves_model_with_lower_trial_error(run, name):
    expected = run.sql(readings_sql.EXAMPLES_FOR_RELEASE).drop_columns("newest")
    assert_same_rows(run[name].select(expected.column_names), expected)
    rows = run[name].to_pandas()
    trial = rows[rows.phase == "trial"]
    live_mse, candidate_mse = (
        ((forecasts - trial.observed) ** 2).mean()
        for forecasts in (trial.live_forecast, trial.candidate_forecast)
    )
    best_model = "candidate" if candidate_mse < live_mse else "live"
    assert (rows.released == best_model).all() and rows.forecast.equals(
        rows[f"{best_model}_forecast"]
    )


@parametrize_plans("lstm_online_update_stream")
def test_online_update_publishes_only_when_held_out_rmse_improves(run, name):
    trials = run[name].to_pandas()
    assert (trials.published == (trials.rmse_after < trials.rmse_before)).all()
    assert trials.published.any()


def test_empty_input_produces_empty_output(spark, empty_dir):
    with ThreadPoolExecutor(6) as pool:
        counts = pool.map(lambda plan: plan(spark, empty_dir).count(), PLANS.values())
    assert dict(zip(PLANS, counts)) == dict.fromkeys(PLANS, 0)
