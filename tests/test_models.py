import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, reverse

from tallycast.functions.calibration import DEFAULT_CALIBRATION, DEFAULT_SCALE
from tallycast.models import scoring, training, weights
from tallycast.models.network import Layer, ModelError, Network, dense
from tallycast.models.release import ModelRelease
from tallycast.plans import readings, readings_sql
from tallycast.sources.tables import read_table
from tests.compare import run_sql
from tests.rows import table, collect_sorted_tuples


@pytest.fixture
def stored(spark, sample_dir):
    return read_table(spark, sample_dir, "model_weights")


def test_lstm_cell_with_zero_weights_matches_closed_form():
    zeros = np.zeros((1, 4))
    cell = {
        "kernel": zeros,
        "recurrent": zeros,
        "bias": np.array([0, 0, math.atanh(0.5), 0]),
    }
    output = {"kernel": np.ones((1, 1)), "bias": np.zeros(1)}
    network = Network(
        [Layer("lstm", "sigmoid", cell), Layer("dense", "linear", output)]
    )
    expected = 0.5 * np.tanh(0.5 * (1 - 0.5 ** np.arange(1, 13)))
    np.testing.assert_allclose(network.sequence(np.ones((1, 12)))[0], expected)
    np.testing.assert_allclose(network.independent(np.ones((1, 12)))[0], expected[0])


def test_outputs_are_finite_for_extreme_flows(stored):
    inputs = np.array([[1e305] * 12, [-1e305, 1e305] * 6])
    for network in weights.load_networks(stored).values():
        assert np.isfinite(network.sequence(inputs)).all()


def test_identical_frames_get_identical_forecasts_across_partitions(spark, stored):
    frames_df = spark.range(12_345, numPartitions=2).union(spark.range(3))
    frames_df = frames_df.selectExpr("sequence(id % 50, id % 50 + 11) AS flows")
    for network in weights.load_networks(stored).values():
        assert scoring.forecast(frames_df, network.sequence).distinct().count() == 50


@pytest.mark.parametrize(
    "change, complaint",
    [
        (lambda df: df.where("model_name <> 'deep'"), "no model"),
        (lambda df: df.where("tensor <> 'recurrent'"), "shapes"),
        (lambda df: df.where("layer_no <> 1"), "shapes"),
        (lambda df: df.where("kind <> 'dense'"), "one output"),
        (lambda df: df.withColumn("shape", reverse("shape")), "shapes"),
        (
            lambda df: df.withColumn("weights", F.slice("weights", 1, 3)),
            "does not fill",
        ),
        (lambda df: df.withColumn("activation", lit("swish")), "unsupported"),
    ],
)
def test_rejects_missing_or_malformed_model(stored, change, complaint):
    with pytest.raises(ModelError, match=complaint):
        weights.load_network(change(stored), "deep")


def test_rejects_models_too_large_to_send_to_every_task(stored, monkeypatch):
    monkeypatch.setattr(weights, "MAX_WEIGHTS", 100)
    with pytest.raises(ModelError, match="at most 100"):
        weights.load_networks(stored)


def test_model_store_loads_exact_weights_of_latest_version(spark, folder, stored):
    networks = weights.load_networks(stored)
    store = weights.ModelStore(spark, f"{folder}/store")
    with pytest.raises(ModelError, match="no weights table"):
        store.load("main")
    store.publish("main", networks["live"], 9)
    store.publish("main", networks["deep"], 10)
    assert (
        training.flatten_weights(store.load("main"))
        == training.flatten_weights(networks["deep"])
    ).all()


def test_custom_predictor_receives_scaled_flows_and_must_return_twelve_outputs(spark):
    rows = [(True, list(range(109, 121))), (False, [None, math.nan])]
    frames_df = table(spark, "valid boolean, flows array<double>", rows).coalesce(1)
    scored_df = scoring.forecast(
        frames_df, lambda scaled: np.hstack([scaled, -scaled]), scale=0.5
    )
    assert collect_sorted_tuples(scored_df, "last_output", "raw", "forecast") == [
        (None,) * 3,
        (60, 120, 165),
    ]
    with pytest.raises(PythonException, match="at least 12 outputs"):
        scoring.forecast(frames_df, lambda scaled: scaled[:, :11]).collect()


def test_custom_predictor_receives_only_valid_frames(spark):
    rows = [(True, [2.0] * 3), (False, [0.0]), (True, [4.0] * 3)]
    frames_df = table(spark, "valid boolean, flows array<double>", rows).coalesce(1)
    scored_df = scoring.forecast(
        frames_df, lambda scaled: scaled / scaled.mean(), scale=1.0
    )
    assert collect_sorted_tuples(scored_df, "raw") == [(None,), (2 / 3,), (4 / 3,)]


@pytest.mark.parametrize("name", ["live", "deep", "compact"])
def test_gradient_matches_finite_differences(stored, name):
    head = [dense("relu", [[1, -1]], [0.1, 0.4]), dense("tanh", [[0.9], [-0.2]], [0])]
    network = Network(
        [*weights.load_network(stored, name).layers, *head * (name == "deep")]
    )
    rng = np.random.default_rng(1)
    inputs = rng.random((9, 12))
    observed = rng.random(9) * 200
    config = training.TrainingConfig(
        outlier_error=math.inf, calibration=DEFAULT_CALIBRATION
    )

    def loss(flat_weights):
        raw = (
            training.with_weights(network, flat_weights).sequence(inputs)[:, -1]
            / DEFAULT_SCALE
        )
        return (
            np.mean(
                ((DEFAULT_CALIBRATION.apply_to_array(raw) - observed) * DEFAULT_SCALE)
                ** 2
            )
            / 2
        )

    base_weights = training.flatten_weights(network)
    gradient = training.loss_gradient(network, config, inputs, observed)
    for step in rng.normal(0, 1e-7, (5, len(base_weights))):
        assert (
            loss(base_weights + step) - loss(base_weights - step)
        ) / 2 == pytest.approx(gradient @ step, 1e-5)


def test_training_is_independent_of_partitioning_and_parallelism(spark, monkeypatch):
    examples_df = spark.range(5000).selectExpr(
        "id",
        "array_repeat(id % 200, 12) AS flows",
        "if(id = 7, 2e9, id % 200) AS observed",
    )
    config = training.TrainingConfig(averagings=2, shard_size=2000)
    first = training.train(examples_df, training.init_network(), config)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    second = training.train(
        examples_df.repartition(3, "observed"), training.init_network(), config
    )
    assert (training.flatten_weights(first) == training.flatten_weights(second)).all()
    assert first.sequence(np.full((1, 12), 100 * DEFAULT_SCALE))[
        0, -1
    ] / DEFAULT_SCALE == pytest.approx(100, 0.1)


def test_trained_network_beats_persistence_baseline_on_held_out_days(
    spark, larger_sample_dir, folder
):
    forecasts = (
        readings.train_lstm(spark, larger_sample_dir, out_dir=folder)
        .toArrow()
        .to_pandas()
    )
    examples = run_sql(readings_sql.LEARNING_EXAMPLES, larger_sample_dir).to_pandas()
    joined = forecasts.merge(examples)
    baseline = np.stack(joined.flows)[:, -1]
    assert len(joined) == (~examples.for_training).sum() > 1000
    assert math.dist(joined.forecast, joined.observed) < 0.95 * math.dist(
        baseline, joined.observed
    )
    assert list(weights.load_networks(read_table(spark, folder, "model_weights"))) == [
        "trained"
    ]


def test_better_candidate_is_released_with_its_inference_settings(
    spark, larger_sample_dir, folder
):
    served_df = readings.retrain_and_release(spark, larger_sample_dir, out_dir=folder)
    examples = run_sql(readings_sql.LEARNING_EXAMPLES, larger_sample_dir).to_pandas()
    trial = served_df.where("phase = 'trial'").toArrow().to_pandas().merge(examples)
    error = math.dist(trial.candidate_forecast, trial.observed)
    assert error < 0.95 * math.dist(np.stack(trial.flows)[:, -1], trial.observed)

    release = ModelRelease(spark, folder)
    [decision] = release.decisions.read().collect()
    assert decision.candidate_rmse == pytest.approx(error / math.sqrt(len(trial)))
    assert (
        decision.released == "candidate"
        and decision.candidate_rmse < decision.live_rmse
    )
    assert release.stores["released"].usage("released") == weights.InferenceSettings(
        DEFAULT_SCALE, calibrated=False
    )
