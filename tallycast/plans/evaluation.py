"""Jobs for evaluating forecast accuracy and detecting input drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycast.models import scoring
from tallycast.models.network import LAYOUTS
from tallycast.models.weights import load_networks
from tallycast.operators import outcomes, traffic
from tallycast.operators.readings import SLOT_KEY
from tallycast.plans import inputs
from tallycast.plans.inputs import FRAME_KEY
from tallycast.sources.tables import read_table
from tallycast.workspace import materialize


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast bias, MAE, RMSE and MAPE per sensor.

    These metrics show where the model shared by all roads fits poorly.
    """
    return outcomes.compute_error_metrics(
        inputs.compute_live_outcomes(spark, data_dir), ["sensor"]
    )


def calibration_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare errors before and after calibration for each calibration rule.

    The rules were tuned manually. A rule reduces accuracy if its ``mae`` exceeds its ``raw_mae``.
    """
    return outcomes.calibration_effect(inputs.compute_live_outcomes(spark, data_dir))


def fit_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the calibration gains by least squares.

    Returns one ``gain`` each for the low and high sides. If a gain's ``rmse`` is lower than
    ``current_rmse``, set that gain in the job's ``model.calibration``.
    """
    return outcomes.fit_calibration_gains(inputs.compute_live_outcomes(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each stored model with each input layout and return the error metrics.

    All models score the same frames in one pass, so results can be compared before a rollout.
    """
    networks = load_networks(read_table(spark, data_dir, "model_weights"))
    predictors = {
        (name, layout): network.predictor(layout)
        for name, network in networks.items()
        for layout in LAYOUTS
    }
    scored = scoring.forecast_with_predictors(
        inputs.read_labeled_frames(spark, data_dir), predictors
    )
    return outcomes.compute_error_metrics(
        outcomes.with_error(scored), ["model_name", "layout"]
    ).drop("mape")


def forecast_horizon_accuracy(
    spark: SparkSession, data_dir: str, *, steps: int = 6
) -> DataFrame:
    """Compute error metrics for each five-minute step of the forecast horizon."""
    network = inputs.load_live_network(spark, data_dir)
    frames = inputs.valid_frames(spark, data_dir, "sensor")
    forecasts = scoring.forecast_ahead(frames, network.sequence, steps)
    with_slots = outcomes.with_target_slot(forecasts, forecasts.step)
    projected = with_slots.select(*FRAME_KEY, *SLOT_KEY, "step", "forecast")
    joined = outcomes.join_observed(projected, inputs.good_readings(spark, data_dir))
    return outcomes.compute_error_metrics(outcomes.with_error(joined), ["step"])


def forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of absolute error by hour of day.

    A daily mean hides the larger errors at rush hour, when forecasts matter most.
    """
    return outcomes.hourly_error_percentiles(
        inputs.compute_live_outcomes(spark, data_dir), [50, 90, 99]
    )


def forecast_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose error is over three standard deviations from the rolling mean.

    The baseline is each sensor's previous six hours. An anomaly suggests a traffic incident or a
    sensor fault.
    """
    columns = (*FRAME_KEY, *SLOT_KEY, "observed", "forecast", "error")
    materialized = materialize(
        inputs.compute_live_outcomes(spark, data_dir).select(*columns)
    )
    return outcomes.detect_anomalies(materialized).drop("error")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval for each forecast in the test period.

    Bounds come from the 5th and 95th percentiles of earlier errors under the same calibration
    rule, because errors grow with traffic flow.
    """
    columns = (*FRAME_KEY, "slot_end", "observed", "raw", "forecast", "error")
    materialized = materialize(
        inputs.compute_live_outcomes(spark, data_dir).select(*columns)
    )
    intervals = outcomes.with_prediction_intervals(
        materialized, inputs.TEST_PERIOD_START
    )
    return intervals.select(
        *FRAME_KEY, "branch", "observed", "forecast", "band_low", "band_high"
    )


def forecast_sender_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecasts with each sensor's own estimates.

    This check does not depend on observed readings, so it can flag problems immediately.
    ``close_frames`` counts frames where the two differ by at most ten vehicles.
    """
    return traffic.compare_with_sensor_estimates(
        inputs.compute_live_forecasts(spark, data_dir, "sensor")
    )


def flow_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily model input statistics and day-over-day drift per sensor.

    The networks expect flows from 0 to 197. Many out-of-range frames or a drifting median indicate
    that the scale or model needs updating.
    """
    return traffic.compute_range_drift(
        inputs.valid_frames(spark, data_dir, "sensor", "logged_at")
    )
