"""Batch inference on the ``flows`` column of frames, using Arrow UDFs on the executors.

A predictor is any picklable function that maps an array of scaled flows, one frame per row, to an
array with at least as many outputs per row. The unscaled output for the latest flow is the ``raw``
forecast. Predictors never receive null or placeholder frames, and returning too few outputs fails
the job. If a predictor sets ``ignores_history``, forecasting passes it only the latest flow.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, get, lit, posexplode, when

from tallycast.functions.calibration import (
    DEFAULT_CALIBRATION,
    DEFAULT_SCALE,
    Calibration,
)
from tallycast.models.network import ModelError

Predictor = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Model:
    """A predictor with its input scale and output calibration."""

    predictor: Predictor
    scale: float = DEFAULT_SCALE
    calibration: Calibration = DEFAULT_CALIBRATION


def persistence(scaled: np.ndarray) -> np.ndarray:
    """Predict that each flow stays unchanged (persistence baseline)."""
    return scaled


def smoothing(scaled: np.ndarray) -> np.ndarray:
    """Predict by exponential smoothing with a factor of 0.5, starting from the oldest flow."""
    outputs = scaled.copy()
    for t in range(1, scaled.shape[1]):
        outputs[:, t] = (scaled[:, t] + outputs[:, t - 1]) / 2
    return outputs


def to_flow_matrix(flows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list column of flows to a matrix with one row per frame, skipping null lists."""
    values = np.asarray(pc.list_flatten(flows), float)
    num_frames = len(flows) - flows.null_count
    return values.reshape(num_frames, -1 if num_frames else 1)


def _columns_to_list_array(columns: list[np.ndarray]) -> pa.Array:
    values = np.column_stack(columns).ravel()
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, len(columns)), values)


def _predict_outputs(predictor: Predictor, scaled: np.ndarray) -> np.ndarray:
    """Return the predictor's output for each flow of each frame."""
    num_frames, lag = scaled.shape
    if not num_frames:
        return scaled
    outputs = np.asarray(predictor(scaled), dtype=float)
    if outputs.shape[:1] != (num_frames,) or outputs[0].size < lag:
        raise ModelError(
            f"a predictor must give at least {lag} outputs per frame, "
            f"but gave the shape {outputs.shape} for {num_frames} frames"
        )
    return outputs.reshape(num_frames, -1)[:, :lag]


def _predict_last_output(predictor: Predictor, scaled: np.ndarray) -> np.ndarray:
    inputs = scaled[:, -1:] if getattr(predictor, "ignores_history", False) else scaled
    return _predict_outputs(predictor, inputs)[:, -1]


def _if_valid(frames: DataFrame, value: Column) -> Column:
    return when(col("valid"), value) if "valid" in frames.columns else value


def _valid_flows(frames: DataFrame) -> Column:
    return _if_valid(frames, col("flows"))


def _with_forecast(
    frames: DataFrame, last_output: Column, scale: float, calibration: Calibration
) -> DataFrame:
    return (
        frames.withColumn("last_output", _if_valid(frames, last_output))
        .withColumn("raw", col("last_output") / scale)
        .withColumn("forecast", calibration.apply(col("raw")))
    )


def forecast(
    frames: DataFrame,
    predictor: Predictor,
    scale: float = DEFAULT_SCALE,
    calibration: Calibration = DEFAULT_CALIBRATION,
) -> DataFrame:
    """Add ``last_output``, ``raw`` and the calibrated ``forecast`` to frames of finite flows.

    These columns are null for frames where ``valid`` is false.
    """

    @arrow_udf("double")
    def last_output_udf(flows: pa.Array) -> pa.Array:
        outputs = np.zeros(len(flows))
        outputs[np.asarray(flows.is_valid())] = _predict_last_output(
            predictor, to_flow_matrix(flows) * scale
        )
        return pa.array(outputs)

    return _with_forecast(
        frames, last_output_udf(_valid_flows(frames)), scale, calibration
    )


def forecast_by_model(frames: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add ``raw`` and ``forecast``, selecting each frame's model by its ``model_name``."""

    @arrow_udf("double")
    def raw_forecast_udf(flows: pa.Array, model_names: pa.Array) -> pa.Array:
        raw = np.zeros(len(flows))
        for name in model_names.unique().to_pylist():
            model = models[name]
            mask = pc.and_(pc.equal(model_names, name), flows.is_valid())
            scaled = to_flow_matrix(flows.filter(mask)) * model.scale
            raw[np.asarray(mask)] = (
                _predict_last_output(model.predictor, scaled) / model.scale
            )
        return pa.array(raw)

    calibrated = (
        when(col("model_name") == name, model.calibration.apply(col("raw")))
        for name, model in models.items()
    )
    scored = frames.withColumn(
        "raw", _if_valid(frames, raw_forecast_udf(_valid_flows(frames), "model_name"))
    )
    return scored.withColumn("forecast", coalesce(*calibrated))


def forecast_with_predictors(
    frames: DataFrame,
    predictors: Mapping[tuple[str, str], Predictor],
    scale: float = DEFAULT_SCALE,
    calibration: Calibration = DEFAULT_CALIBRATION,
) -> DataFrame:
    """Return one forecast per frame and predictor, labelled with ``model_name`` and ``layout``."""

    @arrow_udf("array<double>")
    def last_outputs_udf(flows: pa.Array) -> pa.Array:
        matrix = to_flow_matrix(flows)
        return _columns_to_list_array(
            [
                _predict_last_output(predictor, matrix * scale)
                for predictor in predictors.values()
            ]
        )

    model_names, layouts = (lit(list(labels)) for labels in zip(*predictors))
    exploded_outputs = posexplode(last_outputs_udf("flows")).alias(
        "_index", "last_output"
    )
    labelled = frames.select("*", exploded_outputs).withColumns(
        {"model_name": get(model_names, "_index"), "layout": get(layouts, "_index")}
    )
    return _with_forecast(
        labelled.drop("_index"), col("last_output"), scale, calibration
    )


def unscaled_outputs(
    flows: Column, predictor: Predictor, scale: float = DEFAULT_SCALE
) -> Column:
    """Return all outputs as vehicle counts, showing how the estimate changes with each flow."""

    @arrow_udf("array<double>")
    def unscaled_outputs_udf(batch: pa.Array) -> pa.Array:
        return _columns_to_list_array(
            list(_predict_outputs(predictor, to_flow_matrix(batch) * scale).T / scale)
        )

    return unscaled_outputs_udf(flows)


def forecast_ahead(
    frames: DataFrame,
    predictor: Predictor,
    horizon: int,
    scale: float = DEFAULT_SCALE,
    calibration: Calibration = DEFAULT_CALIBRATION,
) -> DataFrame:
    """Return one ``forecast`` per frame and ``step``, feeding each back as the latest flow."""

    @arrow_udf("array<double>")
    def recursive_forecast_udf(flows: pa.Array) -> pa.Array:
        window, forecasts = to_flow_matrix(flows), []
        for _ in range(horizon):
            forecasts.append(
                calibration.apply_to_array(
                    _predict_last_output(predictor, window * scale) / scale
                )
            )
            window = np.column_stack([window[:, 1:], forecasts[-1]])
        return _columns_to_list_array(forecasts)

    exploded = frames.select(
        "*", posexplode(recursive_forecast_udf("flows")).alias("step", "forecast")
    )
    return exploded.withColumn("step", col("step") + 1)
