"""Lightweight per-sensor baselines, used as benchmarks or fallbacks for the LSTM."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    get,
    hour,
    try_element_at,
    when,
)

from tallycast.functions.numbers import FLOWS_PER_FRAME
from tallycast.operators.readings import SLOT_KEY
from tallycast.operators.skew import lookup, with_size_stats


def fit_ridge(examples: DataFrame, l2_penalty: float = 1.0) -> DataFrame:
    """Fit a per-sensor ridge regression of ``observed`` on ``flows`` with an unpenalized intercept.

    Spark aggregates the sums and cross products, so each task shuffles one row per sensor
    regardless of the number of examples. Only the small linear system is solved in Python.
    """
    variables = [f"double(flows[{lag}])" for lag in range(FLOWS_PER_FRAME)] + [
        "double(observed)"
    ]
    sums = ", ".join(f"sum({variable})" for variable in variables)
    products = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(variables, 2)
    )
    moments = examples.groupBy("sensor").agg(
        F.count("*").alias("trained_on"),
        expr(f"array({sums})").alias("sums"),
        expr(f"array({products})").alias("products"),
    )

    @arrow_udf("array<double>")
    def solve(counts: pa.Array, sums: pa.Array, products: pa.Array) -> pa.Array:
        rows = zip(counts.to_pylist(), sums.to_numpy(False), products.to_numpy(False))
        return pa.array(
            [_solve_ridge(*row, l2_penalty) for row in rows], pa.list_(pa.float64())
        )

    return moments.withColumn(
        "solution", solve("trained_on", "sums", "products")
    ).select(
        "sensor",
        "trained_on",
        F.slice("solution", 1, FLOWS_PER_FRAME).alias("weights"),
        get("solution", FLOWS_PER_FRAME).alias("intercept"),
    )


def _solve_ridge(
    count: int, sums: np.ndarray, products: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Return the weights followed by the intercept, given moments with the label ordered last."""
    scatter = np.empty((len(sums), len(sums)))
    upper = np.triu_indices(len(sums))
    scatter[upper] = scatter.T[upper] = products
    scatter -= np.outer(sums, sums) / count
    system = scatter[:-1, :-1] + l2_penalty * np.eye(len(sums) - 1)
    # Rescale the features so an outlier in one lag cannot numerically dominate the others.
    scale = 1 / np.sqrt(np.abs(scatter.diagonal()[:-1]) + 1)
    weights = (
        scale
        * np.linalg.lstsq(system * np.outer(scale, scale), scale * scatter[:-1, -1])[0]
    )
    return np.append(weights, (sums[-1] - weights @ sums[:-1]) / count)


def apply_ridge(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Generate forecasts for examples whose sensor has a fitted model."""
    terms = " + ".join(
        f"weights[{lag}] * flows[{lag}]" for lag in range(FLOWS_PER_FRAME)
    )
    return lookup(examples, models, ["sensor"]).selectExpr(
        *SLOT_KEY, "observed", "trained_on", f"intercept + {terms} AS forecast"
    )


def fit_daily_profiles(valid_readings: DataFrame) -> DataFrame:
    """Compute each sensor's mean flow, overall and for each hour of the day that has readings."""
    hourly_totals = valid_readings.groupBy(
        "sensor", hour("slot_end").alias("hour")
    ).agg(F.sum("flow").alias("total"), F.count("*").alias("readings"))
    return hourly_totals.groupBy("sensor").agg(
        expr("map_from_entries(collect_list(struct(hour, total / readings)))").alias(
            "by_hour"
        ),
        expr("sum(total) / sum(readings)").alias("overall"),
    )


def apply_daily_profiles(valid_readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Forecast each reading using the most specific mean available, identified by ``basis``."""
    hourly_mean = try_element_at("by_hour", hour("slot_end"))
    basis = when(hourly_mean.isNotNull(), "hour").when(
        col("overall").isNotNull(), "sensor"
    )
    return lookup(valid_readings, with_size_stats(profiles), ["sensor"], "left").select(
        *SLOT_KEY,
        col("flow").alias("observed"),
        coalesce(hourly_mean, "overall").alias("forecast"),
        basis.otherwise("none").alias("basis"),
    )
