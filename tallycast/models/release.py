"""Evaluate a candidate network against the deployed model and release the better one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tallycast.config import ModelSettings
from tallycast.models import scoring
from tallycast.models.network import Network
from tallycast.models.weights import ModelStore, InferenceSettings
from tallycast.operators.outcomes import root_mean_square
from tallycast.sinks.tables import CopyOnWriteTable

LIVE = "live"
CANDIDATE = "candidate"
RELEASED = "released"


class ModelRelease:
    """Manages the ``live``, ``candidate`` and ``released`` stores and the ``decisions`` table.

    Each store holds a model of the same name along with its inference settings. A forecast job that
    uses the ``released`` model picks up every release with the correct scale and calibration.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.stores = {
            n: ModelStore(spark, f"{base_path}/{n}")
            for n in (LIVE, CANDIDATE, RELEASED)
        }
        self.decisions = CopyOnWriteTable(
            spark,
            f"{base_path}/decisions",
            "version bigint, examples bigint, live_rmse double, candidate_rmse double, "
            "released string",
        )

    def enter(self, name: str, network: Network, settings: InferenceSettings) -> None:
        self.stores[name].release(name, network, settings)

    def with_forecast(
        self, examples: DataFrame, name: str, output_col: str
    ) -> DataFrame:
        """Load the named model from its store and add its forecasts as ``output_col``."""
        model = self.stores[name].model(ModelSettings(self.stores[name].path, name))
        scored = scoring.forecast(
            examples, model.predictor, model.scale, model.calibration
        )
        return scored.select(*examples.columns, col("forecast").alias(output_col))

    def decide(self, predictions: DataFrame) -> str:
        """Release the candidate if its RMSE is strictly lower; otherwise re-release the live model.

        ``predictions`` must contain ``observed``, ``live_forecast`` and ``candidate_forecast``.
        """
        rmse_cols = (
            root_mean_square(col(f"{name}_forecast") - col("observed")).alias(
                f"{name}_rmse"
            )
            for name in (LIVE, CANDIDATE)
        )
        version = len(self.stores[RELEASED].versions())
        winner_col = when(
            col("candidate_rmse") < col("live_rmse"), CANDIDATE
        ).otherwise(LIVE)
        decision = predictions.agg(count("*").alias("examples"), *rmse_cols)
        decision = decision.withColumns(
            {"version": lit(version), "released": winner_col}
        )
        self.decisions.upsert(decision, decision.select("version"))
        winner = (
            self.decisions.read().filter(col("version") == version).first().released
        )
        self.enter(
            RELEASED,
            self.stores[winner].load(winner),
            self.stores[winner].usage(winner),
        )
        return winner
