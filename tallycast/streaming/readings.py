"""Streaming jobs over sensor reports, including late arrivals, corrections and retractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallycast.config import ModelSettings
from tallycast.functions import clock
from tallycast.functions.numbers import FLOWS_PER_FRAME, has_non_number
from tallycast.models import scoring
from tallycast.models.network import Network
from tallycast.models.training import TrainingConfig, train
from tallycast.models.weights import ModelStore
from tallycast.operators import outcomes, readings
from tallycast.operators.readings import SLOT_KEY, SLOT_SECONDS
from tallycast.operators.skew import lookup
from tallycast.sinks.changes import MergeOnReadTable, OrderRange, UpsertTable
from tallycast.sinks.tables import BatchLog
from tallycast.sources.tables import SCHEMAS
from tallycast.streaming.forecast import Forecaster
from tallycast.streaming.job import StreamJob
from tallycast.workspace import cached


class ReadingsTable(MergeOnReadTable):
    """Stores the current report for each sensor and slot."""

    def __init__(self, spark: SparkSession, path: str):
        schema = SCHEMAS["sensor_readings"]
        super().__init__(
            spark, path, schema, readings.current_readings, readings.slot_index()
        )

    def apply(self, reports_df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert reports and return their slot keys. Older reports never overwrite newer ones."""
        self.add(readings.current_readings(reports_df), version)
        return self.newest().select(*SLOT_KEY)

    def around(
        self, slots_df: DataFrame, margin: int = 0, extent: OrderRange | None = None
    ) -> DataFrame:
        """Return each sensor's readings for clock hours within ``margin`` slots of ``slots_df``."""
        slots_per_hour = clock.HOUR // SLOT_SECONDS
        slot_index = self.order
        hours = sequence(
            floor((slot_index - margin) / slots_per_hour),
            floor((slot_index + margin) / slots_per_hour),
        )
        sensor_hours_df = slots_df.select(
            "sensor", explode(hours).alias("hour")
        ).distinct()
        nearby_df = self.near(slots_df, margin, extent=extent).withColumn(
            "hour", floor(slot_index / slots_per_hour)
        )
        return self.combine(
            lookup(
                nearby_df,
                sensor_hours_df,
                sensor_hours_df.columns,
                "left_semi",
                salts=1,
            )
        )


class ReadingsJob(StreamJob):
    """Maintains the table of current readings."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = ReadingsTable(spark, f"{folder}/readings")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        return readings.with_valid_flag(self.readings.read())


class RollingForecastJob(StreamJob):
    """Maintains a forecast for every gap-free one-hour window of readings.

    A report affects the windows that end up to 55 minutes after its slot, and only those are
    rescored. A window that now has a gap is stored without a forecast, which acts as a tombstone.
    """

    def __init__(self, spark: SparkSession, folder: str, model: ModelSettings):
        super().__init__(spark, folder)
        self.forecaster = Forecaster(spark, model)
        self.readings = ReadingsTable(spark, f"{folder}/readings")
        schema = "sensor string, slot_end timestamp_ntz, flows array<double>, forecast double"
        self.forecasts = UpsertTable(
            spark, f"{folder}/forecasts", schema, SLOT_KEY, readings.slot_index()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.apply(batch_df, batch_id)
        windows_df = readings.windows(
            self._reported_and_near(batch_id), holding=col("reported")
        )
        scored_df = self.forecaster(
            windows_df.withColumn("valid", ~has_non_number(col("flows")))
        )
        self.forecasts.add(
            scored_df.withColumn("flows", expr("if(valid, flows, NULL)")), batch_id
        )

    def _reported_and_near(self, batch_id: int) -> DataFrame:
        """Return the micro-batch's slots, flagged as ``reported``, plus nearby valid readings.

        Reported slots without a valid reading have a null flow. Slots outside the range of
        earlier micro-batches cannot have another report, so they skip the join.
        """
        table = self.readings
        reported_flag = lit(True).alias("reported")
        previous_range = table.extent(before=batch_id)
        scan_range = table.newest_extent().overlap(previous_range, FLOWS_PER_FRAME - 1)
        slots_df = table.newest(scan_range).select(*SLOT_KEY, reported_flag)
        in_previous_range = table.order.between(*previous_range)
        nearby_df = readings.good_readings(
            table.around(slots_df, FLOWS_PER_FRAME - 1, scan_range).filter(
                in_previous_range
            )
        )
        updated_df = nearby_df.join(
            slots_df.filter(in_previous_range), ["slot_end", "sensor"], "full"
        )
        new_df = readings.with_valid_flag(
            table.newest().filter(~in_previous_range)
        ).select(*SLOT_KEY, expr("if(good, flow, NULL) AS flow"), reported_flag)
        return updated_df.unionByName(new_df).filter("sensor IS NOT NULL")

    def result(self) -> DataFrame:
        return self.forecasts.read().filter("flows IS NOT NULL")


class FineTuningJob(StreamJob):
    """Continuously fine-tunes a deployed model on examples completed by incoming reports.

    A fifth of each micro-batch's examples is held out, and the tuned weights are published only if
    their holdout RMSE is lower than the current model's. Training optimizes the calibrated forecast,
    so a forecast job that loads its weights from ``store.path`` can use each version directly.
    """

    def __init__(self, spark: SparkSession, folder: str, model: ModelSettings):
        super().__init__(spark, folder)
        deployed_store = ModelStore(spark, model.weights)
        self.name = model.name
        self.usage = deployed_store.usage(model.name)
        deployed_model = deployed_store.model(model)
        self.training = TrainingConfig(
            averagings=1,
            learning_rate=0.002,
            scale=deployed_model.scale,
            calibration=deployed_model.calibration,
        )
        self.readings = ReadingsTable(spark, f"{folder}/readings")
        self.store = ModelStore(spark, f"{folder}/weights")
        if not self.store.versions():
            self.store.publish(self.name, deployed_store.load(self.name), 0, self.usage)
        self.trials = BatchLog(
            spark,
            f"{folder}/trials",
            "version bigint, trained_on bigint, held_out bigint, rmse_before double, "
            "rmse_after double, published boolean",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version in self.store.versions():
            return
        reported_slots_df = self.readings.apply(batch_df, batch_id)
        valid_df = readings.good_readings(
            self.readings.around(reported_slots_df, FLOWS_PER_FRAME)
        )
        examples_df = readings.examples(valid_df).join(
            reported_slots_df, list(SLOT_KEY), "left_semi"
        )
        is_holdout = pmod(xxhash64(*SLOT_KEY), lit(5)) == 0

        with cached(examples_df):
            current_model = self.store.load(self.name)
            tuned_model = train(
                examples_df.filter(~is_holdout), current_model, self.training
            )
            trial_df = (
                self._compare(
                    examples_df.filter(is_holdout), current_model, tuned_model
                )
                .withColumn("version", lit(version))
                .withColumn(
                    "trained_on", examples_df.agg(count_if(~is_holdout)).scalar()
                )
            )
            self.trials.write(trial_df, batch_id)
        if self.trials.read_batch(batch_id).first().published:
            self.store.publish(self.name, tuned_model, version, self.usage)

    def _compare(
        self, examples_df: DataFrame, current_model: Network, tuned_model: Network
    ) -> DataFrame:
        predictors = {
            ("before", "sequence"): current_model.sequence,
            ("after", "sequence"): tuned_model.sequence,
        }
        config = self.training
        scored_df = scoring.forecast_with_predictors(
            examples_df, predictors, config.scale, config.calibration
        )
        error_before, error_after = (
            when(col("model_name") == name, col("error")) for name, _ in predictors
        )
        metrics_df = outcomes.with_error(scored_df).agg(
            count(error_before).alias("held_out"),
            outcomes.root_mean_square(error_before).alias("rmse_before"),
            outcomes.root_mean_square(error_after).alias("rmse_after"),
        )
        return metrics_df.selectExpr(
            "*", "(rmse_after < rmse_before) IS TRUE AS published"
        )

    def result(self) -> DataFrame:
        return self.trials.read()
