"""Storage of networks in a weights table, one row per tensor."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, greatest, lit

from tallycast import files
from tallycast.config import ModelSettings
from tallycast.functions.calibration import UNCALIBRATED
from tallycast.models.network import Layer, ModelError, Network
from tallycast.models.scoring import Model
from tallycast.sources.tables import SCHEMAS

# Every scoring task gets a copy of the models, so their total size is capped at 128 MB.
MAX_WEIGHTS = 1 << 24
_USAGE_FILE = "_usage.json"


def load_networks(weights: DataFrame) -> dict[str, Network]:
    """Load all networks in a weights table, keyed by name, validating their size and shapes."""
    num_weights = (
        weights.agg(F.sum(greatest(array_size("weights"), lit(1)))).first()[0] or 0
    )
    if num_weights > MAX_WEIGHTS:
        raise ModelError(
            f"the models have {num_weights} weights, and at most {MAX_WEIGHTS} are allowed"
        )
    rows = sorted(weights.collect(), key=itemgetter("model_name", "layer_no"))
    return {
        name: Network(
            [
                _build_layer(list(layer_rows))
                for _, layer_rows in groupby(model_rows, itemgetter("layer_no"))
            ]
        )
        for name, model_rows in groupby(rows, itemgetter("model_name"))
    }


def load_network(weights: DataFrame, name: str) -> Network:
    networks = load_networks(weights.filter(col("model_name") == name))
    require_models(networks, [name])
    return networks[name]


def require_models(networks: dict[str, Network], names: Iterable[str]) -> None:
    for name in names:
        if name not in networks:
            raise ModelError(f"the weights table has no model {name!r}")


def _build_layer(rows: list[Row]) -> Layer:
    layer_label = f"layer {rows[0].layer_no} of model {rows[0].model_name!r}"
    if len({(row.kind, row.activation) for row in rows}) > 1:
        raise ModelError(
            f"the tensors of {layer_label} disagree on its kind or activation"
        )
    for row in rows:
        if math.prod(row.shape) != len(row.weights):
            raise ModelError(
                f"the {row.tensor} of {layer_label} does not fill its shape {row.shape}"
            )
    tensors = {
        row.tensor: np.array(row.weights, float).reshape(row.shape) for row in rows
    }
    return Layer(rows[0].kind, rows[0].activation, dict(sorted(tensors.items())))


def to_weights_table(spark: SparkSession, name: str, network: Network) -> DataFrame:
    rows = [
        {
            "model_name": name,
            "layer_no": layer_no,
            "kind": layer.kind,
            "activation": layer.activation,
            "tensor": tensor_name,
            "shape": values.shape,
            "weights": values.ravel(),
        }
        for layer_no, layer in enumerate(network.layers)
        for tensor_name, values in layer.tensors.items()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows), SCHEMAS["model_weights"]
    ).coalesce(1)


@dataclass(frozen=True)
class InferenceSettings:
    """A stored network's input scale and whether to calibrate its outputs."""

    scale: float
    calibrated: bool


class ModelStore:
    """Model storage backed by a weights table or an append-only directory of numbered versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def versions(self) -> list[int]:
        return files.list_partition_values(self.spark, self.path, "version")

    def current_path(self) -> str:
        versions = self.versions()
        return f"{self.path}/version={versions[-1]}" if versions else self.path

    def load(self, name: str, path: str | None = None) -> Network:
        path = path or self.current_path()
        if not files.exists(self.spark, path):
            raise ModelError(f"there is no weights table at {path}")
        return load_network(
            self.spark.read.schema(SCHEMAS["model_weights"]).parquet(path), name
        )

    def usage(self, name: str, path: str | None = None) -> InferenceSettings | None:
        """Return the inference settings published with a network, if any."""
        usage_path = f"{path or self.current_path()}/{_USAGE_FILE}"
        if not files.exists(self.spark, usage_path):
            return None
        stored_settings = json.loads(files.read_text(self.spark, usage_path)).get(name)
        return stored_settings and InferenceSettings(**stored_settings)

    def model(self, settings: ModelSettings) -> Model:
        """Load the named model for scoring. Stored inference settings override ``settings``."""
        path = self.current_path()
        predictor = self.load(settings.name, path).predictor(settings.layout)
        inference_settings = self.usage(settings.name, path) or InferenceSettings(
            settings.scale, calibrated=True
        )
        calibration = (
            settings.calibration if inference_settings.calibrated else UNCALIBRATED
        )
        return Model(predictor, inference_settings.scale, calibration)

    def publish(
        self,
        name: str,
        network: Network,
        version: int,
        inference_settings: InferenceSettings | None = None,
    ) -> None:
        """Publish a version through a staging directory, so readers never see a partial write."""
        staging_path = files.ManagedFolder(self.spark, self.path, "_draft").path
        to_weights_table(self.spark, name, network).write.parquet(staging_path)
        if inference_settings:
            settings_json = json.dumps({name: asdict(inference_settings)})
            files.write_text(self.spark, f"{staging_path}/{_USAGE_FILE}", settings_json)
        files.move(self.spark, staging_path, f"{self.path}/version={version}")

    def release(
        self, name: str, network: Network, inference_settings: InferenceSettings
    ) -> ModelSettings:
        """Publish the next version and return the settings a job needs to run it."""
        self.publish(
            name, network, max(self.versions(), default=-1) + 1, inference_settings
        )
        return ModelSettings(self.path, name)
