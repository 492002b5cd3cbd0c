"""Model input scaling and output calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import transform, when

# The stored networks were trained on flows times DEFAULT_SCALE, which maps 0-197 vehicles to 0-1.
DEFAULT_SCALE = 0.005076142131979695
SCALED_RANGE = 197


def scale_flows(flows: Column, scale: float = DEFAULT_SCALE) -> Column:
    return transform(flows, lambda flow: flow * scale)


@dataclass(frozen=True)
class Calibration:
    """Piecewise linear calibration that corrects the networks' bias toward the mean.

    The defaults are hand-tuned for the stored networks. The deduction applies when the adjusted
    value, not the raw one, exceeds ``top``. Results are not rounded or clamped.
    """

    low: float = 82.0
    low_gain: float = 1.25
    high: float = 100.0
    high_gain: float = 2.25
    top: float = 400.0
    top_deduction: float = 20.0

    def _lowered(self, raw):
        return raw - (self.low - raw) * self.low_gain

    def _raised(self, raw):
        return raw + (raw - self.high) * self.high_gain

    def _by_branch(self, raw: Column, low, middle, high, top) -> Column:
        return (
            when(raw < self.low, low)
            .when(raw <= self.high, middle)
            .when(self._raised(raw) <= self.top, high)
            .when(raw.isNotNull(), top)
        )

    def apply(self, raw: Column) -> Column:
        raised = self._raised(raw)
        return self._by_branch(
            raw, self._lowered(raw), raw, raised, raised - self.top_deduction
        )

    def branch(self, raw: Column) -> Column:
        """Return the name of the calibration rule that applies to a raw forecast."""
        return self._by_branch(raw, "low", "middle", "high", "top")

    def apply_to_array(self, raw: np.ndarray) -> np.ndarray:
        """Calibrate a NumPy array. Equivalent to ``apply``, for use inside a task."""
        raised = self._raised(raw)
        return np.select(
            [raw < self.low, raw <= self.high, raised <= self.top],
            [self._lowered(raw), raw, raised],
            raised - self.top_deduction,
        )

    def slope(self, raw: np.ndarray) -> np.ndarray:
        """Return the derivative of the calibrated forecast with respect to the raw value."""
        return (
            1.0 + self.low_gain * (raw < self.low) + self.high_gain * (raw > self.high)
        )


DEFAULT_CALIBRATION = Calibration()
UNCALIBRATED = Calibration(low_gain=0.0, high_gain=0.0, top_deduction=0.0)
