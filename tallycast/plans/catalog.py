"""Registry of predefined jobs, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallycast.plans import (
    evaluation,
    forecast_streams,
    forecasts,
    frames,
    queue_checks,
    readings,
    records,
    word_streams,
    words,
)

_MODULES = (
    words,
    word_streams,
    queue_checks,
    records,
    frames,
    forecasts,
    forecast_streams,
    evaluation,
    readings,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
