"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattloom.plans import (
    audits,
    features,
    feeds,
    forecasts,
    reports,
    requests,
    stores,
    study,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in (feeds, audits, stores, reports, requests, study, features, forecasts)
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
