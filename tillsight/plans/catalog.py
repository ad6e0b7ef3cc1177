"""Registry of all plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans import (
    diagnostics,
    features,
    ingest,
    models,
    quality,
    sales,
    serving,
    statistics,
    streams,
    study,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: plan
    for module in (
        ingest,
        quality,
        sales,
        statistics,
        features,
        models,
        study,
        diagnostics,
        serving,
        streams,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
