"""Registry of plans, keyed by function name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lanewise.plans import (
    analyses,
    dashboards,
    kpis,
    loads,
    marts,
    models,
    quality,
    streams,
    tables,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in (
        loads,
        tables,
        kpis,
        quality,
        marts,
        dashboards,
        analyses,
        streams,
        models,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
