"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortmill.plans import (
    campaigns,
    deliveries,
    estimates,
    learned,
    logs,
    lookups,
    memberships,
    profiles,
    rules,
    segments,
    streams,
)

PLAN_MODULES = (
    lookups,
    deliveries,
    rules,
    profiles,
    memberships,
    segments,
    campaigns,
    logs,
    streams,
    estimates,
    learned,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in PLAN_MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
