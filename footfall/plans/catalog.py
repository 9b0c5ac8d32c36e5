"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.plans import (
    analytics,
    collection,
    mart,
    ml,
    quality,
    staging,
    streaming,
    warehouse,
)

_MODULES = (collection, warehouse, staging, quality, mart, analytics, ml, streaming)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name, in pipeline order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
