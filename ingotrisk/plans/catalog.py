"""Registry of the predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ingotrisk.plans import (
    feeds,
    historical,
    ingest,
    market,
    models,
    parametric,
    positions,
    quality,
    reports,
    updates,
)

_MODULES = (
    reports,
    ingest,
    market,
    positions,
    quality,
    historical,
    parametric,
    updates,
    feeds,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
