"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ridetally.plans import (
    answers,
    changelogs,
    estimates,
    models,
    network,
    quality,
    reports,
    streams,
    topics,
    upkeep,
)

_MODULES = (
    streams,
    answers,
    changelogs,
    topics,
    upkeep,
    quality,
    reports,
    estimates,
    network,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name in definition order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
