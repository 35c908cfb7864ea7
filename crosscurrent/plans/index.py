"""Discover the named queries exposed by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.plans import (
    causality,
    comovement,
    diagnostics,
    files,
    forecasts,
    panels,
    quotes,
    series,
    streams,
    studies,
    volatility,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    files,
    quotes,
    series,
    panels,
    comovement,
    causality,
    volatility,
    forecasts,
    diagnostics,
    studies,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return the topic modules' public functions, keyed by name and in workflow order."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
