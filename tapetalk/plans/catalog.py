"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapetalk.plans import (
    delivery,
    forum,
    models,
    prices,
    signals,
    stages,
    streams,
    topics,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (delivery, prices, forum, signals, topics, streams, models, stages)


def all_queries() -> dict[str, Query]:
    """Return every ``(spark, folder)`` function defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
