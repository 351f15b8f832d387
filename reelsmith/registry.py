"""The ready-made queries by name. Each takes a session and a folder of source tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "plans.loading",
    "plans.infoboxes",
    "plans.catalog",
    "plans.ratings",
    "plans.films",
    "plans.review",
    "plans.insights",
    "plans.learning",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Every public function of the areas' ``queries`` modules."""
    modules = [import_module(f"reelsmith.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
