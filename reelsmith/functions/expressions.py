"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@lru_cache(maxsize=4096)
def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def literal_array(values: Iterable) -> Column:
    return F.array(*map(F.lit, values))


def literal_map(mapping: Mapping[str, object], value_type: str = "string") -> Column:
    """Build a map literal with string keys. It is passed as a single JSON string, which Catalyst constant-folds."""
    return F.parse_json(F.lit(json.dumps(mapping))).cast(f"map<string,{value_type}>")


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.array_compact(F.array(*names).cast("array<string>"))


def nan_to_null(number: Column) -> Column:
    return F.when(~F.isnan(number), number)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)
