"""Normalise titles and names for matching across sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_title(title: Column) -> Column:
    """Return the lowercased ASCII letters and digits before the first '(', dropping suffixes like '(1998 film)'."""
    return F.lower(
        F.regexp_replace(F.substring_index(title, "(", 1), "[^A-Za-z0-9]", "")
    )


def normalise_name(name: Column) -> Column:
    """Lowercase a name and keep only its Unicode letters and digits."""
    return F.lower(F.regexp_replace(name, r"[^\p{L}\p{N}]", ""))
