"""List-like text such as ``[{'id': 101, 'name': 'Drama'}]``.

This is not JSON: ``None`` stands for null and a backslash escapes nothing, so Spark's JSON reader would
lose or alter entries. The quantifiers are possessive, which keeps long lists off the matcher's stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_STRING = r"""(?:'[^']*+'|"[^"]*+")"""
_VALUE = rf"(?:{_QUOTED_STRING}|[+-]?\d++|None)"
_PAIR = rf"{_QUOTED_STRING}\s*+:\s*+{_VALUE}"
_ENTRY = rf"\{{\s*+(?:{_PAIR}(?:\s*+,\s*+{_PAIR})*+)?+\s*+\}}"
_LIST = rf"\A\s*+\[\s*+(?:{_ENTRY}(?:\s*+,\s*+{_ENTRY})*+)?+\s*+\]\s*+\z"


def extract_list_entries(text: Column) -> Column:
    """Return the raw text of each list entry, or null if ``text`` is not a well-formed list."""
    return F.when(text.rlike(_LIST), F.regexp_extract_all(text, F.lit(_ENTRY), 0))


def get_entry_value(entry: Column, *keys: str) -> Column:
    """Return the entry's first non-null value among ``keys``, unquoted, or null if there is none."""
    return F.regexp_replace(
        F.coalesce(*[_extract_raw_value(entry, key) for key in keys]),
        r"""\A['"]|['"]\z""",
        "",
    )


def _extract_raw_value(entry: Column, key: str) -> Column:
    # Skip whole key-value pairs, so a key quoted inside another value never matches.
    key_pattern = rf"""(?:'{key}'|"{key}")"""
    pattern = rf"\A\{{\s*+(?:(?!{key_pattern}){_PAIR}\s*+,\s*+)*+{key_pattern}\s*+:\s*+(?!None)({_VALUE})"
    return F.get(F.regexp_extract_all(entry, F.lit(pattern), 1), 0)
