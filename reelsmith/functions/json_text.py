"""Strictly parse a string as a single JSON object or array with arbitrary contents.

Spark's JSON reader handles most input, but rejects some valid documents outright: duplicate keys in a nested
object, numbers of over 1,000 digits, very deep nesting or very long keys. Rejected input is validated token by
token and split into its top-level parts, so that one unsupported value does not cause the others to be lost.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsmith.functions.expressions import let, literal_map

# A value that cannot be converted to a variant is replaced by an object holding its raw JSON under this key.
UNPARSED = "unparsed_json"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_TOKEN = (
    _STRING
    + r"|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null|[^ \t\r\n]"
)
# Matches numbers that a variant can only store as a double, which may lose precision.
_INEXACT_NUMBER = r"(?<![\d.])(?:[\d.]{38}|[\d.]++[eE][+-]?\d)"

# JSON grammar as a pushdown automaton: (top of stack + token type) -> symbols that replace the top. The stack holds
# what is expected next: a value (V), key (K) or colon (C), or the start (A, O) or rest (a, o) of an array or object.
_VALUE_START_STATES = {"string": "", "scalar": "", "[": "A", "{": "O"}
_STATE_TRANSITIONS = {
    **{f"V{token}": symbol for token, symbol in _VALUE_START_STATES.items()},
    **{f"A{token}": f"{symbol}a" for token, symbol in _VALUE_START_STATES.items()},
    **{"A]": "", "a,": "Va", "a]": ""},
    **{"O}": "", "Ostring": "CVo", "o,": "KCVo", "o}": "", "Kstring": "", "C:": ""},
}


def parse_object(text: Column, dtype: str, any_key: str = "key") -> Column:
    """Parse ``text`` as a map or struct of variants, or return null if it is not a JSON object.

    For a struct, ``any_key`` must name one of its fields.
    """
    native_result = _parse_strict(
        text, dtype, "{" + json.dumps(any_key, ensure_ascii=False) + ":", "}"
    )
    return F.coalesce(
        native_result,
        let(_split_top_level(text, "{"), _build_variant_object).cast(dtype),
    )


def array_elements(text: Column) -> Column:
    """Return each element as a JSON string with its exact value preserved, or null if ``text`` is not a JSON array."""
    variants = F.when(
        ~text.rlike(_INEXACT_NUMBER), _parse_strict(text, "array<variant>", "[", "]")
    )
    return F.coalesce(
        F.transform(variants, lambda element: F.to_json(element)),
        _split_top_level(text, "["),
    )


def map_from_arrays_keep_last(keys: Column, values: Column) -> Column:
    """Build a map from parallel arrays, keeping the last value for each duplicate key."""
    entries = F.zip_with(
        keys,
        values,
        lambda key, value: F.struct(key.alias("key"), value.alias("value")),
    )
    return F.map_from_entries(
        F.filter(
            entries,
            lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
            == F.size(keys) - index,
        )
    )


def _parse_strict(
    text: Column, dtype: str, sentinel_prefix: str, sentinel_suffix: str
) -> Column:
    """Parse ``text`` with ``from_json``, returning null unless it is exactly one JSON value of type ``dtype``.

    By default, Spark ignores trailing content and returns partial results for malformed input. To detect both, the
    text is wrapped in an array inside an object with a corrupt-record column. The next array element must be a
    sentinel containing the text's hash, which input that closes the array early cannot forge.
    """
    sentinel = F.concat(
        F.lit(sentinel_prefix), F.xxhash64(text).cast("string"), F.lit(sentinel_suffix)
    )
    wrapped = F.concat(F.lit('{"values":['), text, F.lit(","), sentinel, F.lit("]}"))

    def unwrap_value(parsed: Column) -> Column:
        has_sentinel = (
            F.to_json(F.get(parsed["values"], 1), {"ignoreNullFields": "true"})
            == sentinel
        )
        return F.when(
            F.isnull(parsed["fault"]) & has_sentinel, F.get(parsed["values"], 0)
        )

    return let(
        F.from_json(
            wrapped, f"values array<{dtype}>, fault string", _STRICT_JSON_OPTIONS
        ),
        unwrap_value,
    )


def _split_top_level(text: Column, open_bracket: str) -> Column:
    """Split ``text`` on top-level commas and colons. Return null unless it is valid JSON opening with ``open_bracket``."""

    def consume_token(state: Column, token: Column) -> Column:
        token_type = (
            F.when(token.like('"_%'), "string")
            .when(token.rlike(r"\d|\w\w"), "scalar")
            .otherwise(token)
        )
        top = F.left(state["due"], F.lit(1))
        rest = F.substr(state["due"], F.lit(2))
        is_boundary = state["due"].isin("V", "a", "o", "CVo")
        return F.struct(
            F.concat(
                F.try_element_at(
                    literal_map(_STATE_TRANSITIONS), F.concat(top, token_type)
                ),
                rest,
            ).alias("due"),
            (state["place"] + 1).alias("place"),
            F.when(is_boundary, F.array_append(state["cuts"], state["place"]))
            .otherwise(state["cuts"])
            .alias("cuts"),
        )

    def split_tokens(tokens: Column) -> Column:
        def join_between(boundary: Column, next_boundary: Column) -> Column:
            return F.array_join(
                F.transform(
                    F.sequence(boundary + 1, next_boundary - 1),
                    lambda i: F.get(tokens, i),
                ),
                "",
            )

        def finish(state: Column) -> Column:
            next_boundaries = F.slice(state["cuts"], 2, F.size(state["cuts"]))
            return F.when(
                state["due"] == "",
                F.array_compact(
                    F.zip_with(state["cuts"], next_boundaries, join_between)
                ),
            )

        initial_state = F.struct(
            F.lit("V").alias("due"),
            F.lit(0).alias("place"),
            F.array().cast("array<int>").alias("cuts"),
        )
        return F.when(
            F.get(tokens, 0) == open_bracket,
            F.aggregate(tokens, initial_state, consume_token, finish),
        )

    return let(F.regexp_extract_all(text, F.lit(_TOKEN), 0), split_tokens)


def _build_variant_object(parts: Column) -> Column:
    raw_keys, values = (
        F.filter(parts, lambda _, index: index % 2 == parity) for parity in (0, 1)
    )
    parsed_keys = F.transform(
        raw_keys, lambda key: F.try_parse_json(key).cast("string")
    )
    return let(
        parsed_keys,
        lambda keys: F.to_variant_object(
            map_from_arrays_keep_last(keys, F.transform(values, _parse_cell))
        ),
    )


def _parse_cell(part: Column) -> Column:
    items = F.to_variant_object(F.transform(_split_top_level(part, "["), _parse_value))
    return F.coalesce(items, _parse_value(part))


def _parse_value(part: Column) -> Column:
    unparsed = F.to_variant_object(F.struct(part.alias(UNPARSED)))
    return F.coalesce(
        F.try_parse_json(part), part.try_cast("double").cast("variant"), unparsed
    )
