"""Operators for semi-structured records whose keys vary from row to row.

The operators work on the ``record`` map column added by :func:`parse_records`. Jobs that know their keys
in advance use :class:`KeyExtractor` instead, which avoids building the map.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import cache, cached_property
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelsmith.functions.cells import parse_record
from reelsmith.functions.expressions import (
    quote_identifier,
    literal_array,
    literal_map,
    quoted,
)
from reelsmith.functions.json_text import parse_object
from reelsmith.operators.columns import evaluate_once

# Maps each field to its synonyms in descending priority. The field's own name has the lowest priority.
Synonyms = Mapping[str, Sequence[str]]


class KeyExtractor:
    """Extracts a fixed set of keys directly into one variant column each, skipping all other keys.

    A column is SQL null where its key is absent, and a variant null where the key holds JSON null.
    """

    def __init__(self, keys: Iterable[str]):
        self._columns = {
            key: f"key_{name}"
            for key, name in column_names(dict.fromkeys(keys)).items()
        }

    @cached_property
    def _cells(self) -> Column:
        fields = ",".join(f"{quote_identifier(key)}:variant" for key in self._columns)
        return parse_object(
            F.col("record_json"), f"struct<{fields}>", any_key=next(iter(self._columns))
        )

    def parse(self, df: DataFrame) -> DataFrame:
        """Add one column per key. As in ``evaluate_once``, a generator stops filters from re-parsing the JSON."""
        parsed_df = df.withColumn("_cells", self._cells)
        return parsed_df.select(
            *df.columns, F.inline(F.array("_cells")).alias(*self._columns.values())
        )

    def first_present(self, keys: Iterable[str]) -> Column:
        """Return the value of the first of ``keys`` present in the record, even if that value is JSON null."""
        return F.coalesce(*[self._columns[key] for key in keys])

    def has_any(self, keys: Iterable[str]) -> Column:
        return F.isnotnull(self.first_present(keys))

    def fold(self, keys: Sequence[str]) -> Column:
        """Return a map of the ``keys`` present in the record to their values, or null if none is present."""
        value_map = F.map_from_arrays(
            literal_array(keys), F.array(*[self._columns[key] for key in keys])
        )
        return F.when(
            self.has_any(keys),
            F.map_filter(value_map, lambda _, value: F.isnotnull(value)),
        )


@cache
def _parse_record_column(column: str) -> Column:
    return parse_record(F.col(column))


def parse_records(df: DataFrame, column: str = "record_json") -> DataFrame:
    """Add the ``record`` map column, parsed once from a JSON string column."""
    return evaluate_once(df, "record", _parse_record_column(column))


def has_any_key(keys: Iterable[str]) -> Column:
    """Return whether the record contains any of ``keys``, even with a JSON null value."""
    return F.exists(F.map_keys("record"), lambda key: key.isin(*keys))


def filter_by_keys(
    df: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Filter records by which keys they contain."""
    if any_of:
        df = df.filter(has_any_key(any_of))
    for key in all_of:
        df = df.filter(has_any_key([key]))
    return df.filter(~has_any_key(none_of)) if none_of else df


def fold_keys_to_map(df: DataFrame, keys: Sequence[str], into: str) -> DataFrame:
    """Move ``keys`` out of the record into a map column, which is null where the record had none of them."""
    extracted = F.map_filter("record", lambda key, _: key.isin(*keys))
    remaining = F.map_filter("record", lambda key, _: ~key.isin(*keys))
    return df.withColumns(
        {into: F.when(has_any_key(keys), extracted), "record": remaining}
    )


def get_keys_by_priority(field: str, synonyms: Synonyms) -> list[str]:
    """Return all source keys for a field, highest priority first."""
    return [*synonyms.get(field, ()), field]


def resolve_field_name(key: Column, synonyms: Synonyms) -> Column:
    """Return the canonical field name for a synonym, or the key itself if it is not a synonym."""
    field_by_synonym = {
        synonym: field for field, names in synonyms.items() for synonym in names
    }
    return F.when(
        key.isin(*field_by_synonym),
        F.try_element_at(literal_map(field_by_synonym), key),
    ).otherwise(key)


def _get_competing_keys(key: Column, synonyms: Synonyms, stronger: bool) -> Column:
    """Return the record's other keys for the same field as ``key``, in priority order.

    ``stronger`` selects the keys with a higher priority than ``key``; otherwise those with a lower one.
    """
    competing_keys = {
        name: other_keys
        for ranked_keys in (get_keys_by_priority(field, synonyms) for field in synonyms)
        for rank, name in enumerate(ranked_keys)
        if (other_keys := ranked_keys[:rank] if stronger else ranked_keys[rank + 1 :])
    }
    present_keys = F.filter(
        F.try_element_at(literal_map(competing_keys, "array<string>"), key),
        lambda candidate: F.array_contains(F.map_keys("record"), candidate),
    )
    return F.when(key.isin(*competing_keys), present_keys).otherwise(F.array())


def _filter_highest_priority_cells(synonyms: Synonyms) -> Column:
    return F.map_filter(
        "record",
        lambda key, _: F.size(_get_competing_keys(key, synonyms, stronger=True)) == 0,
    )


def merge_synonym_keys(df: DataFrame, synonyms: Synonyms) -> DataFrame:
    """Rename synonyms to their canonical field, keeping the highest-priority key present even if it holds JSON null."""
    return df.withColumn(
        "record",
        F.transform_keys(
            _filter_highest_priority_cells(synonyms),
            lambda key, _: resolve_field_name(key, synonyms),
        ),
    )


def trace_synonym_resolution(
    df: DataFrame, synonyms: Synonyms, id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per record and ``field_name`` showing how its synonyms were resolved.

    Each row holds the selected ``source_key``, its value in ``cell``, and the overridden keys in ``lost_keys``.
    """
    resolutions = F.transform_values(
        _filter_highest_priority_cells(synonyms),
        lambda key, value: F.struct(
            resolve_field_name(key, synonyms).alias("field_name"),
            key.alias("source_key"),
            value.alias("cell"),
            _get_competing_keys(key, synonyms, stronger=False).alias("lost_keys"),
        ),
    )
    return df.select(*id_columns, F.inline(F.map_values(resolutions)))


def key_catalog(
    df: DataFrame, keys: Column | None = None, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_records`` per ``key_name`` within each ``group_by`` group. ``keys`` defaults to the record's keys."""
    keys = F.map_keys("record") if keys is None else keys
    exploded_df = df.select(*group_by, F.explode(keys).alias("key_name"))
    return exploded_df.groupBy(*group_by, "key_name").agg(
        F.count("*").alias("n_records")
    )


def column_names(keys: Iterable[str], taken: Iterable[str] = ()) -> dict[str, str]:
    """Map each key to a sanitized, unique column name. On a collision, later keys get a numeric suffix."""
    used_names = {name.lower() for name in taken}
    names = {}
    for key in keys:
        base_name = re.sub(r"\W+", "_", key.casefold()).strip("_") or "unnamed"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        names[key] = next(name for name in candidates if name not in used_names)
        used_names.add(names[key])
    return names


def get_key_column_mapping(df: DataFrame) -> dict[str, str]:
    """Return the mapping from record key to column name for a DataFrame built by :func:`records_to_table`."""
    return {
        field.metadata["key"]: field.name
        for field in df.schema
        if "key" in field.metadata
    }


def records_to_table(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Flatten ``record`` into one string column per key.

    Strings are kept as is, other values are serialized as JSON, and missing values are null. Each column's
    metadata stores its original key. If ``keys`` is omitted, all keys in the data are used, most frequent first.
    They are then collected to the driver, since they define the schema.
    """
    if keys is None:
        keys = [
            row.key_name
            for row in key_catalog(df)
            .orderBy(F.desc("n_records"), "key_name")
            .collect()
        ]
    other_columns = [name for name in df.columns if name != "record"]
    names = column_names(keys, taken=other_columns)
    json_schema = StructType([StructField(key, StringType()) for key in names])
    output_schema = StructType(
        [
            StructField(name, StringType(), metadata={"key": key})
            for key, name in names.items()
        ]
    )
    # The JSON parser matches keys to fields by hash, whereas a map lookup per column would scan the record each time.
    values = F.from_json(F.to_json("record"), json_schema).cast(output_schema)
    return df.withColumn("_cells", values).select(
        *map(quoted, other_columns), "_cells.*"
    )
