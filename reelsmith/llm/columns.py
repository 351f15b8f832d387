"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text`` sanitized for Python UDFs: null becomes empty, and invalid UTF-8 bytes become U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def doc_id_fold(n_folds: int) -> Column:
    """Return a deterministic fold number based only on ``doc_id``, for train/holdout splits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once. Existing columns with the same names are replaced."""
    packed_df = df.select(F.struct("*").alias("row"), struct_col.alias("fields"))
    return unpack_row(
        packed_df,
        {
            name: F.col("fields")[name]
            for name in packed_df.schema["fields"].dataType.names
        },
    )


def unpack_row(packed_df: DataFrame, extra_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct, which protects the caller's columns from name collisions, and add ``extra_columns``."""
    names = [
        name.lower() if name.lower() in extra_columns else name
        for name in packed_df.schema["row"].dataType.names
    ]
    columns = {**{name: F.col("row")[name] for name in names}, **extra_columns}
    return packed_df.select(*[column.alias(name) for name, column in columns.items()])
