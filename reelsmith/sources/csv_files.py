"""Readers for quoted CSV files with free text and for unquoted CSV files of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelsmith.functions.casts import safe_cast
from reelsmith.functions.expressions import is_true
from reelsmith.operators.columns import evaluate_once
from reelsmith.operators.joins import lookup
from reelsmith.sources.deliveries import FILE_ID_COLUMNS, file_id_columns
from reelsmith.sources.lines import read_lines
from reelsmith.workspace import materialize

# Strings that spreadsheet and DataFrame tools write for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's line ending auto-detection rewrites newlines inside quotes and merges records in files with mixed endings.
# Split on LF instead and strip the trailing CR afterwards. nullValue is a sentinel that does not occur in the files.
_QUOTED_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "\0",
}


def read_csv_records(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read quoted CSV files into ``file_no``, ``file_name``, ``file_path`` and a ``record`` struct of strings.

    Fields map to ``columns`` by position; by default, the names come from the header. Short records are padded
    with nulls, extra fields and empty lines are dropped, and whitespace is preserved. Quoted fields may contain
    line breaks, so files are not splittable: each is read by a single task, one record at a time.
    """
    reader = spark.read.options(**_QUOTED_CSV_OPTIONS)
    if columns is None:
        columns = [name.removesuffix("\r") for name in reader.csv(path).columns]
    # With one extra field, Spark puts the raw text of every record that fits the columns in the corrupt record column.
    field_names = [f"field_{index}" for index in range(len(columns) + 1)]
    schema = StructType(
        [StructField(name, StringType()) for name in (*field_names, "as_written")]
    )
    raw_df = (
        reader.schema(schema)
        .option("columnNameOfCorruptRecord", "as_written")
        .csv(path)
    )

    n_fields = F.greatest(
        F.lit(0),
        *[
            F.when(F.isnotnull(name), position)
            for position, name in enumerate(field_names, 1)
        ],
    )
    present_fields = F.slice(F.array(*field_names), 1, n_fields)
    fields = F.col("fields")
    last_field = F.try_element_at("fields", F.lit(-1))
    # The raw text excludes the line ending, so a CR found only in the parsed fields belongs to a CRLF ending.
    n_cr_parsed, n_cr_raw = (
        F.regexp_count(text, F.lit("\r"))
        for text in (F.concat_ws("", fields), "as_written")
    )
    has_crlf = is_true(last_field.endswith("\r") & (n_cr_parsed > n_cr_raw))
    stripped_fields = F.array_append(
        F.slice(fields, 1, F.size(fields) - 1),
        F.left(last_field, F.length(last_field) - 1),
    )
    values = F.transform(
        F.when(has_crlf, stripped_fields).otherwise(fields),
        lambda text: _null_if_in(text, null_tokens),
    )
    record = F.struct(
        *[F.get("values", index).alias(name) for index, name in enumerate(columns)]
    )
    return (
        raw_df.select(
            *file_id_columns(),
            "_metadata.file_path",
            present_fields.alias("fields"),
            "as_written",
        )
        .transform(
            evaluate_once, "is_empty_line", has_crlf & (fields == F.array(F.lit("\r")))
        )
        .filter(~F.col("is_empty_line"))
        .withColumn("values", values)
        .select(*FILE_ID_COLUMNS, "file_path", record.alias("record"))
    )


def _null_if_in(text: Column, tokens: Sequence[str]) -> Column:
    return F.when(~text.isin(*tokens), text)


def read_csv_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Flatten :func:`read_csv_records` to ``file_no``, ``file_name``, a zero-based ``ordinal`` and the columns.

    The scan assigns consecutive ids to a file's records, so ``ordinal`` is the offset from the file's first id.
    """
    records = read_csv_records(spark, path, columns, null_tokens)
    records = materialize(
        records.withColumn("scan_id", F.monotonically_increasing_id())
    )
    first_ids = materialize(
        records.groupBy("file_path").agg(F.min("scan_id").alias("first_id"))
    )
    ordinal = (F.col("scan_id") - F.col("first_id")).alias("ordinal")
    return lookup(records, first_ids, "file_path").select(
        *FILE_ID_COLUMNS, ordinal, "record.*"
    )


def split_plain_csv(lines_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Parse each non-empty ``line_text`` as unquoted CSV, adding the raw ``fields`` and the typed columns.

    Fields map to columns by position. Missing or unparseable fields become null.
    """
    typed_columns = {
        name: safe_cast(F.get("fields", index), dtype)
        for index, (name, dtype) in enumerate(column_types.items())
    }
    return (
        lines_df.filter(F.col("line_text") != "")
        .withColumn("fields", F.split("line_text", ","))
        .withColumns(typed_columns)
    )


def read_plain_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read unquoted CSV files of any size into ``file_no``, ``file_name`` and the typed columns."""
    data_lines = read_lines(spark, path).filter(F.col("line_no") > 1)
    return split_plain_csv(data_lines, column_types).select(
        *FILE_ID_COLUMNS, *column_types
    )
