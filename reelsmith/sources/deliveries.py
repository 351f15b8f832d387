"""Helpers for deliveries: directories of source files numbered in arrival order.

A file named ``12_ratings.csv`` has ``file_no`` 12. Files without a numeric prefix are still read; they have a
null ``file_no`` and are ordered by name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.functions.patterns import first_match
from reelsmith.sources.storage import Folder
from reelsmith.sources.tables import read_table
from reelsmith.workspace import (
    create_scratch_folder,
    register_pickle_by_value,
    repartition_if_small,
)

register_pickle_by_value(__name__)

FILE_ID_COLUMNS = ("file_no", "file_name")

# File systems allow 255 bytes per name; the rest is reserved for the numeric prefix and the extension.
_MAX_STEM_LENGTH = 200
_EXTENSIONS = {"infobox_files": "json", "catalog_files": "csv", "rating_files": "csv"}


def parse_file_number(file_name: Column) -> Column:
    return first_match(file_name, r"\A-?\d+(?=_)").try_cast("bigint")


def file_id_columns() -> list[Column]:
    """Return the ``file_no`` and ``file_name`` columns, derived from a file scan's metadata."""
    file_name = F.col("_metadata.file_name")
    return [parse_file_number(file_name).alias("file_no"), file_name.alias("file_name")]


def list_scanned_files(scan_df: DataFrame) -> DataFrame:
    """Return ``file_no`` and ``file_name`` for every input file of a scan, including empty files with no rows."""
    paths_df = scan_df.sparkSession.createDataFrame(
        pa.table({"path": pa.array(scan_df.inputFiles(), pa.string())})
    )
    file_name = F.substring_index("path", "/", -1)
    return paths_df.select(
        parse_file_number(file_name).alias("file_no"), file_name.alias("file_name")
    )


def unpack_files(files_df: DataFrame, output_dir: str, extension: str) -> None:
    """Write each ``(file_no, file_name, file_text)`` row as a file in ``output_dir``.

    Executors write to a hidden temporary file and then rename it, so a failed or retried task leaves no partial
    output file. Names are prefixed with ``file_no`` and sanitized to prevent path traversal, hidden files and
    extensions that imply compression.
    """
    destination = Folder(files_df.sparkSession, output_dir)
    destination.create()
    safe_name = F.regexp_replace("file_name", "[^A-Za-z0-9._-]", "-")
    stem = F.left(
        F.regexp_replace(safe_name, rf"\.{extension}\z", ""), F.lit(_MAX_STEM_LENGTH)
    )
    output_df = repartition_if_small(files_df).select(
        F.format_string(f"%d_%s.{extension}", "file_no", stem).alias("name"),
        "file_text",
    )
    write_partition = partial(_write_files, uri=destination.path)
    output_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    is_local = uri.startswith("file:")
    filesystem, root = (
        (fs.LocalFileSystem(), uri.removeprefix("file:"))
        if is_local
        else fs.FileSystem.from_uri(uri)
    )
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    for batch in batches:
        for name, text in zip(batch["name"], batch["file_text"]):
            with filesystem.open_output_stream(temp_path) as file:
                file.write(text.as_buffer())
            filesystem.move(temp_path, f"{root}/{name.as_py()}")
        yield batch.select(["name"])


def unpack_delivery(spark: SparkSession, data_dir: str, table: str) -> str:
    """Unpack a source table of file contents into a new scratch directory and return its path."""
    output_dir = create_scratch_folder(spark, table)
    unpack_files(read_table(spark, data_dir, table), output_dir, _EXTENSIONS[table])
    return output_dir
