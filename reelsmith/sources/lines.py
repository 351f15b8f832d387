"""Line reader for text files of any size. Supports LF and CRLF line endings and preserves empty lines.

Files are read in splits, in two passes. The first pass computes statistics for each split. The second joins each
line to its split's statistics to derive the line number and whether the line had a terminator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsmith.sources.deliveries import parse_file_number
from reelsmith.workspace import materialize, with_fixed_partitions

BYTE_ORDER_MARK = "\ufeff"

_SPLIT_KEYS = ["file_name", "file_id", "split_start"]


def read_lines(
    spark: SparkSession, path: str, with_first_line: bool = False
) -> DataFrame:
    """Read one row per line: ``file_no``, ``file_name``, one-based ``line_no`` and ``line_text``.

    ``with_first_line`` adds the file's raw ``first_line``, the only column that preserves a byte-order mark (BOM).
    """
    scan_df = with_fixed_partitions(
        spark.read.text(path, lineSep="\n").select(
            "_metadata.file_name",
            F.xxhash64("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("split_start"),
            "_metadata.file_size",
            F.monotonically_increasing_id().alias("row_id"),
            "value",
        )
    )
    line_no = F.col("row_id") + F.col("id_to_line_no")
    value = F.col("value")
    has_crlf = value.endswith("\r") & (line_no <= F.col("n_endings"))
    return scan_df.join(
        materialize(_compute_split_offsets(scan_df, with_first_line)), _SPLIT_KEYS
    ).select(
        "file_no",
        "file_name",
        line_no.alias("line_no"),
        F.when(has_crlf, F.left(value, F.length(value) - 1))
        .otherwise(value)
        .alias("line_text"),
        *(["first_line"] if with_first_line else []),
    )


def _compute_split_offsets(scan_df: DataFrame, with_first_line: bool) -> DataFrame:
    split_stats = scan_df.groupBy(*_SPLIT_KEYS, "file_size").agg(
        F.count("*").alias("n_lines"),
        F.min("row_id").alias("first_id"),
        F.sum(F.octet_length("value") + 1).alias("n_bytes"),
        F.min_by("value", "row_id").alias("opening"),
    )
    file_window = Window.partitionBy("file_name", "file_id")
    running_window = file_window.orderBy("split_start")
    line_offset = F.sum("n_lines").over(running_window) - F.col("n_lines")
    # Spark strips the BOM and does not report a missing final newline. Infer both from the file size.
    size_diff = F.col("file_size") - F.sum("n_bytes").over(file_window)
    has_bom = size_diff.isin(2, 3)
    lacks_final_newline = size_diff.isin(-1, 2)
    n_endings = F.sum("n_lines").over(file_window) - lacks_final_newline.cast("int")
    raw_first_line = F.concat_ws(
        "", F.when(has_bom, BYTE_ORDER_MARK), F.first("opening").over(running_window)
    )
    first_line = F.when(
        n_endings > 0, F.regexp_replace(raw_first_line, r"\r\z", "")
    ).otherwise(raw_first_line)
    return split_stats.select(
        *_SPLIT_KEYS,
        parse_file_number(F.col("file_name")).alias("file_no"),
        (line_offset + 1 - F.col("first_id")).alias("id_to_line_no"),
        n_endings.alias("n_endings"),
        *([first_line.alias("first_line")] if with_first_line else []),
    )
