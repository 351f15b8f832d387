"""Preview rows from a raw source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsmith.operators.ordering import head_rows, slice_rows, tail_rows
from reelsmith.operators.shaping import union_with_label


def preview_rows(
    source_df: DataFrame, n: int = 5, slice_start: int = 3600
) -> DataFrame:
    """Return a 'head', 'slice' and 'tail' of ``n`` rows each, by ``pos``, with each row's zero-based ``ordinal``.

    Rows are selected using only ``pos``, then joined back to the source to fetch at most ``3 * n`` full rows.
    """
    positions_df = source_df.select("pos")
    sections = {
        "head": head_rows(positions_df, n, ["pos"]),
        "slice": slice_rows(positions_df, slice_start, slice_start + n, ["pos"]),
        "tail": tail_rows(positions_df, n, ["pos"]),
    }
    offsets = {
        "head": 0,
        "slice": slice_start,
        "tail": max(positions_df.count() - n, 0),
    }
    selected_df = union_with_label(
        "section_name",
        {
            name: df.withColumn("start", F.lit(offsets[name]))
            for name, df in sections.items()
        },
    )
    ordinal = (
        F.col("start").cast("bigint")
        + F.row_number().over(Window.partitionBy("section_name").orderBy("pos"))
        - 1
    )
    numbered_df = selected_df.select("section_name", ordinal.alias("ordinal"), "pos")
    return source_df.join(F.broadcast(numbered_df), "pos").select(
        "section_name", "ordinal", *source_df.columns
    )
