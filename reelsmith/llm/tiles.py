"""Pairwise comparison within candidate cells in bounded-size tiles, and connected components of the matches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.llm.batches import (
    numbers,
    is_run_start,
    runs,
    configure_arrow_batch_size,
)
from reelsmith.operators.graph import connected_components
from reelsmith.operators.joins import lookup

_ROWS_PER_BATCH = 10_000

Kernel = Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]


def compare_in_tiles(
    members: DataFrame, payloads: DataFrame, kernel: Kernel, *output_columns: str
) -> DataFrame:
    """Run ``kernel`` on tiles, co-locating each pair of ``left`` and ``right`` members of a ``cell`` exactly once.

    A member is a ``node`` and may be on both sides. Each side is hash-partitioned so that ``weight`` sums to about 1
    per partition, and a tile pairs one partition from each side. ``kernel`` receives a tile's rows joined to
    ``payloads`` on ``node``, with ``left`` and ``right`` set for that tile. It returns one integer array for each of
    ``output_columns``.
    """
    configure_arrow_batch_size(members.sparkSession)
    left = F.col("left")
    right = F.col("right")
    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    grids = members.groupBy("cell").agg(
        F.ceil(F.sum(F.when(left, F.col("weight")))).alias("n_rows"),
        F.ceil(F.sum(F.when(right, F.col("weight")))).alias("n_columns"),
        F.count("*").alias("n_members"),
    )
    grids = grids.filter(
        (n_rows > 0) & (n_columns > 0) & (F.col("n_members") > 1)
    ).drop("n_members")
    row = F.pmod(F.xxhash64("node"), n_rows)
    column = F.pmod(F.xxhash64("node"), n_columns)
    row_tiles = F.when(
        left, F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    ).otherwise(F.array())
    column_tiles = F.when(
        right, F.sequence(column, n_rows * n_columns - 1, n_columns)
    ).otherwise(F.array())
    in_row = F.expr("tile div n_columns") == row
    in_column = F.col("tile") % n_columns == column
    assignments = (
        lookup(members, grids, "cell")
        .withColumn("tile", F.explode(F.array_union(row_tiles, column_tiles)))
        .withColumns({"left": left & in_row, "right": right & in_column})
        .drop("weight", "n_rows", "n_columns")
    )
    tiles = (
        lookup(assignments, payloads, "node")
        .repartition("cell", "tile")
        .sortWithinPartitions("cell", "tile")
    )
    schema = ", ".join(f"{name} bigint" for name in output_columns)
    return tiles.mapInArrow(
        lambda batches: _batch_results(
            map(kernel, _iter_tiles(batches)), output_columns
        ),
        schema,
    )


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_tile_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            cells = numbers(batch, "cell")
            tiles = numbers(batch, "tile")
            for run in runs(np.cumsum(is_run_start(cells) | is_run_start(tiles))):
                yield (cells[run.start], tiles[run.start]), batch[run]

    for _, group in groupby(iter_tile_slices(), itemgetter(0)):
        parts = [part for _, part in group]
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def _batch_results(
    results: Iterable[tuple[np.ndarray, ...]], output_columns: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(column, dtype=np.int64) for column in zip(*parts)],
            list(output_columns),
        )

    buffer, n_rows = [], 0
    for result in (result for result in results if len(result[0])):
        buffer.append(result)
        n_rows += len(result[0])
        if n_rows >= _ROWS_PER_BATCH:
            yield to_record_batch(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield to_record_batch(buffer)


def find_local_roots(src: np.ndarray, dst: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the smallest row index in each row's component. These ``n_rows`` edges can replace the tile's edges."""
    roots = np.arange(n_rows)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id``, the minimum ``least_id`` in each node's connected component.

    ``edges`` has ``node`` and ``partner``. ``root`` distinguishes components even when their ids are null or equal.
    """
    roots = connected_components(edges, "node", "partner")
    with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    return lookup(
        with_roots,
        with_roots.groupBy("root").agg(F.min("least_id").alias("component_id")),
        "root",
    )
