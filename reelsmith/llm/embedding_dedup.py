"""Find near-duplicate embeddings with multi-probe lattice LSH.

Identical vectors are collapsed into one node. In each hash table, a node's home cell is the E8 cell of its random
projection, and the node also probes the nearest neighbouring cells. Nodes that probe a cell are compared with the
nodes hashed to it by exact cosine similarity, in tiles of bounded size. A pair is counted only in the first table
where it collides, so tiles can emit link counts and a spanning forest instead of every pair.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.expressions import finite_or_null, is_true
from reelsmith.llm.batches import to_list_array, batch_udf, numbers
from reelsmith.llm.lattice import LatticeHash
from reelsmith.llm.tiles import compare_in_tiles, find_local_roots, with_component_ids
from reelsmith.operators.joins import lookup
from reelsmith.workspace import ScratchScope, materialize


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    n_probes: int = 3,
    cell_size: int = 256,
    vectors_per_part: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row of ``vec_id`` and ``embedding``.

    Two rows are linked if they collide and their double-precision cosine similarity is at least ``threshold``. A pair
    exactly at the threshold is found with a probability of about ``recall``. ``component_id`` is the minimum ID in the
    connected component, and the row with that ID is kept. ``cell_size`` and ``vectors_per_part`` only tune performance.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite value, are never linked. Neither
    are vectors of different dimensions. Each row is treated as a separate vector, even if its ID is null or duplicated.
    ``component_id`` is null only if every ID in the component is null. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.isnotnull(finite_or_null(value)))
    is_valid = is_true(is_finite & F.exists(embedding, lambda value: value != 0))
    digest = F.struct(
        F.xxhash64(embedding).alias("low"),
        F.xxhash64(F.lit(1), embedding).alias("high"),
    ).alias("digest")
    input_df = vectors.select(F.col("vec_id").cast("bigint"), embedding)
    valid_df = input_df.filter(is_valid).select("vec_id", embedding, digest)

    with ScratchScope(vectors.sparkSession) as scratch:
        agg_exprs = (
            F.min("vec_id").alias("least_id"),
            F.count("*").alias("n_copies"),
            F.first(embedding).alias("embedding"),
        )
        nodes = scratch.table(
            valid_df.groupBy("digest")
            .agg(*agg_exprs)
            .withColumn("node", F.monotonically_increasing_id())
        )
        lattice = LatticeHash.tuned(
            nodes.count(), threshold, recall, n_probes, cell_size, seed
        )
        members = _assign_probe_cells(nodes, lattice).withColumn(
            "weight", F.lit(1 / vectors_per_part)
        )
        payloads = nodes.select("node", "n_copies", embedding)
        kernel = partial(_link_tile, lattice=lattice, threshold=threshold)
        edges = scratch.table(
            compare_in_tiles(members, payloads, kernel, "node", "partner", "n_links")
        )

        components = with_component_ids(nodes.drop("embedding"), edges)
        components = components.join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        n_links = (F.zeroifnull("n_links") + F.col("n_copies") - 1).alias("n_links")
        assignments = lookup(valid_df.drop("embedding"), components, "digest").select(
            "vec_id", n_links, "component_id"
        )
        result = materialize(
            assignments.union(
                input_df.filter(~is_valid).select("vec_id", F.lit(0), "vec_id")
            )
        )
    return result.withColumn("kept", F.equal_null("vec_id", "component_id"))


def _assign_probe_cells(nodes: DataFrame, lattice: LatticeHash) -> DataFrame:
    """Return one row per node and probed cell. ``left`` is always true, and ``right`` is true for the home cell."""
    cells_udf = batch_udf(
        nodes.sparkSession,
        lambda embeddings: _compute_probe_cells(embeddings, lattice),
        "array<bigint>",
    )
    probes = nodes.select(
        "node", F.posexplode_outer(cells_udf("embedding")).alias("place", "cell")
    )
    table_idx = F.floor(F.col("place") / (1 + lattice.n_probes))
    probe_idx = F.col("place") % (1 + lattice.n_probes)
    return probes.select(
        "cell",
        "node",
        table_idx.alias("table"),
        F.lit(True).alias("left"),
        (probe_idx == 0).alias("right"),
    )


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact and prevents overflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def _compute_probe_cells(embeddings: pa.Array, lattice: LatticeHash) -> pa.Array:
    dims = embeddings.value_lengths().to_numpy()
    cells = np.zeros((len(dims), lattice.n_tables * (1 + lattice.n_probes)), np.int64)
    for dim in np.unique(dims):
        unit_vectors = _normalize_embeddings(embeddings.filter(dims == dim))
        cells[dims == dim] = np.hstack(
            [
                lattice.cells(unit_vectors, table_idx)
                for table_idx in range(lattice.n_tables)
            ]
        )
    return to_list_array(cells.ravel(), np.full(len(cells), cells.shape[1]))


def _link_tile(
    tile: pa.RecordBatch, lattice: LatticeHash, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the nodes linked in this tile, their local component roots, and the number of rows each is linked to."""
    unit_vectors = _normalize_embeddings(tile["embedding"])
    nodes = numbers(tile, "node")
    probe_rows = np.flatnonzero(numbers(tile, "left"))
    home_rows = np.flatnonzero(numbers(tile, "right"))
    is_similar = (unit_vectors[probe_rows] @ unit_vectors[home_rows].T >= threshold) & (
        probe_rows[:, None] != home_rows
    )
    left, right = (
        rows[indices]
        for rows, indices in zip((probe_rows, home_rows), np.nonzero(is_similar))
    )

    current_table_idx = tile["table"][0].as_py()
    for table_idx in range(current_table_idx + 1):
        if not len(left):
            break
        cells = lattice.cells(unit_vectors, table_idx)
        has_reverse_collision = (cells[right] == cells[left, :1]).any(axis=1)
        if table_idx < current_table_idx:
            is_duplicate_pair = has_reverse_collision | (
                cells[left] == cells[right, :1]
            ).any(axis=1)
        else:
            is_duplicate_pair = has_reverse_collision & (nodes[left] > nodes[right])
        left = left[~is_duplicate_pair]
        right = right[~is_duplicate_pair]

    n_copies = numbers(tile, "n_copies")
    n_links = np.bincount(left, n_copies[right], len(tile)) + np.bincount(
        right, n_copies[left], len(tile)
    )
    has_links = n_links > 0
    return (
        nodes[has_links],
        nodes[find_local_roots(left, right, len(tile))][has_links],
        n_links[has_links].astype(np.int64),
    )
