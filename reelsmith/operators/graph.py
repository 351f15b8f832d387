"""Iterative graph algorithms that tolerate heavily skewed degree distributions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.operators.joins import lookup
from reelsmith.workspace import ScratchScope, cached, checkpoint, materialize

NEIGHBOURS_PER_CHUNK = 100_000
EDGES_PER_PARTITION = 2_000_000
STEPS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class AdjacencyLists:
    """Adjacency lists, cached and pre-partitioned so that message passing never shuffles the edges.

    A hub's list is split into chunks spread across partitions, and its ``total`` is replicated to each chunk.
    """

    lists: DataFrame
    n_partitions: int
    hubs: DataFrame | None
    message: Column

    def send(self, totals: DataFrame | float) -> DataFrame:
        """Send every node's message to its neighbours, and return the ``total`` that each ``node`` receives."""
        sent = self._with_totals(totals).select(
            self.message.alias("message"), "neighbours"
        )
        received = sent.select(F.explode("neighbours").alias("node"), "message")
        return received.groupBy("node").agg(F.sum("message").alias("total"))

    def _with_totals(self, totals: DataFrame | float) -> DataFrame:
        if not isinstance(totals, DataFrame):
            return self.lists.withColumn("total", F.lit(totals))
        keys = ["node"]
        if self.hubs is not None:
            totals = _explode_hub_chunks(totals, self.hubs)
            keys = ["node", "piece"]
        return self.lists.join(
            totals.repartition(self.n_partitions, *keys).hint("merge"), keys
        )


def _explode_hub_chunks(nodes: DataFrame, hubs: DataFrame) -> DataFrame:
    chunk_ids = F.sequence(F.lit(0), F.coalesce("n_pieces", F.lit(1)) - 1)
    return nodes.join(hubs, "node", "left").select(
        *nodes.columns, F.explode(chunk_ids).alias("piece")
    )


@contextmanager
def senders(
    nodes: DataFrame,
    edges: DataFrame,
    message: Column,
    piece_size: int = NEIGHBOURS_PER_CHUNK,
) -> Iterator[AdjacencyLists]:
    """Yield cached adjacency lists for passing messages along ``(node, neighbour)`` edges.

    ``nodes`` must be materialized and contain ``node``, ``degree`` and optionally other columns. ``message`` may
    reference those columns and ``total``, the sum of the messages the node received in the previous step.
    """
    n_edges, max_degree = (
        value or 0 for value in nodes.agg(F.sum("degree"), F.max("degree")).first()
    )
    n_partitions = max(
        nodes.sparkSession.sparkContext.defaultParallelism,
        n_edges // EDGES_PER_PARTITION,
    )
    hubs, keys = None, ["node"]
    if max_degree > piece_size:
        n_chunks = F.ceil(F.col("degree") / piece_size)
        hubs = materialize(
            nodes.filter(n_chunks > 1).select("node", n_chunks.alias("n_pieces"))
        )
        keys.append("piece")
        salt = F.zeroifnull(F.pmod(F.xxhash64("neighbour"), "n_pieces"))
        edges, nodes = lookup(edges, hubs, "node", "left").withColumn(
            "piece", salt
        ), _explode_hub_chunks(nodes, hubs)
    edges, nodes = edges.repartition(n_partitions, *keys), nodes.repartition(
        n_partitions, *keys
    )
    adjacency = edges.groupBy(*keys).agg(
        F.collect_list("neighbour").alias("neighbours")
    )
    with cached(adjacency.join(nodes.hint("merge"), keys)) as cached_adjacency:
        cached_adjacency.count()
        yield AdjacencyLists(cached_adjacency, n_partitions, hubs, message)


def propagate(steps: Iterable[AdjacencyLists], totals: DataFrame | float) -> DataFrame:
    """Propagate ``totals`` through each step. The result is checkpointed, so it outlives the cached lists."""
    for i, step in enumerate(steps):
        if i and i % STEPS_PER_CHECKPOINT == 0:
            totals = checkpoint(totals)
        totals = step.send(totals)
    return checkpoint(totals)


def page_rank(
    links: DataFrame, left: str, right: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of every ``node`` in an undirected graph.

    Each link must be listed once. Scores are initialized to 1 and always sum to the number of nodes.
    """
    links = materialize(
        links.select(F.col(left).alias("left"), F.col(right).alias("right"))
    )
    nodes = materialize(
        links.select(F.explode(F.array("left", "right")).alias("label"))
        .groupBy("label")
        .agg(F.count("*").alias("degree"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    for side in ("left", "right"):
        links = lookup(
            links,
            nodes.select(
                F.col("label").alias(side), F.col("node").alias(f"{side}_node")
            ),
            side,
        )
    edges = _symmetrize_edges(links, "left_node", "right_node")

    score = (1 - damping) + damping * F.col("total")
    with senders(nodes.drop("label"), edges, score / F.col("degree")) as step:
        totals = propagate([step] * iterations, 1.0)
    return nodes.join(totals, "node").select(
        F.col("label").alias("node"), "degree", score.alias("score")
    )


def _symmetrize_edges(links: DataFrame, src: str, dst: str) -> DataFrame:
    directions = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("neighbour"))
        for a, b in ((src, dst), (dst, src))
    ]
    return links.select(F.inline(F.array(*directions)))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the minimum node of its component. Roots are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Paths shrink geometrically, and each step is a per-node minimum followed by a join.
    """
    oriented = links.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("neighbour")
    )
    with ScratchScope(links.sparkSession) as scratch:
        edges = scratch.table(
            oriented.filter(F.col("node") != F.col("neighbour")).distinct()
        )
        while not _is_star_forest(edges):
            previous_edges, large_star_edges = edges, scratch.table(_large_star(edges))
            edges = scratch.table(_small_star(large_star_edges))
            scratch.drop(previous_edges, large_star_edges)
        return scratch.keep(edges).withColumnRenamed("neighbour", "root")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return lookup(
        edges, edges.groupBy("node").agg(F.min("neighbour").alias("least")), "node"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger = _with_min_neighbour(_symmetrize_edges(edges, "node", "neighbour")).filter(
        F.col("neighbour") > F.col("node")
    )
    return larger.select(
        F.col("neighbour").alias("node"), F.least("node", "least").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return (
        _with_min_neighbour(edges)
        .select(src.alias("node"), F.col("least").alias("neighbour"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges, "node", "neighbour").groupBy("node")
    nodes = edges_by_node.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return nodes.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def cluster_by_keys(df: DataFrame, key: str, other_key: str) -> DataFrame:
    """Add a ``cluster`` id shared by rows that are transitively linked by ``key`` or ``other_key`` values.

    The two columns must have the same type and disjoint values. Nulls never link rows, and a row with both keys
    null gets a null cluster. Only keys linked by a shared ``other_key`` take part in the iterative step.
    """
    min_keys = (
        df.filter(F.isnotnull(other_key))
        .groupBy(other_key)
        .agg(F.min(key).alias("_least"))
    )
    with_min_key = materialize(lookup(df, min_keys, other_key, "left"))
    roots = connected_components(with_min_key, key, "_least")
    clustered = lookup(
        with_min_key.withColumn("node", F.coalesce(key, "_least", other_key)),
        roots,
        "node",
        "left",
    )
    return clustered.select(*df.columns, F.coalesce("root", "node").alias("cluster"))
