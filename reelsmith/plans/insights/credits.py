"""Film credits and centrality in the film-person graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.operators.graph import page_rank
from reelsmith.operators.shaping import explode_labelled_rows

CREDIT_ROLES = (
    "director",
    "producers",
    "writers",
    "starring",
    "cinematography",
    "editors",
    "composers",
)


def extract_credited_names(items: Column) -> Column:
    """Return the distinct names in a credit list, in order, dropping notes such as '[1]' or '(uncredited)'."""
    trimmed = F.transform(items, lambda item: F.trim(item))
    return F.array_distinct(F.filter(trimmed, lambda item: item.rlike(r"\A[^\[(]")))


def film_credits(films: DataFrame, key: str = "imdb_id") -> DataFrame:
    """Explode cleaned infoboxes or films to one row per film, ``credit_role`` and ``person``, with billing order."""
    columns_by_role = {role: [F.col(role).alias("items")] for role in CREDIT_ROLES}
    return (
        films.filter(F.isnotnull(key))
        .select(key, explode_labelled_rows("credit_role", columns_by_role))
        .select(
            key,
            "credit_role",
            F.posexplode(extract_credited_names(F.col("items"))).alias(
                "index", "person"
            ),
        )
        .select(key, "credit_role", "person", (F.col("index") + 1).alias("billing_no"))
    )


def compute_network_rank(credits: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for each film and person in the bipartite graph of credits."""

    def build_node(kind: str, column_name: str) -> Column:
        return F.struct(
            F.lit(kind).alias("node_kind"), F.col(column_name).alias("node_name")
        ).alias(kind)

    edges = (
        credits.select("imdb_id", "person")
        .distinct()
        .select(build_node("film", "imdb_id"), build_node("person", "person"))
    )
    ranked = page_rank(edges, "film", "person", iterations)
    return ranked.select("node.*", F.col("degree").alias("n_neighbours"), "score")
