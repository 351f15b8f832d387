"""Load the sources into a normalized schema for analysts: films, people, genres, bridge tables and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.operators.grouping import dedup_keep_first
from reelsmith.operators.joins import lookup
from reelsmith.operators.ordering import number_rows
from reelsmith.operators.shaping import union_with_label
from reelsmith.plans.catalog.lists import extract_entry_names
from reelsmith.plans.films.reconcile import clean_and_join_sources, reconcile_pairs
from reelsmith.plans.insights.credits import film_credits
from reelsmith.plans.ratings.counts import latest_ratings
from reelsmith.sources.targets import TableExistsError, Target, write_table
from reelsmith.workspace import materialize, run_concurrently

PRIMARY_KEYS = {
    "films": ("kaggle_id",),
    "people": ("person_key",),
    "genres": ("genre_key",),
    "credits": ("kaggle_id", "credit_role", "billing_no"),
    "film_genres": ("kaggle_id", "genre_key"),
    "film_ratings": ("user_id", "movie_id"),
}
# Maps each (table, column) to the parent table it references.
FOREIGN_KEYS = {
    ("credits", "kaggle_id"): "films",
    ("credits", "person_key"): "people",
    ("film_genres", "kaggle_id"): "films",
    ("film_genres", "genre_key"): "genres",
    ("film_ratings", "movie_id"): "films",
}


def load_warehouse(
    infoboxes: DataFrame, catalog: DataFrame, ratings: DataFrame, target: Target
) -> None:
    """Create the six tables and validate their keys. Films are deduplicated by id, keeping the first catalog row."""
    if existing_table := next(filter(target.exists, PRIMARY_KEYS), None):
        raise TableExistsError(existing_table)
    films = reconcile_pairs(
        clean_and_join_sources(infoboxes, catalog), extra=["catalog_pos"]
    ).dropna(subset="kaggle_id")
    films = materialize(
        dedup_keep_first(films, ["kaggle_id"], ["catalog_pos"]).drop("catalog_pos")
    )
    people, credits = _assign_surrogate_keys(
        film_credits(films, key="kaggle_id"), "person"
    )
    exploded_genres = films.select(
        "kaggle_id", F.explode(extract_entry_names(F.col("genres"))).alias("genre")
    )
    genres, film_genres = _assign_surrogate_keys(exploded_genres, "genre")
    matched_ratings = lookup(
        ratings,
        films.select(F.col("kaggle_id").alias("movie_id")),
        "movie_id",
        "left_semi",
    )
    tables = dict(
        zip(
            PRIMARY_KEYS,
            (
                films,
                people,
                genres,
                credits,
                film_genres,
                latest_ratings(matched_ratings),
            ),
        )
    )
    run_concurrently(
        films.sparkSession, lambda name: write_table(tables[name], target, name), tables
    )
    if violations := find_key_violations(target).collect():
        raise RuntimeError(
            "; ".join(f"{violation}: {n_rows} rows" for violation, n_rows in violations)
        )


def _assign_surrogate_keys(
    bridge: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Return a dimension of the column's distinct values, keyed in sort order, and ``bridge`` with keys for values."""
    dimension = materialize(
        number_rows(bridge.select(column).distinct(), f"{column}_key", [column])
    )
    return dimension, lookup(bridge, dimension, column).drop(column)


def find_key_violations(target: Target) -> DataFrame:
    """Return the ``count`` of duplicate primary keys or orphaned foreign keys for each violated constraint."""
    violations = {
        f"{table} repeats a key": target.read(table)
        .groupBy(*key)
        .count()
        .filter(F.col("count") > 1)
        for table, key in PRIMARY_KEYS.items()
    }
    for (table, column), parent in FOREIGN_KEYS.items():
        child_keys = target.read(table).select(column).distinct()
        parent_keys = target.read(parent).select(*PRIMARY_KEYS[parent])
        violations[f"{table}.{column} is not in {parent}"] = child_keys.join(
            parent_keys.toDF(column), column, "left_anti"
        )
    return (
        union_with_label(
            "fault", {label: df.select() for label, df in violations.items()}
        )
        .groupBy("fault")
        .count()
    )


def build_film_overview(target: Target) -> DataFrame:
    """Return each stored film with its ``credits``, ``genres``, number of raters and mean rating."""

    def collect_per_film(
        bridge_table: str, dimension_table: str, *fields: str
    ) -> DataFrame:
        joined = lookup(
            target.read(bridge_table),
            target.read(dimension_table),
            PRIMARY_KEYS[dimension_table],
        )
        return joined.groupBy("kaggle_id").agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias(bridge_table)
        )

    ratings_by_film = target.read("film_ratings").groupBy(
        F.col("movie_id").alias("kaggle_id")
    )
    return (
        target.read("films")
        .join(
            collect_per_film(
                "credits", "people", "credit_role", "billing_no", "person_key", "person"
            ),
            "kaggle_id",
            "left",
        )
        .join(
            collect_per_film("film_genres", "genres", "genre_key", "genre"),
            "kaggle_id",
            "left",
        )
        .join(
            ratings_by_film.agg(
                F.count("*").alias("n_raters"), F.avg("rating").alias("mean_rating")
            ),
            "kaggle_id",
            "left",
        )
        .select(
            *("kaggle_id", "imdb_id", "title"),
            F.coalesce("credits", F.array()).alias("credits"),
            F.coalesce("film_genres", F.array()).alias("genres"),
            F.zeroifnull("n_raters").alias("n_raters"),
            "mean_rating",
        )
    )
