"""Entity resolution for films that cannot be matched on IMDb id alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.casts import safe_cast
from reelsmith.functions.cells import flatten_text
from reelsmith.functions.dates import date_in
from reelsmith.functions.titles import normalise_title
from reelsmith.operators.graph import cluster_by_keys
from reelsmith.operators.joins import lookup
from reelsmith.operators.shaping import union_with_label
from reelsmith.operators.similarity import fuzzy_join
from reelsmith.plans.catalog.cleaning import filter_non_adult_rows
from reelsmith.plans.catalog.updates import film_id
from reelsmith.plans.infoboxes.cleaning import filter_film_records, get_raw_cell
from reelsmith.workspace import materialize


def match_by_title(
    infobox_fields: DataFrame, catalog: DataFrame, max_year_gap: int = 1
) -> DataFrame:
    """Fuzzy-match each film record without an IMDb id to the closest catalog title within ``max_year_gap`` years.

    Normalised titles match up to an edit distance of 2. Ties go to the earliest catalog row, and ``n_candidates``
    counts all matching rows. Both sides are deduplicated by title and year, so duplicates add no comparisons.
    """
    is_comparable = (F.col("title") != "") & F.isnotnull("year")
    unlinked = materialize(
        filter_film_records(infobox_fields, require_link=False)
        .filter(F.isnull("imdb_id"))
        .select(
            F.col("pos").alias("infobox_pos"),
            normalise_title(flatten_text(get_raw_cell("title"))).alias("title"),
            F.year(date_in(flatten_text(get_raw_cell("release_date")))).alias("year"),
        )
    ).filter(is_comparable)
    candidate_years = F.sequence(
        F.col("year") - max_year_gap, F.col("year") + max_year_gap
    )
    infobox_titles = (
        unlinked.select("title", "year")
        .distinct()
        .withColumn("catalog_year", F.explode(candidate_years))
    )
    catalog_titles = (
        filter_non_adult_rows(catalog)
        .withColumns(
            {
                "title": normalise_title(F.col("title")),
                "year": F.year(safe_cast(F.col("release_date"), "date")),
            }
        )
        .filter(is_comparable)
        .groupBy(
            F.col("title").alias("catalog_title"), F.col("year").alias("catalog_year")
        )
        .agg(
            F.min("pos").alias("catalog_pos"),
            F.min_by("imdb_id", "pos").alias("imdb_id"),
            F.count("*").alias("n"),
        )
    )
    best_matches = (
        fuzzy_join(
            infobox_titles,
            catalog_titles,
            "title",
            "catalog_title",
            on=["catalog_year"],
        )
        .groupBy("title", "year")
        .agg(
            F.min(F.struct("distance", "catalog_pos", "imdb_id")).alias("best"),
            F.sum("n").alias("n_candidates"),
        )
    )
    return lookup(unlinked, best_matches, ["title", "year"]).select(
        "infobox_pos",
        "best.catalog_pos",
        "best.imdb_id",
        "best.distance",
        "n_candidates",
    )


def build_identity_clusters(infobox_fields: DataFrame, catalog: DataFrame) -> DataFrame:
    """Group film records and catalog rows into connected components by shared IMDb id, catalog id or page URL.

    Each row gets its cluster's minimum (side, pos) as ``root_side`` and ``root_pos``, and its size as ``n_members``.
    """
    title_id = F.regexp_substr("imdb_id", F.lit(r"\Att\d+\z")).alias("title_id")
    url_key = F.concat(
        F.lit("page "), F.nullif(flatten_text(get_raw_cell("url")), F.lit(""))
    )
    catalog_id_key = F.concat(F.lit("number "), film_id().cast("string"))
    sources = {
        "infobox": filter_film_records(infobox_fields).select(
            "pos", title_id, url_key.alias("own_id")
        ),
        "catalog": filter_non_adult_rows(catalog).select(
            "pos", title_id, catalog_id_key.alias("own_id")
        ),
    }
    combined = materialize(union_with_label("side", sources))
    members = cluster_by_keys(combined, "title_id", "own_id").select(
        "side",
        "pos",
        F.coalesce("cluster", F.concat_ws(" ", "side", "pos")).alias("cluster"),
    )
    root = F.min(F.struct("side", "pos")).alias("root")
    clusters = members.groupBy("cluster").agg(root, F.count("*").alias("n_members"))
    return lookup(members, clusters, "cluster").select(
        "side",
        "pos",
        F.col("root.side").alias("root_side"),
        F.col("root.pos").alias("root_pos"),
        "n_members",
    )
