"""Join integrity checks for rows that would fan out or be silently dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.cells import flatten_text
from reelsmith.operators.grouping import find_duplicate_keys
from reelsmith.operators.joins import lookup
from reelsmith.operators.shaping import (
    explode_labelled_rows,
    union_with_label,
    union_all,
)
from reelsmith.plans.catalog.cleaning import is_kept
from reelsmith.plans.catalog.updates import film_id
from reelsmith.plans.infoboxes.cleaning import (
    filter_film_records,
    get_raw_cell,
    rejection,
)
from reelsmith.sources.tables import CATALOG_COLUMNS
from reelsmith.workspace import checkpoint


def duplicate_keys(infobox_fields: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find duplicate join keys in either source and count the distinct row versions for each.

    Rows are compared by SHA-256 digest to avoid shuffling long text columns.
    """
    row_digest = F.sha2(F.to_json(F.array(*CATALOG_COLUMNS)), 256)
    catalog_keys = {
        f"catalog_{name}": [F.col(name).alias("key_value")]
        for name in ("id", "imdb_id")
    }
    infobox_keys = {"infobox_imdb_id": [F.col("imdb_id").alias("key_value")]}
    keyed = union_all(
        df.withColumn("digest", F.unhex(digest)).select(
            "pos", "digest", explode_labelled_rows("key_kind", keys)
        )
        for df, digest, keys in (
            (catalog.filter(is_kept()), row_digest, catalog_keys),
            (
                filter_film_records(infobox_fields),
                F.sha2("record_json", 256),
                infobox_keys,
            ),
        )
    )
    return find_duplicate_keys(
        keyed, ["key_kind", "key_value"], content="digest", position="pos"
    )


def unmatched_films(infobox_fields: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows of either source that pass cleaning but have no match in the other, with a ``reason``.

    The reason is 'no_id', 'partner_dropped' (cleaning removed the matching row) or 'no_partner'.
    """
    title = flatten_text(get_raw_cell("title")).alias("title")
    sources = {
        "infobox": infobox_fields.select(
            "pos", "imdb_id", title, rejection().isNull().alias("is_film")
        ),
        "catalog": catalog.select(
            "pos", "imdb_id", "title", is_kept().alias("is_film")
        ),
    }
    # Wrap the id in a struct for a null-safe join, so null ids match the one record that deduplication keeps for them.
    combined = checkpoint(
        union_with_label("side", sources).withColumn("key", F.struct("imdb_id"))
    )
    is_infobox = F.col("side") == "infobox"
    is_film = F.col("is_film")
    key_summary = combined.groupBy("key").agg(
        F.min(F.when(is_infobox & is_film, F.col("pos"))).alias("kept_pos"),
        (F.bool_or(is_infobox & is_film) & F.bool_or(~is_infobox & is_film)).alias(
            "both_kept"
        ),
        (F.bool_or(is_infobox) & F.bool_or(~is_infobox)).alias("both_delivered"),
    )
    reason = (
        F.when(F.isnull("imdb_id"), "no_id")
        .when(~F.col("both_delivered"), "no_partner")
        .when(~F.col("both_kept"), "partner_dropped")
    )
    return (
        lookup(combined.filter(is_film), key_summary, "key")
        .filter(~is_infobox | (F.col("pos") == F.col("kept_pos")))
        .select("side", "pos", "imdb_id", "title", reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )


def orphan_ratings(
    films: DataFrame, catalog: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the rated ids missing from the film table, with their rating count (``n_rows``) and the ``reason``."""
    rating_counts = (
        ratings.filter(F.isnotnull("movie_id"))
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_rows"))
    )
    catalog_status = catalog.groupBy(film_id().alias("movie_id")).agg(
        F.bool_or(is_kept()).alias("is_kept")
    )
    reconciled_ids = films.select(F.col("kaggle_id").alias("movie_id")).distinct()
    reason = (
        F.when(F.isnull("is_kept"), "not_in_catalog")
        .when(F.col("is_kept"), "not_reconciled")
        .otherwise("dropped_from_catalog")
    )
    orphans = rating_counts.join(reconciled_ids, "movie_id", "left_anti").join(
        catalog_status, "movie_id", "left"
    )
    return orphans.select("movie_id", "n_rows", reason.alias("reason"))
