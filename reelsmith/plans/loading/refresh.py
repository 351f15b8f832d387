"""Incrementally refresh a stored film table from catalog updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsmith.operators.joins import lookup
from reelsmith.plans.catalog.cleaning import clean_catalog
from reelsmith.plans.catalog.updates import IncrementalTable
from reelsmith.plans.films.reconcile import reconcile_movies
from reelsmith.plans.infoboxes.cleaning import extract_infobox_fields, build_typed_films


def open_films_table(
    spark: SparkSession, folder: str, infoboxes: DataFrame
) -> IncrementalTable:
    """Open the film table for incremental catalog updates. Only the changed films' infoboxes are cleaned."""

    def reconcile_changed(changed_rows: DataFrame) -> DataFrame:
        catalog = clean_catalog(changed_rows, on_error="null")
        matched_infoboxes = lookup(
            extract_infobox_fields(infoboxes),
            catalog.select("imdb_id").distinct(),
            "imdb_id",
            "left_semi",
        )
        return reconcile_movies(
            build_typed_films(matched_infoboxes), catalog, extra=["update_no"]
        )

    return IncrementalTable(spark, folder, "kaggle_id", reconcile_changed)
