"""Preview the catalog and the film table in source order, and trace row-level lineage between them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.operators.ordering import head_rows, number_rows
from reelsmith.plans.catalog.cleaning import clean_catalog, is_kept
from reelsmith.plans.films.reconcile import (
    FALLBACK_COLUMNS,
    FILM_COLUMNS,
    join_sources,
    reconcile_pairs,
)
from reelsmith.plans.infoboxes.cleaning import clean_infoboxes
from reelsmith.workspace import materialize

_FILM_ORDER = ("infobox_pos", "catalog_pos")


class CatalogLineage(NamedTuple):
    """Each catalog row's position and outcome (``fate``), plus full-row previews of the catalog and film table."""

    fates: DataFrame
    first_catalog_rows: DataFrame
    first_films: DataFrame


def trace_catalog_lineage(
    infoboxes: DataFrame, catalog: DataFrame, n_preview_rows: int = 5
) -> CatalogLineage:
    """Label each catalog row 'final' if it reaches the film table, or with the reason it was dropped.

    The reasons are 'adult', 'corrupt', 'unmatched' and 'bad_date'. ``catalog_no`` and ``film_no`` are zero-based.
    """
    pairs = materialize(
        join_sources(
            clean_infoboxes(infoboxes), clean_catalog(catalog, on_error="null")
        )
    )
    films = reconcile_pairs(pairs, extra=_FILM_ORDER)
    numbered_films = number_rows(
        films.select(*_FILM_ORDER, *FALLBACK_COLUMNS), "film_no", _FILM_ORDER
    ).drop("infobox_pos")
    pair_results = pairs.select(*_FILM_ORDER).join(
        numbered_films, "catalog_pos", "left"
    )
    outcome = (
        F.when(F.col("adult") == "True", "adult")
        .when(~is_kept(), "corrupt")
        .when(F.isnull("infobox_pos"), "unmatched")
        .when(F.isnull("film_no"), "bad_date")
        .otherwise("final")
    )
    numbered_catalog = number_rows(
        catalog.select("pos", "adult", "id", "imdb_id", "title"), "catalog_no", ["pos"]
    )
    lineage = numbered_catalog.join(
        pair_results, F.col("pos") == F.col("catalog_pos"), "left"
    ).select(
        "pos",
        (F.col("catalog_no") - 1).alias("catalog_no"),
        *("id", "imdb_id", "title", outcome.alias("fate"), "infobox_pos"),
        (F.col("film_no") - 1).alias("film_no"),
        *FALLBACK_COLUMNS,
    )
    first_films = head_rows(films, n_preview_rows, _FILM_ORDER).select(*FILM_COLUMNS)
    return CatalogLineage(
        lineage, head_rows(catalog, n_preview_rows, ["pos"]), first_films
    )
