"""Build the film table from a catalog with invalid values, for inspection rather than loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.operators.casting import cast_guarded, require_castable
from reelsmith.plans.catalog.cleaning import (
    REQUIRED_TYPES,
    clean_catalog,
    filter_non_adult_rows,
)
from reelsmith.plans.films.reconcile import FILM_COLUMNS, reconcile_movies
from reelsmith.plans.infoboxes.cleaning import clean_infoboxes
from reelsmith.plans.ratings.counts import COUNT_COLUMNS, build_movies_with_ratings

# Required catalog columns whose cast failures are tolerated here, mapped to their names in the film table.
TOLERATED_COLUMNS = {"id": "kaggle_id", "popularity": "popularity"}


def build_films_lenient(
    infoboxes: DataFrame,
    catalog: DataFrame,
    ratings: DataFrame,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Build the films with their rating counts, even if the catalog's id or popularity cannot be cast.

    A column that fails to cast is logged and set to null in every row, and its raw values go to ``kaggle_id_text``
    or ``popularity_text``, so the schema does not depend on the data. Counts are still joined to rows whose own id
    can be cast. ``identity`` lists catalog columns to prepend to the output. Nothing is written.
    """
    non_adult_rows = filter_non_adult_rows(catalog)
    failures = cast_guarded(non_adult_rows, REQUIRED_TYPES).failures
    if fatal_casts := {
        name: REQUIRED_TYPES[name] for name in failures if name not in TOLERATED_COLUMNS
    }:
        require_castable(non_adult_rows, fatal_casts)

    text_columns = {
        f"{column}_text": F.when(F.lit(name in failures), F.col(name))
        for name, column in TOLERATED_COLUMNS.items()
    }
    typed_catalog = clean_catalog(catalog.withColumns(text_columns), on_error="null")
    films = reconcile_movies(
        clean_infoboxes(infoboxes).drop("pos"),
        typed_catalog,
        extra=[*identity, *text_columns],
    )
    null_columns = {
        TOLERATED_COLUMNS[name]: F.lit(None).cast(REQUIRED_TYPES[name])
        for name in failures
    }
    films_with_counts = build_movies_with_ratings(films, ratings).withColumns(
        null_columns
    )
    return films_with_counts.select(
        *identity, *FILM_COLUMNS, *text_columns, *COUNT_COLUMNS
    )
