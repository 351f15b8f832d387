"""Join and reconcile the two cleaned sources into the film table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from reelsmith.operators.columns import rename_columns, select_columns
from reelsmith.operators.filters import drop_where, within_bounds
from reelsmith.operators.joins import join_with_suffixes
from reelsmith.operators.reconcile import fill_from_fallback
from reelsmith.plans.catalog.cleaning import clean_catalog
from reelsmith.plans.infoboxes.cleaning import extract_infobox_fields, build_typed_films

# The columns of the film table, in order.
FILM_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)

# A recent infobox joined to an old catalog row means that two different films share an IMDb id.
FALSE_MATCH_DATE_RANGES = {
    "release_date_wiki": (date(1996, 1, 1), None),
    "release_date_kaggle": (None, date(1965, 1, 1)),
}

# Measures for which the catalog uses 0 to mean unknown, mapped to (catalog column, infobox fallback column).
FALLBACK_COLUMNS = {
    "runtime": ("runtime", "running_time"),
    "budget": ("budget_kaggle", "budget_wiki"),
    "revenue": ("revenue", "box_office"),
}

_PAIR_COLUMN_RENAMES = {
    "pos_wiki": "infobox_pos",
    "pos_kaggle": "catalog_pos",
    "id": "kaggle_id",
    "url": "wikipedia_url",
}
_CATALOG_PREFERRED_COLUMNS = {
    f"{name}_kaggle": name for name in ("title", "budget", "release_date")
}


def join_sources(infoboxes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join typed infoboxes to catalog rows on IMDb id, suffixing overlapping columns with '_wiki' and '_kaggle'.

    The catalog is not deduplicated, so an infobox can appear in several pairs.
    """
    pairs = join_with_suffixes(infoboxes, catalog, "imdb_id", ("_wiki", "_kaggle"))
    return pairs.withColumnsRenamed(_PAIR_COLUMN_RENAMES)


def clean_and_join_sources(infoboxes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clean and join the two raw sources. Catalog values that fail to cast become null."""
    return join_sources(
        build_typed_films(extract_infobox_fields(infoboxes)),
        clean_catalog(catalog, on_error="null"),
    )


def filter_true_matches(pairs: DataFrame) -> DataFrame:
    """Drop the pairs whose release dates indicate a false match. Pairs with a null date are kept."""
    return drop_where(pairs, within_bounds(FALSE_MATCH_DATE_RANGES))


def reconcile_pairs(pairs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Return one film per true match, preferring catalog values and filling their zeros from the infobox.

    ``extra`` lists additional columns of ``pairs`` to keep after the film columns.
    """
    films = filter_true_matches(pairs)
    for primary, fallback in FALLBACK_COLUMNS.values():
        films = fill_from_fallback(films, primary, fallback)
    return select_columns(
        rename_columns(films, _CATALOG_PREFERRED_COLUMNS), [*FILM_COLUMNS, *extra]
    )


def reconcile_movies(
    infoboxes: DataFrame, catalog: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Build the film table from cleaned infoboxes and a cleaned catalog."""
    return reconcile_pairs(join_sources(infoboxes, catalog), extra)
