"""Clean, reconcile and load the sources, from DataFrames or from folders of source files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelsmith.plans.catalog.cleaning import clean_catalog
from reelsmith.plans.films.reconcile import reconcile_movies
from reelsmith.plans.infoboxes.cleaning import clean_infoboxes
from reelsmith.plans.infoboxes.files import (
    read_infobox_delivery,
    report_unreadable_files,
)
from reelsmith.plans.ratings.counts import build_movies_with_ratings
from reelsmith.plans.ratings.files import RATINGS_TABLE, read_rating_files
from reelsmith.sources.csv_files import read_csv_records
from reelsmith.sources.json_files import RECORD_ORDER_COLUMNS
from reelsmith.sources.tables import CATALOG_COLUMNS
from reelsmith.sources.targets import LoadReport, Target, nested_to_json, write_table
from reelsmith.workspace import materialize, run_concurrently

MOVIES_TABLE = "movies"


@dataclass(frozen=True)
class LoadResult:
    """The films with their rating counts, and a report for each table that was written."""

    films: DataFrame
    reports: tuple[LoadReport, ...] = ()


def build_films(
    infoboxes: DataFrame, catalog: DataFrame, order_by: Sequence[str] = ("pos",)
) -> DataFrame:
    """Build the film table from the raw sources. Raises ``UncastableValuesError`` if the catalog is invalid."""
    return reconcile_movies(
        clean_infoboxes(infoboxes, order_by), clean_catalog(catalog, on_error="raise")
    )


def create_flat_movies_table(films: DataFrame, target: Target) -> LoadReport:
    """Create ``movies`` with arrays serialized as JSON, for consumers that support only scalar types."""
    return write_table(nested_to_json(films), target, MOVIES_TABLE)


def run_etl(
    infoboxes: DataFrame,
    catalog: DataFrame,
    ratings: DataFrame,
    target: Target | None = None,
    order_by: Sequence[str] = ("pos",),
) -> LoadResult:
    """Build the film table and, given a ``target``, create ``movies`` there and append the raw ``ratings``.

    An invalid catalog fails the job before anything is written, and an existing ``movies`` table fails it
    before any rating is appended. ``order_by`` sets the precedence of duplicate infoboxes for a film.
    """
    films = build_films(infoboxes, catalog, order_by)
    if target is None:
        return LoadResult(build_movies_with_ratings(films, ratings))
    has_existing_ratings = target.exists(RATINGS_TABLE)
    reports = (
        write_table(films, target, MOVIES_TABLE),
        write_table(ratings, target, RATINGS_TABLE, mode="append"),
    )
    if target.reads_in_parallel:
        films = target.read(MOVIES_TABLE, films.schema)
        ratings = (
            ratings
            if has_existing_ratings
            else target.read(RATINGS_TABLE, ratings.schema)
        )
    return LoadResult(build_movies_with_ratings(films, ratings), reports)


def read_catalog_folder(
    spark: SparkSession, folder: str, columns: Sequence[str] | None = CATALOG_COLUMNS
) -> DataFrame:
    """Read the raw catalog rows and materialize them, since a load scans them to validate and again to transform."""
    return materialize(
        read_csv_records(spark, folder, columns)
        .select("record.*")
        .select(*CATALOG_COLUMNS)
    )


def run_etl_from_files(
    spark: SparkSession,
    infobox_folder: str,
    catalog_folder: str,
    rating_folder: str,
    target: Target,
    catalog_columns: Sequence[str] | None = CATALOG_COLUMNS,
) -> LoadResult:
    """Run :func:`run_etl` on JSON arrays of infoboxes, catalog CSV files and rating CSV files.

    Unreadable JSON files are skipped and recorded in the target's ``unreadable_files``.
    ``catalog_columns`` lists the columns of the catalog files; if None, they are read from a header.
    """
    readers = (
        lambda: read_infobox_delivery(spark, infobox_folder),
        lambda: read_catalog_folder(spark, catalog_folder, catalog_columns),
        lambda: read_rating_files(spark, rating_folder),
    )
    infoboxes, catalog, ratings = run_concurrently(spark, lambda read: read(), readers)
    result = run_etl(
        infoboxes.records, catalog, ratings, target, order_by=RECORD_ORDER_COLUMNS
    )
    report_unreadable_files(infoboxes, target)
    return result
