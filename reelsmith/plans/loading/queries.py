"""Predefined end-to-end ETL runs over a folder of source tables, each writing to a new scratch target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.functions.expressions import literal_array
from reelsmith.operators.casting import UncastableValuesError
from reelsmith.operators.shaping import create_single_row_df, union_with_label
from reelsmith.plans.films.queries import reconcile_films
from reelsmith.plans.loading.load import (
    MOVIES_TABLE,
    create_flat_movies_table,
    run_etl,
    run_etl_from_files,
)
from reelsmith.plans.loading.recurring import FilmStore, preview_delivery
from reelsmith.plans.loading.refresh import open_films_table
from reelsmith.plans.loading.restart import run_resumable_load
from reelsmith.plans.loading.tolerant import build_films_lenient
from reelsmith.plans.loading.warehouse import build_film_overview, load_warehouse
from reelsmith.plans.ratings.files import RATINGS_TABLE
from reelsmith.sources.deliveries import unpack_delivery
from reelsmith.sources.tables import read_table, read_tables
from reelsmith.sources.targets import (
    FolderTarget,
    TableExistsError,
    create_scratch_target,
)
from reelsmith.workspace import run_concurrently, create_scratch_folder


def _read_sources(
    spark: SparkSession, data_dir: str, catalog: str = "film_catalog"
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "infoboxes", catalog, "ratings")


def _unpack_deliveries(spark: SparkSession, data_dir: str, *sources: str) -> list[str]:
    return run_concurrently(
        spark,
        lambda source: unpack_delivery(spark, data_dir, f"{source}_files"),
        sources,
    )


def film_load_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the films and the raw ratings, and return each film with its counts per rating value."""
    return run_etl(*_read_sources(spark, data_dir), create_scratch_target(spark)).films


def film_load_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same load as :func:`film_load_full` from the delivered JSON and CSV files."""
    folders = _unpack_deliveries(spark, data_dir, "infobox", "catalog", "rating")
    return run_etl_from_files(spark, *folders, create_scratch_target(spark)).films


def film_build_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build films and rating counts from the catalog updates, keeping uncastable columns as strings."""
    return build_films_lenient(
        *_read_sources(spark, data_dir, catalog="catalog_updates"),
        identity=["update_no"],
    )


def film_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict load on the catalog and on its updates, and report the outcome and row counts of each."""

    def try_load(catalog: str) -> DataFrame:
        target = create_scratch_target(spark)
        try:
            run_etl(*_read_sources(spark, data_dir, catalog), target)
            outcome, n_bad_rows, bad_columns = "loaded", 0, []
        except UncastableValuesError as error:
            outcome, n_bad_rows, bad_columns = "rejected", error.n_rows, error.columns
        return create_single_row_df(
            spark,
            outcome=F.lit(outcome),
            n_bad_rows=F.lit(n_bad_rows).cast("bigint"),
            bad_columns=literal_array(bad_columns).cast("array<string>"),
            n_movies=F.lit(target.count(MOVIES_TABLE)).cast("bigint"),
            n_ratings=F.lit(target.count(RATINGS_TABLE)).cast("bigint"),
        )

    return union_with_label(
        "catalog_name",
        {name: try_load(name) for name in ("film_catalog", "catalog_updates")},
    )


def film_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the load partway through the ratings, restart it twice, and count the stored rows per film."""
    sources = _read_sources(spark, data_dir)
    root = create_scratch_folder(spark, "target")

    def start_load():
        return run_resumable_load(*sources, FolderTarget(spark, root), n_parts=3)

    next(report for report in start_load() if report.table == RATINGS_TABLE)
    list(start_load())
    list(start_load())

    target = FolderTarget(spark, root)
    id_columns = {MOVIES_TABLE: "kaggle_id", RATINGS_TABLE: "movie_id"}
    stored_ids = {
        table: target.read(table).select(F.col(key).alias("film_id"))
        for table, key in id_columns.items()
    }
    return (
        union_with_label("table_name", stored_ids)
        .groupBy("table_name", "film_id")
        .agg(F.count("*").alias("n_rows"))
    )


def load_movies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the film table with arrays as JSON, verify that a second load is rejected, and read the table back."""
    target = create_scratch_target(spark)
    films = reconcile_films(spark, data_dir)
    create_flat_movies_table(films, target)
    try:
        create_flat_movies_table(films, target)
    except TableExistsError:
        return target.read(MOVIES_TABLE)
    raise RuntimeError(f"the target accepted a second load of {MOVIES_TABLE}")


def refresh_movies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the film table, then apply the catalog updates twice to simulate a retry."""
    table = open_films_table(
        spark,
        create_scratch_folder(spark, MOVIES_TABLE),
        read_table(spark, data_dir, "infoboxes"),
    )
    table.start(reconcile_films(spark, data_dir))
    updates = read_table(spark, data_dir, "catalog_updates")
    table.apply(updates)
    table.apply(updates)
    return table.read()


def apply_later_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, then apply the delivered files of all three sources twice to simulate a retry."""
    root = create_scratch_folder(spark, "store")
    folders = _unpack_deliveries(spark, data_dir, "infobox", "catalog", "rating")
    FilmStore(spark, root).load(*_read_sources(spark, data_dir))
    for _ in range(2):
        FilmStore(spark, root).apply(*folders)
    return FilmStore(spark, root).films()


def diff_film_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films that the delivered files would add, remove or change, with the affected columns."""
    sources = read_tables(spark, data_dir, "infoboxes", "film_catalog")
    return preview_delivery(
        *sources, *_unpack_deliveries(spark, data_dir, "infobox", "catalog")
    )


def load_film_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load normalized tables of films, people, genres and latest ratings, and return an overview of each film."""
    target = create_scratch_target(spark)
    load_warehouse(*_read_sources(spark, data_dir), target)
    return build_film_overview(target)
