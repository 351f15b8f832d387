"""Incremental loads: apply later deliveries of all three sources to a loaded target, or preview them.

Infoboxes are upserted by title id. Delivered catalog rows replace all existing rows with the same film id,
and a row flagged as adult acts as a delete. Ratings are append-only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.operators.joins import lookup
from reelsmith.operators.keysets import KeySet
from reelsmith.operators.reconcile import diff_tables
from reelsmith.operators.shaping import create_single_row_df, union_all
from reelsmith.plans.catalog.cleaning import clean_catalog
from reelsmith.plans.catalog.updates import film_id, is_valid_update
from reelsmith.plans.films.reconcile import reconcile_movies
from reelsmith.plans.infoboxes.cleaning import CLEAN_COLUMNS, clean_infoboxes
from reelsmith.plans.infoboxes.files import read_infobox_delivery
from reelsmith.plans.loading.load import read_catalog_folder
from reelsmith.plans.ratings.counts import (
    merge_counts,
    join_rating_counts,
    compute_rating_counts,
)
from reelsmith.sources.csv_files import read_plain_csv
from reelsmith.sources.json_files import RECORD_ORDER_COLUMNS
from reelsmith.sources.snapshots import BUCKET_BYTES, SnapshotStore
from reelsmith.sources.tables import CATALOG_COLUMNS, RATING_TYPES, SCHEMAS
from reelsmith.sources.targets import FolderTarget, append_once
from reelsmith.workspace import materialize

FIRST_LOAD = "first"
RATING_PARTS = "rating_parts"

_TABLE_KEYS = {
    "movies": "imdb_id",
    "counts": "movie_id",
    "infoboxes": "imdb_id",
    "catalog": "imdb_id",
    "catalog_ids": "id",
    "deliveries": "name",
}


@dataclass(frozen=True)
class _ChangeSet:
    """A delivery's cleaned infoboxes and catalog rows, and the title ids and film ids whose rows it replaces."""

    infoboxes: DataFrame
    catalog: DataFrame
    replaced_titles: KeySet
    replaced_ids: KeySet

    @classmethod
    def of(cls, records: DataFrame, catalog: DataFrame, on_error: str) -> _ChangeSet:
        typed_catalog = _prepare_catalog_for_join(catalog, on_error)
        infoboxes = materialize(
            _prepare_infoboxes_for_join(records, RECORD_ORDER_COLUMNS)
        )
        film_ids = materialize(
            catalog.filter(is_valid_update()).select(film_id().alias("id")).distinct()
        )
        return cls(
            infoboxes,
            typed_catalog,
            KeySet(infoboxes.select("imdb_id")),
            KeySet(film_ids),
        )

    def touched_titles(self, catalog_ids: DataFrame) -> KeySet:
        """Return the title ids with an inserted or deleted row in either source."""
        changed_dfs = (
            self.infoboxes,
            self.catalog,
            lookup(catalog_ids, self.replaced_ids.keys, "id", "left_semi"),
        )
        return KeySet(
            materialize(
                union_all(df.select("imdb_id") for df in changed_dfs).distinct()
            )
        )

    def applied_to_infoboxes(self, existing: DataFrame) -> DataFrame:
        return self.replaced_titles.others(existing).unionByName(self.infoboxes)

    def applied_to_catalog(self, existing: DataFrame) -> DataFrame:
        return self.replaced_ids.others(existing).unionByName(
            self.catalog.select(*existing.columns)
        )

    def new_films(
        self, titles: KeySet, infoboxes: DataFrame, catalog: DataFrame
    ) -> DataFrame:
        """Rebuild the films for the affected ``titles`` by applying the delivery to the existing sources."""
        infoboxes = titles.matching(infoboxes)
        catalog = titles.matching(catalog)
        infoboxes = lookup(
            infoboxes, self.replaced_titles.keys, "imdb_id", "left_anti"
        ).unionByName(self.infoboxes)
        catalog = lookup(
            catalog, self.replaced_ids.keys, "id", "left_anti"
        ).unionByName(self.catalog)
        return reconcile_movies(infoboxes, catalog)


def _prepare_infoboxes_for_join(
    records: DataFrame, order_by: tuple[str, ...] = ("pos",)
) -> DataFrame:
    return (
        clean_infoboxes(records, order_by)
        .select(*CLEAN_COLUMNS)
        .dropna(subset="imdb_id")
    )


def _prepare_catalog_for_join(catalog: DataFrame, on_error: str) -> DataFrame:
    return clean_catalog(catalog.select(*CATALOG_COLUMNS), on_error).dropna(
        subset="imdb_id"
    )


class FilmStore:
    """Stores films and ratings in a ``folder``, along with the cleaned sources that later deliveries merge into.

    Ratings are stored as one part per delivery. A part is visible only once the snapshot lists it, so films, counts
    and ratings are committed atomically by a single rename.
    """

    def __init__(
        self, spark: SparkSession, folder: str, bucket_bytes: int = BUCKET_BYTES
    ):
        self._spark = spark
        self._tables = SnapshotStore(
            spark,
            f"{folder}/current",
            _TABLE_KEYS,
            bucket_bytes=bucket_bytes,
            codec="zstd",
        )
        self._parts = FolderTarget(spark, folder)

    def load(
        self, infoboxes: DataFrame, catalog: DataFrame, ratings: DataFrame
    ) -> None:
        """Run the initial load. An invalid catalog fails it before anything is written."""
        typed_catalog = _prepare_catalog_for_join(catalog, on_error="raise")
        cleaned_infoboxes = materialize(_prepare_infoboxes_for_join(infoboxes))
        self._tables.publish(
            1,
            movies=reconcile_movies(cleaned_infoboxes, typed_catalog),
            counts=compute_rating_counts(self._store_ratings(ratings, FIRST_LOAD)),
            infoboxes=cleaned_infoboxes,
            catalog=typed_catalog,
            catalog_ids=typed_catalog.select("id", "imdb_id").dropna(),
            deliveries=create_single_row_df(self._spark, name=F.lit(FIRST_LOAD)),
        )

    def films(self) -> DataFrame:
        """Return each film with its counts per rating value."""
        version = self._tables.version()
        return join_rating_counts(
            self._tables.read("movies", version), self._tables.read("counts", version)
        )

    def ratings(self) -> DataFrame:
        part_names = [name for (name,) in self._tables.read("deliveries").collect()]
        return self._parts.read_parts(RATING_PARTS, part_names, SCHEMAS["ratings"])

    def apply(
        self, infobox_folder: str, catalog_folder: str, rating_folder: str
    ) -> bool:
        """Apply a delivery, reconciling only the affected title ids. Returns False if it was already applied.

        Deliveries are identified by a content fingerprint. An invalid catalog raises ``UncastableValuesError``
        and leaves the store unchanged.
        """
        tables = self._tables
        version = self._tables.version()
        records = read_infobox_delivery(self._spark, infobox_folder).records
        catalog_rows = read_catalog_folder(self._spark, catalog_folder)
        ratings = read_plain_csv(self._spark, rating_folder, RATING_TYPES)
        fingerprint = _compute_fingerprint(records, catalog_rows, ratings)
        deliveries = tables.read("deliveries")
        if not deliveries.filter(F.col("name") == fingerprint).isEmpty():
            return False

        changes = _ChangeSet.of(records, catalog_rows, on_error="raise")
        added_counts = materialize(
            compute_rating_counts(self._store_ratings(ratings, fingerprint))
        )
        counts = tables.touched("counts", added_counts)
        catalog_ids = tables.touched("catalog_ids", changes.replaced_ids.keys)
        titles = changes.touched_titles(catalog_ids.rows)
        infoboxes, catalog, movies = (
            tables.touched(table, titles.keys)
            for table in ("infoboxes", "catalog", "movies")
        )
        films = titles.others(movies.rows).unionByName(
            changes.new_films(titles, infoboxes.rows, catalog.rows)
        )
        infoboxes = infoboxes.holding(changes.applied_to_infoboxes(infoboxes.rows))
        catalog = catalog.holding(changes.applied_to_catalog(catalog.rows))
        tables.publish(
            version + 1,
            movies=movies.holding(films),
            counts=counts.holding(merge_counts(counts.rows, added_counts)),
            infoboxes=infoboxes,
            catalog=catalog,
            catalog_ids=catalog_ids.holding(
                changes.applied_to_catalog(catalog_ids.rows).dropna()
            ),
            deliveries=deliveries.union(
                create_single_row_df(self._spark, name=F.lit(fingerprint))
            ),
        )
        return True

    def _store_ratings(self, ratings: DataFrame, part_name: str) -> DataFrame:
        append_once(ratings.select(*RATING_TYPES), self._parts, RATING_PARTS, part_name)
        return self._parts.read_parts(RATING_PARTS, [part_name], SCHEMAS["ratings"])


def _compute_fingerprint(*tables: DataFrame) -> str:
    hashes = union_all(
        table.select(F.xxhash64("*").cast("decimal(38)").alias("hash"))
        for table in tables
    )
    return "_".join(map(str, hashes.agg(F.count("*"), F.sum("hash")).first()))


def preview_delivery(
    infoboxes: DataFrame, catalog: DataFrame, infobox_folder: str, catalog_folder: str
) -> DataFrame:
    """Return the films that a delivery would add, remove or change in the table built from the two raw sources.

    Uncastable values are treated as null, and amounts are compared in whole dollars. Nothing is loaded.
    """
    spark = infoboxes.sparkSession
    delivery = read_infobox_delivery(
        spark, infobox_folder
    ).records, read_catalog_folder(spark, catalog_folder)
    changes = _ChangeSet.of(*delivery, on_error="null")
    cleaned_infoboxes = materialize(_prepare_infoboxes_for_join(infoboxes))
    typed_catalog = _prepare_catalog_for_join(catalog, on_error="null")
    titles = changes.touched_titles(typed_catalog.select("id", "imdb_id"))
    old_films = reconcile_movies(
        titles.matching(cleaned_infoboxes), titles.matching(typed_catalog)
    )
    new_films = changes.new_films(titles, cleaned_infoboxes, typed_catalog)
    rounded_amounts = {name: F.round(name) for name in ("budget", "revenue")}
    return diff_tables(
        old_films.withColumns(rounded_amounts),
        new_films.withColumns(rounded_amounts),
        ["imdb_id", "kaggle_id"],
    )
