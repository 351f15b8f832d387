"""Source table schemas and Parquet readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Catalog columns, in CSV file order.
CATALOG_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)

# Rating columns and their types, in CSV file order.
RATING_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "epoch_s": "bigint",
}

MAIN_SOURCES = ("infoboxes", "film_catalog", "ratings")

_CATALOG_COLUMNS_DDL = ", ".join(f"{name} string" for name in CATALOG_COLUMNS)
_PACKED_FILES_SCHEMA = "file_no bigint, file_name string, file_text string"

SCHEMAS = {
    "infoboxes": "pos bigint, record_json string",
    "film_catalog": f"pos bigint, {_CATALOG_COLUMNS_DDL}",
    "ratings": ", ".join(f"{name} {dtype}" for name, dtype in RATING_TYPES.items()),
    "catalog_updates": f"update_no bigint, changed_at timestamp_ntz, {_CATALOG_COLUMNS_DDL}",
    "infobox_files": _PACKED_FILES_SCHEMA,
    "catalog_files": _PACKED_FILES_SCHEMA,
    "rating_files": _PACKED_FILES_SCHEMA,
    "fx_rates": "mark string, valid_from date, usd_per_unit double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. The explicit schema avoids a schema inference job over the file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
