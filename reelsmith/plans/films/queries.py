"""Entry points that run the reconciliation and its checks on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsmith.operators.profiling import null_profile
from reelsmith.plans.films import browsing, comparison, identity, integrity, reconcile
from reelsmith.plans.infoboxes.cleaning import extract_infobox_fields
from reelsmith.sources.tables import read_table, read_tables


def _load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.clean_and_join_sources(
        *read_tables(spark, data_dir, "infoboxes", "film_catalog")
    )


def _load_infoboxes_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return extract_infobox_fields(read_table(spark, data_dir, "infoboxes")), read_table(
        spark, data_dir, "film_catalog"
    )


def reconcile_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the film table: join both sources, drop false matches and fill catalog zeros from the infobox."""
    return reconcile.reconcile_pairs(_load_pairs(spark, data_dir))


def join_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join infoboxes to catalog rows on IMDb id, with corresponding columns side by side."""
    return comparison.select_comparison_columns(_load_pairs(spark, data_dir))


def bad_date_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose release dates indicate two different films."""
    return comparison.filter_false_matches(_load_pairs(spark, data_dir))


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose sources disagree on the title."""
    return comparison.title_mismatches(_load_pairs(spark, data_dir))


def blank_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs without a catalog title."""
    return comparison.blank_titles(_load_pairs(spark, data_dir))


def missing_infobox_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose infobox release date is missing or unparseable."""
    return comparison.missing_infobox_dates(_load_pairs(spark, data_dir))


def numeric_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the sources agree on runtime, budget and revenue."""
    return comparison.numeric_agreement(_load_pairs(spark, data_dir))


def date_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs by the difference between the sources' release years."""
    return comparison.date_agreement(_load_pairs(spark, data_dir))


def company_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the sources name the same production companies for each film."""
    return comparison.compare_companies(_load_pairs(spark, data_dir))


def language_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films by infobox language cell, treating each list as a single value."""
    return comparison.count_languages(_load_pairs(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of the film table are constant."""
    return comparison.constant_columns(_load_pairs(spark, data_dir))


def film_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the reconciled film table."""
    return null_profile(reconcile_films(spark, data_dir))


def fallback_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source of each film's final runtime, budget and revenue."""
    return comparison.audit_fallback_fills(_load_pairs(spark, data_dir))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate join keys in either source, and whether their rows conflict."""
    return integrity.duplicate_keys(*_load_infoboxes_and_catalog(spark, data_dir))


def unmatched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films in either source that the join drops, with the reason."""
    return integrity.unmatched_films(*_load_infoboxes_and_catalog(spark, data_dir))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated films missing from the film table, with the reason."""
    catalog, ratings = read_tables(spark, data_dir, "film_catalog", "ratings")
    return integrity.orphan_ratings(reconcile_films(spark, data_dir), catalog, ratings)


def match_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match infoboxes without an IMDb id to catalog rows by title and release year."""
    return identity.match_by_title(*_load_infoboxes_and_catalog(spark, data_dir))


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the rows of both sources into connected components by shared ids and page URLs."""
    return identity.build_identity_clusters(
        *_load_infoboxes_and_catalog(spark, data_dir)
    )


def trace_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row with its final film or drop reason, and print the first rows of both tables."""
    lineage = browsing.trace_catalog_lineage(
        *read_tables(spark, data_dir, "infoboxes", "film_catalog")
    )
    lineage.first_catalog_rows.show()
    lineage.first_films.show()
    return lineage.fates
