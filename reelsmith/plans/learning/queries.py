"""Entry points that run the machine learning jobs against a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsmith.operators.records import parse_records
from reelsmith.plans.films.queries import reconcile_films
from reelsmith.plans.films.reconcile import clean_and_join_sources
from reelsmith.plans.infoboxes.cleaning import extract_infobox_fields
from reelsmith.plans.learning import matching, revenue, shapes, synonyms
from reelsmith.plans.ratings.counts import compute_rating_counts
from reelsmith.sources.deliveries import unpack_delivery
from reelsmith.sources.json_files import read_json_records
from reelsmith.sources.tables import read_table, read_tables
from reelsmith.workspace import repartition_if_small


def impute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's revenue, imputing values that are missing from both sources."""
    return revenue.impute_revenue(
        clean_and_join_sources(
            *read_tables(spark, data_dir, "infoboxes", "film_catalog")
        )
    )


def learn_record_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each film infobox to a catalog row by content, regardless of its existing link."""
    infoboxes, catalog = read_tables(spark, data_dir, "infoboxes", "film_catalog")
    return matching.match_records_by_content(extract_infobox_fields(infoboxes), catalog)


def cluster_rating_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster films that have enough ratings by their rating distribution."""
    return shapes.cluster_rating_distributions(
        compute_rating_counts(read_table(spark, data_dir, "ratings"))
    )


def suggest_synonym_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest keys in the existing and newly delivered infoboxes that are likely synonyms of another field."""
    new_records = read_json_records(
        spark, unpack_delivery(spark, data_dir, "infobox_files")
    )
    all_records = (
        read_table(spark, data_dir, "infoboxes")
        .select("record_json")
        .unionByName(new_records.select("record_json"))
    )
    return synonyms.suggest_synonyms(
        parse_records(repartition_if_small(all_records)),
        peers=synonyms.is_film_record(),
    )
