"""Data profiles that span multiple sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.cells import flatten_text
from reelsmith.functions.expressions import is_true
from reelsmith.operators import profiling, sketches, statistics
from reelsmith.operators.casting import cast_lenient
from reelsmith.operators.filters import filter_nulls, within_bounds
from reelsmith.operators.grouping import value_counts
from reelsmith.operators.records import parse_records
from reelsmith.operators.shaping import union_with_label, aggregate_by_label, union_all
from reelsmith.plans.catalog.cleaning import is_kept, filter_non_adult_rows
from reelsmith.plans.films.reconcile import FALSE_MATCH_DATE_RANGES, filter_true_matches
from reelsmith.plans.infoboxes.cleaning import rejection
from reelsmith.workspace import checkpoint, repartition_if_small

CATALOG_NUMERIC_COLUMNS = (
    "budget",
    "revenue",
    "runtime",
    "popularity",
    "vote_average",
    "vote_count",
)


def count_by_rating(ratings: DataFrame) -> DataFrame:
    """Eagerly compute ``n_ratings`` per ``rating``, including null. Most profiles need only this aggregate."""
    return checkpoint(ratings.groupBy("rating").agg(F.count("*").alias("n_ratings")))


def count_rows_by_stage(
    infobox_fields: DataFrame,
    catalog: DataFrame,
    joined_df: DataFrame,
    rating_counts: DataFrame,
) -> DataFrame:
    """Count the rows remaining after each stage of the film job."""
    is_film = F.isnull("rejection")
    counts_by_id = (
        infobox_fields.withColumn("rejection", rejection())
        .groupBy("rejection", F.when(is_film, F.col("imdb_id")))
        .agg(F.count("*").alias("n"))
    )
    stage_aggregates = {
        "raw_records": F.sum("n"),
        "with_director_and_link": F.sum(
            F.when(is_film | (F.col("rejection") == "series"), F.col("n"))
        ),
        "without_series": F.sum(F.when(is_film, F.col("n"))),
        "deduplicated": F.count_if(is_film),
    }
    return union_all(
        [
            aggregate_by_label(
                counts_by_id,
                "stage",
                {
                    name: [F.zeroifnull(n).alias("n_rows")]
                    for name, n in stage_aggregates.items()
                },
            ),
            profiling.row_counts(
                catalog, {"raw_catalog": None, "kept_catalog": is_kept()}
            ),
            profiling.row_counts(
                joined_df,
                {
                    "joined": None,
                    "reconciled": ~is_true(within_bounds(FALSE_MATCH_DATE_RANGES)),
                },
            ),
            aggregate_by_label(
                rating_counts,
                "stage",
                {"ratings": [F.zeroifnull(F.sum("n_ratings")).alias("n_rows")]},
            ),
        ]
    )


def profile_csv_schemas(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Profile types and null counts of both CSV sources, showing where corrupt values force a string type."""
    tables = {"film_catalog": catalog, "ratings": ratings}
    return union_with_label(
        "table_name",
        {name: profiling.schema_profile(df) for name, df in tables.items()},
    )


def count_flags_and_languages(catalog: DataFrame, joined_df: DataFrame) -> DataFrame:
    """Compute value counts for three catalog columns, each at the stage where the job uses it."""
    source_by_column = {
        "adult": filter_nulls(catalog, "adult"),
        "video": filter_nulls(filter_non_adult_rows(catalog), "video"),
        "original_language": filter_true_matches(joined_df),
    }
    values_by_column = {
        name: df.select(F.col(name).alias("value_text"))
        for name, df in source_by_column.items()
    }
    unioned_df = union_with_label("column_name", values_by_column)
    return value_counts(unioned_df, "value_text", dropna=False, within=["column_name"])


def _cast_catalog_numerics(catalog: DataFrame) -> DataFrame:
    return cast_lenient(
        filter_non_adult_rows(catalog), dict.fromkeys(CATALOG_NUMERIC_COLUMNS, "double")
    )


def describe_numeric_columns(catalog: DataFrame, rating_counts: DataFrame) -> DataFrame:
    """Compute exact summary statistics for the ratings and the numeric catalog columns."""
    catalog_values = statistics.unpivot_numeric_values(
        _cast_catalog_numerics(catalog), CATALOG_NUMERIC_COLUMNS
    )
    all_values = statistics.unpivot_numeric_values(
        rating_counts, ["rating"], weight="n_ratings"
    ).unionByName(catalog_values)
    return statistics.describe_values(all_values, ["rating", *CATALOG_NUMERIC_COLUMNS])


def estimate_quartiles(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Estimate quartiles of the ratings, the numeric catalog columns and the high-cardinality rating times."""
    probabilities = list(statistics.QUARTILES.values())
    catalog_quartiles = sketches.approx_quantiles(
        _cast_catalog_numerics(catalog), CATALOG_NUMERIC_COLUMNS, probabilities
    )
    return sketches.approx_quantiles(
        ratings, ["rating", "epoch_s"], probabilities
    ).unionByName(catalog_quartiles)


def compute_rating_histogram(rating_counts: DataFrame) -> DataFrame:
    """Compute a histogram of the ratings with ten equal-width bins."""
    return statistics.compute_histogram(
        rating_counts, "rating", weight="n_ratings"
    ).withColumnRenamed("n_values", "n_ratings")


def estimate_cardinalities(
    infoboxes: DataFrame, catalog: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Estimate the number of distinct values for every column and infobox record key."""
    cells_df = parse_records(repartition_if_small(infoboxes)).select(
        F.explode("record").alias("column_name", "cell")
    )
    text_df = cells_df.withColumn("text", flatten_text(F.col("cell")))
    cardinalities = {
        "infoboxes": text_df.groupBy("column_name").agg(
            *sketches.cardinality_aggregates(F.col("text"))
        ),
        "film_catalog": sketches.compute_column_cardinality(catalog),
        "ratings": sketches.compute_column_cardinality(ratings),
    }
    return union_with_label("table_name", cardinalities)
