"""Revenue imputation for films with no revenue in either source."""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.expressions import finite_or_null
from reelsmith.operators.crossfit import feature_array, assign_fold, out_of_fold_score
from reelsmith.plans.films.reconcile import reconcile_pairs
from reelsmith.workspace import materialize

N_FOLDS = 4

# Amounts outside this range indicate missing or misparsed values. Predictions are clamped to it.
LEAST_AMOUNT, GREATEST_AMOUNT = 1e3, 1e11
# Fallback prediction when there is no training data.
DEFAULT_REVENUE = 1e7


def _null_if_out_of_range(value: Column, low: float, high: float) -> Column:
    return F.when(value.between(low, high), value)


def _build_features() -> list[Column]:
    return [
        F.log(
            _null_if_out_of_range(F.col("budget"), LEAST_AMOUNT, GREATEST_AMOUNT)
            / DEFAULT_REVENUE
        ),
        F.log1p(_null_if_out_of_range(F.col("popularity"), 0, 1e6)) - 1.5,
        F.log1p(_null_if_out_of_range(F.col("vote_count"), 0, 1e9)) - 4,
        _null_if_out_of_range(F.col("vote_average"), 0.5, 10) - 6,
        F.log(_null_if_out_of_range(F.col("runtime"), 30, 400) / 100),
        _null_if_out_of_range(F.year("release_date"), 1880, 2100) - 2000,
        F.isnotnull("belongs_to_collection"),
    ]


def impute_revenue(pairs: DataFrame) -> DataFrame:
    """Return each film's ``known_revenue`` and ``predicted_revenue``, coalesced in that order as ``filled_revenue``.

    Fits a ridge regression on log revenue using the films with a known revenue. Folds are assigned by ``imdb_id`` to
    prevent target leakage, so errors on known films are out-of-sample. Features are centred on typical values,
    so a missing feature is treated as typical.
    """
    known_revenue = F.when(F.col("revenue") >= LEAST_AMOUNT, F.col("revenue"))
    films = materialize(
        reconcile_pairs(pairs, extra=["catalog_pos"]).select(
            "catalog_pos",
            "imdb_id",
            known_revenue.alias("known_revenue"),
            F.log(finite_or_null(known_revenue)).alias("label"),
            feature_array(_build_features()),
            assign_fold(F.col("imdb_id"), N_FOLDS),
        )
    )
    score = out_of_fold_score(
        films, lambda: LinearRegression(solver="normal", regParam=0.02), N_FOLDS
    )
    log_revenue = F.coalesce(finite_or_null(score), F.lit(math.log(DEFAULT_REVENUE)))
    predicted_revenue = F.least(
        F.greatest(F.exp(log_revenue), F.lit(LEAST_AMOUNT)), F.lit(GREATEST_AMOUNT)
    )
    predictions = films.select(
        "catalog_pos",
        "imdb_id",
        "known_revenue",
        predicted_revenue.alias("predicted_revenue"),
    )
    return predictions.withColumn(
        "filled_revenue", F.coalesce("known_revenue", "predicted_revenue")
    )
