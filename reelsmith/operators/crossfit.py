"""Cross-fitted linear models that give every row an out-of-fold score."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.expressions import literal_array
from reelsmith.workspace import run_concurrently


def assign_fold(group_key: Column, n_folds: int) -> Column:
    """Assign a ``fold`` by hashing ``group_key``, so that all rows of a group are in the same fold."""
    return F.pmod(F.xxhash64(group_key), n_folds).cast("int").alias("fold")


def feature_array(values: Sequence[Column]) -> Column:
    """Build ``features`` for a linear model: each value, with nulls imputed as 0, followed by its null indicator."""
    doubles = F.array(*[value.cast("double") for value in values])
    pairs = F.transform(
        doubles, lambda x: F.array(F.zeroifnull(x), F.isnull(x).cast("double"))
    )
    return F.flatten(pairs).alias("features")


def out_of_fold_score(
    df: DataFrame, estimator_factory: Callable[[], Estimator], n_folds: int
) -> Column:
    """Fit one linear model per fold on the labelled rows of the other folds, and return its linear score.

    ``df`` has ``features``, ``fold`` and a ``label`` that is null where unknown. It is scanned several times,
    so it should be materialized. The score is null for a fold with no training data.
    """
    return linear_score(out_of_fold_weights(df, estimator_factory, n_folds))


def out_of_fold_weights(
    df: DataFrame, estimator_factory: Callable[[], Estimator], n_folds: int
) -> Column:
    """Return the coefficients, followed by the intercept, that :func:`out_of_fold_score` uses for a row's ``fold``."""
    labelled_df = df.filter(F.isnotnull("label")).select(
        "fold", "label", array_to_vector("features").alias("features")
    )
    folds_with_labels = {
        row.fold for row in labelled_df.select("fold").distinct().collect()
    }

    def fit_fold(fold: int) -> Column:
        if not folds_with_labels - {fold}:
            return F.lit(None).cast("array<double>")
        model = estimator_factory().fit(labelled_df.filter(F.col("fold") != fold))
        return literal_array([*model.coefficients.toArray().tolist(), model.intercept])

    return F.get(
        F.array(*run_concurrently(df.sparkSession, fit_fold, range(n_folds))), "fold"
    )


def linear_score(weights: Column) -> Column:
    """Return the dot product of a row's ``features`` and the coefficients in ``weights``, plus the intercept."""
    terms = F.zip_with(
        weights, F.array_append("features", 1.0), lambda weight, value: weight * value
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def max_possible_score(weights: Column, upper_bounds: Sequence[Column]) -> Column:
    """Return the maximum score of a :func:`feature_array` whose values are null or between 0 and their upper bounds.

    A null upper bound means that the value is null.
    """
    total = F.get(weights, 2 * len(upper_bounds))
    for i, bound in enumerate(upper_bounds):
        value_weight = F.get(weights, 2 * i)
        null_weight = F.get(weights, 2 * i + 1)
        total += F.when(F.isnull(bound), null_weight).otherwise(
            F.greatest(null_weight, value_weight * bound, F.lit(0.0))
        )
    return total
