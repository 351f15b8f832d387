"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon behind the density features is learned from the labels, so it covers any language in the labelled data.
Training features use an out-of-fold lexicon to prevent target leakage; otherwise the trees would overfit to words
seen only in training. One fold is held out from tree training for calibration.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.llm.batches import batch_udf
from reelsmith.llm.columns import unpack_row, valid_utf8_text
from reelsmith.llm.examples import sample_labelled_examples
from reelsmith.llm.toxicity_features import (
    CERTAIN,
    LIKELY,
    POSSIBLE,
    STRONG,
    Lexicon,
    extract_dense_features,
    distinct_terms,
    deobfuscate_words,
)
from reelsmith.workspace import ScratchScope

N_FOLDS = 5
# Common English insults, always treated as abusive regardless of how many labels are available.
SEED_WORDS = (
    "asshole",
    "bastard",
    "bitch",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "stupid",
)
# Minimum (precision, log-likelihood ratio) for each grade. Precision is the fraction of a term's occurrences that
# are in toxic texts, and the ratio compares it with the toxic base rate.
GRADE_THRESHOLDS = {
    POSSIBLE: (0.5, 5.0),
    LIKELY: (0.6, 8.0),
    STRONG: (0.85, 12.0),
    CERTAIN: (0.98, 40.0),
}
# A stem is counted once per distinct word that has it, capped at this many occurrences per text.
MAX_USES_PER_TEXT = 4

_CALIBRATION_FOLD = 0
_EXAMPLES_PER_TASK = 25_000
_PRIOR_POINTS = 21
# Subsample features at each split so that the trees do not overfit to a single feature on small training sets.
_GBT_PARAMS = {
    "stepSize": 0.25,
    "maxBins": 64,
    "featureSubsetStrategy": "onethird",
    "minInstancesPerNode": 5,
    "seed": 0,
}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. ``trees`` and ``calibration`` are None unless the training data had both classes."""

    lexicon: Lexicon
    toxic_share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and ``predicted``, 1 if ``score >= threshold``.

    Null text is scored as empty, and identical texts get identical scores. A model without trees scores every text
    with the toxic base rate of its examples, or 0 if it had none.
    """
    input_df = docs.select(
        F.struct("*").alias("row"),
        valid_utf8_text().alias("text"),
        F.lit(N_FOLDS).alias("fold"),
    )
    if model.trees is None:
        scored_df = input_df.withColumn("score", F.lit(model.toxic_share))
    else:
        scored_df = model.calibration.transform(
            _with_raw_score(_with_features(input_df, model.lexicon), model.trees)
        )
    return unpack_row(
        scored_df,
        {
            "score": F.col("score"),
            "predicted": (F.col("score") >= threshold).cast("int"),
        },
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    seed_words: Sequence[str] = SEED_WORDS,
    n_trees: int = 20,
    tree_depth: int = 3,
) -> ToxicityModel:
    """Fit on the documents for up to ``max_examples`` ids in ``labels``, where a positive ``label_col`` means toxic.

    The lexicon contains ``seed_words`` and the top ``max_terms`` learned terms. Label rows with nulls or no matching
    document are ignored. Identical texts are deduplicated, and are toxic if any of their labels is positive.
    """
    examples = sample_labelled_examples(docs, labels, label_col, max_examples)
    text_hash = F.xxhash64("text")
    fold = F.pmod(text_hash, F.lit(N_FOLDS)).cast("int")
    is_toxic = (F.col("label") > 0).cast("int")
    with ScratchScope(docs.sparkSession) as scratch:
        examples = scratch.table(
            examples.withColumns({"draw": text_hash, "fold": fold, "label": is_toxic})
        )
        counts = np.zeros((N_FOLDS, 2), int)
        for row in examples.groupBy("fold", "label").count().collect():
            counts[row.fold, row.label] = row["count"]
        toxic_share = float(counts[:, 1].sum() / max(counts.sum(), 1))
        seed_terms = deobfuscate_words(pa.array(seed_words, pa.string()))[0].to_pylist()
        lexicon = Lexicon(
            seed_terms, np.full((len(seed_terms), N_FOLDS + 1), CERTAIN, np.int8)
        )
        if not np.delete(counts, _CALIBRATION_FOLD, axis=0).sum(axis=0).all():
            return ToxicityModel(lexicon, toxic_share)

        lexicon = _extend_lexicon(lexicon, examples, toxic_share, max_terms)
        features_df = scratch.table(
            _with_features(examples, lexicon).select(
                "draw", "fold", "label", "features"
            )
        )
        # Fix the row order so that training is deterministic.
        features_df = features_df.coalesce(
            math.ceil(counts.sum() / _EXAMPLES_PER_TASK)
        ).sortWithinPartitions("draw")
        is_holdout = F.col("fold") == _CALIBRATION_FOLD
        trees = GBTClassifier(maxIter=n_trees, maxDepth=tree_depth, **_GBT_PARAMS).fit(
            features_df.filter(~is_holdout)
        )
        return ToxicityModel(
            lexicon,
            toxic_share,
            trees,
            _fit_calibration(features_df.filter(is_holdout), trees),
        )


def _extend_lexicon(
    lexicon: Lexicon, examples: DataFrame, toxic_share: float, max_terms: int
) -> Lexicon:
    terms_udf = batch_udf(
        examples.sparkSession,
        distinct_terms,
        "array<struct<term: string, n_words: bigint>>",
    )

    def grade_out_of_fold(fold: int) -> Column:
        is_toxic, is_clean = (
            (F.col("label") == label) & (F.col("fold") != fold) for label in (1, 0)
        )
        n_uses = F.least("n_words", F.lit(MAX_USES_PER_TEXT))
        n_toxic, n_clean = (
            F.sum(F.when(condition, n_uses).otherwise(0))
            for condition in (is_toxic, is_clean)
        )
        precision = F.try_divide(n_toxic, n_toxic + n_clean)
        clean_llr = F.zeroifnull(n_clean * F.log((1 - precision) / (1 - toxic_share)))
        is_informative = (precision > toxic_share) & (F.count_if(is_toxic) > 1)
        llr = F.when(
            is_informative, n_toxic * F.log(precision / toxic_share) + clean_llr
        )
        grades_met = [
            F.when((precision >= cutoffs[0]) & (llr >= cutoffs[1]), grade)
            for grade, cutoffs in GRADE_THRESHOLDS.items()
        ]
        return F.struct(
            F.greatest(F.lit(0), *grades_met).alias("grade"), llr.alias("evidence")
        )

    occurrences = examples.select(
        "fold", "label", F.inline_outer(terms_udf("text"))
    ).dropna()
    terms = occurrences.groupBy("term").agg(
        F.array(*map(grade_out_of_fold, range(N_FOLDS + 1))).alias("by_fold")
    )
    best_fold_stats = F.array_max("by_fold")
    top_terms = (
        terms.filter(best_fold_stats["grade"] > 0)
        .orderBy(best_fold_stats.desc(), "term")
        .limit(max_terms)
    )
    learned_terms = top_terms.select("term", "by_fold.grade").collect()
    grades = np.array([row.grade for row in learned_terms], np.int8).reshape(
        -1, N_FOLDS + 1
    )
    return Lexicon(
        [*lexicon.terms, *(row.term for row in learned_terms)],
        np.vstack((lexicon.grades, grades)),
    )


def _with_features(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    features_udf = batch_udf(
        df.sparkSession,
        lambda texts, folds: extract_dense_features(texts, folds, lexicon),
        "array<double>",
    )
    return df.withColumn("features", array_to_vector(features_udf("text", "fold")))


def _with_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw_score", vector_to_array(F.col("probability"))[1]
    )


def _fit_calibration(
    features_df: DataFrame, trees: GBTClassificationModel
) -> IsotonicRegressionModel:
    """Fit isotonic calibration. Prior points on the diagonal keep it near the raw score where the fold has no data."""
    probability = F.col("id") / (_PRIOR_POINTS - 1)
    prior_points = features_df.sparkSession.range(
        _PRIOR_POINTS, numPartitions=1
    ).select(probability, probability)
    points = (
        _with_raw_score(features_df, trees)
        .select("raw_score", "label")
        .union(prior_points)
    )
    return IsotonicRegression(featuresCol="raw_score", predictionCol="score").fit(
        points
    )
