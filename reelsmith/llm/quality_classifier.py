"""Grade documents by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features gives each document a latent quality, and ordered thresholds split
that scale into grades: P(grade > k) = sigmoid(quality - threshold k). Each task computes the likelihood and gradient
for its partition of the examples, and the driver sums them and runs L-BFGS.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.llm.batches import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    batch_udf,
    hash_texts,
    numbers,
    is_run_start,
    pack_binary,
    mix_hashes,
    unpack_binary,
)
from reelsmith.llm.columns import valid_utf8_text
from reelsmith.llm.examples import sample_labelled_examples
from reelsmith.workspace import ScratchScope, cached, collect_at_most

MAX_GRADES = 100

_EXAMPLES_PER_TASK = 3_000
_LBFGS_HISTORY_SIZE = 8
# (pattern, placeholder) pairs that collapse each run of a character class to build a word's shape.
_WORD_SHAPE_PATTERNS = (
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{Lu}+", "A"),
    (r"\p{N}+", "0"),
)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal model: ascending ``grades``, the ``thresholds`` between them, and shared feature ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def score(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Add ``latent_quality``, ``expected_grade``, ``tail_probability`` and ``kept`` to every row.

        The tail probability is P(grade >= ``min_grade``), and a document is kept if it is at least
        ``min_probability``. Null text is scored as empty text. A model trained on a single grade always predicts it.
        A model trained on no ratings returns null grades and probabilities, and keeps every document.
        """
        weights = self.weights
        latent_udf = batch_udf(
            docs.sparkSession,
            lambda texts: _predict_latent_quality(texts, weights),
            "double",
        )
        tail_probs = [
            F.lit(1.0),
            *[
                _logistic(F.col("latent_quality") - threshold)
                for threshold in self.thresholds.tolist()
            ],
        ]
        expected_grade = tail_prob = F.lit(None).cast("double")
        if len(self.grades):
            expected_grade = sum(
                delta * prob
                for delta, prob in zip(
                    np.diff(self.grades, prepend=0).tolist(), tail_probs
                )
            )
            tail_prob = [*tail_probs, F.lit(0.0)][
                np.searchsorted(self.grades, min_grade)
            ]
        is_kept = F.coalesce(tail_prob >= min_probability, F.lit(True))
        scored_df = docs.withColumn("latent_quality", latent_udf(valid_utf8_text()))
        return scored_df.withColumns(
            {
                "expected_grade": expected_grade,
                "tail_probability": tail_prob,
                "kept": is_kept,
            }
        )


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    grade_col: str = "grade",
    max_examples: int = 20_000,
    n_features: int = 1 << 17,
    l2_penalty: float = 0.1,
    max_iterations: int = 30,
) -> OrdinalModel:
    """Fit a model on at most ``max_examples`` document ids from ``ratings``, which has ``doc_id`` and ``grade_col``.

    Grades can be any numbers; only their order is used for fitting. Ratings with a null or without a matching
    document are ignored. If a text has several ratings, the highest is used. The objective is the summed negative
    log-likelihood plus ``l2_penalty`` times half the squared norm of the weights.
    """
    spark = docs.sparkSession
    featurize = batch_udf(
        spark,
        lambda texts: _extract_packed_features(texts, n_features),
        "columns binary, values binary",
    )
    examples = sample_labelled_examples(docs, ratings, grade_col, max_examples)
    with ScratchScope(spark) as scratch:
        examples = scratch.table(
            examples.select("label", featurize("text").alias("features"))
        )
        counts = (
            examples.groupBy("label")
            .count()
            .select(F.struct("label", "count").alias(grade_col))
        )
        grades, counts = (
            np.array(sorted(collect_at_most(counts, MAX_GRADES)), float)
            .reshape(-1, 2)
            .T
        )
        if len(grades) < 2:
            return OrdinalModel(grades, np.zeros(0), np.zeros(n_features))

        cumulative_probs = np.cumsum(counts)[:-1] / counts.sum()
        initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
        initial_params = np.concatenate(
            (
                np.zeros(n_features),
                initial_thresholds[:1],
                np.log(np.diff(initial_thresholds)),
            )
        )
        n_tasks = math.ceil(counts.sum() / _EXAMPLES_PER_TASK)
        with cached(
            examples.select("label", "features.*").coalesce(n_tasks)
        ) as train_df:
            fitted_params = _minimize_lbfgs(
                lambda params: _objective(train_df, grades, params, l2_penalty),
                initial_params,
                max_iterations,
            )
    return OrdinalModel(
        grades,
        _params_to_thresholds(fitted_params[n_features:]),
        fitted_params[:n_features],
    )


def _logistic(value: Column) -> Column:
    return (1 + F.tanh(value / 2)) / 2


def _extract_features(
    texts: pa.Array, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse hashed features as (text index, column, value), where value is sqrt(count / words in the text).

    Each word yields three features: its lowercase form, its shape, and a bigram of the previous word's shape and its
    own. If the word repeats the previous one, a repeat marker replaces the previous shape.
    """
    words = TokenizedTexts.of(texts)
    shapes = words.spellings
    for pattern, placeholder in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, placeholder)
    word_hash, shape_hash = (
        hash_texts(forms)[words.spelling_no]
        for forms in (pc.utf8_lower(words.spellings), shapes)
    )
    prev_shape_hash = np.where(
        is_run_start(word_hash), np.roll(shape_hash, 1), np.uint64(1)
    ) * ~is_run_start(words.text_no)
    feature_hashes = (
        word_hash,
        shape_hash + np.uint64(1),
        prev_shape_hash * HASH_MULTIPLIER + shape_hash + np.uint64(2),
    )
    columns = [
        (mix_hashes(hashes) % np.uint64(n_features)).view(np.int64)
        for hashes in feature_hashes
    ]
    flat_indices, counts = np.unique(
        np.add(columns, words.text_no * n_features), return_counts=True
    )
    text_idx, column = np.divmod(flat_indices, n_features)
    return text_idx, column, np.sqrt(counts / words.counts[text_idx])


def _extract_packed_features(texts: pa.Array, n_features: int) -> pa.Array:
    text_idx, columns, values = _extract_features(texts, n_features)
    lengths = np.bincount(text_idx, minlength=len(texts))
    packed_arrays = [
        pack_binary(columns.astype(np.int32), lengths),
        pack_binary(values.astype(np.float32), lengths),
    ]
    return pa.StructArray.from_arrays(packed_arrays, ["columns", "values"])


def _predict_latent_quality(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    text_idx, columns, values = _extract_features(texts, len(weights))
    return pa.array(
        np.bincount(text_idx, weights[columns] * values, len(texts)), pa.float64()
    )


def _params_to_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then log gaps) to ascending thresholds."""
    return np.cumsum(
        np.concatenate((threshold_params[:1], np.exp(threshold_params[1:])))
    )


def _objective(
    examples: DataFrame, grades: np.ndarray, params: np.ndarray, l2_penalty: float
) -> tuple[float, np.ndarray]:
    weights, threshold_params = np.split(params, [len(params) - len(grades) + 1])
    thresholds = _params_to_thresholds(threshold_params)
    partial_sums = examples.mapInArrow(
        lambda batches: _compute_loss_and_gradients(
            batches, grades, thresholds, weights
        ),
        "sums binary",
    )
    sums = sum(np.frombuffer(row.sums) for row in partial_sums.collect())
    grad_weights, grad_thresholds = np.split(sums[1:], [len(weights)])
    grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
        ([1.0], np.exp(threshold_params[1:]))
    )
    return sums[0] + l2_penalty * weights @ weights / 2, np.concatenate(
        (grad_weights + l2_penalty * weights, grad_threshold_params)
    )


def _compute_loss_and_gradients(
    batches: Iterable[pa.RecordBatch],
    grades: np.ndarray,
    thresholds: np.ndarray,
    weights: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's negative log-likelihood, followed by its weight and threshold gradients."""
    bounds = np.concatenate(([-np.inf], thresholds, [np.inf]))
    loss = 0.0
    grad_weights = np.zeros(len(weights))
    grad_bounds = np.zeros(len(bounds))
    for batch in batches:
        (columns, lengths), (values, _) = unpack_binary(
            batch["columns"], np.int32
        ), unpack_binary(batch["values"], np.float32)
        row_idx, grade_idx = np.repeat(np.arange(len(batch)), lengths), np.searchsorted(
            grades, numbers(batch, "label")
        )
        latent = np.bincount(row_idx, weights[columns] * values, len(batch))
        cdf_low, cdf_high = (
            (1 + np.tanh((bounds[grade_idx + offset] - latent) / 2)) / 2
            for offset in (0, 1)
        )
        likelihood = np.maximum(cdf_high - cdf_low, 1e-15)
        grad_low = cdf_low * (1 - cdf_low) / likelihood
        grad_high = -cdf_high * (1 - cdf_high) / likelihood
        loss -= np.log(likelihood).sum()
        grad_weights -= np.bincount(
            columns, (grad_low + grad_high)[row_idx] * values, len(weights)
        )
        grad_bounds += np.bincount(grade_idx, grad_low, len(bounds)) + np.bincount(
            grade_idx + 1, grad_high, len(bounds)
        )
    yield pa.record_batch(
        {"sums": [np.concatenate(([loss], grad_weights, grad_bounds[1:-1])).tobytes()]}
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search, stopping early once a step improves the loss by 0.1% or less."""
    (loss, gradient), history = objective(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 4
            if np.abs(step).max() < 1e-9:
                return params
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= 1e-3 * loss:
            break
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
