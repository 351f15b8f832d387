"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits several
centroids per language, so one language can cover dissimilar scripts or registers. A text is rejected if its
similarity to the nearest centroid is much lower than expected for a text of its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsmith.functions.expressions import literal_map
from reelsmith.llm.batches import (
    batch_udf,
    numbers,
    unpack_binary,
    configure_arrow_batch_size,
)
from reelsmith.llm.columns import valid_utf8_text, with_struct_fields
from reelsmith.workspace import collect_at_most

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3

_K_MEANS_ITERATIONS = 10
_SAMPLING_RANGE = 1 << 40
_SPACE = np.uint32(ord(" "))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class _NgramCounter:
    """Counts hashed character n-grams in lowercased text, collapsing each run of non-letters to a single space.

    Identifiers such as keys and hashes carry no language signal, and their rare n-grams would dominate a short text.
    They are therefore ignored unless the text has no other letters.
    """

    bits: int

    @cached_property
    def _is_letter(self) -> np.ndarray:
        return np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        is_letter = self._is_letter[code_points]
        if not is_letter.any():
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if (is_prose := is_letter & ~_in_identifier(code_points)).any():
            is_letter = is_prose
        code_points = np.where(is_letter, code_points, _SPACE)[
            is_letter | np.concatenate(([True], is_letter[:-1]))
        ]
        hashes = [code_points * _HASH_MULTIPLIER]
        for shift in range(1, MAX_NGRAM_LENGTH):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                (prefix_hashes ^ (prefix_hashes >> 15) ^ code_points[shift:])
                * _HASH_MULTIPLIER
            )
        return np.unique(np.concatenate(hashes) >> (32 - self.bits), return_counts=True)

    def unit_vector(self, text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        feature_ids, counts = self.count(text)
        weights = (1 + np.log(counts)) * idf[feature_ids]
        return feature_ids, weights / np.sqrt(weights @ weights)


def _in_identifier(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points in lowercased text that are in an ASCII alphanumeric run containing a digit."""
    is_digit = (code_points >= ord("0")) & (code_points <= ord("9"))
    if not is_digit.any():
        return is_digit
    is_alnum = is_digit | (code_points >= ord("a")) & (code_points <= ord("z"))
    run_ids = np.cumsum(~is_alnum)
    return is_alnum & (np.bincount(run_ids, is_digit) > 0)[run_ids]


@dataclass(frozen=True)
class LanguageModel:
    """Fitted classifier with one ``centroids`` column per ``languages`` entry, plus per-language training medians."""

    grams: _NgramCounter
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    usual_cosine: np.ndarray
    usual_n_grams: np.ndarray

    def classify(
        self, text: str, min_similarity_ratio: float
    ) -> tuple[str, float, bool]:
        feature_ids, weights = self.grams.unit_vector(text, self.idf)
        if not len(feature_ids) or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = weights @ self.centroids[feature_ids]
        nearest = cosines.argmax()
        # Short texts overlap little with any centroid: cosine similarity scales with the square root of the n-gram count.
        expected_cosine = (
            self.usual_cosine[nearest]
            * min(1.0, len(feature_ids) / self.usual_n_grams[nearest]) ** 0.5
        )
        return (
            self.languages[nearest],
            min(cosines[nearest], 1.0),
            bool(cosines[nearest] < min_similarity_ratio * expected_cosine),
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_similarity_ratio: float = 0.6
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to each row, based only on its full text.

    ``lang_pred`` is the language of the nearest centroid, and ``score`` is the cosine similarity to that centroid.
    ``rejected`` is true if the score is below ``min_similarity_ratio`` times the expected similarity. Ties are broken
    alphabetically by language. Text that is null or has no letters is labelled "und", scored 0 and rejected. The same
    applies to every text if the model had no training examples.
    """

    def classify_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.classify(text, min_similarity_ratio) for text in texts.to_pylist()],
            _PREDICTION_TYPE,
        )

    predict_udf = batch_udf(
        docs.sparkSession,
        classify_batch,
        "lang_pred string, score double, rejected boolean",
    )
    return with_struct_fields(docs, predict_udf(valid_utf8_text()))


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 3,
    examples_per_language: int = 1_000,
    feature_bits: int = 15,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows whose language is null or "und" or whose text has no letters.

    Document frequencies are computed over all remaining rows. Each language's centroids are fitted on up to
    ``examples_per_language`` distinct texts, sampled by hash. Fails if there are more than ``max_languages`` languages.
    """
    configure_arrow_batch_size(docs.sparkSession)
    labelled_df = docs.filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
    )
    labelled_df = labelled_df.select("lang", valid_utf8_text().alias("text"))
    grams = _NgramCounter(feature_bits)
    lang_counts = labelled_df.groupBy("lang").agg(
        F.count("*").alias("n_rows"), F.approx_count_distinct("text").alias("n_texts")
    )
    lang_counts = collect_at_most(
        lang_counts.select(F.struct("*").alias("lang")), max_languages
    )
    idf = _inverse_document_frequencies(
        labelled_df, grams, sum(row.n_rows for row in lang_counts)
    )

    # Downsample by hash first so each window partition stays close to the sample size, even for large languages.
    sample_rates = literal_map(
        {
            row.lang: 1.5 * examples_per_language / max(row.n_texts, 1)
            for row in lang_counts
        },
        "double",
    )
    sampled_df = labelled_df.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE
    )
    sampled_df = sampled_df.filter(
        F.col("draw") < sample_rates[F.col("lang")]
    ).dropDuplicates(["lang", "draw"])
    tfidf_udf = batch_udf(
        docs.sparkSession,
        partial(_compute_tfidf_vectors, grams=grams, idf=idf),
        "columns binary, weights binary",
    )
    vectors = sampled_df.select(
        "lang", "draw", tfidf_udf("text").alias("vector")
    ).select("lang", "draw", "vector.*")
    ranked_df = vectors.withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    examples_by_lang = ranked_df.filter(
        F.col("place") <= examples_per_language
    ).groupBy("lang")
    fitted = examples_by_lang.applyInArrow(
        lambda examples: _fit_spherical_kmeans(
            examples.sort_by("place"), centroids_per_language, len(idf)
        ),
        "lang string, centroid binary, usual_cosine double, usual_n_grams double",
    )
    fitted = fitted.toArrow().sort_by("lang")
    centroids = (
        unpack_binary(fitted["centroid"], np.float32)[0].reshape(-1, len(idf)).T.copy()
    )
    medians = numbers(fitted, "usual_cosine"), numbers(fitted, "usual_n_grams")
    return LanguageModel(grams, idf, fitted["lang"].to_pylist(), centroids, *medians)


def _inverse_document_frequencies(
    labelled_df: DataFrame, grams: _NgramCounter, n_rows: int
) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << grams.bits, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts[grams.count(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = labelled_df.select("text").mapInArrow(
        count_document_frequencies, "feature bigint, n bigint"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.bincount(
        numbers(totals, "feature"), numbers(totals, "n"), 1 << grams.bits
    )
    return np.log((1 + n_rows) / (1 + frequencies)) + 1


def _compute_tfidf_vectors(
    texts: pa.Array, grams: _NgramCounter, idf: np.ndarray
) -> pa.Array:
    vectors = (grams.unit_vector(text, idf) for text in texts.to_pylist())
    serialized_vectors = [
        (feature_ids.tobytes(), weights.astype(np.float32).tobytes())
        for feature_ids, weights in vectors
    ]
    return pa.array(
        serialized_vectors, pa.struct({"columns": pa.binary(), "weights": pa.binary()})
    )


def _fit_spherical_kmeans(
    examples: pa.Table, n_centroids: int, n_features: int
) -> pa.Table:
    """Run spherical k-means on one language's examples, using the first ``n_centroids`` as initial centroids."""
    (feature_ids, lengths), (weights, _) = unpack_binary(
        examples["columns"], np.uint32
    ), unpack_binary(examples["weights"], np.float32)
    row_ids = np.repeat(np.arange(len(examples)), lengths)
    assignments = np.arange(len(examples))
    for _ in range(_K_MEANS_ITERATIONS):
        active_clusters = np.unique(assignments[assignments < n_centroids])
        sums = np.array(
            [
                np.bincount(
                    feature_ids,
                    weights * (assignments == cluster_id)[row_ids],
                    n_features,
                )
                for cluster_id in active_clusters
            ]
        )
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        cosines = np.array(
            [
                np.bincount(row_ids, centroid[feature_ids] * weights, len(examples))
                for centroid in centroids
            ]
        )
        assignments = cosines.argmax(axis=0)
    medians = {
        "usual_cosine": np.median(cosines.max(axis=0)),
        "usual_n_grams": np.median(lengths),
    }
    language = examples["lang"][0].as_py()
    return pa.Table.from_pylist(
        [
            {
                "lang": language,
                "centroid": centroid.astype(np.float32).tobytes(),
                **medians,
            }
            for centroid in centroids
        ]
    )
