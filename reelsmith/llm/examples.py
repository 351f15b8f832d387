"""Size-limited samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.expressions import finite_or_null
from reelsmith.llm.columns import valid_utf8_text


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` document IDs by hash and return each distinct ``text`` with its numeric ``label``.

    Rows with a missing ID or label are dropped. If an ID or text has conflicting labels, the maximum is used.
    Only the sampled IDs are broadcast, so the corpus is scanned once and never shuffled.
    """
    valid_labels = labels.select(
        "doc_id", finite_or_null(F.col(label_col).cast("double")).alias("label")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return examples.groupBy("text").agg(F.max("label").alias("label"))
