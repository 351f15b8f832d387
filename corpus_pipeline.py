"""Training data pipeline: language filtering, near-duplicate and substring deduplication, source mixing, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the source table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.llm import bpe
from reelsmith.llm.columns import WORD_PATTERN, text_or_empty
from reelsmith.llm.jaccard_join import JaccardJoin
from reelsmith.llm.language_id import fit_language_model, identify_languages
from reelsmith.llm.mixing import assign_cyclic_weights, mix_sources
from reelsmith.llm.suffix_dedup import remove_repeated_spans
from reelsmith.llm.tables import read_corpus_table
from reelsmith.workspace import ScratchScope

SOURCE_WEIGHTS = (5, 2, 1)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not closely match any of the corpus's labelled languages."""
    texts_df = docs.select(F.struct("*").alias("document"), "text")
    return (
        identify_languages(texts_df, fit_language_model(docs))
        .filter(~F.col("rejected"))
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 bytes or more that occur in an earlier document, then drop documents with no words left."""
    deduped_df = remove_repeated_spans(docs, min_bytes=50).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample by source weight to a budget of 150% of the corpus word count. A document appears at most twice."""
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.5,
        max_epochs=2,
    ).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ids and whether they decode back to the original text."""
    return bpe.round_trip(docs, bpe.load_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == text_or_empty().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with ScratchScope(spark) as scratch:
        for stage_index, (_, stage) in enumerate(STAGES):
            previous_docs, docs = docs, scratch.table(stage(spark, docs, sf_dir))
            if stage_index:
                scratch.drop(previous_docs)
        return scratch.keep(docs)
