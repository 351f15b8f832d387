"""Predefined queries that run the corpus operators on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.llm import bpe
from reelsmith.llm.chat import render_speaker_perspectives
from reelsmith.llm.columns import doc_id_fold, text_or_empty
from reelsmith.llm.embedding_dedup import find_embedding_duplicates
from reelsmith.llm.jaccard_join import JaccardJoin
from reelsmith.llm.language_id import fit_language_model, identify_languages
from reelsmith.llm.mixing import assign_cyclic_weights, mix_sources
from reelsmith.llm.quality_rules import evaluate_quality
from reelsmith.llm.suffix_dedup import find_repeated_spans
from reelsmith.llm.tables import read_corpus_table
from reelsmith.llm.toxicity import fit_toxicity_model, score_toxicity


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a budget of 150% of the corpus, with source weights cycling 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), budget_share=1.5, max_epochs=2
    ).report()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing every 50-byte substring that occurs in an earlier document."""
    deduped_df = find_repeated_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        min_bytes=50,
    )
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        _sha256(F.col("kept_bytes")).alias("kept_sha256"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one masked training example per participant."""
    return render_speaker_perspectives(
        read_corpus_table(spark, data_dir, "conversations")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the cutoffs for its language and source."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return JaccardJoin(shingle_words=4, threshold=0.85).components(
        read_corpus_table(spark, data_dir, "documents")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, bpe.load_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(F.concat_ws(" ", F.col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with the labels of one of five folds held out."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = doc_id_fold(5) == 0
    scored_df = score_toxicity(
        docs.select("doc_id", "text"),
        fit_toxicity_model(docs, labels.filter(~held_out)),
    )
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with one of four folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = doc_id_fold(4) == 2
    predictions_df = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.9, and pick one representative per cluster."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def _sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)
