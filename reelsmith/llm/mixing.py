"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the cumulative
token count of its source, including the document itself, divided by the source's weight. All documents are sorted
by finish time and truncated at the token budget. Every prefix of the stream therefore has the target proportions,
and an exhausted source's unused share is redistributed to the others by weight. Both running sums are computed over
the range partitions of a distributed sort, so no source has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.expressions import finite_or_null, literal_array
from reelsmith.llm.columns import text_or_empty, unpack_row, word_count
from reelsmith.operators.joins import lookup
from reelsmith.operators.ordering import number_rows, ordered_window
from reelsmith.workspace import materialize


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan produced by :func:`mix_sources`.

    ``sources`` holds the ``weight``, ``source_size`` and ``target`` of each ``queue``. ``stream`` has one row per
    sampled copy of a document, with its ``epoch`` and the ``position`` of its first token. ``repeated`` holds the
    duplicate keys.
    """

    docs: DataFrame
    size: Column
    repeated: DataFrame
    sizes: DataFrame
    sources: DataFrame
    stream: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and target, and its sampled token count, ``taken``."""
        copy_counts = self.stream.groupBy("key").agg(F.count("*").alias("n_copies"))
        report_df = lookup(
            lookup(self.sizes, copy_counts, "key", "left").fillna(0, "n_copies"),
            self.sources,
            "queue",
        )
        sampled_tokens = (F.col("size") * F.col("n_copies")).alias("taken")
        return report_df.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_tokens,
            "n_copies",
            "queue.source",
        )

    def documents(self, with_position: bool = False) -> DataFrame:
        """Return each input row once per sampled copy. Sort by ``position`` to get the interleaved stream."""
        keyed_df = self.docs.select(
            F.struct("*").alias("row"),
            _key(),
            _null_safe_source_key(),
            self.size.alias("size"),
        )
        keyed_df = _disambiguate_duplicate_keys(
            keyed_df, self.repeated, F.xxhash64(F.to_json("row"))
        ).select("row", "key")
        sampled_df = lookup(keyed_df, self.stream.select("key", "position"), "key")
        return unpack_row(
            sampled_df, {"position": F.col("position")} if with_position else {}
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` tokens, defaulting to ``budget_share`` times the total token count.

    ``weights`` maps each ``source`` to its ``weight``. ``size`` is a document's token count and defaults to its
    word count. Each document is sampled at most ``max_epochs`` times. The result is deterministic for a given
    ``seed`` and independent of partitioning.

    A null source is treated as its own source. Sources without a positive weight and documents without tokens are
    never sampled. Ties in finish time are broken by source. Duplicate rows (same id, source and text, including
    nulls) are queued individually. Empty input produces an empty mix.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    if not isinstance(weights, DataFrame):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    size = F.greatest(
        (word_count(text_or_empty()) if size is None else size).cast("bigint"), F.lit(0)
    )
    sizes = materialize(
        docs.select(_key(), _null_safe_source_key(), size.alias("size"))
    )
    duplicate_keys = materialize(
        sizes.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    sizes = _disambiguate_duplicate_keys(sizes, duplicate_keys)
    weights = weights.groupBy(_null_safe_source_key()).agg(
        F.max(finite_or_null(F.col("weight").cast("double"))).alias("weight")
    )
    sources = sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sources.join(weights.filter(F.col("weight") > 0), "queue", "left")
    )
    if budget is None:
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    stream = _build_fair_queue(sizes, sources, max_epochs, seed).filter(
        F.col("position") + F.col("size") <= budget
    )
    return MixPlan(
        docs,
        size,
        duplicate_keys,
        sizes,
        _with_targets(sources, budget, max_epochs),
        materialize(stream),
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    ranked_df = number_rows(
        docs.select("source").distinct(), "rank", [F.asc_nulls_last("source")]
    )
    weight = F.get(
        literal_array(map(float, cycle)), ((F.col("rank") - 1) % len(cycle)).cast("int")
    )
    return ranked_df.select("source", weight.alias("weight"))


def _key() -> Column:
    return F.struct("doc_id", F.xxhash64("source", "text").alias("content")).alias(
        "key"
    )


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to form a null-safe join key."""
    return F.struct("source").alias("queue")


def _disambiguate_duplicate_keys(
    input_df: DataFrame, duplicate_keys: DataFrame, *tie_breakers: Column
) -> DataFrame:
    """Make each ``key`` unique by adding a ``repeat`` field, which is null unless the key is in ``duplicate_keys``."""

    def with_repeat_field(df: DataFrame, repeat: Column) -> DataFrame:
        return df.withColumn(
            "key", F.col("key").withField("repeat", repeat.cast("bigint"))
        ).select(*input_df.columns)

    if duplicate_keys.isEmpty():
        return with_repeat_field(input_df, F.lit(None))
    # Rows that still tie are interchangeable. Ordering by input partition ID spreads a skewed key across ranges.
    duplicates_df = lookup(
        input_df.withColumn("origin", F.spark_partition_id()),
        duplicate_keys,
        "key",
        "left_semi",
    )
    numbered_df = number_rows(
        duplicates_df, "repeat", ["queue", "size", *tie_breakers, "origin"], ["key"]
    )
    return with_repeat_field(numbered_df, F.col("repeat")).union(
        with_repeat_field(
            lookup(input_df, duplicate_keys, "key", "left_anti"), F.lit(None)
        )
    )


def _build_fair_queue(
    sizes: DataFrame, sources: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    eligible_df = sizes.filter(F.col("size") > 0)
    eligible_df = lookup(
        eligible_df,
        sources.filter(F.isnotnull("weight")).select("queue", "weight"),
        "queue",
    )
    copies_df = eligible_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs)))
    )
    shuffled_df = copies_df.withColumn("draw", F.xxhash64("key", "epoch", F.lit(seed)))
    queued_df = ordered_window(
        shuffled_df,
        ["epoch", "draw", "key"],
        ["queue"],
        running_sums={"served": F.col("size")},
    )
    finish_times_df = queued_df.select(
        "key",
        "queue",
        "epoch",
        "size",
        (F.col("served") / F.col("weight")).alias("finish"),
    )
    merged_df = ordered_window(
        finish_times_df,
        ["finish", "queue", "epoch", "key"],
        running_sums={"end": F.col("size")},
    )
    return merged_df.select(
        "key", "epoch", "size", (F.col("end") - F.col("size")).alias("position")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target``, each source's token allocation if documents could be split at any point.

    The target is the source's weight times the virtual time at which the budget runs out, capped at its available
    tokens. Assuming that the first k sources to run out are exhausted gives a lower bound on that time. The bound
    is exact for the correct k, so the end time is the maximum over all k.
    """
    available_tokens = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    weighted_df = sources.filter(F.isnotnull(weight))
    total_available = weighted_df.agg(F.sum(available_tokens)).first()[0] or 0.0
    cumulative_df = ordered_window(
        weighted_df,
        [(available_tokens / weight).desc(), "queue"],
        running_sums={"open_supply": available_tokens, "open_weight": weight},
    )
    end_time = cumulative_df.agg(
        F.max((budget - total_available + F.col("open_supply")) / F.col("open_weight"))
    ).first()[0]
    return sources.withColumn(
        "target", F.least(available_tokens, F.zeroifnull(weight) * (end_time or 0.0))
    )
