"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with the rarest shingles first.

1. Count shingle frequencies across the corpus and sort each document's set by ascending frequency. Similar sets
   must share a prefix shingle, so documents whose prefix shingles are all unique to them are pruned.
2. Collapse identical sets into one node, so exact duplicates add no further work.
3. Join nodes on their prefix shingles. Each shingle is assigned to the *cell* of its *leader*, the most
   representative node that contains it, so a set is shuffled once per cell rather than once per shingle.
4. Filter and verify each pair once, in the cell of its rarest shared shingle. Leaders are compared first, and members
   already known to be connected are skipped, so a dense cluster of near-duplicates takes linear work.

Shingles are compared by hashes of at least 56 bits, and only within a pair of documents.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.llm.batches import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    hash_texts,
    numbers,
    lengths_to_offsets,
    is_run_start,
    mix_hashes,
    unpack_binary,
)
from reelsmith.llm.blocks import BLOCK_BYTES, DocumentBlocks, lookup_corpus_counts
from reelsmith.llm.columns import unpack_row
from reelsmith.llm.prefix_filter import TokenSets, prefix_length
from reelsmith.llm.tiles import compare_in_tiles, find_local_roots, with_component_ids
from reelsmith.operators.joins import lookup
from reelsmith.workspace import ScratchScope, materialize

# A token packs a shingle's frequency class (three per doubling) into the high bits, followed by its truncated hash.
_HASH_BITS = 56
_CLASSES_PER_DOUBLING = 3
_CANDIDATE_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "priority": pa.int64(),
        "tokens": pa.binary(),
        "prefix": pa.list_(pa.int64()),
    }
)
_PROFILE_SCHEMA = """doc_id bigint, text_hash bigint, n_shingles bigint,
    digest binary, priority bigint, tokens binary, prefix array<bigint>"""


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split into words on ASCII whitespace, and only A-Z are lowercased. A document shorter than ``shingle_words``
    forms a single shingle. A document with null text or no words has an empty set and is never linked. Each row is
    treated as a separate document, even if its ID is null or duplicated. Empty input returns empty results. The
    remaining fields only limit the work per task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_bytes: int = BLOCK_BYTES
    sets_per_part: int = 200
    tokens_per_part: int = 65_536

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum ID in its connected component."""
        return self._grouped(docs).select("doc_id", "n_shingles", "component_id")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the minimum ID in each component. Rows with the same ID and text are reduced to one."""
        components = self._grouped(docs)
        key = F.struct("doc_id", "text_hash")
        min_key = F.min_by(key, F.struct(F.isnull("doc_id"), key)).alias("key")
        canonical_keys = (
            components.filter(F.isnotnull("root"))
            .groupBy("root")
            .agg(min_key)
            .select("key")
        )
        retained_keys = canonical_keys.union(
            components.filter(F.isnull("root")).select(key)
        )
        join_key = F.struct(
            F.col("doc_id").cast("bigint").alias("doc_id"), _text_hash()
        )
        keyed_docs = docs.select(F.struct("*").alias("row"), join_key.alias("key"))
        # dropDuplicates merges duplicates before the shuffle, and the join reuses that partitioning.
        return unpack_row(
            keyed_docs.dropDuplicates(["key"]).join(retained_keys, "key", "left_semi"),
            {},
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct shingle sets, and the mapping from documents to those sets.

        The first DataFrame has ``left_id``, ``right_id`` and ``similarity``. The second maps each ``doc_id`` to its
        ``class_id``, the minimum ID with an identical set, which represents the document in the first DataFrame.
        """
        with ScratchScope(docs.sparkSession) as scratch:
            profiles, sets, members = self._prepare(docs, scratch)
            edges = self._compare(
                members.withColumn("label", F.col("node")),
                sets,
                F.lit(True),
                F.lit(True),
            )
            for endpoint in ("node", "partner"):
                set_attributes = sets.select(
                    F.col("node").alias(endpoint),
                    F.struct("least_id", "n_shingles").alias(f"{endpoint}_set"),
                )
                edges = lookup(edges, set_attributes, endpoint)
            union_size = (
                F.col("node_set.n_shingles")
                + F.col("partner_set.n_shingles")
                - F.col("overlap")
            )
            pairs = edges.select(
                F.least("node_set.least_id", "partner_set.least_id").alias("left_id"),
                F.greatest("node_set.least_id", "partner_set.least_id").alias(
                    "right_id"
                ),
                (F.col("overlap") / union_size).alias("similarity"),
            )
            classes = _join_set_attributes(profiles, sets.select("digest", "least_id"))
            membership = classes.select(
                "doc_id", F.coalesce("least_id", "doc_id").alias("class_id")
            )
            return materialize(pairs), materialize(membership)

    def _grouped(self, docs: DataFrame) -> DataFrame:
        with ScratchScope(docs.sparkSession) as scratch:
            profiles, sets, members = self._prepare(docs, scratch)
            is_leader = F.col("node") == F.col("cell")
            leader_edges = scratch.table(
                self._compare(
                    members.withColumn("label", F.col("node")),
                    sets,
                    is_leader,
                    ~is_leader,
                )
            )

            labels = leader_edges.groupBy("node").agg(
                F.max_by("partner", "priority").alias("label")
            )
            non_leaders = (
                members.filter(~is_leader)
                .join(labels, "node", "left")
                .withColumn("label", F.coalesce("label", "node"))
            )
            top_labels = (
                non_leaders.groupBy("cell", "label")
                .count()
                .groupBy("cell")
                .agg(F.max(F.struct("count", "label")))
            )
            non_leaders = scratch.table(
                lookup(non_leaders, top_labels.toDF("cell", "main"), "cell")
            )
            remaining_edges = self._compare(
                non_leaders,
                sets,
                F.col("label") != F.col("main.label"),
                F.lit(True),
                spanning=True,
            )

            edges = leader_edges.select("node", "partner").union(remaining_edges)
            nodes = with_component_ids(sets.select("node", "digest", "least_id"), edges)
            assignments = _join_set_attributes(
                profiles, nodes.select("digest", "root", "component_id")
            )
            return materialize(
                assignments.withColumn(
                    "component_id", F.coalesce("component_id", "doc_id")
                )
            )

    def _prepare(
        self, docs: DataFrame, scratch: ScratchScope
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Build the per-document profiles, the distinct candidate sets, and the cell membership table."""
        blocks = DocumentBlocks.of(docs, _text_hash(), self.block_bytes)
        shingle_words = self.shingle_words
        shingle_counts = scratch.table(
            blocks.count_keys(
                lambda block: np.concatenate(
                    _compute_shingle_hashes(block, shingle_words)
                )
            )
        )
        profile_block = partial(
            _profile,
            shingle_words=shingle_words,
            threshold=self._ratio,
            n_blocks=blocks.count,
        )
        cogrouped = blocks.grouped().cogroup(blocks.route(shingle_counts, "block"))
        profiles = scratch.table(
            cogrouped.applyInArrow(
                lambda block, packets: profile_block(block, packets), _PROFILE_SCHEMA
            )
        )
        scratch.drop(shingle_counts)

        agg_exprs = [
            F.first(name).alias(name)
            for name in ("n_shingles", "priority", "tokens", "prefix")
        ]
        sets = (
            profiles.filter(F.isnotnull("digest"))
            .groupBy("digest")
            .agg(F.min("doc_id").alias("least_id"), *agg_exprs)
        )
        sets = scratch.table(sets.withColumn("node", F.monotonically_increasing_id()))

        postings = sets.select(
            "node",
            "priority",
            "n_shingles",
            F.posexplode("prefix").alias("place", "token"),
        )
        cells = postings.groupBy("token").agg(
            F.max_by("node", "priority").alias("cell"), F.count("*").alias("n")
        )
        shared_postings = lookup(
            postings.drop("priority"), cells.filter(F.col("n") > 1).drop("n"), "token"
        )
        members = shared_postings.groupBy("cell", "node", "n_shingles").agg(
            F.collect_list("place").alias("places")
        )
        return profiles, sets, scratch.table(members)

    def _compare(
        self,
        members: DataFrame,
        sets: DataFrame,
        is_left: Column,
        is_right: Column,
        spanning: bool = False,
    ) -> DataFrame:
        """Find links within each cell between left-side and right-side members that have a different ``label``."""
        weight = F.greatest(
            F.col("n_shingles") / self.tokens_per_part, F.lit(1 / self.sets_per_part)
        )
        tile_columns = {
            "left": is_left,
            "right": is_right,
            "two_sided": is_left & is_right,
            "weight": F.least(weight, F.lit(1.0)),
        }
        members = members.withColumns(tile_columns).select(
            "cell", "node", "n_shingles", "places", "label", *tile_columns
        )
        kernel, extra_columns = (
            (_find_spanning_links, ())
            if spanning
            else (_find_all_links, ("overlap", "priority"))
        )
        payloads = sets.select("node", "priority", "tokens")
        return compare_in_tiles(
            members,
            payloads,
            partial(kernel, threshold=self._ratio),
            "node",
            "partner",
            *extra_columns,
        )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _join_set_attributes(profiles: DataFrame, set_attributes: DataFrame) -> DataFrame:
    """Join each document to the attributes of its set. They are null for documents pruned by the prefix filter."""
    docs = profiles.select("doc_id", "text_hash", "n_shingles", "digest")
    pruned_docs = docs.filter(F.isnull("digest"))
    return (
        lookup(docs, set_attributes, "digest")
        .unionByName(pruned_docs, allowMissingColumns=True)
        .drop("digest")
    )


def _compute_shingle_hashes(block: pa.Table, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each document."""
    words = TokenizedTexts.of(
        pc.ascii_lower(block["text"].combine_chunks().view(pa.string()))
    )
    word_hashes = hash_texts(words.spellings)[words.spelling_no]
    window_hashes = _hash_windows(word_hashes, shingle_words)
    sets = []
    for start, count in zip(
        lengths_to_offsets(words.counts).tolist(), words.counts.tolist()
    ):
        if 0 < count < shingle_words:
            sets.append(_hash_windows(word_hashes[start : start + count], count))
        else:
            hashes = np.sort(
                window_hashes[start : start + max(count - shingle_words + 1, 0)]
            )
            sets.append(hashes[is_run_start(hashes)])
    return sets


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.ones(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes *= HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return mix_hashes(hashes)


def _profile(
    block: pa.Table,
    packets: pa.Table,
    shingle_words: int,
    threshold: Fraction,
    n_blocks: int,
) -> pa.Table:
    sets = _compute_shingle_hashes(block, shingle_words)
    sizes = np.array([len(hashes) for hashes in sets], np.int64)
    frequencies = np.split(
        lookup_corpus_counts(np.concatenate(sets), packets, n_blocks),
        np.cumsum(sizes)[:-1],
    )
    candidates = pa.array(
        [_build_candidate(*document, threshold) for document in zip(sets, frequencies)],
        _CANDIDATE_TYPE,
    )
    columns = dict(zip((field.name for field in _CANDIDATE_TYPE), candidates.flatten()))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "n_shingles": sizes,
            **columns,
        }
    )


def _build_candidate(
    hashes: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> tuple | None:
    """Return a set's digest, leader priority, shared tokens and prefix, or None if it cannot match any other set."""
    is_shared = frequencies > 1
    n_prefix = prefix_length(len(hashes), threshold)
    n_unique = len(hashes) - np.count_nonzero(is_shared)
    if n_unique >= n_prefix or not len(hashes):
        return None
    frequency_classes = (
        (np.log2(frequencies[is_shared]) * _CLASSES_PER_DOUBLING)
        .round()
        .astype(np.int64)
    )
    tokens = np.sort(
        frequency_classes << _HASH_BITS
        | (hashes[is_shared] >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    )
    prefix = tokens[: n_prefix - n_unique]
    digest = hashlib.blake2b(hashes, digest_size=16).digest()
    # The more frequent a set's rarest shingles are, the closer the set is to the centre of its cluster.
    centrality = int((prefix >> _HASH_BITS).sum()) * 1024 // n_prefix
    return (
        digest,
        centrality << 40 | int.from_bytes(digest[:5]),
        tokens.tobytes(),
        prefix,
    )


def _join_tile(
    tile: pa.RecordBatch, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sets = TokenSets(
        *unpack_binary(tile["tokens"], np.int64), numbers(tile, "n_shingles"), threshold
    )
    left_token_idx, right_token_idx = sets.join_prefixes(
        numbers(tile, "left"), numbers(tile, "right")
    )
    in_current_cell = np.zeros(len(sets.holders), bool)
    positions = tile["places"]
    in_current_cell[
        np.repeat(sets.origins[:-1], positions.value_lengths().to_numpy())
        + positions.flatten().to_numpy()
    ] = True
    nodes, labels, two_sided = (
        numbers(tile, name) for name in ("node", "label", "two_sided")
    )
    left = sets.holders[left_token_idx]
    right = sets.holders[right_token_idx]
    is_symmetric_duplicate = (
        two_sided[left] & two_sided[right] & (nodes[left] > nodes[right])
    )
    should_verify = (
        in_current_cell[left_token_idx]
        & (labels[left] != labels[right])
        & ~is_symmetric_duplicate
    )
    return sets.similar(left_token_idx[should_verify], right_token_idx[should_verify])


def _find_all_links(
    tile: pa.RecordBatch, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    (left, right, overlap), nodes = _join_tile(tile, threshold), numbers(tile, "node")
    return nodes[right], nodes[left], overlap, numbers(tile, "priority")[left]


def _find_spanning_links(
    tile: pa.RecordBatch, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    (left, right, _), nodes = _join_tile(tile, threshold), numbers(tile, "node")
    roots = nodes[find_local_roots(left, right, len(tile))]
    return nodes[roots != nodes], roots[roots != nodes]
