"""Distributed key counting for corpora with a key every few bytes, shuffling about four bytes per key.

Documents are partitioned into blocks of a few megabytes. Each block pre-aggregates its keys, so even a hot key
costs only one entry per block. Keys with the same destination are packed into a single row, called a packet.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelsmith.llm.batches import (
    numbers,
    is_run_start,
    pack_binary,
    unpack_binary,
    configure_arrow_batch_size,
)
from reelsmith.llm.columns import text_or_empty
from reelsmith.workspace import materialize

BLOCK_BYTES = 8 * 1024 * 1024

_MIN_BLOCK_BYTES = 128 * 1024
_ROW_BYTES = 64
_SHARD_SHIFT = np.uint64(32)
_PACKET_SCHEMA = "shard int, prints binary, counts binary, block int"


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents with a ``block`` id that is stable across passes."""

    rows: DataFrame
    count: int
    n_bytes: int

    @classmethod
    def of(
        cls, docs: DataFrame, passthrough_col: Column, block_bytes: int = BLOCK_BYTES
    ) -> DocumentBlocks:
        """Partition documents into blocks, keeping ``doc_id``, ``text`` as non-null binary, and ``passthrough_col``.

        Blocks are assigned by a hash of id and text. If the duplicates of one row would overflow a block, a hash of
        the row position is used instead, and the result is materialized to keep the assignment stable.
        """
        configure_arrow_batch_size(docs.sparkSession)
        df = docs.select(
            F.col("doc_id").cast("bigint"),
            text_or_empty().cast("binary").alias("text"),
            passthrough_col,
        )
        content_hash = F.xxhash64("doc_id", "text")
        row_bytes = F.length("text").cast("bigint") + _ROW_BYTES
        sizes_df = df.groupBy(content_hash).agg(
            F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
        )
        n_bytes, max_duplicate_bytes = (
            n or 0
            for n in sizes_df.agg(
                F.sum("all"), F.max(F.col("all") - F.col("one"))
            ).first()
        )
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_blocks = max(
            math.ceil(n_bytes / block_bytes),
            min(n_partitions, n_bytes // _MIN_BLOCK_BYTES),
            1,
        )

        def assign_blocks(hash_col: Column) -> DataFrame:
            return df.withColumn("block", F.pmod(hash_col, F.lit(n_blocks)).cast("int"))

        if max_duplicate_bytes > block_bytes:
            return cls(
                materialize(assign_blocks(F.xxhash64(F.monotonically_increasing_id()))),
                n_blocks,
                n_bytes,
            )
        return cls(assign_blocks(content_hash), n_blocks, n_bytes)

    def grouped(self) -> GroupedData:
        return self.route(self.rows, "block")

    def route(self, df: DataFrame, partition_col: str) -> GroupedData:
        """Repartition and group by a block or shard id, so that every task gets the same number of groups."""
        return df.repartitionById(self.count, partition_col).groupBy(partition_col)

    def count_keys(
        self,
        key_func: Callable[[pa.Table], np.ndarray],
        hot_key_threshold: float = math.inf,
    ) -> DataFrame:
        """Return packets with the corpus-wide counts of each ``block``'s 64-bit keys, omitting keys that occur once.

        Read them with :func:`lookup_corpus_counts`. In each packet, ``n_shared`` is the number of occurrences of its
        keys within the block, and ``n_hot`` is the same for keys whose corpus count exceeds ``hot_key_threshold``.
        """
        grouped_blocks = self.route(
            self.rows.select("block", "doc_id", "text"), "block"
        )
        n_shards = self.count
        packets_df = grouped_blocks.applyInArrow(
            lambda block: _build_key_packets(block, key_func, n_shards), _PACKET_SCHEMA
        )
        return self.route(packets_df, "shard").applyInArrow(
            lambda packets: _aggregate_key_counts(packets, hot_key_threshold),
            f"{_PACKET_SCHEMA}, n_shared bigint, n_hot bigint",
        )


def lookup_corpus_counts(
    keys: np.ndarray, packets: pa.Table, n_blocks: int
) -> np.ndarray:
    """Return the corpus-wide count of each key in a block.

    Keys that collide on shard and fingerprint are counted together, so a count may rarely be an overestimate. It is
    never an underestimate, and it is the same in every block.
    """
    fingerprints, lengths = unpack_binary(packets["prints"], np.uint32)
    sharded_keys = (
        np.repeat(numbers(packets, "shard").astype(np.uint64), lengths) << _SHARD_SHIFT
        | fingerprints
    )
    indices = pc.index_in(
        pa.array(_shard_fingerprints(keys, n_blocks)), pa.array(sharded_keys)
    ).fill_null(len(sharded_keys))
    return np.append(unpack_binary(packets["counts"], np.uint32)[0], np.uint32(1))[
        indices.to_numpy()
    ]


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 64-bit keys into ``n_shards`` equal-width shards."""
    return (keys >> _SHARD_SHIFT) * np.uint64(n_shards) >> _SHARD_SHIFT


def build_packets(
    partition_col: str, partition_ids: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Build one row per destination partition, packing each column's values for it into a single binary value."""
    order = np.argsort(partition_ids, kind="stable")
    run_starts = np.flatnonzero(is_run_start(partition_ids[order]))
    lengths = np.diff(run_starts, append=len(order))
    packed_columns = {
        name: pack_binary(values[order], lengths) for name, values in columns.items()
    }
    return {
        partition_col: pa.array(partition_ids[order[run_starts]], pa.int32()),
        **packed_columns,
    }


def _shard_fingerprints(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return assign_shards(keys, n_shards) << _SHARD_SHIFT | keys.astype(np.uint32)


def _build_key_packets(
    block: pa.Table, key_func: Callable[[pa.Table], np.ndarray], n_shards: int
) -> pa.Table:
    sharded_keys, counts = np.unique(
        _shard_fingerprints(key_func(block), n_shards), return_counts=True
    )
    packets = build_packets(
        "shard",
        sharded_keys >> _SHARD_SHIFT,
        prints=sharded_keys.astype(np.uint32),
        counts=counts.astype(np.uint32),
    )
    return pa.table(
        {**packets, "block": pa.repeat(block["block"][0], len(packets["shard"]))}
    )


def _aggregate_key_counts(packets: pa.Table, hot_key_threshold: float) -> pa.Table:
    fingerprints, lengths = unpack_binary(packets["prints"], np.uint32)
    counts, _ = unpack_binary(packets["counts"], np.uint32)
    _, key_indices = np.unique(fingerprints, return_inverse=True)
    totals = (
        np.bincount(key_indices, counts)
        .clip(max=np.iinfo(np.uint32).max)
        .astype(np.uint32)[key_indices]
    )
    is_shared = totals > 1
    packet_indices = np.repeat(np.arange(len(packets)), lengths)[is_shared]
    counts = counts[is_shared]
    totals = totals[is_shared]
    lengths = np.bincount(packet_indices, minlength=len(packets))
    output_columns = {
        "shard": packets["shard"],
        "prints": pack_binary(fingerprints[is_shared], lengths),
        "counts": pack_binary(totals, lengths),
        "block": packets["block"],
        "n_shared": np.bincount(packet_indices, counts, len(packets)).astype(np.int64),
        "n_hot": np.bincount(
            packet_indices, counts * (totals > hot_key_threshold), len(packets)
        ).astype(np.int64),
    }
    return pa.table(output_columns).filter(lengths > 0)
