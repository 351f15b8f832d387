"""Exact substring deduplication: remove text that occurs in an earlier document, using a partitioned suffix array.

Only the first ``min_bytes`` of a suffix, its *window*, are compared. A window's *anchor* is its minimizer (the q-gram
with the smallest hash), so equal windows have equal anchors and adjacent windows usually share one.

1. Bucket suffixes by anchor and count the buckets. Singleton buckets need no further work.
2. Shuffle the remaining buckets to shards as short *pieces* of text, one per run of suffixes. Hot buckets are
   partitioned by full window hash to avoid skew, and pieces are deduplicated within each block before the shuffle.
3. Sort each shard's suffixes by bucket-pointer refinement. In each final bucket the smallest ``doc_id`` keeps
   its bytes, and the other suffixes emit a span to remove from their block.

Hashes are only used for partitioning. Equality is checked on the actual bytes, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelsmith.functions.expressions import quoted
from reelsmith.llm.batches import (
    HASH_MULTIPLIER,
    to_list_array,
    numbers,
    lengths_to_offsets,
    is_run_start,
    pack_binary,
    concat_ranges,
    runs,
    mix_hashes,
    unpack_binary,
)
from reelsmith.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    lookup_corpus_counts,
    build_packets,
    assign_shards,
)
from reelsmith.llm.columns import unpack_row
from reelsmith.llm.suffix_sort import GRAM_BYTES, sliding_gram_view, refine_buckets
from reelsmith.workspace import ScratchScope, materialize

SHARD_BYTES = 16 * 1024 * 1024

# A bucket is hot if its run count exceeds 1% of the average block size in bytes, which is enough to skew a shard.
_HOT_KEY_DIVISOR = 100
_WINDOWS_PER_SCAN = 32_768
_BYTES_PER_SORT = 512 * 1024
_NO_OWNER = np.iinfo(np.int64).max
_SPAN_SCHEMA = "block int, starts binary, lengths binary"
_RUN_TYPES = {
    "starts": np.int64,
    "counts": np.int64,
    "anchors": np.uint64,
    "owners": np.int64,
    "hot": np.bool_,
}


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``spans``, the maximal duplicate byte ranges (``start``, ``end``), and ``kept_bytes``, the remaining bytes.

    A byte of the UTF-8 text is removed if it is part of a substring of length ``min_bytes`` that also occurs in a
    document with a smaller ``doc_id``. Matches never cross document boundaries and are based on the original text.

    Null text is treated as empty. Repeats within a document are kept, and rows with the same id are not deduplicated
    against each other. Null ids sort last. Every row is returned, so empty input gives empty output.
    """
    deduped_df = _deduplicate_spans(
        docs, min_bytes, block_bytes, whole_characters=False
    )
    text = F.when(F.isnotnull("row.text"), F.col("text").cast("string"))
    return unpack_row(
        deduped_df,
        {"text": text, "spans": F.col("spans"), "kept_bytes": F.col("kept_bytes")},
    )


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, preserving all rows and columns.

    Characters only partly covered by a span are kept, so the text remains valid UTF-8. Null text stays null.
    """
    deduped_df = _deduplicate_spans(docs, min_bytes, block_bytes, whole_characters=True)
    return unpack_row(
        deduped_df,
        {"text": F.when(F.isnotnull("row.text"), F.col("kept_bytes").cast("string"))},
    )


def _deduplicate_spans(
    docs: DataFrame, min_bytes: int, block_bytes: int, whole_characters: bool
) -> DataFrame:
    if min_bytes < GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {GRAM_BYTES}")
    # The text is shuffled separately as binary. Its field in the row struct only records whether it was null.
    placeholder = F.substring("text", 0, 0).alias("text")
    row = F.struct(
        *[
            placeholder if name.lower() == "text" else quoted(name)
            for name in docs.columns
        ]
    ).alias("row")
    layout = _WindowLayout(min_bytes)
    blocks = DocumentBlocks.of(docs, row, block_bytes)
    n_blocks = blocks.count
    hot_threshold = blocks.n_bytes / blocks.count / _HOT_KEY_DIVISOR
    with ScratchScope(docs.sparkSession):
        bucket_sizes = materialize(
            blocks.count_keys(
                lambda block: layout.runs(_sort_block(block))[2], hot_threshold
            )
        )
    n_pieces = (
        bucket_sizes.agg(
            F.sum(F.col("n_shared") + F.col("n_hot") * (layout.per_piece - 1))
        ).first()[0]
        or 0
    )
    n_shards = n_blocks * max(
        1, math.ceil(n_pieces * layout.piece_bytes / SHARD_BYTES / n_blocks)
    )

    grouped_blocks = blocks.grouped()
    shared_runs = grouped_blocks.cogroup(
        blocks.route(bucket_sizes, "block")
    ).applyInArrow(
        lambda block, sizes: _find_shared_runs(
            _sort_block(block), sizes, layout, n_blocks, hot_threshold
        ),
        "block int, text binary, " + ", ".join(f"{name} binary" for name in _RUN_TYPES),
    )
    pieces = shared_runs.mapInArrow(
        lambda batches: _emit_pieces(batches, layout, n_shards),
        f"{_SPAN_SCHEMA}, shard int, pieces binary, owners binary",
    )
    spans = blocks.route(pieces, "shard").applyInArrow(
        lambda packets: _find_shard_spans(packets, layout), _SPAN_SCHEMA
    )
    schema = StructType.fromDDL(
        "text binary, spans array<struct<start: bigint, end: bigint>>, kept_bytes binary"
    )
    return grouped_blocks.cogroup(blocks.route(spans, "block")).applyInArrow(
        lambda block, packets: _apply_spans(
            _sort_block(block), packets, whole_characters
        ),
        schema.add(blocks.rows.schema["row"]),
    )


@dataclass(frozen=True)
class _WindowLayout:
    """Byte layout for windows of ``size`` bytes. A piece is a byte row: text, window count and sub-partition key."""

    size: int

    @property
    def anchor_bytes(self) -> int:
        return max(GRAM_BYTES, self.size // 2 // GRAM_BYTES * GRAM_BYTES)

    @property
    def per_piece(self) -> int:
        return min(self.size - self.anchor_bytes + 1, 255)

    @property
    def piece_bytes(self) -> int:
        return self.per_piece + self.size + 1

    def runs(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor of each same-anchor run in a block's concatenated text."""
        text, lengths = unpack_binary(block["text"], np.uint8)
        n_windows = np.maximum(lengths - self.size + 1, 0)
        in_bounds = np.repeat(
            np.tile([True, False], len(lengths)),
            np.c_[n_windows, lengths - n_windows].ravel(),
        )
        chunks = [
            (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        ]
        for offset in range(0, len(text) - self.size + 1, _WINDOWS_PER_SCAN):
            anchors = self._anchors(
                text[offset : offset + _WINDOWS_PER_SCAN + self.size - 1]
            ) | np.uint64(1)
            anchors *= in_bounds[offset : offset + len(anchors)]
            starts = np.flatnonzero(is_run_start(anchors))
            counts = np.diff(starts, append=len(anchors))
            is_valid = in_bounds[offset + starts]
            chunks.append(
                (
                    offset + starts[is_valid],
                    counts[is_valid],
                    mix_hashes(anchors[starts[is_valid]]),
                )
            )
        return tuple(map(np.concatenate, zip(*chunks)))

    def _anchors(self, text: np.ndarray) -> np.ndarray:
        grams = sliding_gram_view(text).copy()
        min_hashes = _hash_strings(
            grams, slice(len(text) - self.anchor_bytes + 1), self.anchor_bytes
        )
        width = 1
        n_candidates = self.size - self.anchor_bytes + 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return min_hashes

    def pieces(
        self,
        padded_text: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        pieces = sliding_window_view(padded_text, self.piece_bytes)[starts]
        masks = (
            np.arange(self.piece_bytes)
            < np.arange(self.per_piece + 1)[:, None] + self.size - 1
        )
        pieces *= masks[counts]
        pieces[:, -2], pieces[:, -1] = counts, keys.astype(np.uint8)
        return pieces


def _hash_strings(
    grams: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    hashes = np.uint64(length)
    for offset in (*range(0, length - GRAM_BYTES, GRAM_BYTES), length - GRAM_BYTES):
        hashes = (
            hashes ^ (hashes >> np.uint64(32)) ^ grams[offset:][starts]
        ) * HASH_MULTIPLIER
    return hashes


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block's rows deterministically so that byte offsets are the same in every pass."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _find_shared_runs(
    block: pa.Table,
    sizes: pa.Table,
    layout: _WindowLayout,
    n_blocks: int,
    hot_threshold: float,
) -> pa.Table:
    """Return a single row with the block's text and its runs, excluding runs in singleton buckets."""
    text, lengths = unpack_binary(block["text"], np.uint8)
    starts, counts, anchors = layout.runs(block)
    bucket_size = lookup_corpus_counts(anchors, sizes, n_blocks)
    doc_ids = (
        block["doc_id"]
        .fill_null(_NO_OWNER)
        .to_numpy()[np.searchsorted(np.cumsum(lengths), starts, "right")]
    )
    columns = dict(
        zip(_RUN_TYPES, (starts, counts, anchors, doc_ids, bucket_size > hot_threshold))
    )
    shared_idx = np.flatnonzero(bucket_size > 1)
    packed_columns = {
        name: pack_binary(values[shared_idx], [len(shared_idx)])
        for name, values in columns.items()
    }
    return pa.table(
        {
            "block": block["block"][:1],
            "text": pack_binary(text, [len(text)]),
            **packed_columns,
        }
    )


def _emit_pieces(
    batches: Iterable[pa.RecordBatch], layout: _WindowLayout, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Split runs into pieces, processing them in anchor order and in chunks of bounded size."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        text = np.pad(unpack_binary(row["text"], np.uint8)[0], (0, layout.piece_bytes))
        starts, counts, anchors, doc_ids, is_hot = (
            unpack_binary(row[name], dtype)[0] for name, dtype in _RUN_TYPES.items()
        )
        stride = np.where(is_hot, 1, layout.per_piece)
        n_pieces = -(-counts // stride)
        anchor_order = np.argsort(anchors)
        for chunk in runs(
            np.cumsum(n_pieces[anchor_order]) * layout.piece_bytes // (SHARD_BYTES // 2)
        ):
            chunk_runs = anchor_order[chunk]
            run_idx = np.repeat(chunk_runs, n_pieces[chunk_runs])
            offsets = concat_ranges(0, n_pieces[chunk_runs]) * stride[run_idx]
            piece_starts = starts[run_idx] + offsets
            keys = anchors[run_idx]
            keys[is_hot[run_idx]] = mix_hashes(
                _hash_strings(
                    sliding_gram_view(text), piece_starts[is_hot[run_idx]], layout.size
                )
            )
            pieces = layout.pieces(
                text,
                piece_starts,
                np.minimum(stride[run_idx], counts[run_idx] - offsets),
                keys,
            )
            yield from _route_pieces(
                row["block"][0],
                pieces,
                piece_starts,
                doc_ids[run_idx],
                assign_shards(keys, n_shards),
                layout,
            )


def _route_pieces(
    block_id: pa.Scalar,
    pieces: np.ndarray,
    starts: np.ndarray,
    doc_ids: np.ndarray,
    shards: np.ndarray,
    layout: _WindowLayout,
) -> Iterator[pa.RecordBatch]:
    """Pack pieces by shard. Pieces that also occur in an earlier document of the block are emitted as spans instead."""
    _, inverse, min_doc_ids = _deduplicate_pieces(pieces, doc_ids)
    is_first = doc_ids == min_doc_ids[inverse]
    piece_packets = build_packets(
        "shard",
        shards[is_first],
        starts=starts[is_first].astype(np.uint32),
        pieces=pieces[is_first],
        owners=doc_ids[is_first],
    )
    ends = starts + pieces[:, -2] + (layout.size - 1)
    starts, ends = (
        bound.astype(np.uint32)
        for bound in _merge_overlapping_spans(starts[~is_first], ends[~is_first])
    )
    span_packets = build_packets(
        "shard",
        np.full(len(starts), block_id.as_py()),
        starts=starts,
        lengths=ends - starts,
    )
    for packets in (piece_packets, span_packets):
        n_packets = len(packets["shard"])
        null_columns = dict.fromkeys(
            ("starts", "lengths", "shard", "pieces", "owners"),
            pa.nulls(n_packets, pa.binary()),
        )
        yield pa.record_batch(
            {"block": pa.repeat(block_id, n_packets), **null_columns, **packets}
        )


def _deduplicate_pieces(
    pieces: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pieces, each input piece's index into them, and the minimum ``doc_id`` per distinct piece."""
    encoded = pack_binary(pieces, np.ones(len(pieces), np.int64)).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), _NO_OWNER)
    np.minimum.at(min_doc_ids, inverse, doc_ids)
    return (
        unpack_binary(encoded.dictionary, np.uint8)[0].reshape(-1, pieces.shape[1]),
        inverse,
        min_doc_ids,
    )


def _find_shard_spans(packets: pa.Table, layout: _WindowLayout) -> pa.Table:
    """Find a shard's duplicate spans. Equal windows share a sub-partition, so these can be sorted a few at a time."""
    resolved_spans = packets.filter(pc.is_null(packets["pieces"])).select(
        ["block", "starts", "lengths"]
    )
    packets = packets.filter(pc.is_valid(packets["pieces"]))
    pieces = unpack_binary(packets["pieces"], np.uint8)[0].reshape(
        -1, layout.piece_bytes
    )
    (doc_ids, n_pieces), (starts, _) = unpack_binary(
        packets["owners"], np.int64
    ), unpack_binary(packets["starts"], np.uint32)
    offsets, lengths = np.zeros((2, len(pieces)), np.uint32)
    group_ids = pieces[:, -1].astype(np.int32) % (pieces.size // _BYTES_PER_SORT + 1)
    group_order = np.argsort(group_ids)
    for group_slice in runs(group_ids[group_order]):
        piece_idx = group_order[group_slice]
        is_repeat = _flag_repeated_windows(
            pieces[piece_idx], doc_ids[piece_idx], layout
        )
        # All windows of a piece overlap, so the repeated ones form a single span.
        first = is_repeat.argmax(axis=1)
        last = layout.per_piece - 1 - is_repeat[:, ::-1].argmax(axis=1)
        offsets[piece_idx], lengths[piece_idx] = first, (
            last - first + layout.size
        ) * is_repeat.any(axis=1)
    has_span = lengths > 0
    block_ids = np.repeat(numbers(packets, "block"), n_pieces)
    new_spans = build_packets(
        "block",
        block_ids[has_span],
        starts=(starts + offsets)[has_span],
        lengths=lengths[has_span],
    )
    return pa.concat_tables(
        [
            pa.table(new_spans),
            pa.table(resolved_spans.columns, resolved_spans.column_names),
        ]
    )


def _flag_repeated_windows(
    pieces: np.ndarray, doc_ids: np.ndarray, layout: _WindowLayout
) -> np.ndarray:
    """Flag each window of each piece whose final bucket contains a suffix from an earlier document."""
    distinct, inverse, min_doc_ids = _deduplicate_pieces(pieces, doc_ids)
    piece_offsets = np.arange(len(distinct)) * layout.piece_bytes
    counts = distinct[:, -2].astype(np.int64)
    starts = concat_ranges(piece_offsets, counts + layout.size - GRAM_BYTES)
    suffixes, pointers = refine_buckets(distinct.ravel(), starts, layout.size)
    buckets = pointers[concat_ranges(piece_offsets, counts)]
    bucket_min_ids = np.full(len(suffixes) + 1, _NO_OWNER)
    np.minimum.at(bucket_min_ids, buckets, np.repeat(min_doc_ids, counts))
    window_min_ids = np.full((len(distinct), layout.per_piece), _NO_OWNER)
    window_min_ids[np.arange(layout.per_piece) < counts[:, None]] = bucket_min_ids[
        buckets
    ]
    return window_min_ids[inverse] < doc_ids[:, None]


def _merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans. Adjacent spans are not merged because they may belong to different documents."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _apply_spans(
    block: pa.Table, packets: pa.Table, whole_characters: bool
) -> pa.Table:
    text, lengths = unpack_binary(block["text"], np.uint8)
    doc_offsets = lengths_to_offsets(lengths)
    starts = unpack_binary(packets["starts"], np.uint32)[0].astype(np.int64)
    starts, ends = _merge_overlapping_spans(
        starts, starts + unpack_binary(packets["lengths"], np.uint32)[0]
    )
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    is_new_span = is_run_start(doc_idx) | (starts > np.roll(ends, 1))
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    doc_idx = doc_idx[is_new_span]
    if whole_characters:
        is_continuation_byte = np.append((text & 0xC0) == 0x80, False)
        for _ in range(3):
            starts = starts + is_continuation_byte[starts]
            ends = ends - is_continuation_byte[ends]

    segment_lengths = np.diff(np.c_[starts, ends].ravel(), prepend=0, append=len(text))
    kept_bytes = text[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    n_removed = np.bincount(doc_idx, ends - starts, len(block)).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets[doc_idx], ends - doc_offsets[doc_idx]], ["start", "end"]
    )
    spans = to_list_array(spans, np.bincount(doc_idx, minlength=len(block)))
    kept_bytes = pack_binary(kept_bytes, lengths - n_removed)
    return pa.table(
        {
            "text": block["text"],
            "spans": spans,
            "kept_bytes": kept_bytes,
            "row": block["row"],
        }
    )
