"""Exact top-k Jaccard similarity search over item memberships, without materializing all pairs."""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsmith.operators.grouping import top_per_group
from reelsmith.operators.joins import lookup
from reelsmith.operators.ordering import number_rows
from reelsmith.workspace import ScratchScope, materialize, register_pickle_by_value

register_pickle_by_value(__name__)

COMPARISONS_PER_BLOCK = 8_000_000
ITEMS_PER_PIECE = 2_000
MAX_HEAVY_HITTERS = 4_096

_EDGES_PER_TASK = 1_000_000
_MEMBERS_PER_ROW = 100_000
_COMPARISONS_PER_STEP = 250_000
_COUNT_COLUMNS = ["code", "other_code", "n_shared", "size_sum"]
_PACKET_SCHEMA = (
    "block int, lengths array<binary>, gaps array<binary>, own_gaps array<binary>"
)


class _BlockLayout(NamedTuple):
    """Partitioning plan. Codes increase with item size, and ``last_codes[i]`` is the last code of size ``sizes[i]``."""

    n_blocks: int
    n_shards: int
    members_per_slice: int
    sizes: np.ndarray
    last_codes: np.ndarray


def top_k_similar_items(
    memberships: DataFrame,
    item_col: str,
    member_col: str,
    k: int,
    block_size: int = COMPARISONS_PER_BLOCK,
    piece_size: int = ITEMS_PER_PIECE,
) -> DataFrame:
    """Return the ``k`` most similar items for each item, by Jaccard similarity of their member sets.

    Both input columns must hold integer ids. The result has ``item``, ``rank_no``, ``other``, ``n_shared`` and
    ``similarity``; ties are broken by the lower id.

    This is a blocked sparse matrix multiplication. Items are partitioned into blocks of about ``block_size``
    comparisons, and each member's posting list (its items) is sent once to every block that needs it. A task counts
    the overlaps for one block and returns only its top ``k`` candidates per item. An item too large for one block is
    sliced by member, and Spark sums the partial counts. Each block uses bitmasks for up to ``MAX_HEAVY_HITTERS``
    members with more than ``piece_size`` items, and scans the posting lists of all other members.

    Items are encoded as sequential codes ordered by size and id. A code therefore also determines the item's size,
    and a sorted posting list compresses to about two bytes per item.
    """
    with ScratchScope(memberships.sparkSession) as scratch:
        edges = memberships.select(item_col, member_col).toDF("item", "member").dropna()
        item_members = scratch.table(_collect_item_members(edges, scratch))
        sizes = item_members.groupBy("item").agg(F.sum("size").alias("size"))
        items = scratch.table(number_rows(sizes, "code", ["size", "item"]))
        layout = _plan_layout(item_members, items, block_size, piece_size)

        codes = items.select(F.col("item").cast("bigint"), "code")
        encoded = lookup(item_members, codes, "item").select(
            "code", F.explode("members").alias("member")
        )
        shard = F.pmod(F.xxhash64("member"), F.lit(layout.n_shards)).cast("int")
        shards = (
            encoded.withColumn("shard", shard)
            .repartitionById(layout.n_shards, "shard")
            .groupBy("shard")
        )
        packets = shards.applyInArrow(
            lambda table: _build_list_packets(table, layout), _PACKET_SCHEMA
        )
        blocks = packets.repartitionById(layout.n_blocks, "block").groupBy("block")
        schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        counts = blocks.applyInArrow(
            lambda table: _count_block_overlaps(table, layout, k, piece_size), schema
        )

        n_shared = F.sum("n_shared")
        scored = counts.groupBy("code", "other_code").agg(
            n_shared.alias("n_shared"),
            (n_shared / (F.max("size_sum") - n_shared)).alias("similarity"),
        )
        candidates = lookup(
            _filter_top_k_candidates(scored, k),
            codes.toDF("other", "other_code"),
            "other_code",
        )
        top_k = top_per_group(
            candidates.join(codes, "code"),
            ["code"],
            [F.desc("similarity"), "other"],
            k,
            "rank_no",
        )
        return materialize(
            top_k.select("item", "rank_no", "other", "n_shared", "similarity")
        )


def _collect_item_members(edges: DataFrame, scratch: ScratchScope) -> DataFrame:
    """Collect the distinct ``members`` of each ``item`` and their count, salting large items across several rows."""
    n_rows = F.ceil(F.count("*") / _MEMBERS_PER_ROW).alias("n_rows")
    large_items = scratch.table(
        edges.groupBy("item").agg(n_rows).filter(F.col("n_rows") > 1)
    )
    salted = lookup(edges, large_items, "item", "left").withColumn(
        "row", F.pmod(F.xxhash64("member"), "n_rows")
    )
    n_tasks = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // _EDGES_PER_TASK,
    )
    grouped = (
        salted.drop("n_rows").repartition(n_tasks, "item", "row").groupBy("item", "row")
    )
    item_members = grouped.agg(F.sort_array(F.collect_set("member")).alias("members"))
    return item_members.select("item", "members", F.size("members").alias("size"))


def _plan_layout(
    item_members: DataFrame, items: DataFrame, block_size: int, piece_size: int
) -> _BlockLayout:
    """Choose a block count that is a multiple of the core count, and a slice size that fills half a block.

    The distinct item sizes sum to at most the n memberships, so fewer than sqrt(2n) are collected to the driver.
    """
    degrees = (
        item_members.select(F.explode("members").alias("member"))
        .groupBy("member")
        .count()
    )
    degree = F.col("count")
    totals = degrees.agg(
        F.sum(degree), F.sum(degree * F.least(degree, F.lit(piece_size)))
    ).first()
    n_edges, n_comparisons = (total or 1 for total in totals)
    n_cores = items.sparkSession.sparkContext.defaultParallelism
    n_blocks = n_cores * math.ceil(n_comparisons / block_size / n_cores)
    n_shards = n_cores * math.ceil(
        max(n_edges / _EDGES_PER_TASK, n_blocks / 4) / n_cores
    )
    size_index = np.array(
        sorted(items.groupBy("size").agg(F.max("code")).collect()), np.int64
    ).reshape(-1, 2)
    return _BlockLayout(
        n_blocks,
        n_shards,
        math.ceil(block_size / 2 * n_edges / n_comparisons),
        *size_index.T.copy(),
    )


def _filter_top_k_candidates(scored: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` pairs per ``code``, including ties, which are broken by item id later."""
    rank = F.rank().over(Window.partitionBy("code").orderBy(F.desc("similarity")))
    return scored.withColumn("place", rank).filter(F.col("place") <= k).drop("place")


def _sizes(codes: np.ndarray, layout: _BlockLayout) -> np.ndarray:
    return layout.sizes[np.searchsorted(layout.last_codes, codes)]


def _compress_integers(values: np.ndarray, codec: pa.Codec) -> list[bytes]:
    """Encode integers as their count followed by compressed byte planes, least significant byte first."""
    planes = [
        (values >> shift).astype(np.uint8)
        for shift in range(0, int(values.max()).bit_length(), 8)
    ]
    return [
        len(values).to_bytes(8),
        *(codec.compress(plane, asbytes=True) for plane in planes),
    ]


def _decompress_integers(buffers: list[bytes], codec: pa.Codec) -> np.ndarray:
    values = np.zeros(int.from_bytes(buffers[0]), np.int64)
    for i, plane in enumerate(buffers[1:]):
        values |= (
            np.frombuffer(codec.decompress(plane, len(values)), np.uint8).astype(
                np.int64
            )
            << 8 * i
        )
    return values


def _build_list_packets(edges: pa.Table, layout: _BlockLayout) -> pa.Table:
    """Build one delta-encoded packet per block, with the posting lists that contain its items and their positions."""
    edges = edges.sort_by([("member", "ascending"), ("code", "ascending")])
    codec = pa.Codec("zstd")
    codes = edges["code"].to_numpy()
    starts, lengths = _find_runs(edges["member"].to_numpy())
    list_idx = np.repeat(np.arange(len(starts)), lengths)
    gaps = np.diff(codes, prepend=0)
    gaps[starts] = codes[starts]

    n_slices = np.minimum(
        -(-_sizes(codes, layout) // layout.members_per_slice), layout.n_blocks
    )
    slice_idx = (list_idx + edges["shard"][0].as_py()) % n_slices
    blocks = (codes + slice_idx * (layout.n_blocks // n_slices)) % layout.n_blocks
    order = np.argsort(blocks, kind="stable")
    packets = []
    for edge_idx in np.split(order, _find_runs(blocks[order])[0][1:]):
        run_starts, run_lengths = _find_runs(list_idx[edge_idx])
        lists = list_idx[edge_idx[run_starts]]
        positions = edge_idx + np.repeat(
            np.cumsum(lengths[lists]) - lengths[lists] - starts[lists], run_lengths
        )
        payload = {
            "lengths": _compress_integers(lengths[lists], codec),
            "gaps": _compress_integers(
                gaps[_concat_ranges(starts[lists], lengths[lists])], codec
            ),
            "own_gaps": _compress_integers(np.diff(positions, prepend=0), codec),
        }
        packets.append({"block": np.int32(blocks[edge_idx[0]]), **payload})
    return pa.Table.from_pylist(packets)


def _decode_list_packets(
    packets: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's concatenated posting lists, their lengths, and the positions of the block's own items."""
    codec, parts, offset = pa.Codec("zstd"), [], 0
    for packet in packets.to_pylist():
        lengths, gaps, own_gaps = (
            _decompress_integers(packet[name], codec)
            for name in ("lengths", "gaps", "own_gaps")
        )
        prefix_sums = np.cumsum(gaps)
        starts = np.cumsum(lengths) - lengths
        codes = prefix_sums - np.repeat(prefix_sums[starts] - gaps[starts], lengths)
        parts.append((codes.astype(np.uint32), lengths, offset + np.cumsum(own_gaps)))
        offset += len(codes)
    return tuple(np.concatenate(column) for column in zip(*parts))


class _HeavyHitters(NamedTuple):
    """Sorted ``codes`` in the longest posting lists, their list membership bitmasks, and whether each stays listed."""

    codes: np.ndarray
    masks: np.ndarray
    is_listed: np.ndarray


def _build_heavy_hitter_masks(posting_lists: list[np.ndarray], k: int) -> _HeavyHitters:
    """Build bitmasks for counting overlaps in very long posting lists without scanning them.

    A member with n items costs n * n comparisons. For these heavy hitters each item gets a bitmask instead, and the
    popcount of two ANDed masks is the number of heavy hitters the items share. Among items with the same mask, only
    the ``k`` + 1 smallest can reach another item's top ``k`` through heavy hitters alone. The rest are pruned from the
    heavy hitters' lists, while those that remain are counted in full by the regular scan.
    """
    codes = np.unique(np.concatenate(posting_lists))
    masks = np.zeros((len(codes), -(-len(posting_lists) // 64)), np.uint64)
    for i, postings in enumerate(posting_lists):
        masks[np.searchsorted(codes, postings), i // 64] |= np.uint64(1 << i % 64)
    order = np.lexsort(masks.T)
    is_listed = np.zeros(len(codes), bool)
    is_listed[order] = _positions_in_runs(*masks[order].T) <= k
    return _HeavyHitters(codes, masks, is_listed)


def _count_masked_overlaps(
    hitters: _HeavyHitters, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the heavy hitters shared by each pair whose ``right`` item was pruned. Each ``left`` must have a mask."""
    left_idx, right_idx = (
        np.searchsorted(hitters.codes[:-1], codes.astype(np.uint32))
        for codes in (left, right)
    )
    n_shared = np.bitwise_count(hitters.masks[left_idx] & hitters.masks[right_idx]).sum(
        axis=1, dtype=np.int64
    )
    return n_shared * (
        (hitters.codes[right_idx] == right) & ~hitters.is_listed[right_idx]
    )


def _count_block_overlaps(
    packets: pa.Table, layout: _BlockLayout, k: int, piece_size: int
) -> pa.Table:
    """For each item in a block, count its co-occurrences with other items in its members' posting lists.

    Items are processed in batches sized to fit the CPU cache, and an item is never split across batches.
    """
    codes, lengths, positions = _decode_list_packets(packets)
    starts, positions = (
        np.cumsum(lengths) - lengths,
        positions[np.argsort(codes[positions], kind="stable")],
    )
    list_idx = np.searchsorted(starts, positions, "right") - 1
    item_starts, n_lists = _find_runs(codes[positions])
    items = codes[positions[item_starts]].astype(np.int64)
    item_idx = np.repeat(np.arange(len(item_starts)), n_lists)
    sizes = _sizes(items, layout)
    is_sliced = sizes > layout.members_per_slice
    has_heavy_hitter = np.zeros(len(items), bool)

    # A sliced item must return all of its partial counts, so it scans every posting list in full.
    n_scans = np.bincount(list_idx[~is_sliced[item_idx]], minlength=len(lengths))
    longest = np.flatnonzero((lengths > piece_size) & (n_scans > 1))
    longest = np.sort(longest[np.argsort(-lengths[longest])[:MAX_HEAVY_HITTERS]])
    if len(longest):
        full_lists = [
            codes[start : start + length]
            for start, length in zip(starts[longest], lengths[longest])
        ]
        hitters = _build_heavy_hitter_masks(full_lists, k)
        pruned = [
            postings[hitters.is_listed[np.searchsorted(hitters.codes, postings)]]
            for postings in full_lists
        ]
        is_masked = np.isin(list_idx, longest) & ~is_sliced[item_idx]
        has_heavy_hitter[item_idx[is_masked]] = True
        list_idx[is_masked] = len(lengths) + np.searchsorted(
            longest, list_idx[is_masked]
        )
        codes, lengths = np.concatenate([codes, *pruned]), np.append(
            lengths, [len(postings) for postings in pruned]
        )
        starts = np.cumsum(lengths) - lengths

    starts, lengths, results = starts[list_idx], lengths[list_idx], []
    _, batch_starts = np.unique(
        np.cumsum(lengths)[item_starts] // _COMPARISONS_PER_STEP, return_index=True
    )
    for batch in (
        slice(*bounds)
        for bounds in pairwise([*item_starts[batch_starts], len(positions)])
    ):
        pairs = (
            np.repeat(item_idx[batch] << 32, lengths[batch])
            | codes[_concat_ranges(starts[batch], lengths[batch])]
        )
        pairs, n_shared = np.unique(pairs, return_counts=True)
        left_idx, right = pairs >> 32, pairs & 0xFFFFFFFF
        if (masked := has_heavy_hitter[left_idx]).any():
            n_shared[masked] += _count_masked_overlaps(
                hitters, items[left_idx[masked]], right[masked]
            )
        # A candidate with only one shared member ranks below every candidate with a lower code.
        keep = (items[left_idx] != right) & (
            is_sliced[left_idx] | (n_shared > 1) | (_positions_in_runs(left_idx) <= k)
        )
        left_idx, right, n_shared = left_idx[keep], right[keep], n_shared[keep]
        size_sum = sizes[left_idx] + _sizes(right, layout)
        keep = (
            _is_top_k_candidate(n_shared / (size_sum - n_shared), left_idx, size_sum, k)
            | is_sliced[left_idx]
        )
        results.append(
            np.stack(
                [
                    column[keep]
                    for column in (items[left_idx], right, n_shared, size_sum)
                ]
            )
        )
    return pa.table(list(np.hstack(results)), names=_COUNT_COLUMNS)


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def _positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    return np.arange(len(columns[0])) - np.repeat(*_find_runs(*columns))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])


def _is_top_k_candidate(
    scores: np.ndarray, groups: np.ndarray, sizes: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the scores, each in [0, 1], that can be in the top ``k`` of their run of ``groups``.

    Rows are only in tie-breaking order within the same size, so ties keep the first ``k`` rows of each size.
    """
    # Prefilter with a fast sort on quantized scores, leaving few candidates for the exact sort.
    sort_keys = groups << 32 | ((1 - scores) * 0xFFFFFFFF).astype(np.int64)
    starts, lengths = _find_runs(groups)
    candidates = np.flatnonzero(
        sort_keys
        <= np.repeat(np.sort(sort_keys)[starts + np.minimum(lengths, k) - 1], lengths)
    )
    candidates = candidates[
        np.lexsort((-scores[candidates], sizes[candidates], groups[candidates]))
    ]
    ranks = _positions_in_runs(groups[candidates], sizes[candidates])
    return np.bincount(candidates[ranks < k], minlength=len(groups)) > 0
