"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 4 * 1024 * 1024
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets its own limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF that receives batches of bounded size."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    configure_arrow_batch_size(spark)
    return F.arrow_udf(process_batch, return_type)


def numbers(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a column to a NumPy array. The column must not contain nulls."""
    return table[name].to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(is_run_start(values)).tolist(), len(values)]
        )
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that all bits are evenly distributed."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray, is_null: pa.Array | None = None
) -> pa.Array:
    """Split ``values`` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values, mask=is_null
    )


def pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack contiguous segments of ``values`` into a binary array, which avoids per-element overhead in Spark."""
    values = np.ascontiguousarray(values)
    item_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets = pa.array(lengths_to_offsets(lengths) * item_bytes, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, offsets.buffers()[1], pa.py_buffer(values.ravel())],
    )


def unpack_binary(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into its flattened values and the number of values in each row."""
    packed = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    if not len(packed):
        return np.zeros(0, dtype), np.zeros(0, np.int64)
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(packed) + 1, 4 * packed.offset
    ).astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is deterministic across processes."""
    return pd.util.hash_array(
        texts.cast(pa.binary()).to_numpy(zero_copy_only=False), categorize=False
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order. Dictionary encoding lets each distinct word be processed once."""

    spellings: pa.Array
    spelling_no: np.ndarray
    text_no: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[word_ids]
        text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
        return cls(
            encoded.dictionary,
            word_ids[is_word],
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def sum_per_text(self, value_per_word: np.ndarray) -> np.ndarray:
        return np.bincount(self.text_no, value_per_word, len(self.counts))
