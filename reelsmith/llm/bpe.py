"""Encode, decode and edit text columns with a byte-level BPE vocabulary. No operation requires a shuffle."""

from __future__ import annotations

import base64
import os
from array import array
from bisect import bisect_left
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.llm.batches import to_list_array, batch_udf
from reelsmith.llm.columns import valid_utf8_text, with_struct_fields
from reelsmith.llm.prefix_bpe import BoundedCache, PrefixTable, Vocabulary
from reelsmith.operators.columns import evaluate_once

# Pre-tokenization pattern: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Letters and digits assigned after Unicode 16. They are pre-tokenized as symbols to match tiktoken, so token IDs
# do not depend on which of the two libraries has the newer Unicode tables.
AFTER_UNICODE_16 = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)

_UNICODE_16_CHARS = rf"[\x00-\u0557[^{AFTER_UNICODE_16}]]"
_PRETOKENIZE_REGEX = regex.compile(
    regex.sub(
        r"\\p\{.\}", lambda match: f"[{match[0]}&&{_UNICODE_16_CHARS}]", SPLIT_PATTERN
    ),
    regex.V1,
)
# No piece spans a non-whitespace-to-whitespace boundary, so the text on each side is tokenized independently.
_NEXT_SEAM = regex.compile(r"\S\s")
_PREVIOUS_SEAM = regex.compile(r"\S\s", regex.REVERSE)
_END_OF_TEXT = 2**31 - 1


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a file with one base64 token and its rank per line, by default from the ``TOKENIZER_DIR`` directory."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        .read_bytes()
        .splitlines()
    )
    return Vocabulary(
        {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` into ``token_ids``, with no special tokens. Null or empty text gives an empty array."""
    encode_udf = batch_udf(
        docs.sparkSession, _Codec(vocabulary).encode_all, "array<int>"
    )
    return evaluate_once(docs, "token_ids", encode_udf(valid_utf8_text()))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``. A null array, null ID or unknown ID gives null."""
    decode_udf = batch_udf(
        encoded_df.sparkSession, _Codec(vocabulary).decode_all, "binary"
    )
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one UDF to avoid serializing the token IDs back to Python."""
    round_trip_udf = batch_udf(
        docs.sparkSession,
        _Codec(vocabulary).round_trip_all,
        "token_ids array<int>, decoded binary",
    )
    return with_struct_fields(docs, round_trip_udf(valid_utf8_text()))


def apply_text_edit(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Update ``token_ids`` to reflect replacing the code points in ``[start, end)`` with ``replacement``.

    Only the words that overlap or adjoin the edit are re-encoded, and the result matches a full :func:`encode`.
    Offsets are zero-based and clamped to the text. A null offset means the end of the text, and a null replacement
    is treated as empty. The result is null if the token IDs do not decode to valid UTF-8.
    """
    bounds = [
        F.coalesce(bound.cast("bigint"), F.lit(_END_OF_TEXT)) for bound in (start, end)
    ]
    replacement = F.make_valid_utf8(F.coalesce(replacement, F.lit("")))
    splice_udf = batch_udf(
        encoded_df.sparkSession, _Codec(vocabulary).splice_all, "array<int>"
    )
    return evaluate_once(
        encoded_df, "token_ids", splice_udf("token_ids", *bounds, replacement)
    )


def append(encoded_df: DataFrame, vocabulary: Vocabulary, suffix: Column) -> DataFrame:
    """Update ``token_ids`` to reflect appending ``suffix`` to the text."""
    return apply_text_edit(encoded_df, vocabulary, F.lit(None), F.lit(None), suffix)


class _Codec:
    """Per-task BPE encoder and decoder. Encoded pieces are cached because most words repeat."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    @cached_property
    def _piece_ids(self) -> BoundedCache:
        ranks = self._vocabulary.ranks
        prefix_table = PrefixTable(self._vocabulary)

        def encode_piece(piece: str) -> bytes:
            if (piece_bytes := piece.encode()) in ranks:
                return array("i", [ranks[piece_bytes]]).tobytes()
            prefix_table.truncate(0)
            prefix_table.append(piece_bytes)
            return array("i", prefix_table.ids()).tobytes()

        return BoundedCache(encode_piece)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by ID, with a trailing null sentinel for unknown IDs."""
        tokens = self._vocabulary.tokens
        return pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary()
        )

    def _encode(self, text: str) -> np.ndarray:
        # concurrent=False avoids releasing and reacquiring the GIL for every piece.
        pieces = _PRETOKENIZE_REGEX.findall(text, concurrent=False)
        return np.frombuffer(
            b"".join(map(self._piece_ids.__getitem__, pieces)), np.int32
        )

    def encode_all(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._encode(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        return pc.binary_join(
            to_list_array(
                tokens,
                id_lists.value_lengths().fill_null(0).to_numpy(),
                id_lists.is_null(),
            ),
            b"",
        )

    def round_trip_all(self, texts: pa.Array) -> pa.Array:
        ids = self.encode_all(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode_all(ids)], ["token_ids", "decoded"]
        )

    def splice_all(self, id_lists: pa.Array, *edit_columns: pa.Array) -> pa.Array:
        rows = zip(
            *(
                column.to_pylist()
                for column in (id_lists, self.decode_all(id_lists), *edit_columns)
            )
        )
        return pa.array([self._splice(*row) for row in rows], pa.list_(pa.int32()))

    def _splice(
        self,
        ids: list[int],
        text_bytes: bytes | None,
        start: int,
        end: int,
        replacement: str,
    ) -> list[int] | None:
        if (
            text_bytes is None
            or (text := text_bytes.decode(errors="replace")).encode() != text_bytes
        ):
            return None
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        prev_boundary = _PREVIOUS_SEAM.search(text, 0, start)
        next_boundary = _NEXT_SEAM.search(text, end)
        span_start = prev_boundary.start() + 1 if prev_boundary else 0
        span_end = next_boundary.start() + 1 if next_boundary else len(text)
        token_offsets = [
            0,
            *accumulate(len(self._vocabulary.tokens[rank]) for rank in ids),
        ]
        start_idx, end_idx = (
            bisect_left(token_offsets, len(text[:boundary].encode()))
            for boundary in (span_start, span_end)
        )
        reencoded_ids = self._encode(
            text[span_start:start] + replacement + text[end:span_end]
        )
        return [*ids[:start_idx], *reencoded_ids.tolist(), *ids[end_idx:]]
