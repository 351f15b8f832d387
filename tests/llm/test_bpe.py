import gc
import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelsmith.llm import bpe, queries
from reelsmith.llm.prefix_bpe import BoundedCache, PrefixTable, Vocabulary
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *" \n\t\xa0\u2028\x1c\x85\0'sa=-0é日😀",
    "  ",
    "'ll",
    "'re",
    "the",
    "ing",
    "000",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe._Codec(vocabulary)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return build_reference_encoder(
        vocabulary,
        r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""",
    )


def build_reference_encoder(vocabulary, pattern: str):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_prefix_table_matches_tiktoken_after_truncate_and_append(name):
    vocabulary = bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(0)
    encode_unsplit = build_reference_encoder(vocabulary, r"(?s).+")
    prefix_table = PrefixTable(vocabulary)
    text = ""
    ascii_tokens = [token.decode() for token in vocabulary.ranks if token.isascii()]
    for _ in range(5_000):
        text = text[: rng.randrange(150)]
        prefix_table.truncate(len(text.encode()))
        text += (
            suffix := rng.choice(rng.choice([ascii_tokens, TEXT_FRAGMENTS]))
            * rng.choice([1, 1, 5])
        )
        prefix_table.append(suffix.encode())
        assert prefix_table.ids() == encode_unsplit(text)


@settings(deadline=None, max_examples=500)
@given(TEXTS | st.text())
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, text):
    ids = codec.encode_all(pa.array([text]))
    assert ids.to_pylist() == [expected_ids(text)] and codec.decode_all(
        ids
    ).to_pylist() == [text.encode()]


def test_pretokenization_matches_tiktoken_across_code_points(codec, expected_ids):
    code_points = [code for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts = [f"{chr(code)}'s" for code in code_points]
    actual = codec.encode_all(pa.array(texts)).to_pylist()
    assert [
        hex(code)
        for code, text, ids in zip(code_points, texts, actual)
        if ids != expected_ids(text)
    ] == []


@settings(deadline=None, max_examples=1_000)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_splice_matches_full_reencoding(codec, expected_ids, before, old, new, after):
    text = before + old + after
    spliced = codec._splice(
        expected_ids(text), text.encode(), len(before), len(before + old), new
    )
    assert spliced == expected_ids(before + new + after)


def test_edge_case_rows_round_trip_before_and_after_edits(
    spark, vocabulary, expected_ids
):
    texts = [None, "", " ", "it", "it", "a" * 20_000, generate_text(1, 50_000, "cc")]
    docs = with_conflicting_columns(
        documents(spark, [(None, "x"), *enumerate(texts)]), "token_ids", "decoded"
    ).coalesce(1)
    encoded_df = bpe.encode(docs, vocabulary)
    edited_df = bpe.append(
        bpe.apply_text_edit(encoded_df, vocabulary, F.lit(1), F.lit(3), F.lit("é ")),
        vocabulary,
        F.lit("'s"),
    )
    for df, apply_edit in (
        (encoded_df, lambda text: text),
        (edited_df, lambda text: f"{text[:1]}é {text[3:]}'s"),
    ):
        rows = bpe.decode(df, vocabulary).collect()
        assert len(rows) == 8
        for row in rows:
            text = apply_edit(row.text or "")
            assert (row.token_ids, row.decoded, row.row) == (
                expected_ids(text),
                text.encode(),
                "mine",
            )
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_ids_df = table(
        spark,
        "n int, token_ids array<int>",
        list(enumerate([None, [64, None], [-1], [10**6], [], [64]])),
    )
    assert [
        row[2]
        for row in collect_sorted_tuples(
            bpe.decode(token_ids_df.coalesce(1), vocabulary)
        )
    ] == [None, None, None, None, b"", b"a"]


def test_sample_documents(spark, sample_dir, expected_ids):
    def build_expected_row(doc_id: int, text: str, **_) -> tuple:
        ids = expected_ids(text)
        serialized_ids = " ".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (serialized_ids, text)
            ),
        )

    expected = sorted(
        build_expected_row(**row) for row in read_sample_rows(sample_dir, "documents")
    )
    result_df = queries.token_round_trip(spark, sample_dir)
    assert collect_sorted_tuples(result_df) == expected
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("makeValid")
        == 1
    ), "a text is encoded twice"


def test_deleting_codec_frees_cache_and_vocabulary_without_gc():
    def count_live_objects() -> int:
        return sum(type(obj) in (BoundedCache, Vocabulary) for obj in gc.get_objects())

    gc.disable()
    try:
        initial_count = count_live_objects()
        codec = bpe._Codec(
            Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"ab": 256})
        )
        assert codec.encode_all(pa.array(["ababa"])).to_pylist() == [[256, 256, 97]]
        assert count_live_objects() > initial_count
        del codec
        assert count_live_objects() == initial_count
    finally:
        gc.enable()
