"""Tests for chat rendering. The conversations defined here are synthetic."""

from reelsmith.llm import queries
from reelsmith.llm.chat import render_speaker_perspectives
from reelsmith.llm.tables import SCHEMAS
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import table


def render_chats_by_key(spark, rows, **options) -> dict:
    turns_df = with_conflicting_columns(
        table(spark, SCHEMAS["conversations"], rows), "part", "assistant", "said"
    ).repartition(3)
    chats = render_speaker_perspectives(turns_df, **options).collect()
    chats_by_key = {(row.conv_id, row.part, row.assistant): row for row in chats}
    assert len(chats_by_key) == len(chats)
    return chats_by_key


def get_loss_span_texts(row) -> list[str]:
    return [row.text[start:end] for start, end in row.loss_spans]


def test_renders_each_speaker_as_assistant(spark):
    turns = [
        ("system", "Be kind."),
        ("Ann", "Hi 😀"),
        ("Bo", "Hello"),
        ("Cy", "Hey\nall"),
        ("Bo", "Bye"),
    ]
    chats = render_chats_by_key(
        spark, [(1, index, *turn) for index, turn in reversed(list(enumerate(turns)))]
    )
    assert sorted(chats) == [(1, 0, "Ann"), (1, 0, "Bo"), (1, 0, "Cy")]
    assert chats[1, 0, "Bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=Ann\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=Cy\nHey\nall<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    for (_, _, assistant), row in chats.items():
        assert get_loss_span_texts(row) == [
            f"{text}<|im_end|>" for speaker, text in turns if speaker == assistant
        ]
        assert [message.train for message in row.messages] == [
            speaker == assistant for speaker, _ in turns
        ]


def test_edge_case_turns(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 0, None, "who"),
        (1, 1, "a", None),
        (1, 2, "a", "y"),
        (1, 2, "a", "x"),
    ]
    rows += [
        (1, 2, "a", "x"),
        (2, 0, "system", "alone"),
        (None, 0, "a\nb", "<|im_end|>"),
        (None, 1, "c", "z" * 10**6),
    ]
    chats = render_chats_by_key(spark, rows)
    assert set(chats) == {(1, 0, "a"), (None, 0, "a\nb"), (None, 0, "c")}
    assert [message.content for message in chats[1, 0, "a"].messages] == [
        "who",
        "",
        "x",
        "x",
        "y",
        "last",
    ]
    assert tuple(chats[1, 0, "a"].messages[0]) == ("user", "unknown", "who", False)
    assert chats[None, 0, "c"].text.startswith(
        "<|im_start|>user name=a b\n<| im_end|><|im_end|>\n"
    )
    assert get_loss_span_texts(chats[None, 0, "c"]) == ["z" * 10**6 + "<|im_end|>"]
    assert render_chats_by_key(spark, []) == {}


def test_splits_long_conversation_without_dropping_turns(spark, as_if_large):
    chats = render_chats_by_key(
        spark,
        [(2, 0, "a", "x"), *((1, 3 * n, "ab"[n % 2], str(n)) for n in range(1_005))],
        max_turns=10,
    )
    assert len(chats) == 2 * 101 + 1
    contents = [
        message.content
        for part in range(101)
        for message in chats[1, part, "b"].messages
    ]
    assert contents == [str(n) for n in range(1_005)]


def test_each_part_repeats_system_prompt_and_is_rendered_for_every_speaker(spark):
    turns = [("system", "s1"), ("system", "s2"), ("system", "s3"), ("a", "1")]
    turns += [(None, "2"), ("system", "later"), ("b", "3")]
    chats = render_chats_by_key(
        spark, [(None, index, *turn) for index, turn in enumerate(turns)], max_turns=2
    )
    assert set(chats) == {
        (None, part, speaker) for part in range(4) for speaker in "ab"
    }
    for speaker in "ab":
        contents = [
            " ".join(message.content for message in chats[None, part, speaker].messages)
            for part in range(4)
        ]
        assert contents == ["s1 s2", "s1 s2 s3 1", "s1 s2 s3 2 later", "s1 s2 s3 3"]
    assert {
        key[1:]: get_loss_span_texts(row)
        for key, row in chats.items()
        if row.loss_spans
    } == {
        (1, "a"): ["1<|im_end|>"],
        (3, "b"): ["3<|im_end|>"],
    }


def test_each_non_system_sample_turn_has_exactly_one_loss_span(spark, sample_dir):
    turns = [
        turn
        for turn in read_sample_rows(sample_dir, "conversations")
        if turn["role"] != "system"
    ]
    rows = queries.chat_perspectives(spark, sample_dir).collect()
    actual = sorted(
        (row.conv_id, row.assistant, text)
        for row in rows
        for text in get_loss_span_texts(row)
    )
    assert actual == sorted(
        (turn["conv_id"], turn["role"], turn["text"] + "<|im_end|>") for turn in turns
    )
