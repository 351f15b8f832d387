"""Convert multi-speaker dialogues into chat training examples, one from each participant's perspective."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.expressions import is_true
from reelsmith.llm.columns import text_or_empty
from reelsmith.operators.joins import lookup
from reelsmith.operators.ordering import number_rows
from reelsmith.workspace import materialize

# ChatML special tokens that delimit a message.
START, END = "<|im_start|>", "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"


def render_speaker_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speakers: Sequence[str] = ("system",),
    max_turns: int = 512,
) -> DataFrame:
    """Render each dialogue once per participant, with that speaker as the assistant and the others as named users.

    ``turns`` must contain ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``; other columns are
    ignored. The result has ``conv_id``, ``part``, ``assistant``, ``messages`` (with ``train`` flags), the ChatML
    ``text``, and ``loss_spans``: half-open code point ranges covering the assistant's content and end tokens.

    Dialogues longer than ``max_turns`` are split into chunks, numbered by ``part``. Each chunk starts with the
    dialogue's leading system messages, has at most ``max_turns`` other turns, and is rendered for every participant
    in the dialogue. A participant with no turns in a chunk gets no loss spans for it.

    System speakers keep the system role, and a null speaker becomes a user named "unknown". Neither is ever the
    assistant, so a dialogue with no other speakers produces no rows. Null text is treated as empty, and special
    tokens in the text are escaped by inserting a space. Turns are sorted by turn number (nulls last), then speaker
    and text; duplicate rows are preserved. Rows with a null ``conv_id`` form one dialogue. Empty input returns an
    empty DataFrame.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be at least 1")

    def is_system(name: Column) -> Column:
        return is_true(name.isin(*system_speakers))

    turn_struct = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.col(speaker_col).cast("string").alias("speaker"),
        text_or_empty().alias("text"),
    )
    perspectives = _build_perspectives(
        turns.select(F.struct("conv_id").alias("dialogue"), turn_struct.alias("said")),
        is_system,
        max_turns,
    )
    messages = F.transform(
        "said",
        lambda turn: _build_message(
            turn, F.col("assistant"), is_system(turn["speaker"])
        ),
    )
    perspectives = perspectives.select(
        "dialogue.conv_id", "part", "assistant", messages.alias("messages")
    )
    text = F.array_join(F.transform("messages", _render_message), "")
    return perspectives.withColumns(
        {"text": text, "loss_spans": _loss_spans(F.col("messages"))}
    )


def _build_perspectives(
    turns: DataFrame, is_system: Callable[[Column], Column], max_turns: int
) -> DataFrame:
    """Collect turns into ``said`` per dialogue, ``part`` and ``assistant``. Only long dialogues need row numbering."""

    def build_unchunked(short_turns: DataFrame) -> DataFrame:
        participants = F.filter(
            F.array_distinct("said.speaker"),
            lambda name: F.isnotnull(name) & ~is_system(name),
        )
        dialogues = short_turns.groupBy("dialogue").agg(
            _collect_sorted_turns().alias("said")
        )
        return dialogues.withColumn("part", F.lit(0).cast("bigint")).withColumn(
            "assistant", F.explode(participants)
        )

    long_dialogues = materialize(
        turns.groupBy("dialogue")
        .count()
        .filter(F.col("count") > max_turns)
        .select("dialogue")
    )
    if long_dialogues.isEmpty():
        return build_unchunked(turns)
    chunks = _build_chunked_perspectives(
        lookup(turns, long_dialogues, "dialogue", "left_semi"), is_system, max_turns
    )
    return chunks.unionByName(
        build_unchunked(lookup(turns, long_dialogues, "dialogue", "left_anti"))
    )


def _build_chunked_perspectives(
    turns: DataFrame, is_system: Callable[[Column], Column], max_turns: int
) -> DataFrame:
    """Split long dialogues into chunks by row number range and return one row per chunk and participant."""
    speaker = F.col("said.speaker")
    position = F.col("place")
    numbered_turns = materialize(number_rows(turns, "place", ["said"], ["dialogue"]))
    non_system_turns = numbered_turns.filter(~is_system(speaker))
    participants = (
        non_system_turns.filter(F.isnotnull(speaker))
        .select("dialogue", speaker.alias("assistant"))
        .distinct()
    )
    start_positions = non_system_turns.groupBy("dialogue").agg(
        F.min(position).alias("start")
    )
    system_prompts = lookup(
        numbered_turns.filter(is_system(speaker)), start_positions, "dialogue"
    ).filter(position < F.col("start"))
    system_prompts = system_prompts.groupBy("dialogue").agg(
        _collect_sorted_turns().alias("opening")
    )

    chunks = numbered_turns.groupBy(
        "dialogue", F.floor((position - 1) / max_turns).alias("part")
    ).agg(_collect_sorted_turns().alias("said"))
    n_prepended = F.least(F.col("part") * max_turns, F.array_size("opening")).cast(
        "int"
    )
    chunk_turns = F.nvl2(
        "opening", F.concat(F.slice("opening", 1, n_prepended), "said"), "said"
    )
    chunks = lookup(chunks, system_prompts, "dialogue", "left").select(
        "dialogue", "part", chunk_turns.alias("said")
    )
    return lookup(chunks, participants, "dialogue")


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_list("said"))


def _escape_special_tokens(text: Column) -> Column:
    for token in (START, END):
        text = F.replace(text, F.lit(token), F.lit(token.replace("<|", "<| ")))
    return text


def _build_message(turn: Column, assistant: Column, is_system: Column) -> Column:
    is_assistant = turn["speaker"].eqNullSafe(assistant)
    name = F.regexp_replace(
        _escape_special_tokens(F.coalesce(turn["speaker"], F.lit(UNKNOWN_SPEAKER))),
        r"\R",
        " ",
    )
    return F.struct(
        F.when(is_assistant, "assistant")
        .when(is_system, "system")
        .otherwise("user")
        .alias("role"),
        F.when(~is_assistant & ~is_system, name).alias("name"),
        _escape_special_tokens(turn["text"]).alias("content"),
        is_assistant.alias("train"),
    )


def _render_message(message: Column) -> Column:
    header = F.concat_ws(" name=", message["role"], message["name"])
    return F.concat(
        F.lit(START), header, F.lit("\n"), message["content"], F.lit(END + "\n")
    )


def _loss_spans(messages: Column) -> Column:
    def append_end_offset(acc: Column, message: Column) -> Column:
        return F.array_append(
            acc,
            F.zeroifnull(F.try_element_at(acc, F.lit(-1)))
            + F.length(_render_message(message)),
        )

    def build_span(message: Column, end: Column) -> Column:
        start = end - 1 - len(END) - F.length(message["content"])
        return F.when(
            message["train"], F.struct(start.alias("start"), (end - 1).alias("end"))
        )

    end_offsets = F.aggregate(messages, F.array().cast("array<int>"), append_end_offset)
    return F.array_compact(F.zip_with(messages, end_offsets, build_span))
