"""Synthetic test documents and pure-Python reference implementations for the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.llm.tables import SCHEMAS
from tests.support import table

SYLLABLES = {
    "aa": ("ka", "mo", "ri", "tu", "ne", "sha", "lo", "pi", "ya"),
    "bb": ("ber", "schw", "ung", "keit", "pf", "zü", "ach", "st", "ei"),
    "cc": ("да", "ни", "ско", "ве", "жу", "ор", "ль", "ты", "ме"),
}
# Column names the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "block",
        "group",
        "node",
        "cell",
        "fields",
        "features",
        "label",
        "fold",
        "size",
        "weight",
    ),
    *("prediction", "probability", "digest", "counts", "draw", "queue", "a.b c"),
)


def generate_text(seed: int, n_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], ["x"], [f"x{seed}"], [words[index], "y"]]
        )
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return table(spark, SCHEMAS["documents"], full_rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)}
    )


def read_sample_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def min_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component. Edges are pairs of row indices."""
    components = {row: {row} for row in range(len(ids))}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return [
        min((ids[i] for i in components[row] if ids[i] is not None), default=None)
        for row in range(len(ids))
    ]
