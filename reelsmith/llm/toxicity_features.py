"""Dense feature extraction for the toxicity classifier."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelsmith.llm.batches import TokenizedTexts, to_list_array, is_run_start

# Forms of "you" in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    *("you", "your", "yours", "yourself", "youre", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tu", "toi", "ton", "tes", "vous", "votre"),
    *("tú", "tus", "eres", "usted", "ustedes", "vosotros"),
)
# Characters commonly substituted for letters to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "@": "a",
}
# Words are also looked up by prefixes of these lengths, so that the lexicon covers unseen word forms.
STEM_LENGTHS = (4, 5, 6, 7)
PROXIMITY_WINDOW = 5
POSSIBLE, LIKELY, STRONG, CERTAIN = GRADES = (1, 2, 3, 4)

FEATURES = (
    *(
        f"{grade}_{kind}"
        for grade in ("certain", "strong", "likely", "possible")
        for kind in ("density", "hits")
    ),
    "second_person_rate",
    "aimed_hit_rate",
    "second_person_proximity",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hit_rate",
)

_REPEATED_LETTER_REGEX = re.compile(r"(.)\1\1+")


@dataclass(frozen=True)
class Lexicon:
    """Words and stems, each with a row of ``grades``: one grade per held-out fold, plus one for inference."""

    terms: list[str]
    grades: np.ndarray


def distinct_terms(texts: pa.Array) -> pa.Array:
    """Return each text's normalized words and stems (``term``) with their distinct word counts (``n_words``)."""
    words = TokenizedTexts.of(texts)
    normalized = deobfuscate_words(words.spellings)[0].dictionary_encode()
    pair_keys = np.sort(
        words.text_no << 32 | normalized.indices.to_numpy()[words.spelling_no]
    )
    text_idx, word_idx = np.divmod(pair_keys[is_run_start(pair_keys)], 1 << 32)
    terms = pa.concat_arrays(
        _expand_with_stems(normalized.dictionary)
    ).dictionary_encode()
    term_idx = (
        terms.indices.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)[:, word_idx]
    )
    pair_keys, n_words = np.unique(
        (text_idx << 32 | term_idx)[term_idx >= 0], return_counts=True
    )
    text_idx, term_idx = np.divmod(pair_keys, 1 << 32)
    term_counts = pa.StructArray.from_arrays(
        [terms.dictionary.take(term_idx), n_words], ["term", "n_words"]
    )
    return to_list_array(term_counts, np.bincount(text_idx, minlength=len(texts)))


def extract_dense_features(
    texts: pa.Array, folds: pa.Array, lexicon: Lexicon
) -> pa.Array:
    """Compute ``FEATURES`` for each text using the lexicon grades for its fold. Texts with no words get all zeros."""
    words = TokenizedTexts.of(texts)
    normalized, obfuscated = deobfuscate_words(words.spellings)
    vocabulary = pa.array(lexicon.terms, pa.string())
    grades = np.pad(lexicon.grades, ((0, 1), (0, 0)))
    term_idx = [
        pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        for terms in _expand_with_stems(normalized)
    ]
    grade = grades[np.array(term_idx)].max(axis=0)[
        words.spelling_no, folds.to_numpy()[words.text_no]
    ]

    def per_word(value_per_spelling: pa.Array) -> np.ndarray:
        return value_per_spelling.to_numpy(zero_copy_only=False)[words.spelling_no]

    def rate(
        value_per_word: np.ndarray, denominator: np.ndarray = words.counts
    ) -> np.ndarray:
        return words.sum_per_text(value_per_word) / np.maximum(denominator, 1)

    def count_matches(pattern: str) -> np.ndarray:
        return per_word(pc.count_substring_regex(words.spellings, pattern))

    is_hit = grade >= LIKELY
    is_obfuscated = per_word(obfuscated)
    is_second_person = per_word(pc.is_in(normalized, pa.array(SECOND_PERSON_PRONOUNS)))
    distance = _distance_to_nearest_target(is_second_person, is_hit, words.text_no)
    n_capitals = count_matches(r"\p{Lu}")
    proximity = np.zeros(len(texts))
    n_characters = words.sum_per_text(per_word(pc.utf8_length(words.spellings)))
    np.maximum.at(proximity, words.text_no[is_hit], 1 / (1 + distance[is_hit]))
    columns = [
        *(
            agg_fn(grade >= min_grade)
            for min_grade in reversed(GRADES)
            for agg_fn in (rate, words.sum_per_text)
        ),
        rate(is_second_person),
        rate(distance <= PROXIMITY_WINDOW),
        proximity,
        rate(n_capitals, n_characters),
        rate(per_word(pc.utf8_is_upper(words.spellings)) & (n_capitals > 1)),
        rate(count_matches(r"[\p{P}\p{S}]"), n_characters),
        rate(count_matches("[!?]")),
        rate(is_obfuscated),
        rate(is_obfuscated & is_hit),
    ]
    return to_list_array(
        np.column_stack(columns).ravel(), np.full(len(texts), len(columns))
    )


def deobfuscate_words(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return lowercased words with leetspeak, inner punctuation and elongation undone, and whether each had any."""
    stripped = pc.replace_substring_regex(
        pc.utf8_lower(words), r"^[^\pL\pN$@]+|[^\pL\pM\pN$@]+$|['’]", ""
    )
    normalized = stripped
    for leet_char, letter in LEETSPEAK_MAP.items():
        normalized = pc.replace_substring(normalized, leet_char, letter)
    lines = "\n".join(
        pc.replace_substring_regex(normalized, r"[^\pL\pM]+", "").to_pylist()
    )
    normalized = pa.array(
        _REPEATED_LETTER_REGEX.sub(r"\1", lines).split("\n")[: len(stripped)],
        pa.string(),
    )
    normalized = pc.if_else(
        pc.match_substring_regex(stripped, r"\pL"), normalized, stripped
    )
    return normalized, pc.not_equal(normalized, stripped)


def _expand_with_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words and their hyphen-terminated stems, with null where a word is too short."""
    stems = [
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "", "-")
        for n in STEM_LENGTHS
    ]
    lengths = pc.utf8_length(words)
    is_long_enough = [pc.greater_equal(lengths, n) for n in (1, *STEM_LENGTHS)]
    return [
        pc.if_else(mask, terms, None)
        for mask, terms in zip(is_long_enough, (words, *stems))
    ]


def _distance_to_nearest_target(
    is_target: np.ndarray, is_source: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each source to the nearest target in its text. Other words get infinity."""
    distance = np.full(len(text_idx), np.inf)
    sources = np.flatnonzero(is_source)
    targets = np.flatnonzero(is_target)
    if len(targets):
        nearest = targets[
            (np.searchsorted(targets, sources) - [[1], [0]]).clip(0, len(targets) - 1)
        ]
        gaps = np.where(
            text_idx[nearest] == text_idx[sources], np.abs(nearest - sources), np.inf
        )
        distance[sources] = gaps.min(axis=0)
    return distance
