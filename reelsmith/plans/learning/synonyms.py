"""Schema matching that suggests synonymous record keys, to extend the hand-written rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsmith.functions.cells import flatten_text, render_cell
from reelsmith.functions.titles import normalise_name
from reelsmith.operators.grouping import dedup_keep_first
from reelsmith.operators.joins import lookup
from reelsmith.operators.records import Synonyms, resolve_field_name, has_any_key
from reelsmith.operators.similarity import MAX_EDIT_DISTANCE, fuzzy_join
from reelsmith.plans.infoboxes import rules
from reelsmith.workspace import materialize

KNOWN_FIELDS = {
    **dict.fromkeys(rules.FIELDS.values(), ()),
    **rules.SYNONYMS,
    rules.ALT_TITLES: rules.ALT_TITLE_KEYS,
}

N_VALUE_BUCKETS = 1024

# Keys with similar names need a value similarity of at least ALIKE. Other keys need at least VERY_ALIKE.
NAME_SIMILARITY_THRESHOLD = 0.85
ALIKE, VERY_ALIKE = 0.7, 0.9
# Two keys count as mutually exclusive if their co-occurrences fall short of the expected count by at least this
# fraction and this many standard deviations.
MIN_EXCLUSIVITY, MIN_DEVIATIONS = 0.5, 4.0


def is_film_record() -> Column:
    """Return whether a parsed record describes a film. Checks several keys, since any one may have been renamed."""
    return has_any_key(
        [*rules.DIRECTOR_KEYS, "Starring", "Running time"]
    ) & ~has_any_key([rules.SERIES_KEY])


def suggest_synonyms(
    records: DataFrame, known: Synonyms = KNOWN_FIELDS, peers: Column | None = None
) -> DataFrame:
    """Return each ``key_name`` that is a likely synonym of a higher-ranked key, with that key as ``similar_key``.

    Keys that differ only in case, whitespace or punctuation are always suggested. Other keys must have similar values
    and either have similar names or be mutually exclusive, rarely occurring in the same record. ``field_name`` is
    the field to map the key to, and ``is_known`` indicates whether the ``known`` rules already do so.

    Known keys rank highest, followed by the most frequent. Exclusivity is measured only on records that satisfy the
    ``peers`` predicate, because different page types share few keys anyway. Any key can be a match, but candidates
    are generated only by joining on key names and on their most frequent value tokens.
    """
    text_values = F.transform_values(
        "record", lambda _, cell: F.coalesce(flatten_text(cell), render_cell(cell))
    )
    is_peer = F.lit(True) if peers is None else peers
    records = materialize(
        records.select(text_values.alias("record"), is_peer.alias("is_peer"))
    )
    n_peers = records.filter("is_peer").count()
    key_profiles = materialize(_build_key_profiles(records, known))

    key = F.col("key_name")
    similar_key = F.col("similar_key")
    is_spelling_variant = normalise_name(key) == normalise_name(similar_key)
    value_similarity = F.col("value_similarity")
    name_similarity = F.col("name_similarity")
    exclusivity = F.col("exclusivity")
    pairs = (
        _find_candidates_by_name(key_profiles)
        .union(_find_candidates_by_value(key_profiles, n_peers))
        .distinct()
    )
    candidates = materialize(
        _compute_cosine_similarity(pairs, key_profiles).filter(
            is_spelling_variant | (value_similarity >= ALIKE)
        )
    )

    expected_count = F.col("n_peer_pairs") / max(n_peers, 1)
    shortfall = expected_count - F.col("n_together")
    is_significant = (shortfall > 0) & (
        shortfall >= MIN_DEVIATIONS * F.sqrt(expected_count)
    )
    is_substitute = (exclusivity >= MIN_EXCLUSIVITY) & (value_similarity >= VERY_ALIKE)
    suggestions = (
        candidates.join(
            _count_cooccurrences(records.filter("is_peer"), candidates),
            ["key_name", "similar_key"],
            "left",
        )
        .fillna(0, ["n_together"])
        .withColumn("name_similarity", _edit_similarity(_stem(key), _stem(similar_key)))
        .withColumn(
            "exclusivity",
            F.when(is_significant, shortfall / expected_count).otherwise(0.0),
        )
        .filter(
            is_spelling_variant
            | (name_similarity >= NAME_SIMILARITY_THRESHOLD)
            | is_substitute
        )
        .withColumn("score", (2 * name_similarity + value_similarity + exclusivity) / 4)
    )
    return dedup_keep_first(
        suggestions, ["key_name"], [F.desc("score"), similar_key]
    ).select(
        key,
        similar_key,
        resolve_field_name(similar_key, known).alias("field_name"),
        (
            resolve_field_name(key, known) == resolve_field_name(similar_key, known)
        ).alias("is_known"),
        *(
            "n_records",
            "n_together",
            name_similarity,
            value_similarity,
            exclusivity,
            "score",
        ),
    )


def _stem(key: Column) -> Column:
    """Lowercase a key and strip punctuation, plural endings and a trailing 'by'."""
    singular = F.regexp_replace(F.lower(key), r"ies\b", "y")
    return normalise_name(F.regexp_replace(singular, r"s\b|\sby\s*\z", ""))


def _edit_similarity(left: Column, right: Column) -> Column:
    """Return 1 minus the normalised Levenshtein distance between two stems."""
    max_length = F.greatest(F.length(left), F.length(right))
    return F.zeroifnull(1 - F.try_divide(F.levenshtein(left, right), max_length))


def _build_key_profiles(records: DataFrame, known: Synonyms) -> DataFrame:
    """Return each key's rank (``standing``), ``n_peers`` and term-frequency ``vector``.

    The vector holds hashed words and word shapes, is L2-normalised, and is sorted by descending weight.
    """
    cells = records.select("is_peer", F.explode("record").alias("key_name", "text"))
    words = F.regexp_replace("text", r"\d+", "9")
    word_shapes = F.regexp_replace(
        F.regexp_replace(words, r"\p{Ll}+", "a"), r"\p{Lu}+", "A"
    )
    tokens = F.regexp_extract_all(
        F.concat_ws(" ", F.lower(words), word_shapes), F.lit(r"\P{IsWhite_Space}+"), 0
    )
    l2_norm = F.sqrt(F.sum(F.pow("count", 2)).over(Window.partitionBy("key_name")))
    vectors = (
        cells.select("key_name", F.explode(tokens).alias("token"))
        .groupBy("key_name", F.pmod(F.hash("token"), N_VALUE_BUCKETS).alias("bucket"))
        .count()
        .withColumn("weight", F.col("count") / l2_norm)
        .groupBy("key_name")
        .agg(
            F.sort_array(F.collect_list(F.struct("weight", "bucket")), asc=False).alias(
                "vector"
            )
        )
    )
    is_known = resolve_field_name(F.col("key_name"), known).isin(*known)
    key_rank = F.struct(
        is_known.alias("is_known"), F.count("*").alias("n_records")
    ).alias("standing")
    counts = cells.groupBy("key_name").agg(
        key_rank, F.count_if("is_peer").cast("double").alias("n_peers")
    )
    return counts.join(vectors, "key_name", "left")


def _find_candidates_by_name(key_profiles: DataFrame) -> DataFrame:
    """Pair each key with the top-ranked key of the same normalised name, and with every key with a similar stem."""
    normalised, stemmed = (
        key_profiles.withColumn("name", normalise(F.col("key_name")))
        for normalise in (normalise_name, _stem)
    )
    canonical_keys = dedup_keep_first(
        normalised, ["name"], [F.desc("standing"), "key_name"]
    )
    spelling_matches = lookup(
        normalised,
        canonical_keys.select("name", F.col("key_name").alias("similar_key")),
        "name",
    )

    stemmed = stemmed.filter(F.col("name") != "").select("name", "key_name")
    similar_stems = lookup(
        stemmed, _find_similar_stems(stemmed.select("name").distinct()), "name"
    )
    stem_matches = lookup(
        similar_stems, stemmed.toDF("near_name", "similar_key"), "near_name"
    )
    return stem_matches.select("key_name", "similar_key").union(
        spelling_matches.select("key_name", "similar_key")
    )


def _find_similar_stems(stems: DataFrame) -> DataFrame:
    """Pair each stem's ``name`` with itself and every similar ``near_name``, with no false negatives.

    The longer stem in a pair determines the allowed edit distance. A stem that allows more than two edits is split
    into more n-grams than it allows edits, so by the pigeonhole principle any match contains one of them unchanged.
    """
    name, length = F.col("name"), F.length("name")
    # Shorter stems cannot reach the similarity threshold with any other stem.
    eligible_stems = stems.filter(length / (length + 1) >= NAME_SIMILARITY_THRESHOLD)
    fuzzy_pairs = fuzzy_join(
        eligible_stems, eligible_stems.toDF("near_name"), "name", "near_name"
    ).drop("distance")

    # A stem that allows k edits has at least k / max_edit_ratio characters to split into k + 1 n-grams.
    # The smallest k gives the tightest bound on n-gram size.
    max_edit_ratio = 1 - NAME_SIMILARITY_THRESHOLD + 1e-9
    min_edits = MAX_EDIT_DISTANCE + 1
    ngram_size = int(round(min_edits / max_edit_ratio, 3) / (min_edits + 1))

    def explode_ngrams(df: DataFrame, stride: int) -> DataFrame:
        starts = F.sequence(
            F.lit(1), F.greatest(length - ngram_size + 1, F.lit(1)), F.lit(stride)
        )
        ngrams = F.array_distinct(
            F.transform(starts, lambda start: F.substr(name, start, F.lit(ngram_size)))
        )
        return df.select(name, F.explode(ngrams).alias("piece"))

    long_stem_ngrams = explode_ngrams(
        stems.filter(length * max_edit_ratio >= min_edits), ngram_size
    )
    ngram_matches = lookup(
        long_stem_ngrams,
        explode_ngrams(eligible_stems, 1).toDF("near_name", "piece"),
        "piece",
    )
    is_length_compatible = (length - F.length("near_name")).between(
        0, length * max_edit_ratio
    )
    ngram_pairs = (
        ngram_matches.filter(is_length_compatible)
        .select("name", "near_name")
        .distinct()
    )
    pairs = (
        stems.withColumn("near_name", name)
        .union(fuzzy_pairs)
        .union(ngram_pairs)
        .union(ngram_pairs.select("near_name", "name"))
    )
    return pairs.filter(
        _edit_similarity(name, F.col("near_name")) >= NAME_SIMILARITY_THRESHOLD
    ).distinct()


def _find_candidates_by_value(key_profiles: DataFrame, n_peers: int) -> DataFrame:
    """Return key pairs that could be substitutes for each other, in both orders, with no false negatives.

    Two filters prune the pairs. Both keys must be frequent enough for a co-occurrence shortfall to be significant.
    Prefix filtering then requires the other key to share one of a key's highest-weighted tokens, taken until the norm
    of the remaining vector drops below the cosine threshold.
    """
    min_count_product = MIN_DEVIATIONS**2 * max(n_peers, 1)
    tokens = key_profiles.select("key_name", "n_peers", F.inline("vector"))
    suffix_window = Window.partitionBy("key_name").orderBy("weight", "bucket")
    prefix_tokens = (
        tokens.filter(F.col("n_peers") ** 2 >= min_count_product)
        .withColumn("rest", F.sqrt(F.sum(F.pow("weight", 2)).over(suffix_window)))
        .filter(F.round("rest", 6) >= VERY_ALIKE)
        .select(
            "bucket",
            F.col("key_name").alias("frequent_key"),
            F.col("n_peers").alias("n_frequent"),
        )
    )
    pairs = lookup(
        tokens.filter(F.col("n_peers") >= MIN_DEVIATIONS**2), prefix_tokens, "bucket"
    )
    pairs = pairs.filter(F.col("n_peers") * F.col("n_frequent") >= min_count_product)
    return pairs.select("key_name", "frequent_key").union(
        pairs.select("frequent_key", "key_name")
    )


def _compute_cosine_similarity(pairs: DataFrame, key_profiles: DataFrame) -> DataFrame:
    """Keep the pairs in which ``similar_key`` ranks higher, and compute the cosine similarity of their vectors."""

    def to_weight_map(vector_col: str) -> Column:
        return F.map_from_arrays(f"{vector_col}.bucket", f"{vector_col}.weight")

    products = F.map_values(
        F.map_zip_with(
            to_weight_map("vector"),
            to_weight_map("similar.vector"),
            lambda _, a, b: a * b,
        )
    )
    cosine = F.zeroifnull(
        F.aggregate(F.array_compact(products), F.lit(0.0), lambda acc, x: acc + x)
    )
    similar_profiles = key_profiles.select(
        F.col("key_name").alias("similar_key"), F.struct("*").alias("similar")
    )
    return (
        lookup(lookup(pairs, key_profiles, "key_name"), similar_profiles, "similar_key")
        .filter(
            F.struct("similar.standing", "key_name")
            > F.struct("standing", "similar.key_name")
        )
        .select(
            "key_name",
            "similar_key",
            "standing.n_records",
            (F.col("n_peers") * F.col("similar.n_peers")).alias("n_peer_pairs"),
            F.round(cosine, 6).alias("value_similarity"),
        )
    )


def _count_cooccurrences(records: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the records that contain both keys of each candidate pair."""
    candidates_by_key = candidates.groupBy("key_name").agg(
        F.collect_list("similar_key").alias("partners")
    )
    record_keys = records.select(F.map_keys("record").alias("keys")).withColumn(
        "key_name", F.explode("keys")
    )
    return (
        lookup(record_keys, candidates_by_key, "key_name")
        .select(
            "key_name",
            F.explode(F.array_intersect("partners", "keys")).alias("similar_key"),
        )
        .groupBy("key_name", "similar_key")
        .agg(F.count("*").alias("n_together"))
    )
