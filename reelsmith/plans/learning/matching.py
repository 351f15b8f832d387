"""Content-based record linkage between infoboxes and catalog rows, for records whose link is missing or wrong."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.casts import safe_cast
from reelsmith.functions.cells import render_cell
from reelsmith.functions.expressions import finite_or_null
from reelsmith.functions.titles import normalise_name
from reelsmith.operators.crossfit import (
    feature_array,
    assign_fold,
    max_possible_score,
    linear_score,
    out_of_fold_weights,
)
from reelsmith.operators.grouping import dedup_keep_first
from reelsmith.operators.joins import lookup
from reelsmith.operators.ordering import ordered_window
from reelsmith.operators.similarity import MAX_EDIT_DISTANCE, fuzzy_join
from reelsmith.plans.catalog.cleaning import clean_catalog
from reelsmith.plans.catalog.lists import extract_entry_names
from reelsmith.plans.films.reconcile import filter_true_matches
from reelsmith.plans.infoboxes.cleaning import (
    filter_film_records,
    get_raw_cell,
    add_typed_columns,
)
from reelsmith.workspace import (
    ScratchScope,
    materialize,
    run_concurrently,
    repartition_if_small,
)

N_FOLDS = 2
MIN_CONFIDENCE = 0.5

# Blocking keys: attribute combinations that few films share. Keys without a name find films under another title.
KEYS = (
    ("name", "year", "rough_minutes"),
    ("name", "day"),
    ("name", "budget"),
    ("name", "revenue"),
    ("name", "company"),
    ("company", "year", "minutes"),
    ("day", "minutes"),
    ("year", "minutes", "budget"),
    ("budget", "revenue"),
)
# Features that are always 0 or null for name matches that share no blocking key.
BLOCKING_KEY_FEATURES = ("same_budget", "same_revenue", "companies")
# Target number of catalog entries per salt bucket of a skewed key. The key's records are replicated to every bucket.
ENTRIES_PER_SALT = 128

# Sorted-neighbourhood orderings, in which two rows for the same film are likely adjacent even if an attribute is
# missing or differs. Sorting by reversed name catches misspellings near the start of a name.
SORT_ORDERS = (
    ("name", "year", "minutes"),
    ("name", "minutes"),
    ("name", "day"),
    ("name", "budget"),
    ("name", "revenue"),
    ("reversed_name", "year", "minutes"),
    ("company", "year", "minutes"),
    ("day", "minutes"),
    ("year", "minutes", "budget"),
)
TIE_BREAKERS = (
    "name",
    "year",
    "minutes",
    "budget",
    "revenue",
    "day",
    "company",
    "countries",
    "languages",
)

_FLOAT_TOLERANCE = 1e-9
_LONG_NAME_LENGTH = 16
# The fuzzy join can explode a name into a few hundred rows, so keep input partitions small enough to avoid spilling.
_NAMES_PER_TASK = 20_000


def match_records_by_content(
    parsed_infoboxes: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Link each film record to its best-scoring catalog row, if the model is confident in the match.

    Rows are deduplicated by content before comparison. A logistic regression scores the pairs from
    :func:`generate_candidate_pairs`. Each record is then scored against all of its fuzzy name matches, with no cap,
    unless an upper bound from the model's weights shows that none can score higher. The result is therefore the same
    as scoring every name match. Pairs matched on IMDb ID are used only as labels, and scoring is out-of-fold, so no
    record is scored by a model trained on its own label.
    """
    spark = parsed_infoboxes.sparkSession
    with ScratchScope(spark) as scratch:
        records, entries = run_concurrently(
            spark,
            scratch.table,
            [
                _build_infobox_profiles(parsed_infoboxes),
                _build_catalog_profiles(catalog),
            ],
        )
        wiki, kaggle = run_concurrently(
            spark,
            scratch.table,
            [_assign_profile_ids(records), _assign_profile_ids(entries)],
        )
        records, entries = scratch.table(
            _attach_profile_ids(records, wiki)
        ), _attach_profile_ids(entries, kaggle)
        wiki, kaggle = wiki.drop("digest", "pos", "imdb_id"), kaggle.drop(
            "digest", "fold"
        )
        pending_dfs = [
            _add_catalog_name_aliases(wiki, kaggle),
            _build_ground_truth(records, entries),
        ]
        aliased_records, ground_truth = run_concurrently(
            spark, scratch.table, pending_dfs
        )

        examples = scratch.table(
            _build_labelled_examples(
                generate_candidate_pairs(wiki, kaggle, aliased_records),
                wiki,
                kaggle,
                ground_truth,
            )
        )
        weights = out_of_fold_weights(
            examples, lambda: LogisticRegression(regParam=0.001, maxIter=20), N_FOLDS
        )
        initial_matches = scratch.table(
            _select_best_matches(_filter_confident_pairs(examples, weights))
        )
        name_pairs = _compare_same_name_entries(
            _find_unresolved_records(wiki, aliased_records, initial_matches, weights),
            kaggle,
        )
        best_matches = _select_best_matches(
            initial_matches.unionByName(_filter_confident_pairs(name_pairs, weights))
        )
        links = lookup(
            records.select(F.col("pos").alias("infobox_pos"), "profile"),
            best_matches,
            "profile",
            "left",
        )
        return materialize(links.drop("profile"))


def _assign_profile_ids(df: DataFrame) -> DataFrame:
    """Keep the first row per ``digest``, and assign it a ``fold`` and a numeric ``profile`` ID in digest order.

    Every blocking key, sort key and pair references a profile, and a numeric ID is much smaller than a digest.
    """
    deduped_df = dedup_keep_first(df, ["profile"], ["pos"]).withColumnRenamed(
        "profile", "digest"
    )
    sorted_df = deduped_df.repartitionByRange("digest").sortWithinPartitions("digest")
    return sorted_df.select(
        "*",
        F.monotonically_increasing_id().alias("profile"),
        assign_fold(F.col("digest"), N_FOLDS),
    )


def _attach_profile_ids(df: DataFrame, profile_ids: DataFrame) -> DataFrame:
    """Return each row's ``pos``, ``imdb_id`` and ``day`` with its numeric ``profile`` ID."""
    projected_df = df.select(
        "pos", "imdb_id", "facts.day", F.col("profile").alias("digest")
    )
    return lookup(projected_df, profile_ids.select("digest", "profile"), "digest").drop(
        "digest"
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _filter_confident_pairs(pairs: DataFrame, weights: Column) -> DataFrame:
    scored_pairs = pairs.select(
        "profile",
        "catalog_pos",
        "imdb_id",
        _sigmoid(linear_score(weights)).alias("confidence"),
    )
    return scored_pairs.filter(F.col("confidence").between(MIN_CONFIDENCE, 1))


def _select_best_matches(scored_pairs: DataFrame) -> DataFrame:
    return dedup_keep_first(
        scored_pairs, ["profile"], [F.desc("confidence"), "catalog_pos"]
    )


def _find_unresolved_records(
    records: DataFrame,
    aliased_records: DataFrame,
    initial_matches: DataFrame,
    weights: Column,
) -> DataFrame:
    """Return records where a name match sharing no blocking key could be confident and tie or beat the initial match."""
    self_similarity = _compute_similarity_features(F.col("facts"), F.col("facts"))
    feature_bounds = [
        value * 0 if name in BLOCKING_KEY_FEATURES else value
        for name, value in self_similarity.items()
    ]
    max_confidence = _sigmoid(
        max_possible_score(F.col("weights"), feature_bounds) + _FLOAT_TOLERANCE
    )
    bounds_df = records.withColumn("weights", weights).select(
        "profile", max_confidence.alias("ceiling")
    )
    bounds_df = bounds_df.join(
        initial_matches.select("profile", "confidence"), "profile", "left"
    )
    unresolved_ids = bounds_df.filter(
        F.col("ceiling") >= F.coalesce("confidence", F.lit(MIN_CONFIDENCE))
    ).select("profile")
    return lookup(aliased_records, materialize(unresolved_ids), "profile", "left_semi")


def _compare_same_name_entries(
    aliased_records: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compare each record with every entry of its ``name``. Join inputs carry ``facts`` to avoid shuffling pairs."""
    wiki = aliased_records.select(
        *_nest_side_columns("wiki", "fold"), F.col("name").alias("key")
    )
    kaggle = entries.select(
        *_nest_side_columns("kaggle", "pos", "imdb_id"),
        F.explode("facts.names").alias("key"),
    )
    return _salted_join(wiki, kaggle).select(*_build_comparison_columns())


def _build_profiles(
    df: DataFrame,
    titles: list[str],
    year: Column,
    figures: dict[str, str],
    lists: dict[str, Column],
) -> DataFrame:
    """Map either source to a common schema: a ``facts`` struct of comparable attributes and its hash, ``profile``."""

    def normalise_names(texts: Column) -> Column:
        normalised = F.transform(
            texts, lambda text: normalise_name(F.substring_index(text, "(", 1))
        )
        return F.array_distinct(F.filter(normalised, lambda name: name != ""))

    def positive_or_null(value: Column) -> Column:
        return F.when(value > 0, finite_or_null(value.cast("double")))

    facts = F.struct(
        normalise_names(F.array(*titles)).alias("names"),
        year.cast("bigint").alias("year"),
        F.col("release_date").alias("day"),
        *[
            positive_or_null(F.col(column)).alias(name)
            for name, column in figures.items()
        ],
        *[normalise_names(texts).alias(name) for name, texts in lists.items()],
    )
    facts_df = df.select("pos", "imdb_id", facts.alias("facts"))
    return facts_df.withColumn("profile", F.md5(F.to_json("facts")))


def _build_infobox_profiles(parsed_infoboxes: DataFrame) -> DataFrame:
    fallback_year = safe_cast(render_cell(get_raw_cell("year")), "bigint")
    return _build_profiles(
        add_typed_columns(filter_film_records(parsed_infoboxes, require_link=False)),
        titles=["title"],
        year=F.coalesce(
            F.year("release_date"),
            F.when(fallback_year.between(1, 9999), fallback_year),
        ),
        figures={
            "minutes": "running_time",
            "budget": "budget",
            "revenue": "box_office",
        },
        lists={
            "companies": F.col("companies"),
            "countries": F.col("country"),
            "languages": F.col("languages"),
        },
    )


def _build_catalog_profiles(catalog: DataFrame) -> DataFrame:
    lists = {
        "companies": "production_companies",
        "countries": "production_countries",
        "languages": "spoken_languages",
    }
    return _build_profiles(
        clean_catalog(repartition_if_small(catalog), on_error="null"),
        titles=["title", "original_title"],
        year=F.year("release_date"),
        figures={"minutes": "runtime", "budget": "budget", "revenue": "revenue"},
        lists={
            name: extract_entry_names(F.col(column)) for name, column in lists.items()
        },
    )


def _build_labelled_examples(
    pairs: DataFrame, records: DataFrame, entries: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Return one row per record ``profile`` and candidate, with ``features``, ``fold`` and ``label``.

    ``facts`` are joined last, so a pair is shuffled only once with the record's facts and never with the entry's.
    """
    default_labels = ground_truth.select(
        "wiki_profile", F.lit(0.0).alias("default_label")
    ).distinct()
    wiki = records.select(*_nest_side_columns("wiki", "fold")).join(
        default_labels, "wiki_profile", "left"
    )
    pairs = pairs.join(
        ground_truth.withColumn("label", F.lit(1.0)),
        ["wiki_profile", "kaggle_profile"],
        "left",
    )
    pairs = lookup(pairs, wiki, "wiki_profile").withColumn(
        "label", F.coalesce("label", "default_label")
    )
    pairs = lookup(
        pairs,
        entries.select(*_nest_side_columns("kaggle", "pos", "imdb_id")),
        "kaggle_profile",
    )
    return pairs.select(*_build_comparison_columns(), "label")


def _build_comparison_columns() -> list[Column]:
    return [
        F.col("wiki_profile").alias("profile"),
        F.col("kaggle.pos").alias("catalog_pos"),
        F.col("kaggle.imdb_id"),
        feature_array(
            list(
                _compute_similarity_features(
                    F.col("wiki.facts"), F.col("kaggle.facts")
                ).values()
            )
        ),
        F.col("wiki.fold"),
    ]


def _nest_side_columns(side: str, *columns: str) -> list[Column]:
    return [
        F.col("profile").alias(f"{side}_profile"),
        F.struct(*columns, "facts").alias(side),
    ]


def _build_ground_truth(records: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the profile pairs that match on ``imdb_id`` and pass the release date check."""

    def select_side(df: DataFrame, side: str) -> DataFrame:
        return df.select("imdb_id", "profile", "day").toDF(
            "imdb_id", f"{side}_profile", f"release_date_{side}"
        )

    deduped_records = dedup_keep_first(records, ["imdb_id"], ["pos"])
    joined = lookup(
        select_side(entries, "kaggle"), select_side(deduped_records, "wiki"), "imdb_id"
    )
    return (
        filter_true_matches(joined).select("wiki_profile", "kaggle_profile").distinct()
    )


def generate_candidate_pairs(
    records: DataFrame, entries: DataFrame, aliased_records: DataFrame | None = None
) -> DataFrame:
    """Pair each record's profile with all entries sharing a blocking key in :data:`KEYS`, and its sorted neighbours.

    Pass ``aliased_records`` to reuse a precomputed result of :func:`_add_catalog_name_aliases`.
    """
    aliased_records = (
        _add_catalog_name_aliases(records, entries)
        if aliased_records is None
        else aliased_records
    )
    name_keys, other_keys = (
        [key for key in KEYS if ("name" in key) == has_name]
        for has_name in (True, False)
    )
    entries_by_name = entries.withColumn("name", F.explode("facts.names"))
    record_keys = _keys(aliased_records, name_keys, steps=(-1, 0, 1)).union(
        _keys(records, other_keys, steps=(-1, 0, 1))
    )
    entry_keys = _keys(entries_by_name, name_keys, steps=(0,)).union(
        _keys(entries, other_keys, steps=(0,))
    )
    key_matches = _salted_join(
        record_keys.toDF("wiki_profile", "key"),
        entry_keys.toDF("kaggle_profile", "key"),
    )
    return (
        key_matches.select("wiki_profile", "kaggle_profile")
        .union(_find_sorted_neighbours(records, entries))
        .distinct()
    )


def _add_catalog_name_aliases(records: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per record and fuzzy-matching catalog ``name``, with a null name if there is no match.

    Two names match if they are within edit distance 2 and share at least one character.
    """

    def build_name_blocks(profiles: DataFrame, name_col: str) -> DataFrame:
        # Longer names always keep a character after two edits, so only the shortest names and their possible
        # matches need to be blocked by character.
        characters = F.when(
            F.length(name_col) <= 2 * MAX_EDIT_DISTANCE,
            F.regexp_extract_all(name_col, F.lit("."), 0),
        )
        blocking_keys = F.array_append(
            F.coalesce(characters, F.array()),
            F.when(F.length(name_col) > MAX_EDIT_DISTANCE, ""),
        )
        n_partitions = max(
            profiles.sparkSession.sparkContext.defaultParallelism,
            profiles.count() // _NAMES_PER_TASK,
        )
        distinct_names = (
            profiles.select(F.explode("facts.names").alias(name_col))
            .distinct()
            .repartition(n_partitions)
        )
        return distinct_names.withColumn(
            "shared", F.explode(F.array_distinct(F.array_compact(blocking_keys)))
        )

    join_inputs = build_name_blocks(records, "own_name"), build_name_blocks(
        entries, "name"
    )
    name_matches = fuzzy_join(
        *join_inputs, "own_name", "name", on=["shared"], long_from=_LONG_NAME_LENGTH
    )
    named_records = records.withColumn("own_name", F.get("facts.names", 0))
    return lookup(
        named_records,
        name_matches.select("own_name", "name").distinct(),
        "own_name",
        "left",
    ).drop("own_name")


def _keys(
    profiles: DataFrame, keys: Sequence[tuple[str, ...]], steps: tuple[int, ...]
) -> DataFrame:
    """Return each ``profile`` with a hash of each blocking key whose attributes are all present.

    ``steps`` are offsets added to rounded numeric attributes, so that adjacent values also match.
    """

    def apply_offsets(value: Column) -> Column:
        return F.array(*[F.rint(value) + step for step in steps])

    def extend_hashes(partial_hashes: Column, values: Column) -> Column:
        non_null_values = F.array_compact(values)
        return F.flatten(
            F.transform(
                partial_hashes,
                lambda key: F.transform(
                    non_null_values, lambda value: F.xxhash64(key, value)
                ),
            )
        )

    facts = F.col("facts")
    attribute_values = {
        **{name: apply_offsets(facts[name]) for name in ("year", "budget", "revenue")},
        "name": F.array("name"),
        "minutes": F.array(F.rint(facts["minutes"])),
        "rough_minutes": apply_offsets(facts["minutes"] / 5),
        # Year-only dates are parsed as 1 January, so that day is not selective enough to block on.
        "day": F.array(F.when(F.dayofyear(facts["day"]) > 1, facts["day"])),
        "company": F.coalesce(facts["companies"], F.array()),
    }
    hashes = [
        reduce(
            extend_hashes,
            map(attribute_values.get, key),
            F.array(F.lit(KEYS.index(key))),
        )
        for key in keys
    ]
    return profiles.select("profile", F.explode(F.concat(*hashes)))


def _salted_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Inner join on ``key``, salting skewed keys to spread them across tasks."""
    salt_counts = right_df.groupBy("key").agg(
        F.ceil(F.count("*") / ENTRIES_PER_SALT).alias("n_salts")
    )
    skewed_keys = materialize(salt_counts.filter(F.col("n_salts") > 1))
    n_salts = F.coalesce("n_salts", F.lit(1))
    salted_right = lookup(right_df, skewed_keys, "key", "left").withColumn(
        "salt", F.pmod(F.xxhash64(*right_df.columns), n_salts)
    )
    replicated_left = lookup(left_df, skewed_keys, "key", "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    # Force a sort-merge join: a broadcast join would leave all of a record's pairs in a single task.
    return lookup(
        replicated_left.drop("n_salts").hint("merge"),
        salted_right.drop("n_salts"),
        ["key", "salt"],
    )


def _find_sorted_neighbours(records: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair each record's profile with the adjacent catalog entries in each of the :data:`SORT_ORDERS`.

    Pairs that share a blocking key may all be true matches, so these neighbours supply negative training examples.
    """
    sort_keys = _build_sort_keys(records, is_entry=False).union(
        _build_sort_keys(entries, is_entry=True)
    )
    running_sums = {"slot": F.col("is_entry").cast("int")}
    ranked_df = materialize(
        ordered_window(
            sort_keys, ["card", "is_entry", "profile"], running_sums=running_sums
        ).drop("card")
    )
    adjacent_slots = F.explode(F.array("slot", F.col("slot") + 1)).alias("slot")
    record_slots = ranked_df.filter(~F.col("is_entry")).select(
        F.col("profile").alias("wiki_profile"), adjacent_slots
    )
    entry_slots = ranked_df.filter("is_entry").select(
        F.col("profile").alias("kaggle_profile"), "slot"
    )
    return lookup(record_slots, entry_slots, "slot").select(
        "wiki_profile", "kaggle_profile"
    )


def _build_sort_keys(profiles: DataFrame, is_entry: bool) -> DataFrame:
    """Return a sort key (``card``) per profile, name and sort order, skipping orders with null leading attributes."""
    numeric_columns = {
        name: F.round(name).try_cast("bigint")
        for name in ("year", "minutes", "budget", "revenue")
    }
    string_columns = {
        **{
            name: F.lpad(value.cast("string"), 12, "0")
            for name, value in numeric_columns.items()
        },
        **{
            name: F.array_join(F.sort_array(name), ",")
            for name in ("countries", "languages")
        },
        "reversed_name": F.reverse("name"),
        "day": F.col("day").cast("string"),
        "company": F.array_min("companies"),
    }

    def build_sort_key(index: int, order: tuple[str, ...]) -> Column:
        key_parts = [
            F.coalesce(name, F.lit(""))
            for name in dict.fromkeys((*order, *TIE_BREAKERS))
        ]
        has_leading_values = F.isnotnull(order[0]) & (
            F.isnotnull(order[1]) | F.lit(index == 0)
        )
        return F.when(
            has_leading_values, F.concat_ws(" ", F.lit(str(index)), *key_parts)
        )

    sort_keys = F.array_compact(
        F.array(
            *[build_sort_key(index, order) for index, order in enumerate(SORT_ORDERS)]
        )
    )
    flattened_df = (
        profiles.select("profile", "facts.*")
        .withColumn("name", F.explode_outer("names"))
        .withColumns(string_columns)
    )
    return flattened_df.select(
        "profile", F.lit(is_entry).alias("is_entry"), F.explode(sort_keys).alias("card")
    )


def _compute_similarity_features(wiki: Column, kaggle: Column) -> dict[str, Column]:
    """Return similarity features for two ``facts`` structs, each from 0 to 1, or null if a value is missing."""

    def edit_similarity(left: Column, right: Column) -> Column:
        distance = F.nullif(F.levenshtein(left, right, 5), F.lit(-1))
        return F.when(F.isnotnull(left), F.zeroifnull(1 / (1 + distance / 3)))

    def numeric_similarity(difference: Column, scale: float) -> Column:
        return 1 / (1 + F.abs(difference) / scale)

    def overlap_coefficient(name: str) -> Column:
        min_size = F.least(F.array_size(wiki[name]), F.array_size(kaggle[name]))
        return F.try_divide(
            F.array_size(F.array_intersect(wiki[name], kaggle[name])), min_size
        )

    def approx_equal(name: str) -> Column:
        return (F.abs(wiki[name] - kaggle[name]) < 1).cast("double")

    return {
        "name": F.array_max(
            F.transform(
                kaggle["names"],
                lambda name: edit_similarity(F.get(wiki["names"], 0), name),
            )
        ),
        "year": numeric_similarity(wiki["year"] - kaggle["year"], 2),
        "day": numeric_similarity(F.date_diff(wiki["day"], kaggle["day"]), 15),
        "minutes": numeric_similarity(wiki["minutes"] - kaggle["minutes"], 3),
        **{
            name: numeric_similarity(F.log(wiki[name]) - F.log(kaggle[name]), 0.1)
            for name in ("budget", "revenue")
        },
        **{
            f"same_{name}": approx_equal(name)
            for name in ("minutes", "budget", "revenue")
        },
        **{
            name: overlap_coefficient(name)
            for name in ("companies", "countries", "languages")
        },
    }
