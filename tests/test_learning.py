"""Tests for the machine learning jobs: held-out accuracy and absence of data leakage."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsmith.operators.records import parse_records
from reelsmith.plans.films.reconcile import clean_and_join_sources
from reelsmith.plans.films.sql import FILM_CTES
from reelsmith.plans.infoboxes.cleaning import extract_infobox_fields
from reelsmith.plans.learning import matching, queries, revenue, synonyms
from reelsmith.plans.ratings.sql import IS_HALF_STAR, LATEST_RATINGS, RATING_COUNT_PIVOT
from reelsmith.sources.tables import read_table, read_tables
from tests import samples
from tests.brute_force import neighbours
from tests.support import fetch_sql_rows, table, collect_sorted_tuples

LATEST_VALID_RATINGS = f"""
SELECT user_id, movie_id, rating FROM ({LATEST_RATINGS}) WHERE {IS_HALF_STAR} AND epoch_s IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY user_id) > 1
    AND row_number() OVER (PARTITION BY user_id ORDER BY epoch_s DESC, movie_id DESC) = 1"""


def test_revenue_imputation_beats_mean_baseline(spark, sample_dir):
    rows = queries.impute_revenue(spark, sample_dir).collect()
    expected = fetch_sql_rows(
        f"{FILM_CTES} SELECT catalog_pos, imdb_id, if(revenue >= 1000, revenue, NULL) FROM films",
        sample_dir,
    )
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert all(
        row.filled_revenue == (row.known_revenue or row.predicted_revenue) > 0
        for row in rows
    )
    actual, predicted = np.log([row[2:4] for row in rows if row.known_revenue]).T
    assert math.sqrt(np.mean((actual - predicted) ** 2)) <= 0.8 * actual.std()


def test_revenue_imputation_has_no_target_leakage(spark, awkward_dir):
    infoboxes, catalog = read_tables(spark, awkward_dir, "infoboxes", "film_catalog")
    is_target_film = F.col("imdb_id") == samples.title_id(2)
    modified_catalog = catalog.withColumn(
        "revenue", F.when(is_target_film, "9e9").otherwise(F.col("revenue"))
    )
    before, after = (
        collect_sorted_tuples(
            revenue.impute_revenue(clean_and_join_sources(infoboxes, df))
        )
        for df in (catalog, modified_catalog)
    )
    changed_ids = {
        old[1] for old, new in zip(before, after) if not math.isclose(old[3], new[3])
    }
    assert changed_ids and samples.title_id(2) not in changed_ids
    assert all(0 < row[3] < math.inf for row in before)


def test_records_are_matched_by_content(spark, sample_dir):
    ground_truth = neighbours(
        fetch_sql_rows(
            f"{FILM_CTES} SELECT infobox_pos, catalog_pos FROM matches", sample_dir
        )
    )
    rows = queries.learn_record_matching(spark, sample_dir).collect()
    assert all(
        row[1:] == (None, None, None) or 0.5 <= row.confidence <= 1 for row in rows
    )
    outcomes = Counter(
        row.catalog_pos in ground_truth[row.infobox_pos]
        for row in rows
        if row.infobox_pos in ground_truth and row.confidence
    )
    assert outcomes[True] >= 0.9 * len(ground_truth)
    assert outcomes[False] <= 0.05 * len(ground_truth)


def test_matching_handles_incorrect_links_and_common_titles(spark):
    rng = random.Random(9)
    titles = [
        "Untitled" if n % 3 == 0 else "".join(rng.choices("abcdefgh", k=12))
        for n in range(240)
    ]
    films = [(n, titles[n], 1980 + n % 7, 60 + n) for n in range(240)]
    records = [
        samples.infobox(
            n,
            {
                "title": title,
                "Release date": str(year),
                "Running time": f"{minutes} min",
            },
        )
        for n, title, year, minutes in films
    ]
    records[1]["imdb_link"] = samples.title_id(9_999)
    records[2]["title"] += "x"
    del records[2]["imdb_link"], records[3]["imdb_link"]
    entries = [
        samples.catalog_row(n, title=t, release_date=f"{year}-01-01", runtime=str(m))
        for n, t, year, m in films
    ]
    matches = matching.match_records_by_content(
        extract_infobox_fields(
            samples.make_source_df(
                spark, "infoboxes", samples.infobox_rows([*records, {"Director": None}])
            )
        ),
        samples.make_source_df(spark, "film_catalog", samples.catalog_rows(entries)),
    )
    assert [row[2] for row in collect_sorted_tuples(matches)] == [
        *map(samples.title_id, range(240)),
        None,
    ]


@pytest.mark.parametrize("n_films", [21, 200])
def test_matching_disambiguates_same_title_and_year_with_few_candidates(spark, n_films):
    titles = ["Home"] * n_films + [chr(0x4E00 + n) for n in range(150)]
    records = [
        samples.infobox(
            n, {"title": title, "Release date": "1990", "Budget": f"${n + 1} million"}
        )
        for n, title in enumerate(titles)
    ]
    entries = [
        samples.catalog_row(
            n, title=title, release_date="1990-01-01", budget=f"{n + 1}000000"
        )
        for n, title in enumerate(titles)
    ]
    infoboxes = extract_infobox_fields(
        samples.make_source_df(spark, "infoboxes", samples.infobox_rows(records))
    )
    catalog = samples.make_source_df(
        spark, "film_catalog", samples.catalog_rows(entries)
    )
    matches = matching.match_records_by_content(infoboxes, catalog)
    assert [row[2] for row in collect_sorted_tuples(matches)] == [
        samples.title_id(n) for n in range(len(titles))
    ]
    assert matching.generate_candidate_pairs(
        matching._build_infobox_profiles(infoboxes),
        matching._build_catalog_profiles(catalog),
    ).count() < 4 * len(titles)


def make_name_list_literal(*names: str) -> str:
    return str([{"id": 1, "name": name} for name in names])


@pytest.mark.parametrize("title", ["Home", "Hume"])
def test_candidates_include_all_entries_with_similar_title_and_shared_company(
    spark, title
):
    record = samples.infobox(0, {"title": title, "Productioncompany ": "Zenith"})
    entries = [
        samples.catalog_row(
            n,
            title="Home",
            budget=str(n + 1),
            production_companies=make_name_list_literal("Acme", "Zenith"),
        )
        for n in range(300)
    ]
    infobox_profiles = matching._build_infobox_profiles(
        extract_infobox_fields(
            samples.make_source_df(spark, "infoboxes", samples.infobox_rows([record]))
        )
    )
    catalog = samples.make_source_df(
        spark, "film_catalog", samples.catalog_rows(entries)
    )
    assert (
        matching.generate_candidate_pairs(
            infobox_profiles, matching._build_catalog_profiles(catalog)
        ).count()
        == 300
    )


def test_common_title_is_matched_without_shared_blocking_key(spark):
    records, entries = [], []
    for n in range(200):
        year = 1980 + n // 40
        infobox_fields = {"title": "Home", "Country": f"Land {n}"}
        records.append(
            samples.infobox(
                n,
                infobox_fields | ({"Release date": str(year)} if n % 20 != 10 else {}),
            )
        )
        catalog_fields = {
            "release_date": f"{year}-06-15",
            "production_countries": make_name_list_literal(f"Land {n}"),
        }
        entries.append(samples.catalog_row(n, title="Home", **catalog_fields))
    for record in records[10::20]:
        del record["imdb_link"]
    matches = matching.match_records_by_content(
        extract_infobox_fields(
            samples.make_source_df(spark, "infoboxes", samples.infobox_rows(records))
        ),
        samples.make_source_df(spark, "film_catalog", samples.catalog_rows(entries)),
    )
    assert [row[2] for row in collect_sorted_tuples(matches)] == list(
        map(samples.title_id, range(200))
    )


def test_rating_clusters_are_compact_and_use_nearest_centroid(spark, sample_dir):
    counts = {
        row[0]: np.array(row[1:11])
        for row in fetch_sql_rows(RATING_COUNT_PIVOT, sample_dir)
        if sum(row[1:11]) >= 20
    }
    rows = queries.cluster_rating_shapes(spark, sample_dir).collect()
    assert {row.movie_id: row.shares for row in rows} == {
        movie_id: list(n / n.sum()) for movie_id, n in counts.items()
    }
    centroids = {row.cluster_no: row.centre for row in rows}
    assert set(centroids) <= set(range(8)) and all(
        row.centre == centroids[row.cluster_no] for row in rows
    )
    shares = np.array([row.shares for row in rows])
    min_squared_distances = (
        ((shares[:, None] - np.array(list(centroids.values()))) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert [row.squared_distance for row in rows] == pytest.approx(
        min_squared_distances
    )
    assert (
        min_squared_distances.sum() <= 0.4 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )


def test_suggests_synonyms_for_renamed_delivery_keys(spark, sample_dir):
    suggestions = {
        row.key_name: row.field_name
        for row in queries.suggest_synonym_keys(spark, sample_dir).collect()
    }
    assert (
        suggestions.items()
        >= {"Box Office": "Box office", "Length": "Running time"}.items()
    )
    assert "Born" not in suggestions


def test_suggests_rare_spelling_variant_among_many_frequent_keys(spark):
    rng = random.Random(11)
    common_record = {
        "".join(rng.choices("abcdefghijklmnopqr", k=12)): "x" for _ in range(500)
    }
    rows = [common_record] * 5 + [{"Sound mix": "mono"}] * 2 + [{"Sound Mix": "5.1"}]
    records = parse_records(
        samples.make_source_df(spark, "infoboxes", samples.infobox_rows(rows))
    )
    assert collect_sorted_tuples(
        synonyms.suggest_synonyms(records).select("key_name", "similar_key")
    ) == [("Sound Mix", "Sound mix")]


def test_synonyms_require_similar_values_and_either_similar_names_or_mutual_exclusion(
    spark,
):
    def make_record(n: int) -> dict:
        return {
            "Duration" if n % 4 else "Playing time": f"{80 + n % 40} minutes",
            "Country" if n % 50 else "Countries": ["Northland", "Southland"][n % 3 % 2],
            "Interval": f"{n % 20} minutes",
            "Cost" if n % 3 else "Costs": (
                f"${n} million" if n % 3 else "see the report"
            ),
        }

    records = parse_records(
        samples.make_source_df(
            spark, "infoboxes", samples.infobox_rows(list(map(make_record, range(400))))
        )
    )
    suggestions = synonyms.suggest_synonyms(
        records, known={"Duration": ["Playing time"]}
    )
    assert collect_sorted_tuples(
        suggestions.select("key_name", "field_name", "is_known")
    ) == [
        ("Countries", "Country", False),
        ("Playing time", "Duration", True),
    ]
