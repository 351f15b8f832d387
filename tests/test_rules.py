"""Regression tests for the cleaning rules, which are deliberately duplicated here to catch any change to them."""

import csv

from reelsmith.plans.infoboxes.cleaning import clean_infoboxes
from reelsmith.plans.insights.credits import film_credits
from reelsmith.sources.csv_files import read_csv_table
from tests import samples
from tests.support import QUERIES, collect_sorted_tuples

# Source keys for each cleaned column, highest precedence first.
PRECEDENCE = {
    "writers": [
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
        "Writer(s)",
    ],
    "release_date": ["Released", "Release Date", "Original release", "Release date"],
    "producers": ["Producer", "Produced by", "Producer(s)"],
    "composers": ["Theme music composer", "Music by", "Composer(s)"],
    "companies": [
        "Productioncompany ",
        "Productioncompanies ",
        "Production company(s)",
    ],
    "country": ["Country of origin", "Country"],
    "director": ["Directed by", "Director"],
    "distributor": ["Distributed by", "Distributor"],
    "editors": ["Edited by", "Editor(s)"],
    "running_time": ["Length", "Running time"],
}
ALTERNATE_TITLES = [
    *(
        "Also known as",
        "Arabic",
        "Cantonese",
        "Chinese",
        "French",
        "Hangul",
        "Hebrew",
        "Hepburn",
        "Japanese",
    ),
    *(
        "Literally",
        "Mandarin",
        "McCune-Reischauer",
        "Original title",
        "Polish",
        "Revised Romanization",
        "Romanized",
    ),
    *("Russian", "Simplified", "Traditional", "Yiddish"),
]
NULL_TOKENS = [
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "NULL",
        "null",
        "NaN",
        "nan",
        "-NaN",
        "-nan",
        "<NA>",
        "#NA",
        "#N/A",
        "#N/A N/A",
    ),
    *("1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
]


def run_clean_infoboxes(spark, *overrides: dict):
    records = [
        {"imdb_link": samples.title_id(index), "Director": None, **fields}
        for index, fields in enumerate(overrides)
    ]
    return clean_infoboxes(
        samples.make_source_df(spark, "infoboxes", samples.infobox_rows(records))
    )


def test_each_key_overrides_lower_precedence_keys(spark):
    cases = [
        (column, keys[rank:])
        for column, keys in PRECEDENCE.items()
        for rank in range(len(keys))
    ]
    films = run_clean_infoboxes(
        spark,
        *[
            {**dict.fromkeys(sorted(keys), "1902 min"), keys[0]: "1901 min"}
            for _, keys in cases
        ]
    )
    for (column, keys), film in zip(cases, sorted(films.collect()), strict=True):
        assert "1901" in str(film[column]) and "1902" not in str(film[column]), keys


def test_alternate_title_keys(spark):
    film = run_clean_infoboxes(
        spark,
        dict.fromkeys(
            [*ALTERNATE_TITLES, "McCune–Reischauer", "German", "french"], "x"
        ),
    ).first()
    assert [entry.label for entry in film.alt_titles] == ALTERNATE_TITLES


def test_csv_null_tokens(spark, tmp_path):
    non_null_tokens = ["None", "na", " NA", "Null", "-", "inf"]
    with open(tmp_path / "words.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [token, "x"] for token in ["word", *NULL_TOKENS, *non_null_tokens]
        )
    assert [
        row[3] for row in collect_sorted_tuples(read_csv_table(spark, str(tmp_path)))
    ] == [None] * len(NULL_TOKENS) + non_null_tokens


def test_credit_roles(spark):
    roles = {
        "Director": "director",
        "Producer": "producers",
        "Written by": "writers",
        "Starring": "starring",
        "Cinematography": "cinematography",
        "Edited by": "editors",
        "Music by": "composers",
    }
    credits = film_credits(
        run_clean_infoboxes(
            spark, {key: key for key in (*roles, "Distributor", "Based on", "Country")}
        )
    )
    assert dict(credits.select("person", "credit_role").collect()) == roles


def test_coverage_patterns(spark, tmp_path):
    amounts = ["$1.5 Million", "$ 2 million", "$3 millon", "$1,000", "$1.000", "$500"]
    records = [
        samples.infobox(n, {"Box office": text}) for n, text in enumerate(amounts)
    ]
    records += [
        samples.infobox(n, {"Length": text})
        for n, text in enumerate(["9 minutes", "9 min", "1h 9m"], 10)
    ]
    data_dir = samples.write_tables(tmp_path, infoboxes=samples.infobox_rows(records))
    coverage = QUERIES["pattern_coverage"](spark, data_dir)
    assert dict(
        coverage.filter("n_values > 0").select("pattern_name", "n_matched").collect()
    ) == {
        **{"draft_scaled": 1, "scaled": 3, "draft_grouped": 1, "grouped": 2},
        **{"minutes_only": 1, "minutes_first": 2},
    }
