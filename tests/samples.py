"""Small source tables covering edge cases. All films, names and corrupt values are synthetic test data."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import date, datetime
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelsmith.sources.tables import CATALOG_COLUMNS, SCHEMAS

BIG_ID = 2**53 + 1
RATING_HEADER = "userId,movieId,rating,timestamp"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

MONEY_CELLS = [
    "$21.5 million",
    "US$ 4 MILLON",
    "$7 million",
    ["$3 million", "(US)", "$9 million"],
    "$1,234.56",
    "$1.234.567",
    "$1,200 million",
    "$1,200,300 billion",
    "$10–12 million",
    "$5 million (1998–99)",
    "$5 million (co-production)",
    "$1-2 million\n$3-4 million",
    "$6[2] million",
    "A$4 million",
    "a$4 million",
    "£3,000 or $2 billion",
    "k.r 5 million",
    "kxr 5 million",
    "",
    [],
    None,
    12000000,
    {"amount": "$1 million"},
]
DATE_CELLS = [
    "July 11, 1990",
    "July 11, 2001",
    "1990/07/11",
    "1999107112",
    "11 July 2003",
    "July 4, 1990",
    "february 11, 1996",
    ["1989 (festival)", "July 11, 1990"],
    "February 31, 1990",
    "1990-19-39",
    "0000",
    "0001",
    "1582-10-10",
    "TBA",
    1994,
    None,
    "May 2010",
]
DURATION_CELLS = [
    "102 minutes",
    "102 minutes\n",
    "1h 42m",
    "1 hour, 42 minutes",
    "1.5 hours",
    "99 Minutes",
    95,
    None,
    True,
]
LANGUAGE_CELLS = [
    "English",
    ["English"],
    ["English", "French"],
    ["French", 3, None, "English"],
    '["English"]',
    [],
    None,
    5,
]
LIST_TEXTS = [
    "[{'id': 101, 'name': 'Drama'}, {'id': 101, 'name': 'Drama'}]",
    """[{'name': "Children's", 'id': 7}, {'name': 'Say "hi", }, {', 'id': None}]""",
    r"[{'iso_639_1': 'xx', 'name': 'back\slash\'}, {'iso_3166_1': 'XA'}, {}]",
    """[{'note': "'name': 'decoy'", 'name': ''}, {'id': -3, 'name': 'None'}]""",
    "[{'id': 1, 'name': 'cut off'",
    "{'id': 1, 'name': 'no list'}",
    "[]",
    None,
]


def title_id(number: int) -> str:
    return f"tt{number:07d}"


def infobox(number: int, cells: dict | None = None) -> dict:
    """Build a default infobox record, with ``cells`` added or overridden."""
    defaults = {
        "url": f"https://pages.example/{number}",
        "title": f"Film {number}",
        "imdb_link": f"https://titles.example/{title_id(number)}/",
        "Directed by": f"Director {number % 4}",
    }
    return {**defaults, **(cells or {})}


def catalog_row(number: int, **overrides) -> dict:
    """Build a default catalog row for the same film as ``infobox(number)``, with ``overrides`` applied."""
    defaults = {
        "adult": "False",
        "id": str(number),
        "imdb_id": title_id(number),
        "title": f"Film {number}",
        "budget": "1000000",
        "revenue": "3000000",
        "runtime": "90.0",
        "popularity": "1.5",
        "release_date": "2001-07-11",
        "video": "False",
        "vote_average": "6.5",
        "vote_count": "12",
    }
    return {**dict.fromkeys(CATALOG_COLUMNS), **defaults, **overrides}


def update(update_no: int, day: int, number: int, **overrides) -> dict:
    return {
        "update_no": update_no,
        "changed_at": datetime(2020, 3, day, 2, 30),
        **catalog_row(number, **overrides),
    }


def infobox_rows(records: list) -> list[dict]:
    """Convert records (objects or raw text) to rows with non-contiguous ``pos`` values starting below zero."""
    texts = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    return [
        {"pos": 3 * index - 6, "record_json": text} for index, text in enumerate(texts)
    ]


def catalog_rows(rows: list[dict]) -> list[dict]:
    return [{"pos": index * 2**33, **row} for index, row in enumerate(rows)]


def make_arrow_table(name: str, rows: list) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def make_source_df(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples using the schema of the named source table."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(output_dir: Path, **tables: list) -> str:
    """Write all source tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _edge_case_records() -> list:
    cells = zip(
        cycle(MONEY_CELLS),
        cycle(MONEY_CELLS[::-1]),
        cycle(DATE_CELLS),
        cycle(DURATION_CELLS),
        cycle(LANGUAGE_CELLS),
    )
    keys = ("Budget", "Box office", "Release date", "Running time", "Language")
    cast = [
        " Ann Example ",
        "Ann Example",
        "[1]",
        "(voice)",
        "",
        "ann example",
        " Bo",
        "tt0000001",
    ]
    return [
        *(
            infobox(number, dict(zip(keys, values)))
            for number, values in zip(range(1, 47), cells)
        ),
        infobox(
            50,
            {
                "Writer(s)": "A",
                "Screenplay by": "B",
                "Story by": None,
                "Starring": cast,
                "Length": "2 hrs",
            },
        ),
        infobox(
            51,
            {
                "Released": "1997",
                "Release Date": "1950",
                "Director": ["X", "Y"],
                "Productioncompany ": "Acme",
            },
        ),
        infobox(
            52,
            {
                "French": ["Un", "Deux"],
                "Arabic": None,
                "McCune–Reischauer": "dash",
                "alt_titles": "own",
            },
        ),
        infobox(
            53,
            {
                "Title": "case",
                "imdb_id": "own",
                "": "empty",
                "a.b`c": 1,
                "\U0001f3ac": "x",
                "～": "y",
            },
        ),
        infobox(
            54,
            {
                "title": ["In", "parts"],
                "url": "",
                "imdb_link": "tt00000549 and tt0000001",
            },
        ),
        infobox(1, {"title": "A later copy", "Only here": "x"}),
        infobox(2),
        infobox(2),
        infobox(55, {"No. of episodes": None}),
        infobox(
            56, {"imdb_link": None, "title": "Flim 7 (film)", "Release date": "2002"}
        ),
        infobox(
            57,
            {
                "imdb_link": [title_id(57)],
                "title": "F",
                "Release date": "2000",
                "url": "https://pages.example/3",
            },
        ),
        {"Director": None, "title": "(1999 film)", "Release date": "2001"},
        {"director": "wrong case", "imdb_link": title_id(58)},
        json.dumps(infobox(59))[:-1]
        + ', "Budget": "$1 million", "title": null, "Budget": ["$2", "million"]}',
        json.dumps(infobox(60)) + " trailing text",
        json.dumps(infobox(61))[:-5],
        json.dumps([infobox(62)]),
        str(infobox(63)),
        "null",
        "{}",
        "",
    ]


def _edge_case_catalog() -> list[dict]:
    row_values = list(
        catalog_row(70, overview="first line", tagline="after the cut").values()
    )
    head = dict(zip(CATALOG_COLUMNS, row_values[:9]))
    tail = dict(zip(CATALOG_COLUMNS, [" second line", *row_values[9:]]))
    zeros = {"budget": "0", "revenue": "0.0", "runtime": "-0"}
    variants = zip(
        cycle(LIST_TEXTS),
        cycle([zeros, zeros, {}]),
        cycle(["1960-01-01", "2001-07-11", None, "1965-01-01", "1990-07-11"]),
    )
    return [
        *(
            catalog_row(
                number,
                genres=genres,
                release_date=release_date,
                original_language="en",
                **numeric_fields,
            )
            for number, (genres, numeric_fields, release_date) in zip(
                range(1, 47), variants
            )
        ),
        catalog_row(2),
        catalog_row(2),
        catalog_row(
            3, id=" +004 ", title="", video="True", production_companies=LIST_TEXTS[1]
        ),
        catalog_row(
            50,
            id=str(BIG_ID),
            title=" ",
            runtime="NaN",
            revenue="1e999",
            vote_count="1.0",
            vote_average=".5e1",
        ),
        catalog_row(
            51,
            id=None,
            title=None,
            budget=None,
            runtime="1d",
            video=None,
            release_date=" 1964-12-31 ",
        ),
        catalog_row(
            52,
            id=None,
            release_date="1000-01-01",
            overview='Quotes ", commas, \\ and\r\nbreaks ' * 900,
        ),
        catalog_row(53, adult="True", budget="unreadable"),
        catalog_row(54, adult="false"),
        catalog_row(55),
        catalog_row(56, imdb_id=None, title="Fg"),
        catalog_row(57, imdb_id="0"),
        catalog_row(58, imdb_id="0", adult=None),
        catalog_row(59, **zeros),
        catalog_row(60),
        tail,
        head,
        head,
        tail,
        {**head, "adult": "True", "overview": None},
        tail,
        head,
    ]


def _edge_case_ratings() -> list[tuple]:
    rng = random.Random(7)
    movie_ids = [1] * 20 + list(range(2, 40)) + [53, 55, 999, BIG_ID, BIG_ID - 1]
    valid_ratings = [
        (
            rng.randrange(60),
            rng.choice(movie_ids),
            rng.randint(1, 10) / 2,
            10**9 + rng.randrange(10**7),
        )
        for _ in range(900)
    ]
    edge_case_timestamps = [
        None,
        -1,
        0,
        253402300799,
        253402300800,
        -62135596800,
        -62135596801,
        2**63 - 1,
        -(2**63),
    ]
    return [
        *valid_ratings,
        *valid_ratings[:40],
        *(
            (BIG_ID, 4, rating, 5)
            for rating in (None, math.nan, math.inf, -0.0, 3.25, 11.0)
        ),
        *(
            (-7, movie_id, 4.0, epoch_s)
            for movie_id, epoch_s in enumerate(edge_case_timestamps)
        ),
        (61, 5, 5.0, None),
        (61, 5, 1.0, -9),
        (None, 41, 3.0, 5),
        (62, None, 3.0, 5),
        (None, None, None, None),
    ]


def _edge_case_updates() -> list[dict]:
    return [
        update(1, 9, 2, title="Newest"),
        update(1, 9, 2, title="Newest"),
        update(2, 1, 2, title="Late"),
        update(3, 8, 2, id=" 002", title="Late", runtime="90"),
        update(4, 5, 3, title="Loses the tie"),
        update(5, 5, 3, title=None, budget="0"),
        update(6, 2, 4),
        update(7, 3, 4, adult="True"),
        update(8, 3, 5, adult=" shifted text"),
        update(9, 3, 6, id="6a"),
        update(10, 3, 7, id=None),
        update(11, 3, 8, runtime="long", vote_count=""),
        update(12, 3, 54, id="5400"),
        update(13, 3, 9, imdb_id="tt9999999"),
        update(
            14,
            4,
            10,
            title=None,
            budget=None,
            revenue=None,
            runtime=None,
            release_date=None,
        ),
    ]


def _to_csv_text(
    rows: list, line_terminator: str, quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        [CATALOG_COLUMNS, *rows]
    )
    return buffer.getvalue()


def _pack_files(texts: list[str]) -> list[tuple]:
    names = [
        "z last.txt",
        "../escape",
        "_hidden",
        "a:b*[c].gz",
        "ü" * 300,
        "plain.csv",
        "plain.json",
        "",
    ]
    return [
        (number, name, text)
        for number, name, text in zip((10, 9, -1, 2**40, 100, 3, 4, 5), names, texts)
    ]


def edge_case_tables() -> dict[str, list]:
    """Return all source tables, covering every data quality issue the jobs are expected to handle."""
    records = [record for record in _edge_case_records() if isinstance(record, dict)]
    catalog = _edge_case_catalog()
    csv_rows = [list(row.values()) for row in catalog]
    edge_case_csv_rows = [
        [],
        ["False", "NA", "N/A", "#N/A N/A", "7", title_id(7), " NA"],
        [*csv_rows[0], "surplus"],
        ["  "],
        [],
    ]
    edge_case_lines = [
        "",
        " ",
        RATING_HEADER,
        "1,2",
        "1,2,3.0,4,web",
        "1,,3.0,4",
        "1,x,3.0,4",
        " 1 ,+2,3e0,4",
        "1,2,3.3,4",
    ]
    edge_case_lines += [
        "1,2,NaN,4",
        "1,2,3.0,1600000000000",
        "1,2,3.0,-1",
        '"1",2,3.0,4',
        "1,2\r,3.0,4",
        "1.0,777,3.0,4",
    ]
    return {
        "infoboxes": infobox_rows(_edge_case_records())[::-1],
        "film_catalog": catalog_rows(catalog)[::-1],
        "ratings": _edge_case_ratings(),
        "catalog_updates": _edge_case_updates(),
        "infobox_files": _pack_files(
            [
                json.dumps(records, indent=2),
                json.dumps(
                    [
                        infobox(2, {"url": "from file 9", "Languages": "x"}),
                        {},
                        1,
                        None,
                        '{"a": 1}',
                        [{}],
                    ]
                ),
                json.dumps(records)[:-200],
                "[]",
                json.dumps(records[:2]) + "]",
                json.dumps(records[0]),
                "",
                '[{"title": "first", "title": "last"}]\n',
            ]
        ),
        "catalog_files": _pack_files(
            [
                _to_csv_text(csv_rows + edge_case_csv_rows, "\r\n"),
                _to_csv_text(
                    edge_case_csv_rows + csv_rows[:5], "\n", csv.QUOTE_ALL
                ).rstrip("\n"),
                _to_csv_text([], "\n"),
                "",
            ]
        ),
        "rating_files": _pack_files(
            [
                "\n".join([RATING_HEADER, *edge_case_lines]),
                "\r\n".join([RATING_HEADER, *edge_case_lines, ""]),
                "\n".join([RATING_HEADER, *edge_case_lines]),
                RATING_HEADER + "\n",
                "",
                "\n1,2,3.0,4\n\n",
                "1,2,3.0,4\n1,2,3.0,4\n",
            ]
        ),
        "fx_rates": [
            ("A$", date(1980, 1, 1), 0.9),
            ("A$", date(1990, 1, 1), 0.8),
            ("A$", date(1990, 7, 11), None),
            ("£", date(1996, 1, 1), 1.5),
            ("£", date(1996, 1, 2), 1.6),
            ("k.r", date(1900, 1, 1), 0.1),
            ("$", date(1900, 1, 1), 2.0),
            ("", date(1900, 1, 1), 3.0),
        ],
    }
