"""DuckDB reference queries that the tests compare the catalog jobs against."""

from reelsmith.functions import sql
from reelsmith.plans.catalog.cleaning import CATALOG_TYPES
from reelsmith.plans.catalog.lists import LIST_COLUMNS
from reelsmith.sources.csv_files import NULL_TOKENS
from reelsmith.sources.tables import CATALOG_COLUMNS

FILM_ID = sql.safe_cast("id", "bigint")

_TYPED = ", ".join(
    f"{sql.safe_cast(name, dtype)} AS {name}" for name, dtype in CATALOG_TYPES.items()
)


def clean_catalog_sql(source: str) -> str:
    """Return a query that selects the non-adult films from a raw catalog and casts their columns."""
    return f"""SELECT * EXCLUDE (adult) REPLACE ({_TYPED}, coalesce(video = 'True', false) AS video)
        FROM {source} WHERE adult = 'False'"""


def bad_columns(column_types: dict[str, str]) -> str:
    """Return a SQL expression for the sorted names of a row's uncastable columns."""
    case_exprs = ", ".join(
        f"CASE WHEN {sql.is_uncastable(name, column_types[name])} THEN '{name}' END"
        for name in sorted(column_types)
    )
    return f"list_filter([{case_exprs}], lambda name: name IS NOT NULL)"


CLEAN_CATALOG = clean_catalog_sql("film_catalog")

ADULT_FLAG_VIOLATIONS = (
    "SELECT * FROM film_catalog WHERE adult IS NULL OR adult NOT IN ('True', 'False')"
)

_CSV_FIELD = r'(?:"(?:[^"]|"")*"\r?|[^,\n]*)'
_CSV_COLUMNS = ", ".join(
    f"fields[{index}] AS {name}" for index, name in enumerate(CATALOG_COLUMNS, start=1)
)

READ_CATALOG_FILES = rf"""
WITH lines AS (
    SELECT file_no, generate_subscripts(found, 1) AS place, regexp_replace(unnest(found), '\r?\n$', '') AS line
    FROM (SELECT file_no, regexp_extract_all(file_text || chr(10), '{_CSV_FIELD}(?:,{_CSV_FIELD})*\n') AS found
          FROM catalog_files)),
unquoted AS (
    SELECT file_no, place, list_transform(regexp_extract_all(',' || line, ',({_CSV_FIELD})', 1), lambda field:
           CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS texts
    FROM lines WHERE place > 1 AND line <> '')
SELECT file_no, row_number() OVER (PARTITION BY file_no ORDER BY place) - 1 AS ordinal, {_CSV_COLUMNS}
FROM (SELECT *, list_transform(texts, lambda field: CASE WHEN field NOT IN ({sql.literals(NULL_TOKENS)}) THEN field END)
             AS fields FROM unquoted)"""

GUARDED_CAST_REPORT = sql.union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count({name}) AS n_values,
               count(*) FILTER ({sql.is_uncastable(name, dtype)}) AS n_unreadable,
               min({name}) FILTER ({sql.is_uncastable(name, dtype)}) AS least_unreadable,
               CASE WHEN n_unreadable = 0 THEN '{dtype}' ELSE 'string' END AS result_type
        FROM {table} WHERE adult = 'False'"""
    for table in ("film_catalog", "catalog_updates")
    for name, dtype in CATALOG_TYPES.items()
)

_SHIFTED_COLUMNS = ", ".join(
    f"t.{source} AS {name}"
    for source, name in zip(CATALOG_COLUMNS[1:], CATALOG_COLUMNS[9:])
)

REPAIR_SPLIT_ROWS = f"""
SELECT h.pos, t.pos AS tail_pos, {", ".join(f"h.{name}" for name in CATALOG_COLUMNS[:8])},
       concat(h.overview, chr(10), t.adult) AS overview, {_SHIFTED_COLUMNS}
FROM (SELECT *, lead(pos) OVER (ORDER BY pos) AS next_pos FROM film_catalog) h
JOIN film_catalog t ON t.pos = h.next_pos
WHERE h.adult IN ('True', 'False') AND {" AND ".join(f"h.{name} IS NULL" for name in CATALOG_COLUMNS[9:])}
  AND t.adult NOT IN ('True', 'False') AND {" AND ".join(f"t.{name} IS NULL" for name in CATALOG_COLUMNS[-8:])}"""

_QUOTED = """'[^']*'|"[^"]*\""""
_PAIR = rf"({_QUOTED}) *: *({_QUOTED}|[+-]?[0-9]+|None)"
_ENTRY = rf"\{{ *(?:{_PAIR}(?: *, *{_PAIR})*)? *\}}"
_LIST = rf" *\[ *(?:{_ENTRY}(?: *, *{_ENTRY})*)? *\] *"

CATALOG_LIST_ITEMS = f"""
WITH entries AS (
    SELECT pos, column_name, generate_subscripts(found, 1)::INT AS item_no, unnest(found) AS entry
    FROM (SELECT *, regexp_extract_all(text, {sql.literal(_ENTRY)}) AS found
          FROM film_catalog UNPIVOT (text FOR column_name IN ({", ".join(LIST_COLUMNS)}))
          WHERE adult = 'False' AND regexp_full_match(text, {sql.literal(_LIST)}))),
written AS (
    SELECT pos, column_name, item_no, unnest(regexp_extract_all(entry, {sql.literal(_PAIR)}, 1))[2:-2] AS key,
           unnest(regexp_extract_all(entry, {sql.literal(_PAIR)}, 2)) AS text
    FROM entries)
SELECT pos, column_name, item_no,
       arg_min(value, key) FILTER (key IN ('id', 'iso_3166_1', 'iso_639_1')) AS item_code,
       any_value(value) FILTER (key = 'name') AS item_name
FROM entries LEFT JOIN (
    SELECT *, CASE WHEN text[1] IN ('''', '"') THEN text[2:-2] ELSE nullif(text, 'None') END AS value FROM written
) USING (pos, column_name, item_no)
GROUP BY ALL"""

QUARANTINE_CATALOG_UPDATES = f"""
SELECT update_no, {FILM_ID} AS kaggle_id,
       CASE WHEN adult IS NULL OR adult NOT IN ('True', 'False') THEN 'corrupt' WHEN adult = 'True' THEN 'adult'
            WHEN len(bad_columns) > 0 THEN 'unreadable' WHEN id IS NULL THEN 'no_id' ELSE 'accepted' END AS outcome,
       bad_columns
FROM (SELECT DISTINCT *, {bad_columns(CATALOG_TYPES)} AS bad_columns FROM catalog_updates)"""

LATEST_UPDATES = f"""(
SELECT * FROM catalog_updates WHERE adult IN ('True', 'False') AND {FILM_ID} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {FILM_ID} ORDER BY changed_at DESC, update_no DESC) = 1)"""

UPDATED_CATALOG = f"""(
SELECT * FROM film_catalog WHERE ({FILM_ID} IN (SELECT {FILM_ID} FROM {LATEST_UPDATES})) IS NOT TRUE
UNION ALL BY NAME SELECT * EXCLUDE (changed_at) FROM {LATEST_UPDATES})"""

UPSERT_CATALOG = f"""
SELECT * EXCLUDE (pos) FROM ({clean_catalog_sql(UPDATED_CATALOG)}) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos) = 1"""

CATALOG_HISTORY = f"""
WITH states AS (
    SELECT id AS kaggle_id, changed_at AS valid_from, title, budget, revenue, runtime, release_date
    FROM ({clean_catalog_sql("catalog_updates")}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_no DESC) = 1),
changes AS (
    SELECT * FROM states
    QUALIFY (title, budget, revenue, runtime, release_date) IS DISTINCT FROM
            lag((title, budget, revenue, runtime, release_date)) OVER (PARTITION BY kaggle_id ORDER BY valid_from))
SELECT kaggle_id, row_number() OVER film AS version_no, valid_from, lead(valid_from) OVER film AS valid_to,
       title, budget, revenue, runtime, release_date
FROM changes WINDOW film AS (PARTITION BY kaggle_id ORDER BY valid_from)"""
