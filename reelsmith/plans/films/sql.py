"""DuckDB SQL reference implementations of the reconciliation and its checks, used as test oracles."""

from reelsmith.functions import sql
from reelsmith.plans.catalog.sql import CATALOG_LIST_ITEMS, FILM_ID, clean_catalog_sql
from reelsmith.plans.films.reconcile import FILM_COLUMNS
from reelsmith.plans.infoboxes.sql import build_infobox_ctes
from reelsmith.sources.tables import CATALOG_COLUMNS

FILM_SELECT_LIST = ", ".join(FILM_COLUMNS)

_IS_FALSE_MATCH = (
    "release_date_wiki > DATE '1996-01-01' AND release_date_kaggle < DATE '1965-01-01'"
)
_MEASURES = {
    "runtime": ("running_time", "runtime"),
    "budget": ("budget_wiki", "budget_kaggle::DOUBLE"),
    "revenue": ("box_office", "revenue"),
}


def build_film_ctes(infoboxes: str = "infoboxes", catalog: str = "film_catalog") -> str:
    """Build the CTEs that transform the two raw sources into ``pairs`` and ``films``."""
    return f"""{build_infobox_ctes(infoboxes)},
clean_catalog AS ({clean_catalog_sql(catalog)}),
pairs AS (
    SELECT w.* RENAME (pos AS infobox_pos, title AS title_wiki, budget AS budget_wiki,
                       release_date AS release_date_wiki, url AS wikipedia_url),
           c.* EXCLUDE (imdb_id) RENAME (pos AS catalog_pos, title AS title_kaggle, budget AS budget_kaggle,
                                         release_date AS release_date_kaggle, id AS kaggle_id)
    FROM clean_infoboxes w JOIN clean_catalog c ON w.imdb_id = c.imdb_id),
matches AS (SELECT * FROM pairs WHERE ({_IS_FALSE_MATCH}) IS NOT TRUE),
films AS (
    SELECT * REPLACE (if(runtime = 0, running_time, runtime) AS runtime,
                      if(revenue = 0, box_office, revenue) AS revenue),
           if(budget_kaggle = 0, budget_wiki, budget_kaggle) AS budget, title_kaggle AS title,
           release_date_kaggle AS release_date
    FROM matches)"""


FILM_CTES = f"WITH {build_film_ctes()}"

RECONCILE_FILMS = f"{FILM_CTES} SELECT {FILM_SELECT_LIST} FROM films"

JOIN_SOURCES = f"""{FILM_CTES}
SELECT catalog_pos, infobox_pos, imdb_id, kaggle_id, title_wiki, title_kaggle, budget_wiki, budget_kaggle,
       release_date_wiki, release_date_kaggle, running_time, runtime, box_office, revenue, languages,
       original_language, companies, production_companies
FROM pairs"""

BAD_DATE_MATCHES = f"""{FILM_CTES}
SELECT catalog_pos, infobox_pos, imdb_id, title_wiki, title_kaggle, release_date_wiki, release_date_kaggle
FROM pairs WHERE {_IS_FALSE_MATCH}"""

TITLE_MISMATCHES = f"""{FILM_CTES}
SELECT catalog_pos, imdb_id, title_wiki, title_kaggle FROM pairs WHERE (title_wiki = title_kaggle) IS NOT TRUE"""

BLANK_TITLES = f"""{FILM_CTES}
SELECT catalog_pos, imdb_id, kaggle_id, title_wiki, title_kaggle FROM pairs WHERE coalesce(title_kaggle, '') = ''"""

MISSING_INFOBOX_DATES = f"""{FILM_CTES}
SELECT catalog_pos, imdb_id, title_kaggle, raw_text, release_date_kaggle
FROM pairs JOIN release_dates ON pos = infobox_pos WHERE release_date_wiki IS NULL"""

_MEASURE_VALUES = sql.union_all(
    f"""SELECT catalog_pos, '{name}' AS measure, imdb_id, {catalog} AS catalog_value, {infobox} AS infobox_value
        FROM pairs"""
    for name, (infobox, catalog) in _MEASURES.items()
)

NUMERIC_AGREEMENT = f"""{FILM_CTES},
measured AS ({_MEASURE_VALUES}),
compared AS (
    SELECT measure, coalesce(infobox_value, 0) AS w, coalesce(catalog_value, 0) AS c FROM measured
    UNION ALL
    SELECT 'revenue_under_billion', infobox_value, coalesce(catalog_value, 0) FROM measured
    WHERE measure = 'revenue' AND infobox_value < 1e9)
SELECT measure, count(w) AS n_pairs, count(*) FILTER (w = 0 AND c = 0) AS n_both_zero,
       count(*) FILTER (w <> 0 AND c = 0) AS n_infobox_only, count(*) FILTER (w = 0 AND c <> 0) AS n_catalog_only,
       count(*) FILTER (w <> 0 AND c <> 0 AND abs(w - c) < 0.005) AS n_equal,
       n_pairs - n_both_zero - n_infobox_only - n_catalog_only - n_equal AS n_different,
       CASE WHEN isfinite(corr(w, c)) THEN corr(w, c) END AS correlation
FROM unnest([{sql.literals(_MEASURES)}, 'revenue_under_billion']) measures(measure) LEFT JOIN compared USING (measure)
GROUP BY measure"""

FALLBACK_FILL_AUDIT = f"""{FILM_CTES}
SELECT *, if(catalog_value = 0, infobox_value, catalog_value) AS final_value,
       CASE WHEN catalog_value <> 0 THEN 'catalog' WHEN catalog_value IS NULL THEN 'catalog_null'
            WHEN infobox_value IS NOT NULL THEN 'infobox' ELSE 'unfilled' END AS origin
FROM ({_MEASURE_VALUES}) SEMI JOIN matches USING (catalog_pos)"""

DATE_AGREEMENT = f"""{FILM_CTES}
SELECT (year(release_date_wiki) - year(release_date_kaggle))::INT AS year_gap, count(*) AS n_pairs,
       count(*) FILTER (release_date_wiki = release_date_kaggle) AS n_same_day
FROM pairs GROUP BY year_gap"""

LANGUAGE_LIST_COUNTS = f"""{FILM_CTES}
SELECT CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' ELSE 'missing' END AS cell_kind,
       items AS cell_items, count(*) AS n_films, rank() OVER (ORDER BY count(*) DESC) AS rank_no
FROM matches LEFT JOIN cells ON pos = infobox_pos AND key = 'Language' GROUP BY cell_kind, cell_items"""

CONSTANT_COLUMNS = FILM_CTES + sql.union_all(
    f"""SELECT '{name}' AS column_name, count(DISTINCT [{name}]) = 1 AS is_constant,
               count(*) - count({name}) AS n_null FROM films"""
    for name in (*FILM_COLUMNS, "video")
)

FILM_NULL_PROFILE = FILM_CTES + sql.union_all(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null, count(*) AS n_rows FROM films"
    for name in FILM_COLUMNS
)


def _normalise_names(names: str) -> str:
    normalised_name = r"lower(regexp_replace(name, '[^\pL\pN]', '', 'g'))"
    normalised_list = (
        f"list_transform(coalesce({names}, []), lambda name: {normalised_name})"
    )
    return rf"list_distinct(list_filter({normalised_list}, lambda name: regexp_matches(name, '\pL')))"


COMPANY_AGREEMENT = f"""{FILM_CTES},
listed AS (
    SELECT pos AS catalog_pos, list(item_name ORDER BY place) AS names
    FROM (SELECT pos, item_name, min(item_no) AS place FROM ({CATALOG_LIST_ITEMS})
          WHERE column_name = 'production_companies' AND item_name IS NOT NULL GROUP BY ALL)
    GROUP BY pos)
SELECT catalog_pos, imdb_id, coalesce(companies, []) AS infobox_companies, coalesce(names, []) AS catalog_companies,
       len(list_intersect(w, c))::INT AS n_shared,
       CASE WHEN w = [] THEN if(c = [], 'neither', 'catalog_only') WHEN c = [] THEN 'infobox_only'
            WHEN list_sort(w) = list_sort(c) THEN 'same' WHEN n_shared > 0 THEN 'overlapping'
            ELSE 'different' END AS agreement
FROM (SELECT *, {_normalise_names("companies")} AS w, {_normalise_names("names")} AS c
      FROM matches LEFT JOIN listed USING (catalog_pos))"""

DUPLICATE_KEY_AUDIT = f"""{FILM_CTES},
keyed AS (
    SELECT 'catalog_' || name AS key_kind, key_value, pos, content
    FROM (SELECT id, imdb_id, pos, [{", ".join(CATALOG_COLUMNS)}] AS content FROM film_catalog WHERE adult = 'False')
    UNPIVOT (key_value FOR name IN (id, imdb_id))
    UNION ALL
    SELECT 'infobox_imdb_id', imdb_id, pos, [record_json] FROM screened JOIN records USING (pos)
    WHERE verdict IN ('kept', 'duplicate') AND imdb_id IS NOT NULL)
SELECT key_kind, key_value, count(*) AS n_rows, count(DISTINCT content) AS n_versions,
       min(pos) AS first_pos, max(pos) AS last_pos
FROM keyed GROUP BY ALL HAVING n_rows > 1"""

UNMATCHED_FILMS = f"""{FILM_CTES}
SELECT 'infobox' AS side, pos, imdb_id, title,
       CASE WHEN imdb_id IS NULL THEN 'no_id'
            WHEN imdb_id IN (SELECT imdb_id FROM film_catalog) THEN 'partner_dropped' ELSE 'no_partner' END AS reason
FROM clean_infoboxes ANTI JOIN pairs ON pos = infobox_pos
UNION ALL
SELECT 'catalog', pos, imdb_id, title,
       CASE WHEN imdb_id IS NULL THEN 'no_id'
            WHEN imdb_id IN (SELECT imdb_id FROM screened) THEN 'partner_dropped' ELSE 'no_partner' END
FROM clean_catalog ANTI JOIN pairs ON pos = catalog_pos"""

ORPHAN_RATINGS = f"""{FILM_CTES}
SELECT movie_id, n_rows,
       CASE WHEN movie_id IN (SELECT id FROM clean_catalog) THEN 'not_reconciled'
            WHEN movie_id IN (SELECT {FILM_ID} FROM film_catalog) THEN 'dropped_from_catalog'
            ELSE 'not_in_catalog' END AS reason
FROM (SELECT movie_id, count(*) AS n_rows FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
ANTI JOIN films ON movie_id = kaggle_id"""

_NORMALISED_TITLE = "nullif(lower(regexp_replace(split_part(title, '(', 1), '[^A-Za-z0-9]', '', 'g')), '')"

MATCH_BY_TITLE = f"""{FILM_CTES},
unlinked AS (
    SELECT pos AS infobox_pos, {_NORMALISED_TITLE} AS plain, year(release_date) AS year
    FROM (SELECT pos, any_value(text) FILTER (key = 'title') AS title FROM cells GROUP BY pos
          HAVING bool_or(key IN ('Director', 'Directed by')) AND NOT bool_or(key = 'No. of episodes'))
    JOIN screened USING (pos) JOIN release_dates USING (pos) WHERE imdb_id IS NULL),
fitting AS (
    SELECT infobox_pos, pos AS catalog_pos, imdb_id, levenshtein(plain, {_NORMALISED_TITLE})::INT AS distance
    FROM unlinked JOIN clean_catalog ON year(release_date) BETWEEN year - 1 AND year + 1 WHERE distance <= 2)
SELECT *, count(*) OVER (PARTITION BY infobox_pos) AS n_candidates FROM fitting
QUALIFY row_number() OVER (PARTITION BY infobox_pos ORDER BY distance, catalog_pos) = 1"""
