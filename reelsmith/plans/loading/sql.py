"""DuckDB reference queries for the expected tables and results of the loads, used by the tests."""

from reelsmith.functions import sql
from reelsmith.plans.catalog.cleaning import REQUIRED_TYPES
from reelsmith.plans.catalog.sql import READ_CATALOG_FILES, UPDATED_CATALOG, bad_columns
from reelsmith.plans.films.sql import FILM_SELECT_LIST, FILM_CTES, build_film_ctes
from reelsmith.plans.infoboxes.sql import DELIVERED_RECORDS
from reelsmith.plans.ratings.counts import COUNT_COLUMNS
from reelsmith.plans.ratings.sql import DELIVERED_RATINGS, rating_counts_sql

_COALESCED_COUNTS = ", ".join(
    f"coalesce({name}, 0) AS {name}" for name in COUNT_COLUMNS
)


def _select_with_counts(columns: str, ratings: str = "ratings") -> str:
    return f"SELECT {columns}, {_COALESCED_COUNTS} FROM films LEFT JOIN ({rating_counts_sql(ratings)}) ON movie_id = kaggle_id"


FILM_LOAD_FULL = f"{FILM_CTES} {_select_with_counts(FILM_SELECT_LIST)}"

FILM_LOAD_FROM_FILES = f"""
WITH {build_film_ctes(DELIVERED_RECORDS, f"(SELECT ordinal AS pos, * FROM ({READ_CATALOG_FILES}))")}
{_select_with_counts(FILM_SELECT_LIST, DELIVERED_RATINGS)}"""

_GUARDED_UPDATES = f"""(
SELECT update_no AS pos, *,
       bool_or({sql.is_uncastable("id", "bigint")}) OVER () AS id_fails,
       bool_or({sql.is_uncastable("popularity", "double")}) OVER () AS popularity_fails,
       if(id_fails, id, NULL) AS kaggle_id_text, if(popularity_fails, popularity, NULL) AS popularity_text
FROM catalog_updates WHERE adult = 'False')"""

FILM_BUILD_TOLERANT = f"""
WITH {build_film_ctes(catalog=_GUARDED_UPDATES)}
SELECT * EXCLUDE (id_fails, popularity_fails)
         REPLACE (if(id_fails, NULL, kaggle_id) AS kaggle_id, if(popularity_fails, NULL, popularity) AS popularity)
FROM ({_select_with_counts(f"id_fails, popularity_fails, update_no, {FILM_SELECT_LIST}, kaggle_id_text, popularity_text")})"""

FILM_LOAD_VALIDATION = sql.union_all(
    f"""WITH {build_film_ctes(catalog=source)}
        SELECT '{name}' AS catalog_name, if(count(*) > 0, 'rejected', 'loaded') AS outcome, count(*) AS n_bad_rows,
               coalesce(list_sort(list_distinct(flatten(list(bad)))), []) AS bad_columns,
               if(count(*) > 0, 0, (SELECT count(*) FROM films)) AS n_movies,
               if(count(*) > 0, 0, (SELECT count(*) FROM ratings)) AS n_ratings
        FROM (SELECT {bad_columns(REQUIRED_TYPES)} AS bad FROM {name} WHERE adult = 'False') WHERE len(bad) > 0"""
    for name, source in (
        ("film_catalog", "film_catalog"),
        ("catalog_updates", "(SELECT update_no AS pos, * FROM catalog_updates)"),
    )
)

FILM_LOAD_RESTART = f"""{FILM_CTES}
SELECT 'movies' AS table_name, kaggle_id AS film_id, count(*) AS n_rows FROM films GROUP BY kaggle_id
UNION ALL SELECT 'ratings', movie_id, count(*) FROM ratings GROUP BY movie_id"""

REFRESH_MOVIES_TABLE = f"WITH {build_film_ctes(catalog=UPDATED_CATALOG)} SELECT {FILM_SELECT_LIST}, update_no FROM films"
