"""DuckDB SQL reference implementations of the analytics queries, used to verify results in tests."""

from reelsmith.plans.catalog.sql import CATALOG_LIST_ITEMS, CLEAN_CATALOG
from reelsmith.plans.films.sql import FILM_CTES
from reelsmith.plans.insights.credits import CREDIT_ROLES
from reelsmith.plans.ratings.sql import VALID_RATINGS

_CREDIT_CTES = f"""{FILM_CTES},
credits AS (
    SELECT imdb_id, credit_role, person,
           row_number() OVER (PARTITION BY imdb_id, credit_role ORDER BY min(place))::INT AS billing_no
    FROM (SELECT imdb_id, credit_role, generate_subscripts(items, 1) AS place, trim(unnest(items), ' ') AS person
          FROM clean_infoboxes UNPIVOT (items FOR credit_role IN ({", ".join(CREDIT_ROLES)})))
    WHERE imdb_id IS NOT NULL AND person[1] NOT IN ('', '[', '(')
    GROUP BY imdb_id, credit_role, person)"""

FILM_CREDITS = f"{_CREDIT_CTES} SELECT * FROM credits"

GENRE_YEAR_RATINGS = f"""
WITH firsts AS (
    SELECT pos, id, year(release_date)::INT AS release_year FROM ({CLEAN_CATALOG}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos) = 1),
genres AS (SELECT DISTINCT pos, item_name AS genre FROM ({CATALOG_LIST_ITEMS}) WHERE column_name = 'genres')
SELECT genre, release_year, count(DISTINCT id) AS n_films, count(rating) AS n_ratings, avg(rating) AS mean_rating
FROM firsts JOIN genres USING (pos) LEFT JOIN {VALID_RATINGS} ON movie_id = id
WHERE genre IS NOT NULL AND release_year IS NOT NULL
GROUP BY genre, ROLLUP (release_year)"""

TOP_FILMS_BY_YEAR = f"""{FILM_CTES}
SELECT release_year,
       row_number() OVER (PARTITION BY release_year ORDER BY count(*) DESC, kaggle_id, imdb_id)::INT AS rank_no,
       imdb_id, kaggle_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT DISTINCT year(release_date)::INT AS release_year, imdb_id, kaggle_id FROM films)
JOIN {VALID_RATINGS} ON movie_id = kaggle_id WHERE release_year IS NOT NULL
GROUP BY release_year, imdb_id, kaggle_id QUALIFY rank_no <= 10"""

DIRECTOR_SCORECARD = f"""{_CREDIT_CTES}
SELECT person AS director, count(*) AS n_films, sum(budget) AS total_budget, sum(revenue) AS total_revenue,
       coalesce(sum(n), 0)::BIGINT AS n_ratings, sum(total) / sum(n) AS mean_rating
FROM (SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY catalog_pos) = 1)
JOIN credits USING (imdb_id)
LEFT JOIN (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM {VALID_RATINGS} GROUP BY movie_id)
       ON movie_id = kaggle_id
WHERE credit_role = 'director' GROUP BY person"""

CO_RATED_FILMS = """
WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size
    FROM (SELECT DISTINCT movie_id, user_id FROM ratings WHERE movie_id IS NOT NULL AND user_id IS NOT NULL)),
shared AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_shared,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)::INT AS rank_no,
       other_movie_id, n_shared, similarity
FROM shared QUALIFY rank_no <= 10"""
