"""Batch DuckDB SQL equivalents of the streaming jobs, used by the tests to compute expected results."""

from reelsmith.functions import sql
from reelsmith.plans.catalog.sql import FILM_ID
from reelsmith.plans.infoboxes.sql import CLEAN_INFOBOXES
from reelsmith.plans.loading.sql import FILM_LOAD_FULL
from reelsmith.plans.ratings.counts import COUNT_COLUMNS
from reelsmith.plans.ratings.sql import IS_VALID_EPOCH, VALID_RATINGS

STREAM_APPEND_RATINGS = f"""
SELECT year({sql.epoch_to_timestamp("epoch_s")})::INT AS rating_year, count(*) AS n_rows,
       count(epoch_s) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating)) AS n_complete,
       min(epoch_s) AS min_epoch_s, max(epoch_s) AS max_epoch_s
FROM ratings GROUP BY rating_year"""

STREAM_FILM_RATING_COUNTS = f"SELECT DISTINCT imdb_id, kaggle_id, {', '.join(COUNT_COLUMNS)} FROM ({FILM_LOAD_FULL})"

STREAM_DAILY_RATINGS = f"""
SELECT {sql.epoch_to_timestamp("epoch_s")}::DATE AS rating_day, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT DISTINCT * FROM {VALID_RATINGS} WHERE {IS_VALID_EPOCH}) GROUP BY rating_day"""

STREAM_CLEAN_INFOBOXES = CLEAN_INFOBOXES

STREAM_CATALOG_UPDATES = f"""
SELECT kaggle_id, update_no, changed_at, imdb_id, title, {sql.safe_cast("budget", "bigint")} AS budget,
       {sql.safe_cast("revenue", "double")} AS revenue, {sql.safe_cast("popularity", "double")} AS popularity,
       adult = 'True' AS is_adult, count(*) OVER (PARTITION BY kaggle_id) AS n_updates
FROM (SELECT DISTINCT *, {FILM_ID} AS kaggle_id FROM catalog_updates)
WHERE kaggle_id IS NOT NULL AND adult IN ('True', 'False')
QUALIFY row_number() OVER (PARTITION BY kaggle_id ORDER BY changed_at DESC, update_no DESC) = 1"""
