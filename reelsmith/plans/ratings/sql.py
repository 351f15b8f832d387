"""DuckDB reference SQL for the ratings jobs, used by the tests to compute expected results."""

from reelsmith.functions import sql
from reelsmith.plans.ratings.counts import COUNT_COLUMNS, HALF_STARS
from reelsmith.sources.tables import RATING_TYPES

IS_HALF_STAR = f"rating IN {HALF_STARS}"
IS_VALID_EPOCH = "epoch_s BETWEEN 0 AND 253402300799"
VALID_RATINGS = f"(SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND {IS_HALF_STAR})"

_COUNT_AGGREGATES = ", ".join(
    f"count(user_id) FILTER (rating = {value}) AS {name}"
    for value, name in zip(HALF_STARS, COUNT_COLUMNS)
)
_FIELDS = ", ".join(
    f"{sql.safe_cast(f'fields[{position}]', dtype)} AS {name}"
    for position, (name, dtype) in enumerate(RATING_TYPES.items(), start=1)
)


def rating_counts_sql(source: str) -> str:
    """Build a query that pivots the ratings in ``source`` into count columns per film."""
    return f"""SELECT movie_id, {_COUNT_AGGREGATES}, count(user_id) FILTER (NOT {IS_HALF_STAR}) AS rating_other
        FROM {source} WHERE movie_id IS NOT NULL AND NOT isnan(rating) GROUP BY movie_id"""


CONVERT_RATING_TIMES = f"SELECT user_id, movie_id, rating, {sql.epoch_to_timestamp('epoch_s')} AS rated_at FROM ratings"

RATING_COUNT_PIVOT = rating_counts_sql("ratings")

RATING_VALUE_COUNTS = """
SELECT movie_id, rating, count(user_id) AS n_ratings FROM ratings
WHERE movie_id IS NOT NULL AND NOT isnan(rating) GROUP BY ALL"""

LATEST_RATINGS = """
SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_s DESC NULLS LAST, rating DESC) = 1"""

MONTHLY_RATING_TREND = f"""
SELECT movie_id, month_start, count(*) AS n_ratings, avg(rating) AS mean_rating,
       (sum(count(*)) OVER film)::BIGINT AS n_so_far, sum(sum(rating)) OVER film / n_so_far AS mean_so_far
FROM (SELECT *, date_trunc('month', {sql.epoch_to_timestamp("epoch_s")})::DATE AS month_start
      FROM {VALID_RATINGS} WHERE {IS_VALID_EPOCH})
GROUP BY movie_id, month_start WINDOW film AS (PARTITION BY movie_id ORDER BY month_start)"""

_DATA_LINES = rf"""(
SELECT *, string_split(line_text, ',') AS fields, {_FIELDS}
FROM (SELECT file_no, lines[1] AS header, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
      FROM (SELECT file_no, regexp_split_to_array(file_text, '\r?\n') AS lines FROM rating_files))
WHERE line_no > 1 AND line_text <> '')"""

DELIVERED_RATINGS = f"(SELECT {', '.join(RATING_TYPES)} FROM {_DATA_LINES})"

APPEND_RATING_FILES = f"SELECT * FROM ratings UNION ALL {DELIVERED_RATINGS}"

MERGE_RATING_COUNTS = rating_counts_sql(f"({APPEND_RATING_FILES})")

VALIDATE_RATING_FILES = f"""
SELECT file_no, line_no, line_text,
       CASE WHEN line_text = header THEN 'header' WHEN len(fields) <> 4 THEN 'field_count'
            WHEN list_contains(fields, '') THEN 'empty_field'
            WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR epoch_s IS NULL THEN 'unreadable'
            WHEN NOT {IS_HALF_STAR} THEN 'off_scale' WHEN NOT {IS_VALID_EPOCH} THEN 'bad_time' END AS fault
FROM {_DATA_LINES} WHERE fault IS NOT NULL"""

ROWS_LOADED_PER_FILE = f"""
SELECT file_no, file_name, rows_loaded, rows_after - rows_loaded AS rows_before, rows_after
FROM (SELECT file_no, file_name, count(line_no) AS rows_loaded,
             (sum(count(line_no)) OVER (ORDER BY file_no))::BIGINT AS rows_after
      FROM rating_files LEFT JOIN {_DATA_LINES} USING (file_no) GROUP BY file_no, file_name)"""
