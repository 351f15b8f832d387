"""DuckDB SQL reference implementations of the infobox jobs, used by the tests to verify results."""

from reelsmith.functions import sql
from reelsmith.functions.dates import FULL_DATE_PATTERNS
from reelsmith.plans.infoboxes import rules
from reelsmith.plans.infoboxes.profile import FIELD_PATTERNS, PATTERN_CHECKS

_ALT_KEYS = sql.literals(rules.ALT_TITLE_KEYS)
_SYNONYM_RANKS = ", ".join(
    f"({sql.literal(key)}, {sql.literal(field)}, {rank})"
    for field, keys in rules.SYNONYMS.items()
    for rank, key in enumerate(keys)
)
_PATTERNS = ", ".join(
    f"({sql.literal(field)}, '{name}', {sql.marked_pattern(regex)})"
    for field, patterns in FIELD_PATTERNS.items()
    for name, regex in patterns.items()
)
_CHECKS = ", ".join(
    f"('{check}', '{field}', '{name}')"
    for check, (field, names) in PATTERN_CHECKS.items()
    for name in names
)
_DURATION = sql.regex_literal(r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m")


def _pivot_fields(value: str, fields: dict[str, str]) -> str:
    return ", ".join(
        f"any_value({value}) FILTER (field_name = '{field}') AS {name}"
        for name, field in fields.items()
    )


def _select_raw_text(field: str) -> str:
    return f"""SELECT r.pos, f.kind, f.text AS raw_text
        FROM records r LEFT JOIN fields f ON f.pos = r.pos AND f.field_name = '{field}'"""


def build_infobox_ctes(source: str = "infoboxes") -> str:
    """Build the CTEs for every step from ``source`` to ``clean_infoboxes``."""
    return f"""
records AS (SELECT * FROM {source}),
cells AS (
    SELECT pos, key, json_type(cell) AS kind, json_array_length(cell)::BIGINT AS n_items,
           {sql.cell_items("cell")} AS items, {sql.joined("items")} AS text
    FROM (SELECT pos, entry.key, arg_max(entry.value, entry.id) AS cell
          FROM records,
               json_each(CASE WHEN try(json_type(record_json)) = 'OBJECT' THEN record_json ELSE '{{}}' END) entry
          GROUP BY ALL)),
fields AS (
    SELECT cells.*, coalesce(field, key) AS field_name,
           coalesce(list(key) OVER (rivals ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), []) AS lost_keys
    FROM cells LEFT JOIN (VALUES {_SYNONYM_RANKS}) ranks(key, field, rank) USING (key)
    WINDOW rivals AS (PARTITION BY pos, coalesce(field, key) ORDER BY rank NULLS LAST)
    QUALIFY row_number() OVER rivals = 1),
screened AS (
    SELECT pos, imdb_id, CASE WHEN reason IS NULL THEN min(pos) OVER (PARTITION BY reason, imdb_id) END AS kept_pos,
           coalesce(reason, CASE WHEN pos = kept_pos THEN 'kept' ELSE 'duplicate' END) AS verdict
    FROM (SELECT pos,
                 nullif(regexp_extract(any_value(text) FILTER (key = 'imdb_link' AND kind = 'VARCHAR'),
                                       'tt[0-9]{{7}}'), '') AS imdb_id,
                 CASE WHEN count(*) FILTER (key IN ('Director', 'Directed by')) = 0 THEN 'no_director'
                      WHEN count(*) FILTER (key = 'imdb_link') = 0 THEN 'no_link'
                      WHEN count(*) FILTER (key = 'No. of episodes') > 0 THEN 'series' END AS reason
          FROM records LEFT JOIN cells USING (pos) GROUP BY pos)),
kept AS (SELECT pos, imdb_id FROM screened WHERE verdict = 'kept'),
folded AS (
    SELECT pos, list({{'label': key, 'titles': items}} ORDER BY key) FILTER (key IN ({_ALT_KEYS})) AS alt_titles,
           coalesce(list(key ORDER BY key) FILTER (key NOT IN ({_ALT_KEYS})), []) AS other_keys
    FROM records LEFT JOIN cells USING (pos) GROUP BY pos),
box_offices AS (
    SELECT *, {sql.parse_money_amount("token")} AS box_office
    FROM (SELECT pos, raw_text, '$' || {sql.extract_money_part("raw_text", 2)} AS token FROM ({_select_raw_text("Box office")}))),
budgets AS (
    SELECT pos, raw_text, cleaned_text, {sql.parse_money_amount("token")} AS budget
    FROM (SELECT pos, raw_text, {sql.strip_citations(sql.collapse_range("raw_text"))} AS cleaned_text,
                 {sql.extract_money_part("cleaned_text", 2)} AS token FROM ({_select_raw_text("Budget")}))),
release_dates AS (
    SELECT *, {sql.parse_date_token("token")} AS release_date
    FROM (SELECT pos, raw_text, {sql.extract_date_token("raw_text")} AS token FROM ({_select_raw_text("Release date")}))),
running_times AS (
    SELECT pos, raw_text, parts[1] AS whole_hours, parts[2] AS extra_minutes, parts[3] AS bare_minutes,
           CASE WHEN parts[3] = 0 THEN 60 * parts[1] + parts[2] ELSE parts[3] END AS running_time
    FROM (SELECT *, regexp_extract(coalesce(raw_text, ''), {_DURATION}, ['h', 'hm', 'm']) AS found,
                 CASE WHEN kind <> 'NULL' THEN list_transform([found['h'], found['hm'], found['m']],
                      lambda digits: coalesce(TRY_CAST(digits AS DOUBLE), 0)) END AS parts
          FROM ({_select_raw_text("Running time")}))),
clean_infoboxes AS (
    SELECT pos, imdb_id, {", ".join(rules.TEXT_FIELDS)}, alt_titles, {", ".join(rules.PARSED_FIELDS)},
           {", ".join(rules.LIST_FIELDS)}
    FROM kept JOIN folded USING (pos) JOIN box_offices USING (pos) JOIN budgets USING (pos)
    JOIN release_dates USING (pos) JOIN running_times USING (pos)
    JOIN (SELECT pos, {_pivot_fields("text", rules.TEXT_FIELDS)}, {_pivot_fields("items", rules.LIST_FIELDS)}
          FROM fields GROUP BY pos) USING (pos))"""


_INFOBOX_CTES = f"WITH {build_infobox_ctes()}"

CLEAN_INFOBOXES = f"{_INFOBOX_CTES} SELECT * FROM clean_infoboxes"
SCREEN_INFOBOXES = (
    f"{_INFOBOX_CTES} SELECT pos, imdb_id, verdict, kept_pos FROM screened"
)
FOLD_ALT_TITLES = f"{_INFOBOX_CTES} SELECT * FROM folded"
MERGE_SYNONYM_KEYS = f"{_INFOBOX_CTES} SELECT pos, field_name, key AS source_key, items AS cell_items, lost_keys FROM fields"
PARSE_BOX_OFFICE = f"{_INFOBOX_CTES} SELECT * FROM box_offices"
PARSE_BUDGET = f"{_INFOBOX_CTES} SELECT * FROM budgets"
PARSE_RELEASE_DATE = f"{_INFOBOX_CTES} SELECT * FROM release_dates"
PARSE_RUNNING_TIME = f"{_INFOBOX_CTES} SELECT * FROM running_times"

PEEK_RECORDS = """
WITH numbered AS (SELECT row_number() OVER (ORDER BY pos) - 1 AS ordinal, * FROM infoboxes)
SELECT 'head' AS section_name, * FROM numbered WHERE ordinal < 5
UNION ALL SELECT 'slice', * FROM numbered WHERE ordinal BETWEEN 3600 AND 3604
UNION ALL SELECT 'tail', * FROM numbered WHERE ordinal >= (SELECT count(*) FROM infoboxes) - 5"""

KEY_CATALOG = f"""{_INFOBOX_CTES}
SELECT stage, key_name, count(DISTINCT pos) AS n_records,
       row_number() OVER (PARTITION BY stage ORDER BY key_name) AS sort_no
FROM (SELECT 'raw' AS stage, key AS key_name, pos FROM cells
      UNION ALL
      SELECT 'harmonised', CASE WHEN key IN ({_ALT_KEYS}) THEN 'alt_titles' ELSE field_name END, pos
      FROM fields JOIN screened USING (pos) WHERE verdict IN ('kept', 'duplicate'))
GROUP BY stage, key_name"""

_NULL_PROFILE_CTES = f"""{_INFOBOX_CTES},
harmonised AS (
    SELECT pos, field_name AS column_name, kind <> 'NULL' AS is_filled FROM fields JOIN kept USING (pos)
    WHERE key NOT IN ({_ALT_KEYS}, 'alt_titles', 'imdb_id')
    UNION ALL SELECT pos, 'alt_titles', true FROM folded JOIN kept USING (pos) WHERE alt_titles IS NOT NULL
    UNION ALL SELECT pos, 'imdb_id', imdb_id IS NOT NULL FROM kept),
null_profile AS (
    SELECT column_name, (SELECT count(*) FROM kept) - count(*) FILTER (is_filled) AS n_null
    FROM harmonised GROUP BY column_name),
graded AS (
    SELECT *, n_null / (SELECT count(*) FROM kept) AS null_share,
           10 * n_null < 9 * (SELECT count(*) FROM kept) AS survives
    FROM null_profile)"""

INFOBOX_NULL_PROFILE = f"{_NULL_PROFILE_CTES} SELECT * FROM graded"

CLEAN_INFOBOXES_PRUNED = f"""{_NULL_PROFILE_CTES},
filled AS (
    SELECT pos, coalesce(list(column_name ORDER BY column_name) FILTER (is_filled AND survives), []) AS filled_columns
    FROM harmonised JOIN graded USING (column_name) GROUP BY pos),
upper_ends AS (SELECT pos, {sql.extract_money_part(sql.collapse_range("raw_text"), 2)} AS upper_end FROM box_offices)
SELECT pos, imdb_id, filled_columns,
       CASE WHEN list_contains(filled_columns, 'Box office') THEN {sql.parse_money_amount("upper_end")} END AS box_office,
       CASE WHEN list_contains(filled_columns, 'Budget') THEN budget END AS budget,
       CASE WHEN list_contains(filled_columns, 'Release date') THEN release_date END AS release_date,
       CASE WHEN list_contains(filled_columns, 'Running time') THEN running_time END AS running_time
FROM clean_infoboxes JOIN filled USING (pos) JOIN upper_ends USING (pos)"""

NON_STRING_CELLS = f"""{_INFOBOX_CTES}
SELECT pos, field_name,
       CASE WHEN kind = 'ARRAY' THEN 'list' WHEN kind IN ('OBJECT', 'BOOLEAN') THEN 'other'
            ELSE 'number' END AS cell_kind,
       CASE WHEN kind = 'ARRAY' THEN n_items END AS n_items, text AS flat_text
FROM fields JOIN kept USING (pos)
WHERE field_name IN ({sql.literals(rules.PARSED_FIELDS.values())}) AND kind NOT IN ('VARCHAR', 'NULL')"""

_PATTERN_CTES = f"""{_INFOBOX_CTES},
tested AS (
    SELECT pos, field_name, pattern_name, tested_text,
           regexp_matches({sql.mark_units("tested_text")}, regex, 'i') AS is_matched
    FROM (VALUES {_PATTERNS}) patterns(field_name, pattern_name, regex)
    LEFT JOIN (SELECT pos, field_name,
                      CASE WHEN field_name = 'Budget' THEN {sql.collapse_range("text")} ELSE text END AS tested_text
               FROM fields JOIN kept USING (pos)) USING (field_name))"""

PATTERN_COVERAGE = f"""{_PATTERN_CTES}
SELECT field_name, pattern_name, count(tested_text) AS n_values, count(*) FILTER (is_matched) AS n_matched
FROM tested GROUP BY ALL"""

UNMATCHED_VALUES = f"""{_PATTERN_CTES}
SELECT pos, check_name, tested_text
FROM tested JOIN (VALUES {_CHECKS}) checks(check_name, field_name, pattern_name) USING (field_name, pattern_name)
GROUP BY ALL HAVING NOT bool_or(is_matched)"""

IMPRECISE_RELEASE_DATES = f"""{_INFOBOX_CTES}
SELECT pos, imdb_id, raw_text, release_date FROM kept JOIN release_dates USING (pos)
WHERE NOT regexp_matches(raw_text, {sql.regex_literal("|".join(FULL_DATE_PATTERNS))})"""

CONVERT_MONEY_TO_USD = f"""{_INFOBOX_CTES},
known AS (
    SELECT string_agg(regexp_escape(mark), '|' ORDER BY length(mark) DESC) AS signs
    FROM (SELECT mark FROM fx_rates WHERE mark <> '' UNION SELECT '$')),
amounts AS (
    SELECT pos, field_name, release_date, {sql.extract_money_part("text", 1, "signs")} AS mark,
           {sql.extract_money_part("text", 2, "signs")} AS written
    FROM fields JOIN release_dates USING (pos), known WHERE field_name IN ('Box office', 'Budget'))
SELECT *, amount * usd_per_unit AS usd
FROM (SELECT pos, field_name, mark, {sql.parse_money_amount("written")} AS amount,
             CASE WHEN mark = '$' THEN 1 ELSE (
                 SELECT arg_max(fx.usd_per_unit, valid_from) FROM fx_rates fx
                 WHERE fx.mark = amounts.mark AND valid_from <= release_date) END AS usd_per_unit
      FROM amounts WHERE mark IS NOT NULL)"""

DELIVERED_RECORDS = """(
SELECT row_number() OVER (ORDER BY file_no, element.id) AS pos, element.value::VARCHAR AS record_json
FROM infobox_files, json_each(CASE WHEN try(json_type(file_text)) = 'ARRAY' THEN file_text ELSE '[]' END) element)"""

INFOBOX_KEY_DRIFT = f"""
WITH counts AS (
    SELECT key AS key_name, coalesce(n_before, 0) AS n_old, coalesce(n_delivered, 0) AS n_new
    FROM ({_INFOBOX_CTES} SELECT key, count(*) AS n_before FROM cells GROUP BY key)
    FULL JOIN (WITH {build_infobox_ctes(DELIVERED_RECORDS)} SELECT key, count(*) AS n_delivered FROM cells GROUP BY key)
    USING (key))
SELECT *, n_old / nullif((SELECT count(*) FROM infoboxes), 0) AS old_share,
       n_new / nullif((SELECT count(*) FROM {DELIVERED_RECORDS}), 0) AS new_share,
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'gone' ELSE 'both' END AS drift
FROM counts"""
