"""DuckDB reference SQL for the corpus queries that can be expressed in SQL. These are brute force, and slow."""

_WORDS = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"
_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
split AS (SELECT doc_id, {_WORDS.format(text=_LOWER_CASE)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""
