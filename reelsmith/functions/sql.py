"""DuckDB SQL equivalents of the column functions, used to build the jobs' validation queries.

DuckDB regexes do not support lookahead, so the money parsing rules are implemented differently here.
"""

SPACE = r"[\t-\r\x{85}\p{Z}]"
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"

_CAST_PATTERNS = {
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def literals(values) -> str:
    return ", ".join(map(literal, values))


def regex_literal(regex: str) -> str:
    return literal(regex.replace(r"\s", SPACE))


def union_all(statements) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def safe_cast(text: str, dtype: str) -> str:
    value = f"TRY_CAST(trim({text}, ' ') AS {dtype})"
    in_range = {
        "bigint": "true",
        "double": f"isfinite({value})",
        "date": f"year({value}) > 0",
    }[dtype]
    return f"CASE WHEN regexp_full_match({text}, ' *{_CAST_PATTERNS[dtype]} *') AND {in_range} THEN {value} END"


def is_uncastable(text: str, dtype: str) -> str:
    return f"({text} IS NOT NULL AND {safe_cast(text, dtype)} IS NULL)"


def cell_items(cell: str) -> str:
    strings = f"list_filter(json_extract({cell}, '$[*]'), lambda item: json_type(item) = 'VARCHAR')"
    return f"""CASE json_type({cell})
        WHEN 'VARCHAR' THEN [json_extract_string({cell}, '$')]
        WHEN 'ARRAY' THEN list_transform({strings}, lambda item: json_extract_string(item, '$')) END"""


def joined(items: str) -> str:
    return f"CASE WHEN {items} IS NOT NULL THEN coalesce(array_to_string({items}, ' '), '') END"


def collapse_range(text: str) -> str:
    return rf"regexp_replace({text}, '\$.*[-—–]($|[^a-z])', '$\1', 'g')"


def strip_citations(text: str) -> str:
    footnote_pattern = regex_literal(r"\[\d+\]\s*")
    return f"regexp_replace({text}, {footnote_pattern}, '', 'g')"


def mark_units(text: str) -> str:
    """Insert a marker character before each ' million' and ' billion' so patterns can emulate negative lookahead."""
    unit_pattern = regex_literal(r"(\s[mb]illion)")
    return rf"regexp_replace({text}, {unit_pattern}, chr(1) || '\1', 'gi')"


def marked_pattern(regex: str) -> str:
    """Adapt a money regex to text preprocessed by :func:`mark_units`."""
    return regex_literal(
        regex.replace(r"(?!\s[mb]illion)", r"(?:$|[^\x01])").replace(
            r"\s*", r"(?:\s|\x01)*"
        )
    )


def extract_money_part(text: str, group: int, symbol_pattern: str = r"'\$'") -> str:
    """Return SQL that extracts the currency symbol (group 1) or the amount text (group 2) of the first match."""
    amount_pattern = marked_pattern(
        r")(?i:(\s*\d+\.?\d*\s*[mb]illi?on)|(\s*\d{1,3}(?:[,.]\d{3})+)(?!\s[mb]illion))"
    )
    symbol, scaled, grouped = (
        f"regexp_extract({mark_units(text)}, '(' || {symbol_pattern} || {amount_pattern}, {n})"
        for n in (1, 2, 3)
    )
    return (
        f"nullif({symbol}, '')"
        if group == 1
        else f"nullif(replace({scaled} || {grouped}, chr(1), ''), '')"
    )


def parse_money_amount(amount: str) -> str:
    number = f"TRY_CAST(replace(regexp_extract({amount}, '[0-9][0-9.,]*'), ',', '') AS DOUBLE)"
    return f"{number} * CASE WHEN {amount} ILIKE '%bill%' THEN 1e9 WHEN {amount} ILIKE '%mill%' THEN 1e6 ELSE 1 END"


def extract_date_token(text: str) -> str:
    date_pattern = regex_literal(
        rf"(?:{MONTHS})\s[123]\d,\s\d{{4}}|\d{{4}}.[01]\d.[123]\d|(?:{MONTHS})\s\d{{4}}|\d{{4}}"
    )
    return f"nullif(regexp_extract({text}, {date_pattern}), '')"


def parse_date_token(token: str) -> str:
    normalised = f"regexp_replace({token}, '{SPACE}', ' ', 'g')"
    return f"""CASE WHEN regexp_extract({token}, '[0-9]{{4}}') = '0000' THEN NULL
        WHEN {token} SIMILAR TO '[0-9].{{9}}'
            THEN TRY_CAST({token}[1:4] || '-' || {token}[6:7] || '-' || {token}[9:10] AS DATE)
        ELSE try_strptime({normalised}, ['%B %d, %Y', '%B %Y', '%Y'])::DATE END"""


def epoch_to_timestamp(seconds: str) -> str:
    return f"make_timestamp(CASE WHEN {seconds} BETWEEN -62135596800 AND 253402300799 THEN {seconds} END * 1000000)"
