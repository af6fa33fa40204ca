"""DuckDB spellings of the library's column rules, used to write reference
SQL for the queries.  Each helper returns an SQL expression as text."""

from __future__ import annotations

# Blank characters trimmed around numbers: ASCII control characters, space, DEL.
BLANK = r"[\x00-\x20\x7f]*"


def lenient_int(c: str) -> str:
    """DuckDB expression typing text ``c`` as a lenient integer."""
    ok = f"regexp_matches({c}, '^{BLANK}[+-]?([0-9]+([.][0-9]*)?|[.][0-9]*){BLANK}$')"
    sign = f"regexp_extract({c}, '^{BLANK}([+-]?)', 1)"
    digits = f"regexp_extract({c}, '^{BLANK}[+-]?([0-9]*)', 1)"
    return f"(CASE WHEN {ok} THEN TRY_CAST({sign} || '0' || {digits} AS INTEGER) END)"


def lenient_double(c: str) -> str:
    """DuckDB expression typing text ``c`` as a lenient double."""
    number = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    ok = f"regexp_matches({c}, '^{BLANK}{number}{BLANK}$')"
    text = f"regexp_extract({c}, '^{BLANK}([^\\x00-\\x20\\x7f]+)', 1)"
    nan = f"regexp_matches({c}, '^{BLANK}NaN{BLANK}$')"
    return f"(CASE WHEN {ok} THEN TRY_CAST({text} AS DOUBLE) WHEN {nan} THEN CAST('NaN' AS DOUBLE) END)"


def round_half_up(x: str, places: int) -> str:
    """DuckDB expression rounding ``x`` half up on its decimal value."""
    return f"CAST(ROUND(CAST({x} AS DECIMAL(28,9)), {places}) AS DOUBLE)"


def typed_movies(source: str = "movies") -> str:
    """SELECT text typing the catalogue's five numeric columns."""
    return f"""SELECT {lenient_int('movie_id')} AS movie_id, title, original_title,
  {lenient_int('year')} AS year, {lenient_double('rating_score')} AS rating_score,
  {lenient_int('rating_count')} AS rating_count, {lenient_int('collect_count')} AS collect_count,
  genres, countries, directors, summary
FROM {source}"""


def deduped(source: str, columns: list[str], order_by: list[str] | None = None, key: str = "movie_id") -> str:
    """One row per key: the row smallest on ``order_by`` (default ``columns``)
    in order, NULL last."""
    ranked = order_by if order_by is not None else columns
    order = ", ".join(f"{c} ASC NULLS LAST" for c in ranked if c != key) or key
    cols = ", ".join(columns)
    return f"""SELECT {cols} FROM {source}
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"""
