"""Request validation predicates.

Two rules exist: the service's own guards (a text field must be non-null and
non-empty) and the stored-column rule (non-null, non-empty, at most 255
characters). Lengths count Unicode code points; nothing is trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TEXT = 255


def blank(c: Column) -> Column:
    """Null or the empty string (spaces are not blank)."""
    return F.coalesce(c == F.lit(""), F.lit(True))


def breaks_column_rule(c: Column) -> Column:
    """Null, empty, or longer than the stored column allows."""
    return blank(c) | (F.char_length(c) > MAX_TEXT)


def violations(columns: Sequence[str]) -> Column:
    """Names of the columns, in the given order, that break the stored-column rule."""
    flagged = [F.when(breaks_column_rule(F.col(c)), F.lit(c)) for c in columns]
    return F.array_compact(F.array(*flagged))


def credentials_valid(username: Column, password: Column) -> Column:
    """The login guard: both fields present and non-empty."""
    return ~(blank(username) | blank(password))


def favorite_request_valid(movie_name: Column, api_id: Column, user_id: Column) -> Column:
    """The add-favorite guard: title and id present, and a user id other than 0."""
    return ~(blank(movie_name) | blank(api_id) | F.coalesce(user_id == 0, F.lit(True)))


def favorites_items_bad(items: Column) -> Column:
    """True when any nested favorite has a title or id that breaks the column rule."""
    return F.coalesce(
        F.exists(items, lambda x: breaks_column_rule(x["movie_name"]) | breaks_column_rule(x["api_id"])),
        F.lit(False))


def strip_outer_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def identity_key(c: Column) -> Column:
    """A value with outer white space removed and letters lower-cased."""
    return F.lower(strip_outer_space(c))


# The Unicode White_Space characters, as a regular-expression class for SQL
# engines whose \s covers ASCII only (the same set ``strip_outer_space`` removes).
WHITE_SPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def identity_key_sql(column: str) -> str:
    """SQL text of :func:`identity_key` for a column, outer white space removed
    and letters lower-cased."""
    ws = WHITE_SPACE_CLASS
    return f"lower(regexp_replace({column}, '^{ws}+|{ws}+$', '', 'g'))"
