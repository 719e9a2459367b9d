"""Rendering export records as tab-separated lines.

A record is an array of strings. It is rendered by joining its elements with a
tab, writing a null element as ``None``, and quoting nothing. Comparing a record
with the header ignores letter case (Unicode default lower-casing).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIMITER = "\t"
NULL_TEXT = "None"


def render_line(fields: Column) -> Column:
    """Elements joined by one tab, null as ``None``, nothing escaped or trimmed."""
    return F.array_join(fields, DELIMITER, NULL_TEXT)


def normalize_fields(fields: Column) -> Column:
    """Each element lower-cased, null as ``none``; untrimmed."""
    return F.transform(fields, lambda x: F.lower(F.coalesce(x, F.lit(NULL_TEXT))))


def matches_header(fields: Column, header: Column) -> Column:
    """Same length and equal element by element after lower-casing.

    ``header`` may be null (no header known), in which case nothing matches.
    """
    return F.coalesce(normalize_fields(fields) == normalize_fields(header), F.lit(False))


def is_empty_record(fields: Column) -> Column:
    """A record without elements. ``[""]`` is not empty."""
    return F.coalesce(F.size(fields) == 0, F.lit(True))


def quote_value(c: Column) -> Column:
    """Minimal quoting for a delimited value: quote when it holds a tab, a double
    quote, a carriage return or a newline, doubling inner quotes; null as empty."""
    needs = c.rlike('[\t"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(c), F.lit(""))
