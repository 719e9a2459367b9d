"""Positions of pattern matches in texts, with SQL functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Matches whose positions are summed up in one go; longer lists are cut into such blocks.
_BLOCK = 256
_SPANS = "array<struct<start:int,end:int,found:string,before:string,after:string>>"
#: Characters of context kept on each side of a match.
CONTEXT = 40


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def find_spans(text: Column, pattern: str, needs: str | None = None) -> Column:
    """The leftmost, non-overlapping matches of a Java pattern that never matches nothing.

    Each has its start and end in characters, what was found, and what stands
    right before and after it up to the next match. The text between matches
    gives their positions, so the work grows with the text and not with the
    number of matches times its length. A null text has none. ``needs`` is a simpler
    pattern that every text with a match has, to pass over the others quickly.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.struct(
        F.length(gap).alias("size"), F.substring(gap, -CONTEXT, CONTEXT).alias("before"),
        F.substring(gap, 1, CONTEXT).alias("after")))
    none = F.array().cast(_SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, part: Column) -> Column:
        first = state["at"] + part["gap"]["size"]
        last = first + F.length(part["found"])
        span = F.struct(first.alias("start"), last.alias("end"), part["found"].alias("found"),
                        part["gap"]["before"].alias("before"), part["next"]["after"].alias("after"))
        return F.struct(last.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), none.alias("spans"))
        return bind(F.aggregate(block, begin, step), lambda inner: F.struct(
            inner["at"].alias("at"), F.array_append(state["blocks"], inner["spans"]).alias("blocks")))

    def located(parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(_BLOCK)),
                             lambda i: F.slice(parts, i, _BLOCK))
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("blocks"))
        return F.flatten(F.aggregate(blocks, begin, add_block)["blocks"])

    parts = bind(gaps, lambda g: F.filter(
        F.arrays_zip(found.alias("found"), g.alias("gap"), F.slice(g, 2, F.size(g)).alias("next")),
        lambda part: part["found"].isNotNull()))
    likely = text.rlike(pattern) if needs is None else text.rlike(needs) & text.rlike(pattern)
    return F.when(likely, bind(parts, located)).otherwise(none)
