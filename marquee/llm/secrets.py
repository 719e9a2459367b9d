"""Credentials in texts: secrets, the accounts they belong to and the services they open.

Strong kinds (an assigned password or key, an access key id, a long hexadecimal
string) are reported wherever they stand. Weak kinds (a user name, an address of
a service, a long mixed token) are common in harmless text, so one is reported
only when the parts that complete a credential start within ``SCOPE`` characters
of it. The parts of a text are joined by their positions inside its own row: no
shuffle, and each part meets only the neighbors that its scope can hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import packed
from marquee.llm.spans import bind, find_spans

#: Characters between the starts of parts that may belong to one credential.
SCOPE = 200
MASK = "[secret]"
STRONG = ("assign", "access", "hex")
KINDS = (*STRONG, "user", "endpoint", "value")

_ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
           r"([A-Za-z0-9+/_.=-]+)")
_ACCESS = r"AKIA[A-Z0-9]{16,}+"
_HEX = r"[0-9a-f]{24,}+"
_USER = r"\b(?i:user(?:_?name)?|login|client_?id|account)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@._-]{3,}+"
_ENDPOINT = r"\b[a-z][a-z0-9+]{1,15}://[A-Za-z0-9][^\s\"'<>]*+"
_VALUE = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}+={0,2}"

#: What a text has for sure if it has a part of the kind that counts.
_NEEDS = {"assign": "[:=]", "user": "[:=]", "endpoint": "://", "value": "[:=]|AKIA"}

#: What a part of each kind is in a credential.
_ROLES = {"identifier": ("access", "user"), "secret": ("assign", "hex", "value"), "endpoint": ("endpoint",)}
#: The parts that a weak part needs near it: one of each group.
_COMPLETED_BY = {"user": [("secret",)], "endpoint": [("identifier",), ("secret",)],
                 "value": [("identifier", "endpoint")]}
#: A part is nine characters long at least ("login=abc", "ab://cdef") or rarely less, and
#: parts of a kind don't overlap, so a scope holds no more parts than this on either side.
_NEIGHBORS = len(KINDS) * (SCOPE // 5 + 1)


def _kind(text: Column, kind: str, pattern: str, holds=None) -> Column:
    spans = find_spans(text, pattern, _NEEDS.get(kind))
    spans = F.filter(spans, lambda s: holds(s["found"])) if holds else spans
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"),
        F.lit(kind).alias("kind")))


def _mixed(found: Column) -> Column:
    return found.rlike("[a-z]") & found.rlike("[A-Z]") & found.rlike("[0-9]")


def _linked(parts: Column) -> Column:
    """The strong parts, and the weak ones whose complement starts within the scope."""
    def near(part: Column, around: Column, roles: tuple[str, ...]) -> Column:
        kinds = [kind for role in roles for kind in _ROLES[role]]
        return F.exists(around, lambda other: other["kind"].isin(*kinds)
                        & (F.abs(other["start"] - part["start"]) <= SCOPE))

    def reported(part: Column, i: Column) -> Column:
        around = F.slice(parts, F.greatest(i - _NEIGHBORS, F.lit(0)) + 1, 2 * _NEIGHBORS + 1)
        said = part["kind"].isin(*STRONG)
        for kind, groups in _COMPLETED_BY.items():
            complete = F.lit(True)
            for roles in groups:
                complete = complete & near(part, around, roles)
            said = said | ((part["kind"] == kind) & complete)
        return said

    return F.filter(parts, reported)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: start, rank, end and kind of each, by start and then kind.

    Positions count characters, ends are exclusive, and spans of different kinds
    may overlap. Null and empty texts have none. A column named ``secrets`` is replaced.
    """
    text = F.col("text")
    value = F.regexp_extract
    parts = F.concat(
        _kind(text, "assign", _ASSIGN, lambda found: F.length(value(found, _ASSIGN, 1)) >= 6),
        _kind(text, "access", _ACCESS), _kind(text, "hex", _HEX), _kind(text, "user", _USER),
        _kind(text, "endpoint", _ENDPOINT), _kind(text, "value", _VALUE, _mixed))
    return docs.withColumn("secrets", bind(F.array_sort(parts), _linked))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret span of the texts replaced by ``MASK``, overlapping ones by one.

    Null and empty texts stay as they are. The time grows with the length of a
    text and its number of secrets, not with their product.
    """
    text = F.col("text")
    starts, ends = F.col("secrets.start"), F.col("secrets.end")
    # A text stays between the i-th smallest end and the start after the i-th where the two are in this order.
    stays = F.filter(F.arrays_zip(F.concat(F.array(F.lit(0)), F.array_sort(ends)).alias("from"),
                                  F.concat(starts, F.array(F.length(text))).alias("to")),
                     lambda gap: gap["from"] <= gap["to"])

    def pieces(wide: Column) -> Column:  # four bytes a character, so that each piece is found at once
        return F.transform(stays, lambda gap: F.decode(
            F.substring(wide, gap["from"] * 4 + 1, (gap["to"] - gap["from"]) * 4), "UTF-32"))

    masked = bind(F.encode(text, "UTF-32"), lambda wide: F.array_join(pieces(wide), MASK))
    text_now = F.when(F.size("secrets") > 0, masked).otherwise(text)
    return find_secrets(packed(docs, "text")).select(
        F.col("document").withField("text", text_now).alias("document")).select("document.*")
