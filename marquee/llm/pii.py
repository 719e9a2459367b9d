"""Personal data in texts: addresses, card and phone numbers, bank accounts.

Patterns propose spans, checksums confirm them (Luhn for cards, mod 97 for bank
accounts), and words nearby raise the score of a span that its form alone
leaves in doubt. All of it is SQL functions on a document's own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.spans import bind, find_spans

#: Spans of a lower score are not reported.
THRESHOLD = 0.6
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")

# A match starts where a run of its characters starts or the last match ended;
# saying so spares the search from trying every place within a long run.
_EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_IBAN = r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?\b"
_LOCAL_PHONE = r"(?<![0-9+-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])"

#: What a text has for sure if it has a match.
_NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "local_phone": r"[0-9]{3}[\x20.-][0-9]{4}"}

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: How sure each form is by itself, and the words nearby that make it surer.
_FORM = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.4}
_CONTEXT = {"email": "mail|contact|write", "ip": r"\bip\b|address|host|server", "card": "card|visa|credit|pay",
            "phone": "phone|call|tel|mobile|fax", "iban": "iban|account|bank|transfer",
            "local_phone": "phone|call|tel|mobile|fax"}
_NEAR = 0.3


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    def term(digit: Column, place: Column) -> Column:
        value = digit.cast("int")
        doubled = value * 2
        return F.when(place % 2 == 1, doubled - F.when(doubled > 9, 9).otherwise(0)).otherwise(value)

    terms = F.transform(F.split(F.reverse(digits), "(?!$)", -1), term)
    return F.aggregate(terms, F.lit(0), lambda total, x: total + x) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number in international form passes its mod 97 check."""
    plain = F.regexp_replace(account, r"\x20", "")
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))

    def step(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.split(moved, "(?!$)", -1), F.lit(0), step) == 1


def _kind(text: Column, kind: str, pattern: str, holds: Column | None = None) -> Column:
    spans = find_spans(text, pattern, _NEEDS.get(kind))
    spans = F.filter(spans, lambda s: holds(s["found"])) if holds else spans

    def scored(span: Column) -> Column:
        near = F.lower(F.concat_ws(" ", span["before"], span["after"])).rlike(_CONTEXT[kind])
        score = F.least(F.lit(1.0), F.lit(_FORM[kind]) + F.when(near, _NEAR).otherwise(0.0))
        return F.struct(span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                        span["end"].alias("end"), F.lit(kind).alias("kind"), score.alias("score"))

    return F.filter(F.transform(spans, scored), lambda s: s["score"] >= THRESHOLD)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal``: start, rank, end, kind and score of each span, by start, then kind.

    Positions count characters, ends are exclusive, and spans of different kinds
    may overlap. Null and empty texts have none. A column named ``personal`` is replaced.
    """
    text = F.col("text")
    length = lambda found: F.length(_digits(found))
    return docs.withColumn("personal", F.array_sort(F.concat(
        _kind(text, "email", _EMAIL),
        _kind(text, "ip", _IP, lambda found: found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        _kind(text, "card", _CARD, lambda found: F.when(length(found) <= 19, luhn_valid(_digits(found)))
              .otherwise(False)),
        _kind(text, "phone", _PHONE, lambda found: length(found).between(10, 15)),
        _kind(text, "iban", _IBAN, mod97_valid),
        _kind(text, "local_phone", _LOCAL_PHONE))))
