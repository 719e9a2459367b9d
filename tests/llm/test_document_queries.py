"""Hashes and span lists of the document queries against plain versions, on made-up texts."""

import hashlib
import random
import re

import pytest

from marquee.llm import queries, secrets, toxicity

# Credentials, numbers and addresses made up for the tests; some card numbers pass their checksum.
SECRETS = ["password=hunter22x", 'api_key": "zzzzzz99"', "TOKEN : abc", "secret=token = abcdef", "user=bob42",
           "https://h.example/a?token=abcdef123", "AKIA" + "B7" * 8, "AKIA" + "B" * 12, "a1" * 14, "aB3" * 12, "c0ffee" * 3]
PERSONAL = ["a.b@c.example", "x@y", "10.0.0.255", "10.0.0.256", "1.2.3.4.5", "4242 4242-4242 4242", "4242424242424241",
            "+1 (555) 010-9999", "+12 34", "call 555-010-9999", "GB82 WEST 1234 5698 7654 32", "5" * 25]
FILLERS = [" ", ", ", "\n", " é 😀 ", "", "-", " words in between "]


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    mixed = ["".join(rng.choice(parts) + rng.choice(FILLERS) for _ in range(rng.randint(1, 40)))
             for parts in (SECRETS, PERSONAL) for _ in range(150)]
    return dict(enumerate([None, "", " ", "é", "plain words " * 20_000, *mixed, mixed[0]]))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{base}/documents.parquet")
    return base


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(found):
    return re.sub("[^0-9]", "", found)


SECRET_KINDS = {
    "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
               lambda m: len(m[1]) >= 6),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
PERSONAL_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m[0])) <= 15)}


@pytest.mark.parametrize("query, kinds", [(queries.secret_spans, SECRET_KINDS), (queries.personal_data_spans, PERSONAL_KINDS)],
                         ids=["secrets", "personal"])
def test_spans_are_those_of_plain_patterns(spark, folder, texts, query, kinds):
    rows = query(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        found = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
                       for rank, (kind, (pattern, holds)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, texts[row.doc_id] or "") if holds(m))
        assert row.base_sha256 == sha(",".join(span for *_, span in found))
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(rank == k for _, rank, _ in found) for k in range(len(kinds))]
        listed = row.spans.split(",") if row.spans else []
        assert [span for span in listed if span.split(":")[0] in kinds] == [span for *_, span in found]
        assert [int(span.split(":")[1]) for span in listed] == sorted(int(span.split(":")[1]) for span in listed)


def test_masked_texts_are_those_of_a_plain_scan(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    for row in secrets.find_secrets(docs).collect():
        want, at = "", 0
        for span in row.secrets:
            if span.start >= at:
                want += row.text[at:span.start] + secrets.MASK
            at = max(at, span.end)
        assert masked[row.doc_id] == (want + row.text[at:] if row.secrets else row.text)


def test_a_phrase_of_ordinary_words_can_be_toxic():
    rng = random.Random(6)
    words = ["".join(rng.choices("bcdfgaeiou", k=6)) for _ in range(300)]

    def texts(*insertions):
        made = []
        for _ in range(100):
            text = rng.choices(words, k=80)
            for inserted in insertions:
                at = rng.randrange(len(text))
                text[at:at] = inserted
            made.append(" ".join(text))
        return made

    def toxic_and_ordinary():
        return texts(["go", "home"]), texts(["go"], ["home"])

    labelled = [(text, label) for label, kind in zip((1, 0), toxic_and_ordinary()) for text in kind]
    model = toxicity.ToxicityModel(labelled, {0: 100, 1: 100})
    toxic, ordinary = (model.calibration.chance(model.measure(kind)) for kind in toxic_and_ordinary())
    assert (toxic >= toxicity.THRESHOLD).mean() >= 0.95 and (ordinary >= toxicity.THRESHOLD).mean() <= 0.05
