"""Corpus operators against plain versions of themselves, on small rows made up for the tests."""

import functools
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from marquee.llm import (byte_bpe, decontamination, katz, language_id, pii, quality, queries, secrets, simhash, topk,
                         toxicity)
from marquee.llm.components import find_components
from marquee.llm.samples import labelled_texts

DOCUMENT = "doc_id long, text string, lang string, score string, secrets int, fingerprint string, hit_words int"
PROSE = "the quick brown fox jumps over the lazy dog while seven wizards watch from a quiet hill at noon".split()


def documents(spark, texts):
    """Documents with extra columns that carry the names of results."""
    return spark.createDataFrame([(i, t, "en", "s", 1, "f", 2) for i, t in texts], DOCUMENT)


def lower(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    prose = [" ".join(rng.choices(PROSE, k=rng.randint(1, 60))) for _ in range(40)]
    return [(None, "no id"), (1, None), (2, ""), (3, " \n\t"), (4, "é漢字 ÀB"), (5, prose[0]), (5, prose[0]),
            (6, "word " * 30_000), *enumerate(prose, 10)]


def test_leaks_are_those_of_a_plain_scan(spark, odd_texts):
    passage = " ".join(PROSE)
    docs = [*odd_texts, (90, f"before, {passage.upper()}! after"), (91, "see: lazy-dog"), (92, " ".join(PROSE[:9]))]
    items = [(1, passage), (2, "lazy dog"), (2, "LAZY dog"), (3, None), (4, "..."), (None, "seven wizards watch")]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = {}
    for item, text in items:
        words = split(lower(text or ""))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    want = []
    for i, text in docs:
        words, hit, owners = split(lower(text or "")), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    owners |= found
        want.append((i, len(words), sorted(hit), sorted(owners, key=str)))
    table = spark.createDataFrame(items, "item_id long, text string")
    for per_pass in (1000, 3):
        rows = decontamination.find_leaks(documents(spark, docs), table, windows_per_pass=per_pass).collect()
        got = [(r.doc_id, r.n_words, sorted(r.hit_words), sorted(r.leaked_items, key=str)) for r in rows]
        assert sorted(got, key=str) == sorted(want, key=str)
    kept = decontamination.remove_leaks(documents(spark, docs), table)
    assert kept.count() == sum(not hit for _, _, hit, _ in want) and kept.columns == documents(spark, []).columns
    cut = {r.doc_id: r for r in decontamination.remove_leaks(documents(spark, docs), table, False).collect()}
    assert cut[90].text == "before, ! after" and cut[91].text == "see: " and cut[90].hit_words == 2


def test_secrets(spark, odd_texts):
    # All credentials here are made up.
    key, long_value = "AKIA" + "Q7" * 8, "Zx9" * 12
    texts = [*odd_texts, (90, f'é token = "abcdef" {key}'), (91, "secret=token = abcdef"), (92, "a" * 24 + " " + "b" * 23),
             (93, f"lone {long_value} in prose: yes"), (94, f"user: bob42 at https://db.example {long_value}")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets]
             for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert found[90] == [("assign", 2, 17), ("access", 19, 39)]
    assert found[91] == [] and found[92] == [("hex", 0, 24)] and found[93] == []
    assert [kind for kind, *_ in found[94]] == ["user", "endpoint", "value"]
    assert not any(found[i] for i, _ in odd_texts)
    masked = {r.doc_id: r for r in secrets.mask_secrets(documents(spark, texts)).collect()}
    assert masked[90].text == 'é [secret]" [secret]' and masked[90].secrets == 1 and masked[1].text is None


def test_personal_data(spark, odd_texts):
    # Numbers and addresses made up for the test; the card and the account pass their checksums.
    texts = [*odd_texts, (90, "mail a.b@c.example, ip 10.0.0.255 not 10.0.0.256"), (91, "4242 4242-4242 4242 4242424242424241"),
             (92, "+1 (555) 010-9999"), (93, "GB82 WEST 1234 5698 7654 32"), (94, "GB83 WEST 1234 5698 7654 32"),
             (95, "call 555-010-9999"), (96, "part 555-010-9999"), (97, "9" * 50_000)]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal]
             for r in pii.find_personal_data(documents(spark, texts)).collect()}
    assert found[90] == [("email", 5, 18), ("ip", 23, 33)]
    assert found[91] == []  # one run of 32 digits
    assert found[92] == [("phone", 0, 17)] and found[93] == [("iban", 0, 27)] and found[94] == []
    assert found[95] == [("local_phone", 5, 17)] and found[96] == [] and found[97] == []


def test_tokens_are_those_of_the_public_library(spark, odd_texts):
    ranks = byte_bpe.read_ranks()
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    signs = ["a", "Zb", "é", " ", "\n", "漢", "1", "²", "'s", "!", "the", "　", "\x1c"]
    texts = [*odd_texts, *((i, "".join(rng.choices(signs, k=50))) for i in range(100, 300))]
    docs = documents(spark, texts)
    encoded = byte_bpe.encode(docs)
    assert sorted((str(r.doc_id), r.token_ids) for r in encoded.collect()) == sorted(
        (str(i), plain.encode_ordinary(t or "")) for i, t in texts)
    assert sorted((str(r.doc_id), r.text) for r in byte_bpe.decode(encoded).collect()) == sorted(
        (str(i), t or "") for i, t in texts)
    for row in byte_bpe.round_trip(docs, keep=["doc_id", "text"]).collect():
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_near_copies_are_linked_like_all_pairs(spark, odd_texts):
    rng = random.Random(2)
    base = rng.choices([f"w{k}" for k in range(500)], k=300)
    copies = [(i, " ".join([*base[:i % 60], f"x{i}", *base[i % 60 + 1:]])) for i in range(100, 160)]
    texts = [*odd_texts, *copies]
    prints = []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in group}
    want = sorted((str(i), p, least[g]) for (i, _), p, g in zip(texts, prints, group))
    for bucket in (20_000, 5):
        rows = simhash.group_copies(documents(spark, texts), bucket=bucket).collect()
        assert sorted((str(r.doc_id), r.fingerprint % 2**64, r.component_id) for r in rows) == want
    kept = simhash.drop_copies(documents(spark, texts)).collect()
    assert len(kept) == len(set(group)) and all(r.fingerprint == "f" for r in kept)


def test_a_node_between_two_stars_joins_them(spark):
    chain = spark.createDataFrame([(1, 4), (4, 3), (3, 5), (5, 2)], "a long, b long")
    assert sorted(map(tuple, find_components(chain).collect())) == [(node, 1) for node in range(1, 6)]


def test_best_matches_are_exact(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=12).round(2).tolist()) for i in range(300)]
    vectors += [(300, None), (301, [1.0, None]), (302, [float("nan")] * 12), (303, []), (304, vectors[7][1]), (400, [0.0] * 12)]
    vectors += [(305, [20_000.0] * 12), (306, [-3e5] + [0.5] * 11), (500, [1e6, -2.0]), (600, [])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    whole = {i: np.floor(1024 * np.array(v + [0.0] * (12 - len(v)), np.float32).astype(float)).astype(int)
             for i, v in vectors if v is not None and None not in v and np.isfinite(v).all()}
    want = []
    for q in (i for i in whole if i % 100 == 0):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)]
    got = topk.top_matches(table, table.where("vec_id % 100 = 0"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    huge = spark.createDataFrame([(0, [3e38]), (1, [-3e38]), (2, [1.0])], "vec_id long, embedding array<float>")
    scores = [r.score for r in topk.top_matches(huge, huge.where("vec_id = 0")).orderBy("rank").collect()]
    assert scores == [2**63 - 1, 1 - 2**63]


def test_copied_queries_stay_out_of_the_driver(spark):
    rows = spark.createDataFrame([(0, 1, [1], b"ab")], topk._PACKED)
    met = topk._meetings(rows, rows, 1)
    assert met.count() == 1
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()


def plain_backoff(texts, training):
    """(known tokens, base score, score) of each text by a pair model in plain Python, and its chance function."""
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", lower(t or "")), None] for t in texts]
    words = Counter(w for s, t in zip(split, training) if t for w in s)
    pairs = Counter(p for s, t in zip(split, training) if t for p in zip([None, *s], s))
    total = sum(words.values())

    def worth_of(counts):
        low = katz.discounted([sum(n == r for n in counts.values()) for r in range(1, katz.DISCOUNTED + 2)])
        return lambda n: low[n] if n <= katz.DISCOUNTED else n - katz.LEAST

    word_worth, pair_worth = worth_of(words), worth_of(pairs)
    new = sum(n - word_worth(n) for n in words.values())
    followers = {}
    for u, v in pairs:
        followers.setdefault(u, []).append(v)

    def single(v):
        return (word_worth(words[v]) if words[v] else new) / total

    @functools.cache
    def weight(u):
        freed = sum(pairs[u, v] - pair_worth(pairs[u, v]) for v in followers[u])
        return freed / words[u] / (1 - sum(map(single, followers[u])))

    def chance(u, v):
        if pairs[u, v]:
            return pair_worth(pairs[u, v]) / words[u]
        return single(v) * (weight(u) if words[u] else 1)

    base = total + 0.1 * (len(words) + 1)
    rows = [(len(s), sum(words[w] > 0 for w in s), sum(math.log10((words[w] + 0.1) / base) for w in s),
             sum(math.log10(chance(u, v)) for u, v in zip([None, *s], s))) for s in split]
    return rows, chance, words


@pytest.mark.parametrize("word_share, pair_share, bucket", [(0, 0, 1000), (2e-4, 1e-3, 500), (2, 2, 5000)])
def test_backoff_model_is_that_of_plain_counts(spark, odd_texts, word_share, pair_share, bucket):
    rng = random.Random(8)
    rare = [" ".join(rng.choice(PROSE) + str(int(rng.paretovariate(0.7))) for _ in range(40)) for _ in range(60)]
    texts = [*odd_texts, *enumerate(rare, 100), (201, "only here " * 50), (205, "dog fox " * 50)]
    held_out = [i is not None and i % 4 == 1 for i, _ in texts]
    want, chance, words = plain_backoff([t for _, t in texts], [not h for h in held_out])
    found = katz.score(documents(spark, texts), F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True)),
                       word_share, pair_share, bucket).collect()
    assert {r.train_tokens for r in found} == {sum(words.values())}
    got = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.base_score, r.score) for r in found)
    for row, plain in zip(got, sorted((str(i), *w) for (i, _), w in zip(texts, want)), strict=True):
        assert row[:3] == plain[:3] and row[3:] == pytest.approx(plain[3:])
    for context in (None, "dog", "word"):
        assert sum(chance(context, w) for w in [*words, "never seen"]) == pytest.approx(1)



def test_classifiers_on_held_out_documents(spark, medium):
    labels = queries.read_table(spark, medium, "labels")
    docs = queries.read_table(spark, medium, "documents").select("doc_id", "lang")
    named = queries.languages(spark, medium).where("held_out").join(docs, "doc_id")
    assert named.where("lang = lang_pred").count() >= 0.97 * named.count()
    good = queries.quality_scores(spark, medium).where("held_out").join(labels, "doc_id")
    assert good.where("predicted = quality").count() >= 0.9 * good.count()
    toxic = queries.toxicity_scores(spark, medium).where("held_out").join(labels, "doc_id")
    assert toxic.where("predicted = 1 and toxic = 0").count() <= 0.02 * toxic.count()
    assert toxic.where("predicted = 1 and toxic = 1").count() >= 0.6 * toxic.where("toxic = 1").count()


def test_repeated_ids_and_empty_texts_take_no_place_in_a_sample(spark):
    docs = documents(spark, [(1, "a"), (2, "b"), (3, "c"), *((i, "" if i % 2 else None) for i in range(10, 60))])
    labels = spark.createDataFrame([*[(1, 0)] * 50, (2, 0), (3, 0), *((i, 0) for i in range(10, 60))],
                                   "doc_id long, label int")
    assert labelled_texts(docs, labels, 3) == [("a", 0), ("b", 0), ("c", 0)]


def test_quality_is_learned_from_all_parts_of_a_text():
    rng = random.Random(4)
    noise = ["".join(rng.choices("bcdfgklmnprst", k=6)) for _ in PROSE]

    def texts(words):
        return [" ".join(rng.choices(PROSE, k=120) + rng.choices(words, k=200)) for _ in range(60)]

    model = quality.QualityModel([(t, k) for k, words in ((1, PROSE), (0, noise)) for t in texts(words)], {0: 60, 1: 60})
    assert model.measure(texts(PROSE)).min() > model.measure(texts(noise)).max()


def test_texts_unlike_the_sample_keep_their_place(spark, medium):
    model = language_id.learn_languages(queries.read_table(spark, medium, "documents"))
    code = "for(i=0;i<N;++i){a[i]^=(b[i]<<3)|0x7F;} if(!p->q[k]){*r=~z&1;}"
    docs = documents(spark, [(1, code), (2, "Zażółć gęślą jaźń, pchnąć w tę łódź jeża"), (3, "12 + 34"), (4, None)])
    assert sorted(r.doc_id for r in language_id.keep_identified(docs, model).collect()) == [1, 2]


def test_empty_tables(spark, odd_texts):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, label int")
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    odd = documents(spark, odd_texts)
    assert decontamination.remove_leaks(none, items).count() == 0
    assert decontamination.remove_leaks(odd, items).count() == len(odd_texts)
    assert simhash.drop_copies(none).count() == 0
    assert topk.top_matches(vectors, vectors).count() == 0
    assert katz.score(odd, F.lit(False)).count() == len(odd_texts)
    assert katz.score(none, F.lit(True)).count() == 0
    for learn, score in ((toxicity.learn_toxicity, toxicity.score_toxicity), (quality.learn_quality, quality.score_quality)):
        assert score(odd, learn(none, labels)).where(F.col("score").between(0, 1)).count() == len(odd_texts)
    unknown = language_id.identify(odd, language_id.learn_languages(none))
    assert unknown.where("lang_pred = 'und' and score = 0").count() == len(odd_texts)
