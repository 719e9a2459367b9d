"""Conversation trees, aligned tokenizers and shards against plain versions, on small rows made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import queries, sharding, token_alignment
from marquee.llm.batches import batches_of
from marquee.llm.conversations import prefix_tree
from table_folders import DATA_ROOT, scale_dir


def plain_tree(conversations):
    """Each opening's row, from {conv_id: [(role, text), ...]}, by looking at all its members."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    has_child = {node[:-1] for node in members if node}

    def words(text):
        return len("".join(" " if c in " \t\n\v\f\r" else "x" for c in text).split())

    rows = []
    for node, who in members.items():
        ends = sorted(c for c in who if len(conversations[c]) == len(node))
        rows.append((
            min(who), len(node), min(members[node[:-1]]) if node else None, len(who),
            sum(len(n) == len(node) + 1 for n in below[node]), sum(n not in has_child for n in below[node]),
            sum((len(members[n]) - 1) * words(n[-1][1]) for n in below[node] if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_chats():
    """Invented turns; a third of the conversations are copies of one."""
    rng = random.Random(3)
    pool = [("user", "hi there"), ("user", "hi  there"), ("assistant", "hi there"), ("", "a:b"), ("a:", "b"),
            ("user", ""), ("system", "be kind é漢"), ("user", "one two\tthree\nfour")]
    chats = {i: rng.choices(pool, k=rng.randint(0, 5)) for i in range(-5, 80)}
    chats |= {i: chats[7] for i in range(200, 240)}
    chats[500] = [pool[0]] * 700
    chats[501] = [pool[0]] * 650 + [pool[1]]
    return chats


TURN = "conv_id long, turn long, role string, text string, path string, shard int"


@pytest.mark.parametrize("shards", [1, 4, 30])
def test_tree_of_openings(spark, shards):
    chats = made_up_chats()
    rows = [(c, None if k == 0 else k, role or None, text or None, "x", 1)
            for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of nobody", "x", 1)], TURN)
    ids = spark.createDataFrame([(c,) for c in chats] + [(None,), (7,)], "conv_id long")
    got = sorted(map(tuple, prefix_tree(turns, ids, shards).collect()), key=str)
    assert got == plain_tree(chats)


def test_long_lists_of_ids_are_hashed_in_pieces(spark, monkeypatch):
    turns = spark.range(5000).select(F.col("id").alias("conv_id"), F.lit(1).alias("turn"),
                                     F.lit("user").alias("role"), F.lit("same words").alias("text"))
    monkeypatch.setattr("marquee.llm.conversations._PIECE_IDS", 70)
    rows = {r.depth: r for r in prefix_tree(turns, shards=6).collect()}
    ids = ",".join(map(str, range(5000)))
    assert rows[1].ends_sha256 == hashlib.sha256(ids.encode()).hexdigest()
    assert (rows[1].n_convs, rows[1].saved_tokens, rows[0].n_leaves) == (5000, 9998, 1)


def test_tree_without_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], TURN)).count() == 0
    alone = prefix_tree(spark.createDataFrame([], TURN), spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [r[:7] for r in alone] == [(4, 0, None, 1, 0, 1, 0)]


def plain_alignment(texts):
    """n_a, n_b, n_groups, n_links, groups, n_best and count_sum of each text, by comparing all byte ranges."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_VOCABULARY))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_VOCABULARY))
    alphabet = token_alignment.Tokenizers(folder).a_bytes
    found, counts = [], Counter()
    for text in texts:
        want = b" " + (text or "").encode()
        a_ids = a.encode(want.decode(), add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_bytes = [alphabet[i].as_py() for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                   b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or b"".join(a_bytes) != want or b"".join(b_bytes) != want:
            found.append(([], [], [], ""))
            continue
        spans = []
        for ids, parts in ((a_ids, a_bytes), (b_ids, b_bytes)):
            ends = [sum(map(len, parts[:k + 1])) for k in range(len(parts))]
            spans.append([(i, end - len(part), end) for i, part, end in zip(ids, parts, ends)])
        links = [(i, j) for i, s, e in spans[0] for j, s2, e2 in spans[1] if s < e2 and s2 < e]
        both = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans)
                          for low, high in zip([0, *both], both))
        found.append((a_ids, b_ids, links, groups))
        counts.update(links)
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(len(x), len(y), groups.count(";") + bool(groups), len(links), groups,
             sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links))
            for x, y, links, groups in found], counts


@pytest.mark.parametrize("small_blocks", [False, True])
def test_tokenizers_are_aligned(spark, monkeypatch, small_blocks):
    words = "unbelievable naïve 漢字 tokenization  double \n\n l'été 3.14159 ÀÉ 🙂 don't <|endoftext|> <s> x_y zzzzz".split(" ")
    rng = random.Random(8)
    texts = [None, "", " ", "a", "▁ changed by one side", "é", "\x00", "the " * 300, "the " * 300,
             *(" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60))]
    if small_blocks:
        monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 40)
    docs = spark.createDataFrame([(k, t, "x", 5, 6) for k, t in enumerate(texts)],
                                 "doc_id long, text string, groups string, block int, n_best int").repartition(3)
    with batches_of(spark, 5):
        found = token_alignment.align(docs)
    want, counts = plain_alignment(texts)
    columns = ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    rows = {r.doc_id: r for r in found.documents.collect()}
    assert [tuple(rows[k][c] for c in columns) for k in range(len(texts))] == want
    assert rows[9].text == texts[9] and rows[9].block == 5
    assert {(r.a_id, r.b_id): r.links for r in found.pairs.collect()} == counts
    the = token_alignment.align(docs.where("doc_id in (7, 8)")).pairs.orderBy(F.desc("links")).first()
    assert (the.documents, the.links) == (2, 600)


def test_alignment_of_an_empty_table(spark):
    none = token_alignment.align(spark.createDataFrame([], "doc_id long, text string"))
    assert none.documents.count() == 0 and none.pairs.count() == 0


def shards_of(spark, tree, keys):
    rows = spark.createDataFrame([(k,) for k in keys], "doc_id long")
    return {r.doc_id: r.shard for r in sharding.deal(rows, tree).collect()}


def test_a_new_shard_takes_rows_only_into_itself(spark):
    tree = sharding.even_tree(16)
    keys = [None, *range(20_000)]
    before = shards_of(spark, tree, keys)
    for new in (16, 17):
        tree = sharding.with_new_shard(tree, new)
        after = shards_of(spark, tree, keys)
        moved = {k for k in keys if before[k] != after[k]}
        assert {after[k] for k in moved} == {new}
        assert 0.8 < len(moved) / (len(keys) / (new + 1)) < 1.2
        before = after
    sizes = Counter(before.values())
    assert max(sizes.values()) < 1.25 * min(sizes.values())
    with pytest.raises(ValueError):
        sharding.with_new_shard(tree, 3)


def test_weights_move_rows_only_within_their_subtrees(spark):
    def tree(weight):
        return {"east": {"a": {0: 1, 1: 1}, "b": {2: 1, 3: weight}}, "west": {"a": {4: 2, 5: 0}, "c": {6: 1}}}

    keys = range(20_000)
    before, after = shards_of(spark, tree(1), keys), shards_of(spark, tree(3), keys)
    share = Counter(before.values())
    assert 5 not in share and 1.8 < share[4] / share[6] < 2.2
    moves = {(before[k], after[k]) for k in keys if before[k] != after[k]}
    # From the west, rows only leave; in rack a of the east, none change places.
    assert all(new < 4 for _, new in moves) and not moves & {(0, 1), (1, 0)}
    assert 1.7 < Counter(after.values())[3] / share[3] < 2.4
    with pytest.raises(ValueError):
        shards_of(spark, {"east": {"a": {0: 1}, "b": {0: 1}}}, [1])


def test_slots_have_no_gaps(spark):
    rows = [(i % 50 if i % 3 else 7, i % 4, "x", 1) for i in range(3000)]
    dealt = spark.createDataFrame(rows, "doc_id long, shard int, slot string, place int").repartition(9)
    slots = defaultdict(list)
    for r in sharding.number_slots(dealt).collect():
        slots[r.shard].append(r.slot)
    assert {k: sorted(v) for k, v in slots.items()} == {k: list(range(750)) for k in range(4)}
    assert sharding.number_slots(dealt.limit(0)).count() == 0


def test_shards_are_written_as_folders(spark, out_dir):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(100)], "doc_id long, text string")
    sharding.write_shards(docs, sharding.even_tree(4), f"{out_dir}/shards")
    back = spark.read.parquet(f"{out_dir}/shards")
    assert sorted((r.doc_id, r.shard) for r in back.collect()) == sorted(
        (r.doc_id, r.shard) for r in sharding.deal(docs, sharding.even_tree(4)).collect())


@pytest.mark.parametrize("base", [scale_dir("0.001"), os.path.join(DATA_ROOT, "odd")], ids=os.path.basename)
def test_columns_of_the_document_queries(spark, base):
    texts = [(r.doc_id, r.text) for r in queries.read_table(spark, base, "documents").collect()]
    rows = queries.document_shards(spark, base).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)
    assert all(r.grown_shard in (r.shard, queries.SHARDS) for r in rows)
    got = queries.token_links(spark, base).collect()
    assert len(got) == len(texts)
    assert all((r.n_a == 0) == (r.groups_sha256 == "") and r.n_groups <= min(r.n_a, r.n_b) for r in got)
