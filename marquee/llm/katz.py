"""A Katz backoff language model over a whole corpus: every word and every pair of words counts.

A text's chance is the product of its tokens' chances, each given the token
before it (an END comes before the first and after the last). A pair seen in
training has its count, discounted after Good and Turing, over its context's. What the
discounts free in a context goes to the words never seen there, by their own
chances, so that each context's chances sum to one.

Words and pairs that make up a fixed share of all tokens are so few that they travel
to every executor. All others are dealt into buckets, where a pair's
occurrences in all texts meet: there it is counted, and there it scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import small_batches, text_bytes
from marquee.llm.words import LOWER, NOT_SPACE, find_words, mixed
from marquee.session import cut_lineage, work_dir

#: From these shares of all tokens on, words and pairs are known to every task.
WORD_SHARE, PAIR_SHARE = 2.5e-7, 3e-6
#: Tokens that a bucket of the other pairs is made for.
BUCKET = 2_000_000
#: Counts up to this one are discounted after Good and Turing; every count gives up LEAST or more.
DISCOUNTED, LEAST = 5, 0.01
#: The token that ends each text, in the place of a word's hash.
END = np.uint64(0x5BD1E995)
#: Keys whose counts a task merges before it passes them on.
_MERGED = 4_000_000


class Tokens(NamedTuple):
    """Word hashes of all texts in a row, an END after each, and each text's start and size."""

    hash: np.ndarray
    start: np.ndarray
    size: np.ndarray


def tokens(texts: pa.Array) -> Tokens:
    data, offsets = text_bytes(texts)
    words = find_words(LOWER[data], offsets, NOT_SPACE)
    size = np.bincount(words.text, minlength=len(texts)) + 1
    stop = np.cumsum(size)
    out = np.full(int(stop[-1]) if len(stop) else 0, END)
    out[np.arange(len(words.text)) + words.text] = words.hash
    return Tokens(out, stop - size, size)


def discounted(seen: list[int]) -> np.ndarray:
    """What counts of 0 to DISCOUNTED are worth, by how many keys have counts of 1, 2, ... DISCOUNTED + 1.

    A count gives up LEAST alone where the corpus has no sound estimate.
    """
    worth = np.arange(DISCOUNTED + 1.0)
    large = (DISCOUNTED + 1) * seen[DISCOUNTED] / seen[0] if seen[0] else 1
    for r in range(1, DISCOUNTED + 1):
        part = 1.0
        if seen[r - 1] and large < 1:
            part = ((r + 1) * seen[r] / (r * seen[r - 1]) - large) / (1 - large)
        worth[r] = min(r * part, r - LEAST) if 0 < part < 1 else r - LEAST
    return worth


def _find(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted key, or -1."""
    if not len(sorted_keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == wanted, at, -1)


class Frequent(NamedTuple):
    """Keys in order, and how often each occurs in training texts, and in all."""

    keys: np.ndarray
    counts: np.ndarray
    everywhere: np.ndarray


class Vocabulary(NamedTuple):
    """The frequent words, and what holds for all: tokens and distinct words in training, and discounted counts.

    A word's id is its place among the frequent ones, or else a negative hash.
    """

    frequent: Frequent
    total: int
    kinds: int
    worth: np.ndarray
    freed: float

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        back, kinds = pd.factorize(hashes)
        place = _find(self.frequent.keys, kinds)
        return np.where(place >= 0, place, -1 - (kinds >> np.uint64(1)).view(np.int64))[back]

    def pairs(self, text: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's context and word, and a key for both, -1 if one isn't frequent."""
        word = self.ids(text.hash)
        context = np.concatenate((word[-1:], word[:-1]))  # the last token is an END, as is each before a start
        return context, word, np.where((context >= 0) & (word >= 0), context * len(self.frequent.keys) + word, -1)

    def chance(self, counts: np.ndarray) -> np.ndarray:
        """The chance of words with these counts, whatever comes before; all words never seen count as one."""
        worth = np.where(counts > DISCOUNTED, counts - LEAST, self.worth[np.minimum(counts, DISCOUNTED)])
        return np.where(counts > 0, worth, self.freed) / max(self.total, self.freed)

    def base_chance(self, counts: np.ndarray) -> np.ndarray:
        """log10 of single words' chances with 0.1 added to each count."""
        return np.log10((counts + 0.1) / (self.total + 0.1 * (self.kinds + 1)))


def _count(docs: DataFrame, keys_of: Callable[[Tokens], np.ndarray]) -> DataFrame:
    """key, n and everywhere: how often each key of a token (but -1) occurs in training texts, and in all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []

        def merged() -> pa.RecordBatch:
            keys, *counts = (np.concatenate(x) for x in zip(*parts))
            back, found = pd.factorize(keys)
            sums = [np.bincount(back, n, len(found)).astype(np.int64) for n in counts]
            parts.clear()
            return pa.RecordBatch.from_arrays([*map(pa.array, (found, *sums))], ["key", "n", "everywhere"])

        for batch in batches:
            text = tokens(batch.column("text"))
            keys = keys_of(text).view(np.int64)
            training = np.repeat(batch.column("training").to_numpy(zero_copy_only=False), text.size)
            back, found = pd.factorize(keys)
            parts.append((found, np.bincount(back, training, len(found)), np.bincount(back, minlength=len(found))))
            if sum(len(part[0]) for part in parts) > _MERGED:
                yield merged()
        if parts:
            yield merged()

    counted = small_batches(docs).select("text", "training").mapInArrow(run, "key long, n long, everywhere long")
    return counted.groupBy("key").agg(F.sum("n").alias("n"), F.sum("everywhere").alias("everywhere"))


def _frequent(counts: DataFrame, least: float, kind: type = np.int64) -> Frequent:
    """Keys that occur ``least`` times or more anywhere: at most all tokens / least of them."""
    table = counts.where((F.col("everywhere") >= least) & (F.col("key") != -1)).toArrow()
    keys = table["key"].to_numpy().view(kind)
    order = np.argsort(keys)
    return Frequent(keys[order], table["n"].to_numpy()[order], table["everywhere"].to_numpy()[order])


def learn_words(docs: DataFrame, share: float = WORD_SHARE) -> tuple[Vocabulary, int]:
    """The vocabulary of the texts where ``training`` holds, and the number of tokens in all texts."""
    words = cut_lineage(_count(docs, lambda text: text.hash))
    few = [F.count_if(F.col("n") == r) for r in range(1, DISCOUNTED + 2)]
    everywhere, total, kinds, *seen = words.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("everywhere", "n")),
                                                F.count_if(F.col("n") > 0), *few).first()
    worth = discounted(seen)
    freed = sum((r - worth[r]) * seen[r - 1] for r in range(1, DISCOUNTED + 1)) + LEAST * (kinds - sum(seen[:DISCOUNTED]))
    return Vocabulary(_frequent(words, share * everywhere, np.uint64), total, kinds, worth, freed or 1.0), everywhere


def _candidates(vocabulary: Vocabulary, text: Tokens, least: float) -> np.ndarray:
    """Each token's pair, or -1 if one of its words occurs less than ``least`` times anywhere."""
    context, word, key = vocabulary.pairs(text)
    often = np.append(vocabulary.frequent.everywhere >= least, False)
    return np.where((key >= 0) & often[np.maximum(context, -1)] & often[np.maximum(word, -1)], key, -1)


_LOW = [f"pairs_{r}" for r in range(1, DISCOUNTED + 1)]
_SUMS = ["n_known", "base_score", "score", *_LOW]
#: Sums of a document's tokens; its tokens that never followed a context; or, without a document, a
#: context's pairs that occur ``times`` times and the summed chances of their words.
_FACTS = ("document long, context long, times long, pairs long, chance double, n_known long, base_score double, "
          "score double, " + ", ".join(f"{name} long" for name in _LOW))


def _token_sums(vocabulary: Vocabulary, document: np.ndarray, words: np.ndarray, pairs: np.ndarray) -> pa.Table:
    """_SUMS for each document, from the counts of its tokens' words and pairs.

    A text's contexts are its own tokens, so each token takes its count as a
    context off. Pairs with low counts are counted alone, as their worth is known
    only after all pairs have been counted.
    """
    score = np.where(pairs > DISCOUNTED, np.log10(np.maximum(pairs - LEAST, 1)), 0.0) - np.log10(np.maximum(words, 1))
    score += np.where(pairs == 0, np.log10(vocabulary.chance(words)), 0.0)
    values = [(words > 0).astype(np.int64), vocabulary.base_chance(words), score,
              *((pairs == r).astype(np.int64) for r in range(1, DISCOUNTED + 1))]
    sums = pa.table([document, *values], ["document", *_SUMS]).group_by("document").aggregate([(c, "sum") for c in _SUMS])
    return sums.rename_columns([c.removesuffix("_sum") for c in sums.column_names])


def _documents(batch: pa.RecordBatch) -> np.ndarray:
    """A number for each document by its id and text, odd for those in training."""
    texts = pc.fill_null(batch.column("text"), "").to_pylist()
    names = [xxhash.xxh3_64_intdigest(t.encode(), xxhash.xxh3_64_intdigest(str(i)))
             for i, t in zip(batch.column("doc_id").to_pylist(), texts)]
    training = batch.column("training").to_numpy(zero_copy_only=False)
    return ((np.array(names, np.uint64) & ~np.uint64(1)) | training.astype(np.uint64)).view(np.int64)


def _deal(vocabulary: Broadcast, frequent: Broadcast, buckets: int):
    """For batches of documents: their tokens in pairs that aren't frequent, as lists for each bucket.

    All tokens of a word that isn't frequent go to one bucket. Where both words
    are frequent, ``word`` has the key of the pair, and there is no ``context``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = tokens(batch.column("text"))
            context, word, key = vocabulary.value.pairs(text)
            document = np.repeat(_documents(batch), text.size)
            known = _find(frequent.value.keys, key) >= 0
            for chosen, one in ((~known & (key >= 0), True), (key < 0, False)):
                u, v, owner = context[chosen], (key if one else word)[chosen], document[chosen]
                route = v if one else np.where(v < 0, v, u)
                bucket = (mixed(route.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                found, first = np.unique(bucket[order], return_index=True)
                ends = pa.array(np.append(first, len(order)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, x[order]) for x in (u, v, owner)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.nulls(len(found), lists[0].type) if one else lists[0], *lists[1:]],
                    ["bucket", "context", "word", "document"])

    return run


def _meet(shared: Broadcast) -> Callable[[pa.Table], pa.Table]:
    """For a bucket: _FACTS of its tokens."""
    schema = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.float64()) for f in _FACTS.split(", ")])

    def run(bucket: pa.Table) -> pa.Table:
        def flat(name: str, one: bool) -> np.ndarray:
            rows = bucket.filter((pc.is_null if one else pc.is_valid)(bucket["context"]))
            return pc.list_flatten(rows[name]).to_numpy()

        vocabulary = shared.value
        both, width = flat("word", True), max(1, len(vocabulary.frequent.keys))
        context = np.concatenate((both // width, flat("context", False)))
        word = np.concatenate((both % width, flat("word", False)))
        document = np.concatenate((flat("document", True), flat("document", False)))
        order = np.lexsort((context, word))
        context, word, document = context[order], word[order], document[order]
        training = document & 1
        new_word = np.append(True, word[1:] != word[:-1])
        new_pair = new_word | np.append(True, context[1:] != context[:-1])

        def totals(new: np.ndarray) -> np.ndarray:
            return np.add.reduceat(training, np.flatnonzero(new))[np.cumsum(new) - 1]

        pairs, words = totals(new_pair), totals(new_word)
        if len(vocabulary.frequent.keys):
            words = np.where(word >= 0, vocabulary.frequent.counts[np.maximum(word, 0)], words)
        unseen = pairs == 0
        first = new_pair & ~unseen
        facts = [_token_sums(vocabulary, document, words, pairs),
                 pa.table([document[unseen], context[unseen]], ["document", "context"])
                 .group_by(["document", "context"]).aggregate([([], "count_all")])
                 .rename_columns(["document", "context", "pairs"]),
                 _context_facts(vocabulary, context[first], words[first], pairs[first])]
        return pa.concat_tables(facts, promote_options="permissive").select(
            [c for c in schema.names]).cast(schema)

    return run


def _context_facts(vocabulary: Vocabulary, context: np.ndarray, words: np.ndarray, pairs: np.ndarray) -> pa.Table:
    """context, times, pairs and chance, from one entry for each pair seen in training."""
    return (pa.table([context, np.minimum(pairs, DISCOUNTED + 2), vocabulary.chance(words)], ["context", "times", "chance"])
            .group_by(["context", "times"]).aggregate([([], "count_all"), ("chance", "sum")])
            .rename_columns(["context", "times", "pairs", "chance"]))


def _own_sums(shared: Broadcast, frequent: Broadcast, backoff: Broadcast):
    """For batches of documents: a row for each, with _SUMS of its tokens in frequent pairs.

    ``backoff`` has a weight for each frequent pair, 0 for those seen in training.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, vocabulary = tokens(batch.column("text")), shared.value
            _, word, key = vocabulary.pairs(text)
            place = _find(frequent.value.keys, key)
            row, known = np.repeat(np.arange(len(text.size)), text.size), place >= 0
            row, word, place = row[known], word[known], place[known]
            sums = _token_sums(vocabulary, row, vocabulary.frequent.counts[word], frequent.value.counts[place])
            columns = {c: np.bincount(sums["document"], sums[c], len(text.size)) for c in _SUMS}
            columns["score"] = columns["score"] + np.bincount(row, backoff.value[place], len(text.size))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_documents(batch)), batch.column("doc_id").cast(pa.int64()), pa.array(text.size.astype(np.int64)),
                 *(pa.array(x.astype(float if c.endswith("score") else np.int64)) for c, x in columns.items())],
                ["document", "doc_id", "n_tokens", *_SUMS])

    return run


def _weigh_contexts(facts: DataFrame, vocabulary: Vocabulary, frequent: Frequent) -> tuple[DataFrame, np.ndarray]:
    """context and weight, the log10 of what its discounts free per chance of a new word; and what low counts are worth."""
    seen, width = frequent.counts > 0, max(1, len(vocabulary.frequent.keys))
    context, word = np.divmod(frequent.keys[seen], width)
    known = _context_facts(vocabulary, context, vocabulary.frequent.counts[word], frequent.counts[seen])
    known = facts.sparkSession.createDataFrame(known, "context long, times long, pairs long, chance double")
    times = [F.sum(F.when(F.col("times") == r, F.col("pairs")).otherwise(0)).alias(f"times_{r}")
             for r in range(1, DISCOUNTED + 3)]
    contexts = cut_lineage(facts.where("document is null").select(*known.columns).union(known)
                           .groupBy("context").agg(F.sum("chance").alias("chance"), *times))
    seen_times = contexts.agg(*(F.coalesce(F.sum(f"times_{r}"), F.lit(0)) for r in range(1, DISCOUNTED + 2))).first()
    worth = discounted(list(seen_times))
    given_up = [*(float(r - worth[r]) for r in range(1, DISCOUNTED + 1)), LEAST, LEAST]
    freed = sum((F.col(f"times_{r}") * part for r, part in enumerate(given_up, 1)), F.lit(0.0))
    weight = F.log10(freed / F.greatest(1 - F.col("chance"), F.lit(1e-12)))
    return contexts.select("context", weight.alias("weight")), worth


def score(docs: DataFrame, training: Column, word_share: float = WORD_SHARE, pair_share: float = PAIR_SHARE,
          bucket: int = BUCKET) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of each document.

    The model learns from the documents where ``training`` holds. score is the log10
    chance of the text and its end under the model, base_score that under single
    words with 0.1 added to each count. Null texts are as empty ones: an end
    alone. Repeated documents are each returned.
    """
    spark = docs.sparkSession
    docs = small_batches(docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training")))
    vocabulary, everywhere = learn_words(docs, word_share)
    shared, least = spark.sparkContext.broadcast(vocabulary), pair_share * everywhere
    frequent = _frequent(_count(docs, lambda text: _candidates(shared.value, text, least)), least)
    pairs, buckets = spark.sparkContext.broadcast(frequent), max(1, -(-everywhere // bucket))

    table = work_dir(spark, "language_model")
    (docs.mapInArrow(_deal(shared, pairs, buckets),
                     "bucket int, context array<long>, word array<long>, document array<long>")
     .groupBy("bucket").applyInArrow(_meet(shared), _FACTS).write.parquet(table))
    facts = spark.read.parquet(table)
    weights, worth = _weigh_contexts(facts, vocabulary, frequent)

    # Frequent pairs that training lacks: their contexts' weights go along with the pairs.
    width = max(1, len(vocabulary.frequent.keys))
    lacking = np.where(frequent.counts == 0, frequent.keys // width, -1)
    asked = spark.createDataFrame(pa.table([np.unique(lacking)], ["context"]), "context long")
    found = weights.join(F.broadcast(asked), "context").toArrow().sort_by("context")
    place = _find(found["context"].to_numpy(), lacking)
    backoff = np.where(place >= 0, np.append(found["weight"].to_numpy(), 0.0)[place], 0.0)

    own = docs.mapInArrow(_own_sums(shared, pairs, spark.sparkContext.broadcast(backoff)),
                          "document long, doc_id long, n_tokens long, " + _FACTS[_FACTS.index("n_known"):])
    met = facts.where("document is not null and context is null").select("document", *_SUMS)
    backed_off = (facts.where("document is not null and context is not null").select("document", "context", "pairs")
                  .join(weights, "context").select("document", (F.col("pairs") * F.col("weight")).alias("score")))
    sums = (own.unionByName(met, True).unionByName(backed_off, True).groupBy("document")
            .agg(F.max("doc_id").alias("doc_id"), F.count("n_tokens").alias("copies"),
                 *(F.sum(c).alias(c) for c in ("n_tokens", *_SUMS))))
    low = sum((F.col(c) * float(np.log10(worth[r])) for r, c in enumerate(_LOW, 1)), F.col("score"))

    def of_one(total: Column, kind: str, name: str) -> Column:
        return (total / F.col("copies")).cast(kind).alias(name)

    return sums.select(
        "doc_id", of_one(F.col("n_tokens"), "long", "n_tokens"), of_one(F.col("n_known"), "long", "n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        of_one(F.col("base_score"), "double", "base_score"), of_one(low, "double", "score"),
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")
