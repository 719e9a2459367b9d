"""Queries over the document tables: (spark, folder of tables) to a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (byte_bpe, decontamination, katz, language_id, pii, quality, secrets,
                         sharding, simhash, token_alignment, topk, toxicity)

#: Shards that the documents are dealt to.
SHARDS = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from 0 to folds - 1, by its id alone; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words it has, how many lie in benchmark passages, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"), keep=["doc_id"])
    ids = F.array_join(F.array_sort(F.col("leaked_items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("leaked_items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def _span_digests(found: DataFrame, spans: str, kinds: Sequence[str]) -> DataFrame:
    """The number of spans of each kind in ``kinds``, the hash of their list, and the list of all spans."""
    def listed(column: Column) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def only(*wanted: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*wanted))

    counts = [F.size(only(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(only(*kinds)), 256).alias("base_sha256"),
                        listed(F.col(spans)).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the credentials in its text, by kind and position."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _span_digests(secrets.find_secrets(docs), "secrets", secrets.STRONG)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the personal data in its text, by kind and position."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _span_digests(pii.find_personal_data(docs), "personal", ("email", "ip", "card", "phone"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of BPE tokens, and hashes of their ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.round_trip(docs, keep=["doc_id"])


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint, and the smallest id in its group of near-copies."""
    found = simhash.group_copies(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language, learned from the other folds' labels, and how sure that is."""
    docs = read_table(spark, folder, "documents")
    model = language_id.learn_languages(docs.where(fold(5) != 0))
    found = language_id.identify(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def _scored(found: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the chance that its text is toxic, learned from the labels of the other folds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.learn_toxicity(docs, labels)
    return _scored(toxicity.score_toxicity(docs, model, keep=["doc_id"]), fold(3) == 1, toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the chance that its text is of good quality, learned from the labels of the other folds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold(4) != 2).select("doc_id", F.col("quality").alias("label"))
    model = quality.learn_quality(docs, labels)
    return _scored(quality.score_quality(docs, model, keep=["doc_id"]), fold(4) == 2, quality.THRESHOLD)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely its text is under a backoff model of nine tenths of the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return katz.score(docs, fold(10) != 0).select(
        "doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For each vector whose id is divisible by 100: the ten others with the highest inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return topk.top_matches(vectors, vectors.where("vec_id % 100 = 0"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how the tokens of two tokenizers overlap, and how common its links are in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = token_alignment.align(docs, keep=["doc_id"], groups=digest).documents
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its shard and its place there, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    tree = sharding.even_tree(SHARDS)
    grown = sharding.shard_of(F.col("doc_id"), sharding.with_new_shard(tree, SHARDS))
    found = sharding.number_slots(sharding.deal(docs, tree).withColumn("grown_shard", grown))
    return found.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
