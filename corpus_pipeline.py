"""From raw documents to training tokens, in five stages.

Each stage gets the documents that the one before it kept, and the folder with
the other tables. A stage's result is written before the next one starts, so a
lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import byte_bpe, decontamination, language_id, secrets, simhash
from marquee.llm.queries import read_table
from marquee.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the corpus names, learned from the documents themselves."""
    return language_id.keep_identified(docs, language_id.learn_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.drop_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontamination.remove_leaks(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked and n_chars brought in line."""
    length = F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType)
    return secrets.mask_secrets(docs).withColumn("n_chars", length)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of the texts."""
    return byte_bpe.encode(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    target = work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return STAGES[-1][1](spark, docs, folder)
