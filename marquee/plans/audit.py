"""Feed audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import FEEDS, TABLES
from marquee.sources.tables import read_table


def redelivered(feed: DataFrame, source: str) -> DataFrame:
    """Seq values occurring in more than one row, and whether all copies are equal.

    Rows that are equal in every column are first counted together, so the
    check then shuffles one row per distinct request.
    """
    per_content = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_seq = per_content.groupBy("seq").agg(F.sum("_n").alias("copies"),
                                             F.count(F.lit(1)).alias("_variants"))
    return per_seq.filter(F.col("copies") > 1).select(
        F.lit(source).alias("source"), "seq", F.col("copies").cast("bigint").alias("copies"),
        (F.col("_variants") == 1).alias("identical"))


def redelivered_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests delivered more than once, for each of the six feeds."""
    parts = [redelivered(read_table(spark, base, name), name) for name in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def _redelivered_sql(name: str) -> str:
    columns = ", ".join(f.name for f in TABLES[name].fields)
    return (f"SELECT '{name}' AS source, seq, count(*) AS copies, "
            f"count(DISTINCT row({columns})) = 1 AS identical "
            f"FROM {name} GROUP BY seq HAVING count(*) > 1")


# Per feed: seq values in more than one row, and whether the rows are equal.
REDELIVERED_REQUESTS_SQL = "\nUNION ALL\n".join(_redelivered_sql(name) for name in FEEDS)
