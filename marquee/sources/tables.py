"""Reading stored tables and request feeds.

Every table lives at ``<base>/<name>.parquet`` (a file or a folder of parts) and
is read with its declared schema. Feeds may hold redelivered copies of a request;
:func:`distinct_requests` keeps one row per ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one stored table or feed with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def distinct_requests(feed: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies are identical, so any one is kept.

    Hash-shuffles on ``seq``, which is unique per request and spreads evenly.
    """
    return feed.dropDuplicates(["seq"])


def read_requests(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A request feed with each request once."""
    return distinct_requests(read_table(spark, base, name))


def read_unblocks(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ``/unblock`` requests of the admin feed."""
    admin = read_table(spark, base, "admin_requests").filter(F.col("route") == "/unblock")
    return distinct_requests(admin)
