"""The raw request logs filed by day, each request once.

Layout: ``<root>/<feed>/run=<version>/day=<day>/part-*.parquet``; the version log names the complete runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from marquee.schemas import FEEDS, TABLES
from marquee.session import cut_lineage, work_dir
from marquee.sources import snapshots
from marquee.sources.tables import read_requests


def _folder(root: str, feed: str) -> str:
    return f"{root.rstrip('/')}/{feed}"


def archived(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """A feed's archive, with ``day``, the UTC day of arrival. A filter on ``day`` reads that day's files alone."""
    folder = _folder(root, feed)
    runs = [f"{folder}/run={v.version}" for v in snapshots.versions(spark, root) if feed in (v.tables or ())]
    schema = StructType([*TABLES[feed].fields, StructField("run", StringType()), StructField("day", DateType())])
    found = spark.read.schema(schema).option("basePath", folder).parquet(*runs) if runs \
        else spark.createDataFrame([], schema)
    return found.drop("run")


def archive_requests(spark: SparkSession, feeds: dict[str, DataFrame], root: str) -> None:
    """File the requests in ``feeds`` that the archive under ``root`` doesn't hold yet.

    New rows are written beside the stored ones, one folder for each day that
    has any, and all feeds become visible together when the run is marked
    complete. A failed run leaves nothing that is read, and is simply repeated. A
    copy has its original's day, so only seq and day are compared.
    """
    version, _ = snapshots.new_version_path(root)
    added = []
    for feed, requests in feeds.items():
        filed = archived(spark, root, feed).select("seq", "day")
        # Sorted by day, so that a day's rows lie in few files, and a busy day in several.
        new = cut_lineage(requests.withColumn("day", F.to_date("received_at")).join(filed, ["seq", "day"], "left_anti")
                          .select(*requests.columns, "day"))
        if not new.isEmpty():
            new.repartitionByRange("day", "seq").write.partitionBy("day").parquet(
                f"{_folder(root, feed)}/run={version}")
            added.append(feed)
    if added:
        snapshots.mark_complete(spark, root, version, root, None, added)


def archive_request_logs(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """File what the six request logs hold beyond the archive; return the archive's contents per feed and day."""
    root = out_root or work_dir(spark, "archive")
    archive_requests(spark, {feed: read_requests(spark, base, feed) for feed in FEEDS}, root)
    return reduce(DataFrame.union, [
        archived(spark, root, feed).groupBy(F.lit(feed).alias("source"), "day").agg(
            F.count("seq").alias("requests"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        for feed in FEEDS])


ARCHIVE_REQUEST_LOGS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{feed}' AS source, received_at::DATE AS day, count(DISTINCT seq) AS requests, min(seq) AS first_seq,
       max(seq) AS last_seq
FROM {feed} GROUP BY 2""" for feed in FEEDS)
