"""Request bodies parsed as they arrive into typed per-route tables.

Each distinct body is parsed with the same rules as the batch ingest
(:func:`marquee.sources.json_requests.parse_bodies`). A micro-batch commits
one folder holding the accepted rows partitioned by route (``table=users``,
``table=addlist`` ...) and the refused bodies with their reason
(``table=quarantine``), so a restart neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.sources.json_requests import parse_bodies
from marquee.streaming import feeds

QUARANTINE = "quarantine"


def ingest_stream(bodies: DataFrame) -> DataFrame:
    """Typed rows of each distinct body, with the target ``table`` and, for a
    refused body, the body text."""
    deduped = feeds.drop_redelivered(bodies)
    parsed = parse_bodies(deduped, keep=("body",))
    ok = F.col("outcome") == "ok"
    return (parsed
            .withColumn("table", F.when(ok, F.regexp_replace("route", "^/", "")).otherwise(QUARANTINE))
            .withColumn("body", F.when(~ok, F.col("body"))))


def run_ingest(spark: SparkSession, folder: str, out_root: str,
               files_per_batch: int | None = None) -> None:
    """Parse everything that arrived in ``folder``, resuming from the checkpoint."""
    stream = ingest_stream(
        feeds.feed_stream(spark, folder, schemas.TABLES["request_bodies"], files_per_batch))
    tables = f"{out_root.rstrip('/')}/tables"

    def sink(batch: DataFrame, batch_id: int) -> None:
        tagged = (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                  .withColumn("route_table", F.col("table")))
        feeds.commit_batch(batch.sparkSession, tables, batch_id,
                           lambda path: tagged.write.partitionBy("table").parquet(path))

    feeds.run_available(stream.writeStream.foreachBatch(sink), f"{out_root.rstrip('/')}/_checkpoint")


def ingested(spark: SparkSession, out_root: str) -> DataFrame:
    """Every committed row: accepted rows of all routes and the quarantine."""
    paths = [p for _, p in sorted(feeds.committed(spark, f"{out_root.rstrip('/')}/tables").items())]
    if not paths:
        return spark.createDataFrame([], "seq bigint, route string, outcome string, table string")
    # Folders of several batches are read as one table; the partition value is
    # also kept in the rows (route_table), so no partition discovery is needed.
    return (spark.read.option("recursiveFileLookup", "true").parquet(*paths)
            .withColumnRenamed("route_table", "table"))
