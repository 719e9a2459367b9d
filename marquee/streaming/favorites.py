"""Running counts of stored favorite adds per movie over the live request feed.

A request counts when its title and movie id both meet the stored-column rule
(present, non-empty, at most 255 code points), whatever its user id: the
service stores the favorite before it looks the user up. Counts are kept by
Spark's streaming aggregation (state per movie id, partial aggregation before
the shuffle, so a popular movie costs one row per task), and each micro-batch
commits the rows it changed. The current counts are the latest committed row
per movie id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.functions.validation import breaks_column_rule
from marquee.streaming import feeds

COUNT_SCHEMA = T.StructType([
    T.StructField("api_id", T.StringType()),
    T.StructField("adds", T.LongType()),
    T.StructField("linked_candidates", T.LongType()),
    T.StructField("last_received_at", T.TimestampType()),
])


def favorite_counts_stream(requests: DataFrame) -> DataFrame:
    """Per movie id: counted adds, those naming a user id above 0, latest arrival."""
    counted = ~(breaks_column_rule(F.col("movie_name")) | breaks_column_rule(F.col("api_id")))
    return (feeds.drop_redelivered(requests).filter(counted).groupBy("api_id")
            .agg(F.count(F.lit(1)).alias("adds"),
                 F.count_if(F.col("user_id") > 0).alias("linked_candidates"),
                 F.max("received_at").alias("last_received_at")))


def run_favorite_counts(spark: SparkSession, folder: str, out_root: str,
                        files_per_batch: int | None = None) -> None:
    """Count everything that arrived in ``folder``, resuming from the checkpoint."""
    stream = favorite_counts_stream(
        feeds.feed_stream(spark, folder, schemas.TABLES["favorite_requests"], files_per_batch))
    updates = f"{out_root.rstrip('/')}/updates"

    def sink(batch: DataFrame, batch_id: int) -> None:
        feeds.commit_frame(batch.sparkSession, updates, batch_id, batch)

    feeds.run_available(stream.writeStream.outputMode("update").foreachBatch(sink),
                        f"{out_root.rstrip('/')}/_checkpoint")


def favorite_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The current count row of every movie id: its latest committed update."""
    updates = feeds.read_committed(spark, f"{out_root.rstrip('/')}/updates", COUNT_SCHEMA)
    latest = updates.groupBy("api_id").agg(
        F.max_by(F.struct("adds", "linked_candidates", "last_received_at"), "batch_id").alias("c"))
    return latest.select("api_id", "c.adds", "c.linked_candidates", "c.last_received_at")
