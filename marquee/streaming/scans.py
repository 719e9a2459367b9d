"""Alerts on addresses that try many different usernames within a day, from live feeds.

Attempts and the addresses they came from arrive in two feeds, in any order.
The job has two steps, each with its own checkpoint. The first joins the feeds
by ``seq`` and appends, per micro-batch, the attempts whose address is known.
The second counts attempts and different usernames per address and UTC day, and
commits each changed row from the username on that makes it an alert.

A batch of the first step that is run again after a failure appends its rows
twice. That changes nothing, as the second step takes each attempt once. Every
attempt and username is first told apart by its own value, so an address with a
large share of the traffic is spread over tasks, and then adds one row per task to
the counts. No watermark is set: attempts that arrive late still count, at the
cost of state for each attempt seen, which RocksDB can keep on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.streaming import feeds

#: Different usernames from one address within a day that raise an alert.
ALERT_AT = 5

PLACED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("username", T.StringType()),
    T.StructField("unknown", T.BooleanType()),
])

ALERT_SCHEMA = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("attempts", T.LongType()),
    T.StructField("usernames", T.LongType()),
    T.StructField("unknown_usernames", T.LongType()),
])


def placed_attempts(attempts: DataFrame, sources: DataFrame) -> DataFrame:
    """seq, address, day and username of each attempt whose address is known; an empty username is null.

    Copies stay in, as the counts take each attempt once; telling them apart here too would keep every seq twice more.
    """
    named = attempts.select("seq", F.to_date("received_at").alias("day"), F.expr("nullif(username, '')").alias("username"))
    placed = sources.select("seq", "address").filter("address is not null")
    return named.join(placed, "seq").select("seq", "address", "day", "username")


def mark_unknown(batch: DataFrame, users: DataFrame) -> DataFrame:
    """``batch`` with ``unknown``: whether no account has the username.

    Only the accounts that the batch names are kept, so the account table is
    scanned but not shuffled where the batch's names are few.
    """
    names = batch.select("username").filter("username is not null").distinct()
    known = users.select("username").join(names, "username", "left_semi").distinct().withColumn("known", F.lit(True))
    return batch.join(known, "username", "left").select(
        "seq", "address", "day", "username", F.isnull("known").alias("unknown"))


def count_usernames(placed: DataFrame) -> DataFrame:
    """Per address and day: attempts, different usernames, and those that no account has."""
    attempt = F.struct(F.col("seq"), F.lit(None).cast("string").alias("username"), F.lit(False).alias("unknown"))
    name = F.struct(F.lit(None).cast("bigint").alias("seq"), F.col("username"), F.col("unknown"))
    facts = F.when(F.isnull("username"), F.array(attempt)).otherwise(F.array(attempt, name))
    return (placed.select("address", "day", F.explode(facts).alias("fact")).select("address", "day", "fact.*")
            .dropDuplicates(["address", "day", "seq", "username"])
            .groupBy("address", "day")
            .agg(F.count("seq").alias("attempts"), F.count("username").alias("usernames"),
                 F.count_if("unknown").alias("unknown_usernames")))


def run_username_scans(spark: SparkSession, attempts_folder: str, sources_folder: str, users: DataFrame,
                       out_root: str, files_per_batch: int | None = None) -> None:
    """Bring the alerts up to date with everything that arrived in both folders, resuming from the checkpoints."""
    root = out_root.rstrip("/")
    placed = f"{root}/placed"
    spark.createDataFrame([], PLACED_SCHEMA).write.mode("ignore").parquet(placed)
    attempts, sources = (feeds.feed_stream(spark, folder, schemas.TABLES[name], files_per_batch)
                         for folder, name in ((attempts_folder, "login_attempts"), (sources_folder, "login_sources")))

    def place(batch: DataFrame, batch_id: int) -> None:
        mark_unknown(batch, users).write.mode("append").parquet(placed)

    def alert(batch: DataFrame, batch_id: int) -> None:
        feeds.commit_frame(batch.sparkSession, f"{root}/alerts", batch_id, batch.filter(F.col("usernames") >= ALERT_AT))

    feeds.run_available(placed_attempts(attempts, sources).writeStream.foreachBatch(place),
                        f"{root}/_checkpoint_placed")
    counts = count_usernames(feeds.feed_stream(spark, placed, PLACED_SCHEMA, files_per_batch))
    feeds.run_available(counts.writeStream.outputMode("update").foreachBatch(alert), f"{root}/_checkpoint_alerts")


def username_scans(spark: SparkSession, out_root: str) -> DataFrame:
    """The current counts of every address and day with an alert: their latest committed row."""
    rows = feeds.read_committed(spark, f"{out_root.rstrip('/')}/alerts", ALERT_SCHEMA)
    counts = ["attempts", "usernames", "unknown_usernames"]
    return (rows.groupBy("address", "day").agg(F.max_by(F.struct(*counts), "batch_id").alias("latest"))
            .select("address", "day", *(f"latest.{c}" for c in counts)))
