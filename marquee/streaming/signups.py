"""Signup admission as signups arrive, with the taken keys kept across restarts.

Taken usernames and emails start as those of the account table and grow by
every admitted signup. Each micro-batch first commits its distinct signups,
then decides them with the batch admission job
(:func:`marquee.operators.admission.admit`) in arrival order
(``received_at``, ties by ``seq``) against the keys taken by the account
table and by signups admitted in earlier batches, and commits the outcomes.
A batch run again after a failure finds its outcomes committed and is
skipped, so no signup is admitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.functions.validation import favorites_items_bad, violations
from marquee.operators.admission import admit
from marquee.operators.mutations import SIGNUP_TEXT_COLUMNS
from marquee.streaming import feeds

OUTCOME_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
])


def decide(arrived: DataFrame, taken: DataFrame) -> DataFrame:
    """seq, outcome, username, email of one batch of distinct signups.

    ``taken``: username, email pairs already holding their keys. Only the
    taken keys this batch names are kept (a semi-join whose small side, the
    batch's keys, the planner can broadcast), so the taken table is scanned
    but never shuffled.
    """
    invalid = (F.size(violations(SIGNUP_TEXT_COLUMNS)) > 0) | favorites_items_bad(F.col("favorites"))
    flagged = arrived.withColumn("_invalid", invalid)
    names = taken.select("username").join(flagged.select("username"), "username", "left_semi")
    mails = taken.select("email").join(flagged.select("email"), "email", "left_semi")
    decided = admit(flagged.filter(~F.col("_invalid")), names, mails,
                    order=F.struct("received_at", "seq"))
    return (flagged.join(decided, "seq", "left")
            .select("seq", F.when(F.col("_invalid"), "invalid")
                    .when(F.col("admitted"), "admitted").otherwise("duplicate_key").alias("outcome"),
                    "username", "email"))


def run_signups(spark: SparkSession, folder: str, users: DataFrame, out_root: str,
                files_per_batch: int | None = None) -> None:
    """Admit everything that arrived in ``folder``, resuming from the checkpoint."""
    root = out_root.rstrip("/")
    stream = feeds.drop_redelivered(
        feeds.feed_stream(spark, folder, schemas.TABLES["signup_requests"], files_per_batch))

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        feeds.commit_frame(session, f"{root}/arrived", batch_id, batch)
        done = feeds.committed(session, f"{root}/outcomes")
        if batch_id in done:
            return
        arrived_path = feeds.committed(session, f"{root}/arrived")[batch_id]
        arrived = session.read.parquet(arrived_path).drop("batch_id")
        earlier = feeds.read_committed(session, f"{root}/outcomes", OUTCOME_SCHEMA).filter(
            (F.col("batch_id") < batch_id) & (F.col("outcome") == "admitted"))
        taken = users.select("username", "email").unionByName(earlier.select("username", "email"))
        feeds.commit_frame(session, f"{root}/outcomes", batch_id, decide(arrived, taken))

    feeds.run_available(stream.writeStream.foreachBatch(sink), f"{root}/_checkpoint")


def signup_outcomes(spark: SparkSession, out_root: str) -> DataFrame:
    """seq and outcome of every signup decided so far."""
    return feeds.read_committed(spark, f"{out_root.rstrip('/')}/outcomes", OUTCOME_SCHEMA) \
        .select("seq", "outcome")
