"""The login lockout applied to live feeds of attempts and admin unblocks.

Events are taken in ``received_at`` order, ties by ``seq``. An event whose
``seq`` is below one already taken for the same username arrived late and
changes nothing (``late``). Otherwise the lockout rules apply:

* attempt with a null or empty username or password: ``bad_request``;
* no account with exactly that username: ``unknown_user``;
* count 5 or more: ``locked``, count unchanged;
* exactly equal password: ``success``, count 0;
* else ``wrong_password``, count plus 1;
* an unblock whose requester claims exactly ``ADMIN`` and names an account
  sets the count to 0 (``unblock_applied``), else ``unblock_refused``.

What is left of a username's events without the late ones rises in ``seq``, so
each micro-batch is decided by the bulk replay (:mod:`marquee.operators.lockout`),
which also spreads the events of an account under attack over tasks.

The accounts are saved at the first run. Each micro-batch commits its events, then
the count and highest ``seq`` of every username it named, and the running
outcome totals of attempts. Both follow from the committed events alone, so a batch
that failed in between is completed when it is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.operators.chunks import DEFAULT_CHUNK_ROWS, DEFAULT_HOT_THRESHOLD, chunk_hot_keys
from marquee.operators.lockout import replay_logins
from marquee.session import cut_lineage
from marquee.streaming import feeds

#: After so many micro-batches, the state of all usernames is written anew, so that none reads a long history.
FULL_STATE_EVERY = 16

EVENT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("fail_after", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])
TOTALS_SCHEMA = T.StructType([
    T.StructField("outcome", T.StringType()),
    T.StructField("attempts", T.LongType()),
])
ACCOUNT_SCHEMA = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("password", T.StringType()),
    T.StructField("fail_time", T.IntegerType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("fail", T.IntegerType()),
    T.StructField("last_seq", T.LongType()),
])


def lockout_events(attempts: DataFrame, admin_requests: DataFrame) -> DataFrame:
    """The attempts and unblocks of two streaming feeds, each once."""
    a = attempts.select("seq", F.lit("A").alias("kind"), "username", "password",
                        F.lit(None).cast("string").alias("requester_role"), "received_at")
    u = (admin_requests.filter(F.col("route") == "/unblock")
         .select("seq", F.lit("U").alias("kind"), "username",
                 F.lit(None).cast("string").alias("password"), "requester_role", "received_at"))
    return feeds.drop_redelivered(a.unionByName(u), keys=("kind", "seq"))


def mark_late(events: DataFrame, state: DataFrame, hot_threshold: int = DEFAULT_HOT_THRESHOLD,
              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``events`` with ``late``: whether a higher ``seq`` was taken for the username before.

    ``state`` has the highest ``seq`` that earlier micro-batches took for each username.
    """
    timed = events.withColumn("_t", F.unix_micros("received_at"))
    chunked = chunk_hot_keys(timed, "username", "_t", hot_threshold, chunk_rows)
    before = chunked.filter("chunk >= 0").groupBy("username", "chunk").agg(F.max("seq").alias("_top"))
    earlier = Window.partitionBy("username").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select("username", "chunk", F.max("_top").over(earlier).alias("_before"))
    own = (Window.partitionBy("username", "chunk").orderBy("_t", "seq")
           .rowsBetween(Window.unboundedPreceding, -1))
    # The chunks of a hot username must part before the window, and only then meet what came before them.
    own_top = chunked.repartition("username", "chunk").withColumn("_own", F.max("seq").over(own))
    return (own_top.join(before, ["username", "chunk"], "left")
            .join(state.select("username", "last_seq"), "username", "left")
            .withColumn("late", F.coalesce(F.col("seq") < F.greatest("_own", "_before", "last_seq"), F.lit(False)))
            .select(*events.columns, "late"))


def apply_lockout(events: DataFrame, accounts: DataFrame, state: DataFrame) -> DataFrame:
    """Outcome of every attempt and unblock of one micro-batch.

    ``accounts``: the saved accounts; ``state``: each username's count and
    highest ``seq`` after the micro-batches before.
    """
    marked = cut_lineage(mark_late(events.filter("username is not null"), state))
    taken = marked.filter("not late")
    users = (accounts.join(state.select("username", "fail"), "username", "left")
             .withColumn("fail_time", F.coalesce("fail", "fail_time")))
    replayed = replay_logins(taken.filter("kind = 'A'"), taken.filter("kind = 'U'"), users)
    columns = EVENT_SCHEMA.fieldNames()

    def undecided(rows: DataFrame, outcome: str) -> DataFrame:
        return rows.withColumn("outcome", F.lit(outcome)).withColumn("fail_after", F.lit(None).cast("int")).select(columns)

    return (replayed.select(columns).unionByName(undecided(marked.filter("late"), "late"))
            .unionByName(undecided(events.filter("username is null and kind = 'A'"), "bad_request")))


def _events_root(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/events"


def _totals_root(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/totals"


def _state_root(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/state"


def _state_before(spark: SparkSession, out_root: str, batch_id: int) -> DataFrame:
    """Each username's latest state from the micro-batches before ``batch_id``."""
    full = max(0, batch_id - 1) // FULL_STATE_EVERY * FULL_STATE_EVERY
    rows = feeds.read_committed(spark, _state_root(out_root), STATE_SCHEMA, range(full, batch_id))
    # An event that changes no count leaves the one before.
    return rows.groupBy("username").agg(
        F.max_by("fail", F.when(F.col("fail").isNotNull(), F.col("batch_id"))).alias("fail"),
        F.max("last_seq").alias("last_seq"))


def run_lockout(spark: SparkSession, attempts_folder: str, admin_folder: str, users: DataFrame,
                out_root: str, files_per_batch: int | None = None) -> None:
    """Apply everything that arrived in the two feed folders, resuming from the
    checkpoint under ``out_root``, and commit events and running totals.

    ``files_per_batch`` caps each feed's files per micro-batch. The two feeds
    are cut independently, so set it only when their files cover aligned
    arrival ranges; otherwise one feed could run ahead of the other.
    """
    feeds.use_rocksdb_state(spark)
    accounts_root = f"{out_root.rstrip('/')}/accounts"
    first = F.min(F.struct("user_id", "password", "fail_time")).alias("account")
    feeds.commit_frame(spark, accounts_root, 0, users.groupBy("username").agg(first).select("username", "account.*"))
    stream = lockout_events(
        feeds.feed_stream(spark, attempts_folder, schemas.TABLES["login_attempts"], files_per_batch),
        feeds.feed_stream(spark, admin_folder, schemas.TABLES["admin_requests"], files_per_batch))

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Read in any case: else the memory of requests seen isn't saved for a batch that is run again.
        arrived = cut_lineage(batch)
        state = _state_before(session, out_root, batch_id)
        if batch_id not in feeds.committed(session, _events_root(out_root)):
            accounts = feeds.read_committed(session, accounts_root, ACCOUNT_SCHEMA)
            feeds.commit_frame(session, _events_root(out_root), batch_id,
                               apply_lockout(arrived, accounts, state))
        events = feeds.read_committed(session, _events_root(out_root), EVENT_SCHEMA, [batch_id])
        changed = events.filter("username is not null").groupBy("username").agg(
            F.max_by("fail_after", F.when(F.col("fail_after").isNotNull(), F.col("seq"))).alias("fail"),
            F.max("seq").alias("last_seq"))
        if batch_id % FULL_STATE_EVERY == 0:
            changed = (changed.withColumn("new", F.lit(True)).unionByName(state.withColumn("new", F.lit(False)))
                       .groupBy("username").agg(
                           F.max_by("fail", F.when(F.col("fail").isNotNull(), F.col("new"))).alias("fail"),
                           F.max("last_seq").alias("last_seq")))
        feeds.commit_frame(session, _state_root(out_root), batch_id, changed)

        done = feeds.committed(session, _totals_root(out_root))
        if batch_id in done:
            return
        counts = (events.filter(F.col("kind") == "A")
                  .groupBy("outcome").agg(F.count(F.lit(1)).alias("attempts")))
        earlier = [b for b in done if b < batch_id]
        if earlier:
            prev = session.read.schema(TOTALS_SCHEMA).parquet(done[max(earlier)])
            counts = (prev.unionByName(counts).groupBy("outcome")
                      .agg(F.sum("attempts").cast("bigint").alias("attempts")))
        feeds.commit_batch(session, _totals_root(out_root), batch_id,
                           lambda path: counts.coalesce(1).write.parquet(path))

    feeds.run_available(stream.writeStream.foreachBatch(sink), f"{out_root.rstrip('/')}/_checkpoint")


def attempt_outcomes(spark: SparkSession, out_root: str) -> DataFrame:
    """seq, username, outcome, fail_after of every attempt applied so far."""
    events = feeds.read_committed(spark, _events_root(out_root), EVENT_SCHEMA)
    return events.filter(F.col("kind") == "A").select("seq", "username", "outcome", "fail_after")


def outcome_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest running totals: attempts per outcome."""
    done = feeds.committed(spark, _totals_root(out_root))
    if not done:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(done[max(done)])
