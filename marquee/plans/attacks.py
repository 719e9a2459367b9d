"""Where attacks on accounts come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.chunks import DEFAULT_CHUNK_ROWS, DEFAULT_HOT_THRESHOLD, chunk_hot_keys
from marquee.operators.lockout import LOCK_AT
from marquee.plans.logins import LOCKOUT_WALK_SQL, replay
from marquee.sources.tables import read_requests, read_table


def attack_sources(spark: SparkSession, base: str) -> DataFrame:
    """Per source address, what its login attempts aimed at and achieved over the whole replay.

    Attempts without an address form one row. Each outcome is credited to the
    address by the attempt's seq. The distinct counts (names, accounts entered,
    devices) first reduce rows to one for each address and value, shuffled by
    both, so an address with a large share of the traffic is spread over tasks.
    """
    _, events = replay(spark, base)
    sources = read_requests(spark, base, "login_sources")
    attempts = events.filter(F.col("kind") == "A").join(sources, "seq", "left")
    outcome = F.col("outcome")

    def ended(*outcomes: str):
        return F.count_if(outcome.isin(*outcomes))

    return attempts.groupBy("address").agg(
        F.count(F.lit(1)).alias("attempts"),
        ended("wrong_password", "unknown_user").alias("failed"),
        ended("locked").alias("refused"),
        ended("success").alias("successes"),
        F.count_if((outcome == "wrong_password") & (F.col("fail_after") == LOCK_AT)).alias("lockouts"),
        F.count_distinct(F.when(F.col("username") != "", F.col("username"))).alias("usernames"),
        F.count_distinct(F.when(outcome == "success", F.col("user_id"))).alias("accounts_entered"),
        F.count_distinct("device").alias("devices"))


# Every attempt with its source and, where an account took it, the walk's outcome and count.
ATTACK_SOURCES_SQL = LOCKOUT_WALK_SQL + """,
a AS (SELECT DISTINCT seq, username, password FROM login_attempts),
s AS (SELECT DISTINCT seq, address, device FROM login_sources),
o AS (
  SELECT s.address, s.device, a.username, w.user_id, w.f,
         CASE WHEN w.outcome IS NOT NULL THEN w.outcome
              WHEN a.username <> '' AND a.password <> '' THEN 'unknown_user' ELSE 'bad_request' END AS outcome
  FROM a LEFT JOIN s ON s.seq = a.seq LEFT JOIN walk w ON w.seq = a.seq AND w.kind = 'A')
SELECT address, count(*) AS attempts,
       count(*) FILTER (WHERE outcome IN ('wrong_password', 'unknown_user')) AS failed,
       count(*) FILTER (WHERE outcome = 'locked') AS refused,
       count(*) FILTER (WHERE outcome = 'success') AS successes,
       count(*) FILTER (WHERE outcome = 'wrong_password' AND f = 5) AS lockouts,
       count(DISTINCT username) FILTER (WHERE username <> '') AS usernames,
       count(DISTINCT user_id) FILTER (WHERE outcome = 'success') AS accounts_entered,
       count(DISTINCT device) AS devices
FROM o GROUP BY address
"""


def failures_before_success(events: DataFrame, hot_threshold: int = DEFAULT_HOT_THRESHOLD,
                            chunk_rows: int = DEFAULT_CHUNK_ROWS, keep: tuple[str, ...] = ()) -> DataFrame:
    """seq of each success in ``events`` (user_id, seq, success), with the account's failures since the one before.

    Columns named in ``keep`` are carried through.

    The number is a difference of running counts, at the success and at the one
    before it. An account under attack is cut into chunks that count on their
    own; a table with a row for each chunk gives what came before.
    """
    failed = (~F.col("success")).cast("int")
    chunked = chunk_hot_keys(events, "user_id", "seq", hot_threshold, chunk_rows)
    own = Window.partitionBy("user_id", "chunk").orderBy("seq")
    counted = chunked.withColumn("failures", F.sum(failed).over(own))
    at_success = F.max(F.when(F.col("success"), F.col("failures")))
    earlier = Window.partitionBy("user_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (counted.filter("chunk >= 0").groupBy("user_id", "chunk")
              .agg(F.max("failures").alias("all"), at_success.alias("last"))
              .withColumn("offset", F.coalesce(F.sum("all").over(earlier), F.lit(0)))
              .select("user_id", "chunk", "offset", F.max(F.col("offset") + F.col("last")).over(earlier).alias("before")))
    offset = F.coalesce("offset", F.lit(0))
    last = F.coalesce(offset + F.col("last"), F.col("before"), F.lit(0))
    return (counted.withColumn("last", at_success.over(own.rowsBetween(Window.unboundedPreceding, -1)))
            .filter("success").join(chunks, ["user_id", "chunk"], "left")
            .select("seq", (offset + F.col("failures") - last).alias("failures_before"), *keep))


def new_device_logins(spark: SparkSession, base: str) -> DataFrame:
    """Each success from a device that the account had not used before, though it had used another.

    With it: how many devices were known, and the failed guesses since the
    account's previous success. Devices are first reduced to their first success,
    which carries all that an alert tells; copies in the connection log change nothing there.
    """
    _, events = replay(spark, base)
    taken = events.filter(F.col("outcome").isin("success", "wrong_password")).select(
        "user_id", "seq", "received_at", (F.col("outcome") == "success").alias("success"))
    successes = failures_before_success(taken, keep=("user_id", "received_at"))
    devices = read_table(spark, base, "login_sources").filter("device is not null")
    first = (successes.join(devices, "seq").groupBy("user_id", "device")
             .agg(F.min(F.struct("seq", "received_at", "address", "failures_before")).alias("first")))
    order = Window.partitionBy("user_id").orderBy("first.seq")
    return (first.withColumn("known_devices", (F.row_number().over(order) - 1).cast("bigint"))
            .filter("known_devices > 0")
            .select("first.seq", "user_id", "first.received_at", "first.address", "device", "known_devices",
                    "first.failures_before"))


NEW_DEVICE_LOGINS_SQL = LOCKOUT_WALK_SQL + """,
s AS (SELECT DISTINCT seq, address, device FROM login_sources),
t AS (SELECT DISTINCT seq, received_at FROM login_attempts),
x AS (SELECT w.user_id, w.seq, s.address, s.device, t.received_at
      FROM walk w JOIN t ON t.seq = w.seq LEFT JOIN s ON s.seq = w.seq WHERE w.outcome = 'success'),
k AS (SELECT x.*,
             (SELECT count(DISTINCT device) FROM x y WHERE y.user_id = x.user_id AND y.seq < x.seq) AS known_devices,
             (SELECT count(*) FROM x y WHERE y.user_id = x.user_id AND y.seq < x.seq AND y.device = x.device) AS used,
             (SELECT coalesce(max(seq), -1) FROM x y WHERE y.user_id = x.user_id AND y.seq < x.seq) AS previous
      FROM x WHERE device IS NOT NULL)
SELECT seq, user_id, received_at, address, device, known_devices,
       (SELECT count(*) FROM walk f WHERE f.user_id = k.user_id AND f.outcome = 'wrong_password'
                                      AND f.seq > k.previous AND f.seq < k.seq) AS failures_before
FROM k WHERE used = 0 AND known_devices > 0
"""
