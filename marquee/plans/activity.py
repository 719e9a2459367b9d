"""How many accounts use the service, and which movies gain followers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.validation import breaks_column_rule
from marquee.sources.tables import read_requests, read_table


def active_days(attempts: DataFrame, requests: DataFrame, users: DataFrame) -> DataFrame:
    """user_id and day, once for each UTC day on which an account logged in or asked for a favorite.

    An attempt counts when it has the account's exact username and password,
    locked or not. Attempts are reduced to one row for each pair of credentials
    and day before the join, so a flood on one name costs little.
    """
    day = F.to_date("received_at").alias("day")
    entered = (attempts.select("username", "password", day).distinct()
               .join(users.select("username", "password", "user_id"), ["username", "password"])
               .select("user_id", "day"))
    asked = requests.select("user_id", day).distinct().join(users.select("user_id"), "user_id", "left_semi")
    return entered.union(asked).where("day is not null").distinct()


def rolling_active(days: DataFrame, widths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Per day with activity: active_day, active_<n>_days for each width, and first_active.

    ``days`` holds user_id and day, once each. A day of activity keeps an account
    in the count of the last n days for n days, or until its next active day if
    that is earlier. So every account adds one at the start of such a stretch and
    takes one off after its end, and running sums over the calendar give exact
    distinct counts without a copy of each row for each day of the window.
    """
    own = Window.partitionBy("user_id").orderBy("day")
    marked = days.select("day", F.lead("day").over(own).alias("next"), F.lag("day").over(own).isNull().alias("new"))
    changes = [F.struct("day", F.lit(1).alias("active"), F.col("new").cast("int").alias("first"),
                        *(F.lit(1).alias(f"in_{n}") for n in widths))]
    for width in widths:
        until = F.least(F.date_add("day", width), "next")
        changes.append(F.struct(until.alias("day"), F.lit(0).alias("active"), F.lit(0).alias("first"),
                                *(F.lit(-1 if n == width else 0).alias(f"in_{n}") for n in widths)))
    # From here on there is one row for each day of the calendar.
    totals = (marked.select(F.explode(F.array(*changes)).alias("change")).select("change.*").groupBy("day")
              .agg(*(F.sum(c).alias(c) for c in ("active", "first", *(f"in_{n}" for n in widths)))))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (totals.select("day", F.col("active").alias("active_day"),
                          *(F.sum(f"in_{n}").over(so_far).alias(f"active_{n}_days") for n in widths),
                          F.col("first").alias("first_active"))
            .where("active_day > 0"))


def daily_active_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts active on each day, in the week and in the month that end with it, and for the first time."""
    return rolling_active(active_days(read_table(spark, base, "login_attempts"),
                                      read_table(spark, base, "favorite_requests"),
                                      read_table(spark, base, "app_users")))


DAILY_ACTIVE_ACCOUNTS_SQL = """
WITH d AS (
  SELECT u.user_id, a.received_at::DATE AS day FROM login_attempts a
  JOIN app_users u ON u.username = a.username AND u.password = a.password
  UNION
  SELECT u.user_id, f.received_at::DATE FROM favorite_requests f JOIN app_users u ON u.user_id = f.user_id),
firsts AS (SELECT user_id, min(day) AS day FROM d GROUP BY user_id)
SELECT x.day,
       (SELECT count(DISTINCT user_id) FROM d WHERE d.day = x.day) AS active_day,
       (SELECT count(DISTINCT user_id) FROM d WHERE d.day BETWEEN x.day - 6 AND x.day) AS active_7_days,
       (SELECT count(DISTINCT user_id) FROM d WHERE d.day BETWEEN x.day - 29 AND x.day) AS active_30_days,
       (SELECT count(*) FROM firsts WHERE firsts.day = x.day) AS first_active
FROM (SELECT DISTINCT day FROM d) x
"""


def trending(requests: DataFrame, days: int = 7, top: int = 10) -> DataFrame:
    """For each day the ``top`` movies that more users asked for in the last ``days`` days than in those before.

    ``requests``: user_id, api_id, movie_name and day, one row for each request.
    A user follows a movie from a request for ``days`` days, or until the next
    request for it if that is earlier, so users count once in a period. These
    stretches start and end at a few days; running sums between them give the
    followers of every day, and the same sums, ``days`` later, the period before.
    """
    own = Window.partitionBy("user_id", "api_id").orderBy("day")
    follows = (requests.select("user_id", "api_id", "day").distinct()
               .withColumn("until", F.least(F.date_add("day", days), F.lead("day").over(own))))
    steps = [F.struct(F.date_add(day, later).alias("day"), F.lit(now).alias("users"), F.lit(before).alias("users_before"))
             for day, sign in (("day", 1), ("until", -1)) for later, now, before in ((0, sign, 0), (days, 0, sign))]
    changes = (follows.select("api_id", F.explode(F.array(*steps)).alias("step")).groupBy("api_id", "step.day")
               .agg(F.sum("step.users").alias("users"), F.sum("step.users_before").alias("users_before")))
    so_far = Window.partitionBy("api_id").orderBy("day")
    last = requests.agg(F.max("day").alias("last"))
    levels = (changes.select("api_id", "day", F.lead("day").over(so_far).alias("next"),
                             *(F.sum(c).over(so_far).alias(c) for c in ("users", "users_before")))
              .where("users > users_before").join(F.broadcast(last))
              .withColumn("end", F.least(F.date_sub("next", 1), "last")).where("day <= end"))
    best = Window.partitionBy("day").orderBy(F.desc(F.col("users") - F.col("users_before")), "api_id")
    winners = (levels.withColumn("day", F.explode(F.sequence("day", "end")))
               .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
               .select("day", "rank", "api_id", "users", "users_before"))
    names = requests.groupBy("api_id", F.col("day").alias("asked"), "movie_name").agg(F.count("day").alias("n"))
    titled = (winners.select("day", "api_id", F.explode(F.sequence(F.date_sub("day", days - 1), "day")).alias("asked"))
              .join(names, ["api_id", "asked"]).groupBy("day", "api_id", "movie_name").agg(F.sum("n").alias("n"))
              .groupBy("day", "api_id").agg(F.min(F.struct(-F.col("n"), F.col("movie_name"))).alias("best")))
    return winners.join(titled, ["day", "api_id"]).select(
        "day", "rank", "api_id", F.col("best.movie_name").alias("title"), "users", "users_before")


def trending_movies(spark: SparkSession, base: str) -> DataFrame:
    """For each day the ten movies whose following rose most within a week."""
    valid = ~breaks_column_rule(F.col("movie_name")) & ~breaks_column_rule(F.col("api_id"))
    requests = (read_requests(spark, base, "favorite_requests").where(valid)
                .join(read_table(spark, base, "app_users").select("user_id"), "user_id", "left_semi"))
    return trending(requests.select("user_id", "api_id", "movie_name", F.to_date("received_at").alias("day")))


TRENDING_MOVIES_SQL = """
WITH r AS (
  SELECT DISTINCT seq, user_id, api_id, movie_name, received_at::DATE AS day FROM favorite_requests
  WHERE movie_name <> '' AND api_id <> '' AND length(movie_name) <= 255 AND length(api_id) <= 255
    AND user_id IN (SELECT user_id FROM app_users)),
d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM r),
c AS (
  SELECT d.day, r.api_id, count(DISTINCT user_id) FILTER (WHERE r.day > d.day - 7) AS users,
         count(DISTINCT user_id) FILTER (WHERE r.day <= d.day - 7) AS users_before
  FROM d JOIN r ON r.day BETWEEN d.day - 13 AND d.day GROUP BY 1, 2),
t AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY users - users_before DESC, api_id)::INTEGER AS rank
      FROM c WHERE users > users_before)
SELECT day, rank, api_id,
       (SELECT movie_name FROM r WHERE r.api_id = t.api_id AND r.day BETWEEN t.day - 6 AND t.day
        GROUP BY movie_name ORDER BY count(*) DESC, movie_name LIMIT 1) AS title,
       users, users_before
FROM t WHERE rank <= 10
"""
