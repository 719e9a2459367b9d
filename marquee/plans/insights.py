"""Analytics over favorites and login traffic: groups, sketches, recommendations.

Approximate answers use mergeable sketches computed in partial aggregations
(HyperLogLog for distinct counts, Greenwald-Khanna for quantiles), so no
group's values are ever collected in one place. Where an exact count is as
cheap as a sketch (heavy hitters after a partial count), it is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import accounts
from marquee.operators.graph import user_components
from marquee.operators.recommendations import recommend
from marquee.operators.together import favored_together
from marquee.sources.tables import read_requests, read_table

QUANTILES = (0.5, 0.9, 0.99)


def shared_favorite_groups(spark: SparkSession, base: str) -> DataFrame:
    """Users grouped into components connected through shared favorites."""
    return user_components(read_table(spark, base, "user_favorite"))


def approx_favorites_per_user_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and upper quantiles of favorites held per account."""
    users = read_table(spark, base, "app_users").select("user_id")
    per_user = read_table(spark, base, "user_favorite").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"))
    n = users.join(per_user, "user_id", "left").select(F.coalesce("n", F.lit(0)).alias("n"))
    qs = n.agg(F.percentile_approx("n", list(QUANTILES), 10000).alias("v"))
    return qs.select(F.posexplode("v").alias("i", "links")).select(
        F.get(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i")).alias("q"),
        F.col("links").cast("double").alias("links"))


def approx_distinct_users_per_movie(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct linking users per exact movie id.

    ``lg_k`` 14 gives a relative standard error near 0.8 %; sketches start in
    an exact list mode, so rarely favored movies cost a few bytes each.
    """
    flat = accounts.links_with_favorites(read_table(spark, base, "user_favorite"),
                                         read_table(spark, base, "favorite_list"))
    return flat.groupBy("api_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("approx_users"))


def approx_distinct_attempted_usernames(spark: SparkSession, base: str,
                                        lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct usernames tried at login (exact comparison)."""
    attempts = read_table(spark, base, "login_attempts").filter(F.col("username").isNotNull())
    return attempts.agg(F.hll_sketch_estimate(F.hll_sketch_agg("username", lg_k))
                        .cast("double").alias("distinct_usernames"))


def approx_heavy_attempt_usernames(spark: SparkSession, base: str,
                                   share: float = 0.01) -> DataFrame:
    """Usernames drawing at least ``share`` of all distinct attempts, with counts.

    Counts are exact: after removing redelivered copies, a partial count per
    name costs one row per name per task, which is cheaper than a sketch of
    the same accuracy.
    """
    attempts = read_requests(spark, base, "login_attempts").select("username")
    total = attempts.count()
    per_name = (attempts.filter(F.col("username").isNotNull())
                .groupBy("username").agg(F.count(F.lit(1)).alias("n")))
    return per_name.filter(F.col("n") >= F.lit(share * total)).select(
        "username", F.col("n").cast("double").alias("approx_attempts"))


def movies_favored_together(spark: SparkSession, base: str) -> DataFrame:
    """For each movie, the five others that most of its fans also favor."""
    return favored_together(accounts.links_with_favorites(read_table(spark, base, "user_favorite"),
                                                          read_table(spark, base, "favorite_list")))


MOVIES_FAVORED_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT u.user_id, f.api_id FROM user_favorite u JOIN favorite_list f USING (favorite_id)),
p AS (SELECT a.api_id, b.api_id AS other_api_id, count(*) AS users
      FROM l a JOIN l b ON b.user_id = a.user_id AND b.api_id <> a.api_id GROUP BY 1, 2),
r AS (SELECT api_id, row_number() OVER (PARTITION BY api_id ORDER BY users DESC, other_api_id)::INTEGER AS rank,
             other_api_id, users FROM p)
SELECT * FROM r WHERE rank <= 5
"""


def movie_recommendations(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top ``k`` movies per user, among movies the user has not favored, learned from all users' favorites."""
    flat = accounts.links_with_favorites(read_table(spark, base, "user_favorite"),
                                         read_table(spark, base, "favorite_list"))
    return recommend(flat, k)
