"""Movies that a user may like, from what the fans of its own movies favor beyond chance.

A movie's score for a user is the share of all users who favor it, plus what
the user's own movies say: how many more of their fans favor it than its
popularity explains. Candidates are the most popular movies that the user does
not have and the closest partners of those it has, so the work grows with the
favorites and not with users times movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ids import assign_ids
from marquee.operators.together import favored_together
from marquee.session import cut_lineage

#: Partners looked at for each movie, and the fans that a movie must have before its own count for half.
PARTNERS, STEADY = 10, 50


def _partners(likes: DataFrame, movies: DataFrame, users: int) -> DataFrame:
    """api_id, other_api_id and excess: the share of a movie's fans who favor the other beyond chance."""
    others = movies.select(F.col("api_id").alias("other_api_id"), F.col("fans").alias("other_fans"))
    expected = F.col("fans") * F.col("other_fans") / users
    # Two standard deviations above what popularity alone gives count as chance.
    excess = (F.col("users") - expected - 2 * F.sqrt(expected)) / (F.col("fans") + STEADY)
    return (favored_together(likes, PARTNERS).join(movies, "api_id").join(others, "other_api_id")
            .select("api_id", "other_api_id", excess.alias("excess")).where("excess > 0"))


def recommend(favorites: DataFrame, k: int = 10) -> DataFrame:
    """user_id, api_id, rank and score of the ``k`` best movies for each user in ``favorites`` (user_id, api_id).

    No user gets a movie that it has; a user who has almost all may get fewer
    than ``k``. Equal scores are ranked by api_id.
    """
    likes = cut_lineage(favorites.select("user_id", "api_id").dropna().distinct())
    counted = likes.groupBy("api_id").agg(F.count("user_id").alias("fans")).withColumn("order", -F.col("fans"))
    movies = cut_lineage(assign_ids(counted, ["order", "api_id"], 0, "place").select("api_id", "fans", "place"))
    held = likes.groupBy("user_id").agg(F.count("api_id").alias("held"))
    users, last = held.count(), movies.count()
    if not users:
        return favorites.sparkSession.createDataFrame([], "user_id long, api_id string, rank int, score double")

    # A user with h movies lacks at least k of the k + h most popular ones.
    popular = (held.select("user_id", F.explode(F.sequence(F.lit(1), F.least(F.lit(last), F.col("held") + k))).alias("place"))
               .join(movies.select("place", "api_id"), "place")
               .select("user_id", "api_id", F.lit(0.0).alias("excess")))
    partners = _partners(likes, movies, users)
    close = likes.join(partners, "api_id").select("user_id", F.col("other_api_id").alias("api_id"), "excess")
    scored = (popular.union(close).groupBy("user_id", "api_id").agg(F.sum("excess").alias("excess"))
              .join(likes, ["user_id", "api_id"], "left_anti").join(movies, "api_id").join(held, "user_id")
              .select("user_id", "api_id", (F.col("fans") / users + F.col("excess") / F.col("held")).alias("score")))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "api_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user_id", "api_id", "rank", "score"))
