"""The movies that most fans of a movie also favor, exactly, without all pairs of a long list.

Users with short lists give one row for each pair of their movies, counted
before any shuffle. A user with thousands of movies would give millions, so the
widest users are counted by movie instead: every movie knows which of them favor
it, and two movies share as many as both name. The best partners by that number
alone are found between the distinct sets of wide users, in square blocks. Added
to the partners that come from short lists, they cover the answer: any other
movie shares no short list, and has no more wide users in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ids import assign_ids
from marquee.session import cut_lineage

#: A user with more movies than this is wide, unless there were more than WIDE_USERS of them.
WIDE = 200
WIDE_USERS = 4096
#: Distinct sets of wide users on a side of a block.
_BLOCK = 2048
_QUERIES = 128


def _best_in_block(top: int):
    """The ``top`` movies for each set of one side, by how many users it shares with those of the other."""
    def run(asked: pa.Table, offered: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
        if asked.num_rows and offered.num_rows:
            sides = asked.column("fans").to_pylist(), offered.column("offered").to_pylist()
            width = 1 + max(fans[-1] for side in sides for fans in side)
            a, b = (np.zeros((len(side), width), np.float32) for side in sides)
            for bits, side in ((a, sides[0]), (b, sides[1])):
                for row, fans in enumerate(side):
                    bits[row, fans] = 1
            firsts = offered.column("firsts").to_pylist()
            movie = np.array([m for movies in firsts for m in movies], np.int64)
            owner = np.repeat(np.arange(len(firsts)), [len(movies) for movies in firsts])
            order = np.argsort(movie)
            movie, owner = movie[order], owner[order]
            sets = asked.column("set").to_numpy()
            for start in range(0, len(a), _QUERIES):
                shared = (a[start:start + _QUERIES] @ b.T).astype(np.int64)[:, owner]
                # More shared users first, then the smaller movie.
                rank = shared * len(movie) - np.arange(len(movie))
                best = np.argpartition(-rank, min(top, len(movie)) - 1, axis=1)[:, :top]
                users = np.take_along_axis(shared, best, 1)
                row, column = np.nonzero(users)
                found.append((sets[start + row], movie[best[row, column]], users[row, column]))
        return pa.table(dict(zip(("set", "other", "users"), map(np.concatenate, zip(*found)))))
    return run


def _wide_partners(by_wide: DataFrame, top: int) -> DataFrame:
    """movie, other, users: each movie's best partners by wide users, from (movie, fans) with sorted fans."""
    order = Window.partitionBy("fans").orderBy("movie")
    firsts = (by_wide.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top + 1)
              .groupBy("fans").agg(F.sort_array(F.collect_list("movie")).alias("firsts")))
    sets = assign_ids(firsts, ["fans"], -1, "set").withColumn("block", F.floor(F.col("set") / _BLOCK))
    blocks = -(-sets.count() // _BLOCK)
    others = F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1))))
    asked = sets.select("set", "fans", F.col("block").alias("rows"), others.alias("columns"))
    offered = sets.select("firsts", F.col("fans").alias("offered"), others.alias("rows"), F.col("block").alias("columns"))
    found = asked.groupBy("rows", "columns").cogroup(offered.groupBy("rows", "columns")).applyInArrow(
        _best_in_block(top + 1), "set long, other long, users long")
    best = Window.partitionBy("set").orderBy(F.desc("users"), "other")
    kept = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top + 1)
    return (by_wide.join(sets.select("fans", "set"), "fans").join(kept, "set").where("movie != other")
            .select("movie", "other", "users"))


def favored_together(likes: DataFrame, top: int = 5, wide: int = WIDE) -> DataFrame:
    """api_id, rank, other_api_id, users: the ``top`` other movies that most fans of a movie also favor.

    ``likes`` has a row for each user_id and api_id, repeats allowed. Equal
    numbers of users are ranked by api_id, by code point. A movie that shares no
    user with another has no row.
    """
    likes = cut_lineage(likes.where("user_id is not null and api_id is not null").select("user_id", "api_id").distinct())
    # Movies are numbered in the order of their ids, so numbers can stand for them in all rankings.
    movies = cut_lineage(assign_ids(likes.select("api_id").distinct(), ["api_id"], -1, "movie"))
    numbered = cut_lineage(likes.join(movies, "api_id").select("user_id", "movie"))
    limit = max(wide, numbered.count() // WIDE_USERS)
    lists = numbered.groupBy("user_id").agg(F.count("movie").alias("n")).where(F.col("n") > limit).select("user_id")
    fans = cut_lineage(assign_ids(lists, ["user_id"], -1, "fan"))

    # No list here is longer than the limit.
    short = (numbered.join(F.broadcast(fans), "user_id", "left_anti").groupBy("user_id")
             .agg(F.collect_list("movie").alias("movies")))
    pairs = (short.select("movies", F.explode("movies").alias("movie"))
             .select("movie", F.explode(F.filter("movies", lambda m: m > F.col("movie"))).alias("other"))
             .groupBy("movie", "other").agg(F.count("other").alias("users")))
    partners = pairs.union(pairs.select("other", "movie", "users"))
    best = Window.partitionBy("movie").orderBy(F.desc("users"), "other")
    if not fans.isEmpty():
        by_wide = cut_lineage(numbered.join(F.broadcast(fans), "user_id").groupBy("movie")
                              .agg(F.sort_array(F.collect_list("fan")).alias("fans")))
        theirs = by_wide.select(F.col("movie").alias("other"), F.col("fans").alias("other_fans"))
        shared = F.coalesce(F.size(F.array_intersect("fans", "other_fans")), F.lit(0))
        partners = (partners.join(by_wide, "movie", "left").join(theirs, "other", "left")
                    .select("movie", "other", (F.col("users") + F.greatest(shared, F.lit(0))).alias("users")))
        leading = partners.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).drop("rank")
        # A pair may come from both sides; the number that counts all users is never the smaller one.
        partners = (leading.union(_wide_partners(by_wide, top)).groupBy("movie", "other")
                    .agg(F.max("users").alias("users")))
    ranked = partners.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    names = movies.select(F.col("movie").alias("other"), F.col("api_id").alias("other_api_id"))
    return ranked.join(movies, "movie").join(names, "other").select(
        "api_id", "rank", "other_api_id", F.col("users").cast("bigint").alias("users"))
