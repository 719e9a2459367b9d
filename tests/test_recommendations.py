"""Held-out accuracy of the recommendations: one favorite per user with at
least three is hidden from training, and the top ten must find more of them
than the ten most popular movies do; and taste must count where there is any."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from table_folders import scale_dir
from marquee.operators import accounts
from marquee.operators.recommendations import recommend
from marquee.sources.tables import read_table


def test_recommendations_find_held_out_favorites(spark):
    base = scale_dir("0.01")
    flat = accounts.links_with_favorites(read_table(spark, base, "user_favorite"),
                                         read_table(spark, base, "favorite_list"))
    pairs = flat.groupBy("user_id", "api_id").agg(F.count(F.lit(1)).cast("float").alias("strength"))
    per_user = Window.partitionBy("user_id")
    ranked = (pairs.withColumn("r", F.row_number().over(per_user.orderBy(F.xxhash64("user_id", "api_id"))))
              .withColumn("n", F.count(F.lit(1)).over(per_user)))
    held = ranked.filter((F.col("r") == 1) & (F.col("n") >= 3)).select("user_id", "api_id").cache()
    train = ranked.join(held, ["user_id", "api_id"], "left_anti").select("user_id", "api_id", "strength")
    recs = recommend(train, k=10).cache()

    per_user_counts = recs.groupBy("user_id").count()
    assert per_user_counts.filter(F.col("count") > 10).count() == 0
    assert recs.join(train, ["user_id", "api_id"]).count() == 0   # never a movie already held

    hits = recs.join(held, ["user_id", "api_id"]).count()
    popular = (train.groupBy("api_id").agg(F.count_distinct("user_id").alias("fans"))
               .orderBy(F.desc("fans"), "api_id").limit(10))
    assert hits > held.join(popular, "api_id").count()


def test_taste_outweighs_popularity(spark):
    # Made-up users: two circles with movies of their own, and hits that all know.
    rows = [(u, f"hit{m}") for u in range(200) for m in range(6) if (u + m) % 3]
    rows += [(u, f"{'ab'[u % 2]}{m}") for u in range(200) for m in range(8) if (u // 2 + m) % 4]
    rows.append((999, "hit0"))
    top = {}
    for r in recommend(spark.createDataFrame(rows, "user_id long, api_id string"), k=4).collect():
        top.setdefault(r.user_id, []).append((r.rank, r.api_id))
    assert len(top) == 201 and all(sorted(rank for rank, _ in v) == [1, 2, 3, 4] for v in top.values())
    for user, movies in top.items():
        if user < 200:
            # The two missing hits, and the two missing movies of the user's own circle.
            assert sorted(m[0] for _, m in movies) == sorted("hh" + 2 * "ab"[user % 2])
    assert not {(u, m) for u, v in top.items() for _, m in v} & set(rows)
