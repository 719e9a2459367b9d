"""Queries over favorites and their links to accounts.

The link table is many-to-many and skewed toward popular movies. Counting
queries aggregate before they join (partial aggregation absorbs hot keys),
and joins on ``favorite_id`` or ``user_id`` spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.validation import identity_key, identity_key_sql
from marquee.operators import accounts
from marquee.sources.tables import read_table


def _tables(spark: SparkSession, base: str):
    return (read_table(spark, base, "app_users"), read_table(spark, base, "user_favorite"),
            read_table(spark, base, "favorite_list"))


def users_with_favorites(spark: SparkSession, base: str) -> DataFrame:
    """Each account with its favorites nested by favorite id; ``[]`` when none."""
    users, links, favorites = _tables(spark, base)
    return accounts.users_with_favorites(users.select("user_id", "username"), links, favorites) \
        .select("user_id", "username", "favorites")


def user_favorite_summary(spark: SparkSession, base: str) -> DataFrame:
    """Each account with its number of favorites and their titles in code-point order."""
    users, links, favorites = _tables(spark, base)
    flat = accounts.links_with_favorites(links, favorites)
    per_user = flat.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("favorite_count"),
        F.sort_array(F.collect_list("movie_name")).alias("titles"))
    return (users.select("user_id").join(per_user, "user_id", "left")
            .select("user_id", F.coalesce("favorite_count", F.lit(0)).alias("favorite_count"),
                    F.coalesce("titles", F.array().cast("array<string>")).alias("titles")))


def favorites_by_user(spark: SparkSession, base: str) -> DataFrame:
    """Every link with its favorite's title and movie id; repeated links repeat."""
    _, links, favorites = _tables(spark, base)
    return accounts.links_with_favorites(links, favorites)


FAVORITES_BY_USER_SQL = """
SELECT l.user_id, l.favorite_id, f.movie_name, f.api_id
FROM user_favorite l JOIN favorite_list f ON f.favorite_id = l.favorite_id
"""


def favorites_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Every favorite id referenced by a link, resolved to its favorite or nothing."""
    _, links, favorites = _tables(spark, base)
    per_id = links.groupBy("favorite_id").agg(F.count(F.lit(1)).alias("links"))
    hit = favorites.withColumn("found", F.lit(True))
    return (per_id.join(hit, "favorite_id", "left")
            .select("favorite_id", F.coalesce("found", F.lit(False)).alias("found"),
                    "movie_name", "api_id", "links"))


FAVORITES_BY_ID_SQL = """
WITH l AS (SELECT favorite_id, count(*) AS links FROM user_favorite GROUP BY favorite_id)
SELECT l.favorite_id, f.favorite_id IS NOT NULL AS found, f.movie_name, f.api_id, l.links
FROM l LEFT JOIN favorite_list f ON f.favorite_id = l.favorite_id
"""


def orphan_favorites(spark: SparkSession, base: str) -> DataFrame:
    """Favorites no link points to."""
    _, links, favorites = _tables(spark, base)
    return favorites.join(links.select("favorite_id"), "favorite_id", "left_anti")


ORPHAN_FAVORITES_SQL = """
SELECT favorite_id, movie_name, api_id FROM favorite_list f
WHERE NOT EXISTS (SELECT 1 FROM user_favorite l WHERE l.favorite_id = f.favorite_id)
"""


def dangling_links(spark: SparkSession, base: str) -> DataFrame:
    """Links whose user or favorite is missing; empty on consistent tables."""
    users, links, favorites = _tables(spark, base)
    pairs = links.groupBy("user_id", "favorite_id").agg(F.count(F.lit(1)).alias("copies"))
    u = users.select("user_id", F.lit(True).alias("_u"))
    f = favorites.select("favorite_id", F.lit(True).alias("_f"))
    checked = pairs.join(u, "user_id", "left").join(f, "favorite_id", "left")
    missing = (F.when(F.col("_u").isNull() & F.col("_f").isNull(), "both")
               .when(F.col("_u").isNull(), "user").when(F.col("_f").isNull(), "favorite"))
    return checked.select("user_id", "favorite_id", missing.alias("missing"), "copies") \
        .filter(F.col("missing").isNotNull())


DANGLING_LINKS_SQL = """
SELECT l.user_id, l.favorite_id,
       CASE WHEN u.user_id IS NULL AND f.favorite_id IS NULL THEN 'both'
            WHEN u.user_id IS NULL THEN 'user' ELSE 'favorite' END AS missing,
       count(*) AS copies
FROM user_favorite l LEFT JOIN app_users u ON u.user_id = l.user_id
LEFT JOIN favorite_list f ON f.favorite_id = l.favorite_id
WHERE u.user_id IS NULL OR f.favorite_id IS NULL
GROUP BY 1, 2, 3
"""


def shared_favorites(spark: SparkSession, base: str) -> DataFrame:
    """Favorites linked to two or more distinct users, with those users."""
    _, links, favorites = _tables(spark, base)
    per_fav = links.select("favorite_id", "user_id").distinct().groupBy("favorite_id").agg(
        F.count(F.lit(1)).alias("users"), F.sort_array(F.collect_list("user_id")).alias("user_ids"))
    return (per_fav.filter(F.col("users") >= 2)
            .join(favorites.select("favorite_id", "movie_name"), "favorite_id", "left")
            .select("favorite_id", "users", "user_ids", "movie_name"))


def _users_per_api_id(links: DataFrame, favorites: DataFrame) -> DataFrame:
    """Distinct linked users per exact movie id.

    (api_id, user_id) pairs are made distinct first, a shuffle on both
    columns, so a popular movie is spread over many tasks before the count.
    """
    flat = accounts.links_with_favorites(links, favorites)
    return (flat.select("api_id", "user_id").distinct()
            .groupBy("api_id").agg(F.count(F.lit(1)).alias("users")))


def movie_favorite_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per movie id: stored favorites, distinct linking users and distinct titles."""
    _, links, favorites = _tables(spark, base)
    per_api = favorites.groupBy("api_id").agg(
        F.count(F.lit(1)).alias("favorites"), F.count_distinct("movie_name").alias("titles"))
    users = _users_per_api_id(links, favorites)
    return (per_api.join(users, "api_id", "left")
            .select("api_id", "favorites", F.coalesce("users", F.lit(0)).alias("users"), "titles"))


MOVIE_FAVORITE_COUNTS_SQL = """
SELECT f.api_id, count(DISTINCT f.favorite_id) AS favorites,
       count(DISTINCT l.user_id) AS users, count(DISTINCT f.movie_name) AS titles
FROM favorite_list f LEFT JOIN user_favorite l ON l.favorite_id = f.favorite_id
GROUP BY f.api_id
"""


def top_favorited_movies(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The ``top`` movie ids favored by the most distinct users, with their most
    common title (ties to the smallest)."""
    _, links, favorites = _tables(spark, base)
    users = _users_per_api_id(links, favorites)
    all_ids = favorites.select("api_id").distinct()
    ranked = (all_ids.join(users, "api_id", "left")
              .select("api_id", F.coalesce("users", F.lit(0)).alias("users"))
              .orderBy(F.desc("users"), "api_id").limit(top))
    title_counts = favorites.groupBy("api_id", "movie_name").agg(F.count(F.lit(1)).alias("n"))
    best = title_counts.groupBy("api_id").agg(
        F.min_by("movie_name", F.struct(-F.col("n"), F.col("movie_name"))).alias("title"))
    w = Window.orderBy(F.desc("users"), "api_id")
    return (ranked.join(best, "api_id", "left")
            .select(F.row_number().over(w).cast("int").alias("rank"), "api_id",
                    F.col("users").cast("bigint").alias("users"), "title"))


TOP_FAVORITED_MOVIES_SQL = """
WITH u AS (
  SELECT f.api_id, count(DISTINCT l.user_id) AS users
  FROM favorite_list f LEFT JOIN user_favorite l ON l.favorite_id = f.favorite_id
  GROUP BY f.api_id),
t AS (
  SELECT api_id, movie_name,
         row_number() OVER (PARTITION BY api_id ORDER BY count(*) DESC, movie_name) AS r
  FROM favorite_list GROUP BY api_id, movie_name)
SELECT CAST(row_number() OVER (ORDER BY u.users DESC, u.api_id) AS INTEGER) AS rank,
       u.api_id, u.users, t.movie_name AS title
FROM u JOIN t ON t.api_id = u.api_id AND t.r = 1
ORDER BY u.users DESC, u.api_id LIMIT 10
"""


def title_variants_per_api_id(spark: SparkSession, base: str) -> DataFrame:
    """Movie ids stored under two or more exact title spellings."""
    favorites = read_table(spark, base, "favorite_list")
    distinct_titles = favorites.select("api_id", "movie_name").distinct()
    per_api = distinct_titles.groupBy("api_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list("movie_name")).alias("variants"),
        F.count_distinct(identity_key(F.col("movie_name"))).alias("normalized_variants"))
    return per_api.filter(F.col("_n") >= 2).select("api_id", "variants", "normalized_variants")


def repeated_user_favorites(spark: SparkSession, base: str) -> DataFrame:
    """Users holding the same movie id as two or more separate favorites."""
    _, links, favorites = _tables(spark, base)
    flat = accounts.links_with_favorites(links.distinct(), favorites)
    per_pair = flat.groupBy("user_id", "api_id").agg(
        F.sort_array(F.collect_list("favorite_id")).alias("favorite_ids"),
        F.sort_array(F.collect_set("movie_name")).alias("titles"))
    return per_pair.filter(F.size("favorite_ids") >= 2).select(
        "user_id", "api_id", "favorite_ids", "titles")


def movie_likes_totals(spark: SparkSession, base: str) -> DataFrame:
    """Stored like counts summed per exact title."""
    likes = read_table(spark, base, "movie_likes")
    return likes.groupBy("title").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("likes").alias("likes"),
        F.count_if(F.col("likes").isNull()).alias("unknown_entries"))


MOVIE_LIKES_TOTALS_SQL = """
SELECT title, count(*) AS entries, sum(likes) AS likes,
       count(*) FILTER (WHERE likes IS NULL) AS unknown_entries
FROM movie_likes GROUP BY title
"""


SHARED_FAVORITES_SQL = """
WITH l AS (SELECT DISTINCT user_id, favorite_id FROM user_favorite)
SELECT l.favorite_id, count(*) AS users, list_sort(list(l.user_id)) AS user_ids, f.movie_name
FROM l LEFT JOIN favorite_list f ON f.favorite_id = l.favorite_id
GROUP BY l.favorite_id, f.movie_name
HAVING count(*) >= 2
"""

REPEATED_USER_FAVORITES_SQL = """
WITH j AS (SELECT DISTINCT uf.user_id, f.api_id, f.favorite_id, f.movie_name
           FROM user_favorite uf JOIN favorite_list f ON f.favorite_id = uf.favorite_id)
SELECT user_id, api_id, list_sort(list(DISTINCT favorite_id)) AS favorite_ids,
       list_sort(list(DISTINCT movie_name)) AS titles
FROM j GROUP BY user_id, api_id
HAVING count(DISTINCT favorite_id) >= 2
"""

USER_FAVORITE_SUMMARY_SQL = """
SELECT u.user_id, count(f.favorite_id) AS favorite_count,
       coalesce(list_sort(list(f.movie_name) FILTER (WHERE f.favorite_id IS NOT NULL)),
                []::VARCHAR[]) AS titles
FROM app_users u
LEFT JOIN user_favorite uf ON uf.user_id = u.user_id
LEFT JOIN favorite_list f ON f.favorite_id = uf.favorite_id
GROUP BY u.user_id
"""

USERS_WITH_FAVORITES_SQL = """
SELECT u.user_id, u.username,
       coalesce(list_sort(list(struct_pack(favorite_id := f.favorite_id, movie_name := f.movie_name,
                                           api_id := f.api_id))
                          FILTER (WHERE f.favorite_id IS NOT NULL)),
                []::STRUCT(favorite_id BIGINT, movie_name VARCHAR, api_id VARCHAR)[]) AS favorites
FROM app_users u
LEFT JOIN user_favorite uf ON uf.user_id = u.user_id
LEFT JOIN favorite_list f ON f.favorite_id = uf.favorite_id
GROUP BY u.user_id, u.username
"""

TITLE_VARIANTS_PER_API_ID_SQL = f"""
WITH d AS (SELECT DISTINCT api_id, movie_name FROM favorite_list)
SELECT api_id, list_sort(list(movie_name)) AS variants,
       count(DISTINCT {identity_key_sql("movie_name")}) AS normalized_variants
FROM d GROUP BY api_id HAVING count(*) >= 2
"""
