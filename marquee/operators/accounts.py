"""Account lookups and nested views.

Single-row lookups of the service (by id, by name, by credentials) become
joins of a request table against the account table. All are equi-joins, so
Spark picks broadcast or sort-merge by size, and adaptive execution splits a
hot key on the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import roles
from marquee.functions.validation import credentials_valid, identity_key

PUBLIC_USER_COLUMNS = ["user_id", "first_name", "last_name", "username", "fail_time", "email", "role"]


def without_password(users: DataFrame) -> DataFrame:
    """Every account column except the password."""
    return users.select(*PUBLIC_USER_COLUMNS)


def principals(users: DataFrame) -> DataFrame:
    """Each account narrowed to id, username and role name."""
    return users.select("user_id", "username", roles.role_name(F.col("role")).alias("role_name"))


def decode_roles(users: DataFrame) -> DataFrame:
    """Role ordinal to name and label for every account."""
    return users.select("user_id", "role",
                        roles.role_name(F.col("role")).alias("role_name"),
                        roles.role_label(F.col("role")).alias("role_label"))


def users_by_role(users: DataFrame) -> DataFrame:
    """Accounts per stored role, and how many of them have 5 or more failures."""
    return (users.groupBy("role")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count_if(F.col("fail_time") >= 5).alias("locked_users"))
            .select("role", roles.role_name(F.col("role")).alias("role_name"),
                    "users", "locked_users"))


def resolve_ids(ids: DataFrame, users: DataFrame) -> DataFrame:
    """Left join requested ``user_id`` values to accounts; ``found`` marks hits."""
    hit = users.select("user_id", "username", "email", "role", F.lit(True).alias("_hit"))
    return (ids.join(hit, "user_id", "left")
            .withColumn("found", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit"))


def resolve_usernames(names: DataFrame, users: DataFrame) -> DataFrame:
    """Left join requested usernames (exact, case-sensitive) to accounts."""
    hit = users.select("username", "user_id", "fail_time", "role", F.lit(True).alias("_hit"))
    return (names.join(hit, "username", "left")
            .withColumn("found", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit"))


def match_credentials(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """For each attempt: ``bad_request``, ``match`` or ``no_match``, with the
    matched account's id and role. The failure count plays no part.

    Invalid attempts never reach the join, which keeps null and empty names
    (a potential hot key) out of the shuffle.
    """
    valid = credentials_valid(F.col("username"), F.col("password"))
    a = attempts.withColumn("_valid", valid)
    keys = users.select("username", "password", "user_id", "role")
    joined = (a.filter("_valid").join(keys, ["username", "password"], "left")
              .withColumn("outcome", F.when(F.col("user_id").isNotNull(), "match")
                          .otherwise("no_match")))
    bad = (a.filter(~F.col("_valid"))
           .withColumn("outcome", F.lit("bad_request"))
           .withColumn("user_id", F.lit(None).cast("bigint"))
           .withColumn("role", F.lit(None).cast("int")))
    cols = [c for c in attempts.columns if c != "password"] + ["outcome", "user_id", "role"]
    return joined.select(*cols).unionByName(bad.select(*cols))


def links_with_favorites(links: DataFrame, favorites: DataFrame) -> DataFrame:
    """Each link joined to its stored favorite; links to missing favorites drop out."""
    return links.join(favorites, "favorite_id", "inner").select(
        "user_id", "favorite_id", "movie_name", "api_id")


def nested_favorites(links: DataFrame, favorites: DataFrame) -> DataFrame:
    """``user_id`` with the list of its favorites, sorted by ``favorite_id``.

    Aggregates per user, so the list of one user is bounded by that user's links.
    """
    flat = links_with_favorites(links, favorites)
    item = F.struct(F.col("favorite_id"), F.col("movie_name"), F.col("api_id"))
    return flat.groupBy("user_id").agg(F.sort_array(F.collect_list(item)).alias("favorites"))


NESTED_FAVORITES_TYPE = "array<struct<favorite_id:bigint,movie_name:string,api_id:string>>"
#: Bytes of a nested favorite, about.
FAVORITE_BYTES = 80


def users_with_favorites(users: DataFrame, links: DataFrame, favorites: DataFrame) -> DataFrame:
    """Every account with its favorites nested; an account without links gets ``[]``."""
    nested = nested_favorites(links, favorites)
    empty = F.array().cast(NESTED_FAVORITES_TYPE)
    return (users.join(nested, "user_id", "left")
            .withColumn("favorites", F.coalesce(F.col("favorites"), empty)))


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """user_id and kept_id of each account to merge into an older one with the same email.

    Emails are the same without outer white space and upper case; empty ones match nothing.
    The account with the lowest id is kept.
    """
    keyed = users.select("user_id", identity_key(F.col("email")).alias("_key")).filter("_key != ''")
    kept = keyed.groupBy("_key").agg(F.min("user_id").alias("kept_id"), F.count("user_id").alias("_n")).filter("_n > 1")
    return keyed.join(kept, "_key").filter("user_id != kept_id").select("user_id", "kept_id")
