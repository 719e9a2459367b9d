"""Table changes driven by request tables: register, add favorites, unblock, delete.

Each function takes the current tables and a request DataFrame (one row per
``seq``) and returns the per-request outcomes plus the rows to append or the
new table contents. Writing a new version is left to the caller
(:mod:`marquee.sources.snapshots`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import roles
from marquee.functions.validation import (blank, breaks_column_rule, favorites_items_bad,
                                          violations)
from marquee.operators.admission import admit
from marquee.operators.ids import assign_ids

SIGNUP_TEXT_COLUMNS = ["first_name", "last_name", "username", "password", "email"]
FAVORITE_TEXT_COLUMNS = ["movie_name", "api_id"]


@dataclass
class Registration:
    outcomes: DataFrame      # seq, outcome, user_id, favorite_ids
    new_users: DataFrame     # app_users rows
    new_favorites: DataFrame  # favorite_list rows
    new_links: DataFrame     # user_favorite rows


def signup_outcomes(signups: DataFrame, users: DataFrame) -> DataFrame:
    """seq, outcome (invalid / admitted / duplicate_key) for distinct signups."""
    invalid = (F.size(violations(SIGNUP_TEXT_COLUMNS)) > 0) | favorites_items_bad(F.col("favorites"))
    flagged = signups.withColumn("_invalid", invalid)
    valid = flagged.filter(~F.col("_invalid"))
    decided = admit(valid, users.select("username"), users.select("email"))
    return (flagged.join(decided, "seq", "left")
            .select("seq", F.when(F.col("_invalid"), "invalid")
                    .when(F.col("admitted"), "admitted").otherwise("duplicate_key").alias("outcome")))


def register_users(signups: DataFrame, users: DataFrame, last_user_id: int, last_favorite_id: int) -> Registration:
    """Admit signups, give them ids after the last ones issued, force role ``BASIC_USER`` and
    count 0, and turn each nested favorite into a new favorite linked to the new user."""
    outcomes = signup_outcomes(signups, users)
    admitted = signups.join(outcomes.filter(F.col("outcome") == "admitted").select("seq"), "seq")
    numbered = assign_ids(admitted, ["seq"], last_user_id, "user_id")
    new_users = numbered.select(
        "user_id", "first_name", "last_name", "username", "password",
        F.lit(0).cast("int").alias("fail_time"), "email",
        F.lit(roles.BASIC_USER).cast("int").alias("role"))

    items = numbered.select("seq", "user_id", F.posexplode("favorites").alias("pos", "item"))
    items = assign_ids(items, ["seq", "pos"], last_favorite_id, "favorite_id")
    new_favorites = items.select("favorite_id", F.col("item.movie_name").alias("movie_name"),
                                 F.col("item.api_id").alias("api_id"))
    new_links = items.select("user_id", "favorite_id")
    fav_ids = items.groupBy("seq").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "favorite_id"))),
                    lambda x: x["favorite_id"]).alias("favorite_ids"))
    ids = numbered.select("seq", "user_id").join(fav_ids, "seq", "left").withColumn(
        "favorite_ids", F.coalesce("favorite_ids", F.array().cast("array<bigint>")))
    out = (outcomes.join(ids, "seq", "left")
           .select("seq", "outcome", "user_id", "favorite_ids"))
    return Registration(out, new_users, new_favorites, new_links)


def add_favorites(requests: DataFrame, users: DataFrame, last_favorite_id: int,
                  atomic: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store requested movies as new favorites and link them to their users.

    Two-step form (``atomic=False``): any request with a valid title and id is
    stored; it is ``linked`` when the user exists, else ``orphaned``.
    Atomic form: ``bad_request`` (blank title or id, or user 0), ``invalid``
    (too long), ``unknown_user``, or ``linked`` with favorite and link stored.

    Returns (outcomes: seq, outcome, favorite_id, user_id; new favorites; new links).
    """
    known = users.select("user_id", F.lit(True).alias("_known"))
    r = requests.join(known, "user_id", "left").withColumn(
        "_known", F.coalesce("_known", F.lit(False)))
    too_long = breaks_column_rule(F.col("movie_name")) | breaks_column_rule(F.col("api_id"))
    if atomic:
        bad = blank(F.col("movie_name")) | blank(F.col("api_id")) | (F.col("user_id") == 0)
        outcome = (F.when(bad, "bad_request").when(too_long, "invalid")
                   .when(~F.col("_known"), "unknown_user").otherwise("linked"))
        stored_if = F.col("outcome") == "linked"
    else:
        outcome = (F.when(too_long, "invalid").when(F.col("_known"), "linked")
                   .otherwise("orphaned"))
        stored_if = F.col("outcome") != "invalid"
    r = r.withColumn("outcome", outcome)
    stored = assign_ids(r.filter(stored_if), ["seq"], last_favorite_id, "favorite_id")
    new_favorites = stored.select("favorite_id", "movie_name", "api_id")
    new_links = stored.filter(F.col("outcome") == "linked").select("user_id", "favorite_id")
    outcomes = r.join(stored.select("seq", "favorite_id"), "seq", "left").select(
        "seq", "outcome", "favorite_id", "user_id")
    return outcomes, new_favorites, new_links


def unblock_users(unblocks: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admin unblocks over a snapshot: count to 0 for each named stored user.

    Returns (outcomes: seq, outcome, status, user_id, fail_before; new users).
    """
    admin = roles.is_admin_claim(F.col("requester_role"))
    stored = users.select("username", "user_id", F.col("fail_time").alias("fail_before"))
    r = unblocks.withColumn("_admin", admin)
    hits = r.filter("_admin").join(stored, "username", "left")
    refused = r.filter(~F.col("_admin")).select(
        "seq", F.lit("refused").alias("outcome"), F.lit(203).alias("status"),
        F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("int").alias("fail_before"))
    passed = hits.select(
        "seq", F.when(F.col("user_id").isNull(), "unknown_user").otherwise("unblocked").alias("outcome"),
        F.lit(200).alias("status"), "user_id", "fail_before")
    outcomes = passed.unionByName(refused)
    cleared = outcomes.filter(F.col("outcome") == "unblocked").select("user_id").distinct() \
        .withColumn("_clear", F.lit(True))
    new_users = (users.join(cleared, "user_id", "left")
                 .withColumn("fail_time", F.when(F.col("_clear"), F.lit(0))
                             .otherwise(F.col("fail_time")).cast("int"))
                 .select(*users.columns))
    return outcomes, new_users


def delete_users(deletes: DataFrame, users: DataFrame, links: DataFrame,
                 favorites: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Admin deletes in seq order, cascading to links and to favorites left unlinked.

    Usernames are unique, so the earliest admin delete of a stored name deletes
    it and every later one finds no such user. A favorite goes when it had
    links and all of them belonged to deleted users; favorites that never had
    links stay.

    Returns (outcomes: seq, outcome, status, user_id, links_removed; users, links, favorites).
    """
    admin = roles.is_admin_claim(F.col("requester_role"))
    r = deletes.withColumn("_admin", admin)
    stored = users.select("username", "user_id")
    first = (r.filter("_admin").groupBy("username").agg(F.min("seq").alias("_first"))
             .join(stored, "username"))
    link_counts = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("_links"))
    deleted = first.join(link_counts, "user_id", "left").select(
        F.col("_first").alias("seq"), "user_id",
        F.coalesce("_links", F.lit(0)).alias("links_removed"))
    outcomes = (r.join(deleted, "seq", "left")
                .select("seq",
                        F.when(~F.col("_admin"), "refused")
                        .when(F.col("user_id").isNotNull(), "deleted")
                        .otherwise("unknown_user").alias("outcome"),
                        F.when(~F.col("_admin"), 203).otherwise(200).alias("status"),
                        "user_id", F.coalesce("links_removed", F.lit(0)).cast("bigint")
                        .alias("links_removed")))
    gone = deleted.select("user_id")
    new_users = users.join(gone, "user_id", "left_anti")
    new_links = links.join(gone, "user_id", "left_anti")
    still_linked = new_links.select("favorite_id").distinct()
    had_links = links.select("favorite_id").distinct()
    dropped = had_links.join(still_linked, "favorite_id", "left_anti")
    new_favorites = favorites.join(dropped, "favorite_id", "left_anti")
    return outcomes, new_users, new_links, new_favorites
