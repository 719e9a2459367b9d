"""Erasing accounts from the stored tables and from the logs that name them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.roles import is_admin_claim
from marquee.session import cut_lineage
from marquee.sources.json_requests import INTEGRAL, field_type, json_object

#: The tables in which an account leaves traces.
TRACED = ("app_users", "user_favorite", "favorite_list", "login_attempts", "login_sources", "admin_requests",
          "favorite_requests", "signup_requests", "request_bodies")


def deleted_accounts(users: DataFrame, admin_requests: DataFrame) -> DataFrame:
    """user_id, username and email of the accounts that an admin asked to delete."""
    named = admin_requests.filter((F.col("route") == "/delete") & is_admin_claim(F.col("requester_role")))
    return users.select("user_id", "username", "email").join(named.select("username"), "username", "left_semi")


def _named_accounts(bodies: DataFrame) -> DataFrame:
    """seq, kind and value of each account that a JSON body names at its top level.

    A userId counts as an integer or as a text of decimal digits. A body that is
    no JSON object, or repeats a name, can't be read; its kind is ``unreadable``.
    """
    read = bodies.select("seq", json_object(F.col("body")).alias("v"))
    v = F.col("v")

    def text(field: str) -> Column:
        return F.when(field_type(v, field) == "STRING", F.try_variant_get(v, f"$.{field}", "string"))

    digits = text("userId")
    number = (F.when(field_type(v, "userId").isin(*INTEGRAL), F.try_variant_get(v, "$.userId", "bigint"))
              .when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint")))
    found = {"username": text("username"), "email": text("email"), "user_id": number.cast("string"),
             "unreadable": F.when(v.isNull(), "")}
    return (read.select("seq", F.explode(F.array(*(
        F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in found.items()))).alias("a"))
        .select("seq", "a.kind", "a.value").where("value is not null"))


def erase_accounts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables in TRACED without the deleted accounts and all that names them.

    Goes with an account: its links; favorites that had links, all from erased
    accounts; attempts and admin requests with its username, and the sources of
    those attempts; favorite requests with its id; signups with its username or
    email; bodies whose JSON object names it, and those that can't be read. Where
    no account is deleted any more, only unreadable bodies go.

    The rows to remove are found as narrow keys and then taken out by an
    anti-join, so bodies and signups move at most once.
    """
    gone = cut_lineage(deleted_accounts(tables["app_users"], tables["admin_requests"]))
    ids, names = gone.select("user_id"), gone.select("username")
    links, favorites = tables["user_favorite"], tables["favorite_list"]
    kept_links = links.join(ids, "user_id", "left_anti")
    unlinked = (links.join(ids, "user_id", "left_semi").select("favorite_id").distinct()
                .join(kept_links, "favorite_id", "left_anti"))
    attempts, signups, bodies = (tables[t] for t in ("login_attempts", "signup_requests", "request_bodies"))
    attempt_seqs = attempts.join(names, "username", "left_semi").select("seq").distinct()
    signup_seqs = (signups.select("seq", "username").join(names, "username", "left_semi").select("seq")
                   .union(signups.select("seq", "email").join(gone, "email", "left_semi").select("seq")).distinct())
    keys = gone.select(F.explode(F.array(
        F.struct(F.lit("username").alias("kind"), F.col("username").alias("value")),
        F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")),
        F.struct(F.lit("user_id").alias("kind"), F.col("user_id").cast("string").alias("value")))).alias("k")) \
        .select("k.*")
    named = cut_lineage(_named_accounts(bodies))
    body_seqs = (named.join(keys, ["kind", "value"], "left_semi").select("seq")
                 .union(named.where("kind = 'unreadable'").select("seq")).distinct())
    return {
        "app_users": tables["app_users"].join(ids, "user_id", "left_anti"),
        "user_favorite": kept_links,
        "favorite_list": favorites.join(unlinked, "favorite_id", "left_anti"),
        "login_attempts": attempts.join(attempt_seqs, "seq", "left_anti"),
        "login_sources": tables["login_sources"].join(attempt_seqs, "seq", "left_anti"),
        "admin_requests": tables["admin_requests"].join(names, "username", "left_anti"),
        "favorite_requests": tables["favorite_requests"].join(ids, "user_id", "left_anti"),
        "signup_requests": signups.join(signup_seqs, "seq", "left_anti"),
        "request_bodies": bodies.join(body_seqs, "seq", "left_anti"),
    }
