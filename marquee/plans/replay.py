"""Replay of the whole request log: all six routes, in ``seq`` order, against
the account tables, with each request's response and the final tables.

The routes interact only through accounts. A registration creates an account
(holding its username and email), an admin delete ends it, and every other
request acts on the account that is live for its username or user id at its
``seq``. So the replay first decides the account lifecycle
(:mod:`marquee.operators.lifecycle`), then serves every route as a bulk job
that resolves names and ids by interval:

* ``/test`` and ``/unblock``: the lockout replay
  (:func:`marquee.operators.lockout.replay_logins`) keyed by account, so a
  deleted account and a later one with the same name keep separate counts;
* ``/auth``: the live account with exactly that username and password;
* ``/users``: admitted signups get dense ids in ``seq`` order, role
  ``BASIC_USER`` and count 0, and their nested favorites are saved;
* ``/addlist``: a valid title and id is always stored as a new favorite and
  linked when the user id is live (else left an orphan);
* ``/delete``: an admin's delete of a live account ends it; its links go, and
  so do favorites whose every link belonged to deleted accounts.

New favorites of both routes take ids in (``seq``, position) order. Response
bodies are JSON with the service's field names; a user's list holds the
favorites linked before the request (sorted by favorite id). Bodies that do
not parse get status 400 and change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import roles
from marquee.functions.validation import (blank, breaks_column_rule, credentials_valid,
                                          favorites_items_bad, violations)
from marquee.operators import lockout
from marquee.operators.accounts import FAVORITE_BYTES, NESTED_FAVORITES_TYPE
from marquee.operators.attach import attach_large
from marquee.operators.ids import assign_ids, max_id
from marquee.operators.lifecycle import BEFORE_ALL, account_lifecycle
from marquee.operators.mutations import SIGNUP_TEXT_COLUMNS
from marquee.session import cut_lineage, work_dir
from marquee.sinks import json_docs
from marquee.sources import snapshots
from marquee.sources.json_requests import parse_bodies
from marquee.sources.tables import read_requests, read_table

RESPONSE_COLUMNS = ["seq", "route", "outcome", "status", "body"]
LISTED_TYPE = "array<struct<favorite_id:bigint,item:string,created:bigint>>"


@dataclass
class Replay:
    responses: DataFrame      # seq, route, outcome, status, body
    app_users: DataFrame
    favorite_list: DataFrame
    user_favorite: DataFrame


def _live(events: DataFrame, accounts: DataFrame, key: str) -> DataFrame:
    """``events`` (seq, key, ...) with the columns of the account live for ``key``
    at the event's seq (null when none). Accounts of one key never overlap."""
    a = accounts.select(key, *[F.col(c).alias(f"a_{c}") for c in accounts.columns if c != key])
    live = (F.col("a_created") < F.col("seq")) & \
        (F.col("a_ended").isNull() | (F.col("seq") < F.col("a_ended")))
    hits = events.select("seq", key).join(a, key).filter(live).drop(key)
    return events.join(hits, "seq", "left")


def _with_documents(answers: DataFrame, accounts: DataFrame, links: DataFrame, favorites: DataFrame) -> DataFrame:
    """``answers`` (seq, user_id, until, ...) with ``body``: the account's document, its list as it was before ``until``.

    An account and each of its favorites are written as JSON once, however many
    answers show them, and only for accounts that some answer shows.
    ``links``: user_id, favorite_id, created.
    """
    shown = answers.select("user_id").distinct()
    item = json_docs.favorite_document(F.col("favorite_id"), F.col("movie_name"), F.col("api_id"))
    listed = (links.join(shown, "user_id", "left_semi").join(favorites, "favorite_id")
              .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct(
                  "favorite_id", item.alias("item"), "created"))).alias("listed")))
    document = json_docs.user_document(
        *[F.col(c) for c in ("user_id", "first_name", "last_name", "username")], F.lit(0), F.col("email"), F.col("role"),
        F.array().cast(NESTED_FAVORITES_TYPE))
    documents = cut_lineage(
        accounts.join(shown, "user_id", "left_semi").join(listed, "user_id", "left")
        .select("user_id", document.alias("document"),
                F.coalesce("listed", F.array().cast(LISTED_TYPE)).alias("listed")))
    before = F.filter("listed", lambda x: x["created"] < F.col("until"))
    return (attach_large(answers, documents, "user_id", F.size("listed") * FAVORITE_BYTES)
            .withColumn("body", json_docs.with_favorites(F.col("document"), F.transform(before, lambda x: x["item"])))
            .drop("document", "listed"))


def replay_requests(bodies: DataFrame, users: DataFrame, favorites: DataFrame,
                    links: DataFrame) -> Replay:
    """Replay distinct logged bodies (seq, route, body, received_at) against the tables."""
    parsed = cut_lineage(parse_bodies(bodies))
    ok = parsed.filter(F.col("outcome") == "ok")
    route = F.col("route")

    # -- lifecycle: registrations and deletes ------------------------------
    signups = ok.filter(route == "/users").withColumn(
        "_invalid", (F.size(violations(SIGNUP_TEXT_COLUMNS)) > 0) | favorites_items_bad(F.col("favorites")))
    deletes = ok.filter(route == "/delete").withColumn(
        "_admin", F.coalesce(F.col("role") == roles.ADMIN, F.lit(False)))
    decisions, lifecycle = account_lifecycle(
        users.select("user_id", "username", "email"),
        signups.filter(~F.col("_invalid")).select("seq", "username", "email"),
        deletes.filter(F.col("_admin") & F.col("username").isNotNull()).select("seq", "username"))
    admitted = cut_lineage(
        lifecycle.filter(F.col("seq").isNotNull()).select("acct", "seq", "created", "ended")
        .join(signups.select("seq", "first_name", "last_name", "username", "password", "email",
                             "favorites"), "seq"))
    numbered = assign_ids(admitted, ["seq"], max_id(users, "user_id"), "user_id")
    stored_accounts = (lifecycle.filter(F.col("seq").isNull()).select("acct", "user_id", "created", "ended")
                       .join(users, "user_id"))
    accounts = cut_lineage(
        stored_accounts.select("acct", "user_id", "created", "ended", "first_name", "last_name",
                               "username", "password", "fail_time", "email", "role")
        .unionByName(numbered.select(
            "acct", "user_id", "created", "ended", "first_name", "last_name", "username",
            "password", F.lit(0).cast("int").alias("fail_time"), "email",
            F.lit(roles.BASIC_USER).cast("int").alias("role"))))

    # -- new favorites and links (registrations and adds) ------------------
    reg_items = numbered.select("seq", "user_id", F.posexplode("favorites").alias("pos", "item")) \
        .select("seq", "pos", "user_id", F.col("item.movie_name").alias("movie_name"),
                F.col("item.api_id").alias("api_id"))
    adds = _live(ok.filter(route == "/addlist").select(
        "seq", "movie_name", "api_id", F.col("user_id").alias("given_id")
    ).withColumn("user_id", F.col("given_id")), accounts, "user_id")
    adds = adds.withColumn("_valid", ~(breaks_column_rule(F.col("movie_name"))
                                       | breaks_column_rule(F.col("api_id"))))
    add_items = adds.filter("_valid").select(
        "seq", F.lit(0).alias("pos"),
        F.when(F.col("a_acct").isNotNull(), F.col("user_id")).alias("user_id"),
        "movie_name", "api_id")
    created = cut_lineage(assign_ids(reg_items.unionByName(add_items), ["seq", "pos"],
                                     max_id(favorites, "favorite_id"), "favorite_id"))
    new_links = created.filter(F.col("user_id").isNotNull()).select(
        "user_id", "favorite_id", F.col("seq").alias("created"))
    all_links = links.select("user_id", "favorite_id", F.lit(BEFORE_ALL).cast("bigint")
                             .alias("created")).unionByName(new_links)
    all_favorites = favorites.unionByName(created.select("favorite_id", "movie_name", "api_id"))

    # -- logins and unblocks, keyed by account ------------------------------
    logins = ok.filter(route.isin("/test", "/unblock")).select(
        "seq", "route", "username", "password", "role", "received_at")
    resolved = _live(logins, accounts, "username")
    key = (F.when(F.col("a_user_id").isNotNull(), F.concat(F.lit("#"), F.col("a_user_id").cast("string")))
           .when(blank(F.col("username")), F.col("username"))
           .otherwise(F.concat(F.lit("?"), F.col("username"))))
    keyed = cut_lineage(resolved.select("seq", "route", key.alias("username"), "password", "role", "received_at"))
    events = cut_lineage(lockout.replay_logins(
        keyed.filter(route == "/test").select("seq", "username", "password", "received_at"),
        keyed.filter(route == "/unblock").select(
            "seq", "username", F.when(F.col("role") == roles.ADMIN, "ADMIN").alias("requester_role"),
            "received_at"),
        accounts.select("user_id", F.concat(F.lit("#"), F.col("user_id").cast("string")).alias("username"),
                        "password", "fail_time")))
    counts = lockout.final_counts(events, accounts.select("user_id", "username", "fail_time"))

    # -- responses ----------------------------------------------------------
    blank_user = json_docs.user_document(
        F.lit(0).cast("bigint"), F.lit(None).cast("string"), F.lit(None).cast("string"),
        F.lit(None).cast("string"), F.lit(0), F.lit(None).cast("string"), F.lit(None).cast("int"),
        F.array().cast(NESTED_FAVORITES_TYPE))

    claims = keyed.filter(route == "/unblock").select(
        "seq", F.coalesce(F.col("role") == roles.ADMIN, F.lit(False)).alias("_admin"))
    login_resp = (
        events.filter("kind = 'A'").select("seq", "user_id", "outcome", F.lit("/test").alias("route"), "status",
                                           F.lit(False).alias("_admin"))
        .unionByName(events.filter("kind = 'U'").join(claims, "seq").select(
            "seq", "user_id", "outcome", F.lit("/unblock").alias("route"),
            F.when(F.col("_admin"), F.lit(200)).otherwise(F.lit(203)).cast("int").alias("status"), "_admin")))
    applied = F.col("outcome").isin("success", "unblock_applied")
    login_out = login_resp.filter(~applied).withColumn("body", F.when(F.col("_admin"), blank_user))

    auth = _live(ok.filter(route == "/auth").select("seq", "route", "username", "password"),
                 accounts, "username")
    matched = credentials_valid(F.col("username"), F.col("password")) & \
        F.coalesce(F.col("password") == F.col("a_password"), F.lit(False))
    auth_out = auth.select(
        "seq", "route",
        F.when(~credentials_valid(F.col("username"), F.col("password")), "bad_request")
        .when(matched, "match").otherwise("no_match").alias("outcome"),
        F.when(matched, F.lit(200)).cast("int").alias("status"),
        F.when(matched, json_docs.principal_document(F.col("a_user_id"), F.col("username"),
                                                     F.col("a_role"))).alias("body"))

    reg_out = (signups.select("seq", "route", "_invalid").join(decisions, "seq", "left")
               .filter(F.col("_invalid") | ~F.coalesce("admitted", F.lit(False)))
               .select("seq", "route", F.when(F.col("_invalid"), "invalid").otherwise("duplicate_key").alias("outcome"),
                       F.lit(None).cast("int").alias("status"), F.lit(None).cast("string").alias("body")))

    # A login shows the favorites linked before it, a registration also its own.
    account_out = _with_documents(
        login_resp.filter(applied).select("seq", "user_id", "route", "outcome", "status", F.col("seq").alias("until"))
        .unionByName(numbered.select(
            "seq", "user_id", F.lit("/users").alias("route"), F.lit("admitted").alias("outcome"),
            F.lit(None).cast("int").alias("status"), (F.col("seq") + 1).alias("until"))),
        accounts, all_links, all_favorites)

    add_out = (adds.select("seq", "_valid", F.col("a_acct").isNotNull().alias("_linked"))
               .join(created.select("seq", "favorite_id", "movie_name", "api_id"), "seq", "left")
               .select("seq", F.lit("/addlist").alias("route"),
                       F.when(~F.col("_valid"), "invalid").when(F.col("_linked"), "linked")
                       .otherwise("orphaned").alias("outcome"),
                       F.lit(None).cast("int").alias("status"),
                       F.when(F.col("_valid"), F.to_json(F.struct(
                           F.col("favorite_id").alias("favoriteId"),
                           F.col("movie_name").alias("movieName"),
                           F.col("api_id").alias("apiId")))).alias("body")))

    # The account a delete ends is the one whose interval ends at its seq.
    ended_here = accounts.filter(F.col("ended").isNotNull()).select(
        "username", F.col("ended").alias("seq"), F.lit(True).alias("_hit"))
    del_out = deletes.select("seq", "route", "username", "_admin").join(
        ended_here, ["username", "seq"], "left").select(
        "seq", "route",
        F.when(~F.col("_admin"), "refused").when(F.col("_hit"), "deleted")
        .otherwise("unknown_user").alias("outcome"),
        F.when(F.col("_admin"), F.lit(200)).otherwise(F.lit(203)).cast("int").alias("status"),
        F.lit(None).cast("string").alias("body"))

    refused_out = parsed.filter(F.col("outcome") != "ok").select(
        "seq", "route", "outcome", F.lit(400).alias("status"), F.lit(None).cast("string").alias("body"))
    responses = login_out.select(*RESPONSE_COLUMNS)
    for part in (account_out, auth_out, reg_out, add_out, del_out, refused_out):
        responses = responses.unionByName(part.select(*RESPONSE_COLUMNS))

    # -- final tables -------------------------------------------------------
    gone = accounts.filter(F.col("ended").isNotNull()).select("user_id", F.lit(True).alias("_gone"))
    final_users = (accounts.filter(F.col("ended").isNull())
                   .join(counts.select("user_id", F.col("fail_after").alias("_f")), "user_id", "left")
                   .withColumn("fail_time", F.coalesce("_f", "fail_time").cast("int"))
                   .select(*[f.name for f in schemas.APP_USERS.fields]))
    marked = all_links.join(gone, "user_id", "left").withColumn("_gone", F.coalesce("_gone", F.lit(False)))
    kept_links = marked.filter(~F.col("_gone")).select("user_id", "favorite_id")
    dropped = marked.groupBy("favorite_id").agg(F.every("_gone").alias("_all")).filter("_all")
    final_favorites = all_favorites.join(dropped, "favorite_id", "left_anti")
    return Replay(responses.select(*RESPONSE_COLUMNS), final_users, final_favorites, kept_links)


def request_log_replay(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Replay every distinct logged request of ``base`` and save the final tables
    and the responses as one new version; returns the responses."""
    r = replay_requests(read_requests(spark, base, "request_bodies"),
                        read_table(spark, base, "app_users"), read_table(spark, base, "favorite_list"),
                        read_table(spark, base, "user_favorite"))
    path = snapshots.write_version(spark, out_root or work_dir(spark, "request_log_replay"), {
        "responses": r.responses, "app_users": r.app_users,
        "favorite_list": r.favorite_list, "user_favorite": r.user_favorite})
    return spark.read.parquet(f"{path}/responses")
