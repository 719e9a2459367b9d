"""Queries that change the stored tables: registrations, favorite adds, unblocks,
deletes and like-count inserts, plus their validation and outcome totals.

A changing query writes every table it touches under one new snapshot version
(marked complete last) in ``out_root``, and returns the per-request outcomes read
back from that version. Later runs with the same ``out_root`` start from what
earlier ones left there, and never issue an id twice, not even that of a deleted
row. By default each run has a fresh folder under the shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import roles
from marquee.functions.validation import (breaks_column_rule, favorite_request_valid, identity_key_sql,
                                          violations)
from marquee.operators import accounts, mutations
from marquee.operators.admission import admit
from marquee.operators.ids import assign_ids
from marquee.session import cut_lineage
from marquee.sources.store import Store
from marquee.sources.tables import read_requests, read_table


# -- signups ---------------------------------------------------------------

def register_requests(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Register accounts from signups: validate, admit free usernames and emails,
    assign ids, force role and count, and save nested favorites with links."""
    store = Store(spark, "register", out_root, base)
    users, favorites, links = (store.table(t) for t in ("app_users", "favorite_list", "user_favorite"))
    signups = read_requests(spark, base, "signup_requests")
    reg = mutations.register_users(signups, users, store.highest_id("app_users"), store.highest_id("favorite_list"))
    return store.commit({
        "outcomes": reg.outcomes,
        "app_users": users.unionByName(reg.new_users),
        "favorite_list": favorites.unionByName(reg.new_favorites),
        "user_favorite": links.unionByName(reg.new_links),
    })


def admit_unique_users(spark: SparkSession, base: str) -> DataFrame:
    """Which signups with a username and email may take them, in seq order."""
    users = read_table(spark, base, "app_users")
    signups = read_requests(spark, base, "signup_requests")
    present = signups.filter((F.col("username").isNotNull()) & (F.col("username") != "")
                             & F.col("email").isNotNull() & (F.col("email") != ""))
    return admit(present, users.select("username"), users.select("email"))


def signup_outcome_totals(spark: SparkSession, base: str) -> DataFrame:
    """Number of signups and of nested favorites per registration outcome."""
    users = read_table(spark, base, "app_users")
    signups = read_requests(spark, base, "signup_requests")
    out = mutations.signup_outcomes(signups, users)
    return (out.join(signups.select("seq", F.coalesce(F.size("favorites"), F.lit(0)).alias("_n")), "seq")
            .groupBy("outcome").agg(F.count(F.lit(1)).alias("requests"),
                                    F.sum("_n").cast("bigint").alias("nested_favorites")))


def check_columns(spark: SparkSession, base: str) -> DataFrame:
    """Signup and favorite requests that break a stored-column rule, naming the columns."""
    signups = read_requests(spark, base, "signup_requests").select(
        F.lit("signup_requests").alias("source"), "seq",
        violations(mutations.SIGNUP_TEXT_COLUMNS).alias("violations"))
    favs = read_requests(spark, base, "favorite_requests").select(
        F.lit("favorite_requests").alias("source"), "seq",
        violations(mutations.FAVORITE_TEXT_COLUMNS).alias("violations"))
    return signups.unionByName(favs).filter(F.size("violations") > 0)


# -- favorite requests -----------------------------------------------------

def addlist_requests(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """The add-favorite route: store each valid request as a new favorite; link it
    when the user exists, else leave it orphaned."""
    store = Store(spark, "addlist", out_root, base)
    users, favorites, links = (store.table(t) for t in ("app_users", "favorite_list", "user_favorite"))
    reqs = read_requests(spark, base, "favorite_requests")
    outcomes, new_favs, new_links = mutations.add_favorites(reqs, users, store.highest_id("favorite_list"))
    return store.commit({
        "outcomes": outcomes,
        "favorite_list": favorites.unionByName(new_favs),
        "user_favorite": links.unionByName(new_links),
    })


def add_favorites_atomic(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Add favorites only for valid requests naming a stored user; no orphans."""
    store = Store(spark, "addlist_atomic", out_root, base)
    users, favorites, links = (store.table(t) for t in ("app_users", "favorite_list", "user_favorite"))
    reqs = read_requests(spark, base, "favorite_requests")
    outcomes, new_favs, new_links = mutations.add_favorites(reqs, users, store.highest_id("favorite_list"), atomic=True)
    result = store.commit({
        "outcomes": outcomes,
        "favorite_list": favorites.unionByName(new_favs),
        "user_favorite": links.unionByName(new_links),
    })
    return result.select("seq", "outcome", "favorite_id")


def validate_favorite_requests(spark: SparkSession, base: str) -> DataFrame:
    """Each favorite request marked valid or bad before any lookup."""
    reqs = read_requests(spark, base, "favorite_requests")
    return reqs.select("seq", "user_id", favorite_request_valid(
        F.col("movie_name"), F.col("api_id"), F.col("user_id")).alias("valid"))


VALIDATE_FAVORITE_REQUESTS_SQL = """
SELECT DISTINCT seq, user_id,
       NOT (movie_name IS NULL OR movie_name = '' OR api_id IS NULL OR api_id = ''
            OR user_id = 0) AS valid
FROM favorite_requests
"""


def favorite_request_outcome_totals(spark: SparkSession, base: str) -> DataFrame:
    """Outcome counts of the two-step and the atomic add-favorite forms."""
    users = read_table(spark, base, "app_users")
    reqs = read_requests(spark, base, "favorite_requests")
    known = users.select("user_id", F.lit(True).alias("_known"))
    r = reqs.join(known, "user_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))
    too_long = breaks_column_rule(F.col("movie_name")) | breaks_column_rule(F.col("api_id"))
    two_step = F.when(too_long, "invalid").when(F.col("_known"), "linked").otherwise("orphaned")
    valid = favorite_request_valid(F.col("movie_name"), F.col("api_id"), F.col("user_id"))
    atomic = (F.when(~valid, "bad_request").when(too_long, "invalid")
              .when(~F.col("_known"), "unknown_user").otherwise("linked"))
    both = r.select(F.explode(F.array(
        F.struct(F.lit("two_step").alias("form"), two_step.alias("outcome")),
        F.struct(F.lit("atomic").alias("form"), atomic.alias("outcome")))).alias("x"))
    return both.groupBy(F.col("x.form").alias("form"), F.col("x.outcome").alias("outcome")) \
        .agg(F.count(F.lit(1)).alias("requests"))


FAVORITE_REQUEST_OUTCOME_TOTALS_SQL = """
WITH r AS (
  SELECT DISTINCT f.seq, f.movie_name, f.api_id, f.user_id,
         EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = f.user_id) AS known
  FROM favorite_requests f),
c AS (
  SELECT *, (movie_name IS NULL OR movie_name = '' OR length(movie_name) > 255
             OR api_id IS NULL OR api_id = '' OR length(api_id) > 255) AS too_long,
            (movie_name IS NULL OR movie_name = '' OR api_id IS NULL OR api_id = ''
             OR user_id = 0) AS bad
  FROM r)
SELECT 'two_step' AS form,
       CASE WHEN too_long THEN 'invalid' WHEN known THEN 'linked' ELSE 'orphaned' END AS outcome,
       count(*) AS requests
FROM c GROUP BY 1, 2
UNION ALL
SELECT 'atomic', CASE WHEN bad THEN 'bad_request' WHEN too_long THEN 'invalid'
                      WHEN NOT known THEN 'unknown_user' ELSE 'linked' END, count(*)
FROM c GROUP BY 1, 2
"""


# -- admin requests --------------------------------------------------------

def admin_gate(spark: SparkSession, base: str) -> DataFrame:
    """Each admin request passes only when the claimed role is exactly ADMIN."""
    admin = read_requests(spark, base, "admin_requests")
    passed = roles.is_admin_claim(F.col("requester_role"))
    return admin.select("seq", "route", passed.alias("passed"),
                        F.when(passed, F.lit(None)).otherwise(F.lit(203)).cast("int").alias("status"))


ADMIN_GATE_SQL = """
SELECT DISTINCT seq, route, coalesce(requester_role = 'ADMIN', false) AS passed,
       CASE WHEN coalesce(requester_role = 'ADMIN', false) THEN NULL ELSE 203 END AS status
FROM admin_requests
"""


def unblock_requests(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """The unblock route over a snapshot: admins reset a named user's count to 0."""
    store = Store(spark, "unblock", out_root, base)
    admin = read_requests(spark, base, "admin_requests").filter(F.col("route") == "/unblock")
    outcomes, new_users = mutations.unblock_users(admin, store.table("app_users"))
    return store.commit({"outcomes": outcomes, "app_users": new_users})


UNBLOCK_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT seq, username, requester_role FROM admin_requests WHERE route = '/unblock')
SELECT r.seq,
       CASE WHEN r.requester_role IS DISTINCT FROM 'ADMIN' THEN 'refused'
            WHEN u.user_id IS NULL THEN 'unknown_user' ELSE 'unblocked' END AS outcome,
       CASE WHEN r.requester_role IS DISTINCT FROM 'ADMIN' THEN 203 ELSE 200 END AS status,
       CASE WHEN r.requester_role = 'ADMIN' THEN u.user_id END AS user_id,
       CASE WHEN r.requester_role = 'ADMIN' THEN u.fail_time END AS fail_before
FROM r LEFT JOIN app_users u ON u.username = r.username
"""


def delete_requests(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """The delete route: admins delete named users, their links, and the favorites
    no remaining user links to."""
    store = Store(spark, "delete", out_root, base)
    users, links, favorites = (store.table(t) for t in ("app_users", "user_favorite", "favorite_list"))
    deletes = read_requests(spark, base, "admin_requests").filter(F.col("route") == "/delete")
    outcomes, new_users, new_links, new_favs = mutations.delete_users(deletes, users, links, favorites)
    return store.commit({"outcomes": outcomes, "app_users": new_users, "user_favorite": new_links,
                         "favorite_list": new_favs})


DELETE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT seq, username, requester_role FROM admin_requests WHERE route = '/delete'),
firsts AS (SELECT username, min(seq) AS seq FROM r WHERE requester_role = 'ADMIN' GROUP BY username),
d AS (SELECT f.seq, u.user_id FROM firsts f JOIN app_users u ON u.username = f.username)
SELECT r.seq,
       CASE WHEN r.requester_role IS DISTINCT FROM 'ADMIN' THEN 'refused'
            WHEN d.user_id IS NULL THEN 'unknown_user' ELSE 'deleted' END AS outcome,
       CASE WHEN r.requester_role IS DISTINCT FROM 'ADMIN' THEN 203 ELSE 200 END AS status,
       d.user_id,
       (SELECT count(*) FROM user_favorite l WHERE l.user_id = d.user_id) AS links_removed
FROM r LEFT JOIN d ON d.seq = r.seq
"""


def admin_request_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Unblock and delete requests counted by route and outcome over the snapshot."""
    users = read_table(spark, base, "app_users")
    links = read_table(spark, base, "user_favorite")
    favorites = read_table(spark, base, "favorite_list")
    admin = read_requests(spark, base, "admin_requests")
    unb, _ = mutations.unblock_users(admin.filter(F.col("route") == "/unblock"), users)
    dele, _, _, _ = mutations.delete_users(admin.filter(F.col("route") == "/delete"),
                                           users, links, favorites)
    both = (unb.select(F.lit("/unblock").alias("route"), "outcome")
            .unionByName(dele.select(F.lit("/delete").alias("route"), "outcome")))
    return both.groupBy("route", "outcome").agg(F.count(F.lit(1)).alias("requests"))


# Unblock and delete outcomes counted per route, from the two routes' rules.
ADMIN_REQUEST_OUTCOMES_SQL = f"""
WITH u AS ({UNBLOCK_REQUESTS_SQL}), d AS ({DELETE_REQUESTS_SQL})
SELECT '/unblock' AS route, outcome, count(*) AS requests FROM u GROUP BY outcome
UNION ALL
SELECT '/delete' AS route, outcome, count(*) AS requests FROM d GROUP BY outcome
"""

# Signup and favorite requests breaking the stored-column rule, with the columns named.
CHECK_COLUMNS_SQL = """
WITH s AS (SELECT DISTINCT seq, first_name, last_name, username, password, email FROM signup_requests),
f AS (SELECT DISTINCT seq, movie_name, api_id FROM favorite_requests),
v AS (
  SELECT 'signup_requests' AS source, seq, list_filter([
      CASE WHEN first_name IS NULL OR first_name = '' OR length(first_name) > 255 THEN 'first_name' END,
      CASE WHEN last_name IS NULL OR last_name = '' OR length(last_name) > 255 THEN 'last_name' END,
      CASE WHEN username IS NULL OR username = '' OR length(username) > 255 THEN 'username' END,
      CASE WHEN password IS NULL OR password = '' OR length(password) > 255 THEN 'password' END,
      CASE WHEN email IS NULL OR email = '' OR length(email) > 255 THEN 'email' END],
      lambda x: x IS NOT NULL) AS violations
  FROM s
  UNION ALL
  SELECT 'favorite_requests' AS source, seq, list_filter([
      CASE WHEN movie_name IS NULL OR movie_name = '' OR length(movie_name) > 255 THEN 'movie_name' END,
      CASE WHEN api_id IS NULL OR api_id = '' OR length(api_id) > 255 THEN 'api_id' END],
      lambda x: x IS NOT NULL) AS violations
  FROM f)
SELECT source, seq, violations FROM v WHERE len(violations) > 0
"""


def merge_duplicate_accounts(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Merge accounts with the same email in different spelling, and hand all their links to the one that stays.

    Links are neither dropped nor added. Returns per merged group the kept account,
    the removed ids and how many links moved.
    """
    store = Store(spark, "merge_accounts", out_root, base)
    users, links = store.table("app_users"), store.table("user_favorite")
    merged = cut_lineage(accounts.duplicate_accounts(users))
    moved = links.join(merged, "user_id", "left")
    per_account = (moved.filter("kept_id is not null").groupBy("user_id").agg(F.count("favorite_id").alias("links")))
    groups = (merged.join(per_account, "user_id", "left").groupBy("kept_id").agg(
        F.sort_array(F.collect_list("user_id")).alias("merged_ids"),
        F.coalesce(F.sum("links"), F.lit(0)).alias("links_moved")))
    outcomes = groups.join(users.select(F.col("user_id").alias("kept_id"), "email"), "kept_id").select(
        F.col("kept_id").alias("user_id"), "email", "merged_ids", "links_moved")
    return store.commit({
        "outcomes": outcomes, "app_users": users.join(merged, "user_id", "left_anti"),
        "user_favorite": moved.select(F.coalesce("kept_id", "user_id").alias("user_id"), "favorite_id")})


MERGE_DUPLICATE_ACCOUNTS_SQL = f"""
WITH k AS (SELECT user_id, email, {identity_key_sql("email")} AS key FROM app_users),
g AS (SELECT key, min(user_id) AS kept, list(user_id ORDER BY user_id) AS ids FROM k WHERE key <> '' GROUP BY key
      HAVING count(*) > 1)
SELECT g.kept AS user_id, k.email, g.ids[2:] AS merged_ids,
       (SELECT count(*) FROM user_favorite l WHERE list_contains(g.ids[2:], l.user_id)) AS links_moved
FROM g JOIN k ON k.user_id = g.kept
"""


# -- like counts -----------------------------------------------------------

def insert_movie_likes(spark: SparkSession, likes: DataFrame, offered: DataFrame,
                       out_root: str | None = None) -> DataFrame:
    """Append offered like-count rows (source_id, title, likes) to ``likes`` under new
    ids, in source_id order, after checking the title; no de-duplication.

    Stored rows get the highest movie_id ever issued + their rank among stored rows;
    the new table is written as a new version and the outcomes are returned.
    """
    store = Store(spark, "movie_likes", out_root)
    checked = offered.withColumn("_invalid", breaks_column_rule(F.col("title")))
    stored = assign_ids(checked.filter(~F.col("_invalid")), ["source_id"],
                        store.highest_id("movie_likes", likes), "new_id")
    outcomes = (checked.join(stored.select("source_id", "new_id"), "source_id", "left")
                .select("source_id",
                        F.when(F.col("_invalid"), "invalid").otherwise("stored").alias("outcome"),
                        "new_id"))
    appended = stored.select(F.col("new_id").alias("movie_id"), "title", "likes")
    return store.commit({"outcomes": outcomes, "movie_likes": likes.unionByName(appended)})


def refresh_movie_likes(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Set every stored like count to the number of users who favor that exact title, and add missing titles.

    Stored rows keep their ids, repeated titles all take the same number, and a
    title that nobody favors gets 0. A new title gets one row with an id above
    all ever issued, in the order of titles. Returns one row per title: its likes,
    how many rows it had, and how many of those changed (a null count always did).
    """
    store = Store(spark, "refresh_likes", out_root, base)
    stored = store.table("movie_likes")
    per_title = cut_lineage(
        read_table(spark, base, "user_favorite").join(read_table(spark, base, "favorite_list"), "favorite_id")
        .groupBy(F.col("movie_name").alias("title")).agg(F.count_distinct("user_id").alias("now")))
    updated = (stored.join(per_title, "title", "left")
               .select("movie_id", "title", F.coalesce("now", F.lit(0)).alias("likes"), F.col("likes").alias("before")))
    missing = per_title.join(stored, "title", "left_anti")
    new = assign_ids(missing, ["title"], store.highest_id("movie_likes"), "movie_id").select(
        "movie_id", "title", F.col("now").alias("likes"))
    changes = (updated.withColumn("stored", F.lit(1))
               .unionByName(new.withColumn("before", F.lit(None).cast("bigint")).withColumn("stored", F.lit(0)))
               .groupBy("title").agg(
                   F.max("likes").alias("likes"), F.sum("stored").alias("stored_rows"),
                   F.count_if((F.col("stored") == 1) & ~F.col("before").eqNullSafe(F.col("likes"))).alias("changed_rows")))
    return store.commit({"movie_likes": updated.drop("before").unionByName(new), "changes": changes}, "changes")


REFRESH_MOVIE_LIKES_SQL = """
WITH n AS (SELECT f.movie_name AS title, count(DISTINCT l.user_id) AS likes
           FROM user_favorite l JOIN favorite_list f USING (favorite_id) GROUP BY 1)
SELECT coalesce(m.title, n.title) AS title, coalesce(any_value(n.likes), 0) AS likes, count(m.movie_id) AS stored_rows,
       count(*) FILTER (WHERE m.movie_id IS NOT NULL AND m.likes IS DISTINCT FROM coalesce(n.likes, 0)) AS changed_rows
FROM movie_likes m FULL JOIN n ON n.title = m.title GROUP BY 1
"""


# Sequential admission as a recursive walk in seq order, carrying the taken keys.
ADMIT_UNIQUE_USERS_SQL = """
WITH RECURSIVE s AS (
  SELECT seq, username, email, row_number() OVER (ORDER BY seq) AS rn
  FROM (SELECT DISTINCT seq, username, email FROM signup_requests
        WHERE username IS NOT NULL AND username <> '' AND email IS NOT NULL AND email <> '')),
walk(rn, seq, admitted, names, emails) AS (
  SELECT 0::BIGINT, NULL::BIGINT, NULL::BOOLEAN,
         (SELECT list(username) FROM app_users), (SELECT list(email) FROM app_users)
  UNION ALL
  SELECT s.rn, s.seq,
         NOT list_contains(w.names, s.username) AND NOT list_contains(w.emails, s.email),
         CASE WHEN NOT list_contains(w.names, s.username) AND NOT list_contains(w.emails, s.email)
              THEN list_append(w.names, s.username) ELSE w.names END,
         CASE WHEN NOT list_contains(w.names, s.username) AND NOT list_contains(w.emails, s.email)
              THEN list_append(w.emails, s.email) ELSE w.emails END
  FROM walk w JOIN s ON s.rn = w.rn + 1)
SELECT seq, admitted FROM walk WHERE rn > 0
"""


def _breaks_rule_sql(column: str) -> str:
    return f"({column} IS NULL OR {column} = '' OR length({column}) > 255)"


# Registration outcomes (column rules, then the sequential two-key walk) with totals.
SIGNUP_OUTCOME_TOTALS_SQL = f"""
WITH RECURSIVE d AS (
  SELECT DISTINCT ON (seq) seq, username, email, coalesce(len(favorites), 0) AS items,
         {' OR '.join(_breaks_rule_sql(c) for c in ('first_name', 'last_name', 'username', 'password', 'email'))}
         OR coalesce(len(list_filter(favorites, lambda i: {_breaks_rule_sql('i.movie_name')}
                                                    OR {_breaks_rule_sql('i.api_id')})) > 0, false)
           AS invalid
  FROM signup_requests),
s AS (SELECT seq, username, email, row_number() OVER (ORDER BY seq) AS rn FROM d WHERE NOT invalid),
walk(rn, seq, admitted, names, emails) AS (
  SELECT 0::BIGINT, NULL::BIGINT, NULL::BOOLEAN,
         (SELECT list(username) FROM app_users), (SELECT list(email) FROM app_users)
  UNION ALL
  SELECT s.rn, s.seq,
         NOT list_contains(w.names, s.username) AND NOT list_contains(w.emails, s.email),
         CASE WHEN NOT list_contains(w.names, s.username) AND NOT list_contains(w.emails, s.email)
              THEN list_append(w.names, s.username) ELSE w.names END,
         CASE WHEN NOT list_contains(w.names, s.username) AND NOT list_contains(w.emails, s.email)
              THEN list_append(w.emails, s.email) ELSE w.emails END
  FROM walk w JOIN s ON s.rn = w.rn + 1),
o AS (SELECT d.seq, d.items,
             CASE WHEN d.invalid THEN 'invalid' WHEN w.admitted THEN 'admitted'
                  ELSE 'duplicate_key' END AS outcome
      FROM d LEFT JOIN walk w ON w.seq = d.seq AND w.rn > 0)
SELECT outcome, count(*) AS requests, sum(items)::BIGINT AS nested_favorites FROM o GROUP BY outcome
"""
