"""Queries over the account table: listings, lookups, roles and identity checks.

Each query takes a session and the folder holding the tables, and returns a
DataFrame. Where a query's result can be stated in plain SQL, that SQL sits
beside it as a constant and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import roles
from marquee.functions.validation import credentials_valid, identity_key, identity_key_sql
from marquee.operators import accounts
from marquee.sources.tables import read_requests, read_table


def list_users(spark: SparkSession, base: str) -> DataFrame:
    """All accounts with every stored field but the password."""
    return accounts.without_password(read_table(spark, base, "app_users"))


LIST_USERS_SQL = """
SELECT user_id, first_name, last_name, username, fail_time, email, role FROM app_users
"""


def principals(spark: SparkSession, base: str) -> DataFrame:
    """Each account as its principal: id, username and role name."""
    return accounts.principals(read_table(spark, base, "app_users"))


ROLE_NAME_SQL = """CASE {c} WHEN 0 THEN 'ADMIN' WHEN 1 THEN 'DEV' WHEN 2 THEN 'BASIC_USER'
                   WHEN 3 THEN 'LOCKED' END"""

PRINCIPALS_SQL = f"""
SELECT user_id, username, {ROLE_NAME_SQL.format(c='role')} AS role_name FROM app_users
"""


def decode_roles(spark: SparkSession, base: str) -> DataFrame:
    """Role ordinal to name and display label for every account."""
    return accounts.decode_roles(read_table(spark, base, "app_users"))


DECODE_ROLES_SQL = f"""
SELECT user_id, role, {ROLE_NAME_SQL.format(c='role')} AS role_name,
       CASE role WHEN 0 THEN 'Admin' WHEN 1 THEN 'Dev' WHEN 2 THEN 'Basic User'
                 WHEN 3 THEN 'Locked' END AS role_label
FROM app_users
"""


def encode_requester_roles(spark: SparkSession, base: str) -> DataFrame:
    """The role names claimed in admin requests as ordinals (exact names only)."""
    admin = read_requests(spark, base, "admin_requests")
    return admin.select("seq", "requester_role",
                        roles.role_ordinal(F.col("requester_role")).alias("role_ordinal"))


ENCODE_REQUESTER_ROLES_SQL = """
SELECT DISTINCT seq, requester_role,
       CASE requester_role WHEN 'ADMIN' THEN 0 WHEN 'DEV' THEN 1 WHEN 'BASIC_USER' THEN 2
                           WHEN 'LOCKED' THEN 3 END AS role_ordinal
FROM admin_requests
"""


def users_by_role(spark: SparkSession, base: str) -> DataFrame:
    """Accounts per role, with how many are locked by failures."""
    return accounts.users_by_role(read_table(spark, base, "app_users"))


USERS_BY_ROLE_SQL = f"""
SELECT role, {ROLE_NAME_SQL.format(c='role')} AS role_name, count(*) AS users,
       count(*) FILTER (WHERE fail_time >= 5) AS locked_users
FROM app_users GROUP BY role
"""


def users_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Every user id named in favorite requests, resolved to its account or nothing.

    Request counts are pre-aggregated per id before the join, so a hot id
    costs one row in the shuffle.
    """
    reqs = read_requests(spark, base, "favorite_requests")
    ids = reqs.groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"))
    users = read_table(spark, base, "app_users")
    return accounts.resolve_ids(ids, users).select(
        "user_id", "found", "username", "email", "role", "requests")


USERS_BY_ID_SQL = """
WITH r AS (SELECT user_id, count(DISTINCT seq) AS requests FROM favorite_requests GROUP BY user_id)
SELECT r.user_id, u.user_id IS NOT NULL AS found, u.username, u.email, u.role, r.requests
FROM r LEFT JOIN app_users u ON u.user_id = r.user_id
"""


def users_by_username(spark: SparkSession, base: str) -> DataFrame:
    """Every username named in admin requests, resolved by exact match."""
    admin = read_table(spark, base, "admin_requests")
    names = admin.filter(F.col("username").isNotNull()).select("username").distinct()
    users = read_table(spark, base, "app_users")
    return accounts.resolve_usernames(names, users).select(
        "username", "found", "user_id", "fail_time", "role")


USERS_BY_USERNAME_SQL = """
WITH n AS (SELECT DISTINCT username FROM admin_requests WHERE username IS NOT NULL)
SELECT n.username, u.user_id IS NOT NULL AS found, u.user_id, u.fail_time, u.role
FROM n LEFT JOIN app_users u ON u.username = n.username
"""


def identity_case_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Usernames and emails that differ only by letter case or outer white space.

    Both kinds are stacked into one (kind, normalized, user_id, value) table and
    grouped once; each group's id list is bounded by the rows sharing one
    normalized identity.
    """
    users = read_table(spark, base, "app_users")
    stacked = users.select(
        "user_id",
        F.explode(F.array(
            F.struct(F.lit("username").alias("kind"), F.col("username").alias("value")),
            F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")),
        )).alias("k"))
    norm = stacked.select(
        "user_id", F.col("k.kind").alias("kind"), F.col("k.value").alias("value"),
        identity_key(F.col("k.value")).alias("normalized"))
    grouped = norm.groupBy("kind", "normalized").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list("user_id")).alias("user_ids"),
        F.count_distinct("value").alias("variants"))
    return grouped.filter(F.col("_n") >= 2).select("kind", "normalized", "user_ids", "variants")


def validate_credentials(spark: SparkSession, base: str) -> DataFrame:
    """Each login attempt marked valid or bad before any lookup."""
    attempts = read_requests(spark, base, "login_attempts")
    return attempts.select("seq", "username",
                           credentials_valid(F.col("username"), F.col("password")).alias("valid"))


VALIDATE_CREDENTIALS_SQL = """
SELECT DISTINCT seq, username,
       NOT (username IS NULL OR username = '' OR password IS NULL OR password = '') AS valid
FROM login_attempts
"""


def match_credentials(spark: SparkSession, base: str) -> DataFrame:
    """For each login attempt, the account with exactly that username and password."""
    attempts = read_requests(spark, base, "login_attempts")
    users = read_table(spark, base, "app_users")
    return accounts.match_credentials(attempts, users).select("seq", "outcome", "user_id", "role")


MATCH_CREDENTIALS_SQL = """
WITH a AS (SELECT DISTINCT seq, username, password FROM login_attempts)
SELECT a.seq,
       CASE WHEN a.username IS NULL OR a.username = '' OR a.password IS NULL OR a.password = ''
            THEN 'bad_request' WHEN u.user_id IS NOT NULL THEN 'match' ELSE 'no_match' END AS outcome,
       u.user_id, u.role
FROM a LEFT JOIN app_users u
  ON u.username = a.username AND u.password = a.password
 AND a.username <> '' AND a.password <> ''
"""


IDENTITY_CASE_COLLISIONS_SQL = f"""
WITH s AS (SELECT 'username' AS kind, user_id, username AS value FROM app_users
           UNION ALL
           SELECT 'email' AS kind, user_id, email AS value FROM app_users)
SELECT kind, {identity_key_sql("value")} AS normalized, list_sort(list(user_id)) AS user_ids,
       count(DISTINCT value) AS variants
FROM s GROUP BY kind, {identity_key_sql("value")} HAVING count(*) >= 2
"""
