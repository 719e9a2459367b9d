"""Erasing deleted accounts, and a copy of the request log that can be shared."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.functions.json_text import is_object, replace_members
from marquee.operators.erasure import TRACED, erase_accounts
from marquee.session import work_dir
from marquee.sources import snapshots
from marquee.sources.tables import read_requests, read_table


def erase_deleted_accounts(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Erase every trace of deleted accounts from nine tables; per table, the rows removed and kept.

    All cleaned tables are written as one version that is marked complete last,
    so a run that fails on the way leaves the former tables in force.
    """
    tables = {name: read_table(spark, base, name) for name in TRACED}
    path = snapshots.write_version(spark, out_root or work_dir(spark, "erasure"), erase_accounts(tables))
    counts = []
    for name, before in tables.items():
        kept = snapshots.read_version_table(spark, path, name).count()
        counts.append((name, before.count() - kept, kept))
    return spark.createDataFrame(counts, "source string, removed bigint, kept bigint")


# Bodies are checked in their own test: the SQL covers the eight typed tables.
ERASED_ROWS_SQL = """
WITH g AS (SELECT user_id, username, email FROM app_users WHERE username IN (
  SELECT username FROM admin_requests WHERE route = '/delete' AND requester_role = 'ADMIN')),
kept_links AS (SELECT * FROM user_favorite WHERE user_id NOT IN (SELECT user_id FROM g)),
t AS (
  SELECT 'app_users' AS source, user_id IN (SELECT user_id FROM g) AS gone FROM app_users
  UNION ALL SELECT 'user_favorite', user_id IN (SELECT user_id FROM g) FROM user_favorite
  UNION ALL SELECT 'favorite_list', favorite_id IN (SELECT favorite_id FROM user_favorite)
                   AND favorite_id NOT IN (SELECT favorite_id FROM kept_links) FROM favorite_list
  UNION ALL SELECT 'login_attempts', username IN (SELECT username FROM g) FROM login_attempts
  UNION ALL SELECT 'login_sources', seq IN (SELECT seq FROM login_attempts
                   WHERE username IN (SELECT username FROM g)) FROM login_sources
  UNION ALL SELECT 'admin_requests', username IN (SELECT username FROM g) FROM admin_requests
  UNION ALL SELECT 'favorite_requests', user_id IN (SELECT user_id FROM g) FROM favorite_requests
  UNION ALL SELECT 'signup_requests', coalesce(username IN (SELECT username FROM g), false)
                   OR coalesce(email IN (SELECT email FROM g), false) FROM signup_requests)
SELECT source, count(*) FILTER (WHERE gone) AS removed, count(*) FILTER (WHERE gone IS NOT TRUE) AS kept
FROM t GROUP BY source
"""


@F.pandas_udf(StructType([StructField("outcome", StringType()), StructField("body", StringType())]))
def _redact(bodies: pd.Series) -> pd.DataFrame:
    rows = []
    for body in bodies:
        if body is None or not is_object(body):
            rows.append(("unreadable", None))
            continue
        # Only a name with the word in it, or with escaped letters, can be a password's.
        replaced = 0
        if "password" in body or "\\u" in body:
            body, replaced = replace_members(body, "password", '"***"')
        rows.append(("redacted" if replaced else "clean", body))
    return pd.DataFrame(rows, columns=["outcome", "body"])


def redact_bodies(bodies: DataFrame) -> DataFrame:
    """``bodies`` (seq, route, body, received_at) with each password in them replaced by ``***``.

    All values of members named ``password`` go, at any depth and of any type;
    the rest of a body stays as it was. A body that is no JSON object may hold a
    cut-off password, so it becomes null. ``outcome`` tells ``redacted``,
    ``clean`` and ``unreadable`` bodies apart.
    """
    return bodies.withColumn("new", _redact("body")).select("seq", "route", "new.outcome", "new.body", "received_at")


def redact_request_log(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Write a copy of the request log without passwords, each request once, and return it."""
    redacted = redact_bodies(read_requests(spark, base, "request_bodies"))
    path = snapshots.write_version(spark, out_root or work_dir(spark, "redacted_log"), {"request_bodies": redacted})
    return snapshots.read_version_table(spark, path, "request_bodies")
