"""Erased accounts and redacted bodies, against models that read one row at a time."""

import json
import os
import re

import pandas as pd
import pytest

from compare import duck, duck_rows
from marquee.functions.json_text import is_object, replace_members
from marquee.operators.erasure import TRACED, erase_accounts
from marquee.plans import privacy
from marquee.sources import snapshots
from table_folders import DATA_ROOT, scale_dir

BASES = [scale_dir("0.001"), os.path.join(DATA_ROOT, "odd")]


def parsed(body):
    """The JSON object in ``body`` with its numbers as written, or None."""
    try:
        value = json.loads(body, parse_int=lambda n: ("n", n), parse_float=lambda n: ("n", n))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("base", BASES, ids=os.path.basename)
def test_erasure_counts_and_second_run(spark, base, out_dir):
    got = {r.source: (r.removed, r.kept) for r in privacy.erase_deleted_accounts(spark, base, out_dir).collect()}
    want = {source: (removed, kept) for source, removed, kept in duck_rows(duck(base), privacy.ERASED_ROWS_SQL)}
    users = pd.read_parquet(os.path.join(base, "app_users.parquet"))
    admin = pd.read_parquet(os.path.join(base, "admin_requests.parquet"))
    named = set(admin[(admin.route == "/delete") & (admin.requester_role == "ADMIN")].username.dropna())
    gone = users[users.username.isin(named)]
    bodies = pd.read_parquet(os.path.join(base, "request_bodies.parquet")).body
    removed = 0
    for value in map(parsed, bodies):
        user_id = None if value is None else value.get("userId")
        digits = user_id[1] if isinstance(user_id, tuple) else user_id
        removed += (value is None or value.get("username") in set(gone.username) or value.get("email") in set(gone.email)
                    or (isinstance(digits, str) and re.fullmatch("[0-9]+", digits) is not None
                        and int(digits) in set(gone.user_id)))
    want["request_bodies"] = (removed, len(bodies) - removed)
    assert got == want and got["app_users"][0] > 0

    version = snapshots.latest_version(spark, out_dir).path
    cleaned = {name: snapshots.read_version_table(spark, version, name) for name in TRACED}
    again = erase_accounts(cleaned)
    assert {n: t.count() for n, t in again.items()} == {n: kept for n, (_, kept) in got.items()}
    links = cleaned["user_favorite"]
    assert links.join(cleaned["favorite_list"], "favorite_id", "left_anti").count() == 0
    assert links.join(cleaned["app_users"], "user_id", "left_anti").count() == 0


def test_bodies_that_name_an_erased_account(spark):
    tables = {name: spark.read.parquet(os.path.join(scale_dir("0.001"), f"{name}.parquet")).limit(0) for name in TRACED}
    user = (7, "A", "B", "gone", "made up", 0, "gone@example.org", 2)
    tables["app_users"] = spark.createDataFrame([user], tables["app_users"].schema)
    tables["admin_requests"] = spark.createDataFrame([(1, "gone", "ADMIN", "/delete", None)],
                                                     "seq long, username string, requester_role string, route string, received_at timestamp")
    # Bodies made up for the test: the first six stay.
    bodies = ['{"username": "Gone"}', ' {"userId": 70} ', '{"list": [{"username": "gone"}]}', '{"userId": 7.5}',
              '{"userId": "7 "}', '{"email": null, "username": 7}',
              '{"username": "g\\u006fne"}', '\n{"userId": 7}', '{"userId": "007"}', '{"email": "gone@example.org"}',
              '["gone"]', '{"username": "go', '', '{} {}', None]
    tables["request_bodies"] = spark.createDataFrame([(k, "/auth", b, None) for k, b in enumerate(bodies)],
                                                     tables["request_bodies"].schema)
    assert sorted(r.seq for r in erase_accounts(tables)["request_bodies"].collect()) == list(range(6))


def without_passwords(value):
    if isinstance(value, dict):
        return {k: "***" if k == "password" else without_passwords(v) for k, v in value.items()}
    return [without_passwords(v) for v in value] if isinstance(value, list) else value


@pytest.mark.parametrize("base", BASES, ids=os.path.basename)
def test_redacted_log(spark, base, out_dir):
    log = pd.read_parquet(os.path.join(base, "request_bodies.parquet")).drop_duplicates("seq")
    rows = {r.seq: r for r in privacy.redact_request_log(spark, base, out_dir).collect()}
    assert rows.keys() == set(log.seq)
    for seq, body in zip(log.seq, log.body):
        value, row = parsed(body), rows[seq]
        if value is None:
            assert (row.outcome, row.body) == ("unreadable", None)
        else:
            assert parsed(row.body) == without_passwords(value)
            assert row.outcome == ("redacted" if '"password"' in body else "clean")


@pytest.mark.parametrize("before,after,number", [
    ('{"password": "a\\"b", "n": 1.500000000000000000001e+400}', '{"password": 0, "n": 1.500000000000000000001e+400}', 1),
    ('{"p\\u0061ssword":{"x":[{}, "]}"]},"y":["password", {"password":null}]}',
     '{"p\\u0061ssword":0,"y":["password", {"password":0}]}', 2),
    ('{"Password": 1, "note": "\\"password\\": 5", "passwords": []}',
     '{"Password": 1, "note": "\\"password\\": 5", "passwords": []}', 0),
    ('{"password":"a","password" : [1,2]}', '{"password":0,"password" : 0}', 2),
    ("{}", "{}", 0),
])
def test_members_are_replaced_in_place(before, after, number):
    # Bodies made up for the test.
    assert replace_members(before, "password", "0") == (after, number)


def test_what_counts_as_an_object():
    good = [' {"a": 1}\n', "{}", '{"a": ' + "9" * 5000 + "}"]
    bad = ["", "[]", "1", '{"a": 1', "{} {}", '{"a": NaN}', "{'a': 1}", '{"a": "\n"}', "[" * 100_000]
    assert all(map(is_object, good)) and not any(map(is_object, bad))
