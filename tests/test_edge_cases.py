"""Edge cases of the account, registration, favorite and export rules, on
small made-up rows."""

import glob
import gzip
import os

from marquee import schemas
from marquee.functions.validation import violations
from marquee.operators import accounts, mutations
from marquee.operators.admission import admit
from marquee.sinks import tsv

USERS = [(1, "A", "B", "ann", "pw", 5, "ann@x", 2), (2, "C", "D", "bob", "pb", 0, "bob@x", 2)]

#: The highest user and favorite ids issued so far.
LAST_IDS = (2, 10)


def users_df(spark):
    return spark.createDataFrame(USERS, schemas.APP_USERS)


def test_matching_ignores_the_lock_and_is_exact(spark):
    attempts = spark.createDataFrame(
        [(1, "ann", "pw"), (2, "ANN", "pw"), (3, "bob", " ")], "seq bigint, username string, password string")
    got = {r.seq: (r.outcome, r.user_id) for r in accounts.match_credentials(attempts, users_df(spark)).collect()}
    assert got == {1: ("match", 1), 2: ("no_match", None), 3: ("no_match", None)}


def test_user_without_links_gets_an_empty_list(spark):
    links = spark.createDataFrame([(1, 10)], schemas.USER_FAVORITE)
    favs = spark.createDataFrame([(10, "Up", "tt1")], schemas.FAVORITE_LIST)
    got = {r.user_id: r.favorites for r in accounts.users_with_favorites(users_df(spark), links, favs).collect()}
    assert got[2] == [] and [f.favorite_id for f in got[1]] == [10]


def test_refusals_take_nothing_in_either_order(spark):
    none = spark.createDataFrame([], "username string, email string")
    for rows in ([(1, "a", "x"), (2, "b", "x"), (3, "b", "y")], [(1, "a", "x"), (2, "a", "y"), (3, "b", "y")]):
        c = spark.createDataFrame(rows, "seq bigint, username string, email string")
        got = {r.seq: r.admitted for r in admit(c, none.select("username"), none.select("email")).collect()}
        assert got == {1: True, 2: False, 3: True}


def test_column_rule_lengths(spark):
    df = spark.createDataFrame([(1, ""), (2, "x" * 255), (3, "x" * 256), (4, " ")], "seq bigint, movie_name string")
    got = {r.seq: r.v for r in df.select("seq", violations(["movie_name"]).alias("v")).collect()}
    assert got == {1: ["movie_name"], 2: [], 3: ["movie_name"], 4: []}


def test_registration_forces_role_and_count(spark):
    signups = spark.createDataFrame(
        [(7, "N", "M", "cat", "pc", 9, "cat@x", 0, [("Up", "tt1"), ("Up", "tt1")], None)],
        schemas.TABLES["signup_requests"])
    reg = mutations.register_users(signups, users_df(spark), *LAST_IDS)
    (user,) = reg.new_users.collect()
    assert (user.user_id, user.role, user.fail_time) == (3, 2, 0)
    assert sorted(r.favorite_id for r in reg.new_favorites.collect()) == [11, 12]
    assert sorted((r.user_id, r.favorite_id) for r in reg.new_links.collect()) == [(3, 11), (3, 12)]


def test_adds_same_movie_twice_and_unknown_users(spark):
    reqs = spark.createDataFrame([(1, "Up", "tt1", 1, None), (2, "Up", "tt1", 1, None), (3, "Up", "tt1", 99, None)],
                                 schemas.TABLES["favorite_requests"])
    outcomes, new_favs, new_links = mutations.add_favorites(reqs, users_df(spark), LAST_IDS[1])
    assert {r.seq: r.outcome for r in outcomes.collect()} == {1: "linked", 2: "linked", 3: "orphaned"}
    assert new_favs.count() == 3 and new_links.count() == 2
    outcomes, new_favs, new_links = mutations.add_favorites(reqs, users_df(spark), LAST_IDS[1], atomic=True)
    assert {r.seq: r.outcome for r in outcomes.collect()} == {1: "linked", 2: "linked", 3: "unknown_user"}
    assert new_favs.count() == 2 and new_links.count() == 2


def test_delete_keeps_shared_favorites_and_old_orphans(spark):
    links = spark.createDataFrame([(1, 10), (1, 11), (2, 11)], schemas.USER_FAVORITE)
    favs = spark.createDataFrame([(10, "Own", "tt1"), (11, "Shared", "tt2"), (12, "Orphan", "tt3")],
                                 schemas.FAVORITE_LIST)
    deletes = spark.createDataFrame([(1, "ann", "ADMIN", "/delete", None)], schemas.TABLES["admin_requests"])
    outcomes, new_users, new_links, new_favs = mutations.delete_users(deletes, users_df(spark), links, favs)
    assert [r.outcome for r in outcomes.collect()] == ["deleted"]
    assert [r.user_id for r in new_users.collect()] == [2]
    assert sorted(tuple(r) for r in new_links.collect()) == [(2, 11)]
    assert sorted(r.favorite_id for r in new_favs.collect()) == [11, 12]


def test_frame_quoting(spark):
    df = spark.createDataFrame([("a\tb", 'say "hi"', "two\nlines", "  spaced  ", None)],
                               "a string, b string, c string, d string, e string")
    (row,) = df.select(tsv.frame_record(["a", "b", "c", "d", "e"]).alias("r")).collect()
    assert row.r == '"a\tb"\t"say ""hi"""\t"two\nlines"\t  spaced  \t'


def read_text(folder):
    out = ""
    for name in sorted(glob.glob(os.path.join(folder, "*.gz"))):
        with gzip.open(name, "rt", encoding="utf-8", newline="") as fh:
            out += fh.read()
    return out


def test_first_row_header_export_and_resume(spark, out_dir):
    fields = [["Id", "Name"], ["1", "a"], ["ID", "NAME"], [], ["1", "a"], ["2", None], ["Id"]]
    records = spark.createDataFrame([(i + 1, f) for i, f in enumerate(fields)], "seq bigint, fields array<string>")
    folder = os.path.join(out_dir, "export")
    tsv.export_first_row_header(spark, records, folder)
    assert read_text(folder) == "Id\tName\n1\ta\n1\ta\n2\tNone\nId\n"
    tsv.export_first_row_header(spark, records, folder)   # a later run: no header, nothing dropped as one
    lines = read_text(folder).split("\n")[:-1]
    assert lines[:5] == ["Id\tName", "1\ta", "1\ta", "2\tNone", "Id"]
    assert lines[5:] == ["Id\tName", "1\ta", "ID\tNAME", "1\ta", "2\tNone", "Id"]


def test_declared_header_export(spark, out_dir):
    records = spark.createDataFrame([(1, ["id", "name"], ["Id", "Name"]), (2, ["1", "a"], ["Id", "Name"])],
                                    "seq bigint, fields array<string>, headers array<string>")
    folder = os.path.join(out_dir, "export")
    tsv.export_declared_header(spark, records, folder)
    assert read_text(folder) == "Id\tName\n1\ta\n"
