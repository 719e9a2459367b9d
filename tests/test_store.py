"""Runs that follow each other on one store, on small made-up tables."""

import datetime as dt

import pytest

from marquee import schemas
from marquee.plans import changes
from marquee.sources.store import Store

TS = dt.datetime(2026, 3, 2)


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def signup(seq, name, *titles):
    return (seq, "F", "L", name, "made up", 0, f"{name}@x", 2, [(t, "tt1") for t in titles], TS)


@pytest.fixture()
def base(spark, out_dir):
    folder = f"{out_dir}/base"
    write(spark, folder, "app_users", [(5, "A", "B", "ann", "pw", 0, "ann@x", 2)])
    write(spark, folder, "favorite_list", [(10, "Up", "tt1")])
    write(spark, folder, "user_favorite", [(5, 10)])
    write(spark, folder, "movie_likes", [(3, "Up", None), (4, "Up", 1), (7, "Gone", 2)])
    return folder


def test_ids_of_deleted_rows_never_return(spark, base, out_dir):
    root = f"{out_dir}/store"
    write(spark, base, "signup_requests", [signup(1, "bob", "Heat", "Alien")])
    first = changes.register_requests(spark, base, root).first()
    assert (first.user_id, first.favorite_ids) == (6, [11, 12])
    write(spark, base, "admin_requests", [(2, "bob", "ADMIN", "/delete", TS)])
    assert changes.delete_requests(spark, base, root).first().outcome == "deleted"
    write(spark, base, "signup_requests", [signup(3, "bob", "Heat"), signup(4, "ann")])
    again = {r.seq: (r.outcome, r.user_id, r.favorite_ids) for r in changes.register_requests(spark, base, root).collect()}
    assert again == {3: ("admitted", 7, [13]), 4: ("duplicate_key", None, None)}
    users = Store(spark, "look", root, base).table("app_users")
    assert sorted((r.user_id, r.username) for r in users.collect()) == [(5, "ann"), (7, "bob")]


def test_a_first_delete_saves_the_ids_it_removes(spark, base, out_dir):
    root = f"{out_dir}/store"
    write(spark, base, "admin_requests", [(2, "ann", "ADMIN", "/delete", TS)])
    changes.delete_requests(spark, base, root)
    write(spark, base, "signup_requests", [signup(3, "cat", "Heat")])
    row = changes.register_requests(spark, base, root).first()
    assert (row.user_id, row.favorite_ids) == (6, [11])


def test_refreshed_likes_settle(spark, base, out_dir):
    root = f"{out_dir}/store"
    write(spark, base, "favorite_list", [(10, "Up", "tt1"), (11, "Heat", "tt2"), (12, "Up", "tt9"), (13, "up", "tt1")])
    write(spark, base, "user_favorite", [(5, 10), (5, 12), (6, 12), (5, 11), (5, 11)])
    rows = {r.title: tuple(r[1:]) for r in changes.refresh_movie_likes(spark, base, root).collect()}
    assert rows == {"Up": (2, 2, 2), "Gone": (0, 1, 1), "Heat": (1, 0, 0)}
    table = Store(spark, "look", root).table("movie_likes")
    assert sorted(map(tuple, table.collect())) == [(3, "Up", 2), (4, "Up", 2), (7, "Gone", 0), (8, "Heat", 1)]
    again = {r.title: r.changed_rows for r in changes.refresh_movie_likes(spark, base, root).collect()}
    assert again == {"Up": 0, "Gone": 0, "Heat": 0}
    assert Store(spark, "look", root).table("movie_likes").count() == 4
