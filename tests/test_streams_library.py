"""Streaming jobs on made-up feeds: copies redelivered across a restart are
counted once, and the gzip sink holds one header and every line once."""

import datetime as dt
import glob
import gzip
import os

from marquee import schemas
from marquee.streaming import favorites, scans, tsv_sink

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def land(spark, rows, name, folder):
    spark.createDataFrame(rows, schemas.TABLES[name]).write.mode("append").parquet(folder)


def test_favorite_counts_across_a_restart(spark, tmp_path):
    # Made-up favorite requests.
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    land(spark, [(1, "Up", "tt1", 5, at(1)), (1, "Up", "tt1", 5, at(1)),   # a redelivered copy
                 (2, "Up", "tt1", 0, at(2)), (3, "", "tt2", 5, at(2)),      # empty title: not counted
                 (4, "X" * 256, "tt3", 5, at(3))], "favorite_requests", feed)
    favorites.run_favorite_counts(spark, feed, out)
    land(spark, [(2, "Up", "tt1", 0, at(2)), (5, "Up again", "tt1", -1, at(9)),
                 (6, "Down", "tt4", 7, at(9))], "favorite_requests", feed)
    favorites.run_favorite_counts(spark, feed, out)
    got = {r.api_id: (r.adds, r.linked_candidates, r.last_received_at)
           for r in favorites.favorite_counts(spark, out).collect()}
    assert got == {"tt1": (3, 1, at(9)), "tt4": (1, 1, at(9))}


def test_tsv_sink_across_a_restart(spark, tmp_path):
    # Made-up export records.
    header = ["Id", "Name"]
    feed, folder, out = str(tmp_path / "feed"), str(tmp_path / "export"), str(tmp_path / "out")
    land(spark, [(1, ["1", "Ann"], None, at(1)), (2, ["ID", "name"], None, at(2)),
                 (3, [], None, at(3)), (4, ["2", None, "extra"], None, at(4))], "export_records", feed)
    tsv_sink.run_tsv_sink(spark, feed, header, folder, out)
    land(spark, [(4, ["2", None, "extra"], None, at(4)), (5, ["3", "tab\there"], None, at(5))],
         "export_records", feed)
    tsv_sink.run_tsv_sink(spark, feed, header, folder, out)
    text = ""
    for name in sorted(glob.glob(os.path.join(folder, "part-*.txt.gz"))):
        with gzip.open(name, "rt", encoding="utf-8", newline="") as fh:
            text += fh.read()
    assert text == "Id\tName\n1\tAnn\n2\tNone\textra\n3\ttab\there\n"
    got = sorted((r.seq, r.line) for r in tsv_sink.written_lines(spark, out).collect())
    assert got == [(1, "1\tAnn"), (4, "2\tNone\textra"), (5, "3\ttab\there")]


def test_username_scans_across_restarts(spark, tmp_path):
    # Made-up attempts: (seq, username, password, received_at), and where they came from.
    tries, places, out = (str(tmp_path / name) for name in ("attempts", "sources", "out"))
    users = spark.createDataFrame([("ann",), ("bob",), ("ann",)], "username string")

    def attempt(seq, username, when=None):
        row = {"seq": seq, "username": username, "password": "made-up", "received_at": when or at(seq)}
        return tuple(row[f.name] for f in schemas.TABLES["login_attempts"].fields)

    def alerts():
        scans.run_username_scans(spark, tries, places, users, out)
        return {(r.address, r.day.day): (r.attempts, r.usernames, r.unknown_usernames)
                for r in scans.username_scans(spark, out).collect()}

    # Four names so far; the place of the fifth arrives later, that of the sixth came first.
    land(spark, [attempt(1, "ann"), attempt(1, "ann"), attempt(2, "Ann"), attempt(3, "bob "), attempt(4, "bob"),
                 attempt(5, "eve"), attempt(7, ""), attempt(8, None), attempt(9, "zoe")], "login_attempts", tries)
    land(spark, [(i, "10.0.0.1", None) for i in (1, 2, 3, 4, 6, 7, 8, 8)] + [(9, None, "phone")],
         "login_sources", places)
    assert alerts() == {}
    land(spark, [(5, "10.0.0.1", None), (1, "10.0.0.1", None)], "login_sources", places)
    assert alerts() == {("10.0.0.1", 2): (7, 5, 3)}
    # A known name, copies of old attempts, and the next day, which starts anew.
    land(spark, [attempt(6, "ann"), attempt(5, "eve"), attempt(20, "kim", at(86400))], "login_attempts", tries)
    land(spark, [(20, "10.0.0.1", None)], "login_sources", places)
    assert alerts() == {("10.0.0.1", 2): (8, 5, 3)}
    assert alerts() == {("10.0.0.1", 2): (8, 5, 3)}
    assert "password" not in spark.read.parquet(f"{out}/placed").columns
