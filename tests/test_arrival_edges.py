"""Late requests, long signup chains and exports of many parts, on rows made up for the tests."""

import gzip
import glob
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.admission import admit
from marquee.plans import audit
from marquee.sources import files
from marquee.streaming import favorites

START = datetime(2026, 3, 2)


def test_request_hours_late_is_counted(spark, out_dir):
    schema = schemas.TABLES["favorite_requests"]
    feed = f"{out_dir}/feed"
    for seq, late in ((1, 0), (2, 3)):
        row = (seq, "Film", "tt0000001", 7, START - timedelta(hours=late))
        spark.createDataFrame([row], "seq long, movie_name string, api_id string, user_id long, received_at timestamp") \
            .select(*schema.names).write.mode("append").parquet(feed)
        favorites.run_favorite_counts(spark, feed, f"{out_dir}/out")
    counted = favorites.favorite_counts(spark, f"{out_dir}/out").collect()
    assert [(r.api_id, r.adds) for r in counted] == [("tt0000001", 2)]


def test_chain_of_signups_is_settled(spark):
    # Each signup shares one key with the one before it, so every second one is admitted.
    rows = [(i, f"u{(i + 1) // 2}", f"e{i // 2}") for i in range(1500)]
    signups = spark.createDataFrame(rows, "seq long, username string, email string")
    none = signups.limit(0)
    decided = {r.seq: r.admitted for r in admit(signups, none, none).collect()}
    names, mails, want = set(), set(), {}
    for seq, name, mail in rows:
        want[seq] = name not in names and mail not in mails
        if want[seq]:
            names.add(name)
            mails.add(mail)
    assert decided == want
    few = {r.seq: r.admitted for r in admit(signups.where("seq < 8"), none, none, finish_rows=0).collect()}
    assert few == {seq: want[seq] for seq in range(8)}


def test_parts_of_an_export_stay_in_order(spark, out_dir):
    lines = spark.range(0, 4000, 1, 4).select(F.col("id").cast("string").alias("value"))
    files.append_in_order(spark, lambda path: files.write_lines(lines, path), out_dir, ".gz")
    parts = sorted(glob.glob(f"{out_dir}/part-*.gz"))
    assert len(parts) == 4
    assert [int(line) for part in parts for line in gzip.open(part, "rt")] == list(range(4000))


def test_copies_that_differ_by_microseconds_are_not_identical(spark):
    rows = [(1, "a", START), (1, "a", START + timedelta(microseconds=7)), (2, "b", START), (2, "b", START), (3, "c", START)]
    feed = spark.createDataFrame(rows, "seq long, username string, received_at timestamp")
    found = {r.seq: (r.copies, r.identical) for r in audit.redelivered(feed, "feed").collect()}
    assert found == {1: (2, False), 2: (2, True)}
