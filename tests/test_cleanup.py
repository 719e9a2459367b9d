"""Archives that grow run by run, merged accounts and customer records, on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from marquee import schemas
from marquee.plans import archive, attacks, changes
from marquee.plans.customers import split_customers
from marquee.sources import snapshots
from marquee.sources.store import Store
from marquee.sources.tables import distinct_requests, read_table
from table_folders import scale_dir

RECORDS = "seq long, fields array<string>"


def test_archive_is_the_same_however_runs_are_split(spark, out_dir):
    feed = read_table(spark, scale_dir("0.001"), "login_attempts")
    root = f"{out_dir}/archive"
    # The third run repeats rows of both, the fourth has nothing new.
    for part in (feed.where("seq % 3 = 0"), feed.where("seq % 3 = 1"), feed, feed.where("seq % 2 = 0")):
        archive.archive_requests(spark, {"login_attempts": distinct_requests(part)}, root)
    assert len(snapshots.versions(spark, root)) == 3
    filed = archive.archived(spark, root, "login_attempts")
    want = distinct_requests(feed).withColumn("day", F.to_date("received_at"))
    assert sorted(map(str, filed.collect())) == sorted(map(str, want.collect()))
    one_day = filed.where(F.col("day") == dt.date(2026, 3, 9))
    assert 0 < len(one_day.inputFiles()) and "PartitionFilters: [isnotnull(day" in \
        one_day._jdf.queryExecution().executedPlan().toString()


def test_an_unfinished_run_is_not_read(spark, out_dir):
    feed = distinct_requests(read_table(spark, scale_dir("0.001"), "admin_requests"))
    feed.withColumn("day", F.to_date("received_at")).write.partitionBy("day").parquet(
        f"{out_dir}/admin_requests/run=stopped")
    assert archive.archived(spark, out_dir, "admin_requests").isEmpty()
    archive.archive_requests(spark, {"admin_requests": feed}, out_dir)
    assert archive.archived(spark, out_dir, "admin_requests").count() == feed.count()


def test_accounts_are_merged_once(spark, out_dir):
    base = f"{out_dir}/base"
    users = [(9, "ANN@x "), (4, "ann@x"), (7, " Ann@X"), (5, "bob@x"), (6, " "), (8, "")]
    spark.createDataFrame([(i, "A", "B", f"u{i}", "made up", 0, mail, 2) for i, mail in users],
                          schemas.APP_USERS).write.parquet(f"{base}/app_users.parquet")
    spark.createDataFrame([(9, 1), (9, 1), (4, 1), (7, 2), (5, 2)], schemas.USER_FAVORITE).write.parquet(
        f"{base}/user_favorite.parquet")
    root = f"{out_dir}/store"
    (row,) = changes.merge_duplicate_accounts(spark, base, root).collect()
    assert tuple(row) == (4, "ann@x", [7, 9], 3)
    store = Store(spark, "look", root)
    assert sorted(map(tuple, store.table("user_favorite").collect())) == [(4, 1), (4, 1), (4, 1), (4, 2), (5, 2)]
    assert sorted(r.user_id for r in store.table("app_users").collect()) == [4, 5, 6, 8]
    assert changes.merge_duplicate_accounts(spark, base, root).isEmpty()


def test_customer_records(spark):
    header = ["CustomerId", "FirstName", "LastName", "Segment", "Region", "Email", "JoinedOn"]
    rows = [(1, header), (2, [h.upper() for h in header]), (3, []), (4, [""]), (5, ["007", "A", "B", "s", "r", "e", "j"]),
            (6, ["7", None, " b", "s", "r", "\te", "j"]), (7, ["7x", "A", "B", "s", "r", "e", "j"]), (8, None),
            (9, [None, "A", "B", "s", "r", "e", "j"]), (10, ["1" * 19, "A", "B", "s", "r", "e", "j"]), (11, ["8"] * 6)]
    customers, rejected = split_customers(spark.createDataFrame(rows, RECORDS))
    assert [tuple(r) for r in customers.collect()] == [(7, None, " b", "s", "r", "\te", "j", 6, 2)]
    assert {r.seq: r.reason for r in rejected.collect()} == {
        4: "wrong number of fields", 7: "no customer id", 9: "no customer id", 10: "no customer id",
        11: "wrong number of fields"}


def test_failures_since_the_last_success_over_chunks(spark):
    events = spark.createDataFrame([(u, s, (s * 7 + u) % 11 == 0) for s in range(400) for u in (1, 2) if (s + u) % 3],
                                   "user_id long, seq long, success boolean").withColumn("seq", F.expr("seq * 2 + user_id % 2"))
    whole, cut = (sorted(map(tuple, attacks.failures_before_success(events, 100, size).collect())) for size in (10**6, 9))
    assert whole == cut and len(whole) > 40
    want, since = [], {1: 0, 2: 0}
    for r in events.orderBy("seq").collect():
        if r.success:
            want.append((r.seq, since[r.user_id]))
        since[r.user_id] = 0 if r.success else since[r.user_id] + 1
    assert whole == want
