import datetime as dt

import pytest

from marquee import schemas
from marquee.streaming import lockout

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)


def test_stream_lockout_late_copies_and_restart(spark, tmp_path):
    # Made-up accounts and requests.
    users = spark.createDataFrame(
        [(1, "F", "L", "ann", "pw", 3, "a@x", 2), (2, "F", "L", "bob", "pb", 5, "b@x", 2)],
        schemas.APP_USERS)
    attempts, admin = str(tmp_path / "attempts"), str(tmp_path / "admin")
    out = str(tmp_path / "out")
    la, ar = schemas.TABLES["login_attempts"], schemas.TABLES["admin_requests"]
    land(spark, [
        (10, "ann", "no", at(1)),
        (10, "ann", "no", at(1)),        # redelivered copy
        (12, "ann", "no", at(2)),        # count reaches 5
        (11, "ann", "pw", at(3)),        # arrived after seq 12: late, changes nothing
        (13, None, "pw", at(3)),         # no username
        (14, "bob", "pb", at(4)),        # locked
        (15, "zed", "pw", at(4)),        # no such account
        (16, "ann", "", at(5)),          # empty password
    ], la, attempts)
    land(spark, [(17, "bob", "DEV", "/unblock", at(5))], ar, admin)   # not an admin: refused
    lockout.run_lockout(spark, attempts, admin, users, out)

    land(spark, [(20, "bob", "ADMIN", "/unblock", at(6)),
                 (21, "ann", "ADMIN", "/delete", at(6))], ar, admin)
    land(spark, [(22, "bob", "pb", at(7)), (23, "ann", "pw", at(7)), (14, "bob", "pb", at(4))],
         la, attempts)
    lockout.run_lockout(spark, attempts, admin, users, out)   # resumes from the checkpoint

    got = {r.seq: (r.outcome, r.fail_after) for r in lockout.attempt_outcomes(spark, out).collect()}
    assert got == {
        10: ("wrong_password", 4), 12: ("wrong_password", 5), 11: ("late", None),
        13: ("bad_request", None), 14: ("locked", 5), 15: ("unknown_user", None),
        16: ("bad_request", None), 22: ("success", 0), 23: ("locked", 5),
    }
    totals = {r.outcome: r.attempts for r in lockout.outcome_totals(spark, out).collect()}
    assert totals == {"wrong_password": 2, "late": 1, "bad_request": 2, "locked": 2,
                      "unknown_user": 1, "success": 1}


def test_late_events_of_a_hot_username_are_found_across_chunks(spark):
    # Made-up arrivals: every fifth one has a lower seq than the one before.
    seqs = [k - 3 if k % 5 == 4 else k for k in range(10, 110)]
    events = spark.createDataFrame([(s, "ann", at(i)) for i, s in enumerate(seqs)] + [(1, "bob", at(0)), (7, "bob", at(1))],
                                   "seq long, username string, received_at timestamp")
    state = spark.createDataFrame([("ann", 0, 12), ("bob", 0, 5)], lockout.STATE_SCHEMA)
    top, want = 12, {("bob", 1): True, ("bob", 7): False}
    for s in seqs:
        want["ann", s] = want.get(("ann", s), False) or s < top
        top = max(top, s)
    got = {}
    for r in lockout.mark_late(events, state, hot_threshold=20, chunk_rows=9).collect():
        got[r.username, r.seq] = got.get((r.username, r.seq), False) or r.late
    assert got == want


def test_totals_of_a_batch_that_failed_halfway(spark, tmp_path, monkeypatch):
    # Made-up account and attempts.
    users = spark.createDataFrame([(1, "F", "L", "ann", "pw", 3, "a@x", 2)], schemas.APP_USERS)
    attempts, admin, out = (str(tmp_path / name) for name in ("attempts", "admin", "out"))
    land(spark, [(1, "ann", "no", at(1)), (2, "ann", "pw", at(2))], schemas.TABLES["login_attempts"], attempts)
    land(spark, [], schemas.TABLES["admin_requests"], admin)
    commit = lockout.feeds.commit_frame

    def fail_at_state(spark, root, batch_id, df):
        if root.endswith("/state"):
            raise RuntimeError("stopped")
        return commit(spark, root, batch_id, df)

    monkeypatch.setattr(lockout.feeds, "commit_frame", fail_at_state)
    with pytest.raises(Exception, match="stopped"):
        lockout.run_lockout(spark, attempts, admin, users, out)
    monkeypatch.setattr(lockout.feeds, "commit_frame", commit)
    lockout.run_lockout(spark, attempts, admin, users, out)
    assert {r.outcome: r.attempts for r in lockout.outcome_totals(spark, out).collect()} == {"wrong_password": 1, "success": 1}
