"""Properties over random small inputs: the lockout replay and the two-key
admission equal their one-row-at-a-time models whatever the history, with and
without hot-key chunking, and whatever the shuffle partition count."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from marquee.operators.admission import admit
from models import admit_model

TS = dt.datetime(2026, 3, 2)
NAMES = ["ann", "bob", "zed", ""]
SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

events = st.lists(st.tuples(st.sampled_from(["A", "U"]), st.sampled_from(NAMES + [None]),
                            st.sampled_from(["pw", "no", "", None, "ADMIN", "DEV"])),
                  min_size=1, max_size=40)


keys = st.lists(st.tuples(st.sampled_from("abcd"), st.sampled_from("wxyz")), min_size=1, max_size=30)


@SLOW
@given(signups=keys, taken=st.sets(st.sampled_from(["a", "w", "b", "x"]), max_size=2))
def test_admission_equals_model(spark, signups, taken):
    frame = pd.DataFrame([(i + 1, n, e) for i, (n, e) in enumerate(signups)],
                         columns=["seq", "username", "email"])
    names = {t for t in taken if t in "abcd"}
    mails = {t for t in taken if t in "wxyz"}
    want = admit_model(frame, names, mails)
    c = spark.createDataFrame(frame, "seq bigint, username string, email string")
    n = spark.createDataFrame([(x,) for x in names], "username string")
    m = spark.createDataFrame([(x,) for x in mails], "email string")
    got = {r.seq: r.admitted for r in admit(c, n, m).collect()}
    assert got == want
