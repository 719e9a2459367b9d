"""Chains of shared keys and bursts of requests: right results in few rounds and even chunks, on made-up rows."""

import random

import pandas as pd
import pytest

from marquee.operators import admission, lifecycle
from models import admit_model

KEYS = "seq long, username string, email string"


@pytest.fixture()
def rounds(monkeypatch):
    """Counts the times that a job writes an intermediate result."""
    written = []
    for module in (admission, lifecycle):
        real = module.cut_lineage
        monkeypatch.setattr(module, "cut_lineage", lambda df, real=real: written.append(1) or real(df))
    return written


def chain(size):
    """Each signup shares its username with the one before it and its email with the next."""
    return [(k, f"n{k // 2}", f"m{(k + 1) // 2}") for k in range(1, size + 1)]


def test_a_long_chain_of_signups_settles_in_few_rounds(spark, rounds):
    rows = chain(4000)
    none = spark.createDataFrame([], "username string, email string")
    decided = admission.admit(spark.createDataFrame(rows, KEYS), none.select("username"), none.select("email"),
                              finish_rows=1000).collect()
    assert len(rounds) < 40
    assert [r.admitted for r in sorted(decided, key=lambda r: r.seq)] == [k % 2 == 1 for k, *_ in rows]


def lifecycle_model(stored, signups, deletes):
    """Who is admitted, one request at a time."""
    accounts, admitted = [(name, mail) for _, name, mail in stored], set()
    events = [(seq, name, mail) for seq, name, mail in signups] + [(seq, name, None) for seq, name in deletes]
    for seq, name, mail in sorted(events):
        if mail is None:
            accounts = [a for a in accounts if a[0] != name]
        elif all(name != n and mail != m for n, m in accounts):
            accounts.append((name, mail))
            admitted.add(seq)
    return admitted


@pytest.mark.parametrize("finish_rows", [40, 100_000])
def test_accounts_that_come_and_go(spark, rounds, finish_rows):
    rng = random.Random(finish_rows)
    seqs = rng.sample(range(1, 5000), 900)
    signups = [(s, f"n{rng.randint(0, 90)}", f"m{rng.randint(0, 90)}") for s in seqs[:600]]
    deletes = [(s, f"n{rng.randint(0, 90)}") for s in seqs[600:]]
    stored = [(k, f"n{k}", f"m{k}") for k in range(10)]
    decisions, accounts = lifecycle.account_lifecycle(
        spark.createDataFrame(stored, "user_id long, username string, email string"),
        spark.createDataFrame(signups, KEYS), spark.createDataFrame(deletes, "seq long, username string"), finish_rows)
    got = {r.seq: r.admitted for r in decisions.collect()}
    want = lifecycle_model(stored, signups, deletes)
    assert len(got) == 600 and {s for s, yes in got.items() if yes} == want
    assert accounts.where("seq is not null").count() == len(want)


def test_a_chain_of_accounts_settles_in_few_rounds(spark, rounds):
    none = spark.createDataFrame([], "seq long, username string")
    decisions, _ = lifecycle.account_lifecycle(
        spark.createDataFrame([], "user_id long, username string, email string"),
        spark.createDataFrame(chain(300), KEYS), none)
    assert {r.seq for r in decisions.where("admitted").collect()} == set(range(1, 301, 2))
    assert len(rounds) < 12


def test_admission_in_blocks_matches_one_by_one(spark):
    rng = random.Random(2)
    rows = [(s, f"n{rng.randint(0, 150)}", f"m{rng.randint(0, 150)}") for s in rng.sample(range(10_000), 600)]
    taken = spark.createDataFrame([("n1", "m2")], "username string, email string")
    got = {r.seq: r.admitted for r in admission.admit(spark.createDataFrame(rows, KEYS), taken.select("username"),
                                                      taken.select("email"), finish_rows=20).collect()}
    assert got == admit_model(pd.DataFrame(rows, columns=["seq", "username", "email"]), {"n1"}, {"m2"})
