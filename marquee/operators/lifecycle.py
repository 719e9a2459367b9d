"""Account lifecycle under registrations and deletes, in arrival order.

An account holds its username and its email from the request that created it
(stored accounts: from the start) until the first admin delete of its
username after that; holding a key is what makes a later signup with that
username or email a duplicate. A signup is admitted when no account holds
either of its keys at its ``seq``; a refused signup takes nothing.

The job works in rounds, like the two-key admission
(:mod:`marquee.operators.admission`), but with holding intervals: each round
refuses the remaining signups held by an account decided in the round before
(its interval is final, so the refusal is too), then admits every remaining
signup that is the earliest for both its keys (nothing earlier can still
create an account holding them). Chains of shared keys settle few signups a
round, so after a few rounds, or once few remain, the earliest ones are decided
in order by one task, a block of bounded size at a time. The end of an
interval is the next delete of the username, found for every signup beforehand
with a window over the account starts and deletes of each username (admin
actions, a small share of the traffic), so no account is paired with every
delete of its name.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.admission import FINISH_ROWS, PARALLEL_ROUNDS
from marquee.session import cut_lineage

BEFORE_ALL, AFTER_ALL = -(1 << 63), (1 << 63) - 1


def with_ends(accounts: DataFrame, deletes: DataFrame) -> DataFrame:
    """``accounts`` (acct, username, email, created) with ``ended``: the seq of
    the first delete of its username after ``created``, null when none."""
    starts = accounts.select("acct", "username", F.col("created").alias("at"), F.lit(0).alias("_d"))
    ends = deletes.select(F.lit(None).cast("string").alias("acct"), "username",
                          F.col("seq").alias("at"), F.lit(1).alias("_d"))
    later = Window.partitionBy("username").orderBy("at", "_d").rowsBetween(1, Window.unboundedFollowing)
    found = (starts.unionByName(ends)
             .withColumn("ended", F.min(F.when(F.col("_d") == 1, F.col("at"))).over(later))
             .filter(F.col("_d") == 0).select("acct", "ended"))
    return accounts.join(found, "acct")


def _held(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """seq of the signups whose username or email an account holds at their seq."""
    def holding(key: str) -> DataFrame:
        a = accounts.select(key, "created", "ended")
        return (signups.select("seq", key).join(a, key)
                .filter((F.col("created") < F.col("seq"))
                        & (F.col("ended").isNull() | (F.col("seq") < F.col("ended"))))
                .select("seq"))
    return holding("username").unionByName(holding("email")).distinct()


def _decide_in_order(signups: pd.DataFrame) -> pd.DataFrame:
    """Admit each signup whose keys no earlier one of the block holds at its seq."""
    names: dict[str, int] = {}
    mails: dict[str, int] = {}
    admitted = []
    signups = signups.sort_values("seq")
    for seq, name, mail, end in zip(*(signups[c] for c in ("seq", "username", "email", "until"))):
        free = names.get(name, seq) <= seq and mails.get(mail, seq) <= seq
        if free:
            names[name] = mails[mail] = end
        admitted.append(free)
    return pd.DataFrame({"seq": signups["seq"], "admitted": admitted})


def account_lifecycle(stored: DataFrame, signups: DataFrame, deletes: DataFrame,
                      finish_rows: int = FINISH_ROWS) -> tuple[DataFrame, DataFrame]:
    """Decide every signup and give every account its holding interval.

    ``stored``: user_id, username, email. ``signups``: seq, username, email
    (valid ones, one row per seq). ``deletes``: seq, username (the deletes an
    admin sent, one row per seq).

    Returns (decisions: seq, admitted; accounts: acct, user_id (stored only),
    seq (admitted only), username, email, created, ended). ``acct`` is
    ``u<user_id>`` for a stored account and ``s<seq>`` for an admitted one.
    """
    dels = deletes.select("seq", "username")
    base = stored.select(F.concat(F.lit("u"), F.col("user_id").cast("string")).alias("acct"),
                         "user_id", F.lit(None).cast("bigint").alias("seq"), "username", "email",
                         F.lit(BEFORE_ALL).cast("bigint").alias("created"))
    latest = cut_lineage(with_ends(base, dels))
    accounts = [latest]
    decisions = []
    # Each signup as the account that it would create.
    remaining = cut_lineage(with_ends(signups.select(
        F.concat(F.lit("s"), F.col("seq").cast("string")).alias("acct"), F.lit(None).cast("bigint").alias("user_id"),
        "seq", "username", "email", F.col("seq").alias("created")), dels))
    rounds = 0
    while True:
        refused = cut_lineage(_held(remaining, latest))
        decisions.append(refused.select("seq", F.lit(False).alias("admitted")))
        open_ = cut_lineage(remaining.join(refused, "seq", "left_anti"))
        left = open_.count()
        if not left:
            break
        if left <= finish_rows or rounds >= PARALLEL_ROUNDS:
            block = (open_.orderBy("seq").limit(finish_rows)
                     .select("seq", "username", "email", F.coalesce("ended", F.lit(AFTER_ALL)).alias("until"),
                             F.lit(0).alias("_all")))
            settled = cut_lineage(block.groupBy("_all").applyInPandas(_decide_in_order, "seq long, admitted boolean"))
        else:
            by_name = open_.groupBy("username").agg(F.min("seq").alias("_mu"))
            by_mail = open_.groupBy("email").agg(F.min("seq").alias("_me"))
            settled = cut_lineage(open_.join(by_name, "username").join(by_mail, "email")
                                  .filter((F.col("seq") == F.col("_mu")) & (F.col("seq") == F.col("_me")))
                                  .select("seq", F.lit(True).alias("admitted")))
        decisions.append(settled)
        latest = cut_lineage(open_.join(settled.filter("admitted").select("seq"), "seq", "left_semi")
                             .select(latest.columns))
        accounts.append(latest)
        if left <= finish_rows:
            break
        remaining = open_.join(settled, "seq", "left_anti")
        rounds += 1
    out_decisions = decisions[0]
    for part in decisions[1:]:
        out_decisions = out_decisions.unionByName(part)
    out_accounts = accounts[0]
    for part in accounts[1:]:
        out_accounts = out_accounts.unionByName(part)
    return out_decisions, out_accounts
