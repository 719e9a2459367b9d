"""Admission under two unique keys (username and email), in arrival order.

A signup is admitted when neither key is stored nor taken by an earlier
admitted signup; a refused signup takes nothing. Deduplicating by one key and
then the other is wrong: with (a,x) (b,x) (b,y) the first and third are
admitted, because (b,x) never took ``b``.

The job works in rounds. Signups colliding with stored keys are refused
first. Then each round admits every remaining signup that is the earliest
for both of its keys (nothing earlier can still claim them), refuses the
later signups sharing a key with one just admitted, and carries the rest to
the next round. Every round admits at least the earliest remaining signup.
Long chains of shared keys settle few signups a round. So after
``PARALLEL_ROUNDS``, or once no more than ``FINISH_ROWS`` remain, the earliest
``FINISH_ROWS`` are decided in order by one task, then those that they block
drop out, and so on: a chain of a million signups takes ten such steps.
The per-key minimum is a partial aggregation, so a key shared by a large
share of signups still costs one row per map task; everything else joins on
``seq``, which spreads evenly. The remaining set is checkpointed each round.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import cut_lineage

PARALLEL_ROUNDS = 5
FINISH_ROWS = 100_000


def _decide_in_order(signups: pd.DataFrame) -> pd.DataFrame:
    names, mails, admitted = set(), set(), []
    signups = signups.sort_values("_place")
    for name, mail in zip(signups["username"], signups["email"]):
        free = name not in names and mail not in mails
        if free:
            names.add(name)
            mails.add(mail)
        admitted.append(free)
    return pd.DataFrame({"seq": signups["seq"], "admitted": admitted})


def _first_for_both_keys(remaining: DataFrame) -> DataFrame:
    """Admit the signups that are the earliest for both of their keys, and refuse those that they block."""
    by_name = remaining.groupBy("username").agg(F.min("_ord").alias("_mu"))
    by_mail = remaining.groupBy("email").agg(F.min("_ord").alias("_me"))
    marked = cut_lineage(remaining.join(by_name, "username").join(by_mail, "email"))
    admitted = marked.filter((F.col("_ord") == F.col("_mu")) & (F.col("_ord") == F.col("_me")))
    won = admitted.select(F.col("_ord").alias("_won"))
    blocked = (marked.join(won, F.col("_mu") == F.col("_won"), "left_semi")
               .unionByName(marked.join(won, F.col("_me") == F.col("_won"), "left_semi"))
               .select("seq").distinct()
               .join(admitted.select("seq"), "seq", "left_anti"))
    return cut_lineage(admitted.select("seq", F.lit(True).alias("admitted"))
                       .unionByName(blocked.select("seq", F.lit(False).alias("admitted"))))


def _earliest_in_order(remaining: DataFrame, rows: int) -> DataFrame:
    """Decide the earliest ``rows`` signups one after the other in one task, and refuse those that they block."""
    block = remaining.orderBy("_ord").limit(rows).select(
        "seq", "username", "email", F.row_number().over(Window.orderBy("_ord")).alias("_place"), F.lit(0).alias("_all"))
    decided = cut_lineage(block.groupBy("_all").applyInPandas(_decide_in_order, "seq long, admitted boolean"))
    # The block has a fixed number of rows, so its keys can be sent to all tasks.
    later = remaining.join(F.broadcast(decided.select("seq")), "seq", "left_anti")
    won = remaining.join(F.broadcast(decided.filter("admitted").select("seq")), "seq", "left_semi")
    blocked = (later.join(F.broadcast(won.select("username")), "username", "left_semi").select("seq")
               .unionByName(later.join(F.broadcast(won.select("email")), "email", "left_semi").select("seq")).distinct())
    return cut_lineage(decided.unionByName(blocked.select("seq", F.lit(False).alias("admitted"))))


def admit(candidates: DataFrame, taken_usernames: DataFrame, taken_emails: DataFrame,
          order: Column | None = None, finish_rows: int = FINISH_ROWS) -> DataFrame:
    """``candidates``: seq, username, email (one row per seq, keys non-null).
    ``taken_*``: one column ``username`` / ``email`` of stored keys.
    ``order``: the arrival order of candidates, unique per seq (default ``seq``).

    Returns seq, admitted (boolean), one row per candidate.
    """
    base = candidates.select("seq", "username", "email",
                             (F.col("seq") if order is None else order).alias("_ord"))
    names = taken_usernames.select("username").distinct()
    mails = taken_emails.select("email").distinct()
    clear = base.join(names, "username", "left_anti").join(mails, "email", "left_anti")
    decided = [base.join(clear.select("seq"), "seq", "left_anti")
               .select("seq", F.lit(False).alias("admitted"))]

    remaining = cut_lineage(clear)
    rounds = 0
    while left := remaining.count():
        in_order = left <= finish_rows or rounds >= PARALLEL_ROUNDS
        decided.append(_earliest_in_order(remaining, finish_rows) if in_order else _first_for_both_keys(remaining))
        if left <= finish_rows:
            break
        remaining = cut_lineage(remaining.join(decided[-1], "seq", "left_anti"))
        rounds += 1

    out = decided[0]
    for part in decided[1:]:
        out = out.unionByName(part)
    return out
