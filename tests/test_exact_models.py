"""Queries without SQL against models that apply one row at a time, on the
small tables and on the odd copy (nulls, repeated rows, repeated keys)."""

import glob
import gzip
import os

import pandas as pd
import pytest

from table_folders import DATA_ROOT, scale_dir
from marquee.plans import changes, exports, insights
from models import admit_model, breaks_column_rule

ODD_DIR = os.path.join(DATA_ROOT, "odd")
BASES = [scale_dir("0.001")] + ([ODD_DIR] if os.path.isdir(ODD_DIR) else [])


def table(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


@pytest.mark.parametrize("base", BASES, ids=os.path.basename)
def test_admission_matches_model(spark, base):
    users = table(base, "app_users")
    signups = table(base, "signup_requests").drop_duplicates("seq")
    present = signups[signups.username.notna() & (signups.username != "")
                      & signups.email.notna() & (signups.email != "")]
    want = admit_model(present, set(users.username), set(users.email))
    got = {r.seq: r.admitted for r in changes.admit_unique_users(spark, base).collect()}
    assert got == want


def test_refused_signup_takes_nothing(spark):
    from marquee.operators.admission import admit
    c = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (3, "b", "y")], "seq bigint, username string, email string")
    none = spark.createDataFrame([], "username string, email string")
    got = {r.seq: r.admitted for r in admit(c, none.select("username"), none.select("email")).collect()}
    assert got == {1: True, 2: False, 3: True}


@pytest.mark.parametrize("base", BASES, ids=os.path.basename)
def test_registration_ids_match_model(spark, base, out_dir):
    users, favs = table(base, "app_users"), table(base, "favorite_list")
    next_user, next_fav = int(users.user_id.max()), int(favs.favorite_id.max())
    names, emails = set(users.username), set(users.email)
    want = {}
    for r in table(base, "signup_requests").drop_duplicates("seq").sort_values("seq").itertuples(index=False):
        items = [] if r.favorites is None else list(r.favorites)
        bad = any(breaks_column_rule(getattr(r, c))
                  for c in ("first_name", "last_name", "username", "password", "email"))
        bad = bad or any(breaks_column_rule(i["movie_name"]) or breaks_column_rule(i["api_id"])
                         for i in items)
        if bad:
            want[r.seq] = ("invalid", None, None)
        elif r.username in names or r.email in emails:
            want[r.seq] = ("duplicate_key", None, None)
        else:
            names.add(r.username)
            emails.add(r.email)
            next_user += 1
            ids = list(range(next_fav + 1, next_fav + 1 + len(items)))
            next_fav += len(items)
            want[r.seq] = ("admitted", next_user, ids)
    rows = changes.register_requests(spark, base, out_dir).collect()
    got = {r.seq: (r.outcome, r.user_id, None if r.favorite_ids is None else list(r.favorite_ids))
           for r in rows}
    assert got == want


@pytest.mark.parametrize("base", BASES, ids=os.path.basename)
def test_groups_match_union_find(spark, base):
    links = table(base, "user_favorite")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_user = {}
    for u, f in zip(links.user_id, links.favorite_id):
        find(u)
        if f in first_user:
            a, b = find(u), find(first_user[f])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_user[f] = u
    members = {}
    for u in parent:
        members.setdefault(find(u), []).append(u)
    want = {u: (min(ms), len(ms)) for ms in members.values() for u in ms}
    got = {r.user_id: (r.group_id, r.group_size)
           for r in insights.shared_favorite_groups(spark, base).collect()}
    assert got == want


def read_folder(folder):
    text = []
    for name in sorted(glob.glob(os.path.join(folder, "*.gz"))):
        with gzip.open(name, "rt", encoding="utf-8", newline="") as fh:
            text.append(fh.read())
    return "".join(text)


def lowered(values):
    return ["none" if v is None else v.lower() for v in values]


def render(values):
    return "\t".join("None" if v is None else v for v in values)


@pytest.mark.parametrize("base", BASES, ids=os.path.basename)
def test_first_row_header_export(spark, base, out_dir):
    records = table(base, "export_records").drop_duplicates("seq").sort_values("seq")
    kept = [(int(s), list(f)) for s, f in zip(records.seq, records.fields) if f is not None and len(f)]
    hseq, header = kept[0]
    want = [("header", hseq, render(header))] + [
        ("data", s, render(f)) for s, f in kept[1:]
        if not (len(f) == len(header) and lowered(f) == lowered(header))]
    folder = os.path.join(out_dir, "export")
    got = exports.tsv_append_first_row_header(spark, base, folder).collect()
    assert sorted((r.kind, r.seq, r.line) for r in got) == sorted(want)
    assert read_folder(folder) == "".join(line + "\n" for _, _, line in want)


@pytest.mark.parametrize("base", BASES, ids=os.path.basename)
def test_declared_header_export(spark, base, out_dir):
    records = table(base, "export_records").drop_duplicates("seq").sort_values("seq")
    declared = [(int(s), list(h)) for s, h in zip(records.seq, records.headers) if h is not None]
    hseq, header = declared[0]
    want, lines = [("header", hseq, render(header))], [render(header)]
    for s, f, h in zip(records.seq, records.fields, records.headers):
        if h is None:
            want.append(("rejected", int(s), None))
            continue
        f = [] if f is None else list(f)
        if not f or (len(f) == len(header) and lowered(f) == lowered(header)):
            continue
        want.append(("data", int(s), render(f)))
        lines.append(render(f))
    folder = os.path.join(out_dir, "export")
    got = exports.tsv_append_declared_header(spark, base, folder).collect()
    def key(w):
        return (w[0], w[1], w[2] or "")
    assert sorted(((r.kind, r.seq, r.line) for r in got), key=key) == sorted(want, key=key)
    assert read_folder(folder) == "".join(line + "\n" for line in lines)
