"""Row-by-row models of the service rules, used as independent test oracles.

They process one request at a time, the way the service does, so they share
no formula with the Spark jobs they check.
"""

from __future__ import annotations

import pandas as pd


def blank(v) -> bool:
    return v is None or (isinstance(v, float) and pd.isna(v)) or v == ""


def replay_model(attempts: pd.DataFrame, unblocks: pd.DataFrame, users: pd.DataFrame):
    """Returns ({seq: (outcome, fail_after)}, {user_id: final count})."""
    attempts = attempts.drop_duplicates("seq")
    unblocks = unblocks.drop_duplicates("seq")
    by_name = {r.username: r for r in users.itertuples(index=False)}
    count = {r.user_id: int(r.fail_time) for r in users.itertuples(index=False)}
    events = [(int(r.seq), "A", r.username, r.password) for r in attempts.itertuples(index=False)]
    events += [(int(r.seq), "U", r.username, r.requester_role) for r in unblocks.itertuples(index=False)]
    events.sort(key=lambda e: e[0])
    out = {}
    for seq, kind, name, extra in events:
        if kind == "U":
            user = by_name.get(name) if name is not None else None
            if extra == "ADMIN" and user is not None:
                count[user.user_id] = 0
                out[seq] = ("unblock_applied", 0)
            else:
                out[seq] = ("unblock_refused", None)
            continue
        if blank(name) or blank(extra):
            out[seq] = ("bad_request", None)
            continue
        user = by_name.get(name)
        if user is None:
            out[seq] = ("unknown_user", None)
            continue
        f = count[user.user_id]
        if f >= 5:
            out[seq] = ("locked", f)
        elif extra == user.password:
            count[user.user_id] = 0
            out[seq] = ("success", 0)
        else:
            count[user.user_id] = f + 1
            out[seq] = ("wrong_password", f + 1)
    return out, count


def admit_model(signups: pd.DataFrame, taken_names: set, taken_emails: set) -> dict:
    """{seq: admitted} for signups in seq order under the two uniqueness rules."""
    names, emails = set(taken_names), set(taken_emails)
    out = {}
    for r in signups.sort_values("seq").itertuples(index=False):
        ok = r.username not in names and r.email not in emails
        out[int(r.seq)] = ok
        if ok:
            names.add(r.username)
            emails.add(r.email)
    return out


def arrival_replay_model(attempts: pd.DataFrame, unblocks: pd.DataFrame, users: pd.DataFrame) -> dict:
    """{attempt seq: (outcome, fail_after)} for events taken in (received_at, seq)
    order, where an event below a seq already taken for its username is late."""
    by_name = {r.username: r for r in users.itertuples(index=False)}
    count = {r.user_id: int(r.fail_time) for r in users.itertuples(index=False)}
    events = [(r.received_at, int(r.seq), "A", r.username, r.password)
              for r in attempts.drop_duplicates("seq").itertuples(index=False)]
    events += [(r.received_at, int(r.seq), "U", r.username, r.requester_role)
               for r in unblocks.drop_duplicates("seq").itertuples(index=False)]
    events.sort(key=lambda e: (e[0], e[1]))
    last: dict = {}
    out = {}
    for _, seq, kind, name, extra in events:
        if name is not None:
            if name in last and seq < last[name]:
                if kind == "A":
                    out[seq] = ("late", None)
                continue
            last[name] = seq
        user = by_name.get(name) if name is not None else None
        if kind == "U":
            if extra == "ADMIN" and user is not None:
                count[user.user_id] = 0
            continue
        if blank(name) or blank(extra):
            out[seq] = ("bad_request", None)
        elif user is None:
            out[seq] = ("unknown_user", None)
        elif count[user.user_id] >= 5:
            out[seq] = ("locked", count[user.user_id])
        elif extra == user.password:
            count[user.user_id] = 0
            out[seq] = ("success", 0)
        else:
            count[user.user_id] += 1
            out[seq] = ("wrong_password", count[user.user_id])
    return out


def breaks_column_rule(v) -> bool:
    return blank(v) or len(v) > 255


def arrival_admission_model(signups: pd.DataFrame, users: pd.DataFrame) -> dict:
    """{seq: outcome} for distinct signups in (received_at, seq) order."""
    names, emails = set(users.username), set(users.email)
    out = {}
    ordered = signups.drop_duplicates("seq").sort_values(["received_at", "seq"])
    for r in ordered.itertuples(index=False):
        items = [] if r.favorites is None else list(r.favorites)
        bad = any(breaks_column_rule(getattr(r, c))
                  for c in ("first_name", "last_name", "username", "password", "email"))
        bad = bad or any(breaks_column_rule(i["movie_name"]) or breaks_column_rule(i["api_id"])
                         for i in items)
        if bad:
            out[int(r.seq)] = "invalid"
        elif r.username in names or r.email in emails:
            out[int(r.seq)] = "duplicate_key"
        else:
            names.add(r.username)
            emails.add(r.email)
            out[int(r.seq)] = "admitted"
    return out


def tsv_lines_model(records: pd.DataFrame, header: list) -> list:
    """[(seq, line)] of distinct records in (received_at, seq) order that are written."""
    def low(values):
        return ["none" if v is None else v.lower() for v in values]
    out = []
    ordered = records.drop_duplicates("seq").sort_values(["received_at", "seq"])
    for r in ordered.itertuples(index=False):
        fields = None if r.fields is None else list(r.fields)
        if not fields:
            continue
        if len(fields) == len(header) and low(fields) == low(header):
            continue
        out.append((int(r.seq), "\t".join("None" if v is None else v for v in fields)))
    return out


ROLE_NAMES = ("ADMIN", "DEV", "BASIC_USER", "LOCKED")


def request_log_model(parsed: list, users: pd.DataFrame, favorites: pd.DataFrame,
                      links: pd.DataFrame):
    """Apply parsed requests one at a time in seq order.

    Returns ({seq: (outcome, status, body as a Python value)}, users, favorites,
    links) with the final tables as sets of tuples.
    """
    accounts = {r.username: dict(r._asdict()) for r in users.itertuples(index=False)}
    by_id = {a["user_id"]: a for a in accounts.values()}
    emails = {a["email"] for a in accounts.values()}
    favs = {int(r.favorite_id): (r.movie_name, r.api_id) for r in favorites.itertuples(index=False)}
    link_list = [(int(r.user_id), int(r.favorite_id)) for r in links.itertuples(index=False)]
    ever_linked = {f for _, f in link_list}
    next_user = int(users.user_id.max()) if len(users) else 0
    next_fav = int(favorites.favorite_id.max()) if len(favorites) else 0

    def doc(a):
        items = sorted(f for u, f in link_list if u == a["user_id"])
        return {"id": a["user_id"], "firstName": a["first_name"], "lastName": a["last_name"],
                "username": a["username"], "failTime": 0, "email": a["email"],
                "role": ROLE_NAMES[a["role"]] if a["role"] is not None and 0 <= a["role"] < 4 else None,
                "list": [{"favoriteId": f, "movieName": favs[f][0], "apiId": favs[f][1]}
                         for f in items if f in favs]}

    blank_doc = {"id": 0, "firstName": None, "lastName": None, "username": None, "failTime": 0,
                 "email": None, "role": None, "list": []}
    out = {}
    for r in sorted(parsed, key=lambda r: r["seq"]):
        seq, route = r["seq"], r["route"]
        if r["outcome"] != "ok":
            out[seq] = (r["outcome"], 400, None)
            continue
        name, pw = r["username"], r["password"]
        admin = r["role"] == 0
        if route == "/test":
            a = accounts.get(name) if name is not None else None
            if blank(name) or blank(pw):
                out[seq] = ("bad_request", None, None)
            elif a is None:
                out[seq] = ("unknown_user", 203, None)
            elif a["fail_time"] >= 5:
                out[seq] = ("locked", 204, None)
            elif pw == a["password"]:
                a["fail_time"] = 0
                out[seq] = ("success", 200, doc(a))
            else:
                a["fail_time"] += 1
                out[seq] = ("wrong_password", 203, None)
        elif route == "/unblock":
            a = accounts.get(name) if name is not None else None
            if admin and a is not None:
                a["fail_time"] = 0
                out[seq] = ("unblock_applied", 200, doc(a))
            else:
                out[seq] = ("unblock_refused", 200 if admin else 203, blank_doc if admin else None)
        elif route == "/auth":
            a = accounts.get(name) if name is not None else None
            if blank(name) or blank(pw):
                out[seq] = ("bad_request", None, None)
            elif a is not None and a["password"] == pw:
                out[seq] = ("match", 200, {"id": a["user_id"], "username": name,
                                           "role": ROLE_NAMES[a["role"]]})
            else:
                out[seq] = ("no_match", None, None)
        elif route == "/users":
            items = list(r["favorites"] or [])
            bad = any(breaks_column_rule(r[c]) for c in
                      ("first_name", "last_name", "username", "password", "email"))
            bad = bad or any(breaks_column_rule(i["movie_name"]) or breaks_column_rule(i["api_id"])
                             for i in items)
            if bad:
                out[seq] = ("invalid", None, None)
            elif name in accounts or r["email"] in emails:
                out[seq] = ("duplicate_key", None, None)
            else:
                next_user += 1
                a = {"user_id": next_user, "first_name": r["first_name"], "last_name": r["last_name"],
                     "username": name, "password": pw, "fail_time": 0, "email": r["email"], "role": 2}
                accounts[name], by_id[next_user] = a, a
                emails.add(r["email"])
                for i in items:
                    next_fav += 1
                    favs[next_fav] = (i["movie_name"], i["api_id"])
                    link_list.append((next_user, next_fav))
                    ever_linked.add(next_fav)
                out[seq] = ("admitted", None, doc(a))
        elif route == "/addlist":
            if breaks_column_rule(r["movie_name"]) or breaks_column_rule(r["api_id"]):
                out[seq] = ("invalid", None, None)
                continue
            next_fav += 1
            favs[next_fav] = (r["movie_name"], r["api_id"])
            body = {"favoriteId": next_fav, "movieName": r["movie_name"], "apiId": r["api_id"]}
            if r["user_id"] in by_id:
                link_list.append((r["user_id"], next_fav))
                ever_linked.add(next_fav)
                out[seq] = ("linked", None, body)
            else:
                out[seq] = ("orphaned", None, body)
        elif route == "/delete":
            a = accounts.get(name) if name is not None else None
            if not admin:
                out[seq] = ("refused", 203, None)
            elif a is None:
                out[seq] = ("unknown_user", 200, None)
            else:
                del accounts[name]
                del by_id[a["user_id"]]
                emails.discard(a["email"])
                link_list = [(u, f) for u, f in link_list if u != a["user_id"]]
                still = {f for _, f in link_list}
                for f in list(favs):
                    if f in ever_linked and f not in still:
                        del favs[f]
                out[seq] = ("deleted", 200, None)
    final_users = {(a["user_id"], a["first_name"], a["last_name"], a["username"], a["password"],
                    a["fail_time"], a["email"], a["role"]) for a in accounts.values()}
    final_favs = {(f, m, i) for f, (m, i) in favs.items()}
    return out, final_users, final_favs, set(link_list)


ANY = object()   # a value the rules leave open


def ingest_model(route: str, body: str):
    """(outcome, typed fields) of one logged body, parsed with Python's json."""
    import json

    def no_constants(name):
        raise ValueError(name)

    try:
        v = json.loads(body.strip(" \t\r\n"), parse_constant=no_constants)
    except ValueError:
        return "malformed", {}
    if not isinstance(v, dict):
        return "malformed", {}
    carried = {
        "/test": {"username", "password"}, "/auth": {"username", "password"},
        "/users": {"firstName", "lastName", "username", "password", "email", "failTime", "role", "list"},
        "/addlist": {"movieName", "apiId", "userId"},
        "/unblock": {"username", "role"}, "/delete": {"username", "role"},
    }[route]

    def text(name):
        x = v.get(name)
        return x if x is None or isinstance(x, str) else ANY

    def whole(name, bits):
        x = v.get(name)
        if x is None:
            return 0, False
        if isinstance(x, str) and x.isascii() and x.isdigit():
            x = int(x)
        elif not (isinstance(x, int) and not isinstance(x, bool)):
            return None, True
        return (x, False) if -(1 << (bits - 1)) <= x < (1 << (bits - 1)) else (None, True)

    fields, bad = {}, False
    for name, col in (("username", "username"), ("password", "password"), ("firstName", "first_name"),
                      ("lastName", "last_name"), ("email", "email"), ("movieName", "movie_name"),
                      ("apiId", "api_id")):
        fields[col] = text(name) if name in carried else None
    for name, col, bits in (("failTime", "fail_time", 32), ("userId", "user_id", 64)):
        if name in carried:
            value, wrong = whole(name, bits)
            fields[col], bad = value, bad or wrong
        else:
            fields[col] = None
    fields["role"] = None
    if "role" in carried:
        x = v.get("role")
        names = {"ADMIN": 0, "DEV": 1, "BASIC_USER": 2, "LOCKED": 3}
        if x is None:
            pass
        elif isinstance(x, str) and x in names:
            fields["role"] = names[x]
        elif isinstance(x, int) and not isinstance(x, bool) and 0 <= x <= 3:
            fields["role"] = x
        else:
            bad = True
    fields["favorites"] = None
    if "list" in carried:
        x = v.get("list")
        if isinstance(x, list) and all(isinstance(i, dict) for i in x):
            fields["favorites"] = [
                (i.get("movieName") if i.get("movieName") is None or isinstance(i.get("movieName"), str) else ANY,
                 i.get("apiId") if i.get("apiId") is None or isinstance(i.get("apiId"), str) else ANY)
                for i in x]
    if bad:
        return "bad_value", {}
    return "ok", fields
