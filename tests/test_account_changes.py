"""The account feed applied as set operations against a plain one-call-at-a-time replay."""

import datetime as dt
import hashlib
import os
import re
from collections import Counter

import pandas as pd
import pytest

from vitrina.operators import account_changes as changes
from vitrina.sources.schemas import SCHEMAS
from vitrina.sources.tables import read_tables

NOW = dt.datetime(2026, 1, 1)
EMAIL = re.compile(r"^.+@.{2,}\..{2,}$", re.S)


def key(s):
    return None if s is None else s.rstrip(" ").lower()


def make_uuid(seq):
    h = hashlib.md5(f"create_user\x01{seq}".encode()).hexdigest()
    return f"{h[0:8]}-{h[8:12]}-4{h[13:16]}-{h[16:20]}-{h[20:32]}"


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v


def replay(data_dir, types=None, profile=changes.STORE):
    """Apply the feed one call at a time, as the account procedures would."""
    def rd(name):
        return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))

    users = {r["id"]: {k: _none(v) for k, v in r.items()} for r in rd("users").to_dict("records")}
    members = [(r["user_id"], r["role_id"], _none(r["assigned_at"])) for r in rd("user_roles").to_dict("records")]
    role_ids = {}
    for r in rd("roles").to_dict("records"):
        k = key(r["name"])
        role_ids[k] = min(role_ids.get(k, r["id"]), r["id"])
    feed = rd("account_requests").drop_duplicates("seq").sort_values("seq")
    if types:
        feed = feed[feed.request_type.isin(types)]
    results = {}
    limits = changes.LIMITS

    def holders(k):
        return [u for u in users.values() if key(u["email"]) == k]

    for r in feed.to_dict("records"):
        r = {k: _none(v) for k, v in r.items()}
        given = list(r["given"]) if r["given"] is not None else []
        t, seq = r["request_type"], r["seq"]
        if t == "create_user":
            req = ["email", "password_hash", "first_name", "last_name"] + (["phone"] if profile.phone_required else [])
            err = next((f"missing:{c}" for c in req if r[c] is None), None)
            err = err or next((f"too_long:{c}" for c, n in limits.items() if r[c] is not None and len(r[c]) > n), None)
            if not err and profile.check_email_pattern and not EMAIL.match(r["email"]):
                err = "email_format"
            if not err and holders(key(r["email"])):
                err = "duplicate_email"
            if err:
                results[seq] = (False, None, None)
                continue
            uid = make_uuid(seq)
            users[uid] = dict(id=uid, email=r["email"], email_verified=False, password_hash=r["password_hash"],
                              first_name=r["first_name"], last_name=r["last_name"], phone=r["phone"],
                              is_active=True, created_at=NOW, updated_at=NOW)
            name = r["role_name"] if "role_name" in given else profile.default_role
            role = role_ids.get(key(name)) if name is not None else None
            if role is not None:
                members.append((uid, role, NOW))
            results[seq] = (True, uid, role)
        elif t == "update_user":
            u = next((x for x in users.values() if x["id"].lower() == (r["user_id"] or "").lower()), None)
            if u is None:
                results[seq] = (True, False)
                continue
            bad = any(r[c] is not None and len(r[c]) > limits[c] for c in ["first_name", "last_name", "email", "phone"])
            if not bad and r["email"] is not None:
                bad = not EMAIL.match(r["email"]) or any(o["id"] != u["id"] for o in holders(key(r["email"])))
            if not bad:
                for c in ["first_name", "last_name", "email", "phone"]:
                    if r[c] is not None:
                        u[c] = r[c]
                u["updated_at"] = NOW
            results[seq] = (not bad, True)
        elif t in ("update_by_email", "activate", "deactivate", "grant_role", "revoke_role", "lookup"):
            hit = holders(key(r["email"])) if r["email"] is not None else []
            if t == "update_by_email":
                bad = any(c in given and r[c] is not None and len(r[c]) > limits[c]
                          for c in ["first_name", "last_name", "phone"])
                if not bad:
                    for u in hit:
                        for c in ["first_name", "last_name", "phone"]:
                            if c in given:
                                u[c] = r[c]
                        u["updated_at"] = NOW
                results[seq] = (not bad, len(hit))
            elif t in ("activate", "deactivate"):
                for u in hit:
                    u["is_active"] = t == "activate"
                    u["updated_at"] = NOW
                results[seq] = (True, len(hit))
            elif t == "grant_role":
                role = role_ids.get(key(r["role_name"])) if r["role_name"] is not None else None
                if not hit:
                    results[seq] = (True, 0, role, 0)
                elif role is None:
                    results[seq] = (False, len(hit), None, 0)
                elif any((u["id"], role) == (m[0], m[1]) for u in hit for m in members):
                    results[seq] = (False, len(hit), role, 0)
                else:
                    members.extend((u["id"], role, NOW) for u in hit)
                    results[seq] = (True, len(hit), role, len(hit))
            elif t == "revoke_role":
                role = role_ids.get(key(r["role_name"])) if r["role_name"] is not None else None
                ids = {u["id"] for u in hit}
                gone = [m for m in members if m[0] in ids and m[1] == role]
                members = [m for m in members if not (m[0] in ids and m[1] == role)]
                results[seq] = (True, len(gone))
            else:
                results[seq] = (True,)
    return results, users, members


def _engine(spark, data_dir, types, profile):
    t = read_tables(spark, data_dir, "account_requests", "users", "user_roles", "roles")
    feed = t["account_requests"]
    if types:
        feed = feed.where(feed.request_type.isin(types))
    return changes.apply_requests(feed, t["users"], t["user_roles"], t["roles"], profile)


def _norm(v):
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    return _none(v)


def _check_snapshots(applied, users, members):
    got_users = {r["id"]: {k: _norm(v) for k, v in r.asDict().items()} for r in applied.users.collect()}
    want_users = {k: {c: _norm(v[c]) for c in changes.USER_COLUMNS} for k, v in users.items()}
    assert got_users == want_users
    got_m = Counter((r.user_id, r.role_id, _norm(r.assigned_at)) for r in applied.user_roles.collect())
    assert got_m == Counter((a, b, _norm(c)) for a, b, c in members)


CASES = [
    (None, changes.STORE),
    (["create_user"], changes.STORE),
    (["create_user"], changes.TUTORING),
    (["update_user"], changes.STORE),
    (["grant_role", "revoke_role"], changes.STORE),
]


@pytest.mark.parametrize("types,profile", CASES, ids=["all", "create", "create_edu", "patch", "grant_revoke"])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_feed_matches_replay(spark, request, which, types, profile):
    data_dir = request.getfixturevalue(which)
    want, users, members = replay(data_dir, types, profile)
    applied = _engine(spark, data_dir, types, profile)
    rows = {r.seq: r for r in applied.results.collect()}
    assert set(rows) == set(want)
    for seq, w in want.items():
        r = rows[seq]
        t = r.request_type
        if t == "create_user":
            got = (r.ok, r.user_id, r.role_id)
        elif t == "update_user":
            got = (r.ok, r.matched)
        elif t in ("update_by_email", "activate", "deactivate"):
            got = (r.ok, r.users_matched)
        elif t == "grant_role":
            got = (r.ok, r.users_matched, r.grant_role_id, r.granted)
        elif t == "revoke_role":
            got = (r.ok, r.removed)
        else:
            got = (r.ok,)
        assert got == w, (seq, t, got, w)
    _check_snapshots(applied, users, members)


def made_feed(spark, path, calls):
    """Tables with one stored user, u0, and a feed of made-up calls: (type, user_id, email, first_name)."""
    none = {c: None for c in changes.USER_COLUMNS}
    stored = none | {"id": "u0", "email": "zero@mail.test", "first_name": "Zero", "created_at": NOW, "updated_at": NOW}
    rows = [dict.fromkeys(SCHEMAS["account_requests"].names) | {
        "seq": seq, "request_type": kind, "user_id": uid, "email": email, "first_name": name, "last_name": "L",
        "password_hash": "p", "given": ["email"]} for seq, (kind, uid, email, name) in enumerate(calls)]
    tables = {"users": [stored], "user_roles": [], "roles": [{"id": 1, "name": "customer", "description": None, "created_at": NOW}],
              "account_requests": rows}
    for name, content in tables.items():
        columns = SCHEMAS[name].names
        spark.createDataFrame([tuple(r[c] for c in columns) for r in content], SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_patches_reach_users_created_earlier_in_the_feed(spark, tmp_path):
    a, b, c = (f"{x}@mail.test" for x in "abc")
    path = made_feed(spark, tmp_path, [
        ("update_user", make_uuid(1), b, "Early"), ("create_user", None, a, "A"), ("update_user", make_uuid(1).upper(), b, "A2"),
        ("create_user", None, a, "takes the freed address"), ("create_user", None, b, "refused"), ("update_user", make_uuid(4), c, "nobody"),
        ("create_user", None, c, "C"), ("update_user", make_uuid(6), b, "taken"), ("update_by_email", None, b, "A3"), ("update_user", "u0", a, "taken"),
        ("update_user", make_uuid(1), None, "A4"), ("update_user", make_uuid(6), "zero@mail.test ", "taken")])
    want, users, members = replay(path)
    whole = _engine(spark, path, None, changes.STORE)
    assert {r.seq: r.ok for r in whole.results.collect()} == {seq: w[0] for seq, w in want.items()}
    _check_snapshots(whole, users, members)
    t = read_tables(spark, path, "account_requests", "users", "user_roles", "roles")
    for cut in (2, 5, 8):
        first = changes.apply_requests(t["account_requests"].where(f"seq < {cut}"), t["users"], t["user_roles"], t["roles"])
        rest = changes.apply_requests(t["account_requests"].where(f"seq >= {cut}"), first.users, first.user_roles, t["roles"])
        _check_snapshots(rest, users, members)


def test_very_many_claims_of_one_address(spark, tmp_path):
    # Compared in pairs, these would be ten thousand million comparisons.
    path = made_feed(spark, tmp_path, [("create_user", None, "one@mail.test", "A")] * 100_000)
    results = _engine(spark, path, None, changes.STORE).results
    assert [r.seq for r in results.where("ok").collect()] == [0]


def test_only_users_that_meet_at_an_address_are_judged_again(spark):
    stored = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", "z")], "id string, email string")
    # d takes x once a has left it, e finds y taken, and f is alone at its address.
    claims = spark.createDataFrame([(1, "a", "w", None), (2, "d", "x", None), (3, "e", "y", None), (4, "f", "v", None),
                                    (5, "f", "u", 4), (6, "e", "t", 3)], "seq long, uid string, k string, born long")
    assert {r.uid for r in changes._rivals(changes.stored_addresses(stored), claims).collect()} == {"a", "b", "d", "e"}
    ok, entries = changes.settle_email_claims(stored, claims)
    assert sorted(map(tuple, ok.collect())) == [(1, True), (2, True), (3, False), (4, True), (5, True), (6, False)]
    now = {(r.uid, r.k) for r in entries.where("next_seq IS NULL").collect()}
    assert now == {("a", "w"), ("b", "y"), ("c", "z"), ("d", "x"), ("f", "u")}


def test_stored_users_are_read_once_to_decide_calls(spark, tmp_path):
    path = made_feed(spark, tmp_path, [
        ("create_user", None, "a@mail.test", "A"), ("update_user", "U0", "b@mail.test", "B"), ("create_user", None, "zero@mail.test", "freed"),
        ("update_by_email", None, "b@mail.test", "C"), ("activate", None, "b@mail.test", None), ("grant_role", None, "a@mail.test", None)])
    t, seen = read_tables(spark, path, "account_requests", "users", "user_roles", "roles"), spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    users = t["users"].mapInPandas(count, t["users"].schema)
    results = changes.apply_requests(t["account_requests"], users, t["user_roles"], t["roles"]).results.collect()
    assert seen.value == 1 and {r.seq: r.ok for r in results} == {0: True, 1: True, 2: True, 3: True, 4: True, 5: False}


def test_named_users_are_found_by_id_or_address(spark):
    users = spark.createDataFrame([("A1", "x@mail.test "), ("b2", "Y@mail.test"), ("b2", "Y@mail.test"), ("c3", None), ("d4", ""),
                                   ("e5", "z@mail.test"), (make_uuid(4), "w@mail.test")], "id string, email string")
    feed = spark.createDataFrame([(1, "update_user", "a1", None), (2, "lookup", None, "y@mail.test"), (3, "update_user", "C3", "x@mail.test"),
                                  (4, "create_user", "e5", None), (5, "lookup", None, None)],
                                 "seq long, request_type string, user_id string, email string")
    assert sorted(r.id for r in changes.named_users(users, feed).collect()) == sorted(["A1", "b2", "b2", "c3", make_uuid(4)])
    assert changes.named_users(users, feed.limit(0)).isEmpty()
