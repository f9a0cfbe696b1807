import re
import unicodedata

import pytest

from vitrina.operators import imports
from vitrina.plans import jobs
from vitrina.sources.schemas import SCHEMAS
from vitrina.sources.tables import read_tables

LIMITS = {"email": 255, "password_hash": 255, "first_name": 100, "last_name": 100, "phone": 20}
STORE_REQUIRED = ["email", "email_verified", "password_hash", "first_name", "last_name"]


def fold(text):
    return None if text is None else text.rstrip(" ").lower()


def insert_one_after_the_other(staged, users, roles, required, pattern):
    """Every batch tried in turn against the addresses taken so far."""
    taken, found = {fold(u.email) for u in users}, {}
    batches = {}
    for row in sorted(staged, key=lambda r: (r.batch_id, r.row_id)):
        values = {c: row[c] if c in row.given else {"email_verified": False, "is_active": True}.get(c)
                  for c in [*LIMITS, "email_verified", "is_active", "role_name"]}
        batches.setdefault(row.batch_id, []).append((row.row_id, values))
    for batch, rows in sorted(batches.items()):
        emails = [fold(v["email"]) for _, v in rows]
        faulty = [any(v[c] is None for c in required) or any(v[c] is not None and len(v[c]) > n for c, n in LIMITS.items())
                  or pattern and not re.fullmatch(r".+@..+\...+", v["email"] or "", re.S) or email in taken or emails.count(email) > 1
                  for email, (_, v) in zip(emails, rows)]
        if not any(faulty):
            taken.update(emails)
        for bad, (row_id, v) in zip(faulty, rows):
            ids = [r.id for r in roles if v["role_name"] is not None and fold(r.name) == fold(v["role_name"])]
            found[row_id] = (batch, bool(bad), not any(faulty), v["email_verified"], v["is_active"],
                             min(ids) if ids and not any(faulty) else None)
    return found


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("rules,required,pattern", [(imports.STORE, STORE_REQUIRED, False),
                                                    (imports.TUTORING, [*STORE_REQUIRED, "phone", "is_active"], True)])
def test_batches_equal_inserting_them_one_by_one(spark, request, which, rules, required, pattern):
    t = read_tables(spark, request.getfixturevalue(which), "staged_imports", "users", "user_roles", "roles")
    staged = t["staged_imports"].where("target = 'users'")
    after = imports.insert_users(staged, t["users"], t["user_roles"], t["roles"], rules)
    rows = after["results"].collect()
    want = insert_one_after_the_other(staged.collect(), t["users"].collect(), t["roles"].collect(), required, pattern)
    assert {r.row_id: (r.batch_id, r.faulty, r.inserted, r.email_verified, r.is_active, r.role_id) for r in rows} == want
    ids = [r.user_id for r in rows if r.inserted]
    assert len(set(ids)) == len(ids) and all((r.user_id is not None) == r.inserted for r in rows)
    stored = [r.id for r in after["users"].select("id").collect()]
    assert len(stored) == t["users"].count() + len(ids) and set(ids) <= set(stored)
    assert after["user_roles"].count() == t["user_roles"].count() + sum(r.role_id is not None for r in rows)


def staged_users(spark, batches):
    """Made-up users, one per address of each batch; ``!`` leaves out the name."""
    columns = [f for f in SCHEMAS["staged_imports"].names]
    rows = []
    for batch, emails in batches:
        for email in emails:
            row = dict.fromkeys(columns)
            row |= {"row_id": len(rows), "batch_id": batch, "target": "users", "email": email.strip("!"), "password_hash": "x",
                    "first_name": None if email.startswith("!") else "A", "last_name": "B", "phone": "1",
                    "given": ["email", "password_hash", "first_name", "last_name", "phone"]}
            rows.append(tuple(row[c] for c in columns))
    return spark.createDataFrame(rows, SCHEMAS["staged_imports"])


def inserted_batches(spark, batches):
    none = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("users", "user_roles", "roles")}
    after = imports.insert_users(staged_users(spark, batches), none["users"], none["user_roles"], none["roles"], imports.TUTORING)
    return sorted({r.batch_id for r in after["results"].collect() if r.inserted})


def test_a_refused_batch_frees_its_addresses_for_later_ones(spark):
    a, b, c, d = (f"{x}@mail.test" for x in "abcd")
    # 2 fails for a, which frees b for 3; 3 takes c from 4; that frees d for 5.
    assert inserted_batches(spark, [(1, [a]), (2, [a, b]), (3, [b.upper(), c]), (4, [c + " ", d]), (5, [d])]) == [1, 3, 5]
    assert inserted_batches(spark, [(1, [a, "!" + b]), (2, [b]), (3, [c, c]), (4, [a, c])]) == [2, 4]
    assert inserted_batches(spark, []) == []


def test_both_snapshots_are_published_together(spark, sf0001, monkeypatch):
    from vitrina.sources import sinks
    seen = {}
    real = sinks.commit_snapshots
    monkeypatch.setattr(jobs, "commit_snapshots", lambda s, base, frames: seen.update(base=base) or real(s, base, frames))
    jobs.import_users(spark, sf0001)
    assert "user_roles" in spark.read.text(f"{seen['base']}/{sinks.COMMIT_MARKER}").first()[0]


# ---- products -----------------------------------------------------------------------------------

def slug_key(text):
    plain = "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch))
    return plain.rstrip(" ").lower()


def merge_one_by_one(products, feed, categories, brands):
    latest = {}
    for r in feed:
        ok = None not in (r.slug, r.name, r.category_id, r.base_price) and len(r.slug) <= 255 and len(r.name) <= 255
        ok = ok and r.category_id in categories and (r.brand_id is None or r.brand_id in brands)
        if ok and (r.status is None or fold(r.status) in ("active", "inactive", "archived")):
            if r.row_id > latest.get(slug_key(r.slug), r).row_id or slug_key(r.slug) not in latest:
                latest[slug_key(r.slug)] = r
    table, known = {}, set()
    for p in products:
        row, new = p.asDict(), latest.get(slug_key(p.slug)) if p.slug is not None else None
        if new is not None:
            known.add(slug_key(p.slug))
            if any(row[c] != new[c] for c in imports.MERGED):
                row |= {c: new[c] for c in imports.MERGED} | {"updated_at": new.received_at}
        table[p.id] = row
    top = max(table, default=0)
    for i, new in enumerate(sorted((r for k, r in latest.items() if k not in known), key=lambda r: r.row_id), 1):
        table[top + i] = {c: new[c] for c in ("slug", *imports.MERGED)} | {
            "id": top + i, "created_at": new.received_at, "updated_at": new.received_at}
    return table


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_feed_is_merged_like_row_by_row_and_only_once(spark, request, which):
    t = read_tables(spark, request.getfixturevalue(which), "staged_imports", "products", "categories", "brands")
    feed = t["staged_imports"].where("target = 'products'").select("row_id", "received_at", "slug", *imports.MERGED)
    checked = imports.check_products(feed, t["categories"], t["brands"])
    valid = checked.where("size(rules) = 0")
    once = imports.merge_products(t["products"], valid).checkpoint()
    want = merge_one_by_one(t["products"].collect(), feed.collect(), {r.id for r in t["categories"].collect()},
                            {r.id for r in t["brands"].collect()})
    assert {r.id: r.asDict() for r in once.collect()} == want
    again = imports.merge_products(once, valid)
    assert {r.id: r.asDict() for r in again.collect()} == want
