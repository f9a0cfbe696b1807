from collections import Counter, defaultdict

import pytest

from vitrina.operators import account_merges
from vitrina.plans import jobs
from vitrina.sources.tables import read_tables


def counted(rows, columns):
    return Counter(tuple(str(r[c]) for c in columns) for r in rows)


def fold(email):
    return email.rstrip(" ").lower() if email and email.strip() else None


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_all_that_a_removed_account_held_moves_once(spark, request, which):
    folder = request.getfixturevalue(which)
    t = read_tables(spark, folder, "users", "user_roles", "addresses", "shop_orders")
    carts = jobs.parsed_carts(spark, folder)
    after = account_merges.merge_duplicate_accounts(t["users"], t["user_roles"], t["addresses"], t["shop_orders"], carts)

    groups = defaultdict(list)
    users = t["users"].collect()
    for u in users:
        groups[fold(u.email)].append((u.created_at, u.id))
    kept = {i: min(g)[1] for email, g in groups.items() if email is not None for _, i in g if i != min(g)[1]}
    assert kept

    versions, roles, addresses = (t[n].collect() for n in ("shop_orders", "user_roles", "addresses"))
    current = {}
    for v in versions:
        if v.order_id not in current or v.change_id > current[v.order_id].change_id:
            current[v.order_id] = v
    owners = {"addresses": Counter(a.user_id for a in addresses), "orders": Counter(v.user_id for v in current.values()),
              "carts": Counter(c.usuario_id for c in carts.collect())}
    want = {(i, k, len({r.role_id for r in roles if r.user_id == i}), *[owners[n][i] for n in ("addresses", "orders", "carts")])
            for i, k in kept.items()}
    assert {tuple(r) for r in after["merged"].select("user_id", "kept_id", "roles", "addresses", "orders", "carts").collect()} == want

    move = lambda rows, column, columns: Counter(tuple(str(kept.get(r[c], r[c]) if c == column else r[c]) for c in columns) for r in rows)
    for name, column, before in (("addresses", "user_id", addresses), ("shop_orders", "user_id", versions), ("carts", "usuario_id", carts.collect())):
        assert counted(after[name].collect(), before[0].__fields__) == move(before, column, before[0].__fields__)
    assert counted(after["users"].collect(), users[0].__fields__) == counted([u for u in users if u.id not in kept], users[0].__fields__)
    left = after["user_roles"].collect()
    assert {(r.user_id, r.role_id) for r in left} == {(kept.get(r.user_id, r.user_id), r.role_id) for r in roles}
    assert len(left) == len({(r.user_id, r.role_id) for r in left})
    assert account_merges.duplicate_accounts(after["users"]).isEmpty()


def test_blank_addresses_match_nothing(spark):
    rows = [("a", "x@mail.test", 2), ("b", "X@mail.test  ", 1), ("c", "", 1), ("d", " ", 1), ("e", None, 1), ("f", None, 2), ("g", "x@mail.test", 1)]
    users = spark.createDataFrame(rows, "id string, email string, created_at int")
    assert {tuple(r) for r in account_merges.duplicate_accounts(users).collect()} == {("a", "b"), ("g", "b")}
    assert account_merges.duplicate_accounts(users.limit(0)).isEmpty()
