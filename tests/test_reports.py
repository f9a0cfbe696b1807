"""Sampling, sketches, deletes, publishing, layout and the category tree against direct computations."""

import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitrina.operators import orders, publishing
from vitrina.plans import jobs


def _pdf(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _current(data_dir):
    o = _pdf(data_dir, "shop_orders").drop_duplicates("change_id").sort_values("change_id")
    return o.groupby("order_id").tail(1)


def test_sample_is_reproducible_and_within_bounds(spark, sf001):
    a = {r.order_id for r in jobs.sample_orders_by_status(spark, sf001, 0.01, 42).collect()}
    b = {r.order_id for r in jobs.sample_orders_by_status(spark, sf001, 0.01, 42).collect()}
    c = {r.order_id for r in jobs.sample_orders_by_status(spark, sf001, 0.01, 7).collect()}
    assert a == b and a != c
    cur = _current(sf001)
    key = cur["status"].str.strip().str.lower().fillna("<null>")
    picked = cur["order_id"].isin(a)
    for status, n in key.value_counts().items():
        got = int(picked[key == status].sum())
        assert abs(got - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_sketches_within_bounds(spark, sf001):
    items = _pdf(sf001, "order_items")
    buyers_of = _current(sf001).set_index("order_id")["user_id"]
    exact = items.assign(u=items["order_id"].map(buyers_of)).dropna(subset=["u"]).groupby("variant_id")["u"].nunique()
    got = {r.variant_id: r.buyers for r in jobs.approx_distinct_buyers_by_variant(spark, sf001).collect()}
    assert set(got) == set(exact.index)
    assert all(abs(got[v] - n) <= 0.05 * n for v, n in exact.items())

    totals = sorted(_current(sf001)["total"])
    n = len(totals)
    for r in jobs.approx_order_total_quantiles(spark, sf001).collect():
        ranks = [i + 1 for i, t in enumerate(totals) if t == r.value]
        assert ranks and min(abs(k / n - r.q) for k in ranks) <= 0.01

    counts = items["variant_id"].value_counts()
    hh = {r.variant_id: r.lines for r in jobs.heavy_hitter_variants(spark, sf001).collect()}
    total = len(items)
    assert {v for v, c in counts.items() if c >= 0.01 * total} <= set(hh)
    assert all(counts[v] >= 0.005 * total and abs(hh[v] - counts[v]) <= 0.005 * total for v in hh)


def test_delete_cascades_leave_no_orphans(spark, odd_dir):
    from vitrina.operators import deletes
    from vitrina.sources.tables import read_tables
    t = read_tables(spark, odd_dir, "products", "product_variants", "inventory", "order_items")
    out = deletes.delete_products_cascade(t["products"], t["product_variants"], t["inventory"], t["order_items"])
    deleted = {r.product_id for r in out["outcome"].where("deleted").collect()}
    assert not out["product_variants"].where(F.col("product_id").isin(list(deleted) or [-1])).count()
    blocked = {r.product_id for r in jobs.check_delete_restrict(spark, odd_dir).collect()}
    assert not deleted & blocked
    kept_variants = {r.id for r in out["product_variants"].collect()}
    gone = set(_pdf(odd_dir, "product_variants")["id"]) - kept_variants
    assert not out["inventory"].where(F.col("variant_id").isin(list(gone) or [-1])).count()


def test_category_rollup_matches_walks(spark, sf001):
    cats = _pdf(sf001, "categories")
    parent = dict(zip(cats["id"], cats["parent_id"]))
    members = defaultdict(set)
    for c in cats["id"]:
        seen, cur = [c], c
        members[c].add(c)
        while True:
            p = parent.get(cur)
            if p is None or pd.isna(p) or int(p) not in parent or int(p) in seen:
                break
            cur = int(p)
            seen.append(cur)
            members[cur].add(c)
    products = _pdf(sf001, "products")
    variants = _pdf(sf001, "product_variants").merge(products[["id", "category_id"]].rename(
        columns={"id": "product_id"}), on="product_id")
    inv = _pdf(sf001, "inventory").sort_values(["variant_id", "last_stock_update", "stock"],
                                               ascending=[True, False, True]).drop_duplicates("variant_id")
    vs = variants.merge(inv[["variant_id", "stock"]], left_on="id", right_on="variant_id", how="left")
    got = {r.id: r for r in jobs.category_rollup(spark, sf001).collect()}
    for c in cats["id"]:
        m = members[c]
        r = got[c]
        assert r.direct_products == int((products["category_id"] == c).sum())
        assert r.subtree_products == int(products["category_id"].isin(m).sum())
        sub = vs[vs["category_id"].isin(m)]
        assert r.subtree_variants == len(sub)
        want_stock = None if sub["stock"].isna().all() else int(sub["stock"].sum())
        assert r.subtree_stock == want_stock


def test_seed_guard_and_repeat(spark):
    from vitrina.sources.schemas import SCHEMAS
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    without = spark.createDataFrame([(3, "customer", None, t), (9, "Professor", None, t)], SCHEMAS["roles"])
    added = publishing.seed_roles_if_absent(without).collect()
    assert [(r.id, r.name) for r in added] == [(10, "admin"), (11, "professor")]
    with_admin = spark.createDataFrame([(1, "Admin ", None, t)], SCHEMAS["roles"])
    assert publishing.seed_roles_if_absent(with_admin).isEmpty()


def test_publish_twice_gives_same_rows(spark, sf0001):
    first = sorted(jobs.publish_tables_and_views(spark, sf0001, "vitrina_test_db").collect())
    second = sorted(jobs.publish_tables_and_views(spark, sf0001, "vitrina_test_db").collect())
    assert first == second and len(first) == 13


def test_indexed_layout_keeps_rows(spark, odd_dir):
    got = {r.table: r.rows_written for r in jobs.write_indexed_layout(spark, odd_dir).collect()}
    assert got["order_items"] == len(_pdf(odd_dir, "order_items"))
    assert got["users"] == len(_pdf(odd_dir, "users"))
    assert got["shop_orders"] == len(_current(odd_dir))


def test_merge_in_slices_equals_one_pass(spark, odd_dir):
    feed = spark.read.parquet(os.path.join(odd_dir, "shop_orders.parquet"))
    cut = feed.approxQuantile("change_id", [0.3, 0.6], 0.0)
    one = orders.merge_order_changes(feed)
    step = None
    for lo, hi in [(None, cut[0]), (cut[0], cut[1]), (cut[1], None), (cut[0], cut[1])]:
        part = feed
        if lo is not None:
            part = part.where(F.col("change_id") > lo)
        if hi is not None:
            part = part.where(F.col("change_id") <= hi)
        step = orders.merge_order_changes(part, step)
    assert sorted(one.collect()) == sorted(step.select(*one.columns).collect())


def test_published_views_equal_jobs(spark, sf0001):
    import json
    jobs.publish_tables_and_views(spark, sf0001, "vitrina_view_db")
    view = spark.table("vitrina_view_db.product_full_details")
    job = jobs.product_full_details(spark, sf0001)
    assert sorted(view.collect()) == sorted(job.select(*view.columns).collect())
    for name, profile_job in [("users_with_roles", jobs.users_with_roles),
                              ("vw_users_with_roles", jobs.users_with_roles_edu)]:
        got = {r.id: json.loads(r.roles) if r.roles else None for r in spark.table(f"vitrina_view_db.{name}").collect()}
        want = {r.id: json.loads(r.roles) if r.roles else None for r in profile_job(spark, sf0001).collect()}
        assert got == want


def test_deep_category_trees(spark):
    from vitrina.operators.catalog import category_paths
    chain = spark.createDataFrame([(i, i - 1 if i else None) for i in range(150)], "id int, parent_id int")
    assert {r.id: r.depth for r in category_paths(chain).collect()} == {i: i for i in range(150)}
