"""Stock admission and the ledger against plain Python replays of the same rules."""

import datetime as dt
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitrina.operators import stock
from vitrina.plans import jobs
from vitrina.sources.schemas import SCHEMAS
from vitrina.sources.tables import read_tables


def _pdf(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _start(inv):
    inv = inv.sort_values(["variant_id", "last_stock_update", "stock"], ascending=[True, False, True])
    return inv.drop_duplicates("variant_id").set_index("variant_id")["stock"].to_dict()


def _admit(items, start):
    stock_now = dict(start)
    out = {}
    for r in items.sort_values("id").itertuples():
        s = stock_now.get(r.variant_id)
        if s is None:
            out[r.id] = (True, None, None)
        elif s < r.quantity:
            out[r.id] = (False, s, s)
        else:
            stock_now[r.variant_id] = s - r.quantity
            out[r.id] = (True, s, s - r.quantity)
    return out


def test_admission_small_case(spark):
    items = spark.createDataFrame(
        [(1, 10, 7, 6, None), (2, 11, 7, 5, None), (3, 12, 7, 4, None), (4, 13, 8, 100, None)],
        SCHEMAS["order_items"])
    inv = spark.createDataFrame([(7, 10, 0, dt.datetime(2025, 1, 1))], SCHEMAS["inventory"])
    got = {r.id: (r.accepted, r.stock_after) for r in stock.admit_order_items(items, inv).collect()}
    assert got == {1: (True, 4), 2: (False, 4), 3: (True, 0), 4: (True, None)}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_admission_matches_replay(spark, request, which):
    data_dir = request.getfixturevalue(which)
    items, inv = _pdf(data_dir, "order_items"), _pdf(data_dir, "inventory")
    want = _admit(items, _start(inv))
    got = {r.id: (r.accepted, r.stock_before, r.stock_after)
           for r in jobs.admit_order_items(spark, data_dir).collect()}
    assert got == want


def _ledger(orders, items, inv):
    start = _start(inv)
    o = orders.drop_duplicates("change_id").sort_values("change_id")
    o["key"] = o["status"].str.strip().str.lower()
    o["prev"] = o.groupby("order_id")["key"].shift()
    cancels = o[(o["key"] == "cancelled") & o["prev"].notna() & (o["prev"] != "cancelled")]
    events = [(r.id, 0, r) for r in items.itertuples()] + [(r.change_id, 1, r) for r in cancels.itertuples()]
    events.sort(key=lambda e: (e[0], e[1]))
    stock_now = dict(start)
    accepted_lines = {}
    rows = {}
    for eid, kind, r in events:
        if kind == 0:
            s = stock_now.get(r.variant_id)
            if s is None:
                rows[(eid, r.variant_id)] = ("line", r.quantity, True, None)
                continue
            ok = s >= r.quantity
            if ok:
                stock_now[r.variant_id] = s - r.quantity
                accepted_lines.setdefault((r.order_id, r.variant_id), r.quantity)
            rows[(eid, r.variant_id)] = ("line", r.quantity, ok, stock_now[r.variant_id])
        else:
            for (order_id, variant_id), q in list(accepted_lines.items()):
                if order_id == r.order_id and variant_id in stock_now:
                    stock_now[variant_id] += q
                    rows[(eid, variant_id)] = ("restock", q, None, stock_now[variant_id])
    return rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_ledger_matches_replay(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = _ledger(_pdf(data_dir, "shop_orders"), _pdf(data_dir, "order_items"), _pdf(data_dir, "inventory"))
    got = {(r.event_id, r.variant_id): (r.kind, r.quantity, r.accepted, r.stock_after)
           for r in jobs.stock_ledger(spark, data_dir).collect()}
    assert got == want


def test_running_total_matches_window(spark):
    from pyspark.sql import Window
    from vitrina.functions.scans import running_total
    df = spark.range(0, 5000).select(F.col("id").alias("o"), (F.col("id") % 3).alias("k"),
                                     ((F.col("id") * 7) % 11 - 5).alias("v"))
    got = running_total(df, "k", "o", "v", "rt", ranges=16)
    want = df.withColumn("rt", F.sum("v").over(Window.partitionBy("k").orderBy("o")))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_block_admission_matches_line_by_line():
    import numpy as np
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=300, deadline=None)
    @given(st.integers(-20, 200), st.lists(st.integers(-5, 40), max_size=400))
    def check(start, quantities):
        q = np.array(quantities, dtype=np.int64)
        acc, before, end = stock._admit_run(start, q)
        s = start
        for i, x in enumerate(quantities):
            assert before[i] == s
            ok = s >= x
            assert acc[i] == ok
            if ok:
                s -= x
        assert end == s

    check()


def test_restock_once_or_sum(spark):
    items = spark.createDataFrame([(1, 10, 7, 2, None), (2, 10, 7, 5, None), (3, 11, 7, 1, None)],
                                  SCHEMAS["order_items"])
    inv = spark.createDataFrame([(7, 0, 0, dt.datetime(2025, 1, 1))], SCHEMAS["inventory"])
    cancels = spark.createDataFrame([(100, 10), (200, 10), (300, 11)], "change_id long, order_id long")
    once = stock.restock(inv, items, cancels).first()
    both = stock.restock(inv, items, cancels, duplicates="sum").first()
    assert (once.stock, both.stock) == (2 + 2 + 1, 7 + 7 + 1)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_variants_cut_into_ranges_are_admitted_line_by_line(spark, request, which):
    t = read_tables(spark, request.getfixturevalue(which), "order_items", "inventory")
    whole = sorted(stock.admit_order_items(t["order_items"], t["inventory"]).collect())
    for hot_lines, ranges in ((0, 5), (20, 40)):
        assert sorted(stock.admit_order_items(t["order_items"], t["inventory"], hot_lines, ranges).collect()) == whole


def test_ranges_with_returns_gaps_and_negative_stock(spark):
    # Made-up lines of two variants: quantities from -3 to 9, many of them 0 or too large.
    rng = random.Random(2)
    items = [(i, i, 1 + i % 2, rng.choice([-3, 0, 0, 1, 2, 2, 3, 9, 50])) for i in range(600)]
    lines = spark.createDataFrame(items, "id long, order_id long, variant_id long, quantity int")
    for first in (40, 0, -2):
        have = {1: first, 2: 300}
        inventory = spark.createDataFrame([(v, s, 0, None) for v, s in have.items()],
                                          "variant_id long, stock int, reorder_point int, last_stock_update timestamp")
        want = {}
        for i, _, v, q in items:
            ok = have[v] >= q
            want[i] = (ok, have[v], have[v] - q if ok else have[v])
            have[v] = want[i][2]
        found = stock.admit_order_items(lines, inventory, hot_lines=10, ranges=6).withColumn("task", F.spark_partition_id()).collect()
        assert {r.id: (r.accepted, r.stock_before, r.stock_after) for r in found} == want
        assert len({r.task for r in found}) > 1


def test_steady_returns_do_not_replay_range_after_range(spark, monkeypatch):
    # Made-up lines: the stock is soon used up, then every fourth line returns one piece.
    lines = spark.createDataFrame([(i, i, 1, -1 if i % 4 == 0 else 1 + i % 2) for i in range(400)],
                                  "id long, order_id long, variant_id long, quantity int")
    inventory = spark.createDataFrame([(1, 20, 0, None)], "variant_id long, stock int, reorder_point int, last_stock_update timestamp")
    whole = sorted(stock.admit_order_items(lines, inventory).collect())
    replays, replay = [], stock.replay
    monkeypatch.setattr(stock, "replay", lambda events: replays.append(1) or replay(events))
    assert sorted(stock.admit_order_items(lines, inventory, hot_lines=10, ranges=20).collect()) == whole
    assert len(replays) <= 6
