"""Streaming jobs over slices that arrive one after the other, and the tables they keep."""

import os

import pytest
from pyspark.sql import functions as F

from vitrina.functions.scans import range_bounds, range_index
from vitrina.operators import orders, stock
from vitrina.sources.tables import read_table
from vitrina.streaming import feeds, ledger, snapshots
from vitrina.streaming.keyed_tables import KeyedTables


def rows_of(df):
    return sorted(tuple(r) for r in df.select("id", "value").collect())


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    root = f"{tmp_path}/tables"
    tables = KeyedTables(spark, root, buckets=8)
    first = spark.createDataFrame([(i, "old") for i in range(100)], "id long, value string")
    assert tables.begin(0) is None and tables.read("t") is None
    tables.replace("t", first.where("id < 50"), ["id"], base=first)
    tables.commit()
    before = dict(tables.manifest["t"])
    assert len(before) == 8 and rows_of(tables.read("t")) == rows_of(first)

    change = spark.createDataFrame([(7, "new"), (200, "new")], "id long, value string")
    assert tables.begin(1) == 0
    assert rows_of(tables.read("t", change.select("id"))) == [(7, "old")]
    tables.replace("t", change, ["id"])
    tables.commit()
    want = sorted([(i, "old") for i in range(100) if i != 7] + [(7, "new"), (200, "new")])
    assert rows_of(KeyedTables(spark, root).latest().read("t")) == want
    moved = [b for b, v in tables.manifest["t"].items() if v == 1]
    assert 1 <= len(moved) <= 2 and all(tables.manifest["t"][b] == 0 for b in before if b not in moved)

    # A batch that is replayed after a failure starts from the same version.
    again = KeyedTables(spark, root)
    assert again.begin(1) == 0
    again.replace("t", change, ["id"])
    again.commit()
    assert rows_of(KeyedTables(spark, root).latest().read("t")) == want

    # Keys can also go without a row in their place; two versions later the first files of a bucket are gone.
    for version in (2, 3):
        tables.begin(version)
        tables.replace("t", change.limit(0), ["id"], gone=change.select("id"))
        tables.commit()
    assert rows_of(tables.latest().read("t")) == [r for r in want if r[1] == "old"]
    assert not any(os.path.exists(tables._path("t", b, 0)) for b in moved)


@pytest.fixture
def slices(spark, sf0001, tmp_path):
    """A landing folder and a function that lets the next part of the change feed arrive."""
    feed, landing = read_table(spark, sf0001, "shop_orders"), f"{tmp_path}/landing"
    bounds = range_bounds(feed, "change_id", 3)

    def land(part):
        feed.where(range_index("change_id", bounds) == part).coalesce(1).write.mode("append").parquet(landing)
    return feed, landing, land


def test_orders_and_cancellations_equal_their_batch_jobs_after_a_restart(spark, slices, tmp_path):
    feed, landing, land = slices
    for parts in ([0, 1], [2]):
        for part in parts:
            land(part)
        feeds.stream_merge_order_changes(spark, landing, f"{tmp_path}/orders", f"{tmp_path}/c1")
        feeds.stream_cancellations(spark, landing, f"{tmp_path}/cancelled", f"{tmp_path}/c2")
    current = orders.merge_order_changes(feed)
    found = feeds.read_latest(spark, f"{tmp_path}/orders", "orders").select(*current.columns)
    assert found.exceptAll(current).isEmpty() and current.exceptAll(found).isEmpty()
    cancelled = stock.detect_cancellations(feed)
    assert sorted(snapshots.read_outputs(spark, f"{tmp_path}/cancelled", "cancellations").collect()) == sorted(cancelled.collect())


def test_compressed_tables_are_not_sent_whole_to_every_task(spark, tmp_path):
    # Two megabytes of files that hold far more than Spark sends around at once.
    spark.range(500_000).selectExpr("id AS variant_id", "7L AS stock").write.parquet(f"{tmp_path}/stock")
    stored = spark.read.parquet(f"{tmp_path}/stock")
    joined = stored.join(stored.withColumnRenamed("stock", "before"), "variant_id")
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().sparkPlan().toString()


def test_cart_documents_of_a_batch_are_parsed_once(spark, sf0001, tmp_path, monkeypatch):
    seen, parse = spark.sparkContext.accumulator(0), feeds.parse_cart_docs

    def count(user):
        seen.add(1)
        return user

    def counted(batch):
        parsed, corrupt = parse(batch)
        return parsed.withColumn("usuario_id", F.udf(count, parsed.schema["usuario_id"].dataType)("usuario_id")), corrupt

    monkeypatch.setattr(feeds, "parse_cart_docs", counted)
    docs = spark.read.parquet(f"{sf0001}/cart_docs.parquet")
    for half in (0, 1):
        docs.where(F.col("doc_id") % 2 == half).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    feeds.stream_latest_carts(spark, f"{tmp_path}/in", f"{tmp_path}/tables", f"{tmp_path}/bad", f"{tmp_path}/checkpoint")
    assert seen.value == parse(docs)[0].count() > 0


def ledger_step(spark, out, stored, events):
    """The outcome of one batch, and how many rows of each stored table were read for it."""
    seen = {name: spark.sparkContext.accumulator(0) for name in stored}

    def counted(name, rows):
        def count(frames, total=seen[name]):
            for frame in frames:
                total.add(len(frame))
                yield frame
        schema = {"stock": "variant_id bigint, stock bigint, reorder_point int", "held": "variant_id bigint, order_id bigint, quantity bigint",
                  "orders": "order_id bigint, last_change_id bigint, last_status string"}[name]
        return spark.createDataFrame(rows, schema).mapInPandas(count, schema)

    state = {name: counted(name, rows) for name, rows in stored.items()} | {
        "pending": spark.createDataFrame([], ledger.EVENT_SCHEMA),
        "frontier": spark.createDataFrame([(None, None)], "line_max bigint, change_max bigint")}
    after = ledger.step(spark, state, spark.createDataFrame(events, ledger.EVENT_SCHEMA), out, final=True)
    found = {name: [tuple(r) for r in df.collect()] for name, df in after.items() if name != "frontier"}
    rows = spark.read.parquet(f"{out}/ledger").select(*stock.LEDGER_COLUMNS).collect()
    return found | {"ledger": sorted(map(tuple, rows))}, {name: total.value for name, total in seen.items()}


def test_a_ledger_batch_reads_each_stored_table_once(spark, tmp_path):
    stored = {"stock": [(1, 10, 8), (2, 3, None)], "held": [(1, 7, 4), (2, 9, 1)], "orders": [(7, 1, "paid"), (9, 2, None)]}
    events = [(3, "line", 8, 1, 2, None), (4, "change", 7, None, None, "cancelled"), (5, "line", 8, 3, 1, None),
              (6, "change", None, None, None, "cancelled"), (1, "change", 7, None, None, "cancelled"), (3, "line", 8, 1, 2, None)]
    found, seen = ledger_step(spark, f"{tmp_path}/out", stored, events)
    assert found["ledger"] == [(3, 1, "line", 2, True, 8), (4, 1, "restock", 4, None, 12), (5, 3, "line", 1, True, None)]
    assert found["stock"] == [(1, 12, 8)] and found["held"] == [(1, 8, 2)] and found["alerts"] == [(3, 1, 8, 8)]
    assert (7, 4, "cancelled") in found["orders"]
    assert seen == {name: len(rows) for name, rows in stored.items()}
