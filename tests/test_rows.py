"""Inserts under the table rules, generated keys, memberships from role names and update stamps."""

import datetime as dt

from pyspark.sql import functions as F

from vitrina.operators import rows
from vitrina.sources.schemas import SCHEMAS

T = dt.datetime(2025, 1, 1)


def _roles(spark):
    return spark.createDataFrame([(1, "admin", None, T), (4, "customer", "c", T)], SCHEMAS["roles"])


def test_defaults_fill_only_absent_columns(spark):
    got = rows.apply_defaults(spark.createDataFrame([(1, 5, None)], "variant_id long, stock int, reorder_point int"),
                              "inventory").first()
    assert got.stock == 5 and got.reorder_point is None and got.last_stock_update == dt.datetime(2026, 1, 1)


def test_ids_continue_after_stored_maximum(spark):
    new = spark.createDataFrame([(30, "x"), (10, "y"), (20, "z")], "pos long, name string")
    got = {r.name: r.id for r in rows.assign_ids(new, _roles(spark), "id", "pos").collect()}
    assert got == {"y": 5, "z": 6, "x": 7}


def test_insert_is_all_or_nothing(spark):
    existing = _roles(spark)
    ok, violations = rows.insert_rows(existing, spark.createDataFrame([("support",)], "name string"), "roles")
    assert violations.isEmpty() and sorted(r.name for r in ok.collect()) == ["admin", "customer", "support"]
    bad = spark.createDataFrame([("auditor",), ("ADMIN ",)], "name string")
    same, violations = rows.insert_rows(existing, bad, "roles")
    assert [r.rule for r in violations.collect()] == ["unique"]
    assert same.count() == 2


def test_union_assignments_drops_unknown_roles(spark):
    a = spark.createDataFrame([("u1", "Admin"), ("u2", "vendor")], "user_id string, role_name string")
    b = spark.createDataFrame([("u3", "customer ")], "user_id string, role_name string")
    got = sorted((r.user_id, r.role_id) for r in rows.union_assignments(_roles(spark), a, b).collect())
    assert got == [("u1", 1), ("u3", 4)]


def test_stamps(spark):
    before = spark.createDataFrame([(1, "a", T), (2, "b", T), (3, "c", T)], "id int, v string, ts timestamp_ntz")
    after = spark.createDataFrame([(1, "a", T), (2, "B", T), (3, "C", dt.datetime(2025, 6, 1))],
                                  "id int, v string, ts timestamp_ntz")
    got = {r.id: r.ts for r in rows.touch_changed(before, after, "id", "ts").collect()}
    assert got == {1: T, 2: dt.datetime(2026, 1, 1), 3: dt.datetime(2025, 6, 1)}
    hit = {r.id: r.ts for r in rows.touch_matched(before, before.where("id = 1"), "id", "ts").collect()}
    assert hit == {1: dt.datetime(2026, 1, 1), 2: T, 3: T}
