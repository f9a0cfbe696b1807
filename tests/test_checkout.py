"""Payments, addresses and coupons on small made-up tables, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from vitrina.operators.addresses import default_address_per_user, prepare_shipments
from vitrina.operators.coupons import coupon_discounted_totals
from vitrina.operators.payments import reconcile_payments
from vitrina.plans import jobs
from vitrina.sources.schemas import SCHEMAS

DAY = dt.datetime(2025, 1, 1)


def table(spark, name, *rows):
    columns = SCHEMAS[name].names
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], SCHEMAS[name])


def test_payments_are_held_against_what_is_owed(spark):
    orders = [(1, "paid"), (2, "Shipped "), (3, "completed"), (4, "cancelled"), (5, "pending"), (6, "paid"), (7, "paid"), (8, None)]
    current = table(spark, "shop_orders", *[{"order_id": i, "status": s, "total": Decimal(10)} for i, s in orders])
    paid = [(1, 6, "success"), (1, 4, "SUCCESS "), (2, 4, "success"), (2, 6, "failed"), (3, 10, "success"), (3, 10, "success"),
            (4, 10, "success"), (5, 10, "success"), (6, 10, "refunded"), (6, 10, "pending"), (9, 5, "success")]
    payments = table(spark, "payments", *[{"id": i, "order_id": o, "amount": Decimal(a), "status": s}
                                          for i, (o, a, s) in enumerate(paid)])
    items = table(spark, "order_items", {"id": 1, "order_id": 1, "quantity": 2, "unit_price": Decimal(5)})
    rows = {r.order_id: r for r in reconcile_payments(current, payments, items).collect()}
    assert {i: (r.finding, r.outstanding) for i, r in rows.items()} == {
        1: ("settled", 0), 2: ("underpaid", 6), 3: ("overpaid", -10), 4: ("not_refunded", -10), 5: ("paid_early", -10),
        6: ("unpaid", 10), 7: ("unpaid", 10), 8: ("settled", 0), 9: ("unknown_order", None)}
    assert (rows[6].refunded_amount, rows[6].pending_amount, rows[6].payments, rows[1].lines_total) == (10, 10, 2, 10)


def addresses(spark):
    rows = [(1, "a", "shipping", "old default", True, 0), (2, "a", "Shipping ", "new default", True, 1), (3, "a", "shipping", "newest", False, 2),
            (4, "a", "billing", "only", None, 0), (5, "b", "shipping", "one", None, 1), (6, "b", "shipping", "two", False, 1),
            (7, "b", None, "untyped", True, 5)]
    return table(spark, "addresses", *[{"id": i, "user_id": u, "address_type": t, "street": s, "city": "c", "country": "x",
                                        "postal_code": "0", "is_default": d, "updated_at": DAY + dt.timedelta(days=n)}
                                       for i, u, t, s, d, n in rows])


def test_default_addresses(spark):
    users = table(spark, "users", *[{"id": u} for u in "abc"])
    rows = {r.user_id: r for r in default_address_per_user(users, addresses(spark)).collect()}
    found = {u: [(a and a.street, d) for a, d in ((r.shipping_address, r.shipping_is_default), (r.billing_address, r.billing_is_default))]
             for u, r in rows.items()}
    assert found == {"a": [("new default", True), ("only", False)], "b": [("two", False), (None, None)], "c": [(None, None)] * 2}


def test_shipments_go_to_the_address_of_the_order_if_it_is_complete(spark):
    whole = '{"street": "s", "city": "c", "country": "x", "postal_code": "1", "floor": 2}'
    given = [("a", whole), ("a", whole[:-1]), ("a", whole.replace('"1"', "1")), ("a", f"{whole} x"), ("b", None), ("a", "[]")]
    current = table(spark, "shop_orders", *[{"order_id": i, "user_id": u, "status": "PAID ", "shipping_address_json": j}
                                            for i, (u, j) in enumerate(given)], {"order_id": 9, "user_id": "a", "status": "shipped"})
    users = table(spark, "users", {"id": "a", "first_name": "A"})
    items = table(spark, "order_items", {"id": 1, "order_id": 0, "quantity": 2}, {"id": 2, "order_id": 0, "quantity": 3})
    rows = prepare_shipments(current, items, users, addresses(spark)).collect()
    assert {r.order_id: (r.street, r.address_source, r.units, r.first_name) for r in rows} == {
        0: ("s", "order", 5, "A"), **{i: ("new default", "default", 0, "A") for i in (1, 2, 3, 5)}, 4: (None, None, 0, None)}


def test_coupons(spark):
    terms = [("TEN", "percentage", 10, None, True, None, 2), ("ten", "percentage", 90, None, True, None, None),
             ("FIVE", "fixed_amount", 5, None, None, 20, None), ("OLD", "percentage", 10, DAY, True, None, None),
             ("OFF", "percentage", 10, None, False, None, None)]
    names = ("code", "discount_type", "value", "expiry_date", "is_active", "min_order_total", "max_uses")
    discounts = table(spark, "discounts", *[{"id": i} | {n: Decimal(v) if n in ("value", "min_order_total") and v is not None else v
                                                        for n, v in zip(names, t)} for i, t in enumerate(terms)])
    used = [("ten ", "33.33"), ("TEN", "10"), ("TEN", "10"), ("FIVE", "19.99"), ("FIVE", "20"), ("OLD", "10"), ("OFF", "10"), ("NONE", "10"),
            (None, "10")]
    later = DAY + dt.timedelta(seconds=1)
    current = table(spark, "shop_orders", *[{"order_id": i, "discount_code": c, "total": Decimal(t), "created_at": later}
                                            for i, (c, t) in enumerate(used)])
    items = table(spark, "order_items", *[{"id": i, "order_id": i, "quantity": 1, "unit_price": Decimal(t)} for i, (_, t) in enumerate(used)])
    rows = {r.order_id: (r.reason, str(r.discount_amount)) for r in coupon_discounted_totals(current, items, discounts).collect()}
    assert rows == {0: (None, "3.34"), 1: (None, "1.00"), 2: ("max_uses_reached", "0.00"), 3: ("below_minimum", "0.00"), 4: (None, "5.00"),
                    5: ("expired", "0.00"), 6: ("inactive", "0.00"), 7: ("unknown_code", "0.00")}


@pytest.mark.parametrize("job", [jobs.reconcile_payments, jobs.default_address_per_user, jobs.coupon_discounted_totals])
def test_one_row_for_each_order_or_user(spark, sf001, job):
    rows = job(spark, sf001)
    assert rows.count() == rows.select(rows.columns[0]).distinct().count() > 0


def test_an_empty_table_can_be_loaded(spark, sf0001, tmp_path):
    for name in ("discounts", "payments", "addresses", "shop_orders", "users"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert {r.rows_read for r in jobs.load_checkout_tables(spark, str(tmp_path)).collect()} == {0}
