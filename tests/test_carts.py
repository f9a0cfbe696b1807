"""Cart documents: parsing with comments, flattening, latest versions, subtotals and JSON round trips."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from vitrina.operators import carts
from vitrina.sources.carts import parse_cart_docs
from vitrina.sources.schemas import SCHEMAS

T0 = dt.datetime(2024, 1, 1)

# Bodies made up for the test: comments, a '//' inside a string, numbers written three
# ways, a cut-off body, trailing text, a JSON array and carts with missing or empty items.
BODIES = {
    1: '{\n "_id": "user_a", // key\n "usuario_id": "a",\n "ultima_actualizacion": "2024-05-01T10:00:00Z",\n'
       ' "cupon_code": "X//Y",\n "subtotal": 20,\n "items": [\n  {"variant_id": 7, "sku": "S//1", "nombre": "n",'
       ' "cantidad": 2, "precio_unitario": 10.0} // line\n ]\n}',
    2: '{"_id": "user_a", "usuario_id": "a", "ultima_actualizacion": "2024-05-01T10:00:00Z", "subtotal": 5.00,'
       ' "items": []}',
    3: '{"_id": "user_b", "usuario_id": "b", "ultima_actualizacion": null, "subtotal": 1.5}',
    4: '{"_id": "user_c", "usuario_id": "c", "items": [{"variant_id": 1, "cantidad": 1, "precio_unitario": 3',
    5: '{"_id": "user_d", "usuario_id": "d"} trailing',
    6: '[1, 2]',
    7: '{"_id": "user_b", "usuario_id": "b", "ultima_actualizacion": "2024-04-01T00:00:00Z", "subtotal": 20.00,'
       ' "items": [{"variant_id": 1, "cantidad": null, "precio_unitario": 3}, {"variant_id": 2, "cantidad": 3,'
       ' "precio_unitario": 1.25}]}',
}


def _docs(spark):
    rows = [(k, T0 + dt.timedelta(minutes=k), v) for k, v in BODIES.items()]
    return spark.createDataFrame(rows, SCHEMAS["cart_docs"])


def test_parse_and_quarantine(spark):
    parsed, corrupt = parse_cart_docs(_docs(spark))
    assert sorted(r.doc_id for r in corrupt.collect()) == [4, 5, 6]
    got = {r.doc_id: r for r in parsed.collect()}
    assert set(got) == {1, 2, 3, 7}
    one = got[1]
    assert one.cupon_code == "X//Y" and one.items[0].sku == "S//1"
    assert one.subtotal == decimal.Decimal("20.00") and one.items[0].precio_unitario == decimal.Decimal("10.00")
    assert one.ultima_actualizacion == dt.datetime(2024, 5, 1, 10, 0)
    assert got[2].items == [] and got[3].items is None


def test_flatten_keeps_empty_carts(spark):
    parsed, _ = parse_cart_docs(_docs(spark))
    rows = {(r.doc_id, r.pos) for r in carts.flatten_carts(parsed).collect()}
    assert rows == {(1, 0), (2, None), (3, None), (7, 0), (7, 1)}


def test_latest_cart_rules(spark):
    parsed, _ = parse_cart_docs(_docs(spark))
    got = {r.usuario_id: r.doc_id for r in carts.latest_carts(parsed).collect()}
    # a: same time, the later arrival wins; b: a NULL time loses to any time.
    assert got == {"a": 2, "b": 7}


def test_subtotals(spark):
    parsed, _ = parse_cart_docs(_docs(spark))
    got = {r.doc_id: (r.computed, r.matches) for r in carts.cart_subtotals(parsed).collect()}
    assert got[1] == (decimal.Decimal("20.00"), True)
    assert got[2] == (decimal.Decimal("0.00"), False)
    assert got[3] == (None, None)
    assert got[7] == (decimal.Decimal("3.75"), False)


def test_built_carts_round_trip_through_json(spark, sf001):
    from vitrina.plans import jobs
    built = jobs.build_carts(spark, sf001)
    bodies = built.select(F.monotonically_increasing_id().alias("doc_id"), F.current_timestamp().alias("received_at"),
                          F.to_json(F.struct(F.col("cart_key").alias("_id"), "usuario_id", "ultima_actualizacion",
                                             "cupon_code", "subtotal", "items"),
                                   {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("body"))
    parsed, corrupt = parse_cart_docs(bodies)
    assert corrupt.isEmpty()
    a = {r.usuario_id: (r.cart_key, r.ultima_actualizacion, r.items) for r in built.collect()}
    b = {r.usuario_id: (r.cart_key, r.ultima_actualizacion, r.items) for r in parsed.collect()}
    assert a == b


def test_long_strings_are_parsed(spark):
    from vitrina.sources.carts import parse_cart_docs
    name = "x" * 200_000
    docs = spark.createDataFrame([(1, None, f'{{"_id": "{name}"}} // note'), (2, None, "{'_id': 'a'}")],
                                 "doc_id long, received_at timestamp, body string")
    carts, corrupt = parse_cart_docs(docs)
    assert carts.first().cart_key == name and [r.doc_id for r in corrupt.collect()] == [2]


def test_links_of_items_without_sku_and_of_padded_user_ids(spark):
    latest = spark.createDataFrame(
        [(1, "U1", "user_U1", [(7, None)]), (2, "u1 ", "user_u1 ", [(7, "A"), (8, "A")]), (3, "x", None, None)],
        "doc_id long, usuario_id string, cart_key string, items array<struct<variant_id: long, sku: string>>")
    variants = spark.createDataFrame([(7, "A")], "id long, sku string")
    users = spark.createDataFrame([("u1",)], "id string")
    got = sorted(tuple(r) for r in carts.resolve_cart_links(latest, variants, users).collect())
    assert got == [(1, 0, True, False, True, True), (2, 0, True, True, False, True), (2, 1, False, None, False, True),
                   (3, None, None, None, False, False)]


# Made-up bodies: whether each is exactly one JSON object once comments are gone.
@pytest.mark.parametrize("body,valid", [
    ('{"_id":"a"}', True), (' {"_id":"a"}\n// the end', True), ('{"_id":"a"} {"_id":"b"}', False),
    ('{"_id":"a"} junk }', False), ('{"_id":"a"}],[{"_id":"b"}', False), ('{"_id":"a"},"x":{"_id":"b"}', False),
    ('{"_id":"a"}}', False), ('{"_id":"a"', False), ('[{"_id":"a"}]', False), ('"{}"', False), ("", False), (None, False),
])
def test_only_a_single_object_is_a_cart(spark, body, valid):
    docs = spark.createDataFrame([(1, None, body)], "doc_id long, received_at timestamp, body string")
    carts, corrupt = parse_cart_docs(docs)
    assert (carts.count(), corrupt.count()) == (int(valid), int(not valid))


def test_values_that_do_not_fit_leave_the_rest_of_the_cart(spark):
    # A made-up cart with whole numbers written as decimals and values of the wrong type.
    body = """{"_id": "a", "subtotal": "much", "ultima_actualizacion": "2025-01-02T03:04:05Z", "items": [
        {"variant_id": 7.0, "cantidad": 2.0, "precio_unitario": 20}, {"variant_id": "x", "cantidad": 2.5}, null]}"""
    docs = spark.createDataFrame([(1, None, body)], "doc_id long, received_at timestamp, body string")
    cart = parse_cart_docs(docs)[0].first()
    assert cart.cart_key == "a" and cart.subtotal is None and cart.ultima_actualizacion is not None
    assert [i and (i.variant_id, i.cantidad, i.precio_unitario and str(i.precio_unitario)) for i in cart["items"]] == [
        (7, 2, "20.00"), (None, None, None), None]
