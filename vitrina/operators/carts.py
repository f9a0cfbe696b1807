"""Shopping carts: flattening, the latest version per user, subtotals, links and checkout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import ci_key
from ..sources.carts import CART_COLUMNS
from . import stock as stock_ops

ITEM_FIELDS = ["variant_id", "sku", "nombre", "cantidad", "precio_unitario"]


def flatten_carts(carts: DataFrame) -> DataFrame:
    """One row per item with its 0-based position; a cart without items gives one empty row."""
    return (carts.select("doc_id", "usuario_id", F.posexplode_outer("items").alias("pos", "_i"))
            .select("doc_id", "usuario_id", F.col("pos").cast("int").alias("pos"),
                    *[F.col(f"_i.{f}").alias(f) for f in ITEM_FIELDS]))


def latest_carts(carts: DataFrame) -> DataFrame:
    """The version per user with the latest update time, the later arrival breaking ties.

    A partial aggregation per ``usuario_id``: each task keeps only its best version per
    user, so a user with very many versions never gathers them in one place.
    """
    body = [c for c in CART_COLUMNS if c != "usuario_id"]
    best = F.max_by(F.struct(*body), F.struct(F.col("ultima_actualizacion"), F.col("doc_id")))
    return (carts.where(F.col("usuario_id").isNotNull()).groupBy("usuario_id").agg(best.alias("_c"))
            .select("usuario_id", *[F.col(f"_c.{c}").alias(c) for c in body]))


def cart_subtotals(carts: DataFrame) -> DataFrame:
    """Stored subtotal against the exact sum of quantity × unit price over the items."""
    zero = F.lit(0).cast("decimal(38,2)")
    computed = F.aggregate(
        "items", zero,
        lambda acc, i: (acc + F.coalesce(i["cantidad"].cast("decimal(10,0)") * i["precio_unitario"], zero))
        .cast("decimal(38,2)"))
    return carts.select("doc_id", F.col("subtotal").alias("stored"), computed.alias("computed")).withColumn(
        "matches", F.col("stored") == F.col("computed"))


def abandoned_carts(latest: DataFrame, current_orders: DataFrame, users: DataFrame) -> DataFrame:
    """Carts with items whose owner has placed no order since last changing them, and their worth."""
    ordered = current_orders.groupBy(F.col("user_id").alias("usuario_id")).agg(F.max("created_at").alias("_ordered"))
    zero = F.lit(0).cast("decimal(38,2)")
    units = F.aggregate("items", F.lit(0).cast("bigint"), lambda acc, i: acc + F.coalesce(i["cantidad"], F.lit(0)))
    amount = F.aggregate("items", zero, lambda acc, i: (
        acc + F.coalesce(i["cantidad"].cast("decimal(10,0)") * i["precio_unitario"], zero)).cast("decimal(38,2)"))
    return (latest.where((F.size("items") > 0) & F.col("ultima_actualizacion").isNotNull())
            .select("usuario_id", "doc_id", "ultima_actualizacion", units.alias("units"), amount.alias("amount"))
            .join(ordered, "usuario_id", "left")
            .where(F.col("_ordered").isNull() | (F.col("_ordered") < F.col("ultima_actualizacion")))
            .join(users.select(F.col("id").alias("usuario_id"), "email"), "usuario_id", "left")
            .select("usuario_id", "doc_id", "ultima_actualizacion", "email", "units", "amount"))


def resolve_cart_links(latest: DataFrame, variants: DataFrame, users: DataFrame) -> DataFrame:
    """Each item of each user's latest cart checked against variants and users.

    User ids match whatever their case; an item without a SKU matches no variant's.
    """
    lines = (latest.select("doc_id", "usuario_id", "cart_key", F.posexplode_outer("items").alias("pos", "_i"))
             .select("doc_id", "usuario_id", "cart_key", F.col("pos").cast("int").alias("pos"), "_i.variant_id", "_i.sku"))
    v = variants.groupBy(F.col("id").alias("variant_id")).agg(F.collect_set("sku").alias("_skus"))
    u = users.select(F.lower("id").alias("_u")).distinct().withColumn("_found", F.lit(True))
    found = F.col("_skus").isNotNull()
    return (lines.join(v, "variant_id", "left")
            .join(u, F.lower("usuario_id") == F.col("_u"), "left")
            .select("doc_id", "pos",
                    F.when(F.col("pos").isNotNull(), found).alias("variant_found"),
                    F.when(F.col("pos").isNotNull() & found,
                           F.coalesce(F.array_contains("_skus", F.col("sku")), F.lit(False))).alias("sku_matches"),
                    F.coalesce("_found", F.lit(False)).alias("user_found"),
                    F.coalesce(F.col("cart_key") == F.concat(F.lit("user_"), F.col("usuario_id")),
                               F.lit(False)).alias("key_matches")))


def build_carts(current_orders: DataFrame, items: DataFrame, variants: DataFrame,
                products: DataFrame) -> DataFrame:
    """One cart document per user from the lines of their pending orders."""
    pending = current_orders.where(ci_key("status") == "pending").select(
        "order_id", "user_id", "updated_at", "discount_code")
    v = variants.select(F.col("id").alias("variant_id"), "sku", "product_id")
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("nombre"))
    lines = (items.select("id", "order_id", "variant_id", F.col("quantity").alias("cantidad"),
                          F.col("unit_price").alias("precio_unitario"))
             .join(pending.select("order_id", "user_id"), "order_id")
             .join(v, "variant_id", "left").join(p, "product_id", "left"))
    item = F.struct("id", "variant_id", "sku", "nombre", "cantidad", "precio_unitario")
    per_user_items = (lines.groupBy("user_id")
                      .agg(F.sort_array(F.collect_list(item)).alias("_items"),
                           F.sum((F.col("cantidad").cast("decimal(10,0)") * F.col("precio_unitario")))
                           .cast("decimal(38,2)").alias("subtotal")))
    heads = (pending.groupBy("user_id")
             .agg(F.max("updated_at").alias("ultima_actualizacion"),
                  F.max_by("discount_code", "order_id").alias("cupon_code")))
    zero = F.lit(0).cast("decimal(38,2)")
    return (heads.join(per_user_items, "user_id", "left")
            .select(F.concat(F.lit("user_"), F.col("user_id")).alias("cart_key"),
                    F.col("user_id").alias("usuario_id"), "ultima_actualizacion", "cupon_code",
                    F.when(F.col("_items").isNull(), zero).otherwise(F.coalesce("subtotal", zero))
                    .alias("subtotal"),
                    F.coalesce(F.transform("_items", lambda i: F.struct(*[i[f].alias(f) for f in ITEM_FIELDS])),
                               F.array().cast("array<struct<variant_id:bigint,sku:string,nombre:string,"
                                              "cantidad:int,precio_unitario:decimal(10,2)>>"))
                    .alias("items")))


def cart_checkout(latest: DataFrame, inventory: DataFrame, variants: DataFrame,
                  first_order_id: int = 1) -> DataFrame:
    """Turn each user's latest cart into an order whose lines are admitted against stock.

    Carts check out in arrival order (``doc_id``) and lines in document order; each line
    is its own statement, as in order-line admission.  Lines naming no known variant or
    without a positive quantity are refused before admission and use no stock.
    """
    lines = flatten_carts(latest).where(F.col("pos").isNotNull())
    known = variants.select(F.col("id").alias("variant_id"), F.col("price").alias("list_price")).dropDuplicates(
        ["variant_id"])
    lines = lines.join(known, "variant_id", "left")
    valid = F.col("list_price").isNotNull() & (F.coalesce(F.col("cantidad"), F.lit(0)) > 0)
    # Order and line ids: the cart's arrival number and the item position keep the order
    # in which carts and lines are checked out.
    longest = lines.agg(F.max("pos")).first()[0] or 0
    with_ids = (lines.withColumn("order_id", F.col("doc_id") + F.lit(first_order_id - 1))
                .withColumn("id", F.col("doc_id") * F.lit(max(100_000, longest + 1)) + F.col("pos")))
    candidates = with_ids.where(valid).select("id", "order_id", "variant_id",
                                              F.col("cantidad").alias("quantity"),
                                              F.col("precio_unitario").alias("unit_price"))
    admitted = stock_ops.admit_order_items(candidates, inventory)
    refused = with_ids.where(~valid).select(
        "id", "order_id", "variant_id", F.col("cantidad").alias("quantity"), F.lit(False).alias("accepted"),
        F.lit(None).cast("bigint").alias("stock_before"), F.lit(None).cast("bigint").alias("stock_after"))
    decided = admitted.unionByName(refused)
    meta = with_ids.select("id", "usuario_id", "pos", "precio_unitario", "list_price")
    return (decided.join(meta, "id")
            .select("usuario_id", "order_id", F.col("id").alias("line_id"), "pos", "variant_id", "quantity",
                    F.col("precio_unitario").alias("unit_price"), "list_price", "accepted",
                    "stock_before", "stock_after"))


# ---- SQL statements of the same results, used to test the DataFrame jobs ----------------

CART_SUBTOTALS_SQL = r"""
WITH stripped AS (
  SELECT doc_id, regexp_replace(body, '("(?:[^"\\]|\\.)*")|//[^\n]*', '\1', 'g') AS t FROM cart_docs),
carts AS (SELECT doc_id, t FROM stripped WHERE json_valid(t) AND json_type(t) = 'OBJECT'),
sums AS (
  SELECT doc_id, CAST(t->>'$.subtotal' AS DECIMAL(10,2)) AS stored,
         CASE WHEN coalesce(json_type(t, '$.items'), 'NULL') = 'NULL' THEN NULL ELSE
           (SELECT CAST(coalesce(sum(coalesce(CAST(it->>'$.cantidad' AS INTEGER)
                                              * CAST(it->>'$.precio_unitario' AS DECIMAL(10,2)), 0)), 0)
                        AS DECIMAL(38,2))
            FROM unnest(CAST(t->'$.items' AS JSON[])) AS u(it)) END AS computed
  FROM carts)
SELECT doc_id, stored, computed, stored = computed AS matches FROM sums
"""

FLATTEN_CARTS_SQL = r"""
WITH stripped AS (
  SELECT doc_id, regexp_replace(body, '("(?:[^"\\]|\\.)*")|//[^\n]*', '\1', 'g') AS t FROM cart_docs),
carts AS (SELECT doc_id, t FROM stripped WHERE json_valid(t) AND json_type(t) = 'OBJECT'),
lists AS (
  SELECT doc_id, t->>'$.usuario_id' AS usuario_id,
         CASE WHEN coalesce(json_type(t, '$.items'), 'NULL') = 'NULL' THEN []::JSON[]
              ELSE CAST(t->'$.items' AS JSON[]) END AS arr
  FROM carts),
positions AS (
  SELECT doc_id, usuario_id, arr, unnest(generate_series(1, len(arr))) AS i FROM lists WHERE len(arr) > 0)
SELECT doc_id, usuario_id, CAST(i - 1 AS INTEGER) AS pos,
       CAST(arr[i]->>'$.variant_id' AS BIGINT) AS variant_id, arr[i]->>'$.sku' AS sku,
       arr[i]->>'$.nombre' AS nombre, CAST(arr[i]->>'$.cantidad' AS INTEGER) AS cantidad,
       CAST(arr[i]->>'$.precio_unitario' AS DECIMAL(10,2)) AS precio_unitario
FROM positions
UNION ALL
SELECT doc_id, usuario_id, NULL, NULL, NULL, NULL, NULL, NULL FROM lists WHERE len(arr) = 0
"""

PARSED_CARTS_SQL = r"""
WITH stripped AS (
  SELECT doc_id, received_at, regexp_replace(body, '("(?:[^"\\]|\\.)*")|//[^\n]*', '\1', 'g') AS t
  FROM cart_docs),
carts AS (SELECT doc_id, received_at, t FROM stripped WHERE json_valid(t) AND json_type(t) = 'OBJECT')
SELECT doc_id, received_at, t->>'$._id' AS cart_key, t->>'$.usuario_id' AS usuario_id,
       CAST(t->>'$.ultima_actualizacion' AS TIMESTAMPTZ) AS ultima_actualizacion,
       t->>'$.cupon_code' AS cupon_code, CAST(t->>'$.subtotal' AS DECIMAL(10,2)) AS subtotal,
       CASE WHEN coalesce(json_type(t, '$.items'), 'NULL') = 'NULL' THEN NULL ELSE
         list_transform(CAST(t->'$.items' AS JSON[]), lambda it: {
           'variant_id': CAST(it->>'$.variant_id' AS BIGINT), 'sku': it->>'$.sku', 'nombre': it->>'$.nombre',
           'cantidad': CAST(it->>'$.cantidad' AS INTEGER),
           'precio_unitario': CAST(it->>'$.precio_unitario' AS DECIMAL(10,2))}) END AS items
FROM carts
"""

LATEST_CARTS_SQL = f"""
SELECT usuario_id, doc_id, received_at, cart_key, ultima_actualizacion, cupon_code, subtotal, items FROM (
  SELECT *, row_number() OVER (PARTITION BY usuario_id
                               ORDER BY ultima_actualizacion DESC NULLS LAST, doc_id DESC) AS rn
  FROM ({PARSED_CARTS_SQL}) WHERE usuario_id IS NOT NULL)
WHERE rn = 1
"""

ABANDONED_CARTS_SQL = f"""
WITH current AS (
  SELECT order_id, arg_max(user_id, change_id) AS user_id, arg_max(created_at, change_id) AS created_at
  FROM shop_orders GROUP BY order_id),
latest AS ({LATEST_CARTS_SQL})
SELECT l.usuario_id, l.doc_id, l.ultima_actualizacion, u.email,
       coalesce(list_sum(list_transform(l.items, lambda i: i.cantidad)), 0) AS units,
       coalesce(list_sum(list_transform(l.items, lambda i: i.cantidad * i.precio_unitario)), 0) AS amount
FROM latest l LEFT JOIN users u ON u.id = l.usuario_id
WHERE len(l.items) > 0 AND l.ultima_actualizacion IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM current c WHERE c.user_id = l.usuario_id AND c.created_at >= l.ultima_actualizacion)
"""

RESOLVE_CART_LINKS_SQL = f"""
WITH latest AS ({LATEST_CARTS_SQL}),
positions AS (
  SELECT doc_id, usuario_id, cart_key, items, unnest(generate_series(1, len(items))) AS i
  FROM latest WHERE len(items) > 0),
lines AS (
  SELECT doc_id, usuario_id, cart_key, CAST(i - 1 AS INTEGER) AS pos, items[i].variant_id AS variant_id,
         items[i].sku AS sku FROM positions
  UNION ALL
  SELECT doc_id, usuario_id, cart_key, NULL, NULL, NULL FROM latest WHERE items IS NULL OR len(items) = 0),
known_users AS (SELECT DISTINCT lower(id) AS u FROM users)
SELECT l.doc_id, l.pos,
       CASE WHEN l.pos IS NULL THEN NULL ELSE v.id IS NOT NULL END AS variant_found,
       CASE WHEN l.pos IS NULL OR v.id IS NULL THEN NULL ELSE coalesce(v.sku = l.sku, false) END AS sku_matches,
       ku.u IS NOT NULL AS user_found,
       coalesce(l.cart_key = 'user_' || l.usuario_id, false) AS key_matches
FROM lines l
LEFT JOIN product_variants v ON v.id = l.variant_id
LEFT JOIN known_users ku ON ku.u = lower(l.usuario_id)
"""
