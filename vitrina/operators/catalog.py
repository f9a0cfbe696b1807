"""Catalog views: the product detail view, the category tree and stock summaries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chosen_inventory(inventory: DataFrame) -> DataFrame:
    """One inventory row per variant: the latest ``last_stock_update``, then the lowest stock.

    A per-variant partial aggregation, so no variant's rows are gathered in one place.
    """
    order = F.struct(F.col("last_stock_update"), (-F.col("stock").cast("bigint")))
    return (inventory.groupBy("variant_id")
            .agg(F.max_by(F.struct("stock", "reorder_point", "last_stock_update"), order).alias("_r"))
            .select("variant_id", "_r.stock", "_r.reorder_point", "_r.last_stock_update"))


def product_full_details(products, categories, brands, variants, inventory) -> DataFrame:
    """The catalog view: every product with category, brand, each variant and its stock.

    Category and brand are joined before the variant fan-out; every join is a left join
    so products without variants and variants without stock are kept.
    """
    c = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    b = brands.select(F.col("id").alias("brand_id"), F.col("name").alias("brand"))
    v = variants.select(F.col("id").alias("variant_id"), F.col("product_id").alias("id"), "sku",
                        "color_id", "size_id", F.col("price").alias("variant_price"))
    i = inventory.select("variant_id", "stock")
    p = products.select("id", "name", "base_price", "category_id", "brand_id", "status")
    return (p.join(c, "category_id", "left").join(b, "brand_id", "left")
            .join(v, "id", "left").join(i, "variant_id", "left")
            .select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                    "base_price", "category", "brand", "variant_id", "sku", "color_id", "size_id",
                    "variant_price", "stock", "status"))


def category_walks(categories: DataFrame) -> DataFrame:
    """Every step of every category's walk up its parent chain, as a recursive query.

    Rows are (id, ancestor, parent, path): ``path`` runs from ``ancestor`` down to ``id``.
    A walk stops at a root, at a parent that does not exist, or before revisiting a
    category, so cycles terminate.
    """
    spark = categories.sparkSession
    view = f"vitrina_categories_{uuid.uuid4().hex}"
    categories.select("id", "parent_id").createOrReplaceTempView(view)
    # A walk never revisits a category, so the number of categories bounds its steps.
    levels = categories.count() + 1
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    return spark.sql(f"""
        WITH RECURSIVE walk(id, ancestor, parent, path) MAX RECURSION LEVEL {levels} AS (
            SELECT id, id, parent_id, array(id) FROM {view}
            UNION ALL
            SELECT w.id, c.id, c.parent_id, concat(array(c.id), w.path)
            FROM walk w JOIN {view} c ON c.id = w.parent
            WHERE NOT array_contains(w.path, c.id)
        )
        SELECT id, ancestor, parent, path FROM walk""")


def category_paths(categories: DataFrame) -> DataFrame:
    """Each category's chain to its root, or ``broken`` when it hits a cycle or a missing parent."""
    walks = category_walks(categories)
    last = (walks.groupBy("id")
            .agg(F.max_by(F.struct("ancestor", "parent", "path"), F.size("path")).alias("_w"))
            .select("id", "_w.*"))
    ok = F.col("parent").isNull()
    return last.select(
        "id",
        F.when(ok, F.col("ancestor")).alias("root_id"),
        F.when(ok, F.size("path") - 1).cast("int").alias("depth"),
        F.when(ok, F.col("path")).alias("path"),
        (~ok).alias("broken"))


def category_rollup(categories, products, variants, inventory) -> DataFrame:
    """Products, variants and stock of each category's whole subtree.

    Facts are reduced to one row per category first, then spread to every ancestor
    through the (ancestor, descendant) pairs of the walks and summed.
    """
    pairs = category_walks(categories).select(F.col("ancestor").alias("id"),
                                              F.col("id").alias("member")).distinct()
    p = products.select(F.col("id").alias("product_id"), F.col("category_id").alias("member"))
    direct = p.groupBy("member").agg(F.count(F.lit(1)).alias("n_products"))
    v = variants.select(F.col("id").alias("variant_id"), "product_id").join(p, "product_id")
    per_variant = (v.join(chosen_inventory(inventory).select("variant_id", "stock"), "variant_id", "left"))
    var_facts = (per_variant.groupBy("member")
                 .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("stock").alias("stock")))
    facts = direct.join(var_facts, "member", "full")
    rolled = (pairs.join(facts, "member", "left").groupBy("id")
              .agg(F.sum("n_products").alias("subtree_products"),
                   F.sum("n_variants").alias("subtree_variants"),
                   F.sum("stock").cast("bigint").alias("subtree_stock")))
    return (categories.select("id")
            .join(direct.withColumnRenamed("member", "id"), "id", "left")
            .join(rolled, "id", "left")
            .select("id",
                    F.coalesce("n_products", F.lit(0)).cast("bigint").alias("direct_products"),
                    F.coalesce("subtree_products", F.lit(0)).cast("bigint").alias("subtree_products"),
                    F.coalesce("subtree_variants", F.lit(0)).cast("bigint").alias("subtree_variants"),
                    "subtree_stock"))


def product_stock_summary(products, variants, inventory) -> DataFrame:
    inv = chosen_inventory(inventory).select("variant_id", "stock")
    v = variants.select(F.col("id").alias("variant_id"), F.col("product_id").alias("id"), "is_available")
    per_product = (v.join(inv, "variant_id", "left").groupBy("id")
                   .agg(F.count(F.lit(1)).alias("variants"),
                        F.count(F.when(F.col("is_available"), 1)).alias("available_variants"),
                        F.count("stock").alias("stocked_variants"),
                        F.count(F.when(F.col("stock") <= 0, 1)).alias("out_of_stock_variants"),
                        F.sum("stock").cast("bigint").alias("total_stock")))
    zero = F.lit(0).cast("bigint")
    return (products.select("id").join(per_product, "id", "left")
            .select(F.col("id").alias("product_id"),
                    F.coalesce("variants", zero).alias("variants"),
                    F.coalesce("available_variants", zero).alias("available_variants"),
                    F.coalesce("stocked_variants", zero).alias("stocked_variants"),
                    F.coalesce("out_of_stock_variants", zero).alias("out_of_stock_variants"),
                    "total_stock"))


def reorder_report(inventory, variants, products) -> DataFrame:
    """Variants whose chosen stock row is at or below its reorder point."""
    low = chosen_inventory(inventory).where(F.col("reorder_point").isNotNull()
                                            & (F.col("stock") <= F.col("reorder_point")))
    v = variants.select(F.col("id").alias("variant_id"), "product_id", "sku")
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (low.join(v, "variant_id", "left").join(p, "product_id", "left")
            .select("variant_id", "product_id", "sku", "product_name", "stock", "reorder_point",
                    (F.col("reorder_point").cast("bigint") - F.col("stock")).alias("shortfall")))


# ---- SQL statements of the same results, used to test the DataFrame jobs ----------------

CHOSEN_INVENTORY_SQL = """
SELECT variant_id, stock, reorder_point, last_stock_update FROM (
  SELECT *, row_number() OVER (PARTITION BY variant_id
                               ORDER BY last_stock_update DESC, stock ASC) AS rn FROM inventory)
WHERE rn = 1
"""

PRODUCT_FULL_DETAILS_SQL = """
SELECT p.id AS product_id, p.name AS product_name, p.base_price, c.name AS category, b.name AS brand,
       v.id AS variant_id, v.sku, v.color_id, v.size_id, v.price AS variant_price, i.stock, p.status
FROM products p
LEFT JOIN categories c ON c.id = p.category_id
LEFT JOIN brands b ON b.id = p.brand_id
LEFT JOIN product_variants v ON v.product_id = p.id
LEFT JOIN inventory i ON i.variant_id = v.id
"""

CATEGORY_PATHS_SQL = """
WITH RECURSIVE walk(id, ancestor, parent, path) AS (
  SELECT id, id, parent_id, [id] FROM categories
  UNION ALL
  SELECT w.id, c.id, c.parent_id, list_prepend(c.id, w.path)
  FROM walk w JOIN categories c ON c.id = w.parent
  WHERE NOT list_contains(w.path, c.id)
), last AS (
  SELECT id, w.ancestor, w.parent, w.path FROM (
    SELECT id, arg_max({'ancestor': ancestor, 'parent': parent, 'path': path}, len(path)) AS w
    FROM walk GROUP BY id)
)
SELECT id, CASE WHEN parent IS NULL THEN ancestor END AS root_id,
       CAST(CASE WHEN parent IS NULL THEN len(path) - 1 END AS INTEGER) AS depth,
       CASE WHEN parent IS NULL THEN path END AS path, parent IS NOT NULL AS broken
FROM last
"""

PRODUCT_STOCK_SUMMARY_SQL = f"""
SELECT p.id AS product_id, count(v.id) AS variants,
       count(v.id) FILTER (WHERE v.is_available) AS available_variants,
       count(i.variant_id) AS stocked_variants,
       count(i.variant_id) FILTER (WHERE i.stock <= 0) AS out_of_stock_variants,
       CAST(sum(i.stock) AS BIGINT) AS total_stock
FROM products p LEFT JOIN product_variants v ON v.product_id = p.id
LEFT JOIN ({CHOSEN_INVENTORY_SQL}) i ON i.variant_id = v.id
GROUP BY p.id
"""

REORDER_REPORT_SQL = f"""
SELECT i.variant_id, v.product_id, v.sku, p.name AS product_name, i.stock, i.reorder_point,
       CAST(i.reorder_point - i.stock AS BIGINT) AS shortfall
FROM ({CHOSEN_INVENTORY_SQL}) i
LEFT JOIN product_variants v ON v.id = i.variant_id
LEFT JOIN products p ON p.id = v.product_id
WHERE i.reorder_point IS NOT NULL AND i.stock <= i.reorder_point
"""

CATEGORY_ROLLUP_SQL = f"""
WITH RECURSIVE walk(id, ancestor, parent, path) AS (
  SELECT id, id, parent_id, [id] FROM categories
  UNION ALL
  SELECT w.id, c.id, c.parent_id, list_prepend(c.id, w.path)
  FROM walk w JOIN categories c ON c.id = w.parent
  WHERE NOT list_contains(w.path, c.id)
),
pairs AS (SELECT DISTINCT ancestor AS id, id AS member FROM walk),
stock AS ({CHOSEN_INVENTORY_SQL}),
pfacts AS (SELECT category_id AS member, count(*) AS n_products FROM products GROUP BY 1),
vfacts AS (
  SELECT p.category_id AS member, count(*) AS n_variants, sum(s.stock) AS stock
  FROM product_variants v JOIN products p ON p.id = v.product_id
  LEFT JOIN stock s ON s.variant_id = v.id GROUP BY 1),
rolled AS (
  SELECT pr.id, sum(pf.n_products) AS sp, sum(vf.n_variants) AS sv, sum(vf.stock) AS ss
  FROM pairs pr LEFT JOIN pfacts pf ON pf.member = pr.member LEFT JOIN vfacts vf ON vf.member = pr.member
  GROUP BY pr.id)
SELECT c.id, coalesce(pf.n_products, 0) AS direct_products, coalesce(r.sp, 0) AS subtree_products,
       coalesce(r.sv, 0) AS subtree_variants, CAST(r.ss AS BIGINT) AS subtree_stock
FROM categories c LEFT JOIN pfacts pf ON pf.member = c.id LEFT JOIN rolled r ON r.id = c.id
"""
