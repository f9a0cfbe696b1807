"""Deletes along the declared foreign keys.

``delete_cascade`` serves every table: it walks the links down from the rows to delete.  Rows under a
cascading link go with the row they belong to, any other link to one of them keeps the whole request
from being carried out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import ci_key
from ..session import cut_lineage
from ..sources.schemas import CASCADES, FOREIGN_KEYS


def archived_products(products: DataFrame) -> DataFrame:
    return products.where(ci_key("status") == "archived").select(F.col("id").alias("product_id"))


def check_delete_restrict(products: DataFrame, variants: DataFrame, items: DataFrame) -> DataFrame:
    """Order lines that block deleting archived products, through one of their variants."""
    v = variants.select(F.col("id").alias("variant_id"), "product_id").join(archived_products(products),
                                                                           "product_id", "left_semi")
    return (items.select(F.col("id").alias("line_id"), "variant_id").join(v, "variant_id")
            .select("line_id", "variant_id", "product_id"))


def _link_key(column: str, is_text: bool):
    return F.lower(column) if is_text else F.col(column)


def delete_cascade(tables: dict[str, DataFrame], table: str, requested: DataFrame) -> dict[str, DataFrame]:
    """Delete rows of ``table`` and what hangs on them, each request whole or not at all.

    ``requested`` has one column, the key of ``table`` under its own name.  Links are followed into the
    tables given in ``tables`` only.  Returns the next state of every table that may change and
    ``outcome``: the key, whether it was ``deleted``, and per table below how many rows went with it.
    The keys found at each step are written once and serve the next steps and all outputs.
    """
    key = requested.columns[0]
    below = {table: cut_lineage(requested.select(F.col(key).alias("root"), F.col(key).alias("key")).distinct())}
    followed, blocked, walk = [], [below[table].select("root").limit(0)], [table]
    for parent in walk:
        for child, column, to, _, is_text in FOREIGN_KEYS:
            if to != parent or child not in tables:
                continue
            reached = below[parent].select("root", _link_key("key", is_text).alias("_k"))
            link = _link_key(column, is_text)
            if (child, column) not in CASCADES:
                blocked.append(reached.join(tables[child].select(link.alias("_k")), "_k", "left_semi").select("root"))
                continue
            followed.append((child, link, reached))
            own = {k[3] for k in FOREIGN_KEYS if k[2] == child and k[0] in tables}
            if own:
                rows = tables[child].select(link.alias("_k"), F.col(own.pop()).alias("key"))
                below[child] = cut_lineage(rows.join(reached, "_k").select("root", "key").distinct())
                walk.append(child)
    kept = reduce(DataFrame.unionByName, blocked).distinct()
    deleted = cut_lineage(below[table].select("root").join(kept, "root", "left_anti"))

    outcome = below[table].select("root").join(deleted.withColumn("deleted", F.lit(True)), "root", "left")
    after = {table: tables[table].join(deleted.withColumnRenamed("root", key), key, "left_anti")}
    for child, link, reached in followed:
        gone = reached.join(deleted, "root", "left_semi")
        rows = tables[child].groupBy(link.alias("_k")).agg(F.count(F.lit(1)).alias("n"))
        outcome = outcome.join(gone.join(rows, "_k").groupBy("root").agg(F.sum("n").alias(child)), "root", "left")
        after[child] = tables[child].withColumn("_k", link).join(gone.select("_k"), "_k", "left_anti").drop("_k")
    return after | {"outcome": outcome.fillna(False, ["deleted"]).fillna(0).withColumnRenamed("root", key)}


def delete_products_cascade(products, variants, inventory, items) -> dict[str, DataFrame]:
    """Delete archived products with their variants and inventory, unless an order line blocks."""
    tables = {"products": products, "product_variants": variants, "inventory": inventory, "order_items": items}
    out = delete_cascade(tables, "products", archived_products(products).toDF("id"))
    return out | {"outcome": out["outcome"].select(
        F.col("id").alias("product_id"), "deleted", F.col("product_variants").alias("variants_removed"),
        F.col("inventory").alias("inventory_rows_removed"))}


def delete_orders_cascade(current: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """Delete orders whose current status is cancelled, with their lines; stock is untouched."""
    requested = current.where(ci_key("status") == "cancelled").select("order_id")
    out = delete_cascade({"shop_orders": current, "order_items": items}, "shop_orders", requested)
    return {"outcome": out["outcome"].select("order_id", F.col("order_items").alias("lines_removed")),
            "orders": out["shop_orders"], "order_items": out["order_items"]}


def delete_users_cascade(users: DataFrame, user_roles: DataFrame) -> dict[str, DataFrame]:
    """Delete deactivated users (``is_active`` false, not NULL) and their memberships."""
    out = delete_cascade({"users": users, "user_roles": user_roles}, "users", users.where("is_active = false").select("id"))
    return out | {"outcome": out["outcome"].select(F.col("id").alias("user_id"), F.col("user_roles").alias("memberships_removed"))}


# ---- SQL statements of the same results, used to test the DataFrame jobs ----------------

CHECK_DELETE_RESTRICT_SQL = """
SELECT i.id AS line_id, i.variant_id, v.product_id
FROM order_items i JOIN product_variants v ON v.id = i.variant_id
JOIN products p ON p.id = v.product_id
WHERE lower(rtrim(p.status)) = 'archived'
"""

DELETE_USERS_CASCADE_SQL = """
SELECT u.id AS user_id, count(ur.user_id) AS memberships_removed
FROM users u LEFT JOIN user_roles ur ON lower(ur.user_id) = lower(u.id)
WHERE u.is_active = false GROUP BY u.id
"""
