"""Choosing the rows of a store that load together into the declared schemas.

A row can break a rule by itself (a missing value, a repeated key) or lead to a row that does not
load.  Tables are taken parents first, so that one pass drops everything below a dropped row.  Only
categories link to themselves; their parent chains are walked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import ci_ai_key, ci_key
from ..session import cut_lineage
from ..sources.schemas import DOMAINS, FOREIGN_KEYS, MAX_LENGTH
from .catalog import category_walks
from .quality import classify_rows, declared_rules, flag_orphans, write_validated

# Parents stand before the tables that link to them.
LOAD_ORDER = ("roles", "users", "user_roles", "addresses", "categories", "brands", "products", "product_variants",
              "inventory", "discounts", "shop_orders", "order_items", "payments")
LINK = "foreign_key:"


def links_of(table: str) -> list[tuple]:
    """``column, parent, parent column, key`` of every link of ``table`` to another one.

    ``key`` makes the values that are compared.  Orders also need the discount that they name.
    """
    links = [(column, parent, parent_column, ci_key if is_text else F.col)
             for child, column, parent, parent_column, is_text in FOREIGN_KEYS if child == table != parent]
    return links + [("discount_code", "discounts", "code", ci_ai_key)] * (table == "shop_orders")


def order_rules(current: DataFrame) -> DataFrame:
    """Current orders with the ``rules`` that their stored version breaks."""
    column, allowed, _ = DOMAINS["shop_orders"]
    rules = {f"length:{c}": F.length(c) > n for c, n in MAX_LENGTH["shop_orders"].items()}
    return classify_rows(current, rules | {f"domain:{column}": ~ci_key(column).isin(allowed)})


def under_missing_parents(categories: DataFrame) -> DataFrame:
    """``id`` of the categories whose chain of parents ends at one that is not there; cycles do not end."""
    ids = categories.select(F.col("id").alias("parent"))
    return category_walks(categories).where("parent IS NOT NULL").join(ids, "parent", "left_anti").select("id").distinct()


def _flag_links(df: DataFrame, table: str, kept: dict[str, DataFrame]) -> DataFrame:
    """Add to ``rules`` the links of each row that lead to no kept row."""
    columns, broken = df.columns, []
    if table == "categories":
        sound = cut_lineage(df.where("size(rules) = 0").select("id", "parent_id"))
        df = df.join(under_missing_parents(sound).withColumn("_lost", F.lit(True)), "id", "left")
        broken.append(F.when(F.col("_lost"), F.lit(f"{LINK}parent_id")))
    for i, (column, parent, parent_column, key) in enumerate(links_of(table)):
        df = flag_orphans(df.withColumn(f"_c{i}", key(column)), f"_c{i}", kept[parent].select(key(parent_column).alias("key")), f"_o{i}")
        broken.append(F.when(F.col(f"_o{i}"), F.lit(f"{LINK}{column}")))
    if broken:
        df = df.withColumn("rules", F.concat("rules", F.array_compact(F.array(*broken))))
    return df.select(*columns)


def build_loadable_store(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write the largest set of rows that breaks no rule, and the others with what they break, below ``path``.

    ``tables`` holds the tables of ``LOAD_ORDER``, with the current orders as ``shop_orders``.  Returns
    per table the rows read, those broken by themselves, those that only lack a kept parent, and those kept.
    """
    kept, counts = {}, []
    for table in LOAD_ORDER:
        own = order_rules(tables[table]) if table == "shop_orders" else declared_rules(tables, (table,), links=False)[table]
        written = write_validated(_flag_links(own, table, kept), f"{path}/{table}")
        kept[table] = written.where("state = 'valid'")
        broken = F.exists("rules", lambda rule: ~rule.startswith(LINK))
        counts.append(written.agg(
            F.lit(table).alias("table"), F.count(F.lit(1)).alias("rows_read"), F.count_if(broken).alias("rows_broken"),
            F.count_if(~broken & (F.col("state") != "valid")).alias("rows_unlinked"),
            F.count_if(F.col("state") == "valid").alias("rows_kept")))
    return reduce(DataFrame.unionByName, counts)
