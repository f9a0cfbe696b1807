"""Merging user accounts that share an e-mail address into the oldest of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import ci_key
from ..session import cut_lineage
from .orders import merge_order_changes


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """``user_id, kept_id`` for every account whose address an older one has.

    Addresses compare ignoring case and trailing spaces; blank ones match nothing.  The account
    created first is kept, the lowest id deciding between equal times.
    """
    keyed = users.where(F.col("email").rlike(r"\S")).select("id", "created_at", ci_key("email").alias("k"))
    oldest = (keyed.groupBy("k").agg(F.min(F.struct("created_at", "id")).alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("k", F.col("first.id").alias("kept_id")))
    return keyed.join(oldest, "k").where("id <> kept_id").select(F.col("id").alias("user_id"), "kept_id")


def move_rows(df: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``df`` with the kept account in ``column`` wherever it named a removed one."""
    to = merged.select(F.col("user_id").alias("_from"), F.col("kept_id").alias("_to"))
    # Rows of nobody would all share one join key; their own text spreads them.
    key = F.coalesce(column, F.concat(F.lit("nobody "), F.xxhash64(df.columns[0]).cast("string")))
    owner = F.when(F.col(column).isNotNull(), F.coalesce("_to", column))
    return df.join(to, key == F.col("_from"), "left").withColumn(column, owner).drop("_from", "_to")


def merge_duplicate_accounts(users: DataFrame, user_roles: DataFrame, addresses: DataFrame, changes: DataFrame,
                             carts: DataFrame) -> dict[str, DataFrame]:
    """Remove repeated accounts and give what they hold to the account that is kept.

    ``changes`` are all versions of the orders, ``carts`` the parsed carts.  Returns the next state of
    the five tables and ``merged``, one row per removed account with what it held.  The kept account
    does not change; a role that both accounts had stays once, with the kept account's own date or
    else the earliest.  Ids compare exactly.
    """
    merged = cut_lineage(duplicate_accounts(users))
    removed = merged.select("user_id")

    def held(df: DataFrame, column: str, name: str, count=F.count(F.lit(1))) -> DataFrame:
        return df.withColumnRenamed(column, "user_id").join(removed, "user_id", "left_semi").groupBy("user_id").agg(count.alias(name))

    report = merged
    for part in (held(user_roles, "user_id", "roles", F.count_distinct("role_id")),
                 held(addresses, "user_id", "addresses"),
                 held(merge_order_changes(changes), "user_id", "orders"),
                 held(carts, "usuario_id", "carts")):
        report = report.join(part, "user_id", "left")

    own = user_roles.join(removed, "user_id", "left_anti").withColumn("_moved", F.lit(False))
    moved = move_rows(user_roles.join(removed, "user_id", "left_semi"), "user_id", merged).withColumn("_moved", F.lit(True))
    memberships = own.unionByName(moved).groupBy("user_id", "role_id").agg(
        F.min(F.struct("_moved", "assigned_at")).alias("first"))
    return {
        "merged": report.fillna(0, ["roles", "addresses", "orders", "carts"]),
        "users": users.join(removed.withColumnRenamed("user_id", "id"), "id", "left_anti").select(*users.columns),
        "user_roles": memberships.select("user_id", "role_id", F.col("first.assigned_at").alias("assigned_at")),
        "addresses": move_rows(addresses, "user_id", merged),
        "shop_orders": move_rows(changes, "user_id", merged),
        "carts": move_rows(carts, "usuario_id", merged),
    }
