"""Inserting rows under the table rules: defaults, generated keys, checks, all or nothing.

``insert_rows`` is the bulk form of an ``INSERT``: omitted columns get their declared
defaults, integer keys continue after the stored maximum, and the new rows are checked
against the required columns, limits, allowed values and keys together with the stored
rows.  If any new row breaks a rule nothing is inserted and the violations come back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import key_uuid
from ..functions.scans import running_total
from .account_changes import resolve_roles
from ..sources.schemas import DOMAINS, MAX_LENGTH, REQUIRED, SCHEMAS, UUID_COLUMNS
from . import quality

NOW = "2026-01-01 00:00:00"

# Declared defaults of omitted columns: a constant, or "now" for the batch time.
DEFAULTS = {
    "roles": {"created_at": "now"},
    "users": {"email_verified": False, "is_active": True, "created_at": "now", "updated_at": "now"},
    "user_roles": {"assigned_at": "now"},
    "products": {"status": "active", "created_at": "now", "updated_at": "now"},
    "product_variants": {"is_available": True},
    "inventory": {"stock": 0, "reorder_point": 0, "last_stock_update": "now"},
    "shop_orders": {"status": "pending", "payment_method": "card", "created_at": "now", "updated_at": "now"},
}
GENERATED_IDS = {"roles": "id", "categories": "id", "brands": "id", "products": "id", "product_variants": "id",
                 "order_items": "id"}


def apply_defaults(rows: DataFrame, table: str, now: str = NOW) -> DataFrame:
    """Add every declared column ``rows`` lacks: its default, the batch time, or NULL.

    Only absent columns are filled; a column given as NULL stays NULL.
    """
    schema = SCHEMAS[table]
    out = []
    for field in schema.fields:
        if field.name in rows.columns:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = DEFAULTS.get(table, {}).get(field.name)
        value = F.lit(now) if default == "now" else F.lit(default)
        out.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*out)


def assign_ids(rows: DataFrame, existing: DataFrame, column: str, order_by: str) -> DataFrame:
    """Fill ``column`` with increasing integers after the stored maximum, in ``order_by`` order.

    The numbering is a running count split into ranges of ``order_by``, so no single task
    numbers every row.  ``order_by`` must be unique among the new rows.
    """
    top = existing.agg(F.max(column)).first()[0] or 0
    counted = running_total(rows.withColumn("_one", F.lit(1)).withColumn("_all", F.lit(0)), "_all", order_by,
                            "_one", "_n")
    dtype = dict(existing.dtypes)[column]
    return counted.withColumn(column, (F.lit(top) + F.col("_n")).cast(dtype)).drop("_one", "_all", "_n")


def assign_uuids(rows: DataFrame, column: str, *key_columns: str) -> DataFrame:
    """Fill ``column`` with a repeatable UUID derived from the request key columns."""
    return rows.withColumn(column, key_uuid(F.lit(column), *[F.col(c) for c in key_columns]))


def insert_rows(existing: DataFrame, rows: DataFrame, table: str, order_by: str | None = None,
                now: str = NOW) -> tuple[DataFrame, DataFrame]:
    """(next table, violations of the new rows).  All or nothing.

    Keys are checked over stored and new rows together; only violations that involve a
    new row are reported.
    """
    staged = rows
    if order_by is None:
        # Without an ordering column new rows are numbered in the order they are read.
        order_by = "_row"
        staged = staged.withColumn("_row", F.monotonically_increasing_id())
    id_col = GENERATED_IDS.get(table)
    if id_col and id_col not in rows.columns:
        staged = assign_ids(staged, existing, id_col, order_by)
    if table == "users" and "id" not in rows.columns:
        # Addresses are unique over stored and new users, so ids made from them are too.
        staged = assign_uuids(staged, "id", "email")
    staged = apply_defaults(staged, table, now)
    merged = existing.select(*staged.columns).withColumn("_new", F.lit(False)).unionByName(
        staged.withColumn("_new", F.lit(True)))
    checks = {table: merged.drop("_new")}
    found = []
    if table in REQUIRED:
        found.append(quality.check_not_null(checks).select("table", F.lit("not_null").alias("rule"), "column",
                                                          "row_key"))
    if table in MAX_LENGTH or table in UUID_COLUMNS:
        found.append(quality.check_types(checks).select("table", F.lit("length_or_uuid").alias("rule"), "column",
                                                        "row_key"))
    if table in DOMAINS:
        found.append(quality.check_domains(checks).select("table", F.lit("domain").alias("rule"),
                                                          F.lit("status").alias("column"), "row_key"))
    new_keys = staged.select(quality.row_key(table, staged).alias("row_key")).distinct()
    row_rules = [f.join(new_keys, "row_key", "left_semi") for f in found]
    dup_rules = []
    for columns in quality.UNIQUE_KEYS.get(table, []):
        keyed = merged.where(quality._no_null(columns)).withColumn("_k", quality.key_expr(table, columns, merged))
        dups = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"), F.bool_or("_new").alias("_has_new")).where(
            (F.col("_n") > 1) & F.col("_has_new"))
        dup_rules.append(dups.select(F.lit(table).alias("table"), F.lit("unique").alias("rule"),
                                     F.lit(",".join(columns)).alias("column"), F.col("_k").alias("row_key")))
    everything = row_rules + dup_rules
    violations = (quality._union(everything) if everything else
                  existing.sparkSession.createDataFrame([], "table string, rule string, column string, row_key string"))
    if violations.isEmpty():
        return merged.drop("_new"), violations
    return existing, violations


def union_assignments(roles: DataFrame, *batches: DataFrame, now: str = NOW) -> DataFrame:
    """Memberships from (user_id, role_name) selections; a role name that matches no role gives no row.

    Names compare ignoring case and trailing spaces; of several such roles the lowest id is given.
    """
    named = reduce(lambda a, b: a.unionByName(b),
                   [b.select("user_id", F.lower(F.rtrim("role_name")).alias("role_key")) for b in batches])
    return named.join(resolve_roles(roles), "role_key").select(
        "user_id", "role_id", F.to_timestamp_ntz(F.lit(now)).alias("assigned_at"))


def differs(before: list[Column], after: list[Column]) -> Column:
    """Whether any value changed, NULL being equal to NULL."""
    return reduce(lambda a, b: a | b, [~old.eqNullSafe(new) for old, new in zip(before, after)])


def touch_matched(df: DataFrame, keys: DataFrame, key: str, column: str = "updated_at", now: str = NOW) -> DataFrame:
    """Stamp ``column`` on every row whose key is in ``keys``, changed or not (store triggers)."""
    hit = keys.select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    dtype = dict(df.dtypes)[column]
    return (df.join(hit, F.col(key) == F.col("_k"), "left")
            .withColumn(column, F.when(F.col("_hit"), F.lit(now).cast(dtype)).otherwise(F.col(column)))
            .drop("_k", "_hit"))


def touch_changed(before: DataFrame, after: DataFrame, key: str, column: str, now: str = NOW) -> DataFrame:
    """Stamp ``column`` only on rows of ``after`` whose other values differ from ``before``.

    A value of ``column`` set explicitly in ``after`` (different from ``before``) wins.
    """
    others = [c for c in after.columns if c not in (key, column)]
    old = before.select(F.col(key).alias("_k"), F.struct(*others).alias("_old"), F.col(column).alias("_old_stamp"))
    dtype = dict(after.dtypes)[column]
    changed = differs([F.col("_old")], [F.struct(*others)])
    supplied = differs([F.col("_old_stamp")], [F.col(column)])
    return (after.join(old, F.col(key) == F.col("_k"), "left")
            .withColumn(column, F.when(F.col("_k").isNotNull() & changed & ~supplied, F.lit(now).cast(dtype))
                        .otherwise(F.col(column)))
            .drop("_k", "_old", "_old_stamp"))
