"""Publishing tables and views for SQL users, the indexed file layout and the role seed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import ci_key
from ..sources.schemas import SCHEMAS

# The three views of the schemas, over the published tables of one database.
VIEW_SQL = {
    "product_full_details": """
        SELECT p.id AS product_id, p.name AS product_name, p.base_price, c.name AS category, b.name AS brand,
               v.id AS variant_id, v.sku, v.color_id, v.size_id, v.price AS variant_price, i.stock, p.status
        FROM {db}.products p
        LEFT JOIN {db}.categories c ON c.id = p.category_id
        LEFT JOIN {db}.brands b ON b.id = p.brand_id
        LEFT JOIN {db}.product_variants v ON v.product_id = p.id
        LEFT JOIN {db}.inventory i ON i.variant_id = v.id""",
    "users_with_roles": """
        SELECT u.id, u.email, u.first_name, u.last_name, u.phone, u.is_active, u.created_at, j.roles
        FROM {db}.users u LEFT JOIN (
            SELECT m.user_id, to_json(sort_array(collect_list(named_struct(
                       'role_id', r.id, 'role_name', r.name, 'role_description', r.description)))) AS roles
            FROM (SELECT DISTINCT user_id, role_id FROM {db}.user_roles) m
            JOIN {db}.roles r ON r.id = m.role_id GROUP BY m.user_id) j ON j.user_id = u.id""",
    "vw_users_with_roles": """
        SELECT u.id, u.email, u.first_name, u.last_name, u.phone, u.is_active, u.created_at, j.roles
        FROM {db}.users u LEFT JOIN (
            SELECT m.user_id, to_json(sort_array(collect_list(named_struct(
                       'role_id', r.id, 'role_name', r.name)))) AS roles
            FROM (SELECT DISTINCT user_id, role_id FROM {db}.user_roles) m
            JOIN {db}.roles r ON r.id = m.role_id GROUP BY m.user_id) j ON j.user_id = u.id""",
}


def publish(spark: SparkSession, paths: dict[str, str], location: str, database: str = "vitrina_store") -> DataFrame:
    """Register the Parquet data at ``paths`` as tables where absent, and create or replace the three views.

    The files stay where they are and are neither copied nor changed.  ``location`` is the folder of the
    database for tables that users add.  Returns (name, kind, rows) per object.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, path in paths.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet", schema=SCHEMAS[name])
    for name, sql in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {sql.format(db=database)}")
    kinds = dict.fromkeys(paths, "table") | dict.fromkeys(VIEW_SQL, "view")
    return reduce(DataFrame.unionByName, [
        spark.table(f"{database}.{name}").agg(F.lit(name).alias("name"), F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("rows"))
        for name, kind in kinds.items()])


# Index access paths of the schemas, as file layout: (partition column, sort column, column telling rows apart).
INDEXED_LAYOUT = {
    "products": ("status", "category_id", "id"),
    "product_variants": (None, "product_id", "id"),
    "shop_orders": ("status", "user_id", "order_id"),
    "order_items": (None, "order_id", "id"),
    "users": ("is_active", "email", "id"),
    "user_roles": (None, "user_id", "role_id"),
}


def write_clustered(df: DataFrame, path: str, partition: str | None, *sort: str, rows_per_file: int = 2_000_000) -> None:
    """Write ``df`` range-partitioned and sorted so each file covers a narrow key range.

    Every file has tight least and greatest values of the sort columns, so scans filtering on them skip
    whole files and row groups.  The number of files follows the number of rows.  A value of the first
    sort column that has more rows than a file holds is split along the next one.
    """
    keys = [c for c in (partition, *sort) if c]
    laid = df.repartitionByRange(df.count() // rows_per_file + 1, *keys).sortWithinPartitions(*keys)
    writer = laid.write.mode("overwrite")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def seed_roles_if_absent(roles: DataFrame, names=("admin", "professor"), guard: str = "admin",
                         now: str = "2026-01-01 00:00:00") -> DataFrame:
    """New role rows to insert, empty when a role named ``guard`` exists (one guard for the batch).

    New ids continue after the stored maximum, in the order of ``names``.
    """
    present = roles.where(ci_key("name") == guard).select(F.lit(1).alias("_one")).limit(1)
    top = roles.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top")).withColumn("_one", F.lit(1))
    batch = F.array(*[F.struct(F.lit(i + 1).alias("n"), F.lit(n).alias("name")) for i, n in enumerate(names)])
    rows = top.select("_one", "_top", F.inline(batch))
    return (rows.join(present, "_one", "left_anti")
            .select((F.col("_top") + F.col("n")).cast("int").alias("id"), "name",
                    F.lit(None).cast("string").alias("description"),
                    F.to_timestamp_ntz(F.lit(now)).alias("created_at")))
