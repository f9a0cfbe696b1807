"""Runnable jobs: each takes a session and the folder holding the store tables.

A job reads the tables it needs under their declared schemas, runs the operators and
returns the result as a DataFrame.  Jobs that change tables write the new snapshots
below the shared folder (``spark.checkpoint.dir``) and return the result read back
from what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from ..operators import (account_merges, accounts, addresses, catalog, coupons, deletes, imports, loadable, models, orders,
                         payments, publishing, quality, sketches, stock)
from ..operators import account_changes as changes
from ..operators import carts as cart_ops
from ..sources.carts import parse_cart_docs
from ..sources.sinks import commit_snapshots
from ..session import run_dir, shared_dir
from ..sources.schemas import ACCOUNT_TABLES, CART_DOCUMENT, CATALOG_TABLES, CHECKOUT_TABLES, STORE_TABLES
from ..sources.tables import read_table, read_table_strict, read_tables, table_path


def _t(spark, data_dir, *names):
    got = read_tables(spark, data_dir, *names)
    return got if len(names) > 1 else got[names[0]]


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.merge_order_changes(read_table(spark, data_dir, "shop_orders"))


def whole_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders for callers that want every column.

    Counting versions would shuffle the feed by change and again by order; dealt out by order
    first, it is shuffled once.
    """
    return orders.merge_order_changes(read_table(spark, data_dir, "shop_orders").repartition("order_id"))


# ---- accounts ---------------------------------------------------------------------------

def users_with_roles(spark, data_dir):
    t = _t(spark, data_dir, "users", "user_roles", "roles")
    return accounts.users_with_roles(t["users"], t["user_roles"], t["roles"], profile="store")


def users_with_roles_edu(spark, data_dir):
    t = _t(spark, data_dir, "users", "user_roles", "roles")
    return accounts.users_with_roles(t["users"], t["user_roles"], t["roles"], profile="tutoring")


def user_by_email(spark, data_dir):
    t = _t(spark, data_dir, "account_requests", "users", "user_roles", "roles")
    return accounts.users_by_email(t["account_requests"], t["users"], t["user_roles"], t["roles"])


def active_user_by_email(spark, data_dir):
    t = _t(spark, data_dir, "account_requests", "users", "user_roles", "roles")
    return accounts.users_by_email(t["account_requests"], t["users"], t["user_roles"], t["roles"],
                                   active_only=True)


def role_memberships(spark, data_dir):
    t = _t(spark, data_dir, "user_roles", "roles")
    return accounts.role_memberships(t["user_roles"], t["roles"])


def users_per_role(spark, data_dir):
    t = _t(spark, data_dir, "user_roles", "users", "roles")
    return accounts.users_per_role(t["user_roles"], t["users"], t["roles"])


def find_case_duplicate_emails(spark, data_dir):
    return accounts.find_case_duplicate_emails(read_table(spark, data_dir, "users"))


# ---- catalog ----------------------------------------------------------------------------

def product_full_details(spark, data_dir):
    t = _t(spark, data_dir, "products", "categories", "brands", "product_variants", "inventory")
    return catalog.product_full_details(t["products"], t["categories"], t["brands"],
                                        t["product_variants"], t["inventory"])


def category_paths(spark, data_dir):
    return catalog.category_paths(read_table(spark, data_dir, "categories"))


def category_rollup(spark, data_dir):
    t = _t(spark, data_dir, "categories", "products", "product_variants", "inventory")
    return catalog.category_rollup(t["categories"], t["products"], t["product_variants"], t["inventory"])


def product_stock_summary(spark, data_dir):
    t = _t(spark, data_dir, "products", "product_variants", "inventory")
    return catalog.product_stock_summary(t["products"], t["product_variants"], t["inventory"])


def reorder_report(spark, data_dir):
    t = _t(spark, data_dir, "inventory", "product_variants", "products")
    return catalog.reorder_report(t["inventory"], t["product_variants"], t["products"])


# ---- orders -----------------------------------------------------------------------------

def merge_order_changes(spark, data_dir):
    """Write the current orders table and return it as read back."""
    merged = {"current_orders": whole_current_orders(spark, data_dir)}
    return commit_snapshots(spark, run_dir(spark, "merge_order_changes"), merged)["current_orders"]


def order_status_counts(spark, data_dir):
    return orders.order_status_counts(current_orders(spark, data_dir))


def daily_order_revenue(spark, data_dir):
    return orders.daily_order_revenue(current_orders(spark, data_dir))


def customer_order_summary(spark, data_dir):
    return orders.customer_order_summary(current_orders(spark, data_dir))


def reconcile_order_totals(spark, data_dir):
    return orders.reconcile_order_totals(current_orders(spark, data_dir),
                                         read_table(spark, data_dir, "order_items"))


def late_order_changes(spark, data_dir):
    return orders.late_order_changes(read_table(spark, data_dir, "shop_orders"))


def order_fulfilment_times(spark, data_dir):
    return orders.order_fulfilment_times(read_table(spark, data_dir, "shop_orders"))


def sales_by_category(spark, data_dir):
    t = _t(spark, data_dir, "order_items", "product_variants", "products")
    return orders.sales_by_category(t["order_items"], t["product_variants"], t["products"])


def top_variants_by_units(spark, data_dir):
    return orders.top_variants_by_units(read_table(spark, data_dir, "order_items"))


def enrich_order_lines_frame(spark, data_dir):
    t = _t(spark, data_dir, "order_items", "product_variants", "products", "categories", "brands")
    return orders.enrich_order_lines(t["order_items"], t["product_variants"], t["products"],
                                     t["categories"], t["brands"], current_orders(spark, data_dir))


def daily_order_backlog(spark, data_dir):
    return orders.daily_order_backlog(read_table(spark, data_dir, "shop_orders"))


def products_bought_together(spark, data_dir):
    t = _t(spark, data_dir, "order_items", "product_variants")
    return orders.products_bought_together(t["order_items"], t["product_variants"])


def monthly_customer_retention(spark, data_dir):
    return orders.monthly_customer_retention(current_orders(spark, data_dir))


def prepare_shipments(spark, data_dir):
    t = _t(spark, data_dir, "order_items", "users", "addresses")
    return addresses.prepare_shipments(current_orders(spark, data_dir), t["order_items"], t["users"], t["addresses"])


def sample_orders_by_status(spark, data_dir, fraction: float = 0.01, seed: int = 42):
    return orders.sample_orders_by_status(current_orders(spark, data_dir), fraction, seed)


# ---- quality ----------------------------------------------------------------------------



def _store(spark, data_dir):
    return read_tables(spark, data_dir, *STORE_TABLES)


def check_not_null(spark, data_dir):
    return quality.check_not_null(_store(spark, data_dir))


def check_types(spark, data_dir):
    return quality.check_types(_store(spark, data_dir))


def check_domains(spark, data_dir):
    return quality.check_domains(_store(spark, data_dir))


def check_email_format(spark, data_dir):
    return quality.check_email_format(read_table(spark, data_dir, "users"))


def check_unique_keys(spark, data_dir):
    return quality.check_unique_keys(_store(spark, data_dir))


def check_foreign_keys(spark, data_dir):
    return quality.check_foreign_keys(_store(spark, data_dir))


def validate_all_tables(spark, data_dir):
    """The nightly report: written below the shared folder, returned as read back."""
    path = f"{run_dir(spark, 'validate_all_tables')}/violations"
    quality.validate_all_tables(_store(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def _load(spark, data_dir, job, names, rules_fn):
    raw = {n: read_table_strict(spark, data_dir, n) for n in names}
    flagged = rules_fn(raw)
    base = run_dir(spark, job)
    counts = [quality.load_counts(quality.write_validated(flagged[n], f"{base}/{n}"), n) for n in names]
    return reduce(lambda a, b: a.unionByName(b), counts)


def load_account_tables(spark, data_dir):
    return _load(spark, data_dir, "load_account_tables", ACCOUNT_TABLES, quality.account_table_rules)


def load_catalog_tables(spark, data_dir):
    return _load(spark, data_dir, "load_catalog_tables", CATALOG_TABLES, quality.catalog_table_rules)


def load_checkout_tables(spark, data_dir):
    parents = _t(spark, data_dir, "shop_orders", "users")
    return _load(spark, data_dir, "load_checkout_tables", CHECKOUT_TABLES,
                 lambda tables: quality.declared_rules(tables | parents, CHECKOUT_TABLES))


def load_order_items(spark, data_dir):
    items = read_table_strict(spark, data_dir, "order_items")
    t = _t(spark, data_dir, "shop_orders", "product_variants")
    flagged = quality.order_item_rules(items, t["shop_orders"], t["product_variants"])
    written = quality.write_validated(flagged, f"{run_dir(spark, 'load_order_items')}/order_items")
    return written.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.col("state") == "valid", 1)).alias("rows_valid"),
        F.count(F.when(F.col("state") == "quarantined", 1)).alias("rows_quarantined"),
        F.count(F.when(F.array_contains("rules", "foreign_key:order_id"), 1)).alias("orphan_order_lines"),
        F.count(F.when(F.array_contains("rules", "foreign_key:variant_id"), 1)).alias("orphan_variant_lines"),
        F.count(F.when(F.exists("rules", lambda r: r.startswith("not_null:")), 1)).alias("null_lines"))


# ---- stock --------------------------------------------------------------------------------

def check_stock_batch(spark, data_dir):
    t = _t(spark, data_dir, "order_items", "inventory")
    return stock.check_stock_batch(t["order_items"], t["inventory"])


def admit_order_items(spark, data_dir):
    t = _t(spark, data_dir, "order_items", "inventory")
    return stock.admit_order_items(t["order_items"], t["inventory"])


def decrement_stock(spark, data_dir):
    """The inventory after accepted lines, written as a new snapshot and read back."""
    t = _t(spark, data_dir, "order_items", "inventory")
    admitted = stock.admit_order_items(t["order_items"], t["inventory"])
    path = f"{run_dir(spark, 'decrement_stock')}/inventory"
    stock.decrement_stock(admitted, t["inventory"]).write.parquet(path)
    return spark.read.parquet(path)


def detect_cancellations(spark, data_dir):
    return stock.detect_cancellations(read_table(spark, data_dir, "shop_orders"))


def restock_cancelled(spark, data_dir):
    t = _t(spark, data_dir, "shop_orders", "order_items", "inventory")
    return stock.restock_cancelled(stock.detect_cancellations(t["shop_orders"]), t["order_items"],
                                   t["inventory"])


def _ledger(spark, data_dir, job):
    t = _t(spark, data_dir, "shop_orders", "order_items", "inventory")
    ledger, final = stock.stock_ledger(t["shop_orders"], t["order_items"], t["inventory"])
    base = run_dir(spark, job)
    ledger.write.parquet(f"{base}/ledger")
    written = spark.read.parquet(f"{base}/ledger")
    final_stock = stock.stock_ledger_final(written, t["inventory"])
    final_stock.write.parquet(f"{base}/inventory")
    return written, t["inventory"]


def stock_ledger(spark, data_dir):
    written, _ = _ledger(spark, data_dir, "stock_ledger")
    return written.select(*stock.LEDGER_COLUMNS)


# ---- carts ----------------------------------------------------------------------------------

def parsed_carts(spark, data_dir):
    carts, _ = parse_cart_docs(read_table(spark, data_dir, "cart_docs"))
    return carts


def ingest_cart_documents(spark, data_dir):
    """Parse cart bodies; carts and quarantined bodies are written, the carts returned."""
    carts, corrupt = parse_cart_docs(read_table(spark, data_dir, "cart_docs"))
    base = run_dir(spark, "ingest_cart_documents")
    carts.write.parquet(f"{base}/carts")
    corrupt.write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/carts")


def flatten_carts(spark, data_dir):
    return cart_ops.flatten_carts(parsed_carts(spark, data_dir))


def latest_carts(spark, data_dir):
    return cart_ops.latest_carts(parsed_carts(spark, data_dir))


def cart_subtotals(spark, data_dir):
    return cart_ops.cart_subtotals(parsed_carts(spark, data_dir))


def abandoned_carts(spark, data_dir):
    return cart_ops.abandoned_carts(latest_carts(spark, data_dir), current_orders(spark, data_dir),
                                    read_table(spark, data_dir, "users"))


def resolve_cart_links(spark, data_dir):
    t = _t(spark, data_dir, "product_variants", "users")
    return cart_ops.resolve_cart_links(cart_ops.latest_carts(parsed_carts(spark, data_dir)),
                                       t["product_variants"], t["users"])


def build_carts(spark, data_dir):
    """Stand-in carts from pending orders, written as one JSON document per line, read back."""
    t = _t(spark, data_dir, "order_items", "product_variants", "products")
    carts = cart_ops.build_carts(current_orders(spark, data_dir), t["order_items"], t["product_variants"],
                                 t["products"])
    path = f"{run_dir(spark, 'build_carts')}/carts_json"
    micros = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    carts.withColumnRenamed("cart_key", "_id").write.options(**micros).json(path)
    fields = [StructField("subtotal", DecimalType(38, 2)) if f.name == "subtotal" else f
              for f in CART_DOCUMENT.fields]
    back = spark.read.schema(StructType(fields)).options(**micros).json(path)
    return back.select(F.col("_id").alias("cart_key"), "usuario_id", "ultima_actualizacion", "cupon_code",
                       "subtotal", "items")


def cart_checkout(spark, data_dir):
    t = _t(spark, data_dir, "inventory", "product_variants")
    return cart_ops.cart_checkout(cart_ops.latest_carts(parsed_carts(spark, data_dir)), t["inventory"],
                                  t["product_variants"])


# ---- account changes ------------------------------------------------------------------------

def _apply(spark, data_dir, job, types, profile=changes.STORE):
    t = _t(spark, data_dir, "account_requests", "users", "user_roles", "roles")
    feed = t["account_requests"]
    if types:
        feed = feed.where(F.col("request_type").isin(list(types)))
    applied = changes.apply_requests(feed, t["users"], t["user_roles"], t["roles"], profile)
    written = commit_snapshots(spark, run_dir(spark, job), {
        "users": applied.users, "user_roles": applied.user_roles, "results": applied.results,
        "touched": applied.touched})
    return written


def create_users(spark, data_dir):
    res = _apply(spark, data_dir, "create_users", ["create_user"])["results"]
    return res.select("seq", "user_id", "role_id",
                      F.when(F.col("ok"), F.lit(changes.SUCCESS)).alias("message"), "error")


def create_users_edu(spark, data_dir):
    res = _apply(spark, data_dir, "create_users_edu", ["create_user"], changes.TUTORING)["results"]
    return res.select("seq", "user_id", "role_id",
                      F.when(F.col("ok"), F.lit(changes.SUCCESS)).alias("mensaje"), "error")


def patch_users(spark, data_dir):
    res = _apply(spark, data_dir, "patch_users", ["update_user"])["results"]
    return res.select("seq", "matched", F.when(F.col("ok"), F.lit(changes.UPDATED)).alias("mensaje"), "error")


def update_users_by_email(spark, data_dir):
    res = _apply(spark, data_dir, "update_users_by_email", ["update_by_email"])["results"]
    return res.select("seq", "users_matched", "ok")


def set_users_active(spark, data_dir):
    written = _apply(spark, data_dir, "set_users_active", ["activate", "deactivate"])
    return (written["touched"].join(written["users"].select(F.col("id").alias("uid"), "updated_at"), "uid")
            .select(F.col("uid").alias("user_id"), "is_active", "updated_at", "last_seq"))


def grant_roles(spark, data_dir):
    res = _apply(spark, data_dir, "grant_roles", ["grant_role"])["results"]
    return res.select("seq", "users_matched", F.col("grant_role_id").alias("role_id"), "granted", "ok")


def revoke_roles(spark, data_dir):
    res = _apply(spark, data_dir, "revoke_roles", ["revoke_role"])["results"]
    return res.select("seq", "removed")


def apply_account_requests(spark, data_dir):
    res = _apply(spark, data_dir, "apply_account_requests", None)["results"]
    return res.select("seq", "request_type", "ok", "user_id")


# ---- imports -----------------------------------------------------------------------------------

def _insert_users(spark, data_dir, job, rules):
    t = _t(spark, data_dir, "staged_imports", "users", "user_roles", "roles")
    staged = t["staged_imports"].where(F.col("target") == "users")
    written = imports.insert_users(staged, t["users"], t["user_roles"], t["roles"], rules)
    return commit_snapshots(spark, run_dir(spark, job), written)["results"]


def import_users(spark, data_dir):
    """Staged users inserted under the tutoring rules."""
    return _insert_users(spark, data_dir, "import_users", imports.TUTORING).drop("faulty")


def insert_users(spark, data_dir):
    """Staged users inserted under the store's rules, with the rows that make a batch fail."""
    return _insert_users(spark, data_dir, "insert_users", imports.STORE)


def merge_duplicate_accounts(spark, data_dir):
    """One row per account merged into an older one; all tables that change are written together."""
    t = _t(spark, data_dir, "users", "user_roles", "addresses", "shop_orders")
    written = account_merges.merge_duplicate_accounts(t["users"], t["user_roles"], t["addresses"], t["shop_orders"],
                                                      parsed_carts(spark, data_dir))
    return commit_snapshots(spark, run_dir(spark, "merge_duplicate_accounts"), written)["merged"]


def build_loadable_store(spark, data_dir):
    """How many rows of each table load together; they and the quarantined others are written."""
    tables = read_tables(spark, data_dir, *[name for name in loadable.LOAD_ORDER if name != "shop_orders"])
    tables["shop_orders"] = whole_current_orders(spark, data_dir)
    return loadable.build_loadable_store(tables, run_dir(spark, "build_loadable_store"))


def sync_catalog_feed(spark, data_dir):
    """The products table after merging the suppliers' feed; refused feed rows are written next to it."""
    t = _t(spark, data_dir, "staged_imports", "products", "categories", "brands")
    feed = t["staged_imports"].where(F.col("target") == "products").select("row_id", "received_at", "slug", *imports.MERGED)
    base = run_dir(spark, "sync_catalog_feed")
    checked = quality.write_validated(imports.check_products(feed, t["categories"], t["brands"]), f"{base}/feed")
    merged = imports.merge_products(t["products"], checked.where(F.col("state") == "valid"))
    return commit_snapshots(spark, f"{base}/snapshot", {"products": merged})["products"]


# ---- deletes ----------------------------------------------------------------------------------

def check_delete_restrict(spark, data_dir):
    t = _t(spark, data_dir, "products", "product_variants", "order_items")
    return deletes.check_delete_restrict(t["products"], t["product_variants"], t["order_items"])


def delete_products_cascade(spark, data_dir):
    t = _t(spark, data_dir, "products", "product_variants", "inventory", "order_items")
    out = deletes.delete_products_cascade(t["products"], t["product_variants"], t["inventory"], t["order_items"])
    return commit_snapshots(spark, run_dir(spark, "delete_products_cascade"), out)["outcome"]


def delete_orders_cascade(spark, data_dir):
    out = deletes.delete_orders_cascade(current_orders(spark, data_dir), read_table(spark, data_dir, "order_items"))
    return commit_snapshots(spark, run_dir(spark, "delete_orders_cascade"), out)["outcome"]


def delete_users_cascade(spark, data_dir):
    t = _t(spark, data_dir, "users", "user_roles")
    out = deletes.delete_users_cascade(t["users"], t["user_roles"])
    return commit_snapshots(spark, run_dir(spark, "delete_users_cascade"), out)["outcome"]


# ---- publishing and layout ----------------------------------------------------------------------

PUBLISHED = ("roles", "users", "user_roles", "categories", "brands", "products", "product_variants", "inventory",
             "shop_orders", "order_items")


def publish_tables_and_views(spark, data_dir, database: str = "vitrina_store"):
    paths = {name: table_path(data_dir, name) for name in PUBLISHED}
    return publishing.publish(spark, paths, f"{shared_dir(spark)}/vitrina/warehouse/{database}.db", database)


def write_indexed_layout(spark, data_dir):
    base = run_dir(spark, "write_indexed_layout")
    tables = read_tables(spark, data_dir, "products", "product_variants", "order_items", "users", "user_roles")
    tables["shop_orders"] = whole_current_orders(spark, data_dir)
    counts = []
    for name, (partition, *sort) in publishing.INDEXED_LAYOUT.items():
        path = f"{base}/{name}"
        publishing.write_clustered(tables[name], path, partition, *sort)
        back = spark.read.schema(tables[name].schema).parquet(path)
        counts.append(back.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows_written")))
    return reduce(lambda a, b: a.unionByName(b), counts)


def seed_roles_if_absent(spark, data_dir):
    """Roles after the guarded seed; a new roles snapshot is written only when rows were added."""
    roles = read_table(spark, data_dir, "roles")
    added = publishing.seed_roles_if_absent(roles)
    if added.isEmpty():
        return roles.select("id", "name", "description", "created_at")
    path = f"{run_dir(spark, 'seed_roles_if_absent')}/roles"
    roles.select("id", "name", "description", "created_at").unionByName(added).write.parquet(path)
    return spark.read.parquet(path)


# ---- order lines, sketches, payments, addresses -----------------------------------------------

def enrich_order_lines(spark, data_dir):
    """Widened lines written partitioned by the order's UTC creation month, read back."""
    path = f"{run_dir(spark, 'enrich_order_lines')}/lines"
    wide = enrich_order_lines_frame(spark, data_dir)
    month = F.date_format(F.to_utc_timestamp("order_created_at", spark.conf.get("spark.sql.session.timeZone")),
                          "yyyy-MM")
    wide.withColumn("order_month", month).write.partitionBy("order_month").parquet(path)
    return spark.read.parquet(path).drop("order_month")


def approx_distinct_buyers_by_variant(spark, data_dir):
    return sketches.approx_distinct_buyers_by_variant(read_table(spark, data_dir, "order_items"),
                                                      current_orders(spark, data_dir))


def approx_order_total_quantiles(spark, data_dir):
    return sketches.approx_order_total_quantiles(current_orders(spark, data_dir))


def heavy_hitter_variants(spark, data_dir):
    return sketches.heavy_hitter_variants(read_table(spark, data_dir, "order_items"))


def reconcile_payments(spark, data_dir):
    t = _t(spark, data_dir, "payments", "order_items")
    return payments.reconcile_payments(current_orders(spark, data_dir), t["payments"], t["order_items"])


def default_address_per_user(spark, data_dir):
    t = _t(spark, data_dir, "users", "addresses")
    return addresses.default_address_per_user(t["users"], t["addresses"])


# ---- models -----------------------------------------------------------------------------------

def classify_product_category(spark, data_dir):
    t = _t(spark, data_dir, "products", "categories")
    return models.classify_product_category(t["products"], t["categories"])


def cancellation_risk_scores(spark, data_dir):
    t = _t(spark, data_dir, "shop_orders", "order_items", "users")
    feats = models.order_features(current_orders(spark, data_dir), t["shop_orders"], t["order_items"], t["users"])
    scores, _ = models.cancellation_risk_scores(feats)
    return scores


def forecast_variant_demand(spark, data_dir):
    t = _t(spark, data_dir, "order_items", "shop_orders", "inventory")
    return models.forecast_variant_demand(t["order_items"], t["shop_orders"], t["inventory"])


def coupon_discounted_totals(spark, data_dir):
    t = _t(spark, data_dir, "order_items", "discounts")
    return coupons.coupon_discounted_totals(current_orders(spark, data_dir), t["order_items"], t["discounts"])
