"""The order change feed: folding it into current orders, and reports over orders.

``shop_orders`` holds one row per stored version of an order; ``change_id`` orders the
feed.  Rows sharing a ``change_id`` are redelivered copies and count once.  The current
version of an order is the one with the highest ``change_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import status_key, utc_date

ORDER_COLUMNS = ["order_id", "user_id", "shipping_address_json", "tracking_number",
                 "shipping_carrier", "discount_code", "total", "status", "payment_method",
                 "created_at", "updated_at"]
CURRENT_COLUMNS = ORDER_COLUMNS + ["versions", "last_change_id"]


def merge_order_changes(changes: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Fold a slice of the change feed into the current orders table (an upsert).

    Rows at or below an order's ``last_change_id`` in ``current`` were applied already
    and change nothing, so a slice may be re-applied safely.  The fold is one partial
    aggregation per order; the previous table joins on ``order_id`` only when given.
    Each column is picked by itself, so a caller that needs few columns reads and shuffles few.
    """
    rows = changes.select("change_id", *ORDER_COLUMNS)
    if current is not None:
        applied = current.select("order_id", F.col("last_change_id").alias("_applied"))
        rows = (rows.join(applied, "order_id", "left")
                .where(F.col("_applied").isNull() | (F.col("change_id") > F.col("_applied")))
                .drop("_applied"))
    body = [c for c in ORDER_COLUMNS if c != "order_id"]
    folded = (rows.groupBy("order_id")
              .agg(*[F.max_by(c, "change_id").alias(c) for c in body],
                   F.count_distinct("change_id").alias("versions"),
                   F.max("change_id").alias("last_change_id")))
    if current is None:
        return folded
    new = folded.select("order_id", F.struct(*body, "versions", "last_change_id").alias("_n"))
    old = current.select("order_id", F.struct(*body, "versions", "last_change_id").alias("_o"))
    both = old.join(new, "order_id", "full")
    pick = F.when(F.col("_n").isNotNull(), F.col("_n")).otherwise(F.col("_o"))
    out = [F.col("order_id")] + [pick[c].alias(c) for c in body]
    versions = (F.coalesce(F.col("_o.versions"), F.lit(0))
                + F.coalesce(F.col("_n.versions"), F.lit(0))).cast("bigint")
    return both.select(*out, versions.alias("versions"),
                       F.greatest(F.col("_o.last_change_id"), F.col("_n.last_change_id"))
                       .alias("last_change_id"))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The feed with redelivered copies removed (copies agree on every column)."""
    return changes.dropDuplicates(["change_id"])


def order_status_counts(current: DataFrame) -> DataFrame:
    return (current.groupBy(status_key("status").alias("status"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total").cast("decimal(20,2)").alias("total_amount")))


def daily_order_revenue(current: DataFrame) -> DataFrame:
    return (current.groupBy(utc_date("created_at").alias("day"), status_key("status").alias("status"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total").cast("decimal(20,2)").alias("total_amount")))


def customer_order_summary(current: DataFrame) -> DataFrame:
    cancelled = status_key("status") == "cancelled"
    return (current.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(cancelled, 1)).alias("cancelled_orders"),
                 F.sum("total").cast("decimal(20,2)").alias("total_amount"),
                 F.min("created_at").alias("first_order_at"),
                 F.max("created_at").alias("last_order_at")))


def line_amount(quantity="quantity", unit_price="unit_price"):
    """Exact line value ``quantity × unit_price``; NULL when the price is NULL."""
    return (F.col(quantity).cast("decimal(10,0)") * F.col(unit_price)).cast("decimal(21,2)")


def reconcile_order_totals(current: DataFrame, items: DataFrame) -> DataFrame:
    """Stored total against the exact sum of the order's lines (aggregated before the join)."""
    per_order = (items.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("line_count"),
                      F.sum(line_amount()).cast("decimal(38,2)").alias("lines_total")))
    return (current.select("order_id", "total").join(per_order, "order_id", "left")
            .select("order_id", "total",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    "lines_total",
                    (F.col("total") - F.col("lines_total")).cast("decimal(38,2)").alias("difference")))


def late_order_changes(changes: DataFrame) -> DataFrame:
    """Versions stamped earlier than the version before them in ``change_id`` order."""
    w = Window.partitionBy("order_id").orderBy("change_id")
    prev = F.lag("updated_at").over(w)
    return (distinct_changes(changes).select("change_id", "order_id", "updated_at")
            .withColumn("previous_updated_at", prev)
            .where(F.col("updated_at") < F.col("previous_updated_at"))
            .withColumn("lag_seconds",
                        F.floor((F.unix_micros("previous_updated_at") - F.unix_micros("updated_at"))
                                / F.lit(1_000_000)).cast("bigint")))


def daily_order_backlog(changes: DataFrame) -> DataFrame:
    """Orders and their value standing in each status at the end of every UTC day with a change.

    A version stands from the day of its update until the day a later version is dated on or before.
    Each version is counted once where it starts and once where it ends; the running sums of these
    few counts give the days between.  Only the calendar of days passes through one task.
    """
    later = Window.partitionBy("order_id").orderBy(F.col("change_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    versions = (distinct_changes(changes)
                .select("order_id", "change_id", "total", status_key("status").alias("status"), utc_date("updated_at").alias("day"))
                .withColumn("until", F.min("day").over(later)))
    moves = (versions.where(F.col("until").isNull() | (F.col("until") > F.col("day")))
             .select("status", F.explode(F.array(
                 F.struct("day", F.lit(1).alias("n"), F.col("total").cast("decimal(38,2)").alias("amount")),
                 F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"), (-F.col("total")).cast("decimal(38,2)").alias("amount")))))
             .select("status", "col.*").where(F.col("day").isNotNull())
             .groupBy("status", "day").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    every_day = Window.orderBy("day")
    days = (changes.select(utc_date("updated_at").alias("day")).where(F.col("day").isNotNull()).distinct()
            .select("day", F.row_number().over(every_day).alias("number"),
                    F.count(F.lit(1)).over(every_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).cast("int").alias("last")))
    so_far = Window.partitionBy("status").orderBy("number")
    standing = (moves.join(days, "day")
                .select("status", "number", F.sum("n").over(so_far).alias("orders"),
                        F.sum("amount").over(so_far).cast("decimal(38,2)").alias("total_amount"),
                        F.coalesce(F.lead("number").over(so_far) - 1, "last").alias("to")))
    return (standing.where(F.col("orders") > 0)
            .select("status", "orders", "total_amount", F.explode(F.sequence("number", "to")).alias("number"))
            .join(days, "number").select("day", "status", "orders", "total_amount"))


def products_bought_together(items: DataFrame, variants: DataFrame) -> DataFrame:
    """How often each two products share an order, and how far that exceeds chance (``lift``)."""
    contents = (items.select("order_id", "variant_id")
                .join(variants.select(F.col("id").alias("variant_id"), "product_id"), "variant_id")
                .where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct())
    orders = contents.select("order_id").distinct().count()
    alone = contents.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    first, second = (contents.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = (first.join(second, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    for side in ("a", "b"):
        pairs = pairs.join(alone.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                           f"product_{side}")
    together, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        (together * F.lit(float(orders)) / (a * b)).alias("lift"))


def monthly_customer_retention(current: DataFrame) -> DataFrame:
    """Per month of first order and later month: how many of those customers ordered again."""
    month = F.trunc(utc_date("created_at"), "month")
    active = current.select("user_id", month.alias("month")).distinct()
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (cohorts.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
              .withColumn("cohort_size", F.max("customers").over(Window.partitionBy("cohort_month"))))
    return counts.select("cohort_month", "months_since", "customers", "cohort_size",
                         (F.col("customers") / F.col("cohort_size")).alias("retention"))


FULFILMENT_STATUSES = ["paid", "shipped", "completed", "cancelled"]


def order_fulfilment_times(changes: DataFrame) -> DataFrame:
    """First time each order reached each status, by ``change_id`` order."""
    st = status_key("status")

    def first(cond, col):
        return F.min(F.when(cond, F.struct(F.col("change_id"), F.col(col))))[col]

    aggs = [first(F.lit(True), "created_at").alias("created_at")]
    aggs += [first(st == s, "updated_at").alias(f"first_{s}_at") for s in FULFILMENT_STATUSES]
    return changes.groupBy("order_id").agg(*aggs)


def sales_by_category(items: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and value per product category.

    Lines are first reduced to one row per variant (map-side partial aggregation), so
    the joins to variants and products see one row per variant, not per line.
    """
    per_variant = (items.groupBy("variant_id")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.sum("quantity").alias("units"),
                        F.sum(line_amount()).cast("decimal(38,2)").alias("amount")))
    v = variants.select(F.col("id").alias("variant_id"), "product_id")
    p = products.select(F.col("id").alias("product_id"), "category_id")
    return (per_variant.join(v, "variant_id", "left").join(p, "product_id", "left")
            .groupBy("category_id")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("amount").cast("decimal(38,2)").alias("amount")))


def top_variants_by_units(items: DataFrame, n: int = 20) -> DataFrame:
    per_variant = (items.groupBy("variant_id")
                   .agg(F.sum("quantity").cast("bigint").alias("units"),
                        F.count(F.lit(1)).alias("lines")))
    top = per_variant.orderBy(F.col("units").desc(), F.col("variant_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("units").desc(), F.col("variant_id").asc()))
    return top.select(rank.alias("rank"), "variant_id", "units", "lines")


def enrich_order_lines(items, variants, products, categories, brands, current) -> DataFrame:
    """Every line widened with its variant, product, category, brand and order state."""
    v = variants.select(F.col("id").alias("variant_id"), "sku", "color_id", "size_id",
                        F.col("product_id").alias("_pid"))
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                        "category_id", "brand_id")
    c = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    b = brands.select(F.col("id").alias("brand_id"), F.col("name").alias("brand"))
    o = current.select("order_id", "user_id", "status", F.col("created_at").alias("order_created_at"))
    lines = items.select("id", "order_id", "variant_id", "quantity", "unit_price",
                         line_amount().alias("line_amount"))
    p_full = p.join(c, "category_id", "left").join(b, "brand_id", "left")
    return (lines.join(v, "variant_id", "left")
            .join(p_full, F.col("_pid") == F.col("product_id"), "left")
            .join(o, "order_id", "left")
            .select("id", "order_id", "variant_id", "quantity", "unit_price", "line_amount", "sku",
                    "color_id", "size_id", "product_id", "product_name", "category_id", "category",
                    "brand_id", "brand", "user_id", "status", "order_created_at"))


def sample_orders_by_status(current: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of current orders, stratum by stratum.

    Each order is kept when a hash of (seed, order_id) falls below ``fraction``; unlike
    ``rand(seed)`` the decision does not depend on how the rows are partitioned, so the
    same seed gives the same sample on any cluster.  Every stratum gets the same rate.
    """
    buckets = 1 << 20
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(buckets))
    return (current.where(u < F.lit(int(round(fraction * buckets))))
            .select("order_id", "user_id", "status", "total", "created_at"))


# ---- SQL statements of the same results, used to test the DataFrame jobs ----------------

CURRENT_ORDERS_SQL = """
SELECT * EXCLUDE (change_id, rn), versions, change_id AS last_change_id FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) AS rn,
         count(DISTINCT change_id) OVER (PARTITION BY order_id) AS versions
  FROM shop_orders) WHERE rn = 1
"""

ORDER_STATUS_COUNTS_SQL = f"""
SELECT lower(trim(status)) AS status, count(*) AS orders, CAST(sum(total) AS DECIMAL(20,2)) AS total_amount
FROM ({CURRENT_ORDERS_SQL}) GROUP BY 1
"""

DAILY_ORDER_REVENUE_SQL = f"""
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, lower(trim(status)) AS status,
       count(*) AS orders, CAST(sum(total) AS DECIMAL(20,2)) AS total_amount
FROM ({CURRENT_ORDERS_SQL}) GROUP BY 1, 2
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS orders,
       count(*) FILTER (WHERE lower(trim(status)) = 'cancelled') AS cancelled_orders,
       CAST(sum(total) AS DECIMAL(20,2)) AS total_amount,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM ({CURRENT_ORDERS_SQL}) GROUP BY user_id
"""

RECONCILE_ORDER_TOTALS_SQL = f"""
SELECT o.order_id, o.total, count(i.id) AS line_count,
       CAST(sum(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS lines_total,
       CAST(o.total - sum(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS difference
FROM ({CURRENT_ORDERS_SQL}) o LEFT JOIN order_items i ON i.order_id = o.order_id
GROUP BY o.order_id, o.total
"""

LATE_ORDER_CHANGES_SQL = """
SELECT change_id, order_id, updated_at, prev AS previous_updated_at,
       CAST(floor((epoch_us(prev) - epoch_us(updated_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT *, lag(updated_at) OVER (PARTITION BY order_id ORDER BY change_id) AS prev
      FROM (SELECT DISTINCT * FROM shop_orders))
WHERE updated_at < prev
"""

ORDER_FULFILMENT_TIMES_SQL = """
SELECT order_id, arg_min(created_at, change_id) AS created_at,
       arg_min(updated_at, change_id) FILTER (WHERE lower(trim(status)) = 'paid') AS first_paid_at,
       arg_min(updated_at, change_id) FILTER (WHERE lower(trim(status)) = 'shipped') AS first_shipped_at,
       arg_min(updated_at, change_id) FILTER (WHERE lower(trim(status)) = 'completed') AS first_completed_at,
       arg_min(updated_at, change_id) FILTER (WHERE lower(trim(status)) = 'cancelled') AS first_cancelled_at
FROM shop_orders GROUP BY order_id
"""

SALES_BY_CATEGORY_SQL = """
SELECT p.category_id, count(*) AS lines, sum(i.quantity) AS units,
       CAST(sum(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS amount
FROM order_items i LEFT JOIN product_variants v ON v.id = i.variant_id
LEFT JOIN products p ON p.id = v.product_id
GROUP BY p.category_id
"""

TOP_VARIANTS_BY_UNITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY units DESC, variant_id) AS INTEGER) AS rank, * FROM (
  SELECT variant_id, sum(quantity) AS units, count(*) AS lines FROM order_items GROUP BY variant_id
  ORDER BY units DESC, variant_id LIMIT 20)
"""

ENRICH_ORDER_LINES_SQL = f"""
SELECT i.id, i.order_id, i.variant_id, i.quantity, i.unit_price,
       CAST(i.quantity * i.unit_price AS DECIMAL(21,2)) AS line_amount,
       v.sku, v.color_id, v.size_id, p.id AS product_id, p.name AS product_name, p.category_id,
       c.name AS category, p.brand_id, b.name AS brand, o.user_id, o.status,
       o.created_at AS order_created_at
FROM order_items i
LEFT JOIN product_variants v ON v.id = i.variant_id
LEFT JOIN products p ON p.id = v.product_id
LEFT JOIN categories c ON c.id = p.category_id
LEFT JOIN brands b ON b.id = p.brand_id
LEFT JOIN ({CURRENT_ORDERS_SQL}) o ON o.order_id = i.order_id
"""
