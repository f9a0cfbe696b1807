"""Coupon eligibility and discounted totals for orders that carry a discount code.

A discount (code, discount_type, value, expiry_date, is_active, min_order_total,
max_uses) applies to an order when its code matches ignoring case and trailing
spaces (of several such codes the lowest id counts), the discount is active, the order was created before the expiry, the order's
line subtotal reaches the minimum, and fewer than ``max_uses`` earlier orders (by
order id) already used it.  A percentage takes that share of the subtotal; a fixed
amount takes at most the subtotal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import ci_key
from ..functions.scans import running_total
from .orders import line_amount


def coupon_discounted_totals(current: DataFrame, items: DataFrame, discounts: DataFrame) -> DataFrame:
    lines = items.groupBy("order_id").agg(F.sum(line_amount()).cast("decimal(38,2)").alias("subtotal"))
    terms = ["discount_type", "value", "expiry_date", "is_active", "min_order_total", "max_uses"]
    d = (discounts.groupBy(ci_key("code").alias("_code")).agg(F.min_by(F.struct(*terms), "id").alias("_d"))
         .select("_code", "_d.*"))
    orders = (current.where(F.col("discount_code").isNotNull())
              .select("order_id", "discount_code", "total", "created_at", ci_key("discount_code").alias("_code"))
              .join(lines, "order_id", "left").join(d, "_code", "left"))
    zero = F.lit(0).cast("decimal(38,2)")
    sub = F.coalesce("subtotal", zero)
    reason = F.coalesce(
        F.when(F.col("discount_type").isNull(), F.lit("unknown_code")),
        F.when(~F.coalesce("is_active", F.lit(True)), F.lit("inactive")),
        F.when(F.col("expiry_date").isNotNull() & (F.col("created_at") > F.col("expiry_date")), F.lit("expired")),
        F.when(sub < F.coalesce("min_order_total", zero), F.lit("below_minimum")))
    candidates = orders.withColumn("reason", reason)
    # Uses are counted in order-id order per code; the running count stays parallel on a hot code.
    counted = running_total(candidates.where(F.col("reason").isNull()).withColumn("_one", F.lit(1)),
                            "_code", "order_id", "_one", "_use")
    used = counted.select("order_id", "_use")
    out = candidates.join(used, "order_id", "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("max_uses").isNotNull() & (F.col("_use") > F.col("max_uses")),
                                              F.lit("max_uses_reached"))))
    eligible = F.col("reason").isNull()
    # A share of the subtotal is rounded up to whole cents, in the customer's favour.
    share = (F.ceil(sub * F.col("value")) / F.lit(100)).cast("decimal(38,2)")
    amount = F.when(ci_key("discount_type") == "percentage", share).otherwise(F.least(F.col("value").cast("decimal(38,2)"), sub))
    discount = F.when(eligible, amount).otherwise(zero)
    return out.select("order_id", "discount_code", sub.alias("lines_subtotal"), eligible.alias("eligible"),
                      "reason", discount.alias("discount_amount"),
                      (sub - discount).cast("decimal(38,2)").alias("discounted_total"),
                      F.col("total").alias("stored_total"),
                      (F.col("total") == (sub - discount)).alias("matches_stored"))
