"""Payments reconciled against order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import ci_key, status_key
from .orders import line_amount

MONEY = "decimal(38,2)"


def reconcile_payments(current: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """Per order: what was owed, what was paid and returned, and a ``finding`` in one word.

    An order owes its total once it is paid, shipped or completed, and nothing before that or after
    a cancellation.  Only successful payments count as paid; a refunded one has been returned.
    Findings: ``settled``, ``unpaid``, ``underpaid``, ``overpaid``, ``not_refunded`` (money kept for a
    cancelled order), ``paid_early`` (money for an order still pending) and ``unknown_order``
    (payments for an order that does not exist, which has no total).
    """
    zero = F.lit(0).cast(MONEY)

    def amount(status):
        return F.coalesce(F.sum(F.when(ci_key("status") == status, F.col("amount"))), zero).cast(MONEY)

    paid = payments.groupBy("order_id").agg(
        amount("success").alias("paid_amount"), amount("refunded").alias("refunded_amount"),
        amount("pending").alias("pending_amount"), F.count(F.lit(1)).alias("payments"))
    lines = items.groupBy("order_id").agg(F.sum(line_amount()).cast(MONEY).alias("lines_total"))
    owing = status_key("status").isin("paid", "shipped", "completed")
    orders = (current.select("order_id", "status", "total", F.when(owing, F.col("total")).otherwise(zero).cast(MONEY).alias("owed"))
              .join(lines, "order_id", "left").join(paid, "order_id", "full"))
    paid_amount = F.coalesce("paid_amount", zero)
    finding = (F.when(F.col("owed").isNull(), "unknown_order")
               .when(paid_amount == F.col("owed"), "settled")
               .when(status_key("status") == "cancelled", "not_refunded")
               .when(F.col("owed") == 0, "paid_early")
               .when(paid_amount == 0, "unpaid")
               .when(paid_amount < F.col("owed"), "underpaid").otherwise("overpaid"))
    return orders.select(
        "order_id", "status", "total", "lines_total", paid_amount.alias("paid_amount"),
        F.coalesce("refunded_amount", zero).alias("refunded_amount"), F.coalesce("pending_amount", zero).alias("pending_amount"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        (F.col("owed") - paid_amount).cast(MONEY).alias("outstanding"), finding.alias("finding"))
