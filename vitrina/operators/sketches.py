"""Approximate summaries: distinct buyers per variant, total quantiles, heavy-hitter variants.

Each one is a mergeable aggregate, so it is computed partially on every task and only
small sketches cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_buyers_by_variant(items: DataFrame, current: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimate of distinct buyers per variant.

    The sketch keeps exact lists while a variant has few buyers and switches to 2^lg_k
    registers (about 0.8% relative error at lg_k 14) as it grows; sketches merge across
    tasks, so no variant's buyers are gathered in one place.  Lines are first reduced
    to distinct (order, variant) pairs, then joined to their order's current buyer.
    """
    pairs = items.select("order_id", "variant_id").distinct()
    buyers = current.select("order_id", "user_id")
    return (pairs.join(buyers, "order_id")
            .groupBy("variant_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint").alias("buyers")))


QUANTILES = (0.5, 0.9, 0.99)


def approx_order_total_quantiles(current: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of current order totals; each value is an actual total whose
    rank is within 1/``accuracy`` of the requested quantile."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = current.agg(F.percentile_approx("total", qs, accuracy).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(qs, F.col("_i") + 1).cast("double").alias("q"), F.col("value").cast("decimal(10,2)"))


def heavy_hitter_variants(items: DataFrame, support: float = 0.01) -> DataFrame:
    """Variants in at least ``support`` of all order lines, with exact line counts.

    Counting per variant is a partial aggregation, as cheap as any sketch and exact;
    the line total is one scalar read from the same aggregation.
    """
    per_variant = items.groupBy("variant_id").agg(F.count(F.lit(1)).alias("lines"))
    total = items.count()
    if total == 0:
        return per_variant.where(F.lit(False)).withColumn("share", F.lit(0.0))
    return (per_variant.where(F.col("lines") >= F.lit(support * total))
            .withColumn("share", (F.col("lines") / F.lit(float(total))).cast("double")))
