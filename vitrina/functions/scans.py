"""Running totals that stay parallel when one key holds a large share of the rows.

A plain ``sum(...).over(Window.partitionBy(key).orderBy(order))`` sends every row of a
key to one task.  ``running_total`` cuts each key's sequence into ranges of the order
column, sums each range, turns range sums into offsets on that small table, and adds
the offset to a running sum taken within each (key, range).  A hot key is then spread
over as many tasks as it has ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def range_bounds(df: DataFrame, order: str, ranges: int) -> list:
    """Approximate quantiles of ``order``: at most ``ranges - 1`` cut points, sorted."""
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.approxQuantile(order, probs, 0.001)
    return sorted(set(c for c in cuts if c is not None))


def range_index(order: str, bounds: list):
    """The range an order value falls in: how many cut points lie at or below it."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b <= F.col(order)))


def running_total(df: DataFrame, key: str, order: str, value: str, out: str,
                  ranges: int = 64) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``key`` up to this ``order``.

    ``order`` must be unique within a key.  Exact; the range cut points only decide
    how the work is split.
    """
    bounds = range_bounds(df, order, ranges)
    part = df.withColumn("_range", range_index(order, bounds))
    totals = part.groupBy(key, "_range").agg(F.sum(value).alias("_range_sum"))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_range", F.coalesce(F.sum("_range_sum").over(before), F.lit(0))
                            .alias("_offset"))
    within = Window.partitionBy(key, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (part.withColumn("_within", F.sum(value).over(within))
            .join(offsets, [key, "_range"], "left")
            .withColumn(out, F.col("_offset") + F.col("_within"))
            .drop("_range", "_within", "_offset"))
