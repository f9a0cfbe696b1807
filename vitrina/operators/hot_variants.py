"""Admitting the lines of a variant that is ordered too often for one task.

Whether a line is accepted depends on the stock that the lines before it have left.  Most stretches of
lines need no replay, though: if their highest running demand fits the stock, all are accepted, and if
even the smallest quantity exceeds it, none is.  Lines are cut into ranges, a walk over the few range
summaries settles these stretches, and only ranges in which some lines fit and others don't are
replayed line by line, each by a task of its own.  Where returned goods keep raising a low stock, every
range is of that kind; after a few of them the rest of the variant is replayed in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scans import range_bounds, range_index
from ..session import cut_lineage

ADMITTED = ["event_id", "order_id", "variant_id", "quantity", "accepted", "stock_before", "stock_after"]
ALL, NONE, SOME = "all", "none", "some"
# Ranges of a variant that are replayed one by one before all that are left are replayed together.
ROUNDS = 3


def walk(ranges: list, stock: int) -> Iterator[tuple[int, int, str]]:
    """``(number, stock at its start, which lines fit)`` of each range up to the first that needs a replay.

    A range has the ``total`` and the ``peak`` of its running demand and its ``least`` quantity other
    than 0, which is None if there is no other; lines for nothing change no stock.
    """
    for r in ranges:
        fit = ALL if r["peak"] <= stock else NONE if r["least"] is None or r["least"] > stock else SOME
        yield r["number"], stock, fit
        if fit == SOME:
            return
        stock -= r["total"] if fit == ALL else 0


def _walk_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [(v, *step) for v, ranges, next_range, stock in zip(frame["variant_id"], frame["ranges"], frame["next"], frame["stock"])
                for step in walk([r for r in ranges if r["number"] >= next_range], int(stock))]
        yield pd.DataFrame(rows, columns=["variant_id", "number", "start", "fit"])


def admit_in_ranges(events: DataFrame, replay, ranges: int) -> DataFrame:
    """Every line event with its outcome; ``replay`` decides the lines of one range per variant.

    Each round replays one range per variant, the last one all that are left.
    """
    bounds = range_bounds(events, "event_id", ranges)
    so_far = Window.partitionBy("variant_id", "number").orderBy("event_id").rowsBetween(Window.unboundedPreceding, 0)
    lines = cut_lineage(events.withColumn("number", range_index("event_id", bounds)).withColumn("demand", F.sum("quantity").over(so_far)))
    summaries = lines.groupBy("variant_id", "number").agg(
        F.sum("quantity").alias("total"), F.max("demand").alias("peak"), F.min(F.when(F.col("quantity") != 0, F.col("quantity"))).alias("least"))
    # At most ``ranges`` summaries for each variant.
    paths = cut_lineage(summaries.groupBy("variant_id").agg(
        F.sort_array(F.collect_list(F.struct("number", "total", "peak", "least"))).alias("ranges")))
    state = events.groupBy("variant_id").agg(F.lit(0).alias("next"), F.first("stock0").alias("stock"))
    settled, replayed = [], []
    for left_over in [False] * ROUNDS + [True]:
        steps = cut_lineage(paths.join(state, "variant_id").mapInPandas(
            _walk_all, "variant_id long, number int, start long, fit string"))
        settled.append(steps.where(F.col("fit") != SOME))
        unclear = steps.where(F.col("fit") == SOME)
        if unclear.isEmpty():
            break
        begun = unclear.select("variant_id", F.col("number").alias("begun"), F.col("start").alias("stock0"))
        mixed = (lines.drop("stock0").join(F.broadcast(begun), "variant_id")
                 .where(F.col("number") >= F.col("begun") if left_over else F.col("number") == F.col("begun")))
        outcome = cut_lineage(replay(mixed).select(*ADMITTED))
        replayed.append(outcome)
        left = outcome.groupBy("variant_id").agg(F.max_by("stock_after", "event_id").alias("stock"))
        state = cut_lineage(unclear.join(left, "variant_id").select("variant_id", (F.col("number") + 1).alias("next"), "stock"))

    steps = reduce(DataFrame.unionByName, settled)
    accepted = (F.col("fit") == ALL) | (F.col("quantity") == 0) & (F.col("start") >= 0)
    before = F.when(F.col("fit") == ALL, F.col("start") - F.col("demand") + F.col("quantity")).otherwise(F.col("start"))
    whole = (lines.join(steps, ["variant_id", "number"]).withColumn("accepted", accepted).withColumn("stock_before", before)
             .withColumn("stock_after", F.col("stock_before") - F.when(F.col("accepted"), F.col("quantity")).otherwise(0)))
    return reduce(DataFrame.unionByName, [whole.select(*ADMITTED), *replayed])
