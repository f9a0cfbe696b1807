"""Stock: checking order lines against inventory, cancellations, restocks and the ledger.

Rules kept from the store's triggers:

* a line is refused only when its variant has stock and the stock is below the
  quantity; without an inventory row every line is accepted and nothing is counted;
* each line sees the effect of the lines before it (``order_items.id`` order);
* a cancellation is a move into ``cancelled`` from a different, non-NULL status; it
  gives back, per variant, the quantity of one line of the order only.

Admission is a sequential fold per variant.  It runs as a sorted, streamed scan per
partition (``mapInPandas`` over Arrow batches), so memory stays bounded however many
lines a variant has; variants run in parallel.  The lines of a variant with very many of them
are cut into ranges that are admitted by several tasks (``hot_variants``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField, StructType)

from ..functions.keys import status_key
from ..functions.scans import running_total
from ..session import cut_lineage
from .catalog import chosen_inventory
from .hot_variants import admit_in_ranges
from .orders import distinct_changes

NOW_UTC = "2026-01-01 00:00:00"
# Lines of one variant that a single task replays without holding up the others.
HOT_LINES = 1_000_000


def starting_stock(inventory: DataFrame) -> DataFrame:
    """(variant_id, stock0, reorder_point, last_stock_update) from the chosen inventory row."""
    return chosen_inventory(inventory).withColumnRenamed("stock", "stock0")


# ---- one statement for the whole batch ----------------------------------------------------

def check_stock_batch(items: DataFrame, inventory: DataFrame, ranges: int = 64) -> DataFrame:
    """Each variant's first line whose running demand exceeds its stock (any row fails the batch)."""
    stock = starting_stock(inventory).select("variant_id", F.col("stock0").alias("stock"))
    lines = items.select("id", "variant_id", F.col("quantity").cast("bigint").alias("quantity"))
    demanded = running_total(lines.join(stock.select("variant_id"), "variant_id", "left_semi"),
                             "variant_id", "id", "quantity", "demanded", ranges)
    failing = demanded.join(stock, "variant_id").where(F.col("stock") < F.col("demanded"))
    return (failing.groupBy("variant_id")
            .agg(F.min_by(F.struct("id", "stock", "demanded"), F.col("id")).alias("_f"))
            .select("variant_id", F.col("_f.id").alias("line_id"), F.col("_f.stock").alias("stock"),
                    F.col("_f.demanded").alias("demanded")))


# ---- the sequential fold ------------------------------------------------------------------

FOLD_INPUT = ["variant_id", "event_id", "kind", "order_id", "quantity", "stock0", "keep", "last"]
FOLD_OUTPUT = StructType([
    StructField("event_id", LongType()), StructField("variant_id", LongType()),
    StructField("order_id", LongType()), StructField("kind", StringType()),
    StructField("quantity", LongType()), StructField("accepted", BooleanType()),
    StructField("stock_before", LongType()), StructField("stock_after", LongType()),
])


def _admit_run(stock: int, q: np.ndarray):
    """Admit a run of one variant's lines starting from ``stock``.

    Returns (accepted, stock before each line, final stock).
    """
    accepted, before = [], []
    for wanted in q.tolist():
        before.append(stock)
        accepted.append(wanted <= stock)
        if wanted <= stock:
            stock -= wanted
    return np.array(accepted, dtype=bool), np.array(before, dtype=np.int64), stock


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay one partition's events, sorted by (variant_id, event_id, kind).

    ``kind`` 0 is an order line, 1 a restock request of a cancelled order and 2 a held
    line carried over from earlier input (sorted first).  State is the variant's stock
    and, for orders that may be cancelled later (``keep``), the quantity of the order's
    first accepted line; it is dropped after the order's last cancellation (``last``).
    State carries over between Arrow batches.  Runs of consecutive lines are admitted
    with ``_admit_run``; restocks and held lines are applied one by one.
    """
    current = None
    stock = 0
    held: dict = {}
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        variant = pdf["variant_id"].to_numpy(dtype=np.int64)
        event = pdf["event_id"].to_numpy(dtype=np.int64)
        kind = pdf["kind"].to_numpy(dtype=np.int64)
        order = pdf["order_id"].to_numpy(dtype=np.int64)
        qty = pdf["quantity"].fillna(0).to_numpy(dtype=np.int64)
        stock0 = pdf["stock0"].to_numpy(dtype=np.int64)
        keep = pdf["keep"].to_numpy(dtype=bool)
        last = pdf["last"].to_numpy(dtype=bool)
        out_q = qty.copy()
        out_acc = np.zeros(n, dtype=object)
        out_before = np.zeros(n, dtype=np.int64)
        out_after = np.zeros(n, dtype=np.int64)
        emit = np.zeros(n, dtype=bool)
        # Boundaries of runs that share a variant and a kind.
        cut = np.flatnonzero((variant[1:] != variant[:-1]) | (kind[1:] != kind[:-1])) + 1
        starts = np.concatenate(([0], cut))
        ends = np.concatenate((cut, [n]))
        for a, b in zip(starts, ends):
            v = int(variant[a])
            if v != current:
                current, stock, held = v, int(stock0[a]), {}
            k = kind[a]
            if k == 0:
                acc, bef, stock_end = _admit_run(stock, qty[a:b])
                after = bef - np.where(acc, qty[a:b], 0)
                out_acc[a:b] = acc
                out_before[a:b] = bef
                out_after[a:b] = after
                emit[a:b] = True
                for t in np.flatnonzero(acc & keep[a:b]):
                    held.setdefault(int(order[a + t]), int(qty[a + t]))
                stock = stock_end
            elif k == 2:
                for t in range(a, b):
                    held.setdefault(int(order[t]), int(qty[t]))
            else:
                for t in range(a, b):
                    o = int(order[t])
                    q = held.get(o)
                    if q is None:
                        continue
                    if last[t]:
                        del held[o]
                    out_q[t] = q
                    out_acc[t] = None
                    out_before[t] = stock
                    stock += q
                    out_after[t] = stock
                    emit[t] = True
        idx = np.flatnonzero(emit)
        yield pd.DataFrame({
            "event_id": event[idx], "variant_id": variant[idx], "order_id": order[idx],
            "kind": np.where(kind[idx] == 0, "line", "restock"), "quantity": out_q[idx],
            "accepted": pd.array(out_acc[idx], dtype="boolean"),
            "stock_before": out_before[idx], "stock_after": out_after[idx]})


def replay(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Run the fold over events of variants that have stock, co-located by variant."""
    spark = events.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (events.select(*FOLD_INPUT).repartition(n, "variant_id")
            .sortWithinPartitions("variant_id", "event_id", "kind")
            .mapInPandas(_fold, FOLD_OUTPUT))


def _line_events(items: DataFrame, stock: DataFrame, keep=None) -> tuple[DataFrame, DataFrame]:
    """Split lines into (events for variants with stock, lines of variants without)."""
    lines = items.select(F.col("id").alias("event_id"), "order_id", "variant_id",
                         F.col("quantity").cast("bigint").alias("quantity"))
    with_stock = lines.join(stock.select("variant_id", "stock0"), "variant_id")
    without = lines.join(stock.select("variant_id"), "variant_id", "left_anti")
    if keep is None:
        with_stock = with_stock.withColumn("keep", F.lit(False))
    else:
        with_stock = (with_stock.join(keep, "order_id", "left")
                      .withColumn("keep", F.coalesce(F.col("_last_cancel") > F.col("event_id"), F.lit(False)))
                      .drop("_last_cancel"))
    with_stock = with_stock.select("variant_id", "event_id", F.lit(0).alias("kind"), "order_id",
                                   "quantity", "stock0", "keep", F.lit(False).alias("last"))
    return with_stock, without


def admit_order_items(items: DataFrame, inventory: DataFrame, hot_lines: int = HOT_LINES, ranges: int = 256) -> DataFrame:
    """Accept or refuse each line in id order, each line its own statement.

    Variants with more than ``hot_lines`` lines are spread over up to ``ranges`` tasks.
    """
    stock = starting_stock(inventory)
    events, without = _line_events(items, stock)
    hot = cut_lineage(events.groupBy("variant_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_lines).select("variant_id"))
    if hot.isEmpty():
        admitted = replay(events)
    else:
        often = admit_in_ranges(events.join(hot, "variant_id", "left_semi"), replay, ranges)
        admitted = replay(events.join(hot, "variant_id", "left_anti")).select(*often.columns).unionByName(often)
    folded = admitted.select(F.col("event_id").alias("id"), "order_id", "variant_id", "quantity",
                             "accepted", "stock_before", "stock_after")
    free = without.select(F.col("event_id").alias("id"), "order_id", "variant_id", "quantity",
                          F.lit(True).alias("accepted"), F.lit(None).cast("bigint").alias("stock_before"),
                          F.lit(None).cast("bigint").alias("stock_after"))
    return (folded.unionByName(free)
            .select("id", "order_id", "variant_id", F.col("quantity").cast("int").alias("quantity"),
                    "accepted", "stock_before", "stock_after"))


def decrement_stock(admitted: DataFrame, inventory: DataFrame, now: str = NOW_UTC) -> DataFrame:
    """Inventory after subtracting accepted lines; stamped only where stock moved."""
    used = (admitted.where(F.col("accepted"))
            .groupBy("variant_id")
            .agg(F.sum("quantity").alias("_used"),
                 F.bool_or(F.col("quantity") != 0).alias("_moved")))
    return (starting_stock(inventory).join(used, "variant_id", "left")
            .select("variant_id",
                    (F.col("stock0").cast("bigint") - F.coalesce("_used", F.lit(0))).alias("stock"),
                    "reorder_point",
                    F.when(F.coalesce("_moved", F.lit(False)), F.to_timestamp(F.lit(now)))
                    .otherwise(F.col("last_stock_update")).alias("last_stock_update")))


# ---- cancellations ------------------------------------------------------------------------

def detect_cancellations(changes: DataFrame) -> DataFrame:
    """Versions that move an order into cancelled from a different, non-NULL status."""
    w = Window.partitionBy("order_id").orderBy("change_id")
    rows = distinct_changes(changes).select("change_id", "order_id", "status", "updated_at")
    prev = F.lag("status").over(w)
    return (rows.withColumn("previous_status", prev)
            .where((status_key("status") == "cancelled") & F.col("previous_status").isNotNull()
                   & (status_key("previous_status") != "cancelled"))
            .select("change_id", "order_id", "previous_status", F.col("updated_at").alias("cancelled_at")))


def restock_cancelled(cancellations: DataFrame, items: DataFrame, inventory: DataFrame,
                      duplicates: str = "once") -> DataFrame:
    """Units each cancellation returns, per stocked variant.

    With ``duplicates="once"`` an order listing a variant on several lines gives back the
    quantity of its lowest-id line only, as a joined update changes each inventory row
    once; ``"sum"`` gives back every line.  Separate cancellations always add up.
    """
    if duplicates == "once":
        per_pair = F.min_by("quantity", "id")
    elif duplicates == "sum":
        per_pair = F.sum("quantity")
    else:
        raise ValueError("duplicates must be 'once' or 'sum'")
    first_line = items.groupBy("order_id", "variant_id").agg(per_pair.cast("bigint").alias("_q"))
    stocked = inventory.select("variant_id").distinct()
    return (cancellations.select("change_id", "order_id").join(first_line, "order_id")
            .join(stocked, "variant_id", "left_semi")
            .groupBy("variant_id")
            .agg(F.sum("_q").alias("restored_units"), F.count(F.lit(1)).alias("cancellations")))


def restock(inventory: DataFrame, items: DataFrame, cancellations: DataFrame, duplicates: str = "once",
            now: str = NOW_UTC) -> DataFrame:
    """Inventory after cancelled orders give their stock back; stamped where stock moved."""
    back = restock_cancelled(cancellations, items, inventory, duplicates)
    return (starting_stock(inventory).join(back, "variant_id", "left")
            .select("variant_id",
                    (F.col("stock0").cast("bigint") + F.coalesce("restored_units", F.lit(0))).alias("stock"),
                    "reorder_point",
                    F.when(F.coalesce(F.col("restored_units"), F.lit(0)) != 0, F.to_timestamp(F.lit(now)))
                    .otherwise(F.col("last_stock_update")).alias("last_stock_update")))


# ---- the ledger ---------------------------------------------------------------------------

def ledger_events(changes: DataFrame, items: DataFrame, inventory: DataFrame) -> tuple:
    """Fold input for the ledger: line events and restock requests, plus stock-less lines."""
    stock = starting_stock(inventory)
    cancels = detect_cancellations(changes).select("change_id", "order_id")
    last_cancel = cancels.groupBy("order_id").agg(F.max("change_id").alias("_last_cancel"))
    lines, without = _line_events(items, stock, keep=last_cancel)
    # One restock request per cancellation and per stocked variant among the order's
    # earlier lines; the fold decides whether an accepted line exists to give back.
    pairs = (items.select("order_id", "variant_id", F.col("id").alias("_line"))
             .groupBy("order_id", "variant_id").agg(F.min("_line").alias("_first_line")))
    requests = (cancels.join(pairs, "order_id")
                .where(F.col("_first_line") < F.col("change_id"))
                .join(stock.select("variant_id", "stock0"), "variant_id")
                .join(last_cancel, "order_id")
                .select("variant_id", F.col("change_id").alias("event_id"), F.lit(1).alias("kind"),
                        "order_id", F.lit(None).cast("bigint").alias("quantity"), "stock0",
                        F.lit(False).alias("keep"), (F.col("change_id") == F.col("_last_cancel")).alias("last")))
    return lines.unionByName(requests), without, stock


def stock_ledger(changes: DataFrame, items: DataFrame, inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ledger, final inventory): every line decision and restock with the balances around it.

    The ledger keeps ``order_id`` and ``stock_before`` besides the reported columns.
    """
    events, without, _ = ledger_events(changes, items, inventory)
    folded = replay(events)
    free = without.select("event_id", "variant_id", "order_id", F.lit("line").alias("kind"), "quantity",
                          F.lit(True).alias("accepted"), F.lit(None).cast("bigint").alias("stock_before"),
                          F.lit(None).cast("bigint").alias("stock_after"))
    ledger = folded.unionByName(free)
    return ledger, stock_ledger_final(ledger, inventory)


def stock_ledger_final(ledger: DataFrame, inventory: DataFrame, now: str = NOW_UTC) -> DataFrame:
    """Final inventory: each stocked variant's balance after its last event."""
    moved = (ledger.where(F.col("stock_after").isNotNull()).groupBy("variant_id")
             .agg(F.max_by("stock_after", "event_id").alias("_final"),
                  F.bool_or(F.col("stock_after") != F.col("stock_before")).alias("_moved")))
    return (starting_stock(inventory).join(moved, "variant_id", "left")
            .select("variant_id", F.coalesce("_final", F.col("stock0").cast("bigint")).alias("stock"),
                    "reorder_point",
                    F.when(F.coalesce("_moved", F.lit(False)), F.to_timestamp(F.lit(now)))
                    .otherwise(F.col("last_stock_update")).alias("last_stock_update")))


LEDGER_COLUMNS = ["event_id", "variant_id", "kind", "quantity", "accepted", "stock_after"]


def reorder_alerts(ledger: DataFrame, inventory: DataFrame) -> DataFrame:
    """Ledger events where a variant's stock falls from above its reorder point to at or below it.

    The ledger carries the balance before and after each event, so no window over a
    variant's history is needed.
    """
    points = starting_stock(inventory).where(F.col("reorder_point").isNotNull())
    return (ledger.where(F.col("stock_after").isNotNull())
            .join(points.select("variant_id", "reorder_point"), "variant_id")
            .where((F.col("stock_after") <= F.col("reorder_point"))
                   & (F.col("stock_before") > F.col("reorder_point")))
            .select("event_id", "variant_id", "stock_after", "reorder_point"))


# ---- SQL statements of the same results, used to test the DataFrame jobs ----------------

CHOSEN_STOCK_SQL = """
SELECT variant_id, stock FROM (
  SELECT *, row_number() OVER (PARTITION BY variant_id ORDER BY last_stock_update DESC, stock) AS rn
  FROM inventory) WHERE rn = 1
"""

CHECK_STOCK_BATCH_SQL = f"""
SELECT variant_id, arg_min(id, id) AS line_id, arg_min(stock, id) AS stock, arg_min(demanded, id) AS demanded
FROM (SELECT i.id, i.variant_id, s.stock,
             sum(i.quantity) OVER (PARTITION BY i.variant_id ORDER BY i.id) AS demanded
      FROM order_items i JOIN ({CHOSEN_STOCK_SQL}) s ON s.variant_id = i.variant_id)
WHERE stock < demanded GROUP BY variant_id
"""

DETECT_CANCELLATIONS_SQL = """
SELECT change_id, order_id, prev AS previous_status, updated_at AS cancelled_at
FROM (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY change_id) AS prev
      FROM (SELECT DISTINCT * FROM shop_orders))
WHERE lower(trim(status)) = 'cancelled' AND prev IS NOT NULL AND lower(trim(prev)) <> 'cancelled'
"""

RESTOCK_CANCELLED_SQL = f"""
WITH c AS ({DETECT_CANCELLATIONS_SQL}),
firsts AS (SELECT order_id, variant_id, arg_min(quantity, id) AS q FROM order_items GROUP BY 1, 2)
SELECT f.variant_id, sum(f.q) AS restored_units, count(*) AS cancellations
FROM c JOIN firsts f ON f.order_id = c.order_id
WHERE f.variant_id IN (SELECT variant_id FROM inventory)
GROUP BY f.variant_id
"""

ADMIT_ORDER_ITEMS_SQL = f"""
WITH RECURSIVE start AS ({CHOSEN_STOCK_SQL}),
lines AS (
  SELECT i.id, i.order_id, i.variant_id, i.quantity, CAST(s.stock AS BIGINT) AS stock0,
         row_number() OVER (PARTITION BY i.variant_id ORDER BY i.id) AS rn
  FROM order_items i JOIN start s ON s.variant_id = i.variant_id),
walk AS (
  SELECT id, order_id, variant_id, quantity, rn, stock0 AS stock_before, stock0 >= quantity AS accepted,
         CASE WHEN stock0 >= quantity THEN stock0 - quantity ELSE stock0 END AS stock_after
  FROM lines WHERE rn = 1
  UNION ALL
  SELECT l.id, l.order_id, l.variant_id, l.quantity, l.rn, w.stock_after, w.stock_after >= l.quantity,
         CASE WHEN w.stock_after >= l.quantity THEN w.stock_after - l.quantity ELSE w.stock_after END
  FROM walk w JOIN lines l ON l.variant_id = w.variant_id AND l.rn = w.rn + 1)
SELECT id, order_id, variant_id, quantity, accepted, stock_before, stock_after FROM walk
UNION ALL
SELECT id, order_id, variant_id, quantity, true, NULL, NULL FROM order_items
WHERE variant_id NOT IN (SELECT variant_id FROM inventory WHERE variant_id IS NOT NULL)
"""

DECREMENT_STOCK_SQL = f"""
WITH used AS (
  SELECT variant_id, sum(quantity) AS used, bool_or(quantity <> 0) AS moved
  FROM ({ADMIT_ORDER_ITEMS_SQL}) WHERE accepted GROUP BY variant_id),
start AS (
  SELECT variant_id, stock, reorder_point, last_stock_update FROM (
    SELECT *, row_number() OVER (PARTITION BY variant_id ORDER BY last_stock_update DESC, stock) AS rn
    FROM inventory) WHERE rn = 1)
SELECT s.variant_id, CAST(s.stock AS BIGINT) - coalesce(u.used, 0) AS stock, s.reorder_point,
       CASE WHEN u.moved THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' ELSE s.last_stock_update END
         AS last_stock_update
FROM start s LEFT JOIN used u ON u.variant_id = s.variant_id
"""
