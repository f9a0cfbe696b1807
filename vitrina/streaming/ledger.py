"""The stock ledger as a stream: order lines and order changes merged in their shared id order.

Both feeds are read as streams.  Because they arrive independently, an event is only
applied once both feeds have reached its id (the frontier); later events wait in a
pending buffer kept with the state.  Each micro-batch then:

1. finds cancellations among the ready changes, using each order's last status;
2. turns each cancellation into restock requests for the order's variants;
3. replays ready lines and restock requests per variant with the sequential fold of
   ``operators.stock``, starting from the stored stock and held lines;
4. writes the changed part of the state (stock, held first-accepted lines per order,
   order statuses, pending events, frontier) together with its ledger rows and
   reorder alerts.

A version is computed from the previous committed version only, so a replayed batch
rewrites the same version.  ``flush`` applies whatever is still pending once both
feeds are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.keys import status_key
from ..operators import stock as stock_ops
from ..session import cut_lineage
from . import snapshots
from .keyed_tables import KeyedTables
from .feeds import _run, read_feed

EVENT_COLUMNS = ["event_id", "source", "order_id", "variant_id", "quantity", "status"]
EVENT_SCHEMA = ("event_id bigint, source string, order_id bigint, variant_id bigint, quantity bigint, "
                "status string")


def as_events(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Both feeds in one event shape: ``source`` is 'line' or 'change'."""
    le = lines.select(F.col("id").alias("event_id"), F.lit("line").alias("source"), "order_id", "variant_id",
                      F.col("quantity").cast("bigint").alias("quantity"), F.lit(None).cast("string").alias("status"))
    ce = changes.select(F.col("change_id").alias("event_id"), F.lit("change").alias("source"), "order_id",
                        F.lit(None).cast("bigint").alias("variant_id"), F.lit(None).cast("bigint").alias("quantity"),
                        "status")
    return le.unionByName(ce)


def _initial_state(spark: SparkSession, inventory: DataFrame) -> dict[str, DataFrame]:
    start = stock_ops.starting_stock(inventory)
    return {
        "stock": start.select("variant_id", F.col("stock0").cast("bigint").alias("stock"), "reorder_point"),
        "held": spark.createDataFrame([], "variant_id bigint, order_id bigint, quantity bigint"),
        "orders": spark.createDataFrame([], "order_id bigint, last_change_id bigint, last_status string"),
        "pending": spark.createDataFrame([], EVENT_SCHEMA),
        "frontier": spark.createDataFrame([(None, None)], "line_max bigint, change_max bigint"),
    }


KEYS = {"stock": ["variant_id"], "held": ["order_id", "variant_id"], "orders": ["order_id"]}


def _state(spark, root, tables, inventory):
    state = _initial_state(spark, inventory)
    if tables.previous is not None:
        state |= {n: found for n in KEYS if (found := tables.read(n)) is not None}
        state |= {n: snapshots.read_version(spark, root, tables.previous, n) for n in ("pending", "frontier")}
    return state


def _commit(tables: KeyedTables, state: dict[str, DataFrame], out: dict[str, DataFrame]) -> None:
    """Write the rows of the state that changed, and what belongs to this batch alone."""
    for name, key in KEYS.items():
        tables.replace(name, out.pop(name), key, base=state[name])
    tables.commit(out)


def step(spark: SparkSession, state: dict[str, DataFrame], batch: DataFrame, out_base: str,
         final: bool = False) -> dict:
    """Apply one batch of events to the state.

    The batch's ledger rows are written to ``{out_base}/ledger`` first; the next state and
    the alerts are derived from them as read back, so the fold runs once per batch.
    Returns the alerts, the pending events, the frontier and the changed rows of the other state.
    """
    fr = state["frontier"].first()
    # Read once; most of what follows needs the events again.
    events = cut_lineage(state["pending"].unionByName(batch.select(*EVENT_COLUMNS)).dropDuplicates(["source", "event_id"]))
    seen = events.groupBy("source").agg(F.max("event_id").alias("m")).collect()
    top = {r["source"]: r["m"] for r in seen}
    line_max = max([x for x in (fr["line_max"], top.get("line")) if x is not None], default=None)
    change_max = max([x for x in (fr["change_max"], top.get("change")) if x is not None], default=None)
    if final:
        ready, pending = events, events.where(F.lit(False))
    elif line_max is None or change_max is None:
        ready, pending = events.where(F.lit(False)), events
    else:
        limit = F.lit(min(line_max, change_max))
        ready, pending = events.where(F.col("event_id") <= limit), events.where(F.col("event_id") > limit)

    # The steps below look up the same stored orders and held lines again and again; each table is gone through once.
    named = ready.select("order_id").distinct()
    orders_state, held = (cut_lineage(state[name].join(named, "order_id", "left_semi")) for name in ("orders", "held"))

    # 1. cancellations among ready changes, continuing each order's status history
    changes = (ready.where(F.col("source") == "change")
               .join(orders_state.select("order_id", "last_change_id"), "order_id", "left")
               .where(F.col("last_change_id").isNull() | (F.col("event_id") > F.col("last_change_id")))
               .select("order_id", "event_id", "status", F.lit(1).alias("_new")))
    history = orders_state.join(changes.select("order_id").distinct(), "order_id", "left_semi").select("order_id", F.col("last_change_id").alias("event_id"),
                                  F.col("last_status").alias("status"), F.lit(0).alias("_new"))
    w = Window.partitionBy("order_id").orderBy("event_id")
    both = cut_lineage(history.unionByName(changes).withColumn("_prev", F.lag("status").over(w)).withColumn(
        "_has_prev", F.lag("event_id").over(w).isNotNull()))
    cancels = both.where((F.col("_new") == 1) & F.col("_has_prev") & (status_key("status") == "cancelled")
                         & F.col("_prev").isNotNull() & (status_key("_prev") != "cancelled"))
    new_orders = (both.groupBy("order_id")
                  .agg(F.max_by(F.struct(F.col("event_id").alias("last_change_id"),
                                         F.col("status").alias("last_status")), "event_id").alias("_s"))
                  .select("order_id", "_s.*"))

    # 2. restock requests: the cancelled order's variants among held and ready lines
    lines = ready.where(F.col("source") == "line")
    # Balances and reorder points of the variants that can move now, for the fold, the next state and the alerts.
    moving = lines.select("variant_id").unionByName(held.select("variant_id")).distinct()
    stock_state = cut_lineage(state["stock"].join(moving, "variant_id", "left_semi"))
    candidates = (held.select("variant_id", "order_id", F.lit(-1).cast("bigint").alias("_line"))
                  .unionByName(lines.select("variant_id", "order_id", F.col("event_id").alias("_line"))))
    requests = cut_lineage(cancels.select("order_id", F.col("event_id").alias("change_id")).join(candidates, "order_id")
                .where(F.col("_line") < F.col("change_id"))
                .select("variant_id", "order_id", "change_id").distinct()
                .join(stock_state.select("variant_id", F.col("stock").alias("stock0")), "variant_id"))

    # 3. the fold, per stocked variant
    stocked = stock_state.select("variant_id", F.col("stock").alias("stock0"))
    line_events = lines.join(stocked, "variant_id").select(
        "variant_id", "event_id", F.lit(0).alias("kind"), "order_id", "quantity", "stock0",
        F.lit(True).alias("keep"), F.lit(False).alias("last"))
    seeds = (held.join(requests.select("variant_id", "order_id").distinct(), ["variant_id", "order_id"])
             .join(stocked, "variant_id")
             .select("variant_id", F.lit(-1).cast("bigint").alias("event_id"), F.lit(2).alias("kind"), "order_id",
                     "quantity", "stock0", F.lit(False).alias("keep"), F.lit(False).alias("last")))
    restocks = requests.select("variant_id", F.col("change_id").alias("event_id"), F.lit(1).alias("kind"),
                               "order_id", F.lit(None).cast("bigint").alias("quantity"), "stock0",
                               F.lit(False).alias("keep"), F.lit(False).alias("last"))
    folded = stock_ops.replay(line_events.unionByName(seeds).unionByName(restocks))
    free = lines.join(stocked, "variant_id", "left_anti").select(
        "event_id", "variant_id", "order_id", F.lit("line").alias("kind"), "quantity", F.lit(True).alias("accepted"),
        F.lit(None).cast("bigint").alias("stock_before"), F.lit(None).cast("bigint").alias("stock_after"))
    ledger_path = f"{out_base}/ledger"
    folded.unionByName(free).select(*stock_ops.LEDGER_COLUMNS, "order_id", "stock_before").write.mode(
        "overwrite").parquet(ledger_path)
    ledger = spark.read.parquet(ledger_path)
    folded = ledger.where(F.col("stock_after").isNotNull())

    # 4. next state
    last_stock = (folded.groupBy("variant_id").agg(F.max_by("stock_after", "event_id").alias("_s")))
    new_stock = (stock_state.join(last_stock, "variant_id")
                 .select("variant_id", F.col("_s").alias("stock"), "reorder_point"))
    first_accepted = (folded.where((F.col("kind") == "line") & F.col("accepted"))
                      .groupBy("variant_id", "order_id").agg(F.min_by("quantity", "event_id").alias("quantity")))
    new_held = first_accepted.join(held, ["variant_id", "order_id"], "left_anti").select(
        "variant_id", "order_id", "quantity")
    alerts = (ledger.where(F.col("stock_after").isNotNull())
              .join(stock_state.where(F.col("reorder_point").isNotNull()).select("variant_id", "reorder_point"),
                    "variant_id")
              .where((F.col("stock_after") <= F.col("reorder_point"))
                     & (F.col("stock_before") > F.col("reorder_point")))
              .select("event_id", "variant_id", "stock_after", "reorder_point"))
    frontier = spark.createDataFrame([(line_max, change_max)], "line_max bigint, change_max bigint")
    return {"stock": new_stock, "held": new_held, "orders": new_orders, "pending": pending, "frontier": frontier,
            "alerts": alerts}


def stream_stock_ledger(spark: SparkSession, lines_source: str, changes_source: str, inventory: DataFrame,
                        root: str, checkpoint: str, available_now: bool = True, files_per_batch: int = 1):
    """Run the ledger over two landing folders (order lines and order changes)."""
    events = as_events(read_feed(spark, lines_source, "order_items", files_per_batch),
                       read_feed(spark, changes_source, "shop_orders", files_per_batch))

    tables = KeyedTables(spark, root)

    def apply(batch: DataFrame, batch_id: int):
        tables.begin(batch_id)
        state = _state(spark, root, tables, inventory)
        _commit(tables, state, step(spark, state, batch, snapshots.version_path(root, batch_id)))

    return _run(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply), available_now)


def flush(spark: SparkSession, root: str, inventory: DataFrame) -> None:
    """Apply every pending event once both feeds are known to be complete."""
    tables = KeyedTables(spark, root)
    version = (snapshots.latest_before(spark, root) or 0) + 1
    tables.begin(version)
    state = _state(spark, root, tables, inventory)
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    _commit(tables, state, step(spark, state, empty, snapshots.version_path(root, version), final=True))
