"""Streaming jobs over the order feed, cart documents and the account feed.

Sources are folders of Parquet files that arrive over time (one or more files per
micro-batch, read in arrival order).  Progress lives in the checkpoint folder of each
query, so a stopped job resumes where it left off.  Stateful jobs keep their state as
versioned tables in hash buckets (``keyed_tables``) or in Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.keys import status_key
from ..operators import account_changes, carts, orders, stock
from ..session import cut_lineage
from ..sources.carts import parse_cart_docs
from ..sources.schemas import SCHEMAS
from . import snapshots
from .keyed_tables import KeyedTables


def read_feed(spark: SparkSession, source: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming read of a landing folder holding Parquet files of ``table``."""
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def _run(writer, available_now: bool):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---- hourly counts with a lateness bound ------------------------------------------------------

def hourly_order_status_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                               lateness: str = "6 hours", available_now: bool = True):
    """Count order changes per UTC hour of ``updated_at`` and per status, with a watermark.

    Rows more than ``lateness`` behind the latest event time of earlier batches are
    dropped; all others are counted.  A window is appended to ``out`` once the watermark
    passes its end, exactly once (the file sink commits with the checkpoint).
    """
    feed = (read_feed(spark, source, "shop_orders").withWatermark("updated_at", lateness)
            .dropDuplicatesWithinWatermark(["change_id"]))
    counts = (feed.groupBy(F.window("updated_at", "1 hour").alias("w"), status_key("status").alias("status"))
              .agg(F.count(F.lit(1)).alias("changes"))
              .select(F.col("w.start").alias("window_start"), "status", "changes"))
    return _run(counts.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
                .outputMode("append"), available_now)


def open_hourly_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows the watermark has not passed yet, with their counts so far, read from the
    query's state store (empty before the first batch)."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    ops = [r.operatorId for r in meta.where(F.col("operatorName") == "stateStoreSave").collect()]
    state = spark.read.format("statestore").option("operatorId", ops[0]).load(checkpoint)
    return state.select("key.*", "value.*").toDF("w", "status", "changes").select(
        F.col("w.start").alias("window_start"), "status", F.col("changes").cast("bigint"))


def read_hourly_counts(spark: SparkSession, out: str, checkpoint: str | None = None) -> DataFrame:
    """Every window's count: closed windows from the sink, plus the still-open ones from
    the state when ``checkpoint`` is given (as at the end of a finite feed)."""
    closed = spark.read.parquet(out).select("window_start", "status", "changes")
    if checkpoint is None:
        return closed
    return closed.unionByName(open_hourly_windows(spark, checkpoint))


# ---- current orders kept by upserts -----------------------------------------------------------

def stream_merge_order_changes(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                               available_now: bool = True, files_per_batch: int = 1):
    """Upsert each batch of the change feed into the current orders table (a new version per batch)."""
    tables = KeyedTables(spark, table_root)

    def upsert(batch: DataFrame, batch_id: int):
        tables.begin(batch_id)
        current = tables.read("orders", batch.select("order_id"))
        tables.replace("orders", orders.merge_order_changes(batch, current), ["order_id"])
        tables.commit()

    return _run(read_feed(spark, source, "shop_orders", files_per_batch).writeStream.option("checkpointLocation", checkpoint)
                .foreachBatch(upsert), available_now)


def read_latest(spark: SparkSession, table_root: str, name: str) -> DataFrame:
    found = KeyedTables(spark, table_root).latest().read(name)
    if found is None:
        raise ValueError(f"no committed version of {name} under {table_root}")
    return found


# ---- latest cart per user ---------------------------------------------------------------------

def stream_latest_carts(spark: SparkSession, source: str, table_root: str, quarantine: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int = 1):
    """Keep the latest cart per user as documents arrive; corrupt bodies go to quarantine."""
    tables = KeyedTables(spark, table_root)

    def upsert(batch: DataFrame, batch_id: int):
        parsed, corrupt = parse_cart_docs(batch)
        corrupt.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id:012d}")
        # The documents are read as carts once, not again for their keys and their rows.
        parsed = cut_lineage(parsed)
        tables.begin(batch_id)
        kept = tables.read("carts", parsed.select("usuario_id"))
        candidates = parsed if kept is None else kept.select(*parsed.columns).unionByName(parsed)
        tables.replace("carts", carts.latest_carts(candidates), ["usuario_id"])
        tables.commit()

    return _run(read_feed(spark, source, "cart_docs", files_per_batch).writeStream.option("checkpointLocation", checkpoint)
                .foreachBatch(upsert), available_now)


# ---- cancellations with per-order state -------------------------------------------------------

def stream_cancellations(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int = 1):
    """Find cancellations in the change feed, keeping each order's last change and status as state.

    Each version holds the cancellations of its batch.  Changes at or below an order's last one, repeats
    included, are skipped.
    """
    tables = KeyedTables(spark, table_root)
    columns = ["order_id", "change_id", "status", "updated_at"]

    def find(batch: DataFrame, batch_id: int):
        tables.begin(batch_id)
        rows, last = batch.select(*columns), tables.read("statuses", batch.select("order_id"))
        if last is not None:
            # One shuffle by order brings each order's last change to its new ones.
            both = rows.withColumn("_old", F.lit(False)).unionByName(last.select(*columns, F.lit(True).alias("_old")))
            seen = F.max(F.when(F.col("_old"), F.col("change_id"))).over(Window.partitionBy("order_id"))
            rows = both.withColumn("_seen", seen).where(
                F.col("_old") | F.col("_seen").isNull() | (F.col("change_id") > F.col("_seen"))).select(*columns)
        rows = cut_lineage(rows)
        # The last known version has nothing before it here, so it is never reported again.
        found = stock.detect_cancellations(rows)
        tables.replace("statuses", rows.groupBy("order_id").agg(F.max_by(F.struct(*columns[1:]), "change_id").alias("_l"))
                       .select("order_id", "_l.*"), ["order_id"])
        tables.commit({"cancellations": found})

    return _run(read_feed(spark, source, "shop_orders", files_per_batch).writeStream.option("checkpointLocation", checkpoint)
                .foreachBatch(find), available_now)


# ---- the account feed -------------------------------------------------------------------------

def stream_account_requests(spark: SparkSession, source: str, users: DataFrame, user_roles: DataFrame,
                            roles: DataFrame, table_root: str, checkpoint: str, available_now: bool = True, files_per_batch: int = 1):
    """Apply account calls batch by batch, each batch starting from the previous batch's snapshots.

    Calls at or below the last applied ``seq`` are skipped, so repeats and late arrivals
    change nothing.  Every version holds users, memberships, the batch's results and the
    last applied seq; only buckets with a changed user or membership are written anew.
    """
    tables = KeyedTables(spark, table_root)

    def apply(batch: DataFrame, batch_id: int):
        prev = tables.begin(batch_id)
        u, m, last = users, user_roles, None
        if prev is not None:
            u, m = tables.read("users"), tables.read("user_roles")
            last = snapshots.read_version(spark, table_root, prev, "progress").first()["last_seq"]
        feed = batch if last is None else batch.where(F.col("seq") > F.lit(last))
        applied = account_changes.apply_requests(feed, u, m, roles)
        tables.replace("users", applied.changed_users, ["id"], base=users)
        tables.replace("user_roles", applied.changed_roles, ["user_id", "role_id"], gone=applied.touched_roles, base=user_roles)
        top = feed.agg(F.max("seq").alias("m")).first()["m"]
        progress = spark.createDataFrame([(top if top is not None else last,)], "last_seq bigint")
        tables.commit({"results": applied.results.select("seq", "request_type", "ok", "user_id"), "progress": progress})

    return _run(read_feed(spark, source, "account_requests", files_per_batch).writeStream.option("checkpointLocation", checkpoint)
                .foreachBatch(apply), available_now)


def read_account_results(spark: SparkSession, table_root: str) -> DataFrame:
    """Per-call results of every committed batch."""
    return snapshots.read_outputs(spark, table_root, "results")
