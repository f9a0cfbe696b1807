"""Find benchmark passages in documents: a prefix-filtered join with exact verification.

Every benchmark item is cut into windows of ``WINDOW`` words; a document is contaminated where a
whole window occurs.  Windows and documents are compared by shingles of ``SHINGLE`` words.  A
window that occurs must bring all its shingles, so it is enough to look where its rarest shingle
does: that one is joined first, its place in the window fixes where the window would start, and
the shingles that cover the rest of the window must follow at their exact places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .text import ascii_lower

WINDOW = 10
SHINGLE = 5
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Benchmark shingles are sent to every executor up to this many; a larger set is joined by shuffling.
BROADCAST_SHINGLES = 1_000_000


def benchmark_words(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and all non-ASCII characters."""
    return F.filter(F.split(ascii_lower(text), NOT_A_WORD), lambda w: w != "")


def shingles(tokens: Column, n: int) -> Column:
    """Every run of ``n`` consecutive tokens with its start, as (at, shingle)."""
    starts = F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - (n - 1), F.lit(0)))
    return F.transform(starts, lambda first, i: F.struct(
        i.alias("at"), F.concat_ws(" ", first, *[F.get(tokens, i + k) for k in range(1, n)]).alias("shingle")))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of all items: ``window_id, n`` (words), ``items`` (sorted ids), ``tokens``."""
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                              benchmark_words(F.coalesce("text", F.lit(""))).alias("tokens"))
             .filter(F.size("tokens") > 0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("tokens") - (WINDOW - 1), F.lit(1)))
    return (items.select("item_id", "tokens", F.explode(starts).alias("start"))
            .select("item_id", F.slice("tokens", F.col("start"), F.lit(WINDOW)).alias("tokens"))
            .groupBy("tokens").agg(F.collect_set("item_id").alias("items"))
            .select(F.sha2(F.array_join("tokens", " "), 256).alias("window_id"), F.size("tokens").alias("n"),
                    "items", "tokens"))


def find_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place where a window occurs: ``doc_key, start, n, items``.

    ``docs`` has ``doc_key`` and ``tokens``.
    """
    found = None
    lengths = [row["size"] for row in
               windows.select(F.least("n", F.lit(SHINGLE)).alias("size")).distinct().collect()]  # at most SHINGLE
    for size in sorted(lengths):
        mine = windows.filter(F.least("n", F.lit(SHINGLE)) == size)
        parts = mine.select("window_id", "n", F.explode(shingles(F.col("tokens"), size)).alias("part")).select(
            "window_id", "n", "part.*")
        wanted = cut_lineage(parts.select("shingle").distinct())
        if wanted.count() <= BROADCAST_SHINGLES:
            wanted = F.broadcast(wanted)
        # Places in documents where any shingle of the benchmark occurs.
        hits = cut_lineage(docs.select("doc_key", F.explode(shingles(F.col("tokens"), size)).alias("part"))
                           .select("doc_key", "part.*").join(wanted, "shingle", "left_semi").distinct())
        rarity = hits.groupBy("shingle").agg(F.count("*").alias("seen"))
        prefix = (parts.join(rarity, "shingle").groupBy("window_id", "n")
                  .agg(F.min(F.struct("seen", "at", "shingle")).alias("first"), F.count("*").alias("present"))
                  # A window with a shingle that no document has cannot occur.
                  .filter(F.col("present") == F.col("n") - (size - 1))
                  .select("window_id", "n", F.col("first.at").alias("offset"), F.col("first.shingle").alias("shingle")))
        placed = (hits.join(prefix, "shingle").withColumn("start", F.col("at") - F.col("offset"))
                  .filter("start >= 0").select("doc_key", "window_id", "n", "start"))
        # Shingles at every size-th place and at the end cover the window word by word.
        cover = parts.filter((F.col("at") % size == 0) | (F.col("at") == F.col("n") - size)).drop("n")
        needed = F.ceil(F.col("n") / size)
        whole = (placed.join(cover, "window_id")
                 .select("doc_key", "window_id", "n", "start", (F.col("start") + F.col("at")).alias("at"), "shingle")
                 .join(hits, ["doc_key", "at", "shingle"], "left_semi")
                 .groupBy("doc_key", "window_id", "n", "start").agg(F.count("*").alias("matched"))
                 .filter(F.col("matched") == needed)
                 .join(mine.select("window_id", "items"), "window_id")
                 .select("doc_key", "start", "n", "items"))
        found = whole if found is None else found.unionByName(whole)
    return found


def _doc_key() -> Column:
    """Rows with the same key have the same id and text."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("version")).alias("doc_key")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that lie inside benchmark windows, and the items they come from.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored.  Returns one row per document row: ``doc_id, n_words, n_hit, items``
    (sorted item ids as strings).  Null texts have no words, items without words never occur, an
    item of fewer than ``WINDOW`` words is one window, items with equal windows are all named,
    and repeated rows get equal results.
    """
    tokenised = docs.select("doc_id", _doc_key(), benchmark_words(F.coalesce("text", F.lit(""))).alias("tokens"))
    places = find_windows(tokenised, cut_lineage(item_windows(benchmark)))
    counted = tokenised.select("doc_id", "doc_key", F.size("tokens").cast("long").alias("n_words"))
    if places is None:
        return counted.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"),
                              F.array().cast("array<string>").alias("items"))
    # Repeated rows share their key, so places are counted once.
    spans = (places.groupBy("doc_key", "start").agg(F.max(F.col("start") + F.col("n")).alias("end"),
                                                    F.flatten(F.collect_set("items")).alias("items")))
    earlier = Window.partitionBy("doc_key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))), F.lit(0))
    hits = (spans.withColumn("fresh", fresh).groupBy("doc_key")
            .agg(F.sum("fresh").alias("n_hit"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items"))))
                 .alias("items")))
    return (counted.join(hits, "doc_key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, with their columns unchanged."""
    keyed = docs.select(F.struct("*").alias("doc"), _doc_key())
    places = find_windows(docs.select(_doc_key(), benchmark_words(F.coalesce("text", F.lit(""))).alias("tokens")),
                          cut_lineage(item_windows(benchmark)))
    if places is None:
        return docs
    return keyed.join(places.select("doc_key").distinct(), "doc_key", "left_anti").select("doc.*")
