"""Mix document sources towards target shares by systematic sampling.

Every source gets a target number of words in proportion to its weight, but never more than
``max_repeats`` times what it holds; what a capped source cannot take goes to the others by
weight.  Documents are then laid out by size within their source, each expecting
``target / source size`` copies.  The running sum of expected copies, shifted by one random
offset, emits a document once for every integer it crosses.  Neighbours in that order have
nearly the same size, so the words taken stay within about one document of the target.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .text import words


def running_sums(df: DataFrame, by: list[str], order: list[str], sums: dict[str, str]) -> DataFrame:
    """Add running sums in the order of ``order``, this row included, restarting for each ``by``.

    ``sums`` maps new columns to summed ones.  Rows are cut into ranges of (by, order), summed
    per range, and offset by the sums of the ranges before, so one large group is spread over
    many tasks.  Nulls in ``by`` form a group and sort last.
    """
    keys = [F.col(c).asc_nulls_last() for c in (*by, *order)]
    ranged = cut_lineage(df.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*by, "_range").agg(*[F.sum(c).alias(f"_sum_{c}") for c in set(sums.values())])
               .select("_range", *[F.col(c).alias(f"_by_{i}") for i, c in enumerate(by)],
                       *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_before_{new}")
                         for new, c in sums.items()]))
    within = (Window.partitionBy(*by, "_range").orderBy(*keys[len(by):])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", *[F.sum(c).over(within).alias(new) for new, c in sums.items()])
    match = local["_range"] == offsets["_range"]
    for i, c in enumerate(by):
        match &= local[c].eqNullSafe(offsets[f"_by_{i}"])
    return (local.join(offsets, match)
            .select(*[local[c] for c in df.columns],
                    *[(local[new] + F.col(f"_before_{new}")).alias(new) for new in sums]))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Targets per source from ``(source, source_size)``, a table of one row per source.

    Weights are dealt to the sources in code-point order, null last, and repeat.  Sources are
    filled in order of how soon they reach their cap.  Before each one, the words still to share
    over the weights still open give a level per unit of weight.  The level rises while sources
    are capped and falls afterwards, so its highest value is the one that holds for the rest.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))
    capped = sizes.withColumn("place", place).select(
        "source", "source_size", "place", (F.col("source_size") * max_repeats).alias("cap"),
        F.get(F.array(*[F.lit(w).cast("long") for w in weights]), (F.col("place") - 1) % len(weights)).alias("weight"))
    from_here = everything.orderBy(F.col("cap") / F.col("weight"), "place").rowsBetween(0, Window.unboundedFollowing)
    earlier = everything.orderBy(F.col("cap") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    levels = capped.withColumn("level", left / F.sum("weight").over(from_here))
    share = F.max("level").over(everything) * F.col("weight")
    return levels.select("source", "source_size", F.least(F.col("cap").cast("double"), share).alias("target"))


def _row_key():
    """Rows with the same key are interchangeable for the mix."""
    return F.xxhash64("doc_id", "source", "text")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3,
                seed: int = 17) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id, size`` (words, 0 for null or blank text), ``source_size,
    target`` (both of its source), ``taken`` (words), ``copies``, ``source``, ``row_key``.
    Documents without words expect as many copies as the others of their source.  Repeated rows
    are separate documents, null sources form one source, an empty table gives an empty result,
    and the same rows and seed always give the same mix.
    """
    sized = cut_lineage(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
                                    _row_key().alias("row_key"), F.lit(1).alias("one")))
    targets = (source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
               .withColumnRenamed("source", "target_source"))
    placed = running_sums(sized, ["source"], ["size", "doc_id", "row_key"], {"place": "one"})
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = random.Random(seed).random()
    crossed = F.floor(F.col("place") * expected + offset) - F.floor((F.col("place") - 1) * expected + offset)
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
            .withColumn("copies", crossed)
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "copies", "source", "row_key"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, numbered by ``copy``.

    Keeps the columns of ``docs``; one already named ``copy`` is replaced.  The copies of
    identical rows are dealt evenly among them.
    """
    decided = (mix_sources(docs, **options).groupBy("row_key")
               .agg(F.sum("copies").alias("copies"), F.count("*").alias("rows")).filter("copies > 0"))
    kept = [F.col(c) for c in docs.columns if c.lower() != "copy"]
    row = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    share = F.floor(F.col("row") * F.col("copies") / F.col("rows"))
    before = F.floor((F.col("row") - 1) * F.col("copies") / F.col("rows"))
    return (docs.select(F.struct(*kept).alias("doc"), _row_key().alias("row_key"))
            .join(decided, "row_key").withColumn("row", row)
            .withColumn("copies", (share - before).cast("int")).filter("copies > 0")
            .select("doc.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
