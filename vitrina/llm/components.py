"""Connected components of a graph held as a table of links, by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Tie each node's larger (large-star) or smaller (small-star) neighbours to the least of them all.

    Only the least neighbour is gathered per node; a node with very many links is joined, not
    collected, so its links can be split over tasks.
    """
    if large:
        near = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = near.join(least, "a")
    if large:
        tied = tied.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return tied.filter("a <> b")


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link at most to a node that has none itself."""
    one, none = F.lit(1), F.lit(0)
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), one.alias("out"), none.alias("into")),
                                         F.struct(F.col("b").alias("node"), none.alias("out"), one.alias("into")))))
    return (ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
            .filter("out + into > 1 AND out > 0").isEmpty())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node with a link; the component is its smallest node.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats and self-links do not matter.
    The rounds end when all links lead straight to the least node, after about log n of them.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
    while not _settled(links):
        links = cut_lineage(_star(_star(links, large=True), large=False).distinct())
    return links.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("component")).distinct()
