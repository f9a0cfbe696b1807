"""Audit how document filters interact: what each removes first, again, or alone, in every order.

Filters that are applied one after the other share what they remove, so the counts of any one order
say little about a single filter.  Taking the number of documents that a set of filters removes as
the worth of that coalition, the potential of the game gives each filter its fair share over all
orders, and differences between coalitions give every step of every order.  Documents are counted
once, by which filters they fail; everything else follows from those counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import count_chars, words

FILTERS = "ABCDE"
MEASURES = ("n", "good", "toxic")
STEP_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failures(text: Column, tokens: Column, is_copy: Column) -> dict[str, Column]:
    """Whether a text fails each filter.

    A: under 200 words.  B: less than half of the words are distinct.  C: over 3% of the characters
    are capitals A-Z.  D: holds one of ``#$%&*|``.  E: a copy of an earlier document.
    """
    return {
        "A": F.size(tokens) < 200,
        "B": F.size(F.array_distinct(tokens)) * F.lit(100) < F.size(tokens) * F.lit(50),
        "C": count_chars(text, "A-Z") * F.lit(100).cast("long") > F.length(text) * F.lit(3).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
        "E": is_copy,
    }


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: ``part, failed, n, good, toxic``.

    ``failed`` has bit i set for filter i.  The first document of each text is looked up by text and
    id together, so thousands of copies of one text are spread like any other rows.
    """
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    firsts = read.select("doc_id", digest).groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    tokens = read.select("doc_id", "part", "text", digest, words(F.col("text")).alias("tokens"))
    failed = failures(F.col("text"), F.col("tokens"), F.lit(False))
    mask = sum((F.when(f, 2 ** i).otherwise(0) for i, f in enumerate(failed.values())), F.lit(0))
    judged = tokens.select("doc_id", "part", "digest", mask.alias("failed"))
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    found = (judged.join(firsts.withColumn("is_first", F.lit(True)), ["digest", "doc_id"], "left")
             .join(marks, "doc_id", "left"))
    copy = F.when(F.col("is_first"), 0).otherwise(2 ** FILTERS.index("E"))
    return found.groupBy("part", (F.col("failed") + copy).alias("failed")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def potentials(worth: list[int]) -> list[int]:
    """The potential of every coalition, times the factorial of the number of players.

    P(S) = (worth(S) + the sum of P(S without i) over its players i) / size of S.  The factor keeps
    every value whole.  A player's Shapley value in S is P(S) - P(S without the player).
    """
    players = (len(worth) - 1).bit_length()
    scale, found = factorial(players), [0] * len(worth)
    for s in range(1, len(worth)):
        inside = [i for i in range(players) if s >> i & 1]
        found[s] = (scale * worth[s] + sum(found[s ^ 1 << i] for i in inside)) // len(inside)
    return found


def steps_of_all_orders(part: str, counts: dict[int, tuple[int, int, int]]) -> list[tuple]:
    """One row per order of the filters and step, from the counts per set of failed filters."""
    everyone = 2 ** len(FILTERS) - 1
    removed, good, toxic = ([sum(c[m] for failed, c in counts.items() if failed & s) for s in range(everyone + 1)]
                            for m in range(len(MEASURES)))
    total = sum(c[0] for c in counts.values())
    potential = potentials(removed)
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            rows.append((part, "".join(FILTERS[k] for k in order), step, total - removed[after], here,
                         removed[1 << i] - here, removed[everyone] - removed[everyone ^ 1 << i],
                         good[after] - good[before], toxic[after] - toxic[before],
                         potential[everyone] - potential[everyone ^ 1 << i]))
            before = after
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every step of every order of the filters, per language: 600 rows for each.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` needs ``doc_id``, ``quality`` and
    ``toxic``; other columns are ignored.  Per ``part`` (language, an empty string for none),
    ``filter_order`` and ``step`` come the documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter but removed earlier), ``unique_fails`` (failing no other
    filter), ``good_lost`` and ``toxic_lost`` (removed here and labelled so) and ``shapley`` (removed
    by the filter, summed over all orders).

    A null text counts as empty.  A document labelled several times counts as good or toxic if any
    label says so.  Rows that share the smallest id of a text are not copies of each other.  An
    empty table has no parts and gives no rows.
    """
    columns = ["part", "filter_order", "step", *STEP_COLUMNS]

    def expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                counts = {c["failed"]: tuple(c[m] for m in MEASURES) for c in row.counts}
                yield pd.DataFrame(steps_of_all_orders(row.part, counts), columns=columns)

    # At most 32 rows for each part.
    counts = count_failures(docs, labels).groupBy("part").agg(F.collect_list(F.struct("failed", *MEASURES)).alias("counts"))
    return counts.mapInPandas(expand, ", ".join(["part string", "filter_order string", "step int",
                                                 *(f"{c} long" for c in STEP_COLUMNS)]))
