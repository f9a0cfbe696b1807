"""Group documents whose word shingles nearly coincide.

MinHash signatures are cut into bands, and documents that share a band become candidates.  Copies
with the same shingles are folded into one first.  Within a bucket nobody is compared with
everybody: each member is checked against the bucket's most connected document, and only members
still in different components after that are checked against each other.  Candidates are estimated
by signature, links are confirmed on the full shingle sets, and components come from alternating
large-star and small-star.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import connected_components
from .text import ascii_lower, ngram_hashes, words

BANDS = 32
# Two documents at a similarity of 0.8 share some band of six with probability 1 - 6e-5, at 0.85 1 - 3e-7.
ROWS = 6
# How far below the limit an estimate from BANDS * ROWS minima may fall: five standard errors.
SLACK = 0.13
# Bands in which documents first look for a centre.
PROBES = 4
# Documents, and shingles, that are compared at once.
BLOCK = 2000
PAIR = "a struct<doc:long,component:long>, b struct<doc:long,component:long>"


def shingle_hashes(text: Column, n: int, docs: DataFrame) -> DataFrame:
    """``docs`` plus ``shingles``: the distinct hashes of ``n`` words, or of all words when there are fewer."""
    tokens = docs.withColumn("_tokens", words(ascii_lower(F.coalesce(text, F.lit("")))))
    short = F.array(F.xxhash64(F.array_join("_tokens", " ")))
    return tokens.withColumn("shingles", F.when(F.size("_tokens") >= n, F.array_distinct(ngram_hashes(
        F.col("_tokens"), n))).when(F.size("_tokens") > 0, short).otherwise(F.array().cast("array<long>"))).drop("_tokens")


def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(11)
    return (rng.integers(0, 2**64, BANDS * ROWS, dtype=np.uint64) | np.uint64(1),
            rng.integers(0, 2**64, BANDS * ROWS, dtype=np.uint64))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Minima of BANDS * ROWS universal hashes of each set: band keys and one byte per minimum."""
    scale, shift = _multipliers()
    for batch in batches:
        shingles = batch.column("shingles")
        ends = shingles.offsets.to_numpy()
        full = np.flatnonzero(np.diff(ends) > 0)
        values = shingles.values.to_numpy(zero_copy_only=False).view(np.uint64)
        # Sets follow one another, so a set ends where the next one that is not empty starts.
        starts = ends[:-1][full]
        values = values[:ends[-1]]
        minima = np.zeros((batch.num_rows, BANDS * ROWS), dtype=np.uint64)
        if len(full):
            for k in range(BANDS * ROWS):
                minima[full, k] = np.minimum.reduceat(values * scale[k] + shift[k], starts)
        minima >>= np.uint64(32)
        keys = np.zeros((batch.num_rows, BANDS), dtype=np.uint64)
        for row in range(ROWS):
            keys = (keys ^ minima[:, row::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        keys += np.arange(BANDS, dtype=np.uint64)
        bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32),
                                         pa.array(keys.ravel().view(np.int64)))
        signature = pa.array([row.tobytes() for row in minima.astype(np.uint8)], type=pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("n"), batch.column("same"), bands,
                                          signature], ["doc", "n", "same", "bands", "signature"])


def _likely(limit: float):
    """Keep candidate pairs whose signatures agree often enough."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = [np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8)
                               .reshape(batch.num_rows, -1) for c in ("left", "right")]
                good = (left == right).mean(axis=1) >= limit
                yield batch.select(["a", "b"]).filter(pa.array(good))
    return keep


def _confirm(pairs: DataFrame, signed: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``a, b`` between the components of pairs whose full sets reach ``percent`` similarity."""
    def beside(rows: DataFrame, facts: DataFrame) -> DataFrame:
        return (rows.join(facts.toDF("a_doc", "left"), F.col("a.doc") == F.col("a_doc"))
                .join(facts.toDF("b_doc", "right"), F.col("b.doc") == F.col("b_doc")).select("a", "b", "left", "right"))

    likely = cut_lineage(beside(pairs, signed.select("doc", "signature")).mapInArrow(_likely(percent / 100 - SLACK), PAIR))
    wanted = likely.select(F.explode(F.array("a.doc", "b.doc")).alias("doc")).distinct()
    sets = cut_lineage(shingle_hashes(F.col("text"), n, docs.join(wanted, docs["doc_id"] == wanted["doc"], "left_semi"))
                       .groupBy(F.col("doc_id").alias("doc")).agg(F.min_by("shingles", F.xxhash64("text")).alias("set")))
    both = F.size(F.array_intersect("left", "right"))
    return cut_lineage(beside(likely, sets)
                       .filter(100 * both >= percent * (F.size("left") + F.size("right") - both))
                       .select(F.col("a.component").alias("a"), F.col("b.component").alias("b")))


def _overlaps(percent: int):
    """Pairs of one bucket that reach ``percent``: documents outside the centre's component against all."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.reset_index(drop=True)
        sizes = rows["codes"].str.len().to_numpy()
        codes, owner = np.concatenate(rows["codes"].to_numpy()), np.repeat(np.arange(len(rows)), sizes)
        _, code, seen = np.unique(codes, return_inverse=True, return_counts=True)
        # Codes of a single document are in no intersection.
        order = np.cumsum(seen > 1) - 1
        code, owner = order[code[seen[code] > 1]], owner[seen[code] > 1]
        ask, tell = np.flatnonzero(rows["asks"]), np.flatnonzero(~rows["asks"])
        both = np.zeros((len(ask), len(tell)), dtype=np.float32)
        for start in range(0, int(code.max(initial=-1)) + 1, BLOCK):
            mine = (code >= start) & (code < start + BLOCK)
            held = np.zeros((len(rows), BLOCK), dtype=np.float32)
            held[owner[mine], code[mine] - start] = 1
            both += held[ask] @ held[tell].T
        # Codes are shorter than the hashes they stand for: leave room for one collision.
        near = 100 * (both + 1) >= percent * (sizes[ask][:, None] + sizes[tell] - both - 1)
        component, doc = rows["component"].to_numpy(), rows["doc"].to_numpy()
        i, j = np.nonzero(near & (component[ask][:, None] != component[tell]))
        i, j = ask[i], tell[j]
        return pd.DataFrame({"a": doc[i], "a_in": component[i], "b": doc[j], "b_in": component[j]})
    return compare


def _left_apart(spread: DataFrame, split: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs between components that share a bucket but have no link to its centre.

    Documents outside the centre's component are the queries; they are compared with all members
    in blocks of at most about BLOCK each, and only pairs that are near come out.
    """
    inside = cut_lineage(spread.join(split, "bucket").select(
        "bucket", "doc", "component", (F.col("component") != F.col("other")).alias("apart"),
        F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    wanted = inside.select("doc").distinct()
    sets = (shingle_hashes(F.col("text"), n, docs.join(wanted, docs["doc_id"] == wanted["doc"], "left_semi"))
            .dropDuplicates(["doc_id"])
            .select(F.col("doc_id").alias("doc"), F.array_distinct(F.transform("shingles", lambda x: F.hash(x))).alias("codes")))
    own = F.pmod(F.hash("doc"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asking = inside.filter("apart").select("bucket", "doc", "component", own.alias("row"), every.alias("column"),
                                           F.lit(True).alias("asks"))
    telling = inside.select("bucket", "doc", "component", every.alias("row"), own.alias("column"),
                            F.lit(False).alias("asks"))
    return (asking.unionByName(telling).join(sets, "doc").groupBy("bucket", "row", "column")
            .applyInPandas(_overlaps(percent), "a long, a_in long, b long, b_in long"))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The component of every document under links of at least ``percent`` shingle similarity.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input
    row: ``doc_id, n_shingles, component_id`` (the smallest id reachable, its own included) and
    ``kept`` (it is that document).  Null and blank texts link with nothing.  Rows without an id
    are left out of all groups and kept.  Rows that repeat an id should repeat its text; otherwise
    one of the texts stands for it in comparisons with others.
    """
    docs = docs.select("doc_id", "text")
    sets = shingle_hashes(F.col("text"), n, docs)
    signed = cut_lineage(sets.select(F.col("doc_id").alias("doc"), F.size("shingles").alias("n"),
                                     F.xxhash64("shingles").alias("same"), "shingles")
                         .mapInArrow(_sign, "doc long, n int, same long, bands array<long>, signature binary"))
    folded = (signed.filter("n > 0 AND doc IS NOT NULL").groupBy("same")
              .agg(F.min("doc").alias("doc")))
    first = cut_lineage(signed.join(folded.withColumnRenamed("doc", "first"), "same")
                        .filter("doc = first").dropDuplicates(["doc"]).drop("first"))

    # A bucket of one document links nothing; only the others are gone through again.  How many documents
    # one meets in its first bands tells how central it is among its copies.
    spread = first.select("doc", F.posexplode("bands").alias("band", "bucket"))
    crowds = spread.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    probe = F.col("band") < PROBES
    placed = cut_lineage(spread.join(crowds, "bucket").groupBy("doc").agg(
        F.collect_list(F.when(probe, F.col("bucket"))).alias("probes"), F.collect_list("bucket").alias("bands"),
        F.sum(F.when(probe, F.col("members")).otherwise(0)).alias("met")).withColumn("component", F.col("doc")))
    for bands, central in (("probes", True), ("bands", True), ("bands", False)):
        spread = placed.select("doc", "component", F.explode(bands).alias("bucket"), F.struct("met", "doc").alias("rank"))
        # Buckets that still hold several components, each with its most central document.
        split = cut_lineage(spread.groupBy("bucket").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"),
            F.max(F.struct("rank", "component")).alias("best")).filter("low <> high")
            .select("bucket", "size", F.col("best.rank.doc").alias("centre"), F.col("best.component").alias("other")))
        if central:
            # Members of the centre's component are settled; only the others are checked against it.
            pairs = spread.join(split, "bucket").filter("component <> other").select(
                F.col("doc").alias("a"), F.col("component").alias("a_in"), F.col("centre").alias("b"),
                F.col("other").alias("b_in"))
        else:
            pairs = _left_apart(spread, split.filter("size > 2"), docs, n, percent)
        a, b = [F.struct(F.col(c).alias("doc"), F.col(f"{c}_in").alias("component")) for c in "ab"]
        pairs = pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
        # Only components are linked from here on, so later rounds work on few nodes.
        nodes = connected_components(_confirm(pairs, first, docs, n, percent))
        placed = cut_lineage(placed.join(nodes.toDF("component", "least"), "component", "left")
                             .withColumn("component", F.coalesce("least", "component")).drop("least"))
    component = placed.select("doc", "component")
    found = signed.join(folded.withColumnRenamed("doc", "first"), "same", "left").join(
        component.withColumnRenamed("doc", "first"), "first", "left")
    linked = F.when(F.col("n") > 0, F.coalesce("component", "first")).otherwise(F.col("doc"))
    return (found.select(F.col("doc").alias("doc_id"), F.col("n").cast("long").alias("n_shingles"),
                         F.when(F.col("doc").isNotNull(), linked).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stand for their component, with their columns unchanged."""
    gone = near_duplicates(docs, n, percent).filter("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*[docs[c] for c in docs.columns])
