"""Remove lines that many documents share, keeping each in the last document that has it.

Lines are compared by key: trimmed, with A-Z in lower case.  All distinct keys are indexed: each shard
holds a minimal perfect hash over the hashes of its keys, with compact arrays of fingerprints and of how
many documents have each.  Documents look their lines up in those arrays to learn which are shared;
the text of a line never leaves its document.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .hash_index import PerfectHash
from .text import WHITESPACE, ascii_lower

# Keys per index shard (about 7 bytes each, and 8 more if shared) and lookups per copy of a shard.
SHARD_KEYS = 500_000
COPY_LOOKUPS = 5_000_000
NO_DOC = -2**63


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(48)).astype(np.uint16)


def _build_shards(min_docs: int):
    """One packed index per shard; rows arrive sorted by shard."""
    def packed(shard, parts):
        rows = pd.concat(parts)
        keys = rows["line"].to_numpy(dtype=np.int64).view(np.uint64)
        index = PerfectHash(keys)
        order = np.argsort(index.places(keys))
        counts = np.minimum(rows["n_docs"].to_numpy(dtype=np.int64)[order], 2**32 - 1).astype(np.uint32)
        last = rows["last"].to_numpy(dtype=np.int64)[order][counts >= min_docs]
        return pd.DataFrame({"shard": [shard], "index": [pickle.dumps((index, _fingerprints(keys[order]), counts, last))]})

    def build(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts = None, []
        for batch in groups:
            for shard, rows in batch.groupby("shard", sort=True):
                if parts and shard != current:
                    yield packed(current, parts)
                    parts = []
                current = shard
                parts.append(rows)
        if parts:
            yield packed(current, parts)
    return build


def _look_up(min_docs: int):
    """Lines to drop.  Each shard's index arrives before its lookups."""
    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = None
        for batch in batches:
            starts = np.flatnonzero(batch["index"].notna().to_numpy())
            for begin, end in zip([0, *starts], [*starts, len(batch)]):
                part = batch.iloc[begin:end]
                if len(part) and part["index"].iloc[0] is not None:
                    phash, fingerprints, counts, last = index = pickle.loads(part["index"].iloc[0])
                    # Only shared lines have a last document.
                    rank, part = np.cumsum(counts >= min_docs) - 1, part.iloc[1:]
                if not len(part) or index is None:
                    continue
                lines = part["line"].to_numpy(dtype=np.int64).view(np.uint64)
                place = phash.places(lines)
                drop = (place >= 0) & (fingerprints[place] == _fingerprints(lines)) & (counts[place] >= min_docs)
                drop[drop] = last[rank[place[drop]]] != part["doc"].to_numpy(dtype=np.int64)[drop]
                yield part.loc[drop, ["doc", "version", "at"]]
    return look_up


def repeated_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Line numbers each document loses: ``doc, version, dropped`` for documents that lose any."""
    keys = F.transform(F.split(ascii_lower(F.coalesce("text", F.lit(""))), "\n"),
                       lambda line: F.btrim(line, F.lit(WHITESPACE)))
    lines = cut_lineage(docs.select(
        F.coalesce("doc_id", F.lit(NO_DOC)).alias("doc"), F.xxhash64("text").alias("version"),
        F.transform(keys, lambda key: F.when(F.length(key) >= min_chars, F.xxhash64(key))).alias("lines")))
    counted = cut_lineage(lines.select("doc", F.explode(F.array_distinct("lines")).alias("line")).dropna()
                          .groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc").alias("last")))
    n_shards = counted.count() // SHARD_KEYS + 1
    shard = F.pmod("line", F.lit(n_shards)).cast("int").alias("shard")
    index = (counted.select(shard, "line", "n_docs", "last").repartition("shard").sortWithinPartitions("shard")
             .mapInPandas(_build_shards(min_docs), "shard int, index binary"))
    asked = lines.select("doc", "version", F.posexplode("lines").alias("at", "line")).dropna()
    n_copies = lines.agg(F.sum(F.size("lines"))).first()[0] or 0
    n_copies = n_copies // (COPY_LOOKUPS * n_shards) + 8
    # Every shard is copied so that the lookups of a very common line spread over many tasks.
    none = [F.lit(0).alias(c) for c in ("doc", "version", "at", "line")]
    copies = index.select("shard", F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1))).alias("copy"), *none, "index")
    asked = asked.select(shard, F.pmod(F.xxhash64("doc", "at"), F.lit(n_copies)).cast("int").alias("copy"),
                         "doc", "version", "at", "line")
    return (copies.unionByName(asked, allowMissingColumns=True).repartition("shard", "copy")
            .sortWithinPartitions("shard", "copy", F.col("index").isNull())
            .mapInPandas(_look_up(min_docs), "doc long, version long, at int")
            .groupBy("doc", "version").agg(F.collect_set("at").alias("dropped")))


def _rebuilt_text(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    """The text without its dropped line numbers, with line counts."""
    kept, counts = [], []
    for text, gone in zip(texts, dropped):
        lines = (text or "").split("\n")
        gone = set() if gone is None else set(gone)
        kept.append("\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text)
        counts.append((len(lines), len(gone)))
    counts = np.array(counts, dtype=np.int64).reshape(-1, 2)
    return pd.DataFrame({"text": kept, "n_lines": counts[:, 0], "n_dropped": counts[:, 1]})


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    Keys shorter than ``min_chars`` code points always stay.  ``docs`` needs ``doc_id`` and
    ``text``; its columns are kept, with the new text in place of the old, and ``n_lines`` (before)
    and ``n_dropped`` replace columns of those names.  A null text has one empty line and stays
    null.  Each row counts as a document, and rows with the largest id all keep a line.  Rows
    without an id count as the smallest.
    """
    dropped = repeated_lines(docs, min_chars, min_docs)
    others = [c for c in docs.columns if c.lower() not in ("text", "n_lines", "n_dropped")]
    whole = docs.select(F.coalesce("doc_id", F.lit(NO_DOC)).alias("doc"), F.xxhash64("text").alias("version"),
                        F.struct(*others).alias("row"), "text")
    rebuilt = (whole.join(dropped.hint("shuffle_hash"), ["doc", "version"], "left").select("row", "text", "dropped"))
    rebuild = F.pandas_udf(_rebuilt_text, "text string, n_lines long, n_dropped long")
    new = rebuilt.withColumn("done", rebuild("text", "dropped"))
    order = [F.col(f"row.{c}") if c in others else F.col("done.text").alias(c) for c in docs.columns
             if c in others or c.lower() == "text"]
    return new.select(*order, "done.n_lines", "done.n_dropped")
