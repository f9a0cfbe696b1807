"""Remove long byte strings that occur more than once, by suffix order within shards.

Two equal strings have the same least fingerprint at the same place inside them.  That place, the
anchor, decides which shard compares them, so all occurrences of a string of ``length`` bytes meet
although no shard sees the whole corpus.  Only anchors found more than once send their surroundings.
A shard puts the suffixes there in order of their first ``length`` bytes, by doubling the length
compared.  Suffixes that tie have a common prefix of at least ``length``; one with an earlier
position among its ties has a longest previous factor of at least that.

Very frequent anchors are divided: strings that are equal have the anchor equally far from their
start, so starts are grouped by that distance and by the bytes that all strings of a group share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir

ANCHOR = 64
# Bytes of surroundings a task ranks at once.
BLOCK = 4_000_000
PLACE_BITS = np.uint64(30)
# An anchor found more often than this is divided before its surroundings are sent.
FREQUENT = 5000
# Distances from the anchor that stay together when it is first divided.
WIDTH = 128
COLUMNS = ["anchor", "doc", "version", "first", "place", "around"]
TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
# Bytes of text searched for anchors at a time.
SLICE = 2_000_000


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column in one array, and where each text begins and ends."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return flat[ends[0]:ends[-1]], ends - ends[0]


def fingerprints(flat: np.ndarray) -> np.ndarray:
    """A fingerprint of the ``ANCHOR`` bytes from each place on."""
    prints = (flat.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    size, scale = 1, np.uint64(0xD1342543DE82EF95)
    while size < ANCHOR:
        prints = prints[:-size] * scale + prints[size:]
        scale, size = np.uint64(int(scale) ** 2 % 2**64), 2 * size
    prints ^= prints >> np.uint64(31)
    prints *= np.uint64(0xBF58476D1CE4E5B9)
    return prints


def anchors(flat: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Group the starts of all strings of ``length`` bytes inside the texts by their anchor.

    Returns text number, first start, last start and fingerprint of each group; the starts of a
    group follow one another.
    """
    n = len(flat) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.int64))
    prints = fingerprints(flat)
    # The least fingerprint wins, the first of equal ones; the low bits tell where it is.
    least = (prints >> PLACE_BITS << PLACE_BITS) | np.arange(len(prints), dtype=np.uint64)
    span, size = length - ANCHOR + 1, 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[span - size:span - size + n])
    place = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[:n]
    inside = np.arange(n) + length <= ends[text + 1]
    starts = np.flatnonzero(inside)
    if not len(starts):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    new = np.flatnonzero(np.diff(place[starts], prepend=-1) | (np.diff(text[starts], prepend=-1)))
    last = starts[np.append(new[1:], len(starts)) - 1]
    first = starts[new]
    owner = text[first]
    return owner, first - ends[owner], last - ends[owner], prints[place[first]].view(np.int64)


def _find_anchors(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, ends = _bytes(batch.column("text"))
            for at, to, skipped in _slices(ends, length):
                begin = ends[at] + skipped
                part = np.minimum(ends[at:to + 1], begin + SLICE + length) if to == at + 1 else ends[at:to + 1]
                part = np.maximum(part, begin)
                owner, first, last, prints = anchors(flat[begin:part[-1]], part - begin, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(owner + at)), batch.column("version").take(pa.array(owner + at)),
                     pa.array(first + skipped), pa.array(last + skipped), pa.array(prints)], ["doc", "version", "first", "last", "anchor"])
    return find


def _slices(ends: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """Texts ``at`` up to ``to`` that are searched together, about ``SLICE`` bytes.

    A longer text is searched alone, from ``skipped`` bytes on; its slices overlap, so that every
    string of ``length`` bytes is whole in one of them.
    """
    at = 0
    while at < len(ends) - 1:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE, side="right")) - 1)
        size = int(ends[at + 1] - ends[at])
        for skipped in range(0, max(size - length + 1, 1), SLICE + 1) if to == at + 1 else [0]:
            yield at, to, skipped
        at = to


def anchor_places(anchor: list, around: list) -> np.ndarray:
    """How far into its surroundings each anchor first stands."""
    sizes = np.array([len(x) for x in around])
    prints = fingerprints(np.frombuffer(b"".join(around), dtype=np.uint8))
    owner = np.repeat(np.arange(len(around)), sizes)[:len(prints)]
    found = np.flatnonzero(prints == np.array(anchor, dtype=np.int64).view(np.uint64)[owner])
    return found[np.unique(owner[found], return_index=True)[1]] - np.cumsum(sizes) + sizes


def divide(anchor: int, at: int, around: bytes, length: int, width: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Parts of the surroundings of an anchor ``at`` bytes into them, by its distance from the starts.

    Yields a new key, how far the part is into the surroundings, where the anchor is in the part, and
    the part.  Equal strings have equal keys: up to ``width`` distances share a part, and the key
    stands for the bytes that strings at all these distances have in common.
    """
    last = len(around) - length
    for block in range((at - last) // width, at // width + 1):
        latest, earliest = at - block * width, at - (block + 1) * width + 1
        low, high = max(earliest, 0), min(latest, last)
        core = hashlib.blake2b(around[latest:earliest + length], digest_size=8, key=b"%d %d" % (anchor, block))
        yield int.from_bytes(core.digest(), "little", signed=True), low, at - low, around[low:high + length]


def _cut_out(length: int):
    """The bytes that the strings of each wanted group cover; ``place`` tells where a frequent anchor is in them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, often = [], []
            for doc, version, text, groups in zip(*[batch.column(c).to_pylist() for c in (
                    "doc", "version", "text", "groups")]):
                raw = text.encode()
                for g in groups:
                    row = g["anchor"], doc, version, g["first"], None, raw[g["first"]:g["last"] + length]
                    (often if g["often"] else rows).append(row)
                if len(rows) + len(often) > 20_000:
                    yield _record(rows + _parts(often))
                    rows, often = [], []
            if rows or often:
                yield _record(rows + _parts(often))

    def _parts(often):
        places = anchor_places([r[0] for r in often], [r[5] for r in often]).tolist() if often else []
        return [(key, doc, version, first + skipped, place, part)
                for (anchor, doc, version, first, _, around), at in zip(often, places)
                for key, skipped, place, part in divide(anchor, at, around, length, min(WIDTH, length // 2))]

    def _record(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), TYPES)], COLUMNS)
    return cut


def suffix_ties(flat: np.ndarray, length: int) -> np.ndarray:
    """Rank every suffix by its first ``length`` bytes; equal ranks mean equal strings.

    Positions with fewer than ``length`` bytes after them get ranks of no meaning.
    """
    padded = np.concatenate([flat, np.zeros(length + 8, dtype=np.uint8)])
    key = np.zeros(len(flat), dtype=np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + len(flat)]
    rank, size = np.unique(key, return_inverse=True)[1].astype(np.uint64), 8
    while size < length:
        step = min(size, length - size)
        after = np.concatenate([rank[step:], np.zeros(step, dtype=np.uint64)])[:len(rank)]
        rank, size = np.unique((rank << np.uint64(32)) | after, return_inverse=True)[1].astype(np.uint64), size + step
    return rank.astype(np.int64)


def _repeated(rows: pd.DataFrame, length: int, keep_first: bool) -> pd.DataFrame:
    """Runs of repeated starts among the surroundings of whole anchors."""
    # Equal surroundings are ranked once.
    code, distinct = pd.factorize(rows["around"])
    sizes = np.array([len(x) for x in distinct])
    begins = np.cumsum(sizes) - sizes
    # An anchor with one form of surroundings ties with nothing but its copies and needs no ranks.
    anchor = np.empty(len(distinct), dtype=np.int64)
    anchor[code] = rows["anchor"].to_numpy()
    _, group, forms = np.unique(anchor, return_inverse=True, return_counts=True)
    mixed = np.repeat(forms[group] > 1, sizes)
    ties = np.arange(len(mixed)) + len(mixed)
    ties[mixed] = suffix_ties(np.frombuffer(b"".join(distinct), dtype=np.uint8)[mixed], length)
    # Copies of the same surroundings repeat the same strings, so starts are judged once for all of them.
    counts = sizes - length + 1
    form = np.repeat(np.arange(len(distinct)), counts)
    offset = np.arange(len(form)) - np.repeat(np.cumsum(counts) - counts, counts)
    tie = ties[begins[form] + offset]
    repeated = np.bincount(tie, np.bincount(code)[form])[tie] > 1
    doc, version, first = [rows[c].to_numpy() for c in ("doc", "version", "first")]
    if keep_first:
        # Only the first copy can hold the first occurrence of a string; it has starts of its own.
        order = np.lexsort((first, version, doc))
        lowest = order[np.unique(code[order], return_index=True)[1]]
        order = np.lexsort((offset + first[lowest][form], version[lowest][form], doc[lowest][form], tie))
        kept = np.zeros(len(form), dtype=bool)
        kept[order] = np.diff(tie[order], prepend=-1) != 0
        repeated, offset = np.concatenate([repeated, repeated & ~kept]), np.tile(offset, 2)
        form = np.concatenate([form, form + len(distinct)])
        code = code.copy()
        code[lowest] += len(distinct)
    hit = np.flatnonzero(repeated)
    if not len(hit):
        return pd.DataFrame({c: np.zeros(0, dtype=np.int64) for c in ("doc", "version", "start", "end")})
    new = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(form[hit], prepend=-1) != 0))
    last = np.append(new[1:], len(hit)) - 1
    runs = np.bincount(form[hit[new]], minlength=2 * len(distinct))
    row = np.repeat(np.arange(len(rows)), runs[code])
    run = np.arange(len(row)) + np.repeat((np.cumsum(runs) - runs)[code] - np.cumsum(runs[code]) + runs[code], runs[code])
    return pd.DataFrame({"doc": doc[row], "version": version[row], "start": first[row] + offset[hit[new]][run],
                         "end": first[row] + offset[hit[last]][run] + length})


def _whole_anchors(rows: pd.DataFrame, length: int, keep_first: bool, width: int) -> Iterator[pd.DataFrame]:
    """Compare all surroundings of some anchors, after dividing anchors with too many different ones."""
    forms = rows[rows["place"].notna()].drop_duplicates(["anchor", "around"])
    sizes = forms["around"].str.len().groupby(forms["anchor"]).sum()
    large = rows["anchor"].isin(sizes.index[sizes > BLOCK]) if width else np.zeros(len(rows), dtype=bool)
    if not large.all():
        yield _repeated(rows[~large].reset_index(drop=True), length, keep_first)
    if large.any():
        parts = pd.DataFrame([
            (key, doc, version, first + skipped, place, part)
            for anchor, doc, version, first, at, around in rows.loc[large, COLUMNS].itertuples(index=False)
            for key, skipped, place, part in divide(anchor, int(at), around, length, width)], columns=COLUMNS).sort_values("anchor")
        slices = (parts.iloc[i:i + 10_000] for i in range(0, len(parts), 10_000))
        yield from _compare(length, keep_first, width // 4)(slices)


def _compare(length: int, keep_first: bool, width: int):
    """Rows arrive sorted by anchor; whole anchors are compared, several at a time."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, known = [], 0, {}
        for batch in batches:
            if batch.empty:
                continue
            # Equal surroundings are held once.
            held.append(batch.assign(around=[known.setdefault(x, x) for x in batch["around"]]))
            size += int(batch["around"].str.len().sum())
            last = batch["anchor"].iloc[-1]
            if size < BLOCK or held[0]["anchor"].iloc[0] == last:
                continue
            rows = pd.concat(held, ignore_index=True)
            open_anchor = rows["anchor"] == last
            yield from _whole_anchors(rows[~open_anchor], length, keep_first, width)
            held = [rows[open_anchor]]
            size, known = int(held[0]["around"].str.len().sum()), {x: x for x in held[0]["around"]}
        if held:
            yield from _whole_anchors(pd.concat(held, ignore_index=True), length, keep_first, width)
    return compare


def repeated_spans(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Byte ranges to remove: ``doc, version, spans`` (sorted, apart) for documents that have any.

    ``docs`` has ``doc``, ``version`` and ``text``.
    """
    spark, schema = docs.sparkSession, "doc long, version long, first long, last long, anchor long"
    # A table takes less room than a checkpoint, which is not compressed.
    path = run_dir(spark, "repeated_spans")
    docs.mapInArrow(_find_anchors(length), schema).write.parquet(path)
    groups = spark.read.schema(schema).parquet(path)
    common = groups.groupBy("anchor").agg(F.count("*").alias("seen")).filter("seen > 1").select(
        "anchor", (F.col("seen") > FREQUENT).alias("often"))
    wanted = (groups.join(common, "anchor").groupBy("doc", "version")
              .agg(F.collect_set(F.struct("anchor", "first", "last", "often")).alias("groups")))
    around = (docs.join(wanted.hint("shuffle_hash"), ["doc", "version"])
              .select("doc", "version", "text", "groups")
              .mapInArrow(_cut_out(length), "anchor long, doc long, version long, first long, place int, around binary"))
    spans = (around.repartition("anchor").sortWithinPartitions("anchor")
             .mapInPandas(_compare(length, keep_first, min(WIDTH, length // 2) // 4), "doc long, version long, start long, end long"))
    return spans.groupBy("doc", "version").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))


def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """What is left of each text, with its size and how much was removed."""
    out = []
    for text, cuts in zip(texts, spans):
        raw = (text or "").encode()
        kept, done, removed, runs = [], 0, 0, 0
        for cut in (cuts if cuts is not None else []):
            start, end = max(cut["start"], done), cut["end"]
            if end <= done:
                continue
            if cut["start"] > done or not runs:
                kept.append(raw[done:start])
                runs += 1
            removed += end - start
            done = end
        kept.append(raw[done:])
        left = b"".join(kept)
        out.append((left, len(raw), removed, runs))
    return pd.DataFrame(out, columns=["left", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """What is left of each document once repeated strings of ``length`` bytes are gone.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are compared as UTF-8
    and matches never cross documents.  With ``keep_first`` the occurrence in the smallest document,
    and there the first, stays; without it every occurrence goes.  Returns one row per input row:
    ``doc_id, remaining`` (bytes, which may cut a character), ``n_bytes, n_removed, n_spans``.
    Null texts count as empty; rows without an id come first.
    """
    # Rows that repeat each other must still count as several occurrences.
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(-2**63)).alias("doc"), F.xxhash64("text").alias("version"), "text")
    spans = repeated_spans(keyed.select("doc", "version", "text"), length, keep_first)
    cut = F.pandas_udf(_without, "left binary, n_bytes long, n_removed long, n_spans long")
    return (keyed.join(spans.hint("shuffle_hash"), ["doc", "version"], "left")
            .select("doc_id", cut("text", "spans").alias("cut"))
            .select("doc_id", F.col("cut.left").alias("remaining"), "cut.n_bytes", "cut.n_removed", "cut.n_spans"))
