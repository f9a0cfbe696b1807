"""Name the language of each text with a bidirectional recurrent network over its bytes.

Two gated recurrent networks read a text, one from each end, so every position is judged by what
stands on both sides of it.  Each position gets a probability for every language, and their mean is
the verdict on the document.  Texts are read in windows, many at a time, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 64
# Fills the end of a window that the text does not reach.
PAD = 256
UNDETERMINED = "und"


class ByteNetwork:
    """Gated recurrent units in both directions over windows of bytes, with a label for each position.

    Arrays are laid out (step, direction, unit, window).  The three blocks of units in ``inputs`` and
    ``links`` are the update gate, the reset gate and the new state.
    """

    def __init__(self, languages: list[str], units: int = 8, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages, self.units = languages, units
        self.weights = {
            "inputs": rng.normal(0, 0.1, (2, 3 * units, PAD + 1)),
            "links": rng.normal(0, units ** -0.5, (2, 3 * units, units)),
            "output": rng.normal(0, 0.1, (len(languages), 2 * units)),
            "bias": np.zeros((len(languages), 1)),
        }
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def _states(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The states of both directions at every position of ``steps`` (position, window)."""
        inputs, links, units = self.weights["inputs"], self.weights["links"], self.units
        length, n = steps.shape
        steps = steps.astype(np.intp, copy=False)
        states = np.empty((length, 2, units, n), inputs.dtype)
        state = np.zeros((2, units, n), inputs.dtype)
        read, linked = np.empty((2, 3 * units, n), inputs.dtype), np.empty((2, 3 * units, n), inputs.dtype)
        for t in range(length):
            np.take(inputs[0], steps[t], axis=1, out=read[0], mode="clip")
            np.take(inputs[1], steps[length - 1 - t], axis=1, out=read[1], mode="clip")
            np.matmul(links, state, out=linked)
            gates = read[:, :2 * units] + linked[:, :2 * units]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            new = gates[:, units:] * linked[:, 2 * units:]
            new += read[:, 2 * units:]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((state.copy(), gates, new, linked[:, 2 * units:].copy()))
            state -= new
            state *= gates[:, :units]
            state += new
            states[t, 0], states[length - 1 - t, 1] = state
        return states

    def label(self, steps: np.ndarray) -> np.ndarray:
        """The probability of each language at every position: (position, language, window)."""
        return self._output(self._states(steps))

    def _output(self, states: np.ndarray) -> np.ndarray:
        flat = states.reshape(len(states), 2 * self.units, -1)
        odds = np.matmul(self.weights["output"], flat)
        odds += self.weights["bias"]
        np.exp(np.clip(odds, -40, 40, out=odds), out=odds)
        odds /= odds.sum(axis=1, keepdims=True)
        return odds

    def gradient(self, steps: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy of all positions within the texts, and its slope for every weight."""
        units, links = self.units, self.weights["links"]
        trace: list = []
        states = self._states(steps, trace)
        odds = self._output(states)
        length, n = steps.shape
        inside = (steps != PAD).astype(odds.dtype)
        inside /= inside.sum()
        loss = -(np.log(odds[:, labels, np.arange(n)] + 1e-30) * inside).sum()
        odds[:, labels, np.arange(n)] -= 1
        odds *= inside[:, None]
        flat = states.reshape(length, 2 * units, n)
        slope = {"output": np.matmul(odds, flat.transpose(0, 2, 1)).sum(axis=0),
                 "bias": odds.sum(axis=(0, 2))[:, None], "links": np.zeros_like(links)}
        pull = np.matmul(self.weights["output"].T, odds).reshape(states.shape)
        back = np.zeros_like(states[0])
        on_inputs = np.empty((2, 3 * units, length, n), odds.dtype)
        for t in range(length - 1, -1, -1):
            before, gates, new, linked = trace[t]
            keep, reset = gates[:, :units], gates[:, units:]
            back[0] += pull[t, 0]
            back[1] += pull[length - 1 - t, 1]
            on_new = back * (1 - keep) * (1 - new ** 2)
            on_gates = np.concatenate([back * (before - new), on_new * linked], axis=1) * (2 * gates * (1 - gates))
            on_links = np.concatenate([on_gates, on_new * reset], axis=1)
            slope["links"] += np.matmul(on_links, before.transpose(0, 2, 1))
            back = back * keep + np.matmul(links.transpose(0, 2, 1), on_links)
            drive = np.concatenate([on_gates, on_new], axis=1)
            on_inputs[0, :, t], on_inputs[1, :, length - 1 - t] = drive
        read = steps.ravel()
        slope["inputs"] = np.array([[np.bincount(read, row.ravel(), PAD + 1) for row in side] for side in on_inputs])
        return float(loss), slope

    def fit(self, windows: np.ndarray, labels: np.ndarray, passes: int = 6, batch: int = 128,
            rate: float = 0.01, seed: int = 4) -> ByteNetwork:
        """Learn by backpropagation through time with adaptive steps that shrink towards the end."""
        rng = np.random.default_rng(seed)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        spread = {name: np.zeros_like(w) for name, w in self.weights.items()}
        parts = [p for _ in range(passes) for p in np.array_split(rng.permutation(len(labels)), -(-len(labels) // batch))]
        for i, part in enumerate(parts):
            _, slope = self.gradient(windows[part].T, labels[part])
            size = np.sqrt(sum((s ** 2).sum() for s in slope.values()))
            for name, w in self.weights.items():
                step = slope[name] / max(1.0, size)
                mean[name] += 0.1 * (step - mean[name])
                spread[name] += 0.01 * (step ** 2 - spread[name])
                scale = np.sqrt(spread[name] / (1 - 0.99 ** (i + 1))) + 1e-6
                w -= rate * (1 - i / len(parts)) * mean[name] / (1 - 0.9 ** (i + 1)) / scale
        return self

    def pool(self, data: np.ndarray, ends: np.ndarray, block: int = 1024) -> np.ndarray:
        """The mean probability of each language over all bytes of each text; zeros for empty texts.

        Text i is ``data[ends[i]:ends[i + 1]]``.  At most ``block`` windows are held at a time.
        """
        sizes = np.diff(ends)
        counts = -(-sizes // WINDOW)
        first = np.concatenate([[0], np.cumsum(counts)])
        sums = np.zeros((len(sizes), len(self.languages)))
        for start in range(0, int(first[-1]), block):
            window = np.arange(start, min(start + block, int(first[-1])))
            owner = np.searchsorted(first, window, side="right") - 1
            at = ends[owner] + (window - first[owner]) * WINDOW + np.arange(WINDOW)[:, None]
            outside = at >= ends[owner + 1]
            steps = data[np.minimum(at, len(data) - 1)].astype(np.intp)
            steps[outside] = PAD
            odds = self.label(steps)
            odds *= ~outside[:, None]
            np.add.at(sums, owner, odds.sum(axis=0).T)
        return sums / np.maximum(sizes, 1)[:, None]


def held_out(doc_id: Column) -> Column:
    """A fixed third of all ids, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _learn(docs: DataFrame, sample: int, pieces: int) -> ByteNetwork | None:
    """A network fitted on up to ``pieces`` windows, spread over the text, of ``sample`` documents."""
    raw = F.col("text").cast("binary")
    size = F.octet_length("text")
    spread = F.transform(F.sequence(F.lit(0), F.least(F.lit(pieces), F.ceil(size / WINDOW).cast("int")) - 1),
                         lambda i: F.substring(raw, (i * F.greatest(size - WINDOW, F.lit(0)).cast("long") / pieces)
                                               .cast("int") + 1, F.lit(WINDOW)))
    known = docs.filter(~held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    # Every task would send its own ``sample`` rows; twice the wanted share of hashes keeps that to a few each.
    share = min(1.0, 2 * sample / max(known.count(), 1))
    highest = min(int((2 * share - 1) * 2**63), 2**63 - 1)
    order = F.xxhash64("doc_id")
    rows = (known.filter((order <= highest) & F.col("text").rlike(r"\p{L}"))
            .select(order.alias("order"), "doc_id", "lang", spread.alias("windows"))
            .orderBy("order", "doc_id", "lang", F.hash("windows")).limit(sample).select("lang", "windows").collect())
    if not rows:
        return None
    languages = sorted({row.lang for row in rows})
    windows = np.array([list(w) + [PAD] * (WINDOW - len(w)) for row in rows for w in row.windows], np.int16)
    labels = np.array([languages.index(row.lang) for row in rows for _ in row.windows])
    return ByteNetwork(languages).fit(windows, labels)


def identify_language(docs: DataFrame, sample: int = 4_000, pieces: int = 6) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.  The network learns
    from windows of at most ``sample`` documents with a known language outside the held-out third,
    picked by a hash of their id, so a language rarer than that is not learned.  It then reads all of
    every text.  ``score`` is the mean probability of the named language over the text's bytes.

    Texts that are null, empty or without any letter get ``und`` and score 0, as do all texts when
    there is nothing to learn from.  Repeated rows are each answered.
    """
    network = _learn(docs, sample, pieces)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            pooled = network.pool(data, ends)
            best = pooled.argmax(axis=1)
            scores = np.minimum(pooled[np.arange(len(best)), best], 1.0)
            named = pa.array(network.languages).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), named, pa.array(scores, mask=np.diff(ends) == 0)],
                                             ["doc_id", "named", "mean"])

    lettered = docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    if network is None:
        scored = lettered.select("doc_id", F.lit(None).cast("string").alias("named"), F.lit(None).cast("double").alias("mean"))
    else:
        id_type = docs.schema["doc_id"].dataType.simpleString()
        scored = lettered.mapInArrow(name, f"doc_id {id_type}, named string, mean double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         F.when(F.col("mean").isNull(), UNDETERMINED).otherwise(F.col("named")).alias("lang_pred"),
                         F.coalesce("mean", F.lit(0.0)).alias("score"))
