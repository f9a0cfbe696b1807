"""Score toxicity with a factorization machine over hashed terms.

A linear model adds up what each term says alone.  The factorization machine also gives every term
a short vector; two terms that appear together add the product of their vectors, so that an insult
next to the name of a group can weigh more than either.  It is fitted on a bounded sample of
labelled documents and then scores every text in whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .decontaminate import benchmark_words

BUCKETS = 2**22


def hashed_terms(text: Column) -> Column:
    """The distinct words of a text as hash buckets."""
    return F.array_distinct(F.transform(benchmark_words(F.coalesce(text, F.lit(""))),
                                        lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")))


class FactorizationMachine:
    """Logistic factorization machine over sets of terms, fitted by adaptive gradient steps.

    Terms seen in fewer than ``min_docs`` training documents are ignored, in training and after.  A
    term's value is not 1 but grows with how surely its documents differ from the rest, so that
    thousands of chance terms in a long text do not drown the few that matter.
    """

    # The value of a term that says nothing alone; it can still matter in pairs.  Chosen by threefold
    # cross-validation on labelled documents outside the held-out fifth, for the least log-loss.
    LEAST_VALUE = 0.1

    def __init__(self, factors: int = 4, min_docs: int = 4, epochs: int = 12, rate: float = 0.1,
                 shrink: float = 2e-4, seed: int = 5):
        self.factors, self.min_docs, self.epochs = factors, min_docs, epochs
        self.rate, self.shrink, self.seed = rate, shrink, seed
        self.terms, self.bias = np.array([], dtype=np.int64), -10.0
        self.weights, self.values = np.zeros((0, 1 + factors)), np.zeros(0)

    def _rows(self, terms: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Known terms as model rows, with the document each belongs to."""
        owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        if not len(self.terms):
            return owner[:0], owner[:0]
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        return place[known], owner[known]

    def _raw(self, rows: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and the summed vectors of each document."""
        values = self.weights[rows] * self.values[rows, None]
        sums = np.stack([np.bincount(owner, values[:, f], n) for f in range(1 + self.factors)], axis=1)
        squares = np.bincount(owner, (values[:, 1:] ** 2).sum(axis=1), n)
        return self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares), sums

    def fit(self, terms: np.ndarray, ends: np.ndarray, labels: np.ndarray) -> FactorizationMachine:
        found, place, counts = np.unique(terms, return_inverse=True, return_counts=True)
        share = np.clip(labels.mean(), 1e-4, 1 - 1e-4) if len(labels) else 1e-4
        self.bias = float(np.log(share / (1 - share)))
        positive = np.bincount(place, np.repeat(labels, np.diff(ends)), len(found))
        errors = np.abs(positive - counts * share) / np.sqrt(counts * share * (1 - share))
        common = counts >= self.min_docs
        self.terms, self.values = found[common], np.clip((errors[common] - 2) / 4, self.LEAST_VALUE, 2)
        rng = np.random.default_rng(self.seed)
        self.weights = np.zeros((len(self.terms), 1 + self.factors))
        self.weights[:, 1:] = rng.normal(0, 0.01, (len(self.terms), self.factors))
        rows, owner = self._rows(terms, ends)
        bounds = np.searchsorted(owner, np.arange(len(labels) + 1))
        past, bias_past = np.full_like(self.weights, 1e-6), 1e-6
        for _ in range(self.epochs):
            for docs in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 100)):
                picked = np.concatenate([np.arange(bounds[d], bounds[d + 1]) for d in docs]) if len(docs) else docs
                mine = np.repeat(np.arange(len(docs)), bounds[docs + 1] - bounds[docs])
                at = rows[picked]
                raw, sums = self._raw(at, mine, len(docs))
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[docs]) / max(1, len(docs))
                touched, slot = np.unique(at, return_inverse=True)
                pull = np.empty((len(at), 1 + self.factors))
                pull[:, 0] = error[mine]
                pull[:, 1:] = error[mine][:, None] * (sums[mine, 1:] - self.weights[at, 1:] * self.values[at, None])
                pull *= self.values[at, None]
                step = np.stack([np.bincount(slot, pull[:, f], len(touched)) for f in range(1 + self.factors)], axis=1)
                step += self.shrink * self.weights[touched]
                past[touched] += step ** 2
                self.weights[touched] -= self.rate * step / np.sqrt(past[touched])
                bias_past += error.sum() ** 2
                self.bias -= self.rate * error.sum() / np.sqrt(bias_past)
        return self

    def score(self, terms: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw, _ = self._raw(*self._rows(terms, ends), len(ends) - 1)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    ends = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False)[ends[0]:ends[-1]], ends - ends[0]


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic``; other columns
    are ignored.  The model learns from at most ``sample`` labelled documents outside the held-out
    fifth, picked by a hash of their id.  Texts without a known term, null and empty ones too, get
    the share of toxic documents as their score.  Without usable labels every score is near 0.
    """
    labelled = (labels.select("doc_id", "toxic").dropna().filter(~held_out(F.col("doc_id")))
                .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", "text").join(labelled, "doc_id")
            .select("doc_id", hashed_terms(F.col("text")).alias("terms"), F.col("toxic").cast("double").alias("toxic"))
            .orderBy("doc_id", F.hash("terms")).limit(sample).toArrow())
    model = FactorizationMachine()
    if rows.num_rows:
        terms, ends = _flat(rows.column("terms").combine_chunks())
        model.fit(terms, ends, rows.column("toxic").to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(*_flat(batch.column("terms")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select("doc_id", hashed_terms(F.col("text")).alias("terms")).mapInArrow(
        score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
