import random
from collections import Counter, defaultdict

import pandas as pd
import pyarrow as pa

from vitrina.llm import repeats


def by_hand(docs, length, keep_first):
    raw = [(-2**63 if i is None else i, (t or "").encode()) for i, t in docs]
    places = defaultdict(list)
    for n, (doc, text) in enumerate(raw):
        for s in range(len(text) - length + 1):
            places[text[s:s + length]].append((doc, s, n))
    gone = defaultdict(set)
    for found in places.values():
        for doc, s, n in sorted(found)[1 if keep_first else 0:] if len(found) > 1 else []:
            gone[n].update(range(s, s + length))
    for n, ((doc, text), (doc_id, _)) in enumerate(zip(raw, docs)):
        runs = sum(1 for i in gone[n] if i - 1 not in gone[n])
        yield doc_id, len(text), len(gone[n]), runs, bytes(b for i, b in enumerate(text) if i not in gone[n])


def test_matches_a_plain_search(spark, corpus):
    some = corpus.filter("length(text) < 3000 AND doc_id BETWEEN 10 AND 300").select("doc_id", "text").collect()
    passage = some[0].text[:700]
    # Invented texts around repeated passages, one of them periodic and one with itself repeated.
    docs = [(r.doc_id, r.text) for r in some] + [
        (5001, "start é " + passage + " end"), (5002, passage[50:600] + "x" + passage[100:650]), (5003, "ab" * 400),
        (5004, "=" * 900 + passage[:399]), (5005, None), (5006, ""), (5007, passage[:400]), (5008, passage[:399])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    for length, keep_first in ((400, False), (400, True), (150, False)):
        got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.remaining))
                      for r in repeats.remove_repeats(table, length, keep_first).collect())
        assert got == Counter(by_hand(docs, length, keep_first))


def test_odd_rows(odd_docs):
    assert repeats.remove_repeats(odd_docs).count() == odd_docs.count()
    assert repeats.remove_repeats(odd_docs.limit(0)).collect() == []


def test_slices_of_any_size_find_the_same_anchors(monkeypatch):
    texts = ["", "short", "abcdefgh" * 60, "x" * 130, "0123456789" * 31, "é" * 90]
    batch = pa.RecordBatch.from_pydict({"doc": list(range(6)), "version": [7] * 6, "text": texts})

    def found(size):
        monkeypatch.setattr(repeats, "SLICE", size)
        return sorted((doc, start, anchor) for part in repeats._find_anchors(100)([batch])
                      for doc, _, first, last, anchor in zip(*[c.to_pylist() for c in part.columns])
                      for start in range(first, last + 1))

    whole = found(10**6)
    assert len(whole) == sum(max(0, len(t.encode()) - 99) for t in texts)
    assert found(0) == found(7) == found(150) == found(400) == whole


def test_a_very_frequent_anchor_is_compared_in_small_parts(monkeypatch):
    # Invented documents that share a passage, each between words of its own, and some of them copied.
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = noise(500)
    docs = [(i, noise(150) + passage[rng.randrange(90):500 - rng.randrange(90)] + noise(150)) for i in range(60)]
    docs += [(100 + i, docs[i % 3][1]) for i in range(20)] + [(200, "=" * 700), (201, "=" * 650)]
    ranked = []
    whole = repeats.suffix_ties
    monkeypatch.setattr(repeats, "suffix_ties", lambda flat, length: ranked.append(len(flat)) or whole(flat, length))
    monkeypatch.setattr(repeats, "BLOCK", 3000)
    monkeypatch.setattr(repeats, "FREQUENT", 5)
    groups = [(i, 0, t) for i, t in docs]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*groups)], ["doc", "version", "text"])
    found = pd.concat([b.to_pandas() for b in repeats._find_anchors(400)([batch])])
    found["often"] = found.groupby("anchor")["anchor"].transform("size") > 5
    held = found.groupby("doc")[["anchor", "first", "last", "often"]].apply(lambda g: g.to_dict("records"))
    wanted = pa.RecordBatch.from_pydict({"doc": list(held.index), "version": [0] * len(held),
                                         "text": [dict(docs)[i] for i in held.index], "groups": list(held)})
    around = pd.concat([b.to_pandas() for b in repeats._cut_out(400)([wanted])]).sort_values("anchor")
    for keep_first in (False, True):
        gone = {i: set() for i, _ in docs}
        for part in repeats._compare(400, keep_first, 32)([around]):
            for row in part.itertuples():
                gone[row.doc].update(range(row.start, row.end))
        assert [(i, len(gone[i])) for i, _ in docs] == [(r[0], r[2]) for r in by_hand(docs, 400, keep_first)]
    # All surroundings of the passage's anchors take far more than a block.
    assert max(ranked) < 20_000 < around["around"].str.len().sum()


def test_a_task_may_hold_nothing_but_copies():
    rows = pd.DataFrame({"anchor": 7, "doc": range(5), "version": 0, "first": 3, "place": None, "around": [b"x" * 410] * 5})
    for keep_first in (False, True):
        found = pd.concat(repeats._compare(400, keep_first, 32)([rows]))
        assert [(r.doc, r.start, r.end) for r in found.itertuples()] == [(i, 3, 413) for i in range(keep_first, 5)]
