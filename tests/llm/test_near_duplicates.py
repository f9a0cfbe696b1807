import random
import re

import pytest

from vitrina.llm.components import connected_components
from vitrina.llm.near_duplicates import keep_one_of_each, near_duplicates
from vitrina.session import cut_lineage


def shingle_set(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()


def least_reachable(nodes, links):
    parent = {x: x for x in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in nodes}


def near_copies(base, first_id, count, edits, seed):
    """Invented copies of ``base``, each with a few words changed."""
    rng = random.Random(seed)
    for i in range(count):
        words = base.split(" ")
        for _ in range(rng.randint(0, edits)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        yield first_id + i, " ".join(words), "s"


@pytest.mark.parametrize("n,percent", [(3, 85), (5, 80)])
def test_components_match_all_pairs(spark, corpus, n, percent):
    rng = random.Random(5)
    base = " ".join(f"w{rng.randrange(5000)}" for _ in range(300))
    chain = [(30_000 + i, " ".join(f"c{k}" for k in range(i * 8, i * 8 + 200)), "s") for i in range(12)]
    made = [*near_copies(base, 20_000, 150, 14, 1), *chain]
    docs = corpus.filter("doc_id < 400 AND doc_id > 9").unionByName(
        spark.createDataFrame(made, "doc_id long, text string, source string"))
    sets = {r.doc_id: shingle_set(r.text, n) for r in docs.collect()}
    ids = sorted(sets)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = least_reachable(ids, links)
    got = {r.doc_id: r for r in near_duplicates(docs, n, percent).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (want[i] == i) for i, r in got.items())


def test_odd_rows(odd_docs):
    got = near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count() and all(r.kept for r in got)
    kept = keep_one_of_each(odd_docs)
    assert kept.schema == odd_docs.schema and kept.count() == odd_docs.count()
    assert near_duplicates(odd_docs.limit(0)).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5000, 5000), (77, 78), (78, 77)]
    nodes = {x for a, b in links if a != b for x in (a, b)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == least_reachable(nodes, [x for x in links if x[0] != x[1]])


def test_documents_alone_in_all_buckets_are_gone_through_once(spark, monkeypatch):
    # Invented texts: three versions of one and many that resemble nothing.
    texts = [" ".join(f"t{i}_{k}" for k in range(60)) for i in range(40)]
    texts += [texts[0] + " more", texts[0] + " words"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed = []

    def watch(df):
        done = cut_lineage(df)
        if {"bands", "component"} <= set(done.columns):
            placed.append({r.doc for r in done.collect()})
        return done

    monkeypatch.setattr("vitrina.llm.near_duplicates.cut_lineage", watch)
    found = {r.doc_id: r.component_id for r in near_duplicates(table).collect()}
    assert found == {i: 0 if i >= 40 else i for i in range(42)}
    assert placed and all(docs == {0, 40, 41} for docs in placed)
