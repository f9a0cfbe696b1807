import re
from collections import Counter, defaultdict

from vitrina.llm import mixing


def targets_by_resharing(sizes, weights, cap):
    """Share all words by weight, cut what exceeds the caps and share it again until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > cap * sizes[s] + 1e-9}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = cap * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_targets_and_copies(corpus):
    rows = mixing.mix_sources(corpus).collect()
    texts = corpus.collect()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert Counter((r.doc_id, r.source, r.size) for r in rows) == Counter((d.doc_id, d.source, size(d.text))
                                                                          for d in texts)
    sizes = defaultdict(int)
    for d in texts:
        sizes[d.source] += size(d.text)
    want = targets_by_resharing(sizes, (5, 2, 1), 3)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * max(1, want[r.source])
        assert r.taken == r.copies * r.size <= 3 * r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
    for source, target in want.items():
        assert abs(taken[source] - target) <= 2 * largest[source]
    assert sorted(map(str, mixing.mix_sources(corpus.repartition(5)).collect())) == sorted(map(str, rows))


def test_mixed_corpus_holds_the_copies(odd_docs):
    decided = Counter()
    for r in mixing.mix_sources(odd_docs).collect():
        decided[r.doc_id] += r.copies
    mixed = mixing.take_mix(odd_docs)
    assert mixed.columns == [*odd_docs.columns, "copy"]
    assert Counter(r.doc_id for r in mixed.collect()) == +decided


def test_empty_table(odd_docs):
    assert mixing.mix_sources(odd_docs.limit(0)).collect() == []
    assert mixing.take_mix(odd_docs.limit(0)).collect() == []
