import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

from vitrina.llm import lines
from vitrina.llm.hash_index import PerfectHash


def key(line):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def by_hand(docs):
    holders = defaultdict(list)
    for doc_id, text in docs:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(-2**63 if doc_id is None else doc_id)
    for doc_id, text in docs:
        split = (text or "").split("\n")
        kept = [x for x in split if len(key(x)) < 20 or len(holders[key(x)]) < 3
                or max(holders[key(x)]) == (-2**63 if doc_id is None else doc_id)]
        yield doc_id, len(split), len(split) - len(kept), "\n".join(kept)


def test_matches_a_plain_search(spark, corpus):
    common = "This Line is everywhere, ÉVEN here"
    more = [(10_000 + i, f"{i}\n  {common}\t\nown line number {i} of this text\n{common.upper() if i % 2 else common}", "s")
            for i in range(40)]
    docs = corpus.unionByName(spark.createDataFrame(more, "doc_id long, text string, source string"))
    want = Counter(by_hand([(d.doc_id, d.text) for d in docs.collect()]))
    got = Counter((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in lines.drop_repeated_lines(docs).collect())
    assert got == want


def test_many_shards_give_the_same(corpus, monkeypatch):
    digest = lambda df: hashlib.md5("".join(sorted(map(str, df.collect()))).encode()).hexdigest()
    one = digest(lines.drop_repeated_lines(corpus))
    monkeypatch.setattr(lines, "SHARD_KEYS", 7)
    assert digest(lines.drop_repeated_lines(corpus)) == one


def test_perfect_hash_has_a_place_for_every_key():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**64, 20_000, dtype=np.uint64))
    for n in (0, 1, 2, 9, len(keys)):
        assert sorted(PerfectHash(keys[:n]).places(keys[:n])) == list(range(n))


def test_extra_columns_and_empty_table(odd_docs):
    cleaned = lines.drop_repeated_lines(odd_docs)
    assert cleaned.columns == [*odd_docs.columns, "n_lines", "n_dropped"] and cleaned.count() == odd_docs.count()
    assert lines.drop_repeated_lines(odd_docs.limit(0)).collect() == []
