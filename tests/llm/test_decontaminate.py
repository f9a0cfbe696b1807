import re
from collections import Counter

from vitrina.llm import decontaminate


def words(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_hand(docs, items):
    windows = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item_id))
    lengths = {len(w) for w in windows}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (ids := windows.get(tuple(w[i:i + n]))):
                    hit.update(range(i, i + n))
                    found |= ids
        yield doc_id, len(w), len(hit), tuple(sorted(found))


def test_hits_match_a_plain_search(spark, sf001, corpus):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    items += [(9001, None), (9002, "..."), (9003, "One"), (9004, "several WINDOWS of text"), (9005, "a b c d e f g a"),
              (9006, items[0][1]), (9007, "ünï cödé i̇ı"), (9008, "fill several, windows of text")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = corpus.unionByName(spark.createDataFrame(
        [(8001, "x " + items[0][1], "s"), (8002, items[1][1][:200] + " y " + items[1][1], "s"),
         (8001, "another text under the same id", "s")], "doc_id long, text string, source string"))
    want = Counter(by_hand([(d.doc_id, d.text) for d in docs.collect()], items))
    got = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]))
                  for r in decontaminate.find_contamination(docs, benchmark).collect())
    assert got == want
    clean = Counter(d for d, _, n_hit, _ in want.elements() if not n_hit)
    assert Counter(r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == clean


def test_shuffled_join_gives_the_same(spark, sf001, corpus, monkeypatch):
    benchmark = spark.read.parquet(f"{sf001}/benchmark.parquet")
    key = lambda df: sorted(map(str, df.collect()))
    small = key(decontaminate.find_contamination(corpus, benchmark))
    monkeypatch.setattr(decontaminate, "BROADCAST_SHINGLES", 0)
    assert key(decontaminate.find_contamination(corpus, benchmark)) == small


def test_empty_tables(spark, odd_docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in decontaminate.find_contamination(odd_docs, nothing).collect()} == {0}
    assert decontaminate.drop_contaminated(odd_docs, nothing).count() == odd_docs.count()
    one = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert decontaminate.find_contamination(odd_docs.limit(0), one).collect() == []
    assert decontaminate.drop_contaminated(odd_docs, one).schema == odd_docs.schema
