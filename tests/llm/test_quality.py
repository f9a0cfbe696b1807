import re
from collections import Counter

from vitrina.llm import quality


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_match_a_plain_count(corpus):
    got = quality.score_quality(corpus).collect()
    want = Counter((d.doc_id, *by_hand(d.text)) for d in corpus.collect())
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
                   for r in got) == want
    for r in got:
        failed = r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words
        assert r.base_failed == failed and not (failed and r.kept)


def test_verdicts_agree_with_labels(spark, sf001, corpus):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    got = [(labels[r.doc_id], r.kept) for r in quality.score_quality(corpus).collect()
           if r.doc_id in labels and not r.base_failed]
    good = [kept for label, kept in got if label == 1]
    bad = [kept for label, kept in got if label == 0]
    assert sum(good) >= 0.97 * len(good) and sum(bad) <= 0.1 * len(bad)


def test_kept_rows_are_unchanged(odd_docs):
    kept = quality.keep_good(odd_docs)
    assert kept.schema == odd_docs.schema
    want = [r.doc_id for r in quality.score_quality(odd_docs).collect() if r.kept]
    assert Counter(r.doc_id for r in kept.collect()) == Counter(want)
    assert quality.keep_good(odd_docs.limit(0)).collect() == []


def test_rules_that_disagree_with_the_rest_lose_their_weight():
    # Two rules always agree, the third votes at random.
    patterns = [((1, 1, 1), 40), ((1, 1, -1), 40), ((-1, -1, 1), 10), ((-1, -1, -1), 10)]
    _, weights = quality.fit_rules(patterns)
    assert weights[0][1] > 2 and weights[0][-1] < -2
    assert abs(weights[2][1]) < 0.2 and abs(weights[2][-1]) < 0.2


def test_words_with_very_many_hyphens(spark):
    # Invented texts: one word of 200,000 parts joined by hyphens, with and without a broken end.
    rows = [(1, "a-" * 200_000 + "a"), (2, "a-" * 200_000), (3, "well-known don't stop.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.n_words for r in quality.score_quality(docs).collect()} == {1: 1, 2: 1, 3: 3}
