import zlib

import numpy as np

from vitrina.llm.toxicity import score_toxicity


def test_held_out_documents_are_told_apart(spark, sf001, corpus):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    truth = {r.doc_id: r.toxic for r in labels.collect()}
    rows = score_toxicity(corpus, labels).collect()
    assert len(rows) == corpus.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows if r.doc_id is not None)
    pairs = [(truth[r.doc_id], r.score) for r in rows if r.held_out and r.doc_id in truth]
    toxic, clean = ([s for t, s in pairs if t == want] for want in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.9


def test_without_labels_or_rows(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.predicted for r in score_toxicity(odd_docs, none).collect()} == {0}
    assert score_toxicity(odd_docs.limit(0), none).collect() == []
