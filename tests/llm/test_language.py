import zlib

import numpy as np

from vitrina.llm.language import PAD, ByteNetwork, identify_language


def test_slopes_agree_with_small_changes_of_the_weights():
    network = ByteNetwork(["a", "b"], units=3)
    network.weights = {name: w.astype(float) for name, w in network.weights.items()}
    rng = np.random.default_rng(1)
    steps, labels = rng.integers(97, 100, (6, 5)), np.array([0, 1, 1, 0, 1])
    steps[4:, 2] = PAD
    _, slope = network.gradient(steps, labels)
    for name, w in network.weights.items():
        for at in list(np.argwhere(np.abs(slope[name]) > 1e-4))[::7]:
            at, loss = tuple(at), []
            for change in (1e-5, -2e-5):
                w[at] += change
                loss.append(network.gradient(steps, labels)[0])
            w[at] += 1e-5
            assert abs((loss[0] - loss[1]) / 2e-5 - slope[name][at]) < 1e-6


def test_pooling_in_blocks_is_the_mean_over_all_bytes_of_each_text():
    network = ByteNetwork(["a", "b", "c"])
    texts = [b"", b"x", b"ab" * 32, b"", bytes(range(256)) * 3, b"end"]
    ends = np.cumsum([0, *map(len, texts)])
    pooled = network.pool(np.frombuffer(b"".join(texts), np.uint8), ends, block=5)
    for text, found in zip(texts, pooled):
        windows = [list(text[i:i + 64]) for i in range(0, len(text), 64)]
        odds = [network.label(np.array(w + [PAD] * (64 - len(w)))[:, None])[:len(w), :, 0] for w in windows]
        want = np.concatenate(odds).mean(axis=0) if odds else np.zeros(3)
        assert np.allclose(found, want, atol=1e-5)


def test_held_out_documents_get_their_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    rows = identify_language(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(truth) and all(0 < r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows if r.held_out]) > 0.97


def test_odd_rows_each_get_an_answer(spark, odd_docs):
    from pyspark.sql import functions as F
    docs = odd_docs.withColumn("lang", F.when(F.col("doc_id") > 3, "en")).withColumn("score", F.lit("x"))
    rows = identify_language(docs).collect()
    assert len(rows) == docs.count()
    found = {r.doc_id: (r.lang_pred, r.score) for r in rows}
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[5][0] == "en"
    unlearned = identify_language(docs.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {(r.lang_pred, r.score) for r in unlearned} == {("und", 0.0)}
    assert identify_language(docs.limit(0)).collect() == []
