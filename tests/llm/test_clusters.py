import hashlib

import numpy as np

from vitrina.llm.clusters import LARGEST, Centroids, cluster_vectors


def plain_clusters(vectors, k=16, rounds=3):
    """Every vector compared with every centroid, in whole numbers."""
    points = np.array([np.floor(64 * np.array(v, float)) for _, v in vectors]).astype(int)
    hashes = [hashlib.sha256(f"1:{i}".encode()).hexdigest() for i, _ in vectors]
    centres = points[np.argsort(hashes)[:k]]
    for turn in range(rounds + 1):
        distances = ((points[:, None] - centres) ** 2).sum(axis=2)
        best = distances.argmin(axis=1)
        if turn < rounds:
            centres = np.array([points[best == c].sum(axis=0) // (best == c).sum() if (best == c).any() else centres[c]
                                for c in range(len(centres))])
    return best, distances.min(axis=1), centres


def test_equals_a_full_comparison(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    vectors = [(r.vec_id, r.embedding) for r in table.collect()]
    best, distance, centres = plain_clusters(vectors)
    members, clusters = cluster_vectors(table)
    assert {r.vec_id: (r.cluster, r.distance) for r in members.collect()} == {
        v[0]: (b, d) for v, b, d in zip(vectors, best, distance)}
    assert {r.cluster: (r.centroid, r.inertia) for r in clusters.collect()} == {
        c: (centres[c].tolist(), distance[best == c].sum()) for c in range(16)}


def test_bound_never_hides_the_nearest_centroid_or_a_tie():
    rng = np.random.default_rng(1)
    from vitrina.llm.clusters import rotate
    for size in (3, 1000, LARGEST):
        points = rng.integers(-size, size + 1, (400, 12))
        centres = np.concatenate([points[:5], points[:5], -points[5:9]])
        axes = np.linalg.qr(rng.normal(size=(12, 3)))[0]
        near, rest, _ = rotate(points, axes)
        best, distance = Centroids(centres, axes).nearest(points, near, rest)
        full = ((points[:, None] - centres) ** 2).sum(axis=2)
        assert (best == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


def test_unusable_and_repeated_vectors(spark):
    plain = [0.5] * 64
    rows = [(1, plain), (1, plain), (2, None), (3, []), (4, plain[1:]), (5, [None, *plain[1:]]), (6, [float("nan")] + plain[1:]),
            (7, [float("-inf")] + plain[1:]), (None, plain), (8, [3e38] * 64)]
    table = spark.createDataFrame([(*r, "x", 9) for r in rows], "vec_id long, embedding array<float>, cluster string, point int")
    members, clusters = cluster_vectors(table)
    found = sorted((r.vec_id or 0, r.distance) for r in members.collect())
    assert found == [(0, 0), (1, 0), (1, 0), (8, 0)]
    assert {c.centroid[0] for c in clusters.collect()} == {32, LARGEST}
    members, clusters = cluster_vectors(table.limit(0))
    assert members.collect() == clusters.collect() == []
    members, _ = cluster_vectors(table.limit(1))
    assert [(r.cluster, r.distance) for r in members.collect()] == [(0, 0)]
