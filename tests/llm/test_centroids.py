import hashlib
import math
import random

import numpy as np

from quadrant.llm import queries
from quadrant.llm.centroids import CentroidLists, cluster

SCHEMA = "vec_id long, embedding array<float>, cluster string, key string"


def _expected(rows, count=8, rounds=10):
    """Clusters by the definition, one vector at a time."""
    kept = [(k, [math.floor(1024 * float(np.float32(x))) for x in v]) for k, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in start[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, vs in groups.items():
            centroids[i] = [sum(x) // len(vs) for x in zip(*vs)]
    found = [(k, *nearest(v)) for k, v in kept]
    total = {}
    for _, d, i in found:
        total[i] = total.get(i, 0) + d
    return sorted((k, i, d, total[i], sum(total.values()), hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest())
                  for k, d, i in found)


def test_query_equals_the_definition(spark, scratch):
    rng = random.Random(4)
    middles = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i * 7, [m + rng.gauss(0, 0.6) for m in rng.choice(middles)]) for i in range(250)]
    rows += [(5000 + i, rows[3][1]) for i in range(40)]  # equal vectors tie
    rows += [(9001, None), (9002, []), (9003, [0.5] * 63), (9004, [None] + [0.1] * 63), (9005, [math.nan] + [0.1] * 63),
             (9006, [math.inf] + [0.1] * 63), (9007, [-9000.0] * 64), (9008, [0.0] * 64)]
    spark.createDataFrame([(k, v, "clash", "clash") for k, v in rows], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    found = queries.clustered_embeddings(spark, scratch)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == _expected(rows)


def test_walk_finds_the_nearest_with_ties_and_few_dimensions():
    rng = np.random.default_rng(2)
    for dims, count in [(1, 5), (2, 9), (3, 1), (6, 40)]:
        centroids, vectors = rng.integers(-9, 9, (count, dims)), rng.integers(-12, 12, (500, dims))
        number, distance = CentroidLists(centroids).nearest(vectors)
        exact = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        assert (number == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_few_repeated_and_huge_vectors(spark):
    def run(rows):
        return cluster(spark.createDataFrame([(k, v, "", "") for k, v in rows], SCHEMA), dims=2).collect()
    assert run([]) == [] and run([(1, None)]) == []
    assert [(r.vec_id, r.distance) for r in run([(1, [0.5, 0.5])] * 3)] == [(1, 0)] * 3
    far = run([(None, [3e38, -3e38]), (1, [3e38, 3e38]), (2, [0.0, 0.0])])
    assert len(far) == 3 and all(r.distance == 0 for r in far)
