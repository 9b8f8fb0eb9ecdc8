"""Clusters against k-means written out vector by vector."""

import hashlib
import math
import random

from netscope.llm import centroids, queries

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def plain_clusters(rows, k, rounds, dim, scale=64):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dim and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centers = [v for _, v in first[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers)) for _, v in kept]

    for _ in range(rounds):
        near = assign()
        for j in range(len(centers)):
            own = [v for (_, v), (_, c) in zip(kept, near) if c == j]
            if own:
                centers[j] = [sum(x) // len(own) for x in zip(*own)]
    near = assign()
    return sorted((i or 0, c, d, sum(e for e, o in near if o == c), sum(e for e, _ in near), centers[c])
                  for (i, _), (d, c) in zip(kept, near))


def found(spark, rows, **options):
    table = spark.createDataFrame([(i, v, 0, "clash") for i, v in rows], SCHEMA).repartition(3)
    return sorted((r.id or 0, *r[1:]) for r in centroids.cluster(spark, table, **options).collect())


def test_random_vectors_with_ties(spark):
    rng = random.Random(5)
    rows = [(i, [rng.randrange(-4, 5) / 32 for _ in range(3)]) for i in range(300)]
    rows += [rows[7], (7, [1.0, 1.0, 1.0]), (None, [0.5, 0.5, 0.5]), (900, None), (901, [1.0]), (902, [1.0, None, 1.0]),
             (903, [1.0, float("nan"), 0.0]), (904, [float("inf")] * 3), (905, [])]
    assert found(spark, rows, k=7, dim=3) == plain_clusters(rows, 7, 3, 3)


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5, 0.5]), (2, [0.5, 0.5])]
    assert found(spark, rows, dim=2) == plain_clusters(rows, 16, 3, 2)
    assert found(spark, [], dim=2) == [] and found(spark, [(1, None)], dim=2) == []


def test_huge_components_are_bounded(spark):
    row, = found(spark, [(1, [3e38, -3e38])], dim=2)
    assert row[2] == 0 and row[5] == [centroids.LARGEST, -centroids.LARGEST]


def test_digest_of_final_centroid(spark, scratch):
    rows = [(i, [i / 64.0] * 64, 0, "clash") for i in range(40)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    expected = {r[0]: hashlib.sha256(",".join(map(str, r[5])).encode()).hexdigest()
                for r in plain_clusters([r[:2] for r in rows], 16, 3, 64)}
    assert {r.vec_id: r.centroid_sha256 for r in queries.vector_clusters(spark, scratch).collect()} == expected
