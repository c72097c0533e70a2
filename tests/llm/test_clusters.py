"""Centroid clustering against a plain version that computes every distance anew."""

import hashlib
import math
import random

from pyspark.sql import functions as F

from motorlake.llm import clusters


def plain_clusters(vectors, k, rounds, size, scale, key):
    """Rows of (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)."""
    kept = [(i, tuple(math.floor(scale * x) for x in v)) for i, v in vectors
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (key(r[0]), r[1]))[:k]]

    def assign():
        out = []
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out.append((i, v, distances.index(min(distances)), min(distances)))
        return out

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            members = [v for _, v, cluster, _ in found if cluster == c]
            if members:
                centroids[c] = tuple(sum(part) // len(members) for part in zip(*members))
    found = assign()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, c, d, sum(e for *_, other, e in found if other == c), sum(e for *_, e in found), digest[c]) for i, _, c, d in found]


def by_hash(vec_id):
    return hashlib.sha256(f"3:{vec_id}".encode()).hexdigest()


def start_order():
    return F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)


def test_clusters_equal_plain_kmeans(spark):
    """Separate and mixed groups, ties, repeated rows and vectors that are left out."""
    rnd = random.Random(3)
    centres = [[rnd.gauss(0, 1) for _ in range(6)] for _ in range(7)]
    rows = [(i, [x + rnd.gauss(0, rnd.choice([0.1, 1.0])) for x in centres[i % 7]]) for i in range(700)]
    rows += [rows[0], (900, [0.0] * 6), (901, [0.0] * 6), (902, [1000.0, *[-1000.0] * 5])]
    odd = [(910, None), (911, []), (912, [1.0] * 5), (913, [1.0] * 5 + [None]), (914, [float("nan")] * 6), (915, [1.0] * 5 + [float("inf")])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, cluster string")
    for rounds in (0, 1, 10):
        found = clusters.cluster_vectors(table.repartition(5), start_order(), rounds=rounds, components=6)
        assert sorted(map(tuple, found.collect())) == sorted(plain_clusters(rows + odd, 8, rounds, 6, 1024, by_hash))


def test_few_vectors_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [5.0, 2.0]), (4, [1e30, 0.0])], "vec_id long, embedding array<float>")
    found = clusters.cluster_vectors(table, start_order(), components=2)
    assert sorted(map(tuple, found.collect())) == sorted(plain_clusters([(1, [1, 2]), (2, [1, 2]), (3, [5, 2])], 8, 10, 2, 1024, by_hash))
    assert clusters.cluster_vectors(table.limit(0), start_order(), components=2).collect() == []
    assert clusters.cluster_vectors(table, start_order()).collect() == []
