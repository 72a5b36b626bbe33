import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeroload.llm.clustering import cluster_vectors, embedding_clusters, nearest, pivot_distances
from aeroload.llm.vector_codes import CellCache, compress_vectors, embedding_codes

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, error string"


def vectors(n, size=64, seed=0):
    """Made-up vectors around a few centres, with odd rows: NULL, short, NaN, infinite and repeated vectors."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.3, (5, size))
    rows = [(i, np.float32(centres[i % 5] + rng.normal(0, 0.1, size)).tolist(), (i % 3) or None) for i in range(n)]
    whole = rows[3][1]
    return rows + [rows[7], (n, rows[8][1], 9), (n + 1, None, 1), (n + 2, whole[:-1], 1), (n + 3, [None, *whole[1:]], 1),
                   (n + 4, [float("nan"), *whole[1:]], 1), (n + 5, [*whole[1:], float("-inf")], None), (n + 6, [], 2)]


def usable(rows, scale):
    return [(i, [int(np.floor(float(x) * scale)) for x in v], label) for i, v, label in rows
            if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]


def closest(v, points):
    distances = [sum((a - b) ** 2 for a, b in zip(v, p)) for p in points]
    return distances.index(min(distances)), min(distances)


def mean(points):
    return [sum(column) // len(points) for column in zip(*points)]


def kmeans(points, centroids, rounds):
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for p in points:
            groups[closest(p, centroids)[0]].append(p)
        centroids = [mean(g) if g else c for g, c in zip(groups, centroids)]
    return centroids


@pytest.fixture()
def stored(spark, tmp_path):
    def write(rows):
        spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(3).write.parquet(
            str(tmp_path / "embeddings.parquet"))
        return str(tmp_path)
    return write


def test_clusters_equal_plain_k_means(spark, stored):
    rows = vectors(150)
    kept = usable(rows, 1024)
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:8]
    centroids = kmeans([v for _, v, _ in kept], [v for _, v, _ in start], 10)
    best = [(i, *closest(v, centroids)) for i, v, _ in kept]
    of_cluster = {c: sum(d for _, k, d in best if k == c) for c in range(8)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    expected = [(i, c, d, of_cluster[c], sum(of_cluster.values()), digest[c]) for i, c, d in best]
    found = embedding_clusters(spark, stored(rows))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_codes_equal_plain_product_quantisation(spark, stored):
    rows = vectors(150, seed=1)
    kept = usable(rows, 4096)
    cut = lambda v: [v[p * 8:p * 8 + 8] for p in range(8)]
    first = sorted(kept, key=lambda r: r[:2])[:16]
    books = [kmeans([cut(v)[p] for _, v, _ in kept], [cut(v)[p] for _, v, _ in first], 6) for p in range(8)]
    codes = [(i, [closest(part, book) for part, book in zip(cut(v), books)], label) for i, v, label in kept]
    errors = [(i, "".join(f"{n:02x}" for n, _ in code), sum(d for _, d in code), label) for i, code, label in codes]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    expected = [(i, code, e, sum(x for _, _, x, other in errors if other == label), digest) for i, code, e, label in errors]
    found = embedding_codes(spark, stored(rows))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [0.5] * 64, None)], [(2, [0.5] * 64, 1)] * 20])
def test_no_vector_one_vector_and_equal_vectors(spark, stored, rows):
    folder, n = stored(rows), len(usable(rows, 1))
    clusters, codes = embedding_clusters(spark, folder).collect(), embedding_codes(spark, folder).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in clusters] == [(0, 0, 0)] * n
    assert [(r.code, r.error, r.label_error) for r in codes] == [("00" * 8, 0, 0)] * n


def test_ties_and_far_points_get_the_first_nearest_centroid():
    rng = random.Random(2)
    points = np.array([[rng.randrange(-4, 5) for _ in range(3)] for _ in range(400)] + [[2 ** 26] * 3, [-2 ** 26] * 3])
    centroids = np.array([[rng.randrange(-4, 5) for _ in range(3)] for _ in range(9)])
    pivots = points[:4]
    expected = [closest(p, centroids.tolist()) for p in points.tolist()]
    assert list(zip(*map(np.ndarray.tolist, nearest(points, pivot_distances(points, pivots), centroids, pivots)))) == expected
    cache = CellCache(centroids)
    for _ in range(2):  # the second time from memory
        assert list(zip(*map(np.ndarray.tolist, cache.nearest(points)))) == expected
    assert cache.lookup(points).mean() < 0.9


def test_too_large_components_are_an_error_and_other_columns_stay(spark):
    df = spark.createDataFrame([(1, [1.0] * 4, 5, "x", "y")], SCHEMA)
    codes, books = compress_vectors(df, parts=2, size=4)
    assert codes.columns == ["vec_id", "label", "cluster", "numbers", "error"] and books.shape == (2, 1, 2)
    with pytest.raises(Exception, match="a vector component is beyond"):
        cluster_vectors(df.withColumn("embedding", F.array(*[F.lit(1e9).cast("float")] * 4)), size=4).collect()
