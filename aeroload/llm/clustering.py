"""Exact k-means over integer vectors, with a table of distances to fixed pivots.

The distance of every vector to a few fixed pivots is computed once and stored with
it. In each round the centroids' distances to the same pivots are known too, and by
the triangle inequality their differences bound from below how close a vector can be
to each centroid. Only centroids that may still be the nearest get an exact distance.
A round sends one sum per task and centroid, never vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroload.llm.staging import read_table, staged
from aeroload.llm.vectors import SUMS, finite, integers, matrix, new_means, squared_distances, sums_by_group

#: Distances stay below 2**32, so their roots and differences are off by less than this.
ROUNDING = 1e-5


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows to all pivots."""
    return np.stack([squared_distances(vectors, pivot) for pivot in pivots], 1)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of the nearest centroid of every row; of equally near ones the first.

    ``to_pivots`` holds the rows' squared distances to ``pivots``.
    """
    seen, known = np.sqrt(to_pivots), np.sqrt(pivot_distances(centroids, pivots))
    bound = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(seen[:, p, None] - known[None, :, p]), out=bound)
    first = bound.argmin(1)
    number, distance = first.copy(), np.empty(len(vectors), np.int64)
    for c in np.unique(first):
        rows = np.flatnonzero(first == c)
        distance[rows] = squared_distances(vectors[rows], centroids[c])
    for c in range(len(centroids)):
        rows = np.flatnonzero((bound[:, c] <= np.sqrt(distance) + ROUNDING) & (first != c))
        exact = squared_distances(vectors[rows], centroids[c])
        closer = (exact < distance[rows]) | (exact == distance[rows]) & (c < number[rows])
        number[rows[closer]], distance[rows[closer]] = c, exact[closer]
    return number, distance


def cluster_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", clusters: int = 8,
                    rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster vectors by k-means in exact integer arithmetic.

    Every component x counts as ``floor(scale * x)``. The first centroids, which are
    also the pivots, are the ``clusters`` vectors that come first by the hash of
    ``seed`` and id. Each round moves every centroid to the rounded-down mean of its
    vectors; one without vectors stays.

    Returns per vector ``vec_id, cluster, distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid``. Vectors that are NULL, of another size than ``size``, or
    hold a NULL or non-finite component are left out. Repeated rows count each; fewer
    vectors than ``clusters`` make fewer clusters, and none an empty result.
    """
    whole = vectors.where((F.size(vector) == size) & finite(vector)).select(
        F.col(vec_id).alias("vec_id"), integers(vector, scale).alias("components"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = whole.orderBy(order.asc_nulls_last(), "components").limit(clusters).collect()
    pivots = np.array([row.components for row in first], np.int64).reshape(-1, size)
    centroids = pivots

    @F.arrow_udf("array<long>")
    def to_pivots(components):
        import pyarrow as pa
        return pa.array(list(pivot_distances(matrix(components), pivots)), pa.list_(pa.int64()))

    if len(first):
        whole = whole.withColumn("to_pivots", to_pivots("components"))
    else:
        whole = whole.withColumn("to_pivots", F.lit(None).cast("array<long>"))
    table = staged(whole, "pivot-distances")

    def summed(batches):
        assigned = ((nearest(rows, matrix(batch["to_pivots"]), centroids, pivots)[0], rows)
                    for batch in batches if len(batch) for rows in [matrix(batch["components"])])
        return sums_by_group(assigned, len(centroids), size)

    for _ in range(rounds if len(first) else 0):
        centroids = new_means(table.select("components", "to_pivots").mapInArrow(summed, SUMS), centroids)

    @F.arrow_udf("struct<cluster: int, distance: long>")
    def assign(components, to_pivots):
        import pyarrow as pa
        number, distance = nearest(matrix(components), matrix(to_pivots), centroids, pivots)
        return pa.StructArray.from_arrays([pa.array(number, pa.int32()), pa.array(distance, pa.int64())],
                                          ["cluster", "distance"])

    assigned = staged(table.select("vec_id", assign("components", "to_pivots").alias("found")).select(
        "vec_id", "found.*"), "clusters")
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(
        F.sum("distance").alias("inertia")).collect()}
    summary = vectors.sparkSession.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight clusters of the stored embeddings, with a digest of each centroid."""
    found = cluster_vectors(read_table(spark, source_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ",").cast("binary"), 256)).drop("centroid")
