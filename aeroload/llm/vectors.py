"""Vectors as exact integers: rounding down in Spark, and their exchange with numpy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components stay below this size, so that squared distances of vectors of up to 128 components fit 64 bits.
MOST = 2 ** 27


def finite(vector: Column | str) -> Column:
    """Whether a vector is neither NULL nor holds a NULL, NaN or infinite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                                         & (F.abs(x.cast("double")) < float("inf")))


def integers(vector: Column | str, scale: int) -> Column:
    """``floor(scale * x)`` of every component; a component too large for exact distances is an error."""
    def rounded(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < MOST, F.floor(scaled).cast("int")).otherwise(
            F.raise_error(F.lit(f"a vector component is beyond {MOST} / {scale}")).cast("int"))

    return F.transform(vector, rounded)


def matrix(vectors) -> np.ndarray:
    """An Arrow array of equally long lists as a matrix of 64-bit integers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row to one point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


SUMS = "place long, total long"


def sums_by_group(batches: Iterator[tuple[np.ndarray, np.ndarray]], groups: int, width: int) -> Iterator:
    """Number of rows and sum of each component per group, over (group numbers, rows) of all batches, as rows of ``SUMS``."""
    import pyarrow as pa

    totals = np.zeros((groups, width + 1), np.int64)
    for group, rows in batches:
        totals[:, 0] += np.bincount(group, minlength=groups)
        for g in np.unique(group):
            totals[g, 1:] += rows[group == g].sum(0)
    yield pa.RecordBatch.from_pydict({"place": np.arange(totals.size), "total": totals.ravel()})


def new_means(sums: DataFrame, points: np.ndarray) -> np.ndarray:
    """The rounded-down mean of every group from the rows of ``sums_by_group`` of all tasks; ``points`` holds the old ones.

    A group without rows keeps its point. What is collected has the size of ``points``, whatever the data.
    """
    found = {row.place: row.total for row in sums.groupBy("place").agg(F.sum("total").alias("total")).collect()}
    groups, width = points.shape
    means = []
    for g, old in enumerate(points.tolist()):
        count, *totals = (found.get(g * (width + 1) + i, 0) for i in range(width + 1))
        means.append([total // count for total in totals] if count else old)
    return np.array(means, np.int64)
