"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

The entries near a part are looked up by the coarse grid cell it lies in. For a cell seen
for the first time, an entry is ruled out if some other entry is closer to every point of
the cell's box: its least distance to the box exceeds the other's largest. What remains
is kept for the cell, and parts in it are compared with those entries only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroload.llm.staging import read_table, staged
from aeroload.llm.vectors import SUMS, finite, integers, matrix, new_means, squared_distances, sums_by_group

#: Cells remembered at a time per codebook, at under 400 bytes each.
MOST_CELLS = 20_000


class CellCache:
    """Nearest entries of one codebook, with the entries worth comparing remembered per grid cell."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        spread = entries.max(0) - entries.min(0)
        # Four to eight cells across the codebook in each direction.
        self.shift = max(0, int(spread.max()).bit_length() - 3)
        self.known: dict[bytes, np.ndarray] = {}

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """Per cell (its coordinates), which entries may be nearest to a point in it."""
        low = cells << self.shift
        high = low + (1 << self.shift) - 1
        least, most = [], []
        for entry in self.entries:
            below, above = low - entry, entry - high
            least.append((np.maximum(0, np.maximum(below, above)) ** 2).sum(1))
            most.append((np.maximum(abs(below), abs(above)) ** 2).sum(1))
        return np.stack(least, 1) <= np.min(most, 0)[:, None]

    def lookup(self, parts: np.ndarray) -> np.ndarray:
        """Entries worth comparing with each part."""
        cells = parts >> self.shift
        keys = np.ascontiguousarray(cells).view(np.dtype((np.void, 8 * cells.shape[1]))).ravel()
        _, first, back = np.unique(keys, return_index=True, return_inverse=True)
        names = [key.tobytes() for key in keys[first]]
        if len(self.known) + len(names) > MOST_CELLS:
            self.known = {}
        new = [i for i, name in enumerate(names) if name not in self.known]
        if new:
            self.known.update(zip([names[i] for i in new], self.candidates(cells[first[new]])))
        return np.array([self.known[name] for name in names])[back]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and exact squared distance of each part's nearest entry; of equally near ones the first."""
        number, distance = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        worth = self.lookup(parts)
        for e, entry in enumerate(self.entries):
            rows = np.flatnonzero(worth[:, e])
            exact = squared_distances(parts[rows], entry)
            closer = exact < distance[rows]
            number[rows[closer]], distance[rows[closer]] = e, exact[closer]
        return number, distance


def compress_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 8,
                     entries: int = 16, rounds: int = 6, size: int = 64, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) to read them with.

    Every component x counts as ``floor(scale * x)``, and a vector is cut into ``parts``
    equal parts. Each part has its own codebook, which starts as that part of the vectors with
    the smallest ids. Each round moves every entry to the rounded-down mean of the parts
    nearest to it; an unused entry stays.

    The table holds the columns of ``vectors`` without the vector, ``numbers`` (one entry
    number per part) and ``error`` (summed squared distances). Vectors that are NULL, of another size than
    ``size``, or hold a NULL or non-finite component are left out. Repeated rows count each; fewer vectors
    than ``entries`` make smaller codebooks, and none an empty table.
    """
    if size % parts:
        raise ValueError(f"{size} components cannot be cut into {parts} equal parts")
    others = [F.col(c) for c in vectors.columns if c not in (vector, "numbers", "error", "_components")]
    table = staged(vectors.where((F.size(vector) == size) & finite(vector)).select(
        *others, integers(vector, scale).alias("_components")), "integer-vectors")
    width = size // parts
    first = table.select(vec_id, "_components").orderBy(F.col(vec_id).asc_nulls_last(), "_components").limit(entries)
    rows = np.array([row[1] for row in first.collect()], np.int64).reshape(-1, parts, width)
    books = rows.transpose(1, 0, 2)
    count = len(rows)

    def summed(batches):
        caches = [CellCache(book) for book in books]

        def assigned():
            for batch in batches:
                cut = matrix(batch["_components"]).reshape(-1, parts, width)
                for p, cache in enumerate(caches if len(batch) else []):
                    part = np.ascontiguousarray(cut[:, p])
                    yield cache.nearest(part)[0] + p * count, part

        return sums_by_group(assigned(), parts * count, width)

    for _ in range(rounds if count else 0):
        books = new_means(table.select("_components").mapInArrow(summed, SUMS), books.reshape(-1, width)).reshape(books.shape)

    @F.arrow_udf("struct<numbers: array<int>, error: long>")
    def encode(components):
        import pyarrow as pa
        cut = matrix(components).reshape(-1, parts, width)
        found = [CellCache(book).nearest(np.ascontiguousarray(cut[:, p])) for p, book in enumerate(books)]
        numbers = np.stack([number for number, _ in found], 1)
        return pa.StructArray.from_arrays(
            [pa.array(list(numbers), pa.list_(pa.int32())), pa.array(sum(error for _, error in found), pa.int64())],
            ["numbers", "error"])

    if not count:
        return table.withColumns({"numbers": F.lit(None).cast("array<int>"), "error": F.lit(None).cast("long")}).drop(
            "_components"), books
    coded = table.withColumn("_code", encode("_components"))
    return coded.select(*[c for c in table.columns if c != "_components"], "_code.*"), books


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of the stored embeddings in 8 bytes each, with the error of each code and of its label."""
    codes, books = compress_vectors(read_table(spark, source_dir, "embeddings"))
    codes = staged(codes.select("vec_id", "label", "error", F.array_join(F.transform(
        "numbers", lambda number: F.lower(F.lpad(F.hex(number), 2, "0"))), "").alias("code")), "codes")
    of_label = staged(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))).cast("binary"), 256)
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
