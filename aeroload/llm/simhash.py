"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Each bit of a fingerprint gets a non-zero vector of ``radius + 1`` bits, and each
non-zero vector v gives a mask: the bits whose vectors have an odd product with
v. Up to ``radius`` differing bits always leave some v with even products only,
so such a pair agrees on that mask and meets in its table. No close pair is missed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroload.llm.components import connected_components
from aeroload.llm.staging import read_table, staged

BITS = 64
RADIUS = 4
SHINGLE = 4
SEED = 42
#: Fingerprints of one bucket that a task compares; larger buckets are divided by further masks.
BUCKET = 20_000
MOST_LEVELS = 6


def fingerprint_of(text: str, shingle: int = SHINGLE) -> int:
    """SimHash of a text as a signed 64-bit integer: per bit, whether over half of the shingles' hashes have it.

    Words are separated by ASCII white space, and A-Z are lower-cased. A text of
    fewer words is one shingle, and one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    last = ends[min(shingle, len(words)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    count, total = np.zeros(BITS, np.int64), len(last)
    for at in range(0, total, 65_536):
        hashes = np.array([xxh64_intdigest(joined[i:j], SEED) for i, j in zip(first[at:at + 65_536], last[at:at + 65_536])],
                          "<u8")
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * count > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = SHINGLE) -> Column:
    """SimHash of a text column as a long; NULL is a text without words."""

    @F.arrow_udf("long")
    def simhash(texts):
        import pyarrow as pa

        return pa.array([fingerprint_of(text.as_py(), shingle) for text in texts], pa.int64())

    return simhash(F.coalesce(text, F.lit("")))


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """The 2^(radius + 1) - 1 masks, as signed 64-bit integers; each level deals the vectors to the bits anew."""
    size = (1 << (radius + 1)) - 1
    order = np.random.default_rng(level).permutation(BITS)
    vectors = [1 + int(order[bit]) % size for bit in range(BITS)]
    masks = [sum(1 << bit for bit in range(BITS) if (vectors[bit] & v).bit_count() % 2) for v in range(1, size + 1)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join the same fingerprints as all links within ``radius`` bits do, at most one per fingerprint."""
    found, rest = [], prints.view(np.uint64)  # of signed numbers, numpy counts the bits of the absolute value
    while len(rest) > 1:
        reached, rest = [rest[:1]], rest[1:]
        while reached and len(rest):
            group = reached.pop()
            for one in group:
                near = np.bitwise_count(rest ^ one) <= radius
                if near.any():
                    found.append((np.full(near.sum(), one), rest[near]))
                    reached.append(rest[near])
                    rest = rest[~near]
    return found


def _bucket_links(radius: int, most: int | None):
    """Arrow function over rows (bucket, print) sorted by bucket: links (a, b), or (a, NULL, bucket) of large buckets."""

    def link(batches):
        import pyarrow as pa

        def batch(a, b, bucket=None):
            a = a.view(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(a), pa.array(b.view(np.int64)) if b is not None else pa.nulls(len(a), pa.int64()),
                 pa.nulls(len(a), pa.int64()) if bucket is None else pa.array(np.full(len(a), bucket, np.int64))],
                ["a", "b", "bucket"])

        def close(held):
            prints = np.concatenate(held)
            return spanning_links(prints, radius) if len(prints) > 1 else []

        current, held, size, large = None, [], 0, False
        for rows in batches:
            buckets, prints = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            if not len(buckets):
                continue
            starts = np.concatenate([[0], np.flatnonzero(buckets[1:] != buckets[:-1]) + 1])
            ends = np.append(starts[1:], len(buckets))
            # Buckets of one fingerprint have no links; the first and last run may go on in another batch.
            runs = np.flatnonzero((ends - starts > 1) | (np.arange(len(starts)) == 0)
                                  | (np.arange(len(starts)) == len(starts) - 1))
            links = []
            for start, end in zip(starts[runs].tolist(), ends[runs].tolist()):
                if buckets[start] != current:
                    if held:
                        links += close(held)
                    current, held, size, large = buckets[start], [], 0, False
                held.append(prints[start:end])
                size += end - start
                if large or most is not None and size > most:
                    large = True
                    yield batch(np.concatenate(held), None, current)
                    held = []
            if links:
                yield batch(*(np.concatenate(side) for side in zip(*links)))
        if held and (links := close(held)):
            yield batch(*(np.concatenate(side) for side in zip(*links)))

    return link


def near_links(prints: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``prints`` (print) that connect all pairs within ``radius`` bits.

    A bucket of over ``bucket_size`` fingerprints is not compared in one task:
    its rows go through the masks of the next level, where members that differ
    part again while close pairs still meet.
    """
    found, open_rows = [], prints.select("print", F.lit(0).cast("long").alias("bucket"))
    for level in range(MOST_LEVELS):
        tables = [F.xxhash64("bucket", F.lit(i), F.col("print").bitwiseAND(F.lit(mask)))
                  for i, mask in enumerate(covering_masks(radius, level))]
        rows = open_rows.select(F.explode(F.array(*tables)).alias("bucket"), "print")
        result = staged(rows.repartition("bucket").sortWithinPartitions("bucket", "print").mapInArrow(
            _bucket_links(radius, bucket_size if level < MOST_LEVELS - 1 else None),
            "a long, b long, bucket long"), "near")
        found.append(result.where("b IS NOT NULL").select("a", "b"))
        open_rows = result.where("b IS NULL").select(F.col("a").alias("print"), "bucket")
        if open_rows.isEmpty():
            break
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def near_duplicates(documents: DataFrame, radius: int = RADIUS, shingle: int = SHINGLE) -> DataFrame:
    """Fingerprint and group of each row of ``documents`` (doc_id, text): (doc_id, print, component_id).

    Rows whose fingerprints differ in at most ``radius`` bits are linked, and a
    group is all that links reach; ``component_id`` is its smallest doc_id. Rows
    without words share fingerprint 0. Rows with equal fingerprints count as one
    in the search, so exact copies cost nothing there. A group in which every
    doc_id is NULL has a NULL ``component_id``.
    """
    rows = staged(documents.select("doc_id", fingerprint("text", shingle).alias("print")), "fingerprints")
    distinct = rows.groupBy("print").agg(F.min("doc_id").alias("first"))
    labels = connected_components(near_links(distinct, radius))
    linked = distinct.join(labels, distinct["print"] == labels["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    # Written first, so that a group with very many fingerprints can be divided among tasks in the join.
    smallest = staged(linked.groupBy("root").agg(F.min("first").alias("component_id")), "smallest")
    groups = linked.join(smallest, "root").select("print", "component_id")
    return rows.join(groups, "print").select("doc_id", "print", "component_id")


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
