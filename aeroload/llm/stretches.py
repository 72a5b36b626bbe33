"""Places at which repeated stretches of text can be recognised, shared by the substring operators.

A stretch is a window of fixed length over a document's units (bytes or words).
Every window names one of the shorter parts inside it, the one with the least
hash. Equal windows name equal parts at the same distance from their start, so
it is enough to look for repeats among the named parts, a few per cent of all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroload.llm.staging import staged

BASE = 0x9E3779B97F4A7C15
PLACE_BITS = 24
#: Units (bytes or words) that a task lays out at once; a longer single text is laid out alone.
MOST_UNITS = 2_000_000


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` codes, put together from windows of doubling length."""
    found, size = None, 0
    part, width = codes, 1
    while True:
        if length & width:
            if found is None:
                found, size = part, width
            else:
                n = max(0, len(codes) - size - width + 1)
                found = found[:n] * np.uint64(pow(BASE, width, 1 << 64)) + part[size:size + n]
                size += width
        if width * 2 > length:
            return found
        n = max(0, len(part) - width)
        part = part[:n] * np.uint64(pow(BASE, width, 1 << 64)) + part[width:width + n]
        width *= 2


def named_parts(codes: np.ndarray, lengths: np.ndarray, window: int, part: int):
    """The parts named by the windows of several documents laid end to end.

    Returns the place of each named part with the first and last window start
    that name it, and the hashes of all parts. Windows never span documents.
    """
    hashes = window_hashes(codes, part)
    reach, n = window - part + 1, len(codes) - window + 1
    if n <= 0:
        return np.zeros((3, 0), np.int64), hashes
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = ((hashes * np.uint64(BASE)) & ~low) | (np.arange(len(hashes), dtype=np.uint64) & low)
    width = 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[:n], least[reach - width:reach - width + n])
    starts = np.arange(n)
    named = starts + ((least[:n] & low).astype(np.int64) - starts) % (1 << PLACE_BITS)
    inside = starts + window <= np.repeat(np.cumsum(lengths), lengths)[:n]
    starts, named = starts[inside], named[inside]
    if not len(named):
        return np.zeros((3, 0), np.int64), hashes
    change = np.flatnonzero(np.diff(named)) + 1
    first, last = np.concatenate([[0], change]), np.append(change, len(named)) - 1
    return np.stack([named[first], starts[first], starts[last]]), hashes


def with_identity(documents: DataFrame, *carried: str) -> DataFrame:
    """The columns doc_id, text and those ``carried`` with an order among rows: ``doc`` (NULL first), then ``text_key``."""
    text = F.coalesce("text", F.lit(""))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    return documents.select("doc_id", *carried, text.alias("text"), order.alias("doc"),
                            F.xxhash64(text).alias("text_key"))


def repeated(rows: DataFrame, name: str, *more: str) -> DataFrame:
    """The rows whose value of ``name`` occurs twice or more.

    Counting merges on the map side. The repeated values are written before the
    rows are joined to them, because adaptive execution can only divide the rows
    of a frequent value in a join of two plain inputs.
    """
    twice = staged(rows.groupBy(name).agg(F.count("*").alias("_n")).where("_n > 1").select(name), "repeated")
    return rows.join(twice, name, "left_semi")


def joined_spans(spans: np.ndarray) -> np.ndarray:
    """Union of spans (start, end) as disjoint spans in order; spans that touch are joined."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > ends[:-1]])
    return np.stack([spans[new, 0], ends[np.append(np.flatnonzero(new)[1:], len(spans)) - 1]], 1)
