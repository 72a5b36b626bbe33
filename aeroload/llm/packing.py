"""Harmonic packing of tokenised documents into training sequences.

A piece of length n belongs to the class k = capacity // n, and a sequence of
class k holds exactly k pieces. Documents are cut so that pieces come close to
capacity / k, which leaves little padding. Every task fills the sequences of its
own documents as it encodes them and needs nothing from other tasks. Only the
pieces of sequences that are not full when a task ends, under one sequence per
class, are numbered across tasks, and what is not full after that (under one
sequence per class in all) is packed first-fit.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroload.llm.staging import read_table, staged
from aeroload.llm.token_counts import default_tokenizer
from aeroload.llm.tokens import by_size, id_encoder

CUT_COST = 8
LEAST_PIECE = 16
PIECE = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
         "class long, task long, bin long, slot long, offset long")


@cache
def cuts(capacity: int) -> list[tuple[int, ...]]:
    """Best piece lengths for each document rest below ``capacity``.

    The cost of a piece is its share of its sequence's padding, and each further
    cut costs ``CUT_COST`` tokens. Cuts leave no piece under ``LEAST_PIECE``.
    """
    n = np.arange(1, capacity)
    padding = np.concatenate([[0], capacity / (capacity // n) - n])
    cost, best = padding.copy(), [()] + [(int(i),) for i in n]
    for rest in range(2 * LEAST_PIECE, capacity):
        first = np.arange(LEAST_PIECE, rest - LEAST_PIECE + 1)
        split = padding[first] + cost[rest - first] + CUT_COST
        at = int(split.argmin())
        if split[at] < cost[rest]:
            cost[rest] = split[at]
            best[rest] = (int(first[at]), *best[rest - int(first[at])])
    return best


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces in order: full sequences first, then the cut rest."""
    return [capacity] * (tokens // capacity) + sorted(cuts(capacity)[tokens % capacity], reverse=True)


def _encoder(tokenizer_path: str, capacity: int, end_id: int):
    """Arrow function from (doc_id, text) to pieces, placed into the sequences of this task."""

    def encode(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyspark import TaskContext

        ids_of, task = id_encoder(tokenizer_path), TaskContext.get().partitionId()
        schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64())
                            for name, kind in (field.split(" ") for field in PIECE.split(", "))])
        opened, filled = defaultdict(list), 0
        batch = lambda rows: pa.RecordBatch.from_pylist(rows, schema)
        for table in batches:
            ids, texts = table.column(0), table.column(1)
            for part in by_size(pc.binary_length(texts).to_pylist(), 1_000_000):
                done = []
                for doc_id, text in zip(ids[part].to_pylist(), texts[part].to_pylist()):
                    encoded = np.append(ids_of(text), np.uint32(end_id)).astype("<u4", copy=False)
                    start = 0
                    for length in piece_lengths(len(encoded), capacity):
                        held = opened[k := capacity // length]
                        held.append({"doc_id": doc_id, "start": start, "length": length,
                                     "ids": encoded[start:start + length].tobytes(), "doc_tokens": len(encoded),
                                     "class": k, "task": task, "bin": None, "slot": len(held),
                                     "offset": held[-1]["offset"] + held[-1]["length"] if held else 0})
                        start += length
                        if len(held) == k:
                            done += [piece | {"bin": filled} for piece in held]
                            filled += 1
                            opened[k] = []
                yield batch(done)
        yield batch([piece for held in opened.values() for piece in held])

    return encode


def _first_fit(capacity: int):
    """pandas function that places pieces, longest first, into the first sequence with room."""

    def place(pieces):
        pieces = pieces.sort_values(["length", "task", "slot"], ascending=[False, True, True])
        used: list[int] = []
        bins, offsets = [], []
        for length in pieces["length"]:
            at = next((i for i, u in enumerate(used) if u + length <= capacity), len(used))
            if at == len(used):
                used.append(0)
            bins.append(at)
            offsets.append(used[at])
            used[at] += length
        return pieces.assign(bin=bins, offset=offsets)

    return place


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack the texts of ``documents`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    A document is its token ids followed by ``end_id``; a NULL or empty text is
    the end id alone. Every id lies in exactly one piece. One row per piece:
    ``doc_id``, ``start`` in its document, ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. Repeated rows are packed each; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = staged(texts.mapInArrow(_encoder(tokenizer_path, capacity, end_id), PIECE), "pieces")
    full = pieces.where(F.col("bin").isNotNull()).withColumn(
        "sequence_id", (F.shiftleft("task", 36) + F.col("bin")) * 2)

    # The open pieces of a task continue where those of the tasks before it end.
    opened = pieces.where(F.col("bin").isNull())
    by_class = Window.partitionBy("class")
    counts = opened.groupBy("class", "task").agg(F.count("*").alias("n")).select(
        "class", "task", F.sum("n").over(by_class).alias("in_class"),
        (F.sum("n").over(by_class.orderBy("task")) - F.col("n")).alias("before"))
    number = F.col("before") + F.col("slot")
    opened = opened.join(counts, ["class", "task"]).withColumn("bin", F.floor(number / F.col("class")))
    complete = F.col("bin") < F.floor(F.col("in_class") / F.col("class"))
    own = Window.partitionBy("class", "bin").orderBy("task", "slot")
    joined = opened.where(complete).withColumn("offset", F.sum("length").over(own) - F.col("length")).withColumn(
        "sequence_id", (F.col("bin") * (capacity + 1) + F.col("class")) * 2 + 1)
    rest = opened.where(~complete).select(pieces.columns).groupBy().applyInPandas(
        _first_fit(capacity), PIECE).withColumn("sequence_id", F.col("bin") * (capacity + 1) * 2 + 1)
    result = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return full.select(result).unionByName(joined.select(result)).unionByName(rest.select(result))


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 1,024 tokens, with a checksum of each piece's ids."""
    path = tokenizer_path or default_tokenizer("byte_bpe_50k.json")
    packed = pack_documents(read_table(spark, source_dir, "documents"), path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
