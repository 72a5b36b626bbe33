"""Removal of word sequences that occur more than once, by level-wise doubling.

Repeats are sought at a quarter of the window's length first. Only sequences
repeated there are looked at over half the length, and only those still repeated
over the whole length, so most text drops out at the cheapest level.
"""

from __future__ import annotations

from array import array

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroload.llm.staging import read_table, staged
from aeroload.llm.stretches import MOST_UNITS, joined_spans, named_parts, repeated, window_hashes, with_identity
from aeroload.llm.tokens import CACHE_BYTES, ENTRY_BYTES, by_size

WINDOW = 35


class WordCodes(dict):
    """Hashes of words, each distinct word hashed once while memory for it lasts."""

    held = 0

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        self[word] = code = xxh64_intdigest(word)
        self.held += len(word) + ENTRY_BYTES
        return code

    def __call__(self, text: str) -> array:
        if self.held > CACHE_BYTES:
            self.clear()
            self.held = 0
        # bytes.split() without arguments splits at ASCII white space only
        return array("Q", [self[word] for word in text.encode("utf-8", "surrogatepass").split()])


def _laid_out(batch, codes_of):
    """Groups of rows of a batch, with their units laid end to end: (rows, codes, lengths)."""
    import pyarrow.compute as pc

    for rows in by_size(pc.binary_length(batch.column("text")).to_pylist(), 4 * MOST_UNITS):
        units = [codes_of(text.as_py()) for text in batch.column("text")[rows]]
        yield (rows, np.concatenate([np.frombuffer(u, np.uint64) for u in units]),
               np.array([len(u) for u in units], np.int64))


def _parts(window: int):
    """Arrow function from texts to their named parts with hashes over a quarter and, to either side, half the window."""
    quarter, half = window // 4 + 1, window // 2 + 1

    def scan(batches):
        import pyarrow as pa

        codes_of = WordCodes()
        for batch in batches:
            for rows, codes, lengths in _laid_out(batch, codes_of):
                (places, _, _), short = named_parts(codes, lengths, window, quarter)
                halves = window_hashes(codes, half)
                ends = np.cumsum(lengths)
                row = np.searchsorted(ends, places, side="right")
                start = (ends - lengths)[row] if len(row) else places
                # The longer part to the right of the place, and the one that ends where the short part ends.
                right = np.where(places + half <= ends[row], places, -1) if len(row) else places
                left = np.where(places + quarter - half >= start, places + quarter - half, -1)
                hashes = lambda at: pa.array(halves[np.maximum(at, 0)].view(np.int64), mask=at < 0) if len(at) else \
                    pa.array([], pa.int64())
                index = pa.array(row + rows.start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(index), batch.column("text_key").take(index), pa.array(places - start),
                     pa.array(short[places].view(np.int64)), hashes(right), hashes(left)],
                    ["doc", "text_key", "place", "quarter", "right", "left"])

    return scan


def _whole_windows(window: int):
    """Arrow function from texts with places of repeated parts to the whole windows that name them."""
    quarter = window // 4 + 1

    def scan(batches):
        import pyarrow as pa

        codes_of = WordCodes()
        for batch in batches:
            for rows, codes, lengths in _laid_out(batch, codes_of):
                (places, first, last), _ = named_parts(codes, lengths, window, quarter)
                hashes = window_hashes(codes, window)
                starts = np.cumsum(lengths) - lengths
                wanted = np.concatenate([np.asarray(p, np.int64) + s for p, s in
                                         zip(batch.column("places")[rows].to_pylist(), starts)])
                kept = np.isin(places, wanted)
                counts = (last - first + 1)[kept]
                at = np.repeat(first[kept] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                row = np.searchsorted(np.cumsum(lengths), at, side="right")
                index = pa.array(row + rows.start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(index), batch.column("text_key").take(index),
                     pa.array((at - starts[row]).astype(np.int32)), pa.array(hashes[at].view(np.int64))],
                    ["doc", "text_key", "start", "hash"])

    return scan


def _without(window: int):
    """Arrow function that removes the words covered by the windows that start at ``starts``."""

    def clean(batches):
        import pyarrow as pa

        for batch in batches:
            kept_texts, sizes, removed = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts").to_pylist()):
                words = text.as_py().encode("utf-8", "surrogatepass").split()
                kept, at = [], 0
                starts = np.array(starts or [], np.int64)
                for start, end in joined_spans(np.stack([starts, starts + window], 1)).tolist():
                    kept += words[at:start]
                    at = end
                kept += words[at:]
                kept_texts.append(b" ".join(kept).decode("utf-8", "surrogatepass"))
                sizes.append(len(words))
                removed.append(len(words) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept_texts, pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return clean


def remove_repeated_words(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word inside a sequence of ``window`` words that also starts anywhere else.

    Takes (doc_id, text) and returns, per row, ``doc_id``, ``text`` (the kept words
    joined by single spaces), ``n_words`` and ``n_removed``. All occurrences go,
    also those within one document; sequences are judged on the texts as given.
    Words are separated by ASCII white space. NULL is an empty text. Repeated rows
    are copies like any others, so long enough ones lose all words.
    """
    rows = with_identity(documents)
    key = ["doc", "text_key"]
    parts = staged(rows.select(*key, "text").mapInArrow(
        _parts(window), "doc long, text_key long, place long, quarter long, right long, left long"), "parts")
    short = repeated(parts, "quarter").select(*key, "place", F.explode(F.array("right", "left")).alias("half"))
    longer = repeated(short.where("half IS NOT NULL"), "half")
    places = staged(longer.groupBy(*key).agg(F.collect_set("place").alias("places")), "places")

    windows = staged(rows.select(*key, "text").join(places, key).mapInArrow(
        _whole_windows(window), "doc long, text_key long, start int, hash long"), "windows")
    starts = staged(repeated(windows, "hash").groupBy(*key).agg(F.collect_set("start").alias("starts")), "starts")
    return rows.join(starts, key, "left").select("doc_id", "text", "starts").mapInArrow(
        _without(window), "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words, those removed as repeated, and a checksum of the rest."""
    return remove_repeated_words(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
