"""Removal of repeated byte strings by sorting the suffixes of one bucket at a time.

Every string of ``length`` bytes holds a sample place that depends on its bytes
alone (see ``stretches``), so two equal strings meet at sample places, as with a
difference cover. A bucket is all suffixes that reach the same sampled part.
Inside it the bytes from the sample place on are ranked once. Suffixes are then
compared by their few bytes before the place, and ties, however long, by the
ranks. A task holds a bounded number of sample places with their surroundings,
never whole texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroload.llm.staging import read_table, staged
from aeroload.llm.stretches import MOST_UNITS, joined_spans, named_parts, repeated, window_hashes, with_identity
from aeroload.llm.tokens import by_size

LENGTH = 100
PART = 32
#: Sample places sorted at once, and the largest bucket that one task sorts.
CHUNK = 30_000
MOST_IN_BUCKET = 60_000
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
SURROUNDINGS = ("doc long, text_key long, place long, name long, low int, high int, bytes binary, "
                "start long, end long")


def _laid_out(batch):
    """Groups of rows of a batch with their texts' bytes end to end: (rows, bytes, lengths)."""
    import pyarrow.compute as pc

    sizes = pc.binary_length(batch.column("text")).to_pylist()
    for rows in by_size(sizes, MOST_UNITS):
        joined = b"".join(text.as_buffer() for text in batch.column("text")[rows].cast("binary"))
        yield rows, joined, np.array(sizes[rows], np.int64)


def _sample(length: int, part: int):
    """Arrow function from texts to their sample places, named by the hash of the part there."""

    def scan(batches):
        import pyarrow as pa

        for batch in batches:
            for rows, joined, lengths in _laid_out(batch):
                (places, _, _), hashes = named_parts(BYTE_CODES[np.frombuffer(joined, np.uint8)], lengths, length, part)
                row = np.searchsorted(np.cumsum(lengths), places, side="right")
                index = pa.array(row + rows.start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(index), batch.column("text_key").take(index),
                     pa.array(places - (np.cumsum(lengths) - lengths)[row]), pa.array(hashes[places].view(np.int64))],
                    ["doc", "text_key", "place", "name"])

    return scan


def _surroundings(length: int, part: int):
    """Arrow function from texts with repeated sample places to the bytes of all strings that hold each place.

    Where a task meets the same bytes again in a later place, the later strings are
    repeated for certain: their span is returned at once, without a ``name``.
    """

    def cut(batches):
        import pyarrow as pa

        schema = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[kind])
                            for name, kind in (field.split(" ") for field in SURROUNDINGS.split(", "))])
        seen: dict[tuple, tuple] = {}
        for batch in batches:
            docs, keys = batch.column("doc").to_pylist(), batch.column("text_key").to_pylist()
            for rows, joined, lengths in _laid_out(batch):
                (places, first, last), hashes = named_parts(
                    BYTE_CODES[np.frombuffer(joined, np.uint8)], lengths, length, part)
                ends, found = np.cumsum(lengths), []
                starts = ends - lengths
                wanted = np.concatenate([np.asarray(p, np.int64) + s for p, s in
                                         zip(batch.column("places")[rows].to_pylist(), starts)])
                at = np.flatnonzero(np.isin(places, wanted))
                row = np.searchsorted(ends, places[at], side="right")
                if len(seen) > 100_000:
                    seen.clear()
                for p, f, l, r, name in zip(places[at].tolist(), first[at].tolist(), last[at].tolist(), row.tolist(),
                                            hashes[places[at]].view(np.int64).tolist()):
                    own, begin = joined[f:l + length], int(starts[r])
                    here = (docs[rows.start + r], keys[rows.start + r], p - begin)
                    known = seen.get((own, p - f))
                    if known is not None and known < here:
                        found.append((*here, None, None, None, None, f - begin, l + length - begin))
                    else:
                        seen[own, p - f] = here
                        found.append((*here, name, p - l, p - f, own, None, None))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, field.type) for column, field in zip(zip(*found), schema)], schema=schema)

    return cut


def _ranked(rows: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of byte rows within their buckets, and the bytes each shares with the one before (-1: another bucket)."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, :rows.shape[1]] = rows
    order = np.lexsort([*padded.view(">u8").astype(np.uint64).T[::-1], bucket])
    differ = rows[order[1:]] != rows[order[:-1]]
    shared = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    shared[bucket[order[1:]] != bucket[order[:-1]]] = -1
    return order, shared


def later_strings(bucket: np.ndarray, low: np.ndarray, high: np.ndarray, texts: list[bytes], length: int):
    """For sample places in text order: the nearest and farthest string start before each that repeats an earlier one.

    ``low`` to ``high`` are the distances from string starts to the place, ``texts``
    the bytes from the farthest start to the nearest string's end. Returns two
    arrays of distances; the farthest is -1 where nothing repeats.
    """
    count, joined = len(texts), np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(text) for text in texts])
    starts = np.concatenate([[0], ends[:-1]])
    place = starts + high
    take = lambda at, inside: np.where(inside, joined[np.clip(at, 0, len(joined) - 1)], 0).astype(np.uint8)
    right = place[:, None] + np.arange(length)
    left = place[:, None] - 1 - np.arange(max(1, int(high.max())))
    ranks = [_ranked(take(right, right < ends[:, None]), bucket), _ranked(take(left, left >= starts[:, None]), bucket)]

    def alike(side: int, depth: int) -> np.ndarray:
        """Numbers that are equal where the bytes agree up to ``depth``."""
        order, shared = ranks[side]
        numbers = np.empty(count, np.int64)
        numbers[order] = np.concatenate([[0], np.cumsum(shared < depth)])
        return numbers

    nearest, farthest = np.full(count, length), np.full(count, -1)
    for distance in range(int(low.min()), int(high.max()) + 1):
        own = np.flatnonzero((low <= distance) & (distance <= high))
        if len(own) > 1:
            same = (alike(1, distance) * count + alike(0, length - distance))[own]
            later = np.ones(len(own), bool)
            later[np.unique(same, return_index=True)[1]] = False
            again = own[later]
            nearest[again] = np.minimum(nearest[again], distance)
            farthest[again] = distance
    return nearest, farthest


def _sorted_buckets(length: int, most: int):
    """Arrow function over surroundings sorted by name and text order: spans that repeat earlier strings.

    Rows of a bucket with over ``most`` places are handed on as they came.
    """

    def resolve(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        def spans(table):
            column = lambda name: table.column(name).to_numpy()
            # Repeated rows of one document come one after the other.
            fresh = np.ones(table.num_rows, bool)
            fresh[1:] = np.any([column(c)[1:] != column(c)[:-1] for c in ("name", "doc", "text_key", "place")], 0)
            table = table.filter(pa.array(fresh))
            if not table.num_rows:
                return
            place = column("place")
            near, far = later_strings(column("name"), column("low").astype(np.int64), column("high").astype(np.int64),
                                      table.column("bytes").to_pylist(), length)
            found = pa.array(np.flatnonzero(far >= 0))
            part = table.take(found).combine_chunks()
            none = lambda field: pa.nulls(len(found), table.schema.field(field).type)
            values = {"start": pa.array((place - far)[far >= 0]), "end": pa.array((place - near + length)[far >= 0])}
            kept = ("doc", "text_key", "place")
            yield from pa.table([values.get(f) if f in values else part.column(f) if f in kept else none(f)
                                 for f in table.schema.names], schema=table.schema).to_batches()

        held, large = None, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if large is not None:
                same = pc.equal(held.column("name"), large)
                yield from held.filter(same).to_batches()
                held = held.filter(pc.invert(same))
                large = large if not held.num_rows else None
            if held.num_rows < min(CHUNK, most):
                continue
            names = held.column("name").to_numpy()
            last = int(np.searchsorted(names, names[-1]))
            yield from spans(held.slice(0, last))
            held = held.slice(last)
            if held.num_rows > most:
                large = held.column("name")[0]
                yield from held.to_batches()
                held = held.slice(0, 0)
        if held is not None:
            yield from spans(held)

    return resolve


def _single_strings(length: int):
    """Arrow function from surroundings to the hash of every single string in them."""

    def split(batches):
        import pyarrow as pa

        for batch in batches:
            rows = batch.to_pylist()
            hashes = [window_hashes(BYTE_CODES[np.frombuffer(row["bytes"], np.uint8)], length) for row in rows]
            sizes = [len(found) for found in hashes]
            index = pa.array(np.repeat(np.arange(len(rows)), sizes))
            first = np.repeat([row["place"] - row["high"] for row in rows], sizes)
            step = np.concatenate([np.arange(size) for size in sizes]) if rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(index), batch.column("text_key").take(index),
                 pa.array((first + step).astype(np.int64)),
                 pa.array(np.concatenate(hashes).view(np.int64) if rows else [], pa.int64())],
                ["doc", "text_key", "start", "hash"])

    return split


def _without(carried: list[str]):
    """Arrow function that removes spans from texts and passes on the ``carried`` columns."""

    def clean(batches):
        import pyarrow as pa

        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = text.as_py().encode("utf-8", "surrogatepass")
                merged = joined_spans(np.array([(s["start"], s["end"]) for s in spans.as_py() or []], np.int64)).tolist()
                inner = lambda i: i < len(data) and data[i] & 0xC0 == 0x80  # inside a character
                kept, whole, at, whole_at = [], [], 0, 0
                for start, end in merged:
                    kept.append(data[at:start])
                    at = end
                    while inner(start):
                        start += 1
                    while inner(end):
                        end -= 1
                    whole.append(data[whole_at:start])
                    whole_at = max(start, end)
                kept.append(data[at:])
                whole.append(data[whole_at:])
                rest = b"".join(kept)
                out.append((b"".join(whole).decode("utf-8", "surrogatepass"), rest, len(data),
                            len(data) - len(rest), len(merged)))
            types = [pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in carried),
                 *(pa.array([row[i] for row in out], kind) for i, kind in enumerate(types))],
                [*carried, "text", "kept", "n_bytes", "n_removed", "n_spans"])

    return clean


def remove_repeated_strings(documents: DataFrame, *carried: str, length: int = LENGTH, part: int = PART,
                            most_in_bucket: int = MOST_IN_BUCKET) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Takes (doc_id, text) and returns, per row, ``doc_id``, further columns named in
    ``carried``, ``kept`` (the remaining
    bytes), ``text`` (the same, with characters that a span cuts kept whole),
    ``n_bytes``, ``n_removed`` and ``n_spans``. Earlier means a smaller doc_id (NULL
    first) or an earlier start in the same document; strings are judged on the
    texts as given and never span documents. Rows equal in doc_id and text are one
    document, and different texts of one doc_id have an arbitrary but fixed order.
    """
    key = ["doc", "text_key"]
    rows = with_identity(documents, *carried)
    texts = rows.select(*key, "text")
    sample = staged(texts.mapInArrow(_sample(length, part), "doc long, text_key long, place long, name long"), "sample")
    places = staged(repeated(sample, "name").groupBy(*key).agg(F.collect_set("place").alias("places")), "places")
    around = staged(texts.join(places, key).mapInArrow(_surroundings(length, part), SURROUNDINGS), "surroundings")

    buckets = around.where("name IS NOT NULL")
    resolved = staged(buckets.repartition("name").sortWithinPartitions("name", *key, "place").mapInArrow(
        _sorted_buckets(length, most_in_bucket), SURROUNDINGS), "resolved")
    span = [*key, "start", "end"]
    spans = around.where("name IS NULL").select(span).union(resolved.where("name IS NULL").select(span))
    large = resolved.where("name IS NOT NULL")
    if not large.isEmpty():
        # Too many different surroundings of one part for a task: compare single strings, spread by their hashes.
        strings = staged(large.mapInArrow(_single_strings(length), "doc long, text_key long, start long, hash long"),
                         "strings")
        order = F.struct(*key, "start")
        earliest = strings.groupBy("hash").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
        again = strings.join(earliest, "hash").where(order > F.col("first"))
        spans = spans.union(again.select(*key, "start", (F.col("start") + length).alias("end")))
    per_text = staged(spans.groupBy(*key).agg(F.collect_set(F.struct("start", "end")).alias("spans")), "spans")
    carried = ["doc_id", *carried]
    result = T.StructType([*rows.select(carried).schema.fields, *T.StructType.fromDDL(
        "text string, kept binary, n_bytes long, n_removed long, n_spans long")])
    return rows.join(per_text, key, "left").select(*carried, "text", "spans").mapInArrow(_without(carried), result)


def documents_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's size, the bytes and spans removed as repeated, and a checksum of the rest."""
    return remove_repeated_strings(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
