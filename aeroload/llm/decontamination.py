"""Benchmark questions leaked into documents, also with other numbers, names or units.

Texts are compared as templates: numbers, names and units become typed slots, of
one or more words each. Windows of template words are hash-joined between
documents and benchmark items, and a match counts only if its slots agree: each
value of the item stands for one value of the document throughout. Two values of
the item may happen to be the same in the document. Words may be missing or added between matching windows.

Many items may share a window, such as a common opening. A document that holds enough of an item
holds at least one of its rarest windows, so these find the pairs, and
the other windows are looked up for pairs found only.

A capital at the start of a sentence may belong to a name or to any other word.
Windows over such a word are compared in both forms.

Items that are short or mostly numbers and names leave too few windows to go by.
They are matched word for word: by hashes of their first and last 2^k words,
which together cover the item.
"""

from __future__ import annotations

import re
from array import array
from sys import getsizeof

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroload.llm.quality import COMMON_WORDS
from aeroload.llm.staging import read_table, staged
from aeroload.llm.tokens import CACHE_BYTES, ENTRY_BYTES

WINDOW = 8
#: Share of an item's windows that a document must hold.
LEAST_SHARE = 0.5
#: An item is compared by its windows if it has so many that are not mostly slots, or if half of all are not.
FEWEST_WINDOWS = 4
#: Template words that may be added to or missing from an item in a document, in all; as many as its windows if more.
MOST_SHIFT = 8
#: Window hashes of the benchmark that are sent to every task to sort out other windows early (8 bytes each).
MOST_BROADCAST = 2_000_000
#: Words whose windows are computed together.
CHUNK = 100_000

NUMBER_WORDS = frozenset("zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
                         "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
                         "hundred thousand million billion".split())
UNITS = frozenset("mm cm m km in ft feet foot inch inches yard yards mile miles meter meters metre metres kilometer kilometers "
                  "kilometre kilometres centimeter centimeters centimetre centimetres millimeter millimeters millimetre "
                  "millimetres mg g kg lb lbs oz gram grams kilogram kilograms milligram milligrams milliliter milliliters "
                  "millilitre millilitres ounce ounces ton tons ml l liter liters litre litres gallon gallons s sec seconds minute minutes min h hr "
                  "hour hours day days week weeks month months year years dollar dollars euro euros cent cents pound "
                  "pounds usd eur percent degrees mph kmh".split())
#: Words that are hardly ever names where a sentence starts with them.
COMMON = frozenset(" ".join(COMMON_WORDS.values()).split()) | frozenset(
    "i you he she it we they his her its our their my your this these those there here an if when while after before "
    "then now how what which who whom whose why where each every all some both one find but so or not no yes do does did "
    "is are was were has have had can could would should".split())
NUMBER = re.compile(r"[^\w]*\d[\d.,:/]*[^\w]*")
NUMBER_SLOT, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
FACTOR = 0x9E3779B97F4A7C15
WINDOWS = "id long, place long, at long, hash long, slots array<string>, windows long, whole long"
#: What is known of a word: a number, a unit, a capital, the end of a sentence or a phrase, a common word.
IS_NUMBER, IS_UNIT, IS_CAPITAL, ENDS_SENTENCE, ENDS_PHRASE, IS_COMMON = 1, 2, 4, 8, 16, 32
KINDS = {word: IS_NUMBER * (word in NUMBER_WORDS) | IS_UNIT * (word in UNITS) | IS_COMMON * (word in COMMON)
         for word in NUMBER_WORDS | UNITS | COMMON}


class Words(dict):
    """Hashes of words (their letters in lower case) and what is known of each word.

    Each distinct word is examined once; the dictionary maps it to its row in the
    arrays of what was found, and starts afresh when it takes too much memory.
    """

    def __init__(self):
        from xxhash import xxh64_intdigest

        super().__init__()
        self.hash, self.hashes, self.kinds, self.held = xxh64_intdigest, array("Q"), array("B"), 0

    def __missing__(self, word: str) -> int:
        core, last = (word, "") if word.isalpha() else (word[:-1], word[-1])
        if core.isalpha() and not last.isalnum():  # most words; the rest gives them the same result more slowly
            plain = core.lower()
            kind = KINDS.get(plain, 0) | IS_CAPITAL * core[0].isupper()
            if last in ("\"", "'", ")", "]", "}"):
                last = core[-1]
                kind |= ENDS_PHRASE
        else:
            plain = re.sub(r"[\W_]+", "", word).lower() or re.sub("[–—−]", "-", word)
            parts = re.findall(r"[^\W_]+", word.lower())
            number = bool(parts) and NUMBER_WORDS.issuperset(parts) or NUMBER.fullmatch(word) is not None
            kind = KINDS.get(plain, 0) | IS_NUMBER * number | IS_CAPITAL * word.lstrip("\"'([{")[:1].isupper()
            last = word.rstrip("\"')]}")[-1:]
            kind |= ENDS_PHRASE * (not word[-1].isalnum())
        if last and not last.isalnum():
            kind |= ENDS_PHRASE | ENDS_SENTENCE * (last in ".!?:|")
        self.hashes.append(self.hash(plain) | 4)  # codes up to 3 are slots
        self.kinds.append(kind)
        self[word] = at = len(self.hashes) - 1
        self.held += getsizeof(word) + ENTRY_BYTES
        return at

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self.held > CACHE_BYTES:
            self.clear()
            self.hashes, self.kinds, self.held = array("Q"), array("B"), 0
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return np.frombuffer(self.hashes, np.uint64)[rows], np.frombuffer(self.kinds, np.uint8)[rows]


class Template:
    """Template of several texts at once: ``codes`` (slots or word hashes), and the word at which each ``starts``."""

    def __init__(self, hashes: np.ndarray, kinds: np.ndarray, before: np.ndarray, names: np.ndarray):
        codes = hashes.copy()
        codes[names] = NAME
        codes[(kinds & IS_UNIT > 0) & (before & IS_NUMBER > 0)] = UNIT
        codes[kinds & IS_NUMBER > 0] = NUMBER_SLOT
        goes_on = np.zeros(len(codes), bool)  # 'New York' and 'twenty five' are one slot each
        goes_on[1:] = (codes[1:] == codes[:-1]) & (codes[1:] <= NAME) & (before[1:] & ENDS_PHRASE == 0)
        self.starts = np.flatnonzero(~goes_on)
        self.codes = codes[self.starts]
        self.order = np.cumsum(~goes_on) - 1

    def windows(self, size: int, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each window of ``size`` codes, and whether it lies in one text and is not mostly slots."""
        n = max(0, len(self.codes) - size + 1)
        found = np.zeros(n, np.uint64)
        for k in range(size if n else 0):
            found += self.codes[k:k + n] * np.uint64(pow(FACTOR, k, 1 << 64))
        literal = np.concatenate([[0], np.cumsum(self.codes > 3)])
        owners = owner[self.starts]
        return found, (2 * (literal[size:] - literal[:-size])[:n] >= size) & (owners[:n] == owners[len(owners) - n:])


def _chunks(batches):
    """The texts of Arrow batches (id, text) as (ids, numbers of words, words), about ``CHUNK`` words at a time."""
    ids, sizes, words = [], [], []
    for batch in batches:
        for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = text.as_py().split()
            if own:
                ids.append(row_id)
                sizes.append(len(own))
                words += own
            if len(words) >= CHUNK:
                yield ids, np.array(sizes), words
                ids, sizes, words = [], [], []
    if words:
        yield ids, np.array(sizes), words


def _sequences(hashes: np.ndarray, owner: np.ndarray):
    """For 1, 2, 4 ... words: the number, a hash of each sequence of so many words, and whether it lies in one text."""
    size, found = 1, hashes
    while len(found):
        yield size, (found ^ np.uint64(size)) * np.uint64(FACTOR), owner[:len(found)] == owner[size - 1:]
        found = found[:-size] * np.uint64(pow(FACTOR, 3 * size, 1 << 64)) + found[size:]
        size *= 2


def _selector(hashes: np.ndarray | None):
    """Function that tells which values are in the sorted array ``hashes``; all are if it is None."""
    if hashes is None:
        return lambda values: np.ones(len(values), bool)
    bits = max(10, (16 * len(hashes)).bit_length())
    likely = np.zeros(1 << bits, bool)
    likely[hashes >> np.uint64(64 - bits)] = True

    def select(values: np.ndarray) -> np.ndarray:
        found = likely[values >> np.uint64(64 - bits)]
        maybe = np.flatnonzero(found)
        found[maybe] = np.isin(values[maybe], hashes)
        return found

    return select


def _names(hashes: np.ndarray, kinds: np.ndarray, before: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
    """Which words are names, which may be as they start a sentence, and which are common words that may be.

    A common word at the start of a sentence may be a name if the text has it with a capital inside a sentence too.
    """
    capital, starts = kinds & IS_CAPITAL > 0, before & ENDS_SENTENCE > 0
    names, common = capital & ~starts, capital & starts & (kinds & IS_COMMON > 0)
    in_text = lambda rows: hashes[rows] + owner[rows].astype(np.uint64) * np.uint64(FACTOR)
    doubtful = common.copy()
    doubtful[common] = np.isin(in_text(common), in_text(names))
    return names, capital & starts & ~common, doubtful


def _windows(window: int, wanted=None, sizes_whole: frozenset[int] | None = None):
    """Arrow function from (id, text) to template windows; ``wanted`` limits them to a sorted array of hashes.

    ``place`` counts words and ``at`` template words. A slot at the end of a text
    has an empty value, because in another text it may go on. ``windows`` is the
    text's number of windows that are not mostly slots.

    Rows with ``whole`` are sequences of so many words. Of a document there are all
    of ``sizes_whole`` words; without ``sizes_whole`` the texts are items, and those
    with too few windows have their first and last sequence instead of windows.
    """
    def cut(batches):
        import pyarrow as pa

        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int64(), pa.int64()]
        schema = pa.schema(list(zip(("id", "place", "at", "hash", "slots", "windows", "whole"), types)))
        examine, select = Words(), _selector(None if wanted is None else wanted.value)
        for ids, sizes, words in _chunks(batches):
            hashes, kinds = examine(words)
            firsts = np.cumsum(sizes) - sizes
            owner = np.repeat(np.arange(len(ids)), sizes)
            before = np.concatenate([kinds[:1], kinds[:-1]])
            before[firsts] = ENDS_SENTENCE | ENDS_PHRASE
            names, unsure, doubtful = _names(hashes, kinds, before, owner)
            usual = Template(hashes, kinds, before, names | unsure)
            order = usual.order
            totals = np.bincount(owner[usual.starts], minlength=len(ids)) - window + 1
            rows = []
            for form, changed in ((names | unsure, None), (names, unsure), (names | unsure | doubtful, doubtful)):
                if changed is not None and not changed.any():
                    continue
                template = usual if changed is None else Template(hashes, kinds, before, form)
                found, usable = template.windows(window, owner)
                ends = np.append(template.starts[1:], len(words))
                if changed is not None:  # other windows are the same as in the usual form
                    so_far = np.concatenate([[0], np.cumsum(changed)])
                    usable &= so_far[ends[len(ends) - len(found):]] > so_far[template.starts[:len(found)]]
                for i in np.flatnonzero(usable & select(found)).tolist():
                    text = owner[template.starts[i]]
                    first, end = firsts[text], firsts[text] + sizes[text]
                    # Of a name the last word counts, as the one before may be 'Yesterday' or 'If'.
                    slots = ["" if template.starts[k] == first or ends[k] == end else
                             " ".join(words[ends[k] - 1 if template.codes[k] == NAME else template.starts[k]:ends[k]])
                             .strip(".,;:!?\"'()").lower() for k in range(i, i + window) if template.codes[k] <= 3]
                    rows.append((text, template.starts[i] - first, order[template.starts[i]] - order[first],
                                 found[i].view(np.int64), slots))
            counts = np.zeros(len(ids), np.int64)
            if sizes_whole is None:
                for text, _ in {(row[0], row[2]) for row in rows}:
                    counts[text] += 1
            few = (counts < FEWEST_WINDOWS) & (2 * counts < np.maximum(totals, 1)) & (sizes_whole is None)
            rows = [(ids[row[0]], *row[1:], counts[row[0]], 0) for row in rows if not few[row[0]]]
            longest = max(sizes[few] if sizes_whole is None else sizes_whole, default=0)
            for size, found, inside in _sequences(hashes, owner):
                if size > longest:
                    break
                if sizes_whole is None:
                    texts = np.flatnonzero(few & (size <= sizes) & (sizes < 2 * size))
                    chosen = np.unique(np.concatenate([firsts[texts], firsts[texts] + sizes[texts] - size]))
                elif size in sizes_whole:
                    chosen = np.flatnonzero(inside & select(found))
                else:
                    continue
                for i in chosen.tolist():
                    text = owner[i]
                    at = i - firsts[text]
                    rows.append((ids[text], at, at, found[i].view(np.int64), [], 1 + (sizes[text] > size), size))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), types)] if rows
                else [pa.array([], kind) for kind in types], schema=schema)

    return cut


def best_match(matches: list[dict], most_shift: int = MOST_SHIFT) -> dict | None:
    """The most windows of an item that agree, from its matches in one document by their ``shift``; None if none do.

    Each match (shift, place, windows, slots) is joined by those of up to
    ``most_shift`` more whose slots agree with it, those with most windows first.
    """
    def joined(slots: dict, more: list[dict]) -> dict | None:
        slots = dict(slots)
        for pair in more:
            if pair["item"] and pair["document"] and slots.setdefault(pair["item"], pair["document"]) != pair["document"]:
                return None
        return slots

    matches, best, end = sorted(matches, key=lambda match: match["shift"]), None, 0
    for i, first in enumerate(matches):
        while end < len(matches) and matches[end]["shift"] <= first["shift"] + most_shift:
            end += 1
        slots, held, places = {}, set(), []
        for match in sorted(matches[i:end], key=lambda match: -len(match["windows"])):
            if (agreed := joined(slots, match["slots"])) is not None:
                slots = agreed
                held.update(match["windows"])
                places.append((min(match["windows"]), match["place"]))
        if held and (best is None or len(held) > best["n_windows"]):
            best = {"place": min(places)[1], "n_windows": len(held)}
    return best


def _rarest(items: DataFrame, least_share: float) -> DataFrame:
    """The windows of each item that fewest items share, so many that a document with ``least_share`` of all holds one."""
    shared = items.groupBy("hash").agg(F.count_distinct(F.coalesce("id", F.lit(-1))).alias("shared"))
    places = items.join(shared, "hash").groupBy("id", "at", "windows", "whole").agg(
        F.max("shared").alias("shared"), F.collect_set("hash").alias("hashes"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("shared", "at"))
    needed = F.when(F.col("whole") > 0, F.col("windows")).otherwise(F.ceil(F.col("windows") * least_share))
    return places.withColumn("rank", rank).where(F.col("rank") <= F.col("windows") - needed + 1).select(
        F.col("id").alias("item_id"), F.explode("hashes").alias("hash"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
               least_share: float = LEAST_SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: (doc_id, item_id, place, n_windows, share).

    ``documents`` has (doc_id, text), ``benchmark`` (item_id, text). ``place`` is the
    word of the document at which the item's first word stands or would stand,
    ``n_windows`` and ``share`` say how many of the item's windows match; those that
    are mostly slots do not count. An item with too few windows, as any of fewer than
    ``window`` words, must be there word for word, apart from case and punctuation,
    and its one or two sequences count as windows. Items without words match nothing. NULL texts are empty. Rows that repeat a doc_id are searched as one document.
    """
    @F.arrow_udf("place long, n_windows long")
    def best(groups, windows):
        import pyarrow as pa

        return pa.array([best_match(group.as_py(), max(MOST_SHIFT, n.as_py())) for group, n in zip(groups, windows)],
                        pa.struct([("place", pa.int64()), ("n_windows", pa.int64())]))

    spark = documents.sparkSession
    texts = lambda df, key: df.select(F.col(key).cast("long"), F.coalesce("text", F.lit("")))
    items = staged(texts(benchmark, "item_id").mapInArrow(_windows(window), WINDOWS), "items")
    hashes = items.select("hash").distinct()
    sizes = frozenset(row.whole for row in items.where("whole > 0").select("whole").distinct().collect())
    wanted = None
    if hashes.count() <= MOST_BROADCAST:
        known = np.array([row.hash for row in hashes.toLocalIterator()], np.int64).view(np.uint64)
        wanted = spark.sparkContext.broadcast(np.sort(known))
    of_documents = staged(texts(documents, "doc_id").mapInArrow(_windows(window, wanted, sizes), WINDOWS), "document-windows")

    candidates = staged(_rarest(items, least_share).join(of_documents.select(F.col("id").alias("doc_id"), "hash"), "hash")
                        .select("doc_id", "item_id").distinct(), "candidates")
    item, document = items.alias("item"), of_documents.alias("document")
    pairs = candidates.join(item, F.col("item_id").eqNullSafe(F.col("item.id"))).join(
        document, F.col("doc_id").eqNullSafe(F.col("document.id")) & (F.col("item.hash") == F.col("document.hash"))).select(
        F.col("document.id").alias("doc_id"), F.col("item.id").alias("item_id"),
        (F.col("document.at") - F.col("item.at")).alias("shift"), F.col("item.at").alias("at"),
        (F.col("document.place") - F.col("item.place")).alias("place"), F.col("item.windows").alias("windows"),
        F.col("item.whole").alias("whole"),
        F.arrays_zip(F.col("item.slots").alias("item"), F.col("document.slots").alias("document")).alias("slots"))
    # An item has a bounded number of windows and slots, and so has each of these groups.
    matches = pairs.groupBy("doc_id", "item_id", "whole", "shift").agg(
        F.min_by("place", "at").alias("place"), F.collect_set("at").alias("at"), F.max("windows").alias("windows"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    found = matches.where((F.col("whole") == 0) | (F.size("at") == F.col("windows"))).groupBy("doc_id", "item_id").agg(
        F.max("windows").alias("windows"),
        F.collect_list(F.struct("shift", "place", F.col("at").alias("windows"), "slots")).alias("matches")).select(
        "doc_id", "item_id", "windows", best("matches", "windows").alias("best"))
    return found.withColumn("share", F.col("best.n_windows") / F.col("windows")).where(
        F.col("share") >= least_share).select("doc_id", "item_id", "best.place", "best.n_windows", "share")


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of the item that is there."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
