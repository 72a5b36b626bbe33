"""Quality verdicts from the distribution of characters and common words, in DataFrame functions only.

A document is compared with the other documents of its language: the shares of
character classes and of common words in its text against the language's median
shares, by Jensen-Shannon distance. Short texts vary by chance, so each
comparison applies from a least length on, and that of words allows more to short texts. Medians keep the references free of
junk as long as it is under half of a language's documents; beyond that, characters are compared with plain prose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroload.llm.staging import read_table, staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

#: The most frequent function words of each language. Other languages are compared by characters only.
COMMON_WORDS = {
    "en": "the of and to a in is that for it with was on are as be this by at from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au plus pas",
    "es": "de la que el en y a los se del las un por con no una su para es al",
}
#: Shares of the character classes in plain prose: small letters, capitals, white space, symbols, digits, others.
PROSE_CHARACTERS = (0.79, 0.03, 0.16, 0.0, 0.002, 0.018)
#: A language's medians stand for its texts if small (or uncased) letters are so much of all but white space, and
#: symbols at most so much of all. Otherwise its documents are mostly junk, and plain prose is the reference.
LEAST_LETTERS, MOST_SYMBOLS = 0.6, 0.02
#: Least length for a comparison (characters; words), and the largest distance that passes.
CHARACTER_GUARD, CHARACTER_LIMIT = 200, 0.15
#: The same for characters with digits as a class of their own; good texts may hold some long numbers.
DIGIT_LIMIT = 0.3
WORD_GUARD, WORD_LIMIT = 100, 0.15
#: The squared word limit grows by this over the number of words, as the squared distance by chance does.
WORD_CHANCE = 5.5
#: Languages whose references (under 1 kB each) are sent to every task.
MOST_BROADCAST = 10_000


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The text's words: maximal runs of characters other than ASCII white space."""
    return F.filter(F.split(text, WHITE_SPACE), lambda word: word != "")


def repeated_window_words(word_array: Column, size: int = 3) -> Column:
    """Number of words inside windows of ``size`` words that occur twice or more in the array."""
    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("total"), F.lit(-size).alias("last"))
        step = lambda at, place: F.struct(
            (at["total"] + F.least(F.lit(size), place - at["last"])).alias("total"), place.alias("last"))
        return F.aggregate(places, start, step, lambda at: at["total"])

    def by_search(hashes: Column, repeated: Column) -> Column:
        return F.filter(F.transform(hashes, lambda value, i: F.when(F.array_contains(repeated, value), i)),
                        lambda i: i.isNotNull())

    def by_sorting(hashes: Column) -> Column:
        def twice(windows: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(windows, i)["hash"] == F.get(windows, j)["hash"], F.lit(False))
            return F.filter(windows, lambda _, i: same(i, i - 1) | same(i, i + 1))

        placed = F.transform(hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("place")))
        return F.sort_array(F.transform(let(F.sort_array(placed), twice), lambda window: window["place"]))

    def count(hashes: Column) -> Column:
        again = let(F.sort_array(hashes), lambda ordered: F.filter(
            ordered, lambda value, i: F.coalesce(value == F.get(ordered, i - 1), F.lit(False))))
        # Looking up a few repeated windows is cheaper than sorting all; many need the sort.
        return let(F.array_distinct(again), lambda repeated: F.when(F.size(repeated) == 0, 0)
                   .when(F.size(repeated) <= 64, covered(by_search(hashes, repeated)))
                   .otherwise(covered(by_sorting(hashes))))

    def hashes(array: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(array) - size),
                           lambda i: F.xxhash64(*[F.get(array, i + k) for k in range(size)]))

    def count_if_any(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(count(found))

    found = let(word_array, lambda array: let(hashes(array), count_if_any))
    return F.when(F.size(word_array) >= size, found).otherwise(0).cast("long")


def character_counts(text: Column) -> Column:
    """Numbers of small letters, capitals, white space, symbols, digits, and all other characters."""
    def classes(rest: Column) -> Column:
        without = lambda pattern: F.length(rest) - F.length(F.regexp_replace(rest, pattern, ""))
        parts = F.array(F.length(text) - F.length(rest), without(r"\p{Lu}+"), without(WHITE_SPACE),
                        F.length(rest) - F.length(F.translate(rest, SYMBOLS, "")), without(r"\p{N}+"))
        return let(parts, lambda counts: F.concat(
            counts, F.array(F.length(text) - F.aggregate(counts, F.lit(0), lambda a, b: a + b))))

    return let(F.regexp_replace(text, r"[\p{L}&&[^\p{Lu}]]+", ""), classes)


def common_word_counts(word_array: Column, language: Column) -> Column:
    """Occurrences of each common word of the language, then of all other words; NULL for other languages."""
    def counts(common: Column) -> Column:
        short = F.filter(word_array, lambda word: F.octet_length(word) <= longest)
        found = F.filter(F.transform(short, lambda word: F.array_position(common, word)), lambda i: i > 0)
        return let(found, lambda places: F.concat(
            F.transform(common, lambda _, k: F.size(places) - F.size(F.array_remove(places, (k + 1).cast("long")))),
            F.array(F.size(word_array) - F.size(places))))

    longest = max(len(word.encode()) for listed in COMMON_WORDS.values() for word in listed.split())
    lists = [F.when(language == name, F.array(*map(F.lit, listed.split()))) for name, listed in COMMON_WORDS.items()]
    return let(F.coalesce(*lists), lambda common: F.when(common.isNotNull(), counts(common)))


def shares(counts: Column) -> Column:
    """Counts as shares of their sum; NULL where the sum is 0."""
    def of_sum(numbers: Column) -> Column:
        total = F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)
        return let(total, lambda whole: F.when(whole > 0, F.transform(numbers, lambda number: number / whole)))

    return let(counts, of_sum)


def jensen_shannon(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two arrays of shares."""
    term = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    divergence = F.aggregate(F.zip_with(left, right, lambda p, q: (term(p, q) + term(q, p)) / 2),
                             F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def language_references(measured: DataFrame) -> DataFrame:
    """Median shares of each language's documents that pass the base rules, one row per language.

    Where these are not the characters of a text, as when a language has one document and that is junk, the
    shares of plain prose take their place.
    """
    def medians(column: str, size: int) -> Column:
        return shares(F.array(*[F.coalesce(F.percentile_approx(F.get(column, F.lit(i)), 0.5, 1000), F.lit(0.0))
                                for i in range(size)]))

    def or_prose(usual: Column) -> Column:
        share = lambda i: F.get(usual, F.lit(i))
        readable = (share(0) >= LEAST_LETTERS * (1 - share(2))) & (share(3) <= MOST_SYMBOLS)
        return F.when(readable, usual).otherwise(F.array(*map(F.lit, PROSE_CHARACTERS)))

    classes, common = 6, max(len(listed.split()) for listed in COMMON_WORDS.values()) + 1
    return measured.where(~F.col("base_failed")).groupBy("lang").agg(
        medians("characters", classes).alias("usual_characters"),
        medians("common", common).alias("usual_common")).withColumn("usual_characters", or_prose(F.col("usual_characters")))


def rate_quality(documents: DataFrame, *keep: str) -> DataFrame:
    """Base measures and the verdict ``kept`` for each row of ``documents`` (doc_id, text, lang).

    ``keep`` names further columns to carry along. A NULL or empty text has no
    words and fails. Texts without a language are compared with each other.
    Repeated rows get the same verdict.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    rows = documents.select("doc_id", "lang", *keep, F.struct(
        F.length(text).cast("long").alias("length"),
        character_counts(text).alias("character_counts"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        let(words(text), lambda found: F.struct(
            F.size(found).cast("long").alias("n_words"),
            repeated_window_words(found).alias("n_repeat_words"),
            common_word_counts(found, F.col("lang")).alias("common_counts"))).alias("of_words")).alias("m"))
    # The measures are taken apart only after they are written, so that each is computed once.
    measured = staged(rows, "quality").select("doc_id", "lang", *keep, "m.*").select(
        "*", "of_words.*").drop("of_words").select(
        "*", (F.col("length") - F.get("character_counts", F.lit(2))).alias("word_chars"),
        F.get("character_counts", F.lit(3)).cast("long").alias("n_symbols"),
        shares(F.col("character_counts")).alias("characters"), shares(F.col("common_counts")).alias("common"),
        ((F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"))

    usual = staged(language_references(measured).withColumnRenamed("lang", "_lang"), "references")
    if usual.count() <= MOST_BROADCAST:  # else a join by language, which moves the texts
        usual = F.broadcast(usual)
    far = lambda own, other, length, guard, limit: F.coalesce(
        (F.col(length) >= guard) & (jensen_shannon(F.col(own), F.col(other)) > limit), F.lit(False))
    word_limit = F.sqrt(F.lit(WORD_LIMIT ** 2) + WORD_CHANCE / F.col("n_words"))
    # Digits count as small letters first, and by themselves with a limit of their own.
    merged = lambda name: F.array(F.get(name, F.lit(0)) + F.get(name, F.lit(4)), *[F.get(name, F.lit(i)) for i in (1, 2, 3, 5)])
    letters = F.coalesce((F.col("length") >= CHARACTER_GUARD)
                         & (jensen_shannon(merged("characters"), merged("usual_characters")) > CHARACTER_LIMIT), F.lit(False))
    unusual = (letters | far("characters", "usual_characters", "length", CHARACTER_GUARD, DIGIT_LIMIT)
               | far("common", "usual_common", "n_words", WORD_GUARD, word_limit))
    return measured.join(usual, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        "doc_id", "lang", *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~unusual).alias("kept"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base measures and quality verdict of every document."""
    return rate_quality(read_table(spark, source_dir, "documents")).drop("lang")
