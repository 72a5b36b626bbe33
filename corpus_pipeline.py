"""From raw documents to packed training sequences, in stages.

``STAGES`` lists the stages in order. Each takes (spark, docs, sf_dir), where
``docs`` holds what the stage before kept, and all but the last return the
columns of ``documents``. ``run`` writes each result and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroload.llm.decontamination import find_leaks
from aeroload.llm.packing import pack_documents
from aeroload.llm.quality import rate_quality
from aeroload.llm.simhash import near_duplicates
from aeroload.llm.staging import read_table, staged
from aeroload.llm.suffix_dedup import remove_repeated_strings
from aeroload.llm.token_counts import default_tokenizer

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def text_hash() -> Column:
    """Tells rows apart whose doc_id is NULL or repeated."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return rate_quality(docs, "text", "source", "n_chars").where("kept").select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; rows that repeat its id and text stay with it.

    Documents without an id come last, and of several with one id the text's hash decides.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   text_hash().alias("text"))
    first = near_duplicates(docs.select(row.alias("doc_id"), "text")).where("doc_id = component_id").select(
        F.col("doc_id").alias("_first")).distinct()
    return docs.withColumn("_row", row).join(first, F.col("_row") == F.col("_first"), "left_semi").select(*COLUMNS)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier document or passage already holds."""
    return remove_repeated_strings(docs, "lang", "source").withColumn(
        "n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    row = F.xxhash64(F.col("doc_id").isNull(), "doc_id", text_hash())
    leaks = find_leaks(docs.select(row.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark")).select(
        F.col("doc_id").alias("_leak")).distinct()
    return docs.withColumn("_row", row).join(leaks, F.col("_row") == F.col("_leak"), "left_anti").select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 1,024 tokens, with their token ids."""
    return pack_documents(docs, default_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
