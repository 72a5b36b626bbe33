"""Token counts of texts: batch encoding in an Arrow function that returns lengths only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroload.llm.staging import read_table, text_bytes
from aeroload.llm.tokens import by_size, token_counter

BATCH_CHARS = 1_000_000


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Number of tokens of a text by the tokenizer file, 0 for NULL or an empty text.

    Counts are those of the tokenizer's own library over the whole text, without
    begin, end or padding tokens. Texts are encoded in batches of about equal size.
    """

    @F.arrow_udf("long")
    def count(texts):
        import pyarrow as pa
        import pyarrow.compute as pc

        counter, found = token_counter(tokenizer_path), []
        for part in by_size(pc.binary_length(texts).to_pylist(), BATCH_CHARS):
            found += counter(texts[part].to_pylist())
        return pa.array(found, pa.int64())

    return count(F.coalesce(text, F.lit("")))


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizer_path`` defaults to the sentencepiece model in the folder that
    ``TOKENIZER_DIR`` names. Repeated rows are counted each; a NULL text counts 0.
    """
    path = tokenizer_path or default_tokenizer("piece_bpe_32k.model")
    counted = read_table(spark, source_dir, "documents").select(
        "doc_id", text_bytes("text").alias("n_bytes"), token_count("text", path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def default_tokenizer(name: str) -> str:
    """A tokenizer file in the folder named by the environment variable ``TOKENIZER_DIR``."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], name)
