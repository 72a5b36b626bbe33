"""Intermediate tables in the session's shared folder, and the table reader of the text jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroload.session import scratch_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below ``spark.checkpoint.dir`` and read it back.

    Steps that are read more than once are computed once this way, and a lost
    executor costs only the running tasks, because the files are on shared storage.
    The shuffle files of the step are deleted as soon as it is written.
    """
    spark = df.sparkSession
    path, before = scratch_dir(spark, name), spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(text: Column | str) -> Column:
    """UTF-8 size of a text, 0 for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
