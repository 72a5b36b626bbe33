"""JDBC tables: read (optionally in parallel ranges), append and truncating overwrite."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int | None = None) -> DataFrame:
    """Read a table; with a numeric partition column and bounds, in ``partitions`` parallel ranges."""
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=dict(properties))
    return spark.read.jdbc(url, table, properties=dict(properties))


def append(df: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Append rows to a table, creating it when absent."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties))


def overwrite(df: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Replace a table's rows; truncation keeps its declared columns and keys."""
    df.write.option("truncate", True).jdbc(url, table, mode="overwrite", properties=dict(properties))
