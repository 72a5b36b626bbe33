"""File sources and sinks: the raw tables, JSON landings and Parquet staging."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aeroload import schemas as S


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet, with an explicit schema when given so types never drift."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              multi_line: bool = False) -> DataFrame:
    """Read JSON Lines (or one JSON document per file with ``multi_line``).

    A top-level array gives one row per element. With an explicit schema an empty
    landing still yields every column; inference is used only without one.
    """
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def land_json(df: DataFrame, path: str) -> None:
    """Land records as JSON Lines, replacing the previous landing; NULL fields are written out.

    JSON Lines stay splittable, so the landing reads back in parallel.
    """
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


@dataclass(frozen=True)
class RawTables:
    """The raw extracts of one run, as the service sends them."""

    allergen_types: DataFrame
    allergens: DataFrame
    thresholds: DataFrame
    locations: DataFrame
    reports: DataFrame
    readings: DataFrame
    pages: DataFrame


# File names of the raw extracts inside a source folder, and their schemas.
RAW_FILES = {
    "allergen_types": ("pollen_types", S.RAW_ALLERGEN_TYPES),
    "allergens": ("pollen_taxa", S.RAW_ALLERGENS),
    "thresholds": ("pollen_limits", S.RAW_THRESHOLDS),
    "locations": ("stations", S.RAW_LOCATIONS),
    "reports": ("pollen_reports", S.RAW_REPORTS),
    "readings": ("pollen_readings", S.RAW_READINGS),
    "pages": ("api_pages", S.LANDED_PAGES),
}


def raw_path(folder: str, field: str) -> str:
    return f"{folder.rstrip('/')}/{RAW_FILES[field][0]}.parquet"


def read_raw(spark: SparkSession, folder: str) -> RawTables:
    """All raw extracts of a source folder, lazily, with their declared schemas."""
    return RawTables(**{
        field: read_parquet(spark, raw_path(folder, field), schema) for field, (_, schema) in RAW_FILES.items()
    })
