"""Column shaping: rename, cast, drop, project with display names, conform to a schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Spark's own renaming: pairs apply in the order of ``mapping``, and unknown names are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType], strict: bool = False) -> DataFrame:
    """Cast columns to the given types in one projection.

    A value that does not fit gives NULL (``try_cast``); ``strict`` raises
    instead. A name that is not a column of ``df`` is an error.
    """
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"columns to cast are not in the data: {', '.join(missing)}")
    return df.withColumns({
        c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()
    })


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns; unknown names are ignored."""
    return df.drop(*list(columns))


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit rows to a declared table: match by name, NULL for missing columns, narrow types.

    Extra columns are an error. Values that do not fit the narrower type become
    NULL; find them beforehand with ``integrity.conform_violations``.
    """
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    if extra:
        raise ValueError(f"columns not in the table: {', '.join(extra)}")
    return df.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])
