"""Approximate statistics: sketches merged map-side, so no group is gathered in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.005) -> DataFrame:
    """One row: ``estimate`` of the distinct non-NULL values of ``column`` (HyperLogLog++).

    ``rsd`` 0.005 puts two percent at four standard errors.
    """
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, key: str, value: str, probabilities=(0.5, 0.9, 0.99),
                     names=("p50", "p90", "p99"), accuracy: int = 10000) -> DataFrame:
    """Per key (NULL as its own group) with a non-NULL value: count and approximate quantiles.

    ``percentile_approx`` returns values of the data whose rank is within
    ``1/accuracy`` of the exact rank.
    """
    q = df.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.count(value).alias("rows"),
        F.percentile_approx(value, list(probabilities), accuracy).alias("_q"))
    return q.select(key, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
