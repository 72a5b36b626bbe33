"""Coverage of the daily series: runs of days without reports per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def report_gaps(days: DataFrame, key: str = "location", day: str = "date") -> DataFrame:
    """Maximal runs of missing days strictly between each key's first and last day.

    ``days`` holds one row per reported (key, day), repeats allowed. The window
    runs over distinct days of one key, which the calendar bounds.
    """
    distinct = days.where(F.col(key).isNotNull() & F.col(day).isNotNull()).select(key, day).distinct()
    prev = F.lag(day).over(Window.partitionBy(key).orderBy(day))
    with_prev = distinct.withColumn("_prev", prev)
    gaps = with_prev.where(F.datediff(day, "_prev") > 1)
    return gaps.select(key, F.date_add("_prev", 1).alias("gap_start"), F.date_sub(day, 1).alias("gap_end"),
                       (F.datediff(day, "_prev") - 1).cast("int").alias("days"))
