"""The measurements table partitioned by day, so a one-day query reads one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroload import schemas as S
from aeroload.operators.rows import tasks_for


def write_by_day(measurements: DataFrame, path: str, rows: int = 0) -> None:
    """Write measurements partitioned by ``date``; NULL dates get a partition of their own.

    Rows are range-partitioned on ``(date, id)`` before the write: each task
    then holds a contiguous run of days, so an ordinary day is one file instead
    of one per task, while a day heavy enough to span several sampled ranges is
    split over several tasks (and files) instead of landing in one. ``rows`` says
    about how many there are, if they can be many; the number of tasks follows it.
    """
    tasks = tasks_for(measurements, rows)
    (measurements.select(*S.MEASUREMENTS.fieldNames()).repartitionByRange(*([tasks] if tasks else []), "date", "id")
        .write.mode("overwrite").partitionBy("date").parquet(path))


def read_by_day(spark: SparkSession, path: str) -> DataFrame:
    """The day-partitioned table; a filter on ``date`` prunes partitions."""
    return spark.read.schema(S.MEASUREMENTS).parquet(path).select(*S.MEASUREMENTS.fieldNames())
