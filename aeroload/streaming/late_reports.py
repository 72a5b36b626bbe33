"""Reports that arrive in the page stream well after the day they measure.

The stream remembers when each report id first arrived and writes a row only for
an id that is new or turns out to have been fetched earlier than known. Recent
reports are fetched again in every extraction run, so this keeps the output at
about one row per report. An id that has not been seen for ``remember`` is
forgotten: the state holds recent reports only. If such an id does return, it is
written once more, and readers still take the earliest row of each id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeroload.functions import parse_date, utc_day
from aeroload.operators import pages as P

BATCH = "batch"
UPDATES_SCHEMA = "id bigint, fetched_at timestamp, date string, location bigint"
#: Longer than a report goes on being fetched again.
REMEMBER = dt.timedelta(days=60)
#: How far the clock may be set back between two batches without rows being taken for late ones.
CLOCK_SKEW = "1 hour"
ARRIVAL = "fetched long, date string, location string"


def _earlier_arrivals(remember: dt.timedelta):
    """Function for one report id: its earliest record, if that is earlier than what is remembered."""
    def order(record):
        fetched, date, location = record
        return fetched, date is None, date or "", location or ""

    def keep(key, batches, state):
        import pandas as pd

        if state.hasTimedOut:
            state.remove()
            return
        records, seen = [state.get] if state.exists else [], 0
        known = records[:]
        for batch in batches:
            records += zip(batch["fetched"].tolist(), batch["date"], batch["location"])
            seen = max(seen, int(batch["arrived"].max().timestamp() * 1000))
        first = min(records, key=order)
        state.update(first)
        state.setTimeoutTimestamp(max(seen, state.getCurrentWatermarkMs()) + remember // dt.timedelta(milliseconds=1))
        if first not in known:
            yield pd.DataFrame([(key[0], *first)], columns=["id", "fetched", "date", "location"])

    return keep


def first_arrivals(pages: DataFrame, remember: dt.timedelta = REMEMBER, clock: Column | None = None) -> DataFrame:
    """Per report id, the record with the earliest fetch (ties: smallest date text, NULL last), whenever it changes.

    ``clock`` tells when a record came in, by default the time of its batch.
    """
    records, _ = P.parse_page_bodies(pages)
    reports = records.where((F.col("endpoint") == "pollens") & F.col("id").isNotNull()).select(
        "id", F.unix_micros("fetched_at").alias("fetched"), "date", F.col("location").cast("string").alias("location"),
        (F.current_timestamp() if clock is None else clock).alias("arrived"))
    return reports.withWatermark("arrived", CLOCK_SKEW).groupBy("id").applyInPandasWithState(
        _earlier_arrivals(remember), f"id long, {ARRIVAL}", ARRIVAL, "update", "EventTimeTimeout").select(
        "id", F.timestamp_micros("fetched").alias("fetched_at"), "date", F.col("location").cast("long").alias("location"))


def start_first_arrivals(pages: DataFrame, output: str, checkpoint: str, remember: dt.timedelta = REMEMBER,
                         clock: Column | None = None) -> StreamingQuery:
    """Keep first arrivals current, writing each batch's new or corrected ids under its batch id."""
    def write(df: DataFrame, batch_id: int) -> None:
        (df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(output))

    return (first_arrivals(pages, remember, clock).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def late_reports(spark: SparkSession, output: str, max_days: int = 7) -> DataFrame:
    """Reports whose first-arrival date is more than ``max_days`` before the UTC day of that fetch."""
    try:
        updates = spark.read.schema(UPDATES_SCHEMA + f", {BATCH} long").parquet(output)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        updates = spark.createDataFrame([], UPDATES_SCHEMA + f", {BATCH} long")
    first = updates.groupBy("id").agg(F.min(F.struct(F.col("fetched_at"), F.col("date").isNull().alias("_n"),
                                                     F.col("date"), F.col("location"))).alias("_f")) \
        .select("id", "_f.fetched_at", F.col("_f.date").alias("date_text"), "_f.location")
    dated = first.withColumn("date", parse_date("date_text")) \
        .withColumn("days_late", F.datediff(utc_day("fetched_at"), F.col("date")).cast("int"))
    return dated.where(F.col("date").isNotNull() & (F.col("days_late") > F.lit(max_days))).select(
        "id", "location", "date", "fetched_at", "days_late")
