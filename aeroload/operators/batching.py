"""Request planning: date windows, key batches and request URLs, all as DataFrames.

Nothing is collected: windows come from one bounds row, batches from a
bucketed row number, and URLs are string expressions over both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def date_windows(bounds: DataFrame, start: str = "start", end: str = "end", days: int = 14,
                 clip: bool = True) -> DataFrame:
    """Consecutive ``days``-day windows per bounds row: ``window_start``, ``window_end``.

    With ``clip`` the windows cover exactly ``[start, end]``: one one-day window
    when start equals end, none when start is after end. Without it, windows
    start while ``start + days*k < end`` and always span ``days`` days.
    """
    s, e = F.col(start), F.col(end)
    step = F.make_dt_interval(F.lit(days))
    if clip:
        valid = bounds.where(s.isNotNull() & e.isNotNull() & (s <= e))
        starts = valid.select(e.alias("_end"), F.explode(F.sequence(s, e, step)).alias("window_start"))
        return starts.select("window_start", F.least(F.date_add("window_start", days - 1), F.col("_end"))
                             .alias("window_end"))
    valid = bounds.where(s.isNotNull() & e.isNotNull() & (s < e))
    starts = valid.select(e.alias("_end"), F.explode(F.sequence(s, F.date_sub(e, 1), step)).alias("window_start"))
    return starts.select("window_start", F.date_add("window_start", days - 1).alias("window_end"))


def key_batches(keys: DataFrame, key: str = "id", size: int = 20, buckets: int | None = None) -> DataFrame:
    """Distinct non-NULL keys cut into batches of at most ``size``: ``batch_id``, ascending ``ids``.

    Keys are hashed into ``buckets`` and numbered within their bucket, and each
    bucket continues where those before it end. So the numbering runs in parallel,
    only one count per bucket meets in one task, and all batches but the last are full. By default there are as many buckets as the session's
    shuffle partitions, so the numbering widens with the cluster's sizing.
    """
    if buckets is None:
        buckets = max(1, int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    distinct = keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    bucketed = distinct.withColumn("_b", F.pmod(F.xxhash64("_k"), F.lit(buckets)))
    own = F.row_number().over(Window.partitionBy("_b").orderBy("_k"))
    counts = bucketed.groupBy("_b").agg(F.count("*").alias("_size"))
    before = counts.select(F.col("_b").alias("_of"), (F.sum("_size").over(Window.orderBy("_b")) - F.col("_size"))
                           .alias("_before"))
    numbered = bucketed.withColumn("_own", own).join(before, F.col("_b") == F.col("_of"))
    batch = F.floor((F.col("_before") + F.col("_own") - 1) / F.lit(size)).cast("bigint")
    return numbered.groupBy(batch.alias("batch_id")).agg(F.sort_array(F.collect_list("_k")).alias("ids"))


def window_urls(windows: DataFrame, base_url: str) -> DataFrame:
    """Report request URLs: ``base?date_after=S&date_before=E``."""
    return windows.select(F.lit("pollens").alias("endpoint"), F.concat(
        F.lit(base_url), F.lit("?date_after="), F.date_format("window_start", "yyyy-MM-dd"),
        F.lit("&date_before="), F.date_format("window_end", "yyyy-MM-dd")).alias("url"))


def batch_urls(batches: DataFrame, base_url: str) -> DataFrame:
    """Reading request URLs: ``base?pollen_ids=K1&pollen_ids=K2...`` in ascending key order."""
    params = F.array_join(F.transform(F.sort_array("ids"), lambda k: F.concat(F.lit("pollen_ids="), k.cast("string"))),
                          "&")
    return batches.select(F.lit("concentrations").alias("endpoint"),
                          F.concat(F.lit(base_url), F.lit("?"), params).alias("url"))
