"""Joins of the data flow: header to detail, facts to dimensions, thresholds.

No join carries a broadcast hint. Dimension tables are small and fixed, so the
planner broadcasts them from their measured size (``autoBroadcastJoinThreshold``),
and adaptive execution re-plans from the exact shuffle size when estimates are
missing; a dimension that outgrows the threshold falls back to a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_header_detail(readings: DataFrame, reports: DataFrame, detail_key: str = "pollen",
                       header_key: str = "id", header_columns=("location", "date")) -> DataFrame:
    """Give each reading its report's columns; readings without a report and reports without readings vanish.

    One row per matching (reading, report) pair; a NULL key matches nothing.
    """
    header = reports.select(F.col(header_key).alias("_hk"), *header_columns)
    return readings.join(header, readings[detail_key] == header["_hk"], "inner").drop("_hk")


def star_join(measurements: DataFrame, locations: DataFrame, allergens: DataFrame,
              thresholds: DataFrame) -> DataFrame:
    """Measurements inner-joined to stations and allergens, left-joined to thresholds.

    Output columns: the measurement's, ``location_name``, ``longitude``,
    ``latitude``, ``allergen_name``, ``allergenicity`` and the three thresholds.
    A row with a NULL or unknown station or allergen drops out; a dimension id with
    several rows gives one row per combination.
    """
    loc = locations.select(F.col("id").alias("_loc_id"), F.col("name").alias("location_name"),
                           "longitude", "latitude")
    alg = allergens.select(F.col("id").alias("_alg_id"), F.col("name").alias("allergen_name"), "allergenicity")
    thr = thresholds.select(F.col("allergen_id").alias("_thr_id"), "moderate_threshold", "high_threshold",
                            "very_high_threshold")
    return (measurements
            .join(loc, measurements["location_id"] == loc["_loc_id"], "inner")
            .join(alg, measurements["allergen_id"] == alg["_alg_id"], "inner")
            .join(thr, measurements["allergen_id"] == thr["_thr_id"], "left")
            .drop("_loc_id", "_alg_id", "_thr_id"))


def threshold_lookup(measurements: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Attach each measurement's thresholds; allergens without a row keep NULL bounds."""
    thr = thresholds.select(F.col("allergen_id").alias("_thr_id"), "moderate_threshold", "high_threshold",
                            "very_high_threshold")
    return measurements.join(thr, measurements["allergen_id"] == thr["_thr_id"], "left").drop("_thr_id")
