"""Reports over the warehouse: the daily table and map panels, banding and their summaries.

The map panel's worst level per station name is a window over one day's rows,
which the number of stations bounds; the all-days summaries aggregate with
partial (map-side) merging instead, so a busy station never gathers its whole
history in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroload.functions import load_label, load_level, strength_label
from aeroload.operators.joins import star_join, threshold_lookup
from aeroload.plans.warehouse import Warehouse

# The day the dashboards open on.
DEFAULT_DAY = dt.date(2024, 9, 4)


def _day(day) -> F.Column:
    return F.lit(day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day)))


def banded_rows(wh: Warehouse, day=None) -> DataFrame:
    """Measurements joined to stations, allergens and thresholds, with ``load_int``; one day or all dated days."""
    facts = wh.measurements
    facts = facts.where(F.col("date") == _day(day)) if day is not None else facts.where(F.col("date").isNotNull())
    rows = star_join(facts, wh.locations, wh.allergens, wh.allergen_thresholds)
    return rows.withColumn("load_int", load_level())


def highest_loads(wh: Warehouse, day=DEFAULT_DAY) -> DataFrame:
    """Daily table panel: every measurement of the day with its band, worst first."""
    rows = banded_rows(wh, day)
    return rows.select(
        F.col("location_name").alias("Location Name"),
        F.col("allergen_name").alias("Allergen"),
        load_label("load_int").alias("Pollen load"),
        "load_int",
    ).orderBy(F.desc("load_int"), "Location Name", "Allergen")


def _worst_per_name(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.max("load_int").alias("max_load"), F.count(F.lit(1)).alias("measurements"))


def location_loads(wh: Warehouse, day=DEFAULT_DAY) -> DataFrame:
    """Map panel: one row per measurement of the day, with the worst band among stations sharing its name.

    Names compare exactly; NULL names form one group. The worst band per name is
    a partial aggregate (one row per name) joined back to the day's rows, so a
    name holding most of the day is neither shuffled nor sorted into one task;
    the planner broadcasts the per-name table when its measured size allows.
    """
    rows = banded_rows(wh, day)
    worst = rows.groupBy(F.col("location_name").alias("worst_name")).agg(F.max("load_int").alias("max_load"))
    return rows.join(worst, F.col("location_name").eqNullSafe(F.col("worst_name"))).select(
        "longitude", "latitude",
        F.col("concentration").alias("Concentration"),
        F.col("allergen_name").alias("name"),
        "location_name",
        F.col("max_load").cast("int").alias("max_load"),
    )


def allergen_strengths(wh: Warehouse) -> DataFrame:
    """Allergen panel: every allergen, strongest first (NULL allergenicity first, as the database sorts it)."""
    return wh.allergens.orderBy(F.desc_nulls_first("allergenicity"), "name", "id").select(
        F.col("name").alias("Allergen"), strength_label("allergenicity").alias("Allergen Strength"))


def classify_levels(wh: Warehouse) -> DataFrame:
    """Every stored measurement, all days, with its band by the allergen's thresholds."""
    rows = threshold_lookup(wh.measurements, wh.allergen_thresholds)
    return rows.select("id", "date", "location_id", "allergen_id", "concentration",
                       load_level().alias("load_int")).withColumn("pollen_load", load_label("load_int"))


def daily_band_counts(wh: Warehouse) -> DataFrame:
    """For every dated day, the number of daily-panel rows in each band."""
    return banded_rows(wh).groupBy("date", "load_int").agg(F.count(F.lit(1)).alias("rows"))


def worst_level_per_location_day(wh: Warehouse) -> DataFrame:
    """For every dated day and station name, the worst band and the number of map rows."""
    rows = banded_rows(wh)
    return _worst_per_name(rows, ["date", "location_name"]).select(
        "date", "location_name", F.col("max_load").cast("int").alias("max_load"), "measurements")
