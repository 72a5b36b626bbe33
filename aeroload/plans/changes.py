"""What changed between two stored versions of measurements, and worst levels kept current from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroload import schemas as S
from aeroload.plans.reports import banded_rows
from aeroload.plans.warehouse import Warehouse
from aeroload.sources.store import WarehouseStore

COLUMNS = S.MEASUREMENTS.fieldNames()
LEVELS = "location_day_levels"
#: Measurements per day, station name and load band. Counts can be taken back, a stored maximum could not.
LEVEL_COUNTS = "date date, location_name string, load_int int, measurements long"


def changed_rows(store: WarehouseStore, older: int, newer: int) -> DataFrame:
    """Rows that only one of two versions holds, with ``change`` -1 (only the older) or 1 (only the newer).

    Only parts that one of the versions lacks are read.
    """
    before, after = store.version("measurements", older).parts, store.version("measurements", newer).parts
    key = lambda part: (part.folder, part.period)
    common = {key(part) for part in before} & {key(part) for part in after}
    sides = [store.rows_of_parts("measurements", [part for part in parts if key(part) not in common]).select(
        *COLUMNS, F.lit(sign).alias("change")) for parts, sign in ((before, -1), (after, 1))]
    return sides[0].unionByName(sides[1]).groupBy(*COLUMNS).agg(F.sum("change").cast("int").alias("change")).where(
        "change <> 0")


def measurement_changes(store: WarehouseStore, older: int, newer: int) -> DataFrame:
    """The change feed from one stored version of measurements to another.

    ``change`` is ``inserted`` where the older version lacks the id and ``removed`` where the newer does;
    otherwise ``before`` and ``after`` mark the rows that only the older or the newer version has.
    Whether a version holds an id is looked up in the id index of the ranges that changed.
    """
    changed = changed_rows(store, older, newer).checkpoint()
    held, ids = changed, changed.select(F.col("id").alias("_id")).distinct()
    for name, version in (("older", older), ("newer", newer)):
        stored = store.find_ids("measurements", changed, version=version).select("id")
        found = ids.join(stored, F.col("_id").eqNullSafe(F.col("id")), "left_semi").withColumn(f"_in_{name}", F.lit(True))
        held = held.join(found.hint("merge"), F.col("id").eqNullSafe(F.col("_id")), "left").drop("_id")
    change = F.when(F.col("_in_older").isNull(), "inserted").when(F.col("_in_newer").isNull(), "removed").when(
        F.col("change") < 0, "before").otherwise("after")
    return held.select(change.alias("change"), *COLUMNS)


def _level_counts(store: WarehouseStore, facts: DataFrame, count) -> DataFrame:
    dimensions = {name: store.read(name) for name in S.LOAD_ORDER if name != "measurements"}
    return banded_rows(Warehouse(**dimensions, measurements=facts)).groupBy(
        "date", "location_name", F.col("load_int").cast("int").alias("load_int")).agg(
        F.sum(count).cast("long").alias("measurements"))


def refresh_levels(store: WarehouseStore) -> None:
    """Count the stored measurements anew per day, station name and band."""
    version = store.version("measurements").number
    counts = _level_counts(store, store.read("measurements", version=version), F.lit(1))
    store.declare(LEVELS, counts.schema)
    store.publish(store.write(LEVELS, counts, "levels", ("date",)), whole=True, notes={"measurements": version})


def update_levels(store: WarehouseStore) -> DataFrame:
    """Bring the stored counts up to the latest measurements, and return the worst levels that changed.

    The table notes which version of measurements it counts. Rows that came or went since then are
    added or taken off, in their months only, so a revised or moved reading can also lower a level. An update that was stopped
    is made up for by the next one, and one without new measurements changes nothing.
    Columns: ``date, location_name, old_max_load, new_max_load``, NULL where there is no measurement.
    """
    counted, latest = store.version(LEVELS), store.version("measurements").number
    changes = _level_counts(store, changed_rows(store, counted.notes["measurements"], latest).withColumnRenamed(
        "change", "_change"), F.col("_change")).where("measurements <> 0").checkpoint()
    months = {row[0] for row in changes.select(F.date_format("date", "yyyy-MM")).distinct().collect()}
    touched = [part for part in counted.parts if part.period in months]
    old = store.rows_of_parts(LEVELS, touched).select(*changes.columns)
    new = old.unionByName(changes).groupBy("date", "location_name", "load_int").agg(
        F.sum("measurements").alias("measurements")).where("measurements <> 0")
    if months:
        written = store.write(LEVELS, new, "levels", ("date",))
        store.publish(written, replaced=touched, notes={"measurements": latest})
        new = written.rows
    sides = old.select("date", "location_name", F.col("load_int").alias("old")).unionByName(
        new.select("date", "location_name", F.col("load_int").alias("new")), allowMissingColumns=True)
    return sides.groupBy("date", "location_name").agg(
        F.max("old").alias("old_max_load"), F.max("new").alias("new_max_load")).where(
        "NOT old_max_load <=> new_max_load")


def worst_levels(store: WarehouseStore, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The stored worst level and number of measurements per day and station name."""
    return store.read(LEVELS, first=first, last=last).groupBy("date", "location_name").agg(
        F.max("load_int").alias("max_load"), F.sum("measurements").alias("measurements"))
