"""Incremental loads of a new extraction run into the measurements table.

* ``incremental_page_load`` inserts only rows whose id is not stored yet.
* ``upsert_revised_readings`` also updates stored ids to the latest fetched value.
* ``load_date_range`` loads only the rows of reports dated within a range.

All take the run's landed pages (or staged rows) and a ``WarehouseStore``, and
are idempotent under their ``load_id``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroload import schemas as S
from aeroload.functions import parse_date
from aeroload.operators import pages as P
from aeroload.operators.rows import distinct_rows, spread_by
from aeroload.plans.loads import SPECS
from aeroload.plans.warehouse import assemble_measurements, load_table
from aeroload.session import shared_root
from aeroload.sources.store import LOAD_COLUMN, WarehouseStore, by_month

#: The stored table of pages that could not be read.
QUARANTINE = "quarantined_pages"
MEASUREMENT_COLUMNS = S.MEASUREMENTS.fieldNames()


def parse_run(pages: DataFrame, store: WarehouseStore, load_id: str) -> tuple[DataFrame, DataFrame]:
    """Report and reading records of a run's pages, parsed once and landed; bad pages go to the store's quarantine."""
    records, quarantine = P.parse_page_bodies(pages)
    landed = f"{store.root}/_parsed_pages/{uuid.uuid4().hex}"
    records.write.parquet(landed)
    records = store.spark.read.schema(records.schema).parquet(landed)
    store.declare(QUARANTINE, quarantine.schema)
    store.write_load(QUARANTINE, quarantine, load_id)
    return records, quarantine


def incremental_page_load(pages: DataFrame, store: WarehouseStore, load_id: str, staging_path: str) -> DataFrame:
    """Insert the run's measurements whose id is not stored; returns the rows inserted.

    Records pass through the assembly (proceeding past orphans, with counts
    recorded beside the staging) and the measurement column rules. Stored ids
    are never updated; two different new rows with one id both stay.
    """
    records, _ = parse_run(pages, store, load_id)
    staged, _ = assemble_measurements(P.report_records(records), P.reading_records(records), staging_path,
                                      proceed=True)
    return load_table("measurements", staged, store, load_id)


def upsert_revised_readings(pages: DataFrame, store: WarehouseStore, load_id: str) -> DataFrame:
    """Merge a run into measurements: stored ids take the winning values, other winners are inserted.

    Afterwards a winning id has one row, in the earliest load that held it or
    else in this one. Stored ids are found in the table's id index, and only
    parts that hold an id whose row changes are written anew; they are
    published together with the new rows. Merging the same pages again changes
    and writes nothing. Rows that do not fit the table are set aside. Returns the whole
    table after the merge.
    """
    records, _ = parse_run(pages, store, load_id)
    reports = distinct_rows(P.report_records(records))
    readings = distinct_rows(records.where(F.col("endpoint") == "concentrations")
                             .select(*P.READING_FIELDS, "fetched_at"))
    header = reports.select(F.col("id").alias("_rid"), "location", "date")
    joined = readings.join(header, readings["pollen"] == header["_rid"], "inner")
    spec = SPECS["measurements"]
    incoming = joined.select(
        "id", "fetched_at",
        parse_date("date").alias("date"),
        F.col("value").alias("concentration"),
        F.col("location").alias("location_id"),
        F.col("allergen").alias("allergen_id"))
    fits = F.col("id").isNotNull()
    for c in spec.int_checked:
        fits = fits & (F.col(c).isNull() | F.col(c).between(S.INT_MIN, S.INT_MAX))
    narrow = [F.col(c).try_cast(store.schema("measurements")[c].dataType).alias(c) for c in MEASUREMENT_COLUMNS]
    store.set_aside("measurements", incoming.where(~fits), load_id)
    order = F.struct(F.col("fetched_at"), F.col("concentration").isNotNull(), F.col("concentration"),
                     F.col("date"), F.col("location_id"), F.col("allergen_id"))
    shared_root(store.spark)
    winners = incoming.where(fits).select("fetched_at", *narrow).groupBy("id").agg(F.max(order).alias("_w")).select(
        "id", *[F.col(f"_w.{c}").alias(c) for c in MEASUREMENT_COLUMNS[1:]]).checkpoint()

    # The parts that are held against the run can be most of the table, so the joins' tasks follow their rows.
    held = store.rows_of_parts("measurements", store.parts_with_ids("measurements", winners))
    winning = spread_by(winners.select("id"), "id", held.count())
    # Winners that equal the only stored row of their id change nothing.
    same = held.join(winning, "id", "left_semi").groupBy("id").agg(
        F.count("*").alias("_rows"), *[F.first(c).alias(c) for c in MEASUREMENT_COLUMNS[1:]]).where("_rows = 1")
    changed = winners.exceptAll(same.select(*MEASUREMENT_COLUMNS)).checkpoint()
    touched = store.parts_with_ids("measurements", changed)
    held = store.rows_of_parts("measurements", touched)
    count = held.count()
    changing = spread_by(changed.select("id"), "id", count)
    earliest = held.join(changing, "id", "left_semi").groupBy("id").agg(F.min(LOAD_COLUMN).alias(LOAD_COLUMN))
    placed = changed.join(earliest, "id", "left").withColumn(LOAD_COLUMN, F.coalesce(LOAD_COLUMN, F.lit(load_id)))
    untouched = held.join(changing, "id", "left_anti")
    if not changed.isEmpty():
        written = store.write("measurements", by_month(untouched.unionByName(placed), count), None)
        store.publish(written, replaced=touched, load_ids=[load_id])
    return store.read("measurements")


def load_date_range(reports: DataFrame, readings: DataFrame, store: WarehouseStore, start, end, load_id: str,
                    staging_path: str) -> DataFrame:
    """Insert measurements of reports dated in ``[start, end]`` whose id is not stored; returns them.

    Reports are filtered by date before anything is joined, so only the range's
    readings are staged and compared. Rows that do not fit are set aside.
    """
    first, last = (d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in (start, end))
    within = reports.where(parse_date("date").between(F.lit(first), F.lit(last)))
    of_range = readings.join(within.select(F.col("id").alias("pollen")).distinct(), "pollen", "left_semi")
    staged, _ = assemble_measurements(within, of_range, staging_path, proceed=True)
    return load_table("measurements", staged, store, load_id)
