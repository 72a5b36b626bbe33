"""Assembling measurements and refreshing the five warehouse tables.

``build_warehouse`` gives, lazily, the tables a refresh into an empty store
produces; reports over a fresh warehouse can run on it as one plan.
``refresh_warehouse`` performs the loads into a ``WarehouseStore``, parents first,
checking keys before each write.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroload import schemas as S
from aeroload.functions import parse_date, title_case, transliterate
from aeroload.operators import integrity
from aeroload.operators.joins import join_header_detail
from aeroload.operators.rows import distinct_rows, spread_by
from aeroload.plans.loads import (
    SPECS,
    fitting_rows,
    rows_to_load,
    set_aside_rows,
    transform,
    write_new_rows,
)
from aeroload.sources.files import RawTables
from aeroload.sources.store import WarehouseStore

log = logging.getLogger(__name__)

STAGED_COLUMNS = ("id", "location", "date", "allergen", "value")


class ReconciliationError(RuntimeError):
    """The header-detail join lost readings or matched some more than once."""


@dataclass(frozen=True)
class Warehouse:
    """The five warehouse tables as DataFrames."""

    allergen_types: DataFrame
    allergens: DataFrame
    allergen_thresholds: DataFrame
    locations: DataFrame
    measurements: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in S.LOAD_ORDER}

    @classmethod
    def from_store(cls, store: WarehouseStore, day: dt.date | None = None) -> Warehouse:
        """The stored tables; with ``day``, only the files of that day's month are read for the measurements."""
        tables = {name: store.read(name) for name in S.LOAD_ORDER if name != "measurements"}
        return cls(**tables, measurements=store.read("measurements", first=day, last=day))


def assemble(reports: DataFrame, readings: DataFrame) -> DataFrame:
    """Distinct readings joined to distinct reports: one row per match, with the report's station and date."""
    joined = join_header_detail(distinct_rows(readings), distinct_rows(reports))
    return joined.select(*STAGED_COLUMNS)


def reconcile(reports: DataFrame, readings: DataFrame) -> DataFrame:
    """Reconciliation counts of the assembly join, over de-duplicated inputs."""
    return integrity.join_reconciliation(distinct_rows(readings), distinct_rows(reports))


def assemble_measurements(reports: DataFrame, readings: DataFrame, staging_path: str,
                          proceed: bool = False) -> tuple[DataFrame, dict]:
    """Join, reconcile and stage the measurements as Parquet at ``staging_path``.

    The counts are written next to the staging folder (``<path>_reconciliation``)
    and returned. Orphan or fanned-out readings raise ``ReconciliationError``
    unless ``proceed`` is set, in which case the rows are staged all the same.
    """
    spark = reports.sparkSession
    # Each report row knows how many rows share its id, so one join gives the staging and the counts.
    same_id = Window.partitionBy("id")
    headers = distinct_rows(spread_by(reports.where("id IS NOT NULL"), "id", reports.count()))
    numbered = headers.select(
        F.col("id").alias("_report"), "location", "date", F.count("*").over(same_id).alias("_matches"),
        F.row_number().over(same_id.orderBy("date", "location")).alias("_match"))
    # Equal readings have one report, so they are brought together for the join already.
    details = distinct_rows(spread_by(readings.where("pollen IS NOT NULL").repartition("pollen"), "pollen", readings.count()))
    joined = details.join(numbered, F.col("pollen") == F.col("_report"), "left")
    # Readings without a report id match nothing; in the join they would all meet in one task.
    joined = joined.unionByName(distinct_rows(readings.where("pollen IS NULL")), allowMissingColumns=True)
    joined.select(*STAGED_COLUMNS, "_matches", "_match").write.mode("overwrite").parquet(staging_path)
    staged = spark.read.schema("id bigint, location bigint, date string, allergen bigint, value bigint, "
                               "_matches bigint, _match int").parquet(staging_path)
    first = F.coalesce("_match", F.lit(1)) == 1
    counts = staged.agg(
        F.count_if(first).alias("readings_in"), F.count("_match").alias("rows_out"),
        F.count_if(F.col("_match").isNull()).alias("orphans"),
        F.count_if(first & (F.col("_matches") > 1)).alias("fanned_out")).first().asDict()
    counts["passed"] = not counts["orphans"] and not counts["fanned_out"]
    spark.createDataFrame([counts]).coalesce(1).write.mode("overwrite").json(f"{staging_path}_reconciliation")
    if not counts["passed"]:
        message = (f"header-detail join: {counts['orphans']} orphan and {counts['fanned_out']} "
                   f"fanned-out readings ({counts['readings_in']} in, {counts['rows_out']} out)")
        if not proceed:
            raise ReconciliationError(message)
        log.warning("%s; proceeding", message)
    return staged.where("_match IS NOT NULL").select(*STAGED_COLUMNS), counts


def measurement_rows(staged: DataFrame) -> DataFrame:
    """Staged readings as measurement rows (renamed, parsed, fitting the table), before de-duplication."""
    return fitting_rows(transform(staged, SPECS["measurements"]), SPECS["measurements"])


def build_warehouse(raw: RawTables) -> Warehouse:
    """The tables a refresh into an empty warehouse produces, as lazy DataFrames; only the readings are counted at once.

    Measurement rows are de-duplicated once, after the per-row transform: that
    gives the same set as de-duplicating both inputs before the join, and lets a
    date filter on the reports shrink the readings before any shuffle.
    """
    # Dates are parsed once per report, before the join multiplies the rows.
    reports = raw.reports.withColumn("date", parse_date("date"))
    rows = raw.readings.count()
    readings = spread_by(raw.readings.where("pollen IS NOT NULL"), "pollen", rows)
    facts = join_header_detail(readings, reports).select(*STAGED_COLUMNS)
    parsed_spec = replace(SPECS["measurements"], parsers={})
    return Warehouse(
        allergen_types=rows_to_load(raw.allergen_types, SPECS["allergen_types"]),
        allergens=rows_to_load(raw.allergens, SPECS["allergens"]),
        allergen_thresholds=rows_to_load(raw.thresholds, SPECS["allergen_thresholds"]),
        locations=rows_to_load(raw.locations, SPECS["locations"]),
        measurements=rows_to_load(facts, parsed_spec, rows=rows),
    )


def checked_rows(raw: RawTables) -> dict[str, DataFrame]:
    """Rows each load produces before writing, with raw integers and raw parsed text, for conform checks."""
    out = {}
    sources = {
        "allergen_types": raw.allergen_types.withColumnRenamed("name", "localized_name"),
        "allergens": raw.allergens.withColumnRenamed("type", "type_id"),
        "allergen_thresholds": raw.thresholds,
        "locations": raw.locations.withColumns({"longitude_text": F.col("longitude"),
                                                "latitude_text": F.col("latitude")}),
        "measurements": assemble(raw.reports, raw.readings).withColumnsRenamed(
            {"value": "concentration", "allergen": "allergen_id", "location": "location_id"})
        .withColumn("date_text", F.col("date")),
    }
    for table, df in sources.items():
        spec = SPECS[table]
        shaped = df
        if spec.transliterate or spec.title_case or spec.parsers:
            shaped = shaped.withColumns({c: transliterate(c) for c in spec.transliterate})
            shaped = shaped.withColumns({c: title_case(c) for c in spec.title_case})
            shaped = shaped.withColumns({c: fn(F.col(c)) for c, fn in spec.parsers.items()})
        out[table] = shaped
    return out


def load_checks(table: str, new_rows: DataFrame, store: WarehouseStore, load_id: str,
                parents: dict[str, DataFrame], mode: str) -> DataFrame:
    """Key checks of a load before its write, as counts, touching only the new rows.

    Repeated or NULL keys are counted within the new rows; in ``append`` mode the
    new keys already stored are counted too (``insert_new`` excludes them by
    construction), with a semi join on the key column alone. Orphan references
    are counted against the parent tables.
    """
    key = S.PRIMARY_KEYS[table]
    per_key = spread_by(new_rows.select(key), key, new_rows.count()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    dup = per_key.where(F.col(key).isNull() | (F.col("_n") >= 2)).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("value"))
    checks = [dup.select(F.lit(table).alias("table_name"), F.lit("rows_with_repeated_or_null_key").alias("check_name"),
                         "value")]
    if mode == "append":
        stored = store.read(table, without_load=load_id).select(F.col(key).alias("_k")).distinct()
        clash = per_key.join(stored, per_key[key] == stored["_k"], "left_semi").agg(
            F.count(F.lit(1)).cast("bigint").alias("value"))
        checks.append(clash.select(F.lit(table).alias("table_name"), F.lit("keys_already_stored").alias("check_name"),
                                   "value"))
    tables = dict(parents)
    tables[table] = new_rows
    fk = integrity.foreign_key_violations(tables, [f for f in S.FOREIGN_KEYS if f[0] == table])
    if fk is not None:
        checks.append(fk.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("value")).select(
            F.lit(table).alias("table_name"), F.lit("foreign_key_orphan_rows").alias("check_name"), "value"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def load_table(table: str, raw: DataFrame, store: WarehouseStore, load_id: str,
               check: bool = True) -> DataFrame:
    """One warehouse load with its key checks recorded first; returns the rows added.

    Rows that do not fit the table are set aside in the store, and the check
    counts are kept there too. The load's rows are
    written once; the checks read the written files, and only then are the rows
    published.
    """
    spec = SPECS[table]
    written = write_new_rows(raw, spec, store, load_id)
    if check:
        parents = {t: store.read(t) for (c, _, t, _) in S.FOREIGN_KEYS if c == table}
        checks = load_checks(table, written.rows, store, load_id, parents, spec.mode)
        store.set_aside(table, set_aside_rows(raw, spec), load_id)
        store.record_checks(f"{load_id}-{table}", checks.unionByName(_set_aside_count(table, store, load_id)))
    store.publish(written, whole=spec.mode == "overwrite")
    return store.rows_of_load(table, load_id)


def _set_aside_count(table: str, store: WarehouseStore, load_id: str) -> DataFrame:
    return store.set_aside_rows(table).where(F.col("load_id") == load_id).agg(
        F.count(F.lit(1)).alias("value")).select(
        F.lit(table).alias("table_name"), F.lit("rows_set_aside").alias("check_name"), "value")


def refresh_warehouse(raw: RawTables, store: WarehouseStore, load_id: str, staging_path: str,
                      check: bool = True) -> DataFrame:
    """Load all five tables, parents first, and return ``table_name, row_count``.

    Each table's load is idempotent under ``load_id``: running the refresh again
    with the same or a new id adds nothing, and a refresh stopped part-way
    finishes the remaining tables on its next run without duplicating rows.
    Measurements are assembled and staged beside the other loads, proceeding past orphan and
    fanned-out readings, whose counts are recorded with the staging.
    """
    with ThreadPoolExecutor(1) as beside:  # the small loads leave most of the cluster free for the join
        staging = beside.submit(inheritable_thread_target(store.spark)(assemble_measurements), raw.reports, raw.readings,
                                staging_path, True)
        load_table("allergen_types", raw.allergen_types, store, load_id, check)
        load_table("allergens", raw.allergens, store, load_id, check)
        load_table("allergen_thresholds", raw.thresholds, store, load_id, check)
        load_table("locations", raw.locations, store, load_id, check)
        staged, _ = staging.result()
    load_table("measurements", staged, store, load_id, check)
    return row_counts(store)


def row_counts(store: WarehouseStore) -> DataFrame:
    """Rows per warehouse table, as one small DataFrame."""
    parts = [store.read(name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in S.LOAD_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
