"""Job entry points: one function per job, taking a SparkSession and the folder of raw tables.

Each job reads the raw extracts (``pollen_types``, ``pollen_taxa``,
``pollen_limits``, ``stations``, ``pollen_reports``, ``pollen_readings``,
``api_pages``) from ``source_dir`` and returns a DataFrame. Jobs described as
"over the warehouse" run on the tables a refresh into an empty warehouse
produces; jobs that write take their output folder from the session's shared
checkpoint folder (see ``aeroload.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroload.functions import day_in_zone, parse_coordinate, parse_date, title_case, transliterate, utc_day
from aeroload.operators import batching, coverage, integrity, joins, pages, rows, stats
from aeroload.operators.rows import distinct_rows
from aeroload import schemas as S
from aeroload.plans import analysis, changes, daily, incremental, loads, open_data, reports, warehouse
from aeroload.plans.warehouse import build_warehouse
from aeroload.session import scratch_dir
from aeroload.sources.files import land_json, read_json, read_raw
from aeroload.sources.store import WarehouseStore
from aeroload.streaming import late_reports as late
from aeroload.streaming.ingest import PageIngest, page_stream, start_ingest


def _warehouse(spark: SparkSession, source_dir: str):
    return build_warehouse(read_raw(spark, source_dir))


# Reports -------------------------------------------------------------------

def location_loads(spark: SparkSession, source_dir: str, day=reports.DEFAULT_DAY) -> DataFrame:
    """Map rows of one day with the worst band among stations sharing a name."""
    return reports.location_loads(_warehouse(spark, source_dir), day)


def highest_loads(spark: SparkSession, source_dir: str, day=reports.DEFAULT_DAY) -> DataFrame:
    """Every measurement of one day with its band, worst first."""
    return reports.highest_loads(_warehouse(spark, source_dir), day)


def allergen_strengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every allergen with its strength label, strongest first."""
    return reports.allergen_strengths(_warehouse(spark, source_dir))


def classify_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored measurement with its band."""
    return reports.classify_levels(_warehouse(spark, source_dir))


def daily_band_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily-panel row counts per day and band."""
    return reports.daily_band_counts(_warehouse(spark, source_dir))


def worst_level_per_location_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worst band per day and station name."""
    return reports.worst_level_per_location_day(_warehouse(spark, source_dir))


def pollen_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start, peak, end and weight of each allergen's season per station and year."""
    return analysis.pollen_seasons(_warehouse(spark, source_dir))


def season_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days per year by which each allergen's season at each station moves."""
    return analysis.season_shift(_warehouse(spark, source_dir))


def high_load_episodes(spark: SparkSession, source_dir: str, least: int = analysis.HIGH) -> DataFrame:
    """Unbroken runs of days with a high load per station and allergen."""
    return analysis.high_load_episodes(_warehouse(spark, source_dir), least)


def implausible_concentrations(spark: SparkSession, source_dir: str, factor: int = analysis.SPIKE_FACTOR) -> DataFrame:
    """Stored concentrations that are negative or far beyond the allergen's usual range."""
    return analysis.implausible_concentrations(_warehouse(spark, source_dir), factor)


def monthly_bulletin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean concentration per month and allergen group, next to what is normal for that month."""
    return analysis.monthly_bulletin(_warehouse(spark, source_dir))


def forecast_concentrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concentrations forecast per station, allergen and day of the last year from the years before."""
    return analysis.forecast_concentrations(_warehouse(spark, source_dir))


# Text and parsing ------------------------------------------------------------

def transliterate_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station names in Serbian Latin script."""
    st = read_raw(spark, source_dir).locations
    return st.select("id", "name", transliterate("name").alias("latin"))


def title_case_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transliterated station names, title-cased with words split at spaces only."""
    st = read_raw(spark, source_dir).locations
    latin = st.select("id", transliterate("name").alias("latin"))
    return latin.select("id", "latin", title_case("latin").alias("titled"))


def parse_report_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report date text parsed into calendar dates; unreadable text gives NULL."""
    rp = read_raw(spark, source_dir).reports
    return rp.select("id", F.col("date").alias("date_text"), parse_date("date").alias("date"))


def parse_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station coordinate text parsed into DECIMAL(9,6)."""
    st = read_raw(spark, source_dir).locations
    return st.select("id", F.col("longitude").alias("longitude_text"), F.col("latitude").alias("latitude_text"),
                     parse_coordinate("longitude").alias("longitude"), parse_coordinate("latitude").alias("latitude"))


def instant_to_day(spark: SparkSession, source_dir: str, zone: str = "UTC") -> DataFrame:
    """Page fetch instants as the UTC day and the day on the wall clock of ``zone``."""
    pg = read_raw(spark, source_dir).pages
    return pg.select("request_url", "fetched_at", utc_day("fetched_at").alias("utc_day"),
                     day_in_zone("fetched_at", zone).alias("local_day"))


# Raw-row operations ------------------------------------------------------------

def distinct_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw readings without rows that repeat another in every column."""
    return distinct_rows(read_raw(spark, source_dir).readings)


def join_header_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw reading paired with every report row of its pollen id, without de-duplication."""
    raw = read_raw(spark, source_dir)
    return joins.join_header_detail(raw.readings, raw.reports,
                                    header_columns=("location", "date", "concentrations"))


def union_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report headers from the stored extract and from landed pages, duplicates kept, source tagged."""
    raw = read_raw(spark, source_dir)
    records, _ = pages.parse_page_bodies(raw.pages)
    return rows.union_batches(raw.reports, pages.report_records(records), source_column="source",
                              sources=("table", "pages"))


# Integrity and data quality ------------------------------------------------------

def join_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings in and rows out of the header-detail join, with orphans and fan-outs."""
    raw = read_raw(spark, source_dir)
    return warehouse.reconcile(raw.reports, raw.readings)


def reading_list_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading ids listed by a report but not found, or found but not listed."""
    raw = read_raw(spark, source_dir)
    return integrity.reading_list_mismatch(raw.reports, raw.readings)


def empty_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports no reading points to."""
    raw = read_raw(spark, source_dir)
    return integrity.empty_reports(raw.reports, raw.readings)


def duplicate_station_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-days held by two or more report ids."""
    rp = read_raw(spark, source_dir).reports
    return integrity.duplicate_station_days(rp.withColumn("date", parse_date("date")))


def threshold_sanity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Threshold rows that are incomplete, not increasing, or name no allergen."""
    raw = read_raw(spark, source_dir)
    return integrity.threshold_sanity(raw.thresholds, raw.allergens)


def quarantine_bad_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw readings that break keys or types, one row per reading and reason, written as a quarantine table."""
    raw = read_raw(spark, source_dir)
    path = scratch_dir(spark, "quarantined-readings")
    quarantine = integrity.quarantine_readings(raw.readings, raw.reports, raw.allergens)
    quarantine.write.mode("overwrite").partitionBy("reason").parquet(path)
    return spark.read.schema("id bigint, pollen bigint, allergen bigint, value bigint, reason string") \
        .parquet(path).select("id", "pollen", "allergen", "value", "reason")


def station_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded station names held by several station ids."""
    return integrity.station_name_collisions(_warehouse(spark, source_dir).locations)


def missing_threshold_allergens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measured allergens without a threshold row."""
    wh = _warehouse(spark, source_dir)
    return integrity.missing_threshold_allergens(wh.measurements, wh.allergens, wh.allergen_thresholds)


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or NULL primary keys of the loaded warehouse tables."""
    return integrity.primary_key_violations(_warehouse(spark, source_dir).tables())


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child values of the loaded warehouse with no parent row."""
    return integrity.foreign_key_violations(_warehouse(spark, source_dir).tables())


def conform_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that do not fit the warehouse's declared columns."""
    return integrity.conform_violations(warehouse.checked_rows(read_raw(spark, source_dir)))


def report_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station, runs of days without a report between its first and last reported day."""
    rp = read_raw(spark, source_dir).reports
    return coverage.report_gaps(rp.select("location", parse_date("date").alias("date")))


# Request planning ---------------------------------------------------------------

def _date_bounds(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    rp = read_raw(spark, source_dir).reports
    bounds = rp.agg(F.min(parse_date("date")).alias("start"), F.max(parse_date("date")).alias("end"))
    if start is not None:
        bounds = bounds.withColumn("start", F.lit(start).cast("date"))
    if end is not None:
        bounds = bounds.withColumn("end", F.lit(end).cast("date"))
    return bounds


def date_windows(spark: SparkSession, source_dir: str, start=None, end=None, days: int = 14) -> DataFrame:
    """14-day request windows that exactly cover the span of report dates (or ``start``..``end``)."""
    return batching.date_windows(_date_bounds(spark, source_dir, start, end), days=days)


def key_batches(spark: SparkSession, source_dir: str, size: int = 20) -> DataFrame:
    """The distinct report ids cut into request batches of at most ``size``."""
    rp = read_raw(spark, source_dir).reports
    return batching.key_batches(rp, "id", size, buckets=_buckets(spark))


def request_urls(spark: SparkSession, source_dir: str, reports_url: str, readings_url: str) -> DataFrame:
    """Request URLs of the report windows and the reading batches."""
    windows = date_windows(spark, source_dir)
    batches = key_batches(spark, source_dir)
    return batching.window_urls(windows, reports_url).unionByName(batching.batch_urls(batches, readings_url))


def _buckets(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


# Statistics ------------------------------------------------------------------------

def approx_distinct_report_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated number of distinct report ids the readings point to."""
    return stats.approx_distinct(read_raw(spark, source_dir).readings, "pollen")


def approx_concentration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile concentration per allergen."""
    m = _warehouse(spark, source_dir).measurements
    return stats.approx_quantiles(m, "allergen_id", "concentration").select(
        "allergen_id", "rows", *[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p99")])


# Pages ---------------------------------------------------------------------------------

def parse_page_bodies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed report and reading records of the landed pages; bad pages are written aside with their URL."""
    records, quarantine = pages.parse_page_bodies(read_raw(spark, source_dir).pages)
    quarantine.write.parquet(scratch_dir(spark, "quarantined-pages"))
    return records


def latest_page_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest landed fetch of every requested page."""
    return pages.latest_page_fetch(read_raw(spark, source_dir).pages)


def page_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each request's chain of ``next`` links: pages, records, completeness and cycles."""
    return pages.page_chains(read_raw(spark, source_dir).pages)


def requests_to_resend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests that failed or were never sent, by the pages landed so far."""
    return pages.open_requests(read_raw(spark, source_dir).pages).drop("page_no")


def schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, missing and retyped fields in the records of the landed pages."""
    return pages.schema_drift(read_raw(spark, source_dir).pages)


def changed_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings whose latest fetched value differs from the stored extract."""
    raw = read_raw(spark, source_dir)
    records, _ = pages.parse_page_bodies(raw.pages)
    incoming = records.where(F.col("endpoint") == "concentrations").select("id", "value", "fetched_at")
    return pages.changed_readings(incoming, distinct_rows(raw.readings))


# Previews ------------------------------------------------------------------------------

def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 20 transformed station rows, for a person to inspect."""
    return loads.preview(read_raw(spark, source_dir).locations, loads.LOCATIONS_LOAD, 20)


# Loads into a fresh warehouse store ------------------------------------------------

def _fresh_store(spark: SparkSession, name: str) -> WarehouseStore:
    return WarehouseStore(spark, scratch_dir(spark, name))


def _load_into_empty(spark: SparkSession, source_dir: str, table: str, raw_field: str) -> DataFrame:
    raw = read_raw(spark, source_dir)
    store = _fresh_store(spark, f"load-{table}")
    return warehouse.load_table(table, getattr(raw, raw_field), store, "initial")


def load_allergen_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load allergen groups into an empty table; returns the rows added."""
    return _load_into_empty(spark, source_dir, "allergen_types", "allergen_types")


def load_allergens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load allergens into an empty table; returns the rows added."""
    return _load_into_empty(spark, source_dir, "allergens", "allergens")


def load_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the thresholds table with the seed rows; returns the table after the load."""
    return _load_into_empty(spark, source_dir, "allergen_thresholds", "thresholds")


def load_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load stations into an empty table; returns the rows added."""
    return _load_into_empty(spark, source_dir, "locations", "locations")


def assemble_measurements(spark: SparkSession, source_dir: str, proceed: bool = True) -> DataFrame:
    """Join reports to readings, reconcile and stage; returns the staged rows.

    The raw extracts are known to hold orphan and fanned-out readings, so the
    job proceeds past them by default; the counts are written beside the staging.
    """
    raw = read_raw(spark, source_dir)
    staged, _ = warehouse.assemble_measurements(raw.reports, raw.readings, scratch_dir(spark, "staged"), proceed)
    return staged


def load_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the assembled readings and load them into an empty measurements table."""
    raw = read_raw(spark, source_dir)
    store = _fresh_store(spark, "load-measurements")
    staged, _ = warehouse.assemble_measurements(raw.reports, raw.readings, f"{store.root}/_staged", proceed=True)
    return warehouse.load_table("measurements", staged, store, "initial")


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the five warehouse tables from the raw extracts into a new store; rows per table."""
    store = _fresh_store(spark, "warehouse")
    return warehouse.refresh_warehouse(read_raw(spark, source_dir), store, "initial", f"{store.root}/_staged")


def transform_and_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The generic load, configured by options, loading stations into a named table."""
    spec = loads.LoadSpec.from_options(
        "locations", types={"id": "int"}, parsers={"longitude": "coordinate", "latitude": "coordinate"},
        transliterate=["name"], title_case=["name"], mode="insert_new", length_checked=True)
    store = _fresh_store(spark, "transform-and-load")
    return loads.transform_and_load(read_raw(spark, source_dir).locations, spec, store, "initial")


def load_report_headers(spark: SparkSession, source_dir: str, table: str = "reports") -> DataFrame:
    """Load report headers into a table of their own, so that reports without readings stay visible; returns the rows added."""
    schema = T.StructType().add("id", "long").add("location_id", "long").add("date", "date")
    spec = loads.LoadSpec.from_options(table, rename={"location": "location_id"}, parsers={"date": "date"},
                                       drop=["concentrations"], schema=schema)
    store = _fresh_store(spark, "report-headers")
    return loads.transform_and_load(read_raw(spark, source_dir).reports, spec, store, "initial")


def publish_open_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the cleaned measurements as CSV files by year; returns them as read back."""
    return open_data.publish(_warehouse(spark, source_dir), scratch_dir(spark, "open-data"))


def land_records_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the report records as JSON Lines and read the landing back with its schema."""
    path = scratch_dir(spark, "landing-reports")
    land_json(read_raw(spark, source_dir).reports, path)
    return read_json(spark, path, S.RAW_REPORTS)


def partition_measurements_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the measurements partitioned by date and read the table back."""
    path = scratch_dir(spark, "measurements-by-day")
    raw = read_raw(spark, source_dir)
    daily.write_by_day(build_warehouse(raw).measurements, path, raw.readings.count())
    return daily.read_by_day(spark, path)


def incremental_page_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a new warehouse, then insert the landed run's measurements with unstored ids."""
    raw = read_raw(spark, source_dir)
    store = _fresh_store(spark, "warehouse")
    warehouse.refresh_warehouse(raw, store, "initial", f"{store.root}/_staged")
    return incremental.incremental_page_load(raw.pages, store, "pages", f"{store.root}/_staged_pages")


def upsert_revised_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a new warehouse, then merge the landed run: new ids inserted, stored ids revised."""
    raw = read_raw(spark, source_dir)
    store = _fresh_store(spark, "warehouse")
    warehouse.refresh_warehouse(raw, store, "initial", f"{store.root}/_staged")
    return incremental.upsert_revised_readings(raw.pages, store, "pages")


def _merged_store(spark: SparkSession, source_dir: str, before=lambda store: None) -> tuple[WarehouseStore, int]:
    """A refreshed warehouse with the landed run merged in, and the version of measurements before the merge."""
    raw = read_raw(spark, source_dir)
    store = _fresh_store(spark, "warehouse")
    warehouse.refresh_warehouse(raw, store, "initial", f"{store.root}/_staged")
    before(store)
    older = store.version("measurements").number
    incremental.upsert_revised_readings(raw.pages, store, "pages")
    return store, older


def measurement_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows added, removed and revised when the landed run is merged into a refreshed warehouse."""
    store, older = _merged_store(spark, source_dir)
    return changes.measurement_changes(store, older, store.version("measurements").number)


def propagate_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the landed run and bring the stored worst levels up to date; returns the levels that changed."""
    store, _ = _merged_store(spark, source_dir, changes.refresh_levels)
    return changes.update_levels(store)


# Streams over the landed pages ------------------------------------------------------

PAGES_GLOB = "api_pages*.parquet"


def _ingest(spark: SparkSession, source_dir: str, track_worst_levels: bool):
    raw = read_raw(spark, source_dir)
    root = scratch_dir(spark, "page-stream")
    store = WarehouseStore(spark, f"{root}/warehouse")
    warehouse.refresh_warehouse(raw, store, "initial", f"{root}/staged")
    ingest = PageIngest(store, f"{root}/state", track_worst_levels)
    query = start_ingest(ingest, page_stream(spark, source_dir, PAGES_GLOB), f"{root}/checkpoint")
    query.awaitTermination()
    return ingest


def stream_page_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed pages into a refreshed warehouse; returns the rows inserted over the stream."""
    return _ingest(spark, source_dir, False).inserted()


def stream_daily_worst_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worst band per day and station name, kept current while the landed pages stream in."""
    return _ingest(spark, source_dir, True).daily_worst_levels()


def stream_late_reports(spark: SparkSession, source_dir: str, max_days: int = 7) -> DataFrame:
    """Reports whose first arrival in the page stream is more than ``max_days`` after the day measured."""
    root = scratch_dir(spark, "late-reports")
    query = late.start_first_arrivals(page_stream(spark, source_dir, PAGES_GLOB), f"{root}/first",
                                      f"{root}/checkpoint")
    query.awaitTermination()
    return late.late_reports(spark, f"{root}/first", max_days)


# Response bodies ----------------------------------------------------------------------

def wrap_single_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landed page body, a lone JSON object, read as a one-row dataset of its envelope."""
    bodies = read_raw(spark, source_dir).pages.select("request_url", "body")
    return pages.wrap_single_record(bodies, "next string, results array<string>, detail string") \
        .select("request_url", "next", F.size("results").alias("results"), "detail")
