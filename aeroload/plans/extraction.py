"""The whole run for a date range: fetch from the service, assemble, and fill the warehouse."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from aeroload import schemas as S
from aeroload.operators import pages as P
from aeroload.plans.warehouse import refresh_warehouse
from aeroload.sources import rest
from aeroload.sources.files import RawTables
from aeroload.sources.store import WarehouseStore


def refresh_from_service(spark: SparkSession, urls: Mapping[str, str], transport: rest.Transport, thresholds: DataFrame,
                         store: WarehouseStore, start: dt.date, end: dt.date, landing: str, run_id: str,
                         max_connections: int = 10) -> DataFrame:
    """Fetch lists, reports of ``[start, end]`` and their readings, and load all five tables.

    ``urls`` holds the endpoints ``allergen_types``, ``allergens``, ``locations``,
    ``reports`` and ``readings``. Everything fetched is landed below ``landing``; a
    request that keeps failing fails the run before any table is written. A second
    run over the same range adds nothing. Returns the measurements table.
    """
    lists = {name: urls[name] for name in ("allergen_types", "allergens", "locations")}
    dimensions = rest.rest_fetch_dimensions(spark, lists, transport, f"{landing}/dimensions", run_id)
    report_pages = rest.extract_by_date(spark, start, end, urls["reports"], transport, f"{landing}/reports", run_id,
                                        max_connections=max_connections)
    reports = P.report_records(P.parse_page_bodies(report_pages)[0])
    reading_pages = rest.extract_by_keys(reports.where("id IS NOT NULL"), urls["readings"], transport,
                                         f"{landing}/readings", run_id, max_connections=max_connections)
    # The loads read the readings several times, so their pages are parsed once.
    parsed = f"{landing}/parsed_readings/{uuid.uuid4().hex}"
    P.reading_records(P.parse_page_bodies(reading_pages)[0]).write.parquet(parsed)
    readings = spark.read.schema(S.RAW_READINGS).parquet(parsed)
    raw = RawTables(**dimensions, thresholds=thresholds, reports=reports, readings=readings, pages=report_pages)
    refresh_warehouse(raw, store, run_id, f"{landing}/staged")
    return store.read("measurements")
