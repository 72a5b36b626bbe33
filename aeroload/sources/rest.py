"""Extraction from the monitoring service's REST API, distributed over Spark tasks.

Requests come from a DataFrame of URLs: date windows for reports, key batches
for readings. The URLs are spread over ``max_connections`` partitions, so that
many tasks fetch at once and each follows the ``next`` links of its requests one
page at a time; pages stream out of the task as Arrow batches, never gathered.

HTTP inside a lazy plan would run again on every action or task retry, so
every extract is landed once as Parquet (in the shape of the landed-pages table)
and read back before anything else looks at it. A page that failed is recorded
with its ``problem`` and fails the job, and only a complete extract replaces an
earlier landing. The pages of a failed attempt are kept, and the next attempt of that run
sends only what failed or was never sent.

The transport is a picklable callable ``url -> (status, body)``; ``HttpTransport``
uses ``urllib`` with a timeout and bounded retries, and tests pass recorded pages.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroload import schemas as S
from aeroload.operators import batching
from aeroload.operators import pages as P
from aeroload.operators.rows import latest_per_key
from aeroload.session import ship_package
from aeroload.sources.files import land_json, read_json
from aeroload.sources.folders import Folders

Transport = Callable[[str], tuple[int, str | None]]

FETCHED = T.StructType(S.LANDED_PAGES.fields + [T.StructField("status", T.IntegerType()),
                                                T.StructField("problem", T.StringType())])

ARROW_FETCHED = pa.schema([
    ("endpoint", pa.string()), ("request_url", pa.string()), ("page_no", pa.int32()),
    ("fetched_at", pa.timestamp("us", tz="UTC")), ("next", pa.string()), ("body", pa.string()),
    ("status", pa.int32()), ("problem", pa.string()),
])


class ExtractionError(RuntimeError):
    """Some pages of an extract could not be fetched or read."""


class HttpTransport:
    """GET with a timeout; retries connection errors and 5xx/429 answers with exponential backoff."""

    def __init__(self, timeout: float = 30.0, retries: int = 3, backoff: float = 1.0,
                 headers: Mapping[str, str] | None = None):
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff
        self.headers = dict(headers or {"Accept": "application/json"})

    def __call__(self, url: str) -> tuple[int, str | None]:
        attempt = 0
        while True:
            try:
                request = urllib.request.Request(url, headers=self.headers)
                with urllib.request.urlopen(request, timeout=self.timeout) as response:
                    return response.status, response.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                if err.code < 500 and err.code != 429 or attempt >= self.retries:
                    return err.code, err.read().decode("utf-8", "replace") if err.fp else None
            except (urllib.error.URLError, TimeoutError) as err:
                if attempt >= self.retries:
                    return 0, str(err)
            attempt += 1
            time.sleep(self.backoff * 2 ** (attempt - 1))


def read_page(status: int, body: str | None, content_key: str | None) -> tuple[str | None, str | None]:
    """The ``next`` URL of an answer and what is wrong with it, each None where there is none.

    An answer must have status 200 and be JSON; a page of a paginated endpoint
    (one with a ``content_key``) must be an object that holds an array under that key.
    """
    if status == 0:
        return None, f"no answer: {body}"
    if status != 200:
        return None, f"status {status}"
    try:
        doc = json.loads(body or "")
    except ValueError:
        return None, "not JSON"
    if content_key is None:
        return None, None if isinstance(doc, (list, dict)) else "neither an array nor an object"
    if not isinstance(doc, dict) or not isinstance(doc.get(content_key), list):
        return None, f"no array under {content_key}"
    following = doc.get("next")
    return (following, None) if following is None or isinstance(following, str) else (None, "next is not a URL")


def _page_fetcher(transport: Transport, content_key: str | None, rows_per_batch: int = 64):
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                url, visited, before = row["url"], set(), row["page_no"] - 1
                while url is not None:
                    status, body = transport(url)
                    visited.add(url)
                    following, problem = read_page(status, body, content_key)
                    if following in visited:
                        problem = "next was already visited"
                    out.append({"endpoint": row["endpoint"], "request_url": url, "page_no": before + len(visited),
                                "fetched_at": dt.datetime.now(dt.timezone.utc), "next": following, "body": body,
                                "status": status, "problem": problem})
                    url = None if problem else following
                    if len(out) >= rows_per_batch:
                        yield pa.RecordBatch.from_pylist(out, schema=ARROW_FETCHED)
                        out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=ARROW_FETCHED)

    return fetch


def fetch_pages(urls: DataFrame, transport: Transport, max_connections: int = 10,
                content_key: str | None = "results") -> DataFrame:
    """Every page of every request in ``urls`` (``endpoint``, ``url``), as landed-page rows with ``status`` and ``problem``.

    A chain ends at a missing or null ``next``. An error status, an unreadable
    page, one without an array under ``content_key``, and a ``next`` that was
    already visited also end it, and are named in ``problem``. Without a
    ``content_key`` each URL is asked once. A column ``page_no`` of ``urls`` says where in its chain a URL stands.
    """
    ship_package(urls.sparkSession, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    page_no = F.col("page_no") if "page_no" in urls.columns else F.lit(1)
    spread = urls.select("endpoint", "url", page_no.alias("page_no")).repartition(max_connections)
    return spread.mapInArrow(_page_fetcher(transport, content_key), FETCHED)


def _unanswered(urls: DataFrame, attempted: DataFrame) -> DataFrame:
    """What is left to ask for: planned URLs never asked, those whose latest answer was bad, and links never followed."""
    latest = latest_per_key(attempted.select("request_url", "fetched_at", "endpoint", "page_no", "next", "problem"),
                            ["request_url"], [F.col("fetched_at")]).checkpoint()
    asked = latest.select(F.col("request_url").alias("url"))
    failed = latest.where("problem IS NOT NULL").select("endpoint", F.col("request_url").alias("url"), "page_no")
    links = latest.where("problem IS NULL AND next IS NOT NULL").groupBy(F.col("next").alias("url")).agg(
        F.min(F.struct("endpoint", (F.col("page_no") + 1).alias("page_no"))).alias("_by")).select(
        "_by.endpoint", "url", "_by.page_no")
    planned = urls.select("endpoint", "url", F.lit(1).alias("page_no"))
    return failed.unionByName(links.unionByName(planned).join(asked, "url", "left_anti").dropDuplicates(["url"]))


def fetch_and_land(urls: DataFrame, transport: Transport, landing: str, run_id: str, max_connections: int = 10,
                   content_key: str | None = "results", proceed: bool = False) -> DataFrame:
    """Fetch every page of every request and land them; after failed attempts of the run, only what is missing.

    Once a run has landed, fetching under its id starts afresh.
    """
    spark, attempts = urls.sparkSession, f"{landing}/_attempts"
    folders = Folders(spark)
    failed = [f"{attempts}/{name}" for name in folders.names(attempts) if name[:-13] == run_id
              and folders.exists(f"{attempts}/{name}/_SUCCESS") and not folders.exists(f"{attempts}/{name}/_landed")]
    if not failed:
        return land_pages(fetch_pages(urls, transport, max_connections, content_key), landing, run_id, proceed)
    attempted = spark.read.schema(FETCHED).parquet(*failed)
    fetched = fetch_pages(_unanswered(urls, attempted), transport, max_connections, content_key)
    landed = land_pages(fetched, landing, run_id, proceed, attempted.where("problem IS NULL"))
    for attempt in failed:
        folders.write_text(f"{attempt}/_landed", run_id)
    return landed


def land_pages(fetched: DataFrame, landing: str, run_id: str, proceed: bool = False,
               earlier: DataFrame | None = None) -> DataFrame:
    """Fetch once, and land the pages under the run's folder when none of them failed.

    The attempt is kept in a folder of its own below ``_attempts``, so the failed
    pages can be looked at. They raise ``ExtractionError`` and leave an earlier
    landing as it was; with ``proceed`` the other pages are landed all the same.
    ``earlier`` holds good pages of earlier attempts, which are landed too.
    """
    spark = fetched.sparkSession
    attempt = f"{landing}/_attempts/{run_id}-{uuid.uuid4().hex[:12]}"
    fetched.write.parquet(attempt)
    pages = spark.read.schema(FETCHED).parquet(attempt)
    failed = pages.where(F.col("problem").isNotNull())
    example = failed.first()
    if example is not None and not proceed:
        raise ExtractionError(f"{failed.count()} pages failed, such as {example.request_url}: {example.problem}; "
                              f"all pages of this attempt are in {attempt}")
    if earlier is not None:
        pages = pages.unionByName(earlier)
    landed = f"{landing}/pages/run={run_id}"
    pages.where(F.col("problem").isNull()).drop("problem").write.mode("overwrite").option(
        "partitionOverwriteMode", "static").parquet(landed)
    Folders(spark).write_text(f"{attempt}/_landed", run_id)
    return spark.read.schema(T.StructType(FETCHED.fields[:-1])).parquet(landed)


def extract_by_date(spark: SparkSession, start, end, reports_url: str, transport: Transport, landing: str,
                    run_id: str, days: int = 14, max_connections: int = 10, proceed: bool = False) -> DataFrame:
    """Fetch every report page of ``[start, end]``, window by window, and land them."""
    bounds = spark.createDataFrame([(start, end)], "start date, end date") \
        if not isinstance(start, DataFrame) else start
    windows = batching.date_windows(bounds, days=days)
    return fetch_and_land(batching.window_urls(windows, reports_url), transport, landing, run_id, max_connections,
                          proceed=proceed)


def extract_by_keys(reports: DataFrame, readings_url: str, transport: Transport, landing: str, run_id: str,
                    key: str = "id", size: int = 20, buckets: int | None = None,
                    max_connections: int = 10, proceed: bool = False) -> DataFrame:
    """Fetch the readings of the given reports in batches of at most ``size`` ids, and land them.

    The keys never leave the cluster: distinct ids become batches and URLs as
    DataFrame columns (a remote semi-join).
    """
    batches = batching.key_batches(reports.select(key), key, size, buckets)
    return fetch_and_land(batching.batch_urls(batches, readings_url), transport, landing, run_id, max_connections,
                          proceed=proceed)


def scrape_endpoint(spark: SparkSession, first_url: str | None, transport: Transport, schema: T.StructType,
                    landing: str, run_id: str, content_key: str = "results") -> DataFrame:
    """Fetch a paginated endpoint from its first URL on and land its records as JSON Lines.

    Returns the landed records with ``schema``, one row per record served. No
    first URL gives no rows; any failed page fails the job.
    """
    urls = spark.createDataFrame([("scrape", first_url)], "endpoint string, url string")
    pages = fetch_and_land(urls, transport, landing, run_id, 1, content_key)
    body = T.StructType([T.StructField(content_key, T.ArrayType(schema))])
    records = pages.select(F.explode(F.from_json("body", body)[content_key]).alias("_r")).select("_r.*")
    land_json(records, f"{landing}/records")
    return read_json(spark, f"{landing}/records", schema)


def fetch_bodies(urls: DataFrame, transport: Transport, max_connections: int = 10) -> DataFrame:
    """One unpaginated GET per URL: ``endpoint, request_url, page_no, fetched_at, next, body, status``."""
    return fetch_pages(urls, transport, max_connections, content_key=None)


def records_of_bodies(bodies: DataFrame, schema: T.StructType) -> DataFrame:
    """Records of bodies that are a JSON array of objects, or a lone object taken as a one-row dataset."""
    as_array = F.from_json("body", T.ArrayType(schema))
    as_object = F.array(F.from_json("body", schema))
    is_object = F.json_object_keys("body").isNotNull()
    rows = bodies.select(F.explode(F.when(is_object, as_object).otherwise(as_array)).alias("_r"))
    return rows.select("_r.*")


def rest_fetch_dimensions(spark: SparkSession, urls: Mapping[str, str], transport: Transport,
                          landing: str, run_id: str) -> dict[str, DataFrame]:
    """Fetch the allergen type, allergen and station lists (one GET each) and land them as JSON Lines.

    ``urls`` maps ``allergen_types``, ``allergens`` and ``locations`` to their
    endpoints. Returns the landed records of each, read back with their schema.
    """
    schemas = {"allergen_types": S.RAW_ALLERGEN_TYPES, "allergens": S.RAW_ALLERGENS,
               "locations": S.RAW_LOCATIONS}
    requests = spark.createDataFrame([(name, url) for name, url in urls.items()], "endpoint string, url string")
    bodies = land_pages(fetch_bodies(requests, transport, max_connections=len(urls)), f"{landing}/_bodies", run_id)
    out = {}
    for name, schema in schemas.items():
        if name not in urls:
            continue
        path = f"{landing}/{name}"
        land_json(records_of_bodies(bodies.where(F.col("endpoint") == name), schema), path)
        out[name] = read_json(spark, path, schema)
    return out


def report_ids_of_pages(landed: DataFrame) -> DataFrame:
    """Distinct report ids held by landed report pages."""
    records, _ = P.parse_page_bodies(landed)
    return P.report_records(records).select("id").where(F.col("id").isNotNull()).distinct()
