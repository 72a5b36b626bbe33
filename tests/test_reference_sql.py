"""Every job that has reference SQL returns exactly the rows DuckDB computes from the same tables."""

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from aeroload import jobs
from aeroload.reference_sql import available, reference_sql, with_warehouse_views

TABLES = ["pollen_types", "pollen_taxa", "pollen_limits", "stations", "pollen_reports", "pollen_readings",
          "api_pages"]
NAMES = [n for n in available() if hasattr(jobs, n)]


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(x) for x in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir.rstrip('/')}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    got = Counter(tuple(normalise(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect())
    expected = Counter(tuple(normalise(x) for x in r) for r in con.sql(reference_sql(name)).fetchall())
    assert got == expected


def test_quantiles_job_is_within_one_percent_of_exact_ranks(spark, tables):
    folder, con = tables
    got = {r.allergen_id: r for r in jobs.approx_concentration_quantiles(spark, folder).collect()}
    rows = con.sql(with_warehouse_views(
        "WITH /*warehouse*/ x AS (SELECT 1) SELECT allergen_id, list_sort(list(concentration)) AS v "
        "FROM measurements WHERE concentration IS NOT NULL GROUP BY allergen_id")).fetchall()
    assert set(got) == {r[0] for r in rows}
    for allergen_id, values in rows:
        r = got[allergen_id]
        assert r.rows == len(values)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (allergen_id, q, value)
            target = q * len(values)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))


def test_request_urls_cover_windows_and_every_report_id(spark, tables):
    folder, con = tables
    urls = jobs.request_urls(spark, folder, "P", "C").collect()
    windows = sorted(u.url for u in urls if u.endpoint == "pollens")
    expected = sorted(f"P?date_after={s}&date_before={e}" for s, e in con.sql(reference_sql("date_windows")).fetchall())
    assert windows == expected
    ids = [int(p.split("=")[1]) for u in urls if u.endpoint == "concentrations" for p in u.url[2:].split("&")]
    distinct = sorted(r[0] for r in con.sql("SELECT DISTINCT id FROM pollen_reports WHERE id IS NOT NULL").fetchall())
    assert sorted(ids) == distinct
    assert all(1 <= u.url.count("pollen_ids=") <= 20 for u in urls if u.endpoint == "concentrations")
