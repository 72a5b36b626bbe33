import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aeroload import schemas as S
from aeroload.operators import batching, integrity, pages, rows, stats
from aeroload.operators.columns import cast_columns, conform_schema, rename_columns

D = dt.date


def windows(spark, start, end, clip=True):
    bounds = spark.createDataFrame([(start, end)], "start date, end date")
    return sorted((r.window_start.day, r.window_end.day)
                  for r in batching.date_windows(bounds, clip=clip).collect())


@pytest.mark.parametrize("start,end,ours,unclipped", [
    (1, 1, [(1, 1)], []),
    (1, 2, [(1, 2)], [(1, 14)]),
    (1, 14, [(1, 14)], [(1, 14)]),
    (1, 15, [(1, 14), (15, 15)], [(1, 14)]),
    (1, 16, [(1, 14), (15, 16)], [(1, 14), (15, 28)]),
    (2, 1, [], []),
])
def test_date_windows(spark, start, end, ours, unclipped):
    assert windows(spark, D(2024, 1, start), D(2024, 1, end)) == ours
    assert windows(spark, D(2024, 1, start), D(2024, 1, end), clip=False) == unclipped


@settings(max_examples=15, deadline=None)
@given(st.dates(D(2016, 1, 1), D(2026, 12, 31)), st.integers(0, 400))
def test_windows_tile_the_range(spark, start, span):
    end = start + dt.timedelta(days=span)
    bounds = spark.createDataFrame([(start, end)], "start date, end date")
    ws = sorted((r.window_start, r.window_end) for r in batching.date_windows(bounds).collect())
    days = [w[0] + dt.timedelta(days=i) for w in ws for i in range((w[1] - w[0]).days + 1)]
    assert days == [start + dt.timedelta(days=i) for i in range(span + 1)]
    assert all((w[1] - w[0]).days <= 13 for w in ws)


def test_key_batches_partition_the_keys(spark):
    keys = spark.createDataFrame([(k,) for k in list(range(1, 46)) + [3, 3, None]], "id bigint")
    batches = batching.key_batches(keys, buckets=1).collect()
    assert sorted(len(b.ids) for b in batches) == [5, 20, 20]
    many = batching.key_batches(spark.range(1, 1001).toDF("id"), buckets=7).collect()
    flat = [k for b in many for k in b.ids]
    assert sorted(flat) == list(range(1, 1001))
    assert all(1 <= len(b.ids) <= 20 and b.ids == sorted(b.ids) for b in many)
    assert len({b.batch_id for b in many}) == len(many)


def test_request_urls(spark):
    w = spark.createDataFrame([(D(2024, 1, 1), D(2024, 1, 14))], "window_start date, window_end date")
    b = spark.createDataFrame([(1, [20, 3])], "batch_id bigint, ids array<bigint>")
    assert batching.window_urls(w, "http://h/p/").first().url == "http://h/p/?date_after=2024-01-01&date_before=2024-01-14"
    assert batching.batch_urls(b, "http://h/c/").first().url == "http://h/c/?pollen_ids=3&pollen_ids=20"


def test_rename_is_sequential_and_cast_checks_names(spark):
    df = spark.createDataFrame([(1, "2")], "a int, b string")
    assert rename_columns(df, {"a": "b2", "b2": "c", "zz": "y"}).columns == ["c", "b"]
    with pytest.raises(ValueError, match="missing"):
        cast_columns(df, {"missing": "int"})
    assert cast_columns(df.withColumn("b", df.b), {"b": "int"}).first().b == 2
    out = conform_schema(spark.createDataFrame([(3000000000,)], "id bigint"), S.ALLERGEN_TYPES).first()
    assert out.id is None and out.localized_name is None


def test_insert_new_only_keeps_form_and_multiplicity(spark):
    stored = spark.createDataFrame([(1, "z")], "id int, v string")
    incoming = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d"), (3, "d")], "id int, v string")
    got = sorted(tuple(r) for r in rows.insert_new_only(incoming, stored).collect())
    assert got == [(2, "b"), (2, "c"), (3, "d"), (3, "d")]
    keys = integrity.primary_key_violations({"t": incoming}, {"t": "id"}).collect()
    assert sorted((r.key_value, r.rows) for r in keys) == [(1, 1), (2, 2), (3, 2)][1:]


def test_latest_per_key_is_idempotent(spark):
    df = spark.createDataFrame([("u", 1, "a"), ("u", 3, "b"), ("v", 2, "c"), ("v", 2, "c")], "k string, t int, x string")
    from pyspark.sql import functions as F
    once = rows.latest_per_key(df, ["k"], [F.col("t")])
    twice = rows.latest_per_key(once, ["k"], [F.col("t")])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [("u", 3, "b"), ("v", 2, "c")]


# The page bodies below are made up for the tests, including the cut-off one.
PAGES = [
    ("pollens", "u1", 1, dt.datetime(2027, 1, 2, 1), "u2",
     '{"next":"u2","results":[{"id":1,"location":"7","date":"2024-01-01","concentrations":[5,"6"]},{"id":2,"location":7,"date":null,"concentrations":[]}]}'),
    ("pollens", "u2", 2, dt.datetime(2027, 1, 2, 2), "u3", '{"next":"u3","results":[]}'),
    ("pollens", "u3", 3, dt.datetime(2027, 1, 2, 3), None, '{"next":null,"results":[{"id":"x3","location":7}]}'),
    ("concentrations", "c1", 1, dt.datetime(2027, 1, 2, 4), "c2",
     '{"next":"c2","results":[{"id":9,"pollen":1,"allergen":3,"value":"40"}]}'),
    ("concentrations", "c2", 2, dt.datetime(2027, 1, 2, 5), "c1", '{"next":"c1","results":[{"id":10'),
    ("concentrations", "c2", 2, dt.datetime(2027, 1, 2, 6), "c1", '{"detail":"throttled"}'),
    ("concentrations", "d1", 1, dt.datetime(2027, 1, 2, 7), "gone", '{"next":"gone","results":[{"id":11}]}'),
]


def test_parse_page_bodies_types_records_and_quarantines(spark):
    df = spark.createDataFrame(PAGES, S.LANDED_PAGES)
    records, quarantine = pages.parse_page_bodies(df)
    got = sorted((r.endpoint, r.id, r.location, r.date, r.concentrations, r.pollen, r.value)
                 for r in records.collect() if r.id is not None)
    assert ("pollens", 1, 7, "2024-01-01", [5, 6], None, None) in got
    assert ("concentrations", 9, None, None, None, 1, 40) in got
    assert records.count() == 5
    assert sorted((r.request_url, r.problem) for r in quarantine.collect()) == [
        ("c2", "malformed_json"), ("c2", "no_results")]


def test_page_chains(spark):
    df = spark.createDataFrame(PAGES, S.LANDED_PAGES)
    got = {r.start_url: (r.pages, r.records, r.complete, r.cycle) for r in pages.page_chains(df).collect()}
    assert got["u1"] == (3, 3, True, False)
    assert got["c1"] == (2, 1, False, True)
    assert got["d1"] == (1, 1, False, False)


def test_quarantine_reasons(spark):
    readings = spark.createDataFrame(
        [(1, 10, 1, 5), (1, 10, 1, 5), (1, 10, 1, 5), (2, 10, 1, 5), (2, 10, 1, 6), (3000000000, 99, 77, None),
         (4, None, None, None)], S.RAW_READINGS)
    reports_ = spark.createDataFrame([(10, 1, "2024-01-01", [1])], S.RAW_REPORTS)
    allergens = spark.createDataFrame([(1, "A", None, None, None, None, None, None)], S.RAW_ALLERGENS)
    got = sorted((r.id, r.reason) for r in integrity.quarantine_readings(readings, reports_, allergens).collect())
    assert got == [(1, "repeated_row"), (1, "repeated_row"), (2, "id_conflict"), (2, "id_conflict"),
                   (3000000000, "id_too_large"), (3000000000, "orphan_report"), (3000000000, "unknown_allergen")]


def test_approx_distinct_within_two_percent(spark, data_dir):
    readings = spark.read.parquet(f"{data_dir}/sf0.01/pollen_readings.parquet")
    exact = readings.where("pollen is not null").select("pollen").distinct().count()
    estimate = stats.approx_distinct(readings, "pollen").first().estimate
    assert abs(estimate - exact) <= 0.02 * exact


def test_approx_quantiles_rank_error_within_one_percent(spark):
    df = spark.createDataFrame([(k % 3 if k % 50 else None, k) for k in range(3000)], "g int, v int")
    q = {r.g: r for r in stats.approx_quantiles(df, "g", "v").collect()}
    for g, r in q.items():
        values = sorted(v for k, v in ((k % 3 if k % 50 else None, k) for k in range(3000)) if k == g)
        assert r.rows == len(values)
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            assert abs(values.index(got) + 1 - p * len(values)) <= 0.01 * len(values) + 1


def test_tasks_that_group_rows_follow_their_number(spark):
    readings = spark.range(40).selectExpr("id % 20 AS id", "1 AS value")
    many = rows.distinct_rows(rows.spread_by(readings, "id", 30 * rows.ROWS_PER_TASK))
    assert many.rdd.getNumPartitions() == 30 and many.count() == 20
    assert rows.spread_by(readings, "id", 1000) is readings
