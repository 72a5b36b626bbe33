import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroload import schemas as S
from aeroload.operators import batching
from aeroload.operators.rows import ROWS_PER_TASK
from aeroload.plans import daily, incremental, reports, warehouse
from aeroload.sources.store import WarehouseStore, by_month
from tests import golden


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def staged_golden(spark, scratch):
    raw = golden.raw_tables(spark)
    staged, _ = warehouse.assemble_measurements(raw.reports, raw.readings, f"{scratch}/staged")
    return staged


def test_stopped_load_leaves_nothing_and_rerun_is_exact(spark, scratch):
    staged = staged_golden(spark, scratch)
    clean = WarehouseStore(spark, f"{scratch}/clean")
    expected = rows_of(warehouse.load_table("measurements", staged, clean, "daily"))
    assert len(expected) == 8

    store = WarehouseStore(spark, f"{scratch}/wh")

    class Stopped(WarehouseStore):
        """Fails once the files of the earlier ids are written."""

        def write(self, table, rows, load_id, cluster_by=()):
            part = super().write(table, rows.where("id < 104"), load_id, cluster_by)
            assert part.rows.count() > 0
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        warehouse.load_table("measurements", staged, Stopped(spark, store.root), "daily")
    assert store.read("measurements").count() == 0
    warehouse.load_table("measurements", staged, store, "daily")
    warehouse.load_table("measurements", staged, store, "daily")
    assert rows_of(store.read("measurements")) == expected
    warehouse.load_table("measurements", staged, store, "next-day")
    assert rows_of(store.read("measurements")) == expected
    checks = {(r.table_name, r.check_name): r.value for r in store.checks().collect()
              if r.load_id == "daily-measurements"}
    assert checks[("measurements", "rows_with_repeated_or_null_key")] == 0
    assert checks[("measurements", "foreign_key_orphan_rows")] == 16


def test_upsert_revises_inserts_and_is_idempotent(spark, scratch):
    store = WarehouseStore(spark, f"{scratch}/wh")
    warehouse.refresh_warehouse(golden.raw_tables(spark), store, "initial", f"{scratch}/staged", check=False)
    # Made-up pages of a later run: reading 101 revised twice, a new reading 108.
    def page(url, hour, recs):
        return ("concentrations" if "c" in url else "pollens", url, 1, dt.datetime(2027, 1, 3, hour), None,
                json.dumps({"next": None, "results": recs}))
    pages = spark.createDataFrame([
        page("p1", 1, [{"id": 10, "location": 1, "date": "2024-09-04", "concentrations": [101, 108]}]),
        page("c1", 2, [{"id": 101, "pollen": 10, "allergen": 3, "value": 45},
                       {"id": 108, "pollen": 10, "allergen": 1, "value": None}]),
        page("c2", 3, [{"id": 101, "pollen": 10, "allergen": 3, "value": 41},
                       {"id": 101, "pollen": 10, "allergen": 3, "value": 39}]),
    ], S.LANDED_PAGES)
    after = rows_of(incremental.upsert_revised_readings(pages, store, "run2"))
    by_id = {}
    for r in after:
        by_id.setdefault(r[0], []).append(r)
    assert by_id[101] == [(101, dt.date(2024, 9, 4), 41, 1, 3)]
    assert by_id[108] == [(108, dt.date(2024, 9, 4), None, 1, 1)]
    assert len(after) == 9
    assert rows_of(incremental.upsert_revised_readings(pages, store, "run2")) == after
    assert rows_of(incremental.upsert_revised_readings(pages, store, "run3")) == after


def test_a_stopped_overwrite_keeps_the_table_and_an_empty_rerun_clears_its_rows(spark, scratch):
    store = WarehouseStore(spark, f"{scratch}/wh")
    thresholds = spark.createDataFrame([(1, 10, 20, 30), (2, 1, 2, 3)], S.ALLERGEN_THRESHOLDS)
    store.replace_table("allergen_thresholds", thresholds, "one")
    failing = thresholds.withColumn("allergen_id", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        store.replace_table("allergen_thresholds", failing, "two")
    assert store.read("allergen_thresholds").count() == 2
    store.write_load("allergen_thresholds", thresholds, "more")
    store.write_load("allergen_thresholds", thresholds.limit(0), "more")
    assert rows_of(store.read("allergen_thresholds")) == rows_of(thresholds)


def test_upsert_clears_an_id_from_every_load_and_leaves_other_months_alone(spark, scratch):
    store = WarehouseStore(spark, f"{scratch}/wh")
    day, other = dt.date(2024, 9, 4), dt.date(2023, 5, 1)
    store.write_load("measurements", spark.createDataFrame(
        [(101, day, 1, 1, 3), (90, other, 5, 1, 3)], S.MEASUREMENTS), "a")
    store.write_load("measurements", spark.createDataFrame([(101, day, 2, 1, 3)], S.MEASUREMENTS), "b")
    old = set(store.read("measurements", last=other).inputFiles())
    page = lambda kind, record: (kind, kind, 1, dt.datetime(2027, 1, 3), None, json.dumps({"results": [record]}))
    pages = spark.createDataFrame([  # made-up pages of a later run
        page("pollens", {"id": 10, "location": 1, "date": "2024-09-04"}),
        page("concentrations", {"id": 101, "pollen": 10, "allergen": 3, "value": 41})], S.LANDED_PAGES)
    after = incremental.upsert_revised_readings(pages, store, "run")
    assert rows_of(after) == [(90, other, 5, 1, 3), (101, day, 41, 1, 3)]
    assert set(store.read("measurements", last=other).inputFiles()) == old
    one_day = warehouse.Warehouse.from_store(store, day).measurements
    assert [r.id for r in one_day.collect()] == [101] and not old & set(one_day.inputFiles())


def test_day_partitioned_table_prunes_to_one_day(spark, scratch):
    wh = warehouse.build_warehouse(golden.raw_tables(spark))
    daily.write_by_day(wh.measurements, f"{scratch}/by_day")
    table = daily.read_by_day(spark, f"{scratch}/by_day")
    assert rows_of(table) == rows_of(wh.measurements)
    one_day = table.where(F.col("date") == F.lit(dt.date(2024, 9, 5)))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "2024-09-05" in plan
    assert [r.id for r in one_day.collect()] == [107]


def test_a_heavy_day_is_written_by_several_tasks(spark, scratch):
    light = [(i, dt.date(2024, 1, 1 + i % 28), 10, 1, 1) for i in range(56)]
    heavy = [(1000 + i, dt.date(2024, 3, 1), 10, 1, 1) for i in range(4000)]
    rows = spark.createDataFrame(light + heavy, S.MEASUREMENTS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        daily.write_by_day(rows, f"{scratch}/heavy")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [f for f in os.listdir(f"{scratch}/heavy/date=2024-03-01") if f.endswith(".parquet")]
    assert len(files) > 1
    assert rows_of(daily.read_by_day(spark, f"{scratch}/heavy")) == rows_of(rows)


def test_tasks_that_write_days_follow_the_number_of_rows(spark, scratch):
    rows = spark.range(4000).selectExpr("int(id) AS id", "DATE'2024-03-01' AS date", "10 AS concentration",
                                        "1 AS location_id", "1 AS allergen_id")
    daily.write_by_day(rows, f"{scratch}/many", rows=30 * ROWS_PER_TASK)
    files = [f for f in os.listdir(f"{scratch}/many/date=2024-03-01") if f.endswith(".parquet")]
    assert len(files) > 20 and daily.read_by_day(spark, f"{scratch}/many").count() == 4000


def test_tasks_that_join_readings_follow_their_number(spark, scratch, monkeypatch):
    monkeypatch.setattr("aeroload.operators.rows.ROWS_PER_TASK", 1)
    readings = [(i, i % 20, 1, 5) for i in range(40)] + [(40, None, 1, 5)]
    reports = [(i, 1, "2024-09-04", []) for i in range(20)] * 2
    raw = golden.raw_tables(spark, readings=readings, reports=reports)
    measurements = warehouse.build_warehouse(raw).measurements
    assert re.search(r"hashpartitioning\(pollen#\d+L, 41\)", measurements._jdf.queryExecution().executedPlan().toString())
    assert measurements.count() == 40
    staged, counts = warehouse.assemble_measurements(raw.reports, raw.readings, f"{scratch}/staged", proceed=True)
    assert staged.count() == 40 and (counts["orphans"], counts["fanned_out"]) == (1, 0)


def test_many_new_rows_are_shuffled_once_for_their_write(spark, scratch, monkeypatch):
    rows = [(i, 1, f"2024-{1 + i % 3:02d}-04", 1, 5) for i in range(30)] * 2 + [(None, 1, None, 1, 5)] * 2
    staged = spark.createDataFrame(rows, "id long, location long, date string, allergen long, value long")
    expected = warehouse.load_table("measurements", staged, WarehouseStore(spark, f"{scratch}/few"), "daily")
    assert expected.count() == 31
    plans = []

    class Watched(WarehouseStore):
        """Keeps the plans of the measurements it writes."""

        def write(self, table, rows, load_id, cluster_by=()):
            if table == "measurements":
                plans.append(rows._jdf.queryExecution().executedPlan().toString() + str(cluster_by))
            return super().write(table, rows, load_id, cluster_by)

    monkeypatch.setattr("aeroload.operators.rows.ROWS_PER_TASK", 1)
    store = Watched(spark, f"{scratch}/many")
    for load_id in ("daily", "daily", "next-day"):
        warehouse.load_table("measurements", staged.where("id IS NOT NULL") if load_id == "next-day" else staged, store, load_id)
    assert sorted(map(str, store.read("measurements").collect())) == sorted(map(str, expected.collect()))
    assert plans[0].count("Exchange ") == 1 and "rangepartitioning(date" in plans[0] and plans[0].endswith("()")


def test_plans_stay_in_the_jvm_and_batch_windows_are_bucketed(spark):
    wh = warehouse.build_warehouse(golden.raw_tables(spark))
    for df in (reports.location_loads(wh, "2024-09-04"), reports.worst_level_per_location_day(wh),
               reports.classify_levels(wh)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    keys = spark.range(100).toDF("id")
    plan = batching.key_batches(keys, buckets=4)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_b" in plan
    assert sorted(len(r.ids) for r in batching.key_batches(keys, buckets=4).collect()) == [20] * 5


def test_tasks_that_merge_a_run_follow_the_number_of_stored_rows(spark, scratch, monkeypatch):
    store = WarehouseStore(spark, f"{scratch}/wh")
    rows = spark.range(4000).selectExpr("CAST(id AS long) AS id", "date_add(DATE'2024-01-01', CAST(id % 90 AS int)) AS date",
                                        "1 AS concentration", "1 AS location_id", "1 AS allergen_id")
    store.write_load("measurements", by_month(rows.select(*S.MEASUREMENTS.fieldNames()), 4000), "few")
    monkeypatch.setattr("aeroload.operators.rows.ROWS_PER_TASK", 100)
    wanted = spark.range(5, 3000, 90).toDF("id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that tasks are not put together
    try:
        left = wanted.join(store.find_ids("measurements", wanted).select("id"), "id", "left_anti")
        assert left.rdd.getNumPartitions() == 40 and left.count() == 0
        assert by_month(rows, 4000).rdd.getNumPartitions() == 40
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert {part.period for part in store.parts_with_ids("measurements", wanted)} == {"2024-01"}
    store.write_load("measurements", by_month(store.read("measurements"), 4000), "few")
    assert rows_of(store.read("measurements")) == rows_of(rows.select(*S.MEASUREMENTS.fieldNames()))


def test_rows_that_do_not_fit_are_set_aside(spark, scratch):
    long_name = "Б" * 51
    raw = spark.createDataFrame([(1, "ОК", "20.1", "44.2", None), (2, long_name, "20.1", "44.2", None),
                                 (3000000000, "X", None, None, None)], S.RAW_LOCATIONS)
    store = WarehouseStore(spark, f"{scratch}/wh")
    added = warehouse.load_table("locations", raw, store, "first")
    assert [r.id for r in added.collect()] == [1]
    aside = {json.loads(r.record)["id"]: json.loads(r.record) for r in store.set_aside_rows("locations").collect()}
    assert aside == {2: dict(zip(raw.columns, (2, long_name, "20.1", "44.2", None))),
                     3000000000: dict(zip(raw.columns, (3000000000, "X", None, None, None)))}
    # A rerun that sets nothing aside clears the earlier rows, also in the load's checks.
    warehouse.load_table("locations", raw.where("id = 1"), store, "first")
    assert store.set_aside_rows("locations").count() == 0
    assert [r.value for r in store.checks().where("check_name = 'rows_set_aside'").collect()] == [0]


def test_json_landing_replaces_and_round_trips(spark, scratch):
    from aeroload.sources.files import land_json, read_json
    rows = [(1, 2, "2024-09-04", [1, 2]), (1, 2, "2024-09-04", [1, 2]), (3, None, "ЉЊЏ ćž", []), (4, 5, None, None)]
    path = f"{scratch}/landing"
    land_json(spark.createDataFrame([(9, 9, "old", [9])], S.RAW_REPORTS), path)
    land_json(spark.createDataFrame(rows, S.RAW_REPORTS), path)
    assert sorted(map(tuple, read_json(spark, path, S.RAW_REPORTS).collect()), key=str) == sorted(rows, key=str)
    land_json(spark.createDataFrame([], S.RAW_REPORTS), path)
    back = read_json(spark, path, S.RAW_REPORTS)
    assert back.count() == 0 and back.columns == S.RAW_REPORTS.fieldNames()


def test_generic_load_from_a_json_landing(spark, scratch):
    from aeroload.plans.loads import LoadSpec, load_path
    from aeroload.sources.files import land_json
    # Made-up allergen groups, one repeated and one already stored.
    land_json(spark.createDataFrame([(1, "ДРВЕЋЕ"), (1, "ДРВЕЋЕ"), (2, "ТРАВЕ"), (3, None)], S.RAW_ALLERGEN_TYPES),
              f"{scratch}/landing")
    spec = LoadSpec.from_options("allergen_types", rename={"name": "localized_name"}, types={"id": "int"},
                                 transliterate=["localized_name"], title_case=["localized_name"])
    store = WarehouseStore(spark, f"{scratch}/wh")
    store.write_load("allergen_types", spark.createDataFrame([(2, "Stored", None)], S.ALLERGEN_TYPES), "old")
    added = load_path(spark, f"{scratch}/landing", spec, store, "new", "json", S.RAW_ALLERGEN_TYPES)
    assert sorted(tuple(r) for r in added.collect()) == [(1, "Drveće", None), (3, None, None)]
    # A table that is not built in is loaded by its own schema.
    own = LoadSpec.from_options("my_table", types={"id": "int"}, schema=T.StructType.fromDDL("id int, name string"))
    added = load_path(spark, f"{scratch}/landing", own, store, "new", "json", S.RAW_ALLERGEN_TYPES)
    assert added.count() == 3 and rows_of(added.where("id < 3")) == [(1, "ДРВЕЋЕ"), (2, "ТРАВЕ")]
    with pytest.raises(ValueError, match="schema"):
        LoadSpec.from_options("my_table")
    with pytest.raises(ValueError, match="missing"):
        LoadSpec.from_options("allergen_types", mode="missing")
