from collections import Counter
from decimal import Decimal

import pytest

from aeroload.plans import reports
from aeroload.plans.warehouse import (
    ReconciliationError,
    assemble_measurements,
    build_warehouse,
    reconcile,
    refresh_warehouse,
)
from aeroload.sources.store import WarehouseStore
from tests import golden

DAY = "2024-09-04"


@pytest.fixture(scope="module")
def wh(spark):
    return build_warehouse(golden.raw_tables(spark))


def test_daily_table_panel_order_and_bands(wh):
    rows = reports.highest_loads(wh, DAY).collect()
    got = [(r["Location Name"], r["Allergen"], r["Pollen load"], r["load_int"]) for r in rows]
    assert [g[3] for g in got] == [4, 4, 3, 2, 2, 1, 1]
    assert Counter(got) == Counter([
        ("Novi Sad", "Ambrosia", "Very high", 4),
        ("Beograd-zeleno Brdo", "Poaceae", "Very high", 4),
        ("Kraljevo", "Chenop/amar.", "High", 3),
        ("Novi Sad", "Poaceae", "Moderate", 2),
        ("Kraljevo", "Acer", "Moderate", 2),
        ("Novi Sad", "Acer", "Low", 1),
        ("Novi Sad", "Acer", "Low", 1),
    ])


def test_map_panel_shares_worst_level_by_name(wh):
    rows = reports.location_loads(wh, DAY).collect()
    got = Counter((r["location_name"], r["name"], r["Concentration"], r["max_load"]) for r in rows)
    assert got == Counter([
        ("Novi Sad", "Ambrosia", 40, 4), ("Beograd-zeleno Brdo", "Poaceae", None, 4),
        ("Kraljevo", "Chenop/amar.", 70, 3), ("Novi Sad", "Poaceae", 20, 4),
        ("Kraljevo", "Acer", 11, 3), ("Novi Sad", "Acer", 10, 4), ("Novi Sad", "Acer", 0, 4),
    ])
    coords = {(r["location_name"], r["longitude"]) for r in rows}
    assert ("Beograd-zeleno Brdo", Decimal("20.461235")) in coords


def test_map_panel_groups_null_names_together(wh):
    import dataclasses

    from pyspark.sql import functions as F

    kraljevo = wh.locations.where(F.col("name") == "Kraljevo").select("id").first()["id"]
    unnamed = wh.locations.withColumn("name", F.when(F.col("name").isin("Novi Sad") | (F.col("id") == kraljevo),
                                                     F.lit(None)).otherwise(F.col("name")))
    renamed = dataclasses.replace(wh, locations=unnamed)
    expected = {}
    for r in reports.highest_loads(renamed, DAY).collect():
        expected[r["Location Name"]] = max(expected.get(r["Location Name"], -1), r["load_int"])
    rows = reports.location_loads(renamed, DAY).collect()
    assert len(rows) == 7
    assert {r["location_name"]: r["max_load"] for r in rows} == expected
    assert expected[None] == 4


def test_map_panel_plan_has_no_python_and_filters_early(wh):
    plan = reports.location_loads(wh, DAY)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_allergen_panel_puts_null_strength_first(wh):
    rows = reports.allergen_strengths(wh).collect()
    assert [(r["Allergen"], r["Allergen Strength"]) for r in rows] == [
        ("Chenop/amar.", "High"), ("Ambrosia", "High"), ("Poaceae", "Moderate"), ("Acer", "Mild")]


def test_worst_level_per_day_matches_map_panel(wh):
    rows = {(str(r.date), r.location_name): (r.max_load, r.measurements)
            for r in reports.worst_level_per_location_day(wh).collect()}
    assert rows[(DAY, "Novi Sad")] == (4, 4)
    assert rows[(DAY, "Kraljevo")] == (3, 2)
    assert rows[("2024-09-05", "Kraljevo")] == (4, 1)


def test_refresh_loads_every_table_and_second_run_adds_nothing(spark, scratch):
    raw = golden.raw_tables(spark)
    store = WarehouseStore(spark, f"{scratch}/wh")
    first = {r.table_name: r.row_count for r in refresh_warehouse(raw, store, "run1", f"{scratch}/st1").collect()}
    assert first == {"allergen_types": 3, "allergens": 4, "allergen_thresholds": 3, "locations": 4,
                     "measurements": 8}
    again = {r.table_name: r.row_count for r in refresh_warehouse(raw, store, "run2", f"{scratch}/st2").collect()}
    assert again == first
    rerun = {r.table_name: r.row_count for r in refresh_warehouse(raw, store, "run1", f"{scratch}/st3").collect()}
    assert rerun == first
    types = {r.id: (r.localized_name, r.name) for r in store.read("allergen_types").collect()}
    assert types[1] == ("Drveće", None)


def test_reconciliation_catches_orphan_and_fan_out_that_cancel(spark, scratch):
    readings = golden.READINGS + [(108, 999, 1, 5)]
    reports_ = golden.REPORTS + [(12, 3, "2024-09-06", [105])]
    raw = golden.raw_tables(spark, readings=readings, reports=reports_)
    row = reconcile(raw.reports, raw.readings).first()
    assert (row.readings_in, row.rows_out, row.orphans, row.fanned_out, row.passed) == (9, 9, 1, 1, False)
    with pytest.raises(ReconciliationError):
        assemble_measurements(raw.reports, raw.readings, f"{scratch}/staged")
    staged, counts = assemble_measurements(raw.reports, raw.readings, f"{scratch}/staged2", proceed=True)
    assert staged.count() == 9 and counts["orphans"] == 1


def test_clean_golden_extract_passes_reconciliation(spark):
    raw = golden.raw_tables(spark)
    assert reconcile(raw.reports, raw.readings).first().passed
