import datetime as dt
import os
import re

import pytest
from pyspark.sql import types as T

from aeroload import schemas as S
from aeroload.plans import changes
from aeroload.plans.warehouse import build_warehouse
from aeroload.sources.store import WarehouseStore
from tests import golden

DAY, OTHER = dt.date(2024, 9, 4), dt.date(2023, 5, 1)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def facts(spark):
    return lambda rows: spark.createDataFrame(rows, S.MEASUREMENTS).coalesce(1)


def test_another_store_knows_a_declared_table(spark, scratch):
    schema = T.StructType().add("id", "long").add("date", "date")
    store = WarehouseStore(spark, f"{scratch}/wh")
    store.declare("visits", schema)
    store.write_load("visits", spark.createDataFrame([(1, DAY)], schema), "a")
    other = WarehouseStore(spark, store.root)
    assert other.read("visits").schema == schema and rows_of(other.read("visits")) == [(1, DAY)]
    with pytest.raises(ValueError, match="other columns"):
        other.declare("visits", T.StructType().add("id", "string").add("date", "date"))
    with pytest.raises(KeyError, match="not declared"):
        other.read("missing")


def test_many_loads_are_read_through_one_manifest_and_tidied_without_changing_rows(spark, scratch, facts, monkeypatch):
    store = WarehouseStore(spark, f"{scratch}/wh")
    loads = {f"load-{i}": [(i, DAY if i % 2 else OTHER, i, 1, 3), (i, None, i, 1, 3)] for i in range(5)}
    for load, rows in loads.items():
        store.write_load("measurements", facts(rows), load)
    everything = rows_of(store.read("measurements"))
    opened = []
    monkeypatch.setattr(store.folders, "read_text", lambda path, read=store.folders.read_text: opened.append(path) or read(path))
    before = store.version("measurements")
    assert len(opened) == 1 and len(before.parts) == 10
    assert store.tidy("measurements") == 10 and store.tidy("measurements") == 0
    assert len(store.version("measurements").parts) == 3 and rows_of(store.read("measurements")) == everything
    # Young versions stay readable; afterwards the files only they use are gone.
    assert store.expire("measurements", dt.timedelta(days=1)) == []
    assert rows_of(store.read("measurements", version=before.number)) == everything
    assert store.expire("measurements", dt.timedelta(0)) == [] and len(store.versions("measurements")) == 1
    assert not any(os.path.exists(f"{store.root}/measurements/{part.folder}") for part in before.parts)
    assert rows_of(store.read("measurements")) == everything
    # A rerun of a load that was merged still replaces just its own rows.
    assert rows_of(store.rows_of_load("measurements", "load-1")) == sorted(loads["load-1"], key=str)
    store.write_load("measurements", facts([(1, DAY, 99, 1, 3)]), "load-1")
    expected = [row for row in everything if row[0] != 1] + [(1, DAY, 99, 1, 3)]
    assert rows_of(store.read("measurements")) == sorted(expected, key=str)
    assert rows_of(store.read("measurements", without_load="load-1")) == [row for row in everything if row[0] != 1]


def test_another_run_lists_outdated_files_and_leaves_them(spark, scratch, facts):
    store = WarehouseStore(spark, f"{scratch}/wh")
    store.replace_table("measurements", facts([(1, DAY, 1, 1, 1)]), "a")
    store.replace_table("measurements", facts([(2, DAY, 1, 1, 1)]), "b")
    outdated = WarehouseStore(spark, store.root).expire("measurements", dt.timedelta(0))
    assert outdated and os.path.exists(next(path for path in outdated if "/measurements/" in path and "_" not in path[-40:]))


def test_an_id_lookup_opens_only_the_ranges_and_months_that_hold_the_ids(spark, scratch, facts):
    store = WarehouseStore(spark, f"{scratch}/wh", id_range=10)
    store.write_load("measurements", facts([(i, dt.date(2020 + i % 4, 1, 1), i, 1, 3) for i in range(200)]), "a")
    ids = spark.createDataFrame([(3,), (198,)], "id long")
    found = store.find_ids("measurements", ids)
    assert {row.id for row in found.collect()} == {*range(10), *range(190, 200)}
    assert {path.split("id_range=")[1].split("/")[0] for path in found.inputFiles() if "id_range" in path} == {"0", "19"}
    assert {part.period for part in store.parts_with_ids("measurements", ids)} == {"2023-01", "2022-01"}


def test_two_writers_of_one_version_do_not_lose_a_load(spark, scratch, facts, monkeypatch):
    store = WarehouseStore(spark, f"{scratch}/wh")
    written, late = store.write("measurements", facts([(1, DAY, 1, 1, 1)]), "a"), store.version("measurements")
    store.write_load("measurements", facts([(2, DAY, 1, 1, 1)]), "b")
    monkeypatch.setattr(store, "version", lambda table, number=None: late)
    with pytest.raises(FileExistsError):
        store.publish(written)


def test_levels_follow_revisions_up_and_down(spark, scratch, facts):
    store = WarehouseStore(spark, f"{scratch}/wh")
    wh = build_warehouse(golden.raw_tables(spark))
    for name, table in wh.tables().items():
        if name != "measurements":
            store.replace_table(name, table, "a")
    station, allergen = 1, 3
    first = [(1, DAY, 500, station, allergen), (2, DAY, 0, station, allergen), (3, OTHER, 0, station, allergen)]
    store.replace_table("measurements", facts(first), "a")
    changes.refresh_levels(store)
    older = store.version("measurements").number
    store.replace_table("measurements", facts([(1, DAY, 0, station, allergen), (2, DAY, 0, station, allergen),
                                               (4, dt.date(2022, 1, 1), 500, station, allergen)]), "b")
    changed = {row.date: (row.old_max_load, row.new_max_load) for row in changes.update_levels(store).collect()}
    assert changed == {DAY: (4, 1), OTHER: (1, None), dt.date(2022, 1, 1): (None, 4)}
    assert changes.update_levels(store).count() == 0
    assert {(r.date, r.max_load, r.measurements) for r in changes.worst_levels(store).collect()} == {
        (DAY, 1, 2), (dt.date(2022, 1, 1), 4, 1)}
    feed = changes.measurement_changes(store, older, store.version("measurements").number)
    assert {(r.change, r.id, r.concentration) for r in feed.collect()} == {
        ("before", 1, 500), ("after", 1, 0), ("removed", 3, 0), ("inserted", 4, 500)}
    assert changes.measurement_changes(store, older, older).count() == 0


def test_stored_ids_are_not_broadcast_however_small_their_files(spark, scratch, facts, capsys):
    store = WarehouseStore(spark, f"{scratch}/wh")
    older = store.publish(store.write("measurements", facts([(i, DAY, i, 1, 3) for i in range(50)]), "a"))
    newer = store.publish(store.write("measurements", facts([(7, DAY, 0, 1, 3), (99, DAY, 1, 1, 3)]), "b"))
    feed = changes.measurement_changes(store, older, newer)
    capsys.readouterr()
    feed.explain()
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", capsys.readouterr().out)) == {"folder"}
    assert rows_of(feed) == [("after", 7, DAY, 0, 1, 3), ("inserted", 99, DAY, 1, 1, 3)]
