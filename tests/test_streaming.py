import datetime as dt
import json

from aeroload import schemas as S
from aeroload.plans import incremental, warehouse
from aeroload.sources.store import WarehouseStore
from tests import golden


def page(endpoint, url, hour, records, nxt=None):
    """A landed page; all of its content is made up for the tests."""
    body = json.dumps({"next": nxt, "results": records})
    return (endpoint, url, 1, dt.datetime(2027, 1, 3, hour), nxt, body)


# A run where a reading arrives before its report, a revised reading, a page
# fetched twice, a stored id, an orphan and a cut-off body.
RUN = [
    page("concentrations", "c?pollen_ids=20", 1, [{"id": 200, "pollen": 20, "allergen": 1, "value": 30},
                                                  {"id": 201, "pollen": 20, "allergen": 3, "value": "7"}]),
    page("concentrations", "c?pollen_ids=21", 2, [{"id": 210, "pollen": 21, "allergen": 18, "value": 60},
                                                  {"id": 100, "pollen": 21, "allergen": 1, "value": 99}]),
    page("pollens", "p?date_after=2024-09-01", 3, [{"id": 20, "location": 2, "date": "2024-09-06",
                                                    "concentrations": [200, 201]}]),
    page("pollens", "p?date_after=2024-09-15", 4, [{"id": 21, "location": 1, "date": "2024-9-16",
                                                    "concentrations": [210]},
                                                   {"id": 22, "location": 9, "date": "2024-01-02",
                                                    "concentrations": []}]),
    page("concentrations", "c?pollen_ids=20", 5, [{"id": 200, "pollen": 20, "allergen": 1, "value": 31}]),
    page("concentrations", "c?pollen_ids=30", 6, [{"id": 300, "pollen": 30, "allergen": 1, "value": 1}]),
    ("concentrations", "c?pollen_ids=40", 1, dt.datetime(2027, 1, 3, 7), None, '{"results":[{"id":4'),
]


def land(spark, rows, folder, name):
    spark.createDataFrame(rows, S.LANDED_PAGES).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def refreshed_store(spark, root):
    store = WarehouseStore(spark, f"{root}/wh")
    warehouse.refresh_warehouse(golden.raw_tables(spark), store, "initial", f"{root}/staged", check=False)
    return store


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def batch_expected(spark, root):
    store = refreshed_store(spark, f"{root}/batch")
    pages = spark.createDataFrame(RUN, S.LANDED_PAGES)
    return rows_of(incremental.incremental_page_load(pages, store, "run", f"{root}/batch/staged_run"))


def test_incremental_page_load_rerun_adds_nothing(spark, scratch):
    store = refreshed_store(spark, scratch)
    pages = spark.createDataFrame(RUN, S.LANDED_PAGES)
    first = rows_of(incremental.incremental_page_load(pages, store, "run", f"{scratch}/staged_run"))
    assert len(first) == 4
    assert rows_of(incremental.incremental_page_load(pages, store, "run", f"{scratch}/staged_run")) == first
    assert incremental.incremental_page_load(pages, store, "run-again", f"{scratch}/staged_again").count() == 0
    quarantined = store.read("quarantined_pages").collect()
    assert {r.request_url for r in quarantined} == {"c?pollen_ids=40"}
