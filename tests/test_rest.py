import json
import urllib.parse

import pytest

from aeroload import schemas as S
from aeroload.operators import pages as P
from aeroload.sources import rest


def made_up_service(pages_by_url):
    """A transport answering from a dict of made-up page bodies; unknown URLs give 404."""
    class Service:
        def __call__(self, url):
            return (200, pages_by_url[url]) if url in pages_by_url else (404, None)
    return Service()


def body(records, nxt=None):
    return json.dumps({"next": nxt, "results": records})


def urls_of(spark, *urls):
    return spark.createDataFrame([("pollens", url) for url in urls], "endpoint string, url string")


def test_pagination_follows_next(spark, scratch):
    service = made_up_service({"a1": body([{"id": 1}, {"id": 2}], "a2"), "a2": body([], "a3"), "a3": body([{"id": 3}]),
                               "b1": body([{"id": 4}])})
    for _ in range(2):
        landed = rest.land_pages(rest.fetch_pages(urls_of(spark, "a1", "b1"), service, 3), scratch, "run")
        assert sorted((r.request_url, r.page_no) for r in landed.collect()) == [("a1", 1), ("a2", 2), ("a3", 3), ("b1", 1)]
    records, quarantine = P.parse_page_bodies(landed)
    assert sorted(r.id for r in records.collect()) == [1, 2, 3, 4] and quarantine.isEmpty()


@pytest.mark.parametrize("second, problem", [
    ((503, "busy"), "status 503"), ((200, '{"detail": "x"}'), "no array under results"),
    ((200, '{"next": null, "resu'), "not JSON"), ((200, body([], "a1")), "next was already visited")])
def test_a_page_that_fails_in_mid_chain_fails_the_job_and_keeps_the_landing(spark, scratch, second, problem):
    good = made_up_service({"a1": body([{"id": 1}])})
    rest.land_pages(rest.fetch_pages(urls_of(spark, "a1"), good), scratch, "run")

    class Failing:
        def __call__(self, url):
            return (200, body([{"id": 9}], "a2")) if url == "a1" else second

    with pytest.raises(rest.ExtractionError, match=problem):
        rest.land_pages(rest.fetch_pages(urls_of(spark, "a1"), Failing()), scratch, "run")
    kept = spark.read.parquet(f"{scratch}/pages")
    assert [json.loads(r.body)["results"] for r in kept.collect()] == [[{"id": 1}]]
    landed = rest.land_pages(rest.fetch_pages(urls_of(spark, "a1"), Failing()), scratch, "run", proceed=True)
    assert [r.request_url for r in landed.collect()] == ["a1"]


def test_a_failed_list_does_not_replace_a_good_one(spark, scratch):
    urls = {"allergen_types": "t", "locations": "s"}
    good = {"t": '[{"id": 1, "name": "А"}]', "s": '[{"id": 5, "name": "Б", "longitude": "20.1"}]'}
    landed = rest.rest_fetch_dimensions(spark, urls, made_up_service(good), scratch, "run")
    assert [(r.id, r.name, r.longitude, r.latitude) for r in landed["locations"].collect()] == [(5, "Б", "20.1", None)]
    with pytest.raises(rest.ExtractionError, match="status 404"):
        rest.rest_fetch_dimensions(spark, urls, made_up_service({"t": good["t"]}), scratch, "run")
    assert landed["locations"].count() == 1


def test_scraping_takes_the_records_under_the_given_key(spark, scratch):
    pages = {"i1": json.dumps({"next": "i2", "items": [{"id": 1, "name": "a"}, {"id": 1, "name": "a"}]}),
             "i2": json.dumps({"next": "i3", "items": []}), "i3": json.dumps({"items": [{"id": 2, "name": None}]})}
    scrape = lambda url: rest.scrape_endpoint(spark, url, made_up_service(pages), S.RAW_ALLERGEN_TYPES, scratch, "run",
                                              content_key="items")
    assert sorted((r.id, r.name) for r in scrape("i1").collect()) == [(1, "a"), (1, "a"), (2, None)]
    assert scrape(None).count() == 0


def test_extract_by_date_requests_each_window(spark, scratch):
    class Recorder:
        def __call__(self, url):
            q = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)
            return 200, body([{"id": 1, "date": q["date_after"][0]}])
    import datetime as dt
    landed = rest.extract_by_date(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 16), "http://x/p/", Recorder(),
                                  scratch, "run")
    assert sorted(r.request_url for r in landed.collect()) == [
        "http://x/p/?date_after=2024-01-01&date_before=2024-01-14",
        "http://x/p/?date_after=2024-01-15&date_before=2024-01-16"]


def test_extract_by_keys_asks_for_every_key_once(spark, scratch):
    class Echo:
        def __call__(self, url):
            ids = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)["pollen_ids"]
            return 200, body([{"id": int(i) * 10, "pollen": int(i)} for i in ids])
    reports = spark.createDataFrame([(k,) for k in list(range(1, 46)) + [7, 7]], "id bigint")
    landed = rest.extract_by_keys(reports, "http://x/c/", Echo(), scratch, "run", buckets=3)
    asked = [int(i) for r in landed.collect()
             for i in urllib.parse.parse_qs(urllib.parse.urlparse(r.request_url).query)["pollen_ids"]]
    assert sorted(asked) == list(range(1, 46))
    records, _ = P.parse_page_bodies(landed.drop("status"))
    assert records.count() == 45


def test_bodies_as_records(spark):
    bodies = spark.createDataFrame([("[{\"id\": 1, \"name\": \"a\"}, {\"id\": 2}]",), ("{\"id\": 3, \"name\": \"c\"}",)],
                                   "body string")
    got = sorted((r.id, r.name) for r in rest.records_of_bodies(bodies, S.RAW_ALLERGEN_TYPES).collect())
    assert got == [(1, "a"), (2, None), (3, "c")]
    one = P.wrap_single_record(bodies, "id bigint, name string").collect()
    assert [(r.id, r.name) for r in one] == [(3, "c")]


def test_http_transport_gives_up_after_its_retries():
    status, error = rest.HttpTransport(timeout=1, retries=1, backoff=0)("bogus-scheme://nowhere/")
    assert status == 0 and "bogus-scheme" in error
    assert rest.read_page(status, error, None) == (None, f"no answer: {error}")


def test_a_cut_off_object_gives_no_row(spark):
    bodies = spark.createDataFrame([('{"next": "u", "resu',), ("[1]",)], "body string")
    assert P.wrap_single_record(bodies, "next string").count() == 0


def test_numbers_are_read_by_their_type_and_repeated_keys_do_not_lose_a_page(spark):
    records = '[{"id": 1e3, "value": "1e3"}, {"id": "12", "value": 2.0}, {"id": true, "value": 1.5}]'
    pages = spark.createDataFrame([
        ("concentrations", "u1", 1, None, None, '{"results": %s}' % records),
        ("concentrations", "u2", 1, None, None, '{"results": [{"id": 7, "value": 1, "value": 1}, {"id": 8, "value": 3}]}')],
        S.LANDED_PAGES)
    found, quarantine = P.parse_page_bodies(pages)
    assert sorted(((r.id, r.value) for r in found.collect()), key=str) == \
        sorted([(1000, None), (12, 2), (None, None), (7, 1), (8, 3)], key=str)
    assert quarantine.isEmpty()


class Logged:
    """Made-up service of two chains that notes each request; requests for the URLs in ``down`` get no answer."""

    def __init__(self, log, down=()):
        self.log, self.down = log, down

    def __call__(self, url):
        import pathlib
        import uuid
        (pathlib.Path(self.log) / f"{url}-{uuid.uuid4().hex}").touch()
        if url in self.down:
            return 0, "connection refused"
        following = {"a1": "a2", "a2": "a3", "b1": "b2"}.get(url)
        return 200, json.dumps({"next": following, "results": [{"id": url}]})


def test_a_second_attempt_sends_only_what_is_missing(spark, scratch):
    import os
    urls = spark.createDataFrame([("pollens", "a1"), ("pollens", "b1")], "endpoint string, url string")
    for attempt, down in (("first", {"a2"}), ("second", ()), ("third", ())):
        os.mkdir(f"{scratch}/{attempt}")
        fetch = lambda: rest.fetch_and_land(urls, Logged(f"{scratch}/{attempt}", down), f"{scratch}/landing", "run", 2)
        if down:
            with pytest.raises(rest.ExtractionError, match="no answer: connection refused"):
                fetch()
        else:
            landed = sorted((r.request_url, r.page_no) for r in fetch().collect())
            assert landed == [("a1", 1), ("a2", 2), ("a3", 3), ("b1", 1), ("b2", 2)]
    sent = {attempt: sorted(name.split("-")[0] for name in os.listdir(f"{scratch}/{attempt}"))
            for attempt in ("first", "second", "third")}
    assert sent == {"first": ["a1", "a2", "b1", "b2"], "second": ["a2", "a3"],
                    "third": ["a1", "a2", "a3", "b1", "b2"]}  # the run had landed, so it starts afresh
