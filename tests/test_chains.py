import datetime as dt
import json
import random

from aeroload import schemas as S
from aeroload.operators.pages import open_requests, page_chains


def landed(spark, links, bad=(), first=()):
    """Made-up pages: ``links`` maps each URL to its next; each page holds one record."""
    at = dt.datetime(2027, 1, 3)
    return spark.createDataFrame([("pollens", url, 1 if url in first else 2, at, following,
                                   "{" if url in bad else json.dumps({"results": [{"id": 1}]}))
                                  for url, following in links.items()], S.LANDED_PAGES)


def walk(links, bad, url):
    seen = []
    while url in links and url not in seen:
        seen.append(url)
        url = links[url]
    good = [u for u in seen if u not in bad]
    return len(seen), len(good), url is None and len(good) == len(seen), url in seen


def test_chains_equal_a_plain_walk(spark):
    rng = random.Random(4)
    urls = [f"u{i:03}" for i in range(150)]
    links = {url: rng.choice([None, "missing", *urls]) if rng.random() < 0.3 else rng.choice(urls) for url in urls}
    links |= {f"c{i}": f"c{(i + 1) % 9}" for i in range(9)} | {"self": "self", "tail": "c4"}  # cycles, one with a tail
    bad = {"u003", "u070", "c2"}
    found = {r.start_url: (r.pages, r.records, r.complete, r.cycle)
             for r in page_chains(landed(spark, links, bad, first=links)).collect()}
    assert found == {url: walk(links, bad, url) for url in links}


def test_a_long_chain_takes_few_steps(spark):
    links = {f"p{i}": f"p{i + 1}" if i < 999 else None for i in range(1000)}
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("long-chain", "long chain")
    (row,) = page_chains(landed(spark, links, first={"p0"})).collect()
    jobs = len(tracker.getJobIdsForGroup("long-chain"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (row.pages, row.records, row.complete, row.cycle) == (1000, 1000, True, False) and jobs < 150


def test_only_failed_and_unvisited_requests_are_open(spark):
    pages = landed(spark, {"a": "b", "b": "c", "d": None}, bad={"b"}, first={"a", "d"})
    assert {(r.request_url, r.reason, r.fetches, r.page_no) for r in open_requests(pages).collect()} == {
        ("b", "failed", 1, 2), ("c", "unvisited", 0, 3)}
    assert open_requests(landed(spark, {"a": "b", "b": None}, first={"a"})).count() == 0
