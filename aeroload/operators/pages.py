"""Landed API pages: parsing bodies, choosing the latest fetch, following ``next`` chains.

A page body is ``{"next": url or null, "results": [records]}``. Bodies are parsed
once with ``try_parse_json`` into Spark's binary VARIANT: invalid JSON gives NULL
instead of failing the job, and record fields are read without a second parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroload.operators.rows import latest_per_key
from aeroload.session import shared_root

REPORT_FIELDS = ("id", "location", "date", "concentrations")
READING_FIELDS = ("id", "pollen", "allergen", "value")
RECORD_COLUMNS = ("id", "location", "date", "concentrations", "pollen", "allergen", "value")


#: How records are read where the variant parser refuses a page because a record repeats a key.
LENIENT_RECORD = ("struct<id: string, location: string, date: string, concentrations: array<string>, "
                  "pollen: string, allergen: string, value: string>")


def _results(body: Column, content_key: str = "results") -> Column:
    """The records array of a page body as variants; NULL where the body is not JSON or has no such array."""
    strict = F.try_variant_get(F.try_parse_json(body), f"$.{content_key}", "array<variant>")
    records = F.from_json(body, f"`{content_key}` array<{LENIENT_RECORD}>")[content_key]
    lenient = F.when(_is_object(body), F.transform(records, F.to_variant_object))
    return F.coalesce(strict, lenient)


def _is_object(body: Column) -> Column:
    """Whether the whole text is one JSON object."""
    return F.json_object_keys(body).isNotNull()


def _integer(v: Column) -> Column:
    """A whole JSON number, or a string of digits, as BIGINT; anything else gives NULL."""
    text = F.trim(F.try_variant_get(v, "$", "string"))
    number = F.try_variant_get(v, "$", "double")
    is_number = F.schema_of_variant(v).rlike("^(DOUBLE|FLOAT|DECIMAL)")
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint")).when(
        is_number & (number == F.floor(number)), number.try_cast("bigint"))


def _field(rec: Column, name: str) -> Column:
    return F.try_variant_get(rec, f"$.{name}", "variant")


def parse_page_bodies(pages: DataFrame, content_key: str = "results") -> tuple[DataFrame, DataFrame]:
    """Typed records of every page holding an array under ``content_key``, and the quarantined pages.

    Records: ``endpoint, fetched_at`` and the report (``pollens``) or reading
    (``concentrations``) fields; the other endpoint's fields are NULL. Numbers
    sent as strings of digits are read as numbers. Quarantine: the page's
    ``endpoint, request_url, page_no, fetched_at`` and ``problem``
    (``malformed_json`` or ``no_results``).
    """
    parsed = pages.withColumn("_results", _results(F.col("body"), content_key))
    good = parsed.where(F.col("_results").isNotNull())
    rec = F.col("_rec")
    is_report = F.col("endpoint") == F.lit("pollens")
    is_reading = F.col("endpoint") == F.lit("concentrations")
    records = good.select("endpoint", "fetched_at", F.explode("_results").alias("_rec")).select(
        "endpoint", "fetched_at",
        _integer(_field(rec, "id")).alias("id"),
        F.when(is_report, _integer(_field(rec, "location"))).alias("location"),
        F.when(is_report, F.try_variant_get(rec, "$.date", "string")).alias("date"),
        F.when(is_report, F.transform(F.try_variant_get(rec, "$.concentrations", "array<variant>"), _integer))
        .alias("concentrations"),
        F.when(is_reading, _integer(_field(rec, "pollen"))).alias("pollen"),
        F.when(is_reading, _integer(_field(rec, "allergen"))).alias("allergen"),
        F.when(is_reading, _integer(_field(rec, "value"))).alias("value"),
    )
    valid = F.try_parse_json("body").isNotNull() | _is_object(F.col("body"))
    quarantine = parsed.where(F.col("_results").isNull()).select(
        "endpoint", "request_url", "page_no", "fetched_at",
        F.when(valid, F.lit("no_results")).otherwise(F.lit("malformed_json")).alias("problem"))
    return records, quarantine


def report_records(records: DataFrame) -> DataFrame:
    """Report records of parsed pages, in raw report form."""
    return records.where(F.col("endpoint") == "pollens").select(*REPORT_FIELDS)


def reading_records(records: DataFrame) -> DataFrame:
    """Reading records of parsed pages, in raw reading form."""
    return records.where(F.col("endpoint") == "concentrations").select(*READING_FIELDS)


def latest_page_fetch(pages: DataFrame) -> DataFrame:
    """The latest fetch of every requested URL, all columns as landed; idempotent."""
    return latest_per_key(pages, ["request_url"], [F.col("fetched_at")]).select(*pages.columns)


def _latest_links(pages: DataFrame) -> DataFrame:
    """Per URL its latest fetch without the body: ``request_url, endpoint, page_no, next, ok, records`` and ``fetches``."""
    results = _results(F.col("body"))
    read = pages.select("request_url", "fetched_at", "endpoint", "page_no", "next", results.alias("_r")).select(
        "request_url", F.struct("fetched_at", F.col("_r").isNotNull().alias("ok"), "endpoint", "page_no", "next",
                                F.coalesce(F.size("_r"), F.lit(0)).cast("long").alias("records")).alias("_fetch"))
    return read.groupBy("request_url").agg(F.max("_fetch").alias("_fetch"), F.count("*").alias("fetches")).select(
        "request_url", "_fetch.*", "fetches").drop("fetched_at")


def _follow(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Let every node (``url, to, pages, records, ok, end``) take over the totals of the nodes it leads to.

    In each step a node jumps to where its target has got, so the distance doubles. Returns the
    nodes and how many of them still lead on (``to``): those never end, as they lead into a cycle.
    """
    left = None
    while True:
        nodes = nodes.checkpoint()
        before, left = left, nodes.where("to IS NOT NULL").count()
        if left in (0, before):
            return nodes, left
        n = nodes.select(F.col("url").alias("_at"), *[F.col(c).alias(f"_{c}") for c in nodes.columns[1:]])
        moved = nodes.where("to IS NOT NULL").join(n, F.col("to") == F.col("_at")).select(
            "url", F.col("_to").alias("to"), (F.col("pages") + F.col("_pages")).alias("pages"),
            (F.col("records") + F.col("_records")).alias("records"), (F.col("ok") & F.col("_ok")).alias("ok"),
            F.col("_end").alias("end"))
        nodes = nodes.where("to IS NULL").unionByName(moved)


def _close_cycles(nodes: DataFrame, size: int) -> DataFrame:
    """``size`` nodes that all lead into cycles, with every page of a cycle made an end that holds the cycle's totals."""
    jumps, reach = nodes.select("url", "to", F.least("url", "to").alias("low")), 1
    while reach < size:
        n = jumps.select(F.col("url").alias("_at"), F.col("to").alias("_to"), F.col("low").alias("_low"))
        jumps = jumps.join(n, F.col("to") == F.col("_at")).select(
            "url", F.col("_to").alias("to"), F.least("low", "_low").alias("low")).checkpoint()
        reach *= 2
    # After that many steps every node has arrived on its cycle and has been all the way round it.
    on_cycle = jumps.join(jumps.select(F.col("to").alias("url")).distinct(), "url", "left_semi").select("url", "low")
    totals = nodes.join(on_cycle, "url").groupBy("low").agg(
        F.count("*").alias("_pages"), F.sum("records").alias("_records"), F.bool_and("ok").alias("_ok"))
    ends = on_cycle.join(totals, "low").select(
        "url", F.lit(None).cast("string").alias("to"), F.col("_pages").alias("pages"), F.col("_records").alias("records"),
        F.col("_ok").alias("ok"), F.lit("cycle").alias("end"))
    return nodes.join(on_cycle, "url", "left_anti").unionByName(ends)


def page_chains(pages: DataFrame) -> DataFrame:
    """Follow ``next`` links from every first page and report each chain.

    Columns: ``start_url, endpoint, pages, records, complete, cycle``. A chain
    ends at a NULL ``next``, at a URL not landed, or at a URL it has visited (a
    cycle). The pages reached double with each step, so a chain of a thousand pages
    takes about ten. Bodies are read once; steps hold URLs and totals only.
    """
    shared_root(pages.sparkSession)
    links = _latest_links(pages).checkpoint()
    landed = links.select(F.col("request_url").alias("_landed"))
    end = F.when(F.col("next").isNull(), "end").when(F.col("_landed").isNull(), "missing")
    nodes = links.join(landed, F.col("next") == F.col("_landed"), "left").select(
        F.col("request_url").alias("url"), F.col("_landed").alias("to"), F.lit(1).cast("long").alias("pages"), "records",
        "ok", end.alias("end"))
    reached, endless = _follow(nodes)
    if endless:
        into_cycle = nodes.join(reached.where("to IS NOT NULL").select("url"), "url", "left_semi").checkpoint()
        reached = reached.where("to IS NULL").unionByName(_follow(_close_cycles(into_cycle, endless))[0])
    starts = pages.where("page_no = 1").select(F.col("request_url").alias("url")).distinct()
    chains = starts.join(reached, "url").join(links.select(F.col("request_url").alias("url"), "endpoint"), "url")
    return chains.select(F.col("url").alias("start_url"), "endpoint", "pages", "records",
                         ((F.col("end") == "end") & F.col("ok")).alias("complete"), (F.col("end") == "cycle").alias("cycle"))


def open_requests(pages: DataFrame) -> DataFrame:
    """Requests of a broken extraction that must be sent (again), from the pages landed so far.

    ``reason`` is ``failed`` where the latest fetch of a URL has an unreadable body, and ``unvisited`` for a
    ``next`` that was never fetched. ``fetches`` counts earlier fetches; ``page_no`` is the page's place in its chain.
    """
    links = _latest_links(pages)
    failed = links.where("NOT ok").select("request_url", "endpoint", F.lit("failed").alias("reason"), "fetches", "page_no")
    named = links.where("next IS NOT NULL").groupBy(F.col("next").alias("request_url")).agg(
        F.min(F.struct("endpoint", (F.col("page_no") + 1).alias("page_no"))).alias("_by"))
    unvisited = named.join(links.select("request_url"), "request_url", "left_anti").select(
        "request_url", "_by.endpoint", F.lit("unvisited").alias("reason"), F.lit(0).cast("long").alias("fetches"),
        "_by.page_no")
    return failed.unionByName(unvisited)


#: Fields of a record and their JSON types, per endpoint.
DECLARED_FIELDS = {
    "pollens": {"id": "number", "location": "number", "date": "string", "concentrations": "array"},
    "concentrations": {"id": "number", "pollen": "number", "allergen": "number", "value": "number"},
}


def _json_type(value: Column) -> Column:
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.when(name == "STRING", "string").when(name == "BOOLEAN", "boolean").when(name == "ARRAY", "array").when(
        name == "OBJECT", "object").when(name == "VOID", "null").otherwise("number")


def schema_drift(pages: DataFrame, declared: dict[str, dict[str, str]] = DECLARED_FIELDS) -> DataFrame:
    """Fields of landed records that are new, missing or of another type than declared.

    Columns: ``endpoint, field, problem, found`` (the JSON type found, NULL for a missing
    field), the number of ``records`` concerned and when one was ``first_seen``. A declared
    field that holds null is no problem.
    """
    fields = "map<string,variant>"
    strict = F.transform(F.try_variant_get(F.try_parse_json("body"), "$.results", "array<variant>"),
                         lambda record: F.try_variant_get(record, "$", fields))
    lenient = F.when(_is_object(F.col("body")), F.from_json("body", f"results array<{fields}>")["results"])
    finding = "array<struct<field: string, problem: string, found: string>>"

    def findings(record: Column, types: dict[str, str]) -> Column:
        expected = F.create_map(*[F.lit(x) for pair in types.items() for x in pair])
        row = lambda field, problem, found: F.struct(field.alias("field"), problem.alias("problem"), found.alias("found"))
        missing = F.transform(F.filter(F.map_keys(expected), lambda name: ~F.map_contains_key(record, name)),
                              lambda name: row(name, F.lit("missing"), F.lit(None).cast("string")))
        present = F.transform(F.map_entries(record), lambda e: row(
            e["key"], F.when(F.map_contains_key(expected, e["key"]), "retyped").otherwise("new"), _json_type(e["value"])))
        wrong = F.filter(present, lambda f: (f["problem"] == "new") | (
            (f["found"] != "null") & (f["found"] != F.element_at(expected, f["field"]))))
        return F.concat(missing.cast(finding), wrong.cast(finding))

    records = pages.select("endpoint", "fetched_at", F.explode(F.coalesce(strict, lenient)).alias("_record")).where(
        F.col("_record").isNotNull())
    found = None
    for endpoint, types in declared.items():
        found = F.when(F.col("endpoint") == endpoint, findings(F.col("_record"), types)) if found is None else found.when(
            F.col("endpoint") == endpoint, findings(F.col("_record"), types))
    return records.select("endpoint", "fetched_at", F.inline(found)).groupBy("endpoint", "field", "problem", "found").agg(
        F.count("*").alias("records"), F.min("fetched_at").alias("first_seen"))


def changed_readings(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored reading values that the latest incoming record of the same id contradicts.

    ``incoming`` holds reading records with ``fetched_at``; per id the latest
    fetch wins, ties to the largest value with NULL lowest. NULL differs from
    any number and equals NULL.
    """
    latest = latest_per_key(incoming.select("id", "value", "fetched_at"), ["id"],
                            [F.col("fetched_at"), F.col("value").isNotNull(), F.col("value")])
    stored_values = stored.select("id", F.col("value").alias("stored_value")).distinct()
    joined = latest.join(stored_values, "id", "inner")
    return joined.where(~F.col("stored_value").eqNullSafe(F.col("value"))).select(
        "id", "stored_value", F.col("value").alias("new_value"), "fetched_at")


def wrap_single_record(bodies: DataFrame, schema, body: str = "body") -> DataFrame:
    """Read each body that is a lone JSON object as a one-row dataset with ``schema``.

    The other columns of ``bodies`` are kept; a body that is not an object gives
    no row.
    """
    keep = [c for c in bodies.columns if c != body]
    one = F.when(_is_object(F.col(body)), F.array(F.from_json(F.col(body), schema))).otherwise(F.array())
    return bodies.select(*keep, F.inline(one))
