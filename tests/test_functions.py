import datetime as dt
from decimal import Decimal

import pytest

from aeroload.functions import (
    day_in_zone,
    parse_coordinate,
    parse_date,
    title_case,
    transliterate,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


TEXT_CASES = [
    ("КРАЉЕВО", "KRALjEVO", "Kraljevo"),
    ("ВРАЊЕ", "VRANjE", "Vranje"),
    ("ЏЕП", "DžEP", "Džep"),
    ("ЧАЧАК", "ČAČAK", "Čačak"),
    ("ђурђевак", "đurđevak", "Đurđevak"),
    ("БЕОГРАД (НОВИ)", "BEOGRAD (NOVI)", "Beograd (novi)"),
    ("Ниш 2 east", "Niš 2 east", "Niš 2 East"),
    ("КРАЉЕВО-ИСТОК", "KRALjEVO-ISTOK", "Kraljevo-istok"),
    ("  два  размака ", "  dva  razmaka ", "  Dva  Razmaka "),
    (None, None, None),
]


def test_transliterate_and_title_case(spark):
    df = one_column(spark, [c[0] for c in TEXT_CASES])
    rows = df.select("x", transliterate("x").alias("latin")).select(
        "x", "latin", title_case("latin").alias("titled")).collect()
    got = {r.x: (r.latin, r.titled) for r in rows}
    for src, latin, titled in TEXT_CASES:
        assert got[src] == (latin, titled)


def test_transliteration_is_idempotent_and_stays_in_codegen(spark):
    df = one_column(spark, ["ЉУБИЧАСТА Џ", "abc"]).select(transliterate("x").alias("a"))
    again = df.select(transliterate("a").alias("b"), "a").collect()
    assert all(r.a == r.b for r in again)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


@pytest.mark.parametrize("text,expected", [
    ("2024-9-5", dt.date(2024, 9, 5)),
    ("2020-05-03T00:00:00", dt.date(2020, 5, 3)),
    (" 2021-02-22", dt.date(2021, 2, 22)),
    ("2024-02-29 10:00", dt.date(2024, 2, 29)),
    ("2019-02-30", None),
    ("2021-13-01", None),
    ("04.05.2022", None),
    ("n/a", None),
    ("2020", None),
    ("2020-5-3T", dt.date(2020, 5, 3)),
    ("2020-05-03Tnoon", dt.date(2020, 5, 3)),
    ("2021-02-29", None),
    ("2020-00-10", None),
    ("2020-01-00", None),
    ("2020-1-1x", None),
    ("2020-01-011", None),
    ("20200-01-01", None),
    ("+2020-01-01", None),
    ("2020-05-03\t", None),
    ("", None),
    (None, None),
])
def test_parse_date(spark, text, expected):
    assert one_column(spark, [text]).select(parse_date("x").alias("d")).first().d == expected


@pytest.mark.parametrize("text,expected", [
    ("20.4612345", Decimal("20.461235")),
    ("-20.4612345", Decimal("-20.461235")),
    (" 22.113863 ", Decimal("22.113863")),
    ("19.8", Decimal("19.800000")),
    ("999.9999994", Decimal("999.999999")),
    ("999.9999995", None),
    ("20,5", None),
    ("1000", None),
    ("", None),
    ("12a", None),
    ("1.2.3", None),
    (None, None),
])
def test_parse_coordinate(spark, text, expected):
    assert one_column(spark, [text]).select(parse_coordinate("x").alias("c")).first().c == expected


def test_day_in_zone_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2027, 1, 4, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(day_in_zone("t", "UTC").alias("u"), day_in_zone("t", "Europe/Belgrade").alias("b")).first()
            assert (row.u, row.b) == (dt.date(2027, 1, 4), dt.date(2027, 1, 5))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
