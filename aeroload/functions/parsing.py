"""Parsing of text sent by the service: dates, coordinates and integer ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeroload.schemas import INT_MAX, INT_MIN

# A four-digit year, a one- or two-digit month and day, optionally followed by
# "T" or a blank and anything else.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ]|$)"

# An optionally signed run of digits with at most one decimal point.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def parse_date(column: Column | str) -> Column:
    """Date text -> DATE; text that is not a real Y-M-D day gives NULL.

    Surrounding blanks are ignored; ``2024-9-5`` and ``2020-05-03T00:00:00`` parse,
    ``2019-02-30``, ``04.05.2022`` and ``n/a`` do not.

    One anchored pattern checks the shape; Spark's date cast, which takes the
    same one- or two-digit fields and ignores a ``T`` or blank suffix, then
    rejects days that do not exist.
    """
    text = F.trim(_col(column))
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_coordinate(column: Column | str) -> Column:
    """Coordinate text -> DECIMAL(9,6), rounded half away from zero.

    Rounding to six places depends only on the seventh decimal, so the text is
    cut after seven decimals before the exact decimal cast. A comma, other
    characters, empty text, NULL and magnitudes of 1000 or more give NULL.
    """
    text = F.trim(_col(column))
    cut = F.regexp_extract(text, r"^([+-]?[0-9]*(\.[0-9]{0,7})?)", 1)
    exact = F.when(text.rlike(NUMBER_PATTERN), cut.try_cast("decimal(38,7)"))
    return F.round(exact, 6).try_cast("decimal(9,6)")


def fits_int(column: Column | str) -> Column:
    """True when a non-NULL integer lies in the 32-bit signed range."""
    c = _col(column)
    return c.between(F.lit(INT_MIN), F.lit(INT_MAX))
