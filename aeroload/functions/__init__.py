"""Column -> Column functions, all built from Spark's own expressions."""
from aeroload.functions.parsing import fits_int, parse_coordinate, parse_date
from aeroload.functions.text import title_case, transliterate
from aeroload.functions.time import day_in_zone, utc_day

__all__ = [
    "day_in_zone",
    "fits_int",
    "parse_coordinate",
    "parse_date",
    "title_case",
    "transliterate",
    "utc_day",
]
