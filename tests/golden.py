"""A small hand-written extract with known answers. Every row here is made up for the tests."""

from aeroload import schemas as S
from aeroload.sources.files import RawTables

ALLERGEN_TYPES = [(1, "ДРВЕЋЕ"), (2, "ТРАВЕ"), (3, "КОРОВИ")]

ALLERGENS = [
    (1, "ACER", "ЈАВОР", 1, 1, "mild", 100, 60),
    (3, "AMBROSIA", "АМБРОЗИЈА", 3, 3, "high", 100, 30),
    (18, "POACEAE", "ТРАВЕ", 2, 2, "moderate", 100, 60),
    (99, "CHENOP/AMAR.", "ПЕПЕЉУГА", 3, None, None, None, None),
]

# Thresholds of allergens 1, 3 and 18: moderate, high, very high.
THRESHOLDS = [(1, 11, 70, 250), (3, 6, 11, 40), (18, 20, 50, 150)]

LOCATIONS = [
    (1, "НОВИ САД", "19.85", "45.25", "кров школе"),
    (2, "КРАЉЕВО", "20.69", "43.72", None),
    (3, "нови сад", "19.80", "45.27", ""),
    (4, "БЕОГРАД-ЗЕЛЕНО БРДО", "20.4612345", "44.79", None),
]

REPORTS = [
    (10, 1, "2024-09-04", [100, 101, 102]),
    (10, 1, "2024-09-04", [100, 101, 102]),
    (11, 2, "2024-09-04", [103, 104]),
    (12, 3, "2024-09-04", [105]),
    (13, 4, "2024-09-04", [106]),
    (14, 2, "2024-09-05", [107]),
    (15, 1, "2024-09-05", []),
]

READINGS = [
    (100, 10, 1, 10),
    (101, 10, 3, 40),
    (101, 10, 3, 40),
    (102, 10, 18, 20),
    (103, 11, 1, 11),
    (104, 11, 99, 70),
    (105, 12, 1, 0),
    (106, 13, 18, None),
    (107, 14, 3, 500),
]


def raw_tables(spark, readings=READINGS, reports=REPORTS, pages=()) -> RawTables:
    return RawTables(
        allergen_types=spark.createDataFrame(ALLERGEN_TYPES, S.RAW_ALLERGEN_TYPES),
        allergens=spark.createDataFrame(ALLERGENS, S.RAW_ALLERGENS),
        thresholds=spark.createDataFrame(THRESHOLDS, S.RAW_THRESHOLDS),
        locations=spark.createDataFrame(LOCATIONS, S.RAW_LOCATIONS),
        reports=spark.createDataFrame(list(reports), S.RAW_REPORTS),
        readings=spark.createDataFrame(list(readings), S.RAW_READINGS),
        pages=spark.createDataFrame(list(pages), S.LANDED_PAGES),
    )
