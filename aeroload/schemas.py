"""Raw and warehouse schemas, keys and declared limits.

Raw schemas describe records as the monitoring service sends them. Warehouse
schemas describe the five loaded tables: allergen groups, allergens, their
thresholds, stations (``locations``) and the ``measurements`` fact table.
"""

from __future__ import annotations

from pyspark.sql import types as T

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

RAW_ALLERGEN_TYPES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

RAW_ALLERGENS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("localized_name", T.StringType()),
    T.StructField("type", T.LongType()),
    T.StructField("allergenicity", T.LongType()),
    T.StructField("allergenicity_display", T.StringType()),
    T.StructField("margine_top", T.LongType()),
    T.StructField("margine_bottom", T.LongType()),
])

RAW_THRESHOLDS = T.StructType([
    T.StructField("allergen_id", T.LongType()),
    T.StructField("moderate_threshold", T.LongType()),
    T.StructField("high_threshold", T.LongType()),
    T.StructField("very_high_threshold", T.LongType()),
])

RAW_LOCATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("description", T.StringType()),
])

RAW_REPORTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("location", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("concentrations", T.ArrayType(T.LongType())),
])

RAW_READINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("pollen", T.LongType()),
    T.StructField("allergen", T.LongType()),
    T.StructField("value", T.LongType()),
])

LANDED_PAGES = T.StructType([
    T.StructField("endpoint", T.StringType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("next", T.StringType()),
    T.StructField("body", T.StringType()),
])

ALLERGEN_TYPES = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("localized_name", T.StringType()),
    T.StructField("name", T.StringType()),
])

ALLERGENS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("localized_name", T.StringType()),
    T.StructField("type_id", T.IntegerType()),
    T.StructField("allergenicity", T.IntegerType()),
])

ALLERGEN_THRESHOLDS = T.StructType([
    T.StructField("allergen_id", T.IntegerType()),
    T.StructField("moderate_threshold", T.IntegerType()),
    T.StructField("high_threshold", T.IntegerType()),
    T.StructField("very_high_threshold", T.IntegerType()),
])

LOCATIONS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("longitude", T.DecimalType(9, 6)),
    T.StructField("latitude", T.DecimalType(9, 6)),
    T.StructField("description", T.StringType()),
])

# Source reading ids exceed 32 bits, so the fact table keeps a 64-bit id.
MEASUREMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("concentration", T.IntegerType()),
    T.StructField("location_id", T.IntegerType()),
    T.StructField("allergen_id", T.IntegerType()),
])

WAREHOUSE = {
    "allergen_types": ALLERGEN_TYPES,
    "allergens": ALLERGENS,
    "allergen_thresholds": ALLERGEN_THRESHOLDS,
    "locations": LOCATIONS,
    "measurements": MEASUREMENTS,
}

# Load order: parents before children.
LOAD_ORDER = ("allergen_types", "allergens", "allergen_thresholds", "locations", "measurements")

PRIMARY_KEYS = {
    "allergen_types": "id",
    "allergens": "id",
    "allergen_thresholds": "allergen_id",
    "locations": "id",
    "measurements": "id",
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("allergens", "type_id", "allergen_types", "id"),
    ("allergen_thresholds", "allergen_id", "allergens", "id"),
    ("measurements", "location_id", "locations", "id"),
    ("measurements", "allergen_id", "allergens", "id"),
)

# Declared text lengths of the warehouse columns.
MAX_LENGTHS = {
    ("allergen_types", "localized_name"): 50,
    ("allergen_types", "name"): 50,
    ("allergens", "name"): 50,
    ("allergens", "localized_name"): 50,
    ("locations", "name"): 50,
    ("locations", "description"): 100,
}

# Columns the warehouse declares as 32-bit integers, including the fact id,
# which is stored wider but still checked against the declared range.
INT_COLUMNS = {
    "allergen_types": ("id",),
    "allergens": ("id", "type_id", "allergenicity"),
    "allergen_thresholds": ("allergen_id", "moderate_threshold", "high_threshold", "very_high_threshold"),
    "locations": ("id",),
    "measurements": ("id", "concentration", "location_id", "allergen_id"),
}
