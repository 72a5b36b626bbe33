"""Integrity checks: join reconciliation, declared keys and types, and data-quality findings.

Every check is a distributed aggregate or join; only one-row summaries reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroload import schemas as S
from aeroload.functions import with_default_thresholds
from aeroload.functions.parsing import fits_int


def join_reconciliation(readings: DataFrame, reports: DataFrame, detail_key: str = "pollen",
                        header_key: str = "id") -> DataFrame:
    """One row: readings_in, rows_out, orphans, fanned_out, passed.

    Each reading is matched with the number of report rows holding its key
    (a partial aggregate of the headers), so one pass counts every kind. A
    reading with no report is an orphan; one with two or more is fanned out.
    ``passed`` needs both to be zero, which is stricter than equal counts.
    """
    per_key = reports.where(F.col(header_key).isNotNull()).groupBy(F.col(header_key).alias("_k")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    keyed = readings.where(F.col(detail_key).isNotNull())
    matched = keyed.join(per_key, keyed[detail_key] == per_key["_k"], "left") \
        .select(F.coalesce(F.col("_n"), F.lit(0)).alias("_n"))
    # Rows without a key match nothing; in the join they would all meet in one task.
    matched = matched.union(readings.where(F.col(detail_key).isNull()).select(F.lit(0).cast("bigint")))
    counts = matched.agg(
        F.count(F.lit(1)).alias("readings_in"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_out"),
        F.count(F.when(F.col("_n") == 0, 1)).alias("orphans"),
        F.count(F.when(F.col("_n") >= 2, 1)).alias("fanned_out"),
    )
    return counts.withColumn("passed", (F.col("orphans") == 0) & (F.col("fanned_out") == 0))


def primary_key_violations(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = S.PRIMARY_KEYS) -> DataFrame:
    """One row per table and key held by two or more rows, and per table with NULL keys (key_value NULL)."""
    out = None
    for name, df in tables.items():
        key = keys[name]
        counted = df.groupBy(F.col(key).cast("bigint").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
        bad = counted.where(F.col("key_value").isNull() | (F.col("rows") >= 2)) \
            .select(F.lit(name).alias("table_name"), "key_value", "rows")
        out = bad if out is None else out.unionByName(bad)
    return out


def foreign_key_violations(tables: Mapping[str, DataFrame], foreign_keys=S.FOREIGN_KEYS) -> DataFrame:
    """One row per foreign key and child value with no parent row; NULL children pass.

    Each child table is scanned once: its rows are counted per combination of
    all its foreign-key columns (a partial aggregate), and every key is checked
    against that small table, so the anti joins see one row per value.
    """
    out = None
    children: dict[str, list] = {}
    for child, fk, parent, pk in foreign_keys:
        if child in tables and parent in tables:
            children.setdefault(child, []).append((fk, parent, pk))
    for child, keys in children.items():
        cols = sorted({fk for fk, _, _ in keys})
        combos = tables[child].groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
        for fk, parent, pk in keys:
            counted = combos.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_v")) \
                .agg(F.sum("_rows").alias("rows"))
            parents = tables[parent].select(F.col(pk).alias("_p")).distinct()
            orphans = counted.join(parents, counted["_v"] == parents["_p"], "left_anti").select(
                F.lit(f"{child}.{fk}").alias("fk"), F.col("_v").cast("bigint").alias("key_value"),
                F.col("rows").cast("bigint").alias("rows"))
            out = orphans if out is None else out.unionByName(orphans)
    return out


def conform_violations(checked: Mapping[str, DataFrame]) -> DataFrame:
    """Values that do not fit the warehouse's declared columns.

    ``checked`` maps each table to its rows before the write, holding the raw
    integers under ``<column>`` and, where a column is parsed, the raw text
    under ``<column>_text`` next to the parsed value. Problems: ``too_long``
    (declared length exceeded, counted in characters), ``out_of_range`` (outside
    32-bit) and ``unparseable`` (non-NULL text that parses to NULL). Each table
    is scanned once: every row yields the array of its problems, which is
    exploded; each (table, id, column, problem) appears once.
    """
    out = None
    for table, df in checked.items():
        problems = []
        for (t, column), limit in S.MAX_LENGTHS.items():
            if t == table and column in df.columns:
                problems.append((column, "too_long", F.char_length(column) > limit))
        for column in S.INT_COLUMNS[table]:
            if column in df.columns:
                problems.append((column, "out_of_range", F.col(column).isNotNull() & ~fits_int(column)))
        for column in df.columns:
            if column.endswith("_text"):
                parsed = column[: -len("_text")]
                problems.append((parsed, "unparseable", F.col(column).isNotNull() & F.col(parsed).isNull()))
        found = F.array_compact(F.array(*[
            F.when(cond, F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("problem")))
            for c, p, cond in problems]))
        part = df.select(F.col(S.PRIMARY_KEYS[table]).cast("bigint").alias("id"), F.explode(found).alias("_v")) \
            .select(F.lit(table).alias("table_name"), "id", "_v.column_name", "_v.problem")
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def threshold_sanity(thresholds: DataFrame, allergens: DataFrame) -> DataFrame:
    """Threshold rows that miss a bound, do not increase (after fallbacks) or name no allergen."""
    bounds = ["moderate_threshold", "high_threshold", "very_high_threshold"]
    missing = thresholds.where(F.greatest(*[F.col(b).isNull() for b in bounds])) \
        .select("allergen_id", F.lit("missing_bound").alias("problem"))
    filled = with_default_thresholds(thresholds)
    not_increasing = filled.where(~((F.col("moderate_threshold") < F.col("high_threshold"))
                                    & (F.col("high_threshold") < F.col("very_high_threshold")))) \
        .select("allergen_id", F.lit("not_increasing").alias("problem"))
    known = allergens.select(F.col("id").alias("_a")).where(F.col("_a").isNotNull()).distinct()
    unknown = thresholds.join(known, thresholds["allergen_id"] == known["_a"], "left_anti") \
        .select("allergen_id", F.lit("no_allergen").alias("problem"))
    return missing.unionByName(not_increasing).unionByName(unknown)


def quarantine_readings(readings: DataFrame, reports: DataFrame, allergens: DataFrame) -> DataFrame:
    """Raw readings that break keys or types, one row per reading and reason.

    Reasons: ``repeated_row`` (second and later copies of an identical row),
    ``id_conflict`` (the id also appears with other values; every such row),
    ``id_too_large`` (outside 32-bit), ``orphan_report`` (no report has the
    pollen id) and ``unknown_allergen`` (no allergen has the id). Copies are
    counted per distinct row and id rather than windowed, so a hot id or row
    never gathers in one task.
    """
    cols = readings.columns
    per_row = readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    variants = per_row.groupBy(F.col("id").alias("_vid")).agg(F.count(F.lit(1)).alias("_variants"))
    report_ids = reports.select(F.col("id").alias("_rid")).where(F.col("_rid").isNotNull()).distinct()
    allergen_ids = allergens.select(F.col("id").alias("_aid")).where(F.col("_aid").isNotNull()).distinct()
    flagged = (per_row
               .join(variants, per_row["id"].eqNullSafe(variants["_vid"]), "left")
               .join(report_ids, per_row["pollen"] == report_ids["_rid"], "left")
               .join(allergen_ids, per_row["allergen"] == allergen_ids["_aid"], "left"))
    # Each reason with the number of output rows it gives: one per copy of the
    # row, except repeated_row, which marks the second and later copies.
    def reason(name, condition, times):
        return F.when(condition, F.struct(F.lit(name).alias("reason"), times.cast("int").alias("times")))

    copies = F.col("_copies")
    reasons = F.array_compact(F.array(
        reason("repeated_row", copies >= 2, copies - 1),
        reason("id_conflict", F.col("_variants") >= 2, copies),
        reason("id_too_large", F.col("id").isNotNull() & ~fits_int("id"), copies),
        reason("orphan_report", F.col("pollen").isNotNull() & F.col("_rid").isNull(), copies),
        reason("unknown_allergen", F.col("allergen").isNotNull() & F.col("_aid").isNull(), copies),
    ))
    per_reason = flagged.select(*cols, F.explode(reasons).alias("_r"))
    return per_reason.select(*cols, F.explode(F.array_repeat(F.col("_r.reason"), F.col("_r.times"))).alias("reason"))


def reading_list_mismatch(reports: DataFrame, readings: DataFrame) -> DataFrame:
    """Per report id, reading ids listed but not found, or found but not listed."""
    listed = reports.where(F.col("id").isNotNull()).select(
        F.col("id").alias("report_id"), F.explode("concentrations").alias("reading_id")) \
        .where(F.col("reading_id").isNotNull()).distinct()
    report_ids = reports.select(F.col("id").alias("_rid")).where(F.col("_rid").isNotNull()).distinct()
    found = readings.where(F.col("pollen").isNotNull() & F.col("id").isNotNull()) \
        .select(F.col("pollen").alias("report_id"), F.col("id").alias("reading_id")).distinct()
    found = found.join(report_ids, found["report_id"] == report_ids["_rid"], "left_semi")
    both = listed.withColumn("_l", F.lit(True)).join(found.withColumn("_f", F.lit(True)),
                                                   ["report_id", "reading_id"], "full_outer")
    return both.where(F.col("_l").isNull() | F.col("_f").isNull()).select(
        "report_id", "reading_id",
        F.when(F.col("_f").isNull(), F.lit("listed_not_found")).otherwise(F.lit("found_not_listed")).alias("kind"))


def empty_reports(reports: DataFrame, readings: DataFrame) -> DataFrame:
    """Distinct report rows that no reading points to, with the length of their reading list."""
    pointed = readings.select(F.col("pollen").alias("_p")).where(F.col("_p").isNotNull()).distinct()
    distinct_reports = reports.dropDuplicates()
    return distinct_reports.join(pointed, distinct_reports["id"] == pointed["_p"], "left_anti").select(
        "id", "location", "date", F.size("concentrations").alias("_n"), "concentrations") \
        .select("id", "location", "date",
                F.when(F.col("concentrations").isNull(), F.lit(None).cast("int"))
                .otherwise(F.col("_n")).cast("int").alias("listed"))


def duplicate_station_days(reports: DataFrame, parsed_date: str = "date") -> DataFrame:
    """Station-days held by two or more distinct report ids, with those ids ascending.

    ``reports`` must already carry the parsed date in ``parsed_date``.
    """
    days = reports.where(F.col(parsed_date).isNotNull() & F.col("location").isNotNull()
                         & F.col("id").isNotNull()) \
        .select(F.col(parsed_date).alias("date"), "location", "id").distinct()
    grouped = days.groupBy("date", "location").agg(F.sort_array(F.collect_list("id")).alias("report_ids"))
    return grouped.where(F.size("report_ids") >= 2)


def station_name_collisions(locations: DataFrame) -> DataFrame:
    """Non-NULL names held by two or more distinct station ids."""
    pairs = locations.where(F.col("name").isNotNull() & F.col("id").isNotNull()).select("name", "id").distinct()
    grouped = pairs.groupBy("name").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return grouped.where(F.size("ids") >= 2).select("name", "ids", F.size("ids").cast("int").alias("stations"))


def missing_threshold_allergens(measurements: DataFrame, allergens: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Allergens with measurements but no threshold row, with their measurement count."""
    counts = measurements.where(F.col("allergen_id").isNotNull()) \
        .groupBy(F.col("allergen_id")).agg(F.count(F.lit(1)).alias("measurements"))
    names = allergens.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("allergen_id")) \
        .agg(F.min("name").alias("name"))
    with_threshold = thresholds.select("allergen_id").where(F.col("allergen_id").isNotNull()).distinct()
    return (counts.join(names, "allergen_id", "inner")
            .join(with_threshold, "allergen_id", "left_anti")
            .select(F.col("allergen_id").cast("int").alias("allergen_id"), "name", "measurements"))
