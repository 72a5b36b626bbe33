"""Configurable transform-and-load, and the specifications of the five warehouse loads.

A load runs, in this order: rename -> parse and cast -> transliterate -> title
case -> drop -> set aside rows that do not fit the table -> skip stored keys (when
asked) -> remove repeated rows -> write. Later steps see the renamed columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroload import schemas as S
from aeroload.functions import parse_coordinate, parse_date, title_case, transliterate
from aeroload.functions.parsing import fits_int
from aeroload.operators.columns import cast_columns, drop_columns, rename_columns
from aeroload.operators.rows import distinct_rows, insert_new_only, preview_rows, spread_by, tasks_for
from aeroload.sources.files import read_json, read_parquet
from aeroload.sources.store import WarehouseStore, Written, period

Parser = Callable[[Column], Column]


@dataclass(frozen=True)
class LoadSpec:
    """How raw records become rows of one warehouse table.

    ``mode`` is ``append``, ``insert_new`` (skip rows whose ``keys`` are stored)
    or ``overwrite``. ``int_checked`` names columns whose raw values must fit a
    32-bit integer; rows that do not are set aside instead of loaded, and with
    ``length_checked`` so are those whose text exceeds the table's declared
    lengths. ``table_schema`` declares a table outside the built-in warehouse.
    ``id_lookup`` finds stored ids in the table's id index, which only tables with
    a date have, instead of reading the whole table.
    """

    table: str
    rename: Mapping[str, str] = field(default_factory=dict)
    types: Mapping[str, str] = field(default_factory=dict)
    parsers: Mapping[str, Parser] = field(default_factory=dict)
    transliterate: tuple[str, ...] = ()
    title_case: tuple[str, ...] = ()
    drop: tuple[str, ...] = ()
    mode: str = "insert_new"
    keys: tuple[str, ...] = ("id",)
    int_checked: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    id_lookup: bool = False
    length_checked: bool = False
    table_schema: T.StructType | None = None

    def schema(self) -> T.StructType:
        return self.table_schema or S.WAREHOUSE[self.table]

    @classmethod
    def from_options(cls, table: str, rename=None, types=None, parsers=None, transliterate=(), title_case=(),
                     drop=(), mode: str = "insert_new", keys=("id",), schema: T.StructType | None = None,
                     length_checked: bool = False) -> LoadSpec:
        """A specification from plain options, as a scheduler passes them.

        ``parsers`` names a parser per column: ``date`` or ``coordinate``. Integer
        columns of a built-in table are range-checked. Any other table needs its
        ``schema``.
        """
        named = {"date": parse_date, "coordinate": parse_coordinate}
        if mode not in ("append", "insert_new", "overwrite"):
            raise ValueError(f"unknown load mode {mode!r}")
        if schema is None and table not in S.WAREHOUSE:
            raise ValueError(f"table {table!r} is not built in, so it needs a schema")
        return cls(table=table, rename=dict(rename or {}), types=dict(types or {}),
                   parsers={c: named[p] for c, p in (parsers or {}).items()},
                   transliterate=tuple(transliterate), title_case=tuple(title_case), drop=tuple(drop),
                   mode=mode, keys=tuple(keys),
                   table_schema=schema, length_checked=length_checked,
                   int_checked=tuple(f.name for f in (schema or S.WAREHOUSE[table]).fields
                                     if f.dataType == T.IntegerType()))


ALLERGEN_TYPES_LOAD = LoadSpec(
    table="allergen_types",
    rename={"name": "localized_name"},
    types={"id": "int"},
    transliterate=("localized_name",),
    title_case=("localized_name",),
    int_checked=("id",),
)

ALLERGENS_LOAD = LoadSpec(
    table="allergens",
    rename={"type": "type_id"},
    types={"id": "int", "type_id": "int", "allergenicity": "int"},
    transliterate=("localized_name",),
    title_case=("name", "localized_name"),
    drop=("margine_top", "margine_bottom", "allergenicity_display"),
    int_checked=("id", "type_id", "allergenicity"),
)

THRESHOLDS_LOAD = LoadSpec(
    table="allergen_thresholds",
    types={"allergen_id": "int", "moderate_threshold": "int", "high_threshold": "int",
           "very_high_threshold": "int"},
    mode="overwrite",
    keys=("allergen_id",),
    int_checked=("allergen_id", "moderate_threshold", "high_threshold", "very_high_threshold"),
)

LOCATIONS_LOAD = LoadSpec(
    table="locations",
    types={"id": "int"},
    parsers={"longitude": parse_coordinate, "latitude": parse_coordinate},
    transliterate=("name",),
    title_case=("name",),
    int_checked=("id",),
    length_checked=True,
)

# The fact id stays 64-bit, so it is not range-checked here.
MEASUREMENTS_LOAD = LoadSpec(
    table="measurements",
    rename={"value": "concentration", "allergen": "allergen_id", "location": "location_id"},
    types={"concentration": "int", "location_id": "int", "allergen_id": "int"},
    parsers={"date": parse_date},
    drop=("pollen", "concentrations"),
    mode="insert_new",
    int_checked=("concentration", "location_id", "allergen_id"),
    cluster_by=("date",),
    id_lookup=True,
)

SPECS = {spec.table: spec for spec in
         (ALLERGEN_TYPES_LOAD, ALLERGENS_LOAD, THRESHOLDS_LOAD, LOCATIONS_LOAD, MEASUREMENTS_LOAD)}


def _int_ok(spec: LoadSpec, df: DataFrame) -> Column:
    ok = F.lit(True)
    for c in spec.int_checked:
        if c in df.columns:
            ok = ok & (F.col(c).isNull() | fits_int(c))
    return ok


def _length_ok(spec: LoadSpec, df: DataFrame) -> Column:
    ok = F.lit(True)
    for (table, c), limit in S.MAX_LENGTHS.items():
        if spec.length_checked and table == spec.table and c in df.columns:
            ok = ok & (F.col(c).isNull() | (F.char_length(c) <= limit))
    return ok


def transform(raw: DataFrame, spec: LoadSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename, parse, transliterate, title-case and drop: the rows as they would be loaded, with the columns in ``keep``.

    Range checks run on the raw integers, before the narrowing cast; the
    ``_fits`` column marks rows whose integers fit their declared types.
    """
    df = rename_columns(raw, spec.rename)
    df = df.withColumn("_fits", _int_ok(spec, df))
    if spec.parsers:
        df = df.withColumns({c: fn(F.col(c)) for c, fn in spec.parsers.items()})
    df = cast_columns(df, spec.types)
    if spec.transliterate:
        df = df.withColumns({c: transliterate(c) for c in spec.transliterate})
    if spec.title_case:
        df = df.withColumns({c: title_case(c) for c in spec.title_case})
    df = drop_columns(df, spec.drop)
    missing = [f for f in spec.schema().fields if f.name not in df.columns]
    if missing:
        df = df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})
    return df.select(*spec.schema().fieldNames(), "_fits", *keep)


def fitting_rows(transformed: DataFrame, spec: LoadSpec) -> DataFrame:
    """Rows that fit the table's declared types and lengths."""
    return transformed.where(F.col("_fits") & _length_ok(spec, transformed)).drop("_fits")


def set_aside_rows(raw: DataFrame, spec: LoadSpec) -> DataFrame:
    """Raw rows that do not fit the table and are kept out of it, unchanged."""
    transformed = transform(raw.withColumn("_raw", F.struct("*")), spec, keep=("_raw",))
    return transformed.where(~(F.col("_fits") & _length_ok(spec, transformed))).select("_raw.*")


def rows_to_load(raw: DataFrame, spec: LoadSpec, stored: DataFrame | None = None, rows: int = 0) -> DataFrame:
    """The distinct rows a load adds: transformed, fitting, and (for ``insert_new``) with unstored keys.

    ``rows`` says about how many there are, if they can be many.
    """
    df = fitting_rows(transform(raw, spec), spec)
    if spec.mode == "insert_new" and stored is not None:
        df = insert_new_only(df, stored, spec.keys)
    return distinct_rows(spread_by(df, spec.keys[0], rows))


def write_new_rows(raw: DataFrame, spec: LoadSpec, store: WarehouseStore, load_id: str) -> Written:
    """Write the rows a load adds to ``store``, without publishing them.

    For ``insert_new`` the stored table is read without the load's own rows, so a
    rerun of ``load_id`` after a stop computes exactly the same rows. Many rows are spread over tasks
    by date and id: that brings repeated rows together and each month's too, with one shuffle for both.
    """
    candidates = fitting_rows(transform(raw, spec), spec)
    rows = raw.count() if spec.id_lookup else 0
    others = any(part.load_id != load_id for part in store.version(spec.table).parts)
    if spec.mode == "insert_new" and others:
        if spec.id_lookup:
            stored = store.find_ids(spec.table, candidates, without_load=load_id)
        else:
            stored = store.read(spec.table, without_load=load_id)
        candidates = insert_new_only(spread_by(candidates, spec.keys[0], rows), stored, spec.keys)
    tasks = tasks_for(candidates, rows)
    if not tasks:
        return store.write(spec.table, distinct_rows(candidates), load_id, spec.cluster_by)
    distinct = distinct_rows(candidates.repartitionByRange(tasks, "date", *spec.keys))
    return store.write(spec.table, distinct.sortWithinPartitions(period("date"), *spec.cluster_by), load_id)


def preview(raw: DataFrame, spec: LoadSpec, n: int = 20) -> DataFrame:
    """First ``n`` transformed rows, before key filtering and de-duplication, ordered by all columns."""
    df = transform(raw, spec).drop("_fits")
    return preview_rows(df, spec.schema().fieldNames(), n)


def transform_and_load(raw: DataFrame, spec: LoadSpec, store: WarehouseStore, load_id: str) -> DataFrame:
    """Run one load into ``store`` and return the rows it added.

    ``insert_new`` filters against the table without this load's own rows, so a
    rerun of ``load_id`` after a stop rewrites exactly the same rows. Rows that do not fit are set aside.
    """
    store.declare(spec.table, spec.schema())
    store.set_aside(spec.table, set_aside_rows(raw, spec), load_id)
    written = write_new_rows(raw, spec, store, load_id)
    store.publish(written, whole=spec.mode == "overwrite")
    return store.rows_of_load(spec.table, load_id)


def load_path(spark, path: str, spec: LoadSpec, store: WarehouseStore, load_id: str, input_format: str = "json",
              schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read a landed extract (JSON Lines or arrays, or Parquet) and run one load; returns the rows added."""
    if input_format == "parquet":
        raw = read_parquet(spark, path, schema)
    elif input_format == "json":
        raw = read_json(spark, path, schema, multi_line)
    else:
        raise ValueError(f"unknown input format {input_format!r}")
    return transform_and_load(raw, spec, store, load_id)
