"""The warehouse store: Parquet tables whose loads appear all at once and can be run again.

A write puts its files into a folder of its own, divided by month where the table has
a date. They count only once the table's next manifest is published, a small file that
lists the parts of that version. So a stopped load changes nothing, readers never see half a
load, a rerun replaces the load's own rows, and a read opens one manifest however many
loads there were. Earlier versions stay readable until they expire.

Beside the rows of a table with a ``date``, each write keeps an index of its ids, divided by ranges
of ids. A lookup of some ids opens only their ranges, and finds the months that hold them.

The store assumes one writer per table at a time; of two that publish the same version,
the second fails.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import time
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroload import schemas as S
from aeroload.operators.rows import ROWS_PER_TASK, spread_by, tasks_for
from aeroload.sources.folders import Folders

LOAD_COLUMN = "load_id"
AUDIT = T.StructType().add("table_name", "string").add("check_name", "string").add("value", "long")
SET_ASIDE = T.StructType().add("record", "string")
ID_INDEX = "id long, load_id string, folder string, period string"
NO_PERIOD = "none"
#: Ids per range of the id index.
ID_RANGE = 2 ** 22
#: Size that tidied files aim at.
FILE_BYTES = 256 * 2 ** 20


@dataclass(frozen=True)
class Part:
    """One of the ``months`` of a write. ``load_id`` is None where it holds rows of several loads."""

    folder: str
    period: str
    load_id: str | None
    months: int


@dataclass(frozen=True)
class Version:
    """A published version of a table: its parts, the id ranges of each folder, and notes of its writer."""

    number: int = 0
    published: float = 0.0
    parts: tuple[Part, ...] = ()
    id_ranges: Mapping[str, list[int]] = field(default_factory=dict)
    notes: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Written:
    """Files written for a table but not published yet, and their rows."""

    table: str
    load_id: str | None
    parts: tuple[Part, ...]
    id_ranges: Mapping[str, list[int]]
    rows: DataFrame


def period(date: Column | str) -> Column:
    """The month under which a fact's files are kept."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(NO_PERIOD))


def by_month(rows: DataFrame, count: int) -> DataFrame:
    """Dated rows with each month's together, for a write; adaptive execution has a busy month written by several tasks.

    ``count`` says about how many rows there are. If they are many the number of tasks follows it, because
    narrow rows compress so well that a task of usual size would have to sort many millions.
    """
    tasks = tasks_for(rows, count)
    spread = rows.repartitionByRange(tasks, "date", "id") if tasks else rows.withColumn("_month", period("date")).hint(
        "rebalance", "_month").drop("_month")
    return spread.sortWithinPartitions(period("date"), "date")


class WarehouseStore:
    """Tables under one root folder, each with a declared schema that is stored with them."""

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, T.StructType] = S.WAREHOUSE,
                 id_range: int = ID_RANGE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas)
        self.id_range = id_range
        self.folders = Folders(spark)
        self._made: set[str] = set()

    # Tables and versions ------------------------------------------------------

    def declare(self, table: str, schema: T.StructType) -> None:
        """Add a table, or check that it was declared with the same columns. Other stores on this root then know it."""
        path = f"{self.root}/_tables/{table}.json"
        known = self.schemas.get(table)
        if known is None and self.folders.exists(path):
            known = T.StructType.fromJson(json.loads(self.folders.read_text(path)))
        if known is None:
            self.folders.write_text(path, schema.json())
        elif [(f.name, f.dataType) for f in known] != [(f.name, f.dataType) for f in schema]:
            raise ValueError(f"table {table} has other columns")
        self.schemas[table] = schema

    def schema(self, table: str) -> T.StructType:
        """The declared schema of a built-in or stored table."""
        if table not in self.schemas:
            path = f"{self.root}/_tables/{table}.json"
            if not self.folders.exists(path):
                raise KeyError(f"table {table} is not declared")
            self.schemas[table] = T.StructType.fromJson(json.loads(self.folders.read_text(path)))
        return self.schemas[table]

    def _stored_schema(self, table: str) -> T.StructType:
        return T.StructType(self.schema(table).fields + [T.StructField(LOAD_COLUMN, T.StringType())])

    def versions(self, table: str) -> list[int]:
        """Numbers of the versions that can be read, oldest first."""
        return [int(name[:-5]) for name in self.folders.names(f"{self.root}/_versions/{table}") if name.endswith(".json")
                and name[:-5].isdigit()]

    def _manifest(self, table: str, number: int) -> str:
        return f"{self.root}/_versions/{table}/{number:010d}.json"

    def version(self, table: str, number: int | None = None) -> Version:
        """The latest or a given version; number 0, without parts, if the table was never written."""
        if number is None:
            number = max(self.versions(table), default=0)
        if number == 0:
            return Version()
        found = json.loads(self.folders.read_text(self._manifest(table, number)))
        return Version(number, found["published"], tuple(Part(*part) for part in found["parts"]),
                       found["id_ranges"], found["notes"])

    # Reading ------------------------------------------------------------------

    def _read_parts(self, table: str, parts: Iterable[Part]) -> DataFrame:
        by_folder: dict[str, list[Part]] = {}
        for part in parts:
            by_folder.setdefault(part.folder, []).append(part)
        paths = []
        for folder, found in by_folder.items():  # a write of which every month is read is one path
            path = f"{self.root}/{table}/{folder}"
            paths += [path] if len(found) == found[0].months else [f"{path}/period={part.period}" for part in found]
        schema = self._stored_schema(table)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)

    def read_with_load(self, table: str, without_load: str | None = None, first: dt.date | None = None,
                       last: dt.date | None = None, version: int | None = None) -> DataFrame:
        """Published rows with their ``load_id``; empty when the table does not exist yet.

        Rows can be limited to other loads or to the months from ``first`` to ``last``; files of other months are
        not opened.
        """
        parts = self.version(table, version).parts
        if first is not None or last is not None:
            low, high = f"{first or dt.date.min:%Y-%m}", f"{last or dt.date.max:%Y-%m}"
            parts = [part for part in parts if low <= part.period <= high and part.period != NO_PERIOD]
        if without_load is None:
            return self._read_parts(table, parts)
        rows = self._read_parts(table, [part for part in parts if part.load_id != without_load])
        mixed = any(part.load_id is None for part in parts)
        return rows.where(F.col(LOAD_COLUMN) != without_load) if mixed else rows

    def read(self, table: str, without_load: str | None = None, first: dt.date | None = None,
             last: dt.date | None = None, version: int | None = None) -> DataFrame:
        """The rows of a table (declared columns), latest or of an earlier version, within all or some months."""
        return self.read_with_load(table, without_load, first, last, version).select(*self.schema(table).fieldNames())

    def rows_of_load(self, table: str, load_id: str) -> DataFrame:
        """The rows one load added."""
        parts = [part for part in self.version(table).parts if part.load_id in (load_id, None)]
        rows = self._read_parts(table, parts)
        if any(part.load_id is None for part in parts):
            rows = rows.where(F.col(LOAD_COLUMN) == load_id)
        return rows.select(*self.schema(table).fieldNames())

    def _id_range(self) -> Column:
        return F.coalesce(F.expr(f"id div {self.id_range}"), F.lit(-1)).cast("long")

    def find_ids(self, table: str, ids: DataFrame, without_load: str | None = None,
                 version: int | None = None) -> DataFrame:
        """Where ids near the given ones are stored: (``id``, ``load_id``, ``folder``, ``period``).

        Only the index ranges of ``ids`` (a column ``id``) are read. The driver holds the numbers of
        these ranges, never ids. Ids compress so well that many millions of them look small enough to
        broadcast, so joins with them are asked to sort and merge, in tasks whose number follows that of the ids.
        """
        found, rows = self._stored_ids(table, ids, without_load, version)
        return spread_by(found, "id", rows).hint("merge")

    def _stored_ids(self, table: str, ids: DataFrame, without_load: str | None = None,
                    version: int | None = None) -> tuple[DataFrame, int]:
        """The index rows near the given ids, and about how many there are."""
        at = self.version(table, version)
        wanted = {row[0] for row in ids.select(self._id_range()).distinct().collect()} if at.parts else set()
        paths = [f"{self.root}/_ids/{table}/{folder}/id_range={n}" for folder, ranges in at.id_ranges.items()
                 for n in ranges if n in wanted]
        if not paths:
            return self.spark.createDataFrame([], ID_INDEX), 0
        stored = self.spark.read.schema(ID_INDEX).parquet(*paths)
        rows = stored.count()
        if without_load is not None:
            stored = stored.where(F.col(LOAD_COLUMN) != without_load)
        current = self.spark.createDataFrame([(part.folder, part.period) for part in at.parts], "folder string, period string")
        return stored.join(F.broadcast(current), ["folder", "period"], "left_semi").select(
            "id", LOAD_COLUMN, "folder", "period"), rows

    def parts_with_ids(self, table: str, ids: DataFrame) -> list[Part]:
        """Parts of the latest version that hold a row with one of the ids."""
        stored, rows = self._stored_ids(table, ids)
        # Of a semi join only the right side can be spread; Spark spreads the other one alike.
        found = stored.hint("merge").join(spread_by(ids.select("id"), "id", rows), "id", "left_semi").select(
            "folder", "period").distinct()
        held = {tuple(row) for row in found.collect()}
        return [part for part in self.version(table).parts if (part.folder, part.period) in held]

    def rows_of_parts(self, table: str, parts: Iterable[Part]) -> DataFrame:
        """All rows of some parts, with their ``load_id``."""
        return self._read_parts(table, parts)

    # Writing ------------------------------------------------------------------

    def write(self, table: str, rows: DataFrame, load_id: str | None, cluster_by: tuple[str, ...] = ()) -> Written:
        """Write rows without publishing them; without a ``load_id`` they bring their own.

        With ``cluster_by`` each month's rows come together, in this order, and adaptive execution
        has a busy month written by several tasks.
        """
        dated = "date" in self.schema(table).fieldNames()
        out = rows if load_id is None else rows.withColumn(LOAD_COLUMN, F.lit(load_id))
        out = out.select(*self._stored_schema(table).fieldNames(),
                         (period("date") if dated else F.lit(NO_PERIOD)).alias("period"))
        if cluster_by:
            out = out.hint("rebalance", "period").sortWithinPartitions("period", *cluster_by)
        folder = uuid.uuid4().hex
        self._made.add(folder)
        path = f"{self.root}/{table}/{folder}"
        out.write.partitionBy("period").parquet(path)
        months = [name.removeprefix("period=") for name in self.folders.names(path) if name.startswith("period=")]
        parts = tuple(Part(folder, month, load_id, len(months)) for month in months)
        stored = self._read_parts(table, parts)
        ranges = {}
        if dated and "id" in self.schema(table).fieldNames() and parts:
            ids = f"{self.root}/_ids/{table}/{folder}"
            index = stored.select(F.col("id").cast("long").alias("id"), LOAD_COLUMN, F.lit(folder).alias("folder"),
                                  period("date").alias("period"), self._id_range().alias("id_range"))
            tasks = stored.count() // ROWS_PER_TASK
            if tasks > 16:  # each task sorts its rows by range
                index = index.repartitionByRange(tasks, "id")
            index.write.partitionBy("id_range").parquet(ids)
            ranges[folder] = sorted({int(name[9:]) for name in self.folders.names(ids) if name.startswith("id_range=")})
        return Written(table, load_id, parts, ranges, stored.select(*self.schema(table).fieldNames()))

    def publish(self, written: Written, replaced: Iterable[Part] | None = None, whole: bool = False,
                load_ids: Iterable[str] = (), notes: Mapping[str, int] | None = None) -> int:
        """Make written rows count, in place of the load's earlier rows; returns the version's number.

        ``replaced`` names the parts to retire instead, and ``whole`` retires the whole table. Rows written
        without a ``load_id`` may belong to the loads of the retired parts and to ``load_ids``.
        """
        table, now = written.table, self.version(written.table)
        parts, ranges = list(written.parts), {**now.id_ranges, **written.id_ranges}
        if whole:
            retired = set(now.parts)
        elif replaced is not None:
            retired = set(replaced)
        else:
            retired = {part for part in now.parts if part.load_id == written.load_id}
            if self.folders.exists(self._merged(table, written.load_id)):
                rest = self._without_load(table, now, written.load_id)
                retired |= rest[0]
                parts += rest[1].parts
                ranges |= rest[1].id_ranges
        kept = [part for part in now.parts if part not in retired]
        if any(part.load_id is None for part in parts):
            self._note_merged(table, {part.load_id for part in retired} | {written.load_id, *load_ids})
        used = {part.folder for part in [*kept, *parts]}
        manifest = {"published": time.time(), "notes": dict(now.notes if notes is None else notes),
                    "parts": [list(astuple(p)) for p in [*kept, *parts]],
                    "id_ranges": {folder: found for folder, found in ranges.items() if folder in used}}
        self.folders.write_text(self._manifest(table, now.number + 1), json.dumps(manifest))
        self._made.add(self._manifest(table, now.number + 1))
        return now.number + 1

    def _merged(self, table: str, load_id: str | None) -> str:
        return f"{self.root}/_merged/{table}/{hashlib.md5(str(load_id).encode()).hexdigest()}"

    def _note_merged(self, table: str, load_ids: set[str | None]) -> None:
        """Remember loads whose rows lie in parts of several loads; a rerun of one must look for them there."""
        for load_id in load_ids - {None}:
            if not self.folders.exists(self._merged(table, load_id)):
                self.folders.write_text(self._merged(table, load_id), load_id)

    def _without_load(self, table: str, now: Version, load_id: str) -> tuple[set[Part], Written]:
        """The parts of several loads that hold rows of one load, and their other rows written anew."""
        mixed = [part for part in now.parts if part.load_id is None]
        month = period("date") if "date" in self.schema(table).fieldNames() else F.lit(NO_PERIOD)
        held = {row[0] for row in self._read_parts(table, mixed).where(F.col(LOAD_COLUMN) == load_id).select(
            month).distinct().collect()}
        retired = {part for part in mixed if part.period in held}
        others = self._read_parts(table, retired).where(F.col(LOAD_COLUMN) != load_id)
        return retired, self.write(table, others, None)

    def write_load(self, table: str, rows: DataFrame, load_id: str, cluster_by: tuple[str, ...] = ()) -> None:
        """Write and publish the rows of a load, replacing an earlier attempt of the same load."""
        self.publish(self.write(table, rows, load_id, cluster_by))

    def replace_table(self, table: str, rows: DataFrame, load_id: str) -> None:
        """Refill the table with ``rows``; until they are written the old rows stay."""
        self.publish(self.write(table, rows, load_id), whole=True)

    # Upkeep -------------------------------------------------------------------

    def tidy(self, table: str, file_bytes: int = FILE_BYTES) -> int:
        """Merge the parts of every month that has several; returns the number of parts merged.

        Rows do not change. A month in one part stays as it is, so a second run has nothing to do.
        """
        months: dict[str, list[Part]] = {}
        for part in self.version(table).parts:
            months.setdefault(part.period, []).append(part)
        merged = [part for found in months.values() if len(found) > 1 for part in found]
        if not merged:
            return 0
        size = sum(self.folders.size(f"{self.root}/{table}/{part.folder}/period={part.period}") for part in merged)
        files = max(1, math.ceil(size / file_bytes))
        rows = self._read_parts(table, merged)
        if "date" in self.schema(table).fieldNames():
            rows = rows.repartitionByRange(files, "date", "id" if "id" in rows.columns else "date").sortWithinPartitions("date")
        else:
            rows = rows.coalesce(files)
        self.publish(self.write(table, rows, None), replaced=merged)
        return len(merged)

    def expire(self, table: str, retention: dt.timedelta) -> list[str]:
        """Drop versions that were replaced longer than ``retention`` ago, with the files only they use.

        What this store object wrote itself is removed. Paths that earlier runs wrote are
        returned, for the owner of the storage to remove.
        """
        versions = [self.version(table, number) for number in self.versions(table)]
        limit = time.time() - retention.total_seconds()
        old = [version for version, later in zip(versions, versions[1:]) if later.published <= limit]
        used = {part.folder for version in versions if version not in old for part in version.parts}
        unused = {part.folder for version in old for part in version.parts} - used
        outdated = [self._manifest(table, version.number) for version in old]
        outdated += [f"{self.root}/{kind}{table}/{folder}" for folder in sorted(unused) for kind in ("", "_ids/")]
        own = [path for path in outdated if path in self._made or path.rsplit("/", 1)[1] in self._made]
        for path in own:
            self.folders.remove(path)
        return [path for path in outdated if path not in own]

    # Records of loads ---------------------------------------------------------

    def set_aside(self, table: str, rows: DataFrame, load_id: str) -> None:
        """Keep the rows a load could not take, as they came, in place of those of an earlier attempt."""
        kept = f"{table}_set_aside"
        self.schemas[kept] = SET_ASIDE
        self.write_load(kept, rows.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record")), load_id)

    def set_aside_rows(self, table: str) -> DataFrame:
        """Rows set aside by the loads of a table: the ``record`` as JSON and the ``load_id``."""
        self.schemas[f"{table}_set_aside"] = SET_ASIDE
        return self.read_with_load(f"{table}_set_aside")

    def record_checks(self, load_id: str, checks: DataFrame) -> None:
        """Keep check results (``table_name``, ``check_name``, ``value``) for a load, in place of earlier ones."""
        now = time.time()
        found = [row.asDict() | {LOAD_COLUMN: load_id, "recorded": now}
                 for row in checks.select(*AUDIT.fieldNames()).collect()]
        self.folders.write_text(f"{self.root}/_load_checks/{uuid.uuid4().hex}.json", "\n".join(map(json.dumps, found)))

    def checks(self) -> DataFrame:
        """The latest check results of every load."""
        schema = T.StructType([*AUDIT.fields, T.StructField(LOAD_COLUMN, T.StringType())])
        if not self.folders.names(f"{self.root}/_load_checks"):
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("recorded", T.DoubleType())])).json(
            f"{self.root}/_load_checks")
        latest = found.groupBy(LOAD_COLUMN).agg(F.max("recorded").alias("recorded"))
        return found.join(latest, [LOAD_COLUMN, "recorded"], "left_semi").select(*schema.fieldNames())
