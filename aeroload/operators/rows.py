"""Row-set operators: distinct, union, insert-new-only, latest per key, preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Rows that one task groups at a time.
ROWS_PER_TASK = 2 ** 19


def spread_by(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` with equal keys together, in tasks whose number follows its number of ``rows``.

    Grouping holds a task's rows in memory. Spark sizes tasks by compressed bytes, and narrow rows
    compress so well that many millions would meet in one. A few million rows stay as they are.
    """
    tasks = tasks_for(df, rows)
    return df.repartition(tasks, key) if tasks else df


def tasks_for(df: DataFrame, rows: int) -> int:
    """Tasks to spread ``rows`` over; 0 if they are so few that the session's own number will do."""
    tasks = rows // ROWS_PER_TASK
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(tasks, usual) if tasks > 16 else 0


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULL equals NULL; list order matters).

    Plans as a partial then a final hash aggregate, so repeated rows are merged
    before the shuffle.
    """
    return df.dropDuplicates()


def union_batches(*frames: DataFrame, source_column: str | None = None,
                  sources: Sequence[str] | None = None) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; optionally tag each row's source."""
    out = None
    for i, frame in enumerate(frames):
        if source_column is not None:
            frame = frame.withColumn(source_column, F.lit(sources[i]))
        out = frame if out is None else out.unionByName(frame, allowMissingColumns=True)
    return out


def insert_new_only(incoming: DataFrame, stored: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Incoming rows whose key the stored table does not hold, in their own form and multiplicity.

    A left anti join on the key columns only; stored rows are never changed, and
    two different incoming rows with one new key both pass.
    """
    return incoming.join(stored.select(*keys), list(keys), "left_anti")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest.

    Computed as ``max(struct(order..., row))`` per key, a partial aggregate that
    merges map-side, so a hot key never gathers its rows in one task. Ties on the
    order fall to the greatest remaining column values, which is deterministic.
    """
    payload = [c for c in df.columns]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       F.struct(*[F.col(c) for c in payload]).alias("_row"))
    best = df.groupBy(*keys).agg(F.max(ordered).alias("_best"))
    return best.select(*[F.col(f"_best._row.{c}").alias(c) for c in payload])


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows by the given columns, ascending with NULL first; a top-k, not a sample."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def stored_in_key_range(stored: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key lies in the candidates' key range.

    Keys of a new run fall in a narrow range, so the range predicate lets Parquet
    footer statistics skip files of older data: an anti or semi join against the
    stored table then reads recent keys instead of the whole table. Costs one
    small aggregate over the candidates.
    """
    bounds = candidates.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds.lo is None:
        return stored.where(F.lit(False))
    return stored.where(F.col(key).between(F.lit(bounds.lo), F.lit(bounds.hi)))
