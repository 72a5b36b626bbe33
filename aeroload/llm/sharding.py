"""Assignment of rows to shards by jump consistent hashing, and gapless positions in each shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroload.llm.staging import read_table, staged, text_bytes


def jump_shard(key: Column | str, shards: int) -> Column:
    """Shard of a key among ``shards`` by jump consistent hashing.

    A key at bucket b stays there until the first bucket count j at which it
    jumps, j = floor((b + 1) / r) with r uniform in (0, 1]; the last bucket below
    ``shards`` is its shard. The draws r come from hashes of (key, b), so only
    the key and the shard count decide. With one more shard, a key stays or
    moves to the new shard, and 1 / (shards + 1) of the keys move. NULL is a key
    like any other.
    """
    key = F.col(key) if isinstance(key, str) else key
    draw = lambda b: (F.shiftrightunsigned(F.xxhash64(key, b), 33) + 1) / F.lit(float(1 << 31))
    jump = lambda at: F.struct(
        F.when(at["next"] < shards, at["next"]).otherwise(at["shard"]).alias("shard"),
        F.when(at["next"] < shards, F.floor((at["next"] + 1) / draw(at["next"]))).otherwise(at["next"]).alias("next"))
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    # Each step moves up by one bucket or more, so as many steps as shards suffice.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, lambda at, _: jump(at), lambda at: at["shard"])


def with_slots(rows: DataFrame, group: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, without bringing a group into one task.

    Rows are numbered within the part of a group that one task wrote, and each
    part starts where those before it end. A group may hold any share of the rows.
    """
    parts = staged(rows.withColumn("_part", F.spark_partition_id()), "slots")
    sizes = parts.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_part")
    starts = sizes.select(F.col(group).alias("_group"), F.col("_part").alias("_of"),
                          (F.sum("_n").over(before) - F.col("_n")).alias("_start"))
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of"))
    return parts.withColumn("_own", own).join(starts, same).withColumn(
        slot, F.col("_start") + F.col("_own")).select(*rows.columns, slot)


def document_shards(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard, its position there, and its shard if there were one more.

    ``size`` is the UTF-8 size of the text plus 1 and ``text_crc32`` its
    checksum; a NULL text counts as empty. Repeated rows go to the same shard and
    get positions of their own.
    """
    rows = read_table(spark, source_dir, "documents").select(
        "doc_id", (text_bytes("text") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard("doc_id", shards).cast("int").alias("shard"),
        jump_shard("doc_id", shards + 1).cast("int").alias("grown_shard"))
    return with_slots(rows, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
