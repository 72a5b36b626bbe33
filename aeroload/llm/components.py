"""Connected components of a graph given by its links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroload.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with one node of its component: (node, root).

    In each step every node moves to the neighbour (or itself) that comes first
    in a random order of that step, and links follow their ends. Linked nodes stay
    linked or meet, and a fixed share of nodes vanishes per step, so steps grow
    with the logarithm of the longest chain. Nothing but a row count reaches the driver.
    """
    links = staged(links.where("a <> b").select("a", "b").distinct(), "links")
    labels, step = None, 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = lambda column: F.struct(F.xxhash64(column, F.lit(step)).alias("order"), F.col(column).alias("to"))
        moves = staged(both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("first")).select(
            "node", F.least("first", order("node"))["to"].alias("to")), "moves")
        moved = links.join(moves, links["a"] == moves["node"]).select(F.col("to").alias("a"), "b")
        moved = moved.join(moves, moved["b"] == moves["node"]).select("a", F.col("to").alias("b"))
        links = staged(moved.where("a <> b").distinct(), "links")
        if labels is None:
            labels = moves.withColumnRenamed("to", "root")
        else:
            labels = staged(labels.join(moves.withColumnRenamed("node", "root"), "root", "left").select(
                labels["node"], F.coalesce("to", labels["root"]).alias("root")), "labels")
        step += 1
    return labels if labels is not None else links.toDF("node", "root")
