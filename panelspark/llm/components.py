"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a`` - ``b``.

    Each round, nodes join the neighbour that comes first in an order shuffled anew, and the
    links between what was joined drop out. That leaves a fraction of the nodes each time,
    on long chains too, so few rounds are needed. Nothing is gathered on the driver.
    """
    links = saved(links.select("a", "b").where("a <> b").distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.col("node"))
    turn = 0
    while not links.isEmpty():
        def place(node: Column, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("order"), node.alias("node"))

        both = links.union(links.select("b", "a"))
        joined = both.groupBy("a").agg(F.min(place(F.col("b"))).alias("first"))
        joined = saved(joined.select(F.col("a").alias("old"), F.least("first", place(F.col("a"))).alias("first"))
                       .select("old", F.col("first.node").alias("new")), "joined")
        links = saved(links.join(joined, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
                      .join(joined, F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
                      .where("a <> b").distinct(), "links")
        nodes = nodes.join(joined, F.col("at") == F.col("old"), "left").select(
            "node", F.coalesce("new", "at").alias("at"))
        turn += 1
    smallest = nodes.groupBy("at").agg(F.min("node").alias("component"))
    return nodes.join(smallest, "at").select("node", "component")
