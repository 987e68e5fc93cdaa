"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrorank.llm.common import checkpointed


def components(links: DataFrame) -> DataFrame:
    """Group the nodes of ``links(a, b)``: one row (node, root) per linked node.

    Every node moves to its first neighbour in a random order, or stays if it
    comes before all of them; links are redrawn between the nodes that remain.
    With a new order for each pass, a fixed share of the linked nodes goes each
    time, so long chains and wide stars both end in few passes.
    """
    ways = checkpointed(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                        .where("a <> b").distinct())
    labels = ways.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    turn = 0
    while not ways.isEmpty():
        turn += 1

        def placed(node: str, turn: int = turn):
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("place"), F.col(node).alias("node"))

        low = checkpointed(ways.groupBy("a").agg(F.min(placed("b")).alias("b"))
                           .select(F.col("a").alias("old"), F.least(placed("a"), "b")["node"].alias("new")))
        labels = checkpointed(labels.join(low, labels.root == low.old, "left")
                              .select("node", F.coalesce("new", "root").alias("root")))
        one = low.toDF("a", "new_a")
        two = low.toDF("b", "new_b")
        ways = checkpointed(ways.join(one, "a").join(two, "b").where("new_a <> new_b")
                            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct())
    return labels
