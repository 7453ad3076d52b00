"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import Stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Two steps take turns until nothing changes: every node hands its larger,
    then its smaller neighbours over to the smallest one. That keeps components
    whole and at least halves their depth, so chains take few rounds, and no
    step needs a node's neighbours in one place. Links of a node to itself
    count for nothing.
    """
    stored = Stored(links.sparkSession, "components")
    edges = stored.write(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi > lo").distinct()
    )
    mark = None
    while True:
        both = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct()
        least = larger.groupBy("hi").agg(F.min("lo").alias("least"))
        smaller = larger.join(least, "hi").select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("least").alias("lo"))
        after = stored.write(smaller.where("hi > lo").distinct())
        found = after.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        stored.drop(edges)
        edges = after
        if found == mark:
            break
        mark = found
    roots = edges.select(F.col("lo").alias("node")).distinct()
    return edges.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
