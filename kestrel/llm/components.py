"""Connected components of a large graph, without collecting links.

Each round points every node at the smallest neighbour it knows of (large star,
then small star), which halves the depth of every tree at least; hubs are
folded before each shuffle.  Rounds are cut by tables in the shared checkpoint
folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Links every node's larger (or smaller) neighbours to its smallest neighbour."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = edges.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
    linked = edges.join(least, "high")
    if larger:
        return linked.filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
    own = least.select("high", F.col("least").alias("low"))
    return (linked.filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(own).distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Links of a node to itself and repeated links change nothing.  Null ends are
    ignored.  No edges give no rows.
    """
    links = (edges.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .distinct().checkpoint())
    before = None
    while True:
        links = _star(_star(links, True), False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = now
