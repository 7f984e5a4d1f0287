"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.llm.staging import stage


def _to_smallest(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Link every node's neighbours (those larger than it, or it and the smaller ones) to the smallest."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    if keep_larger:
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = both.where("b < a").join(least, "a").select("b", "least").toDF("a", "b").unionByName(
            least.toDF("a", "b"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) of the nodes in ``links`` (a, b); a component is named by its smallest node.

    Alternates between linking each node's larger and its smaller neighbours
    to the smallest one, until every node hangs on its component's name.  The
    number of links never grows, and no component is gathered in one place.
    """
    links = stage(links.where("a <> b").select("a", "b").distinct(), "component-links")
    before = None
    while True:
        links = stage(_to_smallest(_to_smallest(links, True), False), "component-links")
        now = links.agg(F.count("*"), F.sum("b"), F.sum(F.hash("a", "b"))).first()
        if now == before:
            break
        before = now
    return links.toDF("node", "component").unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
