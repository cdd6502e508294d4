"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import discard, stored


def _lead_to_smallest(links: DataFrame) -> DataFrame:
    """Each node's neighbours and the node itself, linked to the smallest of them.

    ``links`` (a, b) lists neighbours b of a. The smallest is found by a grouped minimum and joined back, so the
    many links of one node are pre-aggregated and can be split over tasks.
    """
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return links.join(smallest, "a")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that links lead to.

    Alternates two steps until nothing changes: larger neighbours are linked to the smallest neighbour, then smaller
    neighbours and the node itself are. Both keep the components, never add links, and end in one star for each
    component. Each pass is written to shared storage. Links may repeat, point either way or join a node to itself.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _lead_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _lead_to_smallest(large)
        last, links = links, stored(
            small.select("a", "low").union(small.select("b", "low")).where("a != low").distinct().toDF("a", "b"), "links"
        )
        discard(last)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if now == before:
            break
        before = now
    return links.union(links.select("b", "b").distinct()).toDF("node", "root")
