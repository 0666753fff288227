"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.stages import saved


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every node's neighbours, and the node, to the smallest of them all."""
    smallest = links.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    joined = links.join(smallest, "node")
    return joined.select(F.explode(F.array("node", "other")).alias("node"), "root")


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component.

    ``links`` has ``node`` and ``other``. Larger neighbours first meet at each
    node's smallest one, then smaller neighbours do; repeated, this ends with
    a star around every root. All steps are aggregations and joins, so a node
    with very many links is no burden to one task. Returns ``node``, ``root``.
    """
    def directed(pairs, order):
        return pairs.where(f"node {order} root").select("node", F.col("root").alias("other")).distinct()

    stars = saved(directed(links.select("node", F.col("other").alias("root")).unionByName(
        links.select(F.col("other").alias("node"), F.col("node").alias("root"))), ">"))
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        large = (both.where("other > node").join(smallest, "node")
                 .select(F.col("other").alias("node"), "root").unionByName(smallest))
        stars = saved(directed(_to_smallest(directed(large, ">")), ">"))
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select("node", F.col("other").alias("root"))
        before = state
