"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textops.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (``a``, ``b``); the component is its smallest node.

    Alternating stars: each round hangs all larger neighbours of a node, then
    all smaller ones, under the smallest, until every tree is one star.  Rounds
    grow with the logarithm of the graph's diameter.
    """
    def stars(pairs: DataFrame) -> DataFrame:
        return pairs.toDF("a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()

    links, before = stored(stars(links), "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = stars(both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(low.filter("low < a")))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = stars(large.join(low, "a").select("b", "low").union(low))
        links = stored(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
