"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.llm.tables import stored


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every linked node: root is the smallest node it can reach.

    Alternating large-star and small-star steps (Kiveris et al., 2014) rewire
    links towards the smallest neighbour until only stars are left. Each step
    is a few joins and partial aggregates, and nothing is gathered on the driver.
    In a join, one task reads all links of a node as pairs of numbers.
    """
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where("high <> low").distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                links.select("low", "low").distinct())
        before = now
        least = (links.select(F.col("low").alias("node"), F.col("low").alias("other"))
                 .union(links.select("high", "low"))
                 .groupBy("node").agg(F.min("other").alias("least")))
        large = (links.join(least, links.low == least.node)
                 .select("high", F.col("least").alias("low")).distinct())
        lowest = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        small = large.join(lowest, large.high == lowest.node).select(
            F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        links = stored(small.where("high <> low").distinct(), "links")
