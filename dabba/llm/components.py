"""Connected components of a link table, entirely on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.llm.scratch import settle


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Smallest id reachable from every linked id: columns ``id`` and ``component``.

    Each round re-hangs every neighbour of a node on the smallest id around
    that node, first towards larger and then towards smaller neighbours, until
    all links point at the smallest id of their component.  The number of
    rounds grows with the logarithm of a component's diameter.  Only grouped
    minima and joins are used, so a node with very many links never gathers in
    one task.  Ids without links are not returned; null ids are dropped.
    """
    links = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where("u is not null and v is not null and u > v").distinct())
    links = settle(links, "links")
    mark = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u > v").distinct())
        lower = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lower, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where("u > v").distinct())
        links = settle(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if now == mark:
            break
        mark = now
    members = links.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return members.union(links.select("v", "v").distinct())
