"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgyard.llm.common import checkpointed


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (u, v) with ``m``, the least of u and its neighbours."""
    least = links.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return links.join(least, "u")


def _checksum(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``links`` (``u``, ``v`` long, neither
    null): ``root`` is the least node that it is connected to.

    Alternates two steps until nothing changes: link every node's larger
    neighbours to its least neighbour, then its smaller ones.  The links never
    grow in number and end as one star per component, after a number of rounds
    that grows with the logarithm of the longest chain.  Minima are partial
    aggregates, so a node with many links is no single task's burden, and each
    round is cut off in the checkpoint folder.
    """
    links = checkpointed(links.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = _checksum(links)
    while True:
        both = links.select("u", "v").union(links.select(F.col("v"), F.col("u")))
        large = (_with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        small = _with_least(large)
        small = (small.select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("l")).select("l.*"))
        links = checkpointed(small.where("u <> v").distinct())
        after = _checksum(links)
        if after == before:
            break
        before = after
    return (links.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .union(links.select(F.col("v"), F.col("v"))).distinct())
