"""Connected components of a large set of links, for groups of near copies.

Links are contracted in rounds: every node learns the smallest node among its neighbours and
itself, and links to larger neighbours move there (large star), then links to smaller ones do
(small star).  The rows never outnumber the links given, a hub's neighbours are reduced by
map-side sums before they meet, and each round is a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipyard.llm.staging import staged


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Move links of (a, b), a > b, to the smallest neighbour of one end."""
    if larger:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved.distinct()
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.greatest("b", "m").alias("x"), "a", "m")
    return moved.select(F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("m").alias("b")),
                                          F.struct(F.col("x").alias("a"), F.col("m").alias("b")))).alias("e")) \
        .select("e.*").where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of a link: the smallest node it is connected to.

    ``links`` has two columns of one orderable type without nulls; order, repeats and
    links of a node to itself do not matter.
    """
    a, b = links.columns
    now = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    now = staged(now, "links")
    sign = None
    while True:
        now = staged(_stars(_stars(now, larger=True), larger=False), "links")
        latest = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if latest == sign:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        sign = latest
