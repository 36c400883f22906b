"""Compare the members of buckets with each other in blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, keys: list[str], item: Column, block: int) -> DataFrame:
    """(keys, left, right): two lists of items for every pair of blocks of every bucket.

    A bucket with more than ``block`` members is dealt into blocks by a hash, and each pair of
    blocks is a row of its own.  A block meets itself as ``left`` with an empty ``right``.
    Buckets of one member are left out.
    """
    # Members often come from an explode, whose rows the planner takes for a few: it would broadcast them.
    sizes = members.groupBy(*keys).count().where("count > 1").hint("merge")
    shared = members.withColumn("item", item).join(sizes, keys)
    blocks = F.ceil(F.col("count") / block).cast("int")
    own = F.pmod(F.xxhash64("item"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.struct(
        F.least(own, j).alias("i"), F.greatest(own, j).alias("j"), (own <= j).alias("left")))
    met = shared.select(*keys, "item", F.explode(pairs).alias("pair"))
    side = lambda left: F.collect_list(F.when(F.col("pair.left") == left, F.col("item")))
    return met.groupBy(*keys, "pair.i", "pair.j").agg(side(True).alias("left"), side(False).alias("right")).drop("i", "j")
