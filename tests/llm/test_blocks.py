"""Blocks of crowded buckets: every pair meets once, and no table of buckets is sent to the tasks whole."""

from itertools import combinations

from pyspark.sql import functions as F

from shipyard.llm.blocks import in_blocks


def test_buckets_are_joined_where_they_lie(spark):
    members = spark.range(60).select("id", F.explode(F.sequence(F.lit(0), F.lit(30))).alias("table")).withColumn("key", F.col("id") % 4)
    blocks = in_blocks(members, ["table", "key"], F.col("id"), 5)
    plan = blocks._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    met = []
    for r in blocks.where("table = 7").collect():
        met += [tuple(sorted(p)) for p in (((a, b) for a in r.left for b in r.right) if r.right else combinations(r.left, 2))]
    assert sorted(met) == [(a, b) for a, b in combinations(range(60), 2) if (b - a) % 4 == 0]
