"""Iterative graph operators over edge tables: capped longest chains and reachability.

Each round is a join and an aggregation; its result is checkpointed to the shared
checkpoint folder so that lineage stays short and a lost executor only repeats one
round.  Only a row count or an emptiness test reaches the driver, to stop the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipyard.workspace import checkpoint_root, scratch_path


# Rounds chained lazily before their result is checkpointed and tested for change;
# a lost executor repeats at most this many rounds.
ROUNDS_PER_CHECKPOINT = 2


def chain_levels(nodes: DataFrame, edges: DataFrame, cap: int = 30) -> DataFrame:
    """``(id, level)``: 1 + the longest chain of edges starting at the node, at most ``cap``.

    ``edges`` holds ``(src, dst)`` without self loops.  Levels move along plain edges, one
    edge a round, and only from nodes that grew in the round before, so a round never holds
    more rows than there are edges, hubs included.  Nodes on or upstream of a cycle stop at
    ``cap``.
    """
    checkpoint_root(nodes.sparkSession)
    edges = edges.select("src", "dst").distinct().checkpoint()
    state = nodes.select("id", F.lit(1).alias("level"), F.lit(True).alias("grew")).checkpoint()
    for round_no in range(1, cap):
        grown = state.where("grew").select(F.col("id").alias("dst"), "level")
        reached = edges.join(grown, "dst").groupBy(F.col("src").alias("id")).agg((F.max("level") + 1).alias("cand"))
        state = state.join(reached, "id", "left").select(
            "id",
            F.greatest("level", F.coalesce("cand", F.lit(0))).alias("level"),
            F.coalesce(F.col("cand") > F.col("level"), F.lit(False)).alias("grew"),
        )
        if round_no % ROUNDS_PER_CHECKPOINT == 0 or round_no == cap - 1:
            state = state.checkpoint()
            if state.where("grew").isEmpty():
                break
    return state.select("id", "level")


def reachability(edges: DataFrame) -> DataFrame:
    """All ``(src, dst)`` with a path of one or more edges from ``src`` to ``dst``.

    Only the pairs found in the round before are extended, by one edge, and pairs already
    known are dropped, so each pair is extended and written once.  A node on a cycle
    reaches itself.
    """
    checkpoint_root(edges.sparkSession)
    steps = edges.select(F.col("src").alias("mid"), "dst").distinct().checkpoint()
    reach = fresh = steps.select(F.col("mid").alias("src"), "dst")
    while True:
        fresh = (
            fresh.select("src", F.col("dst").alias("mid"))
            .join(steps, "mid")
            .select("src", "dst")
            .distinct()
            .join(reach, ["src", "dst"], "left_anti")
        ).checkpoint()
        if fresh.isEmpty():
            return reach
        reach = reach.unionByName(fresh)


def distances(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, distance)`` of every node that some node of ``sources`` (``id``) leads to: the fewest edges between."""
    checkpoint_root(sources.sparkSession)
    edges = edges.select("src", "dst").distinct().checkpoint()
    found = reached = sources.select("id", F.lit(0).alias("distance")).distinct().checkpoint()
    step = 0
    while not reached.isEmpty():
        step += 1
        following = reached.select(F.col("id").alias("src")).join(edges, "src").select(F.col("dst").alias("id")).distinct()
        reached = following.join(found, "id", "left_anti").select("id", F.lit(step).alias("distance")).checkpoint()
        found = found.unionByName(reached)
    return found


#: Size of a distinct-count sketch (log2 of its cells): a standard error of 0.8 %.
SKETCH = 14


def distinct_upstream(members: DataFrame, edges: DataFrame) -> DataFrame:
    """``(root, estimate)``: about how many ids stand at a root or at roots that lead to it.

    ``members`` has ``(id, root)``; ``edges`` ``(src, dst)`` between roots must have no cycle.  A root
    sends its sketch on once all sketches that lead to it have arrived, so every edge is used once and no
    reachable pairs are built.
    """
    spark = members.sparkSession
    waves = chain_levels(members.select(F.col("root").alias("id")).distinct(), edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")), 1 << 30)
    waves = waves.select(F.col("id").alias("root"), "level").checkpoint()
    own = members.join(waves, "root").groupBy("root", "level").agg(F.hll_sketch_agg("id", SKETCH).alias("sketch"))
    path = scratch_path(spark, "sketches")
    own.write.partitionBy("level").parquet(f"{path}/sent")
    # Where a root's sketch goes when it is whole: on to later levels, and to level 0, which holds the results.
    onward = edges.join(waves.select(F.col("root").alias("dst"), F.col("level").alias("to")), "dst").select(F.col("src").alias("root"), "dst", "to")
    results = waves.select("root", F.col("root").alias("dst"), F.lit(0).alias("to"))
    onward.unionByName(results).join(waves, "root").write.partitionBy("level").parquet(f"{path}/onward")
    deepest = waves.agg(F.max("level")).first()[0] or 0
    if not deepest:
        return spark.createDataFrame([], "root long, estimate long")
    schema = "root long, sketch binary, estimate long"
    is_result = F.col("to") == 0
    for level in range(1, deepest + 1):
        arrived = spark.read.schema(schema).parquet(f"{path}/sent/level={level}")
        whole = arrived.groupBy("root").agg(F.hll_union_agg("sketch").alias("sketch"))
        routes = spark.read.schema("root long, dst long, to int").parquet(f"{path}/onward/level={level}")
        whole.join(routes, "root").select(
            F.col("dst").alias("root"), F.col("to").alias("level"), F.when(~is_result, F.col("sketch")).alias("sketch"),
            F.when(is_result, F.hll_sketch_estimate("sketch")).alias("estimate"),
        ).write.mode("append").partitionBy("level").parquet(f"{path}/sent")
    return spark.read.schema(schema).parquet(f"{path}/sent/level=0").select("root", "estimate")


def _least_reaching(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, color)``: the least id of the nodes that reach ``id`` (itself included).

    Labels flow forward one edge per round; only nodes whose label fell in the
    previous round send it on.
    """
    state = nodes.select("id", F.col("id").alias("color"), F.lit(True).alias("fell")).checkpoint()
    round_no = 0
    while True:
        sent = state.where("fell").select(F.col("id").alias("src"), F.col("color").alias("sent"))
        got = edges.join(sent, "src").groupBy(F.col("dst").alias("id")).agg(F.min("sent").alias("sent"))
        state = state.join(got, "id", "left").select(
            "id",
            F.least("color", F.coalesce("sent", "color")).alias("color"),
            F.coalesce(F.col("sent") < F.col("color"), F.lit(False)).alias("fell"),
        )
        round_no += 1
        if round_no % ROUNDS_PER_CHECKPOINT == 0:
            state = state.checkpoint()
            if state.where("fell").isEmpty():
                return state.select("id", "color")


def _trim(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop nodes without an incoming or an outgoing edge, until none is left (each is a group of its own)."""
    while True:
        linked = edges.select(F.col("src").alias("id")).distinct().join(
            edges.select(F.col("dst").alias("id")).distinct(), "id"
        )
        kept = nodes.join(linked, "id", "left_semi").checkpoint()
        kept_edges = edges.join(kept.withColumnRenamed("id", "src"), "src", "left_semi").join(
            kept.withColumnRenamed("id", "dst"), "dst", "left_semi"
        ).checkpoint()
        if nodes.join(kept, "id", "left_anti").isEmpty():
            return kept, kept_edges
        nodes, edges = kept, kept_edges


def strong_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, root)`` for nodes in strongly connected groups of two or more; ``root`` is the group's least id.

    Colouring, without building reachable pairs: every node takes the least id that
    reaches it; a node whose colour is its own id is the least member of its group,
    and its group is the nodes of that colour that reach it, found by walking edges
    backwards inside the colour.  Those groups are removed and the rest is coloured
    again.  Nodes without an incoming or outgoing edge are trimmed first, so chains
    hanging off groups do not cost a colouring each.  Work per round is a join of
    the edges with the nodes that changed.
    """
    checkpoint_root(nodes.sparkSession)
    nodes = nodes.select("id").distinct()
    edges = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    found: list[DataFrame] = []
    while True:
        nodes, edges = _trim(nodes, edges)
        if nodes.isEmpty():
            break
        color = _least_reaching(nodes, edges).checkpoint()
        inside = (
            edges.join(color.select(F.col("id").alias("src"), F.col("color").alias("c")), "src")
            .join(color.select(F.col("id").alias("dst"), F.col("color").alias("c")), ["dst", "c"])
            .select("src", "dst", "c")
        ).checkpoint()
        group = color.where(F.col("id") == F.col("color")).select("id", F.col("color").alias("root")).checkpoint()
        frontier = group
        while True:
            step = (
                inside.join(frontier.select(F.col("id").alias("dst"), F.col("root").alias("c")), ["dst", "c"])
                .select(F.col("src").alias("id"), F.col("c").alias("root"))
                .distinct()
                .join(group.select("id"), "id", "left_anti")
            ).checkpoint()
            if step.isEmpty():
                break
            group = group.unionByName(step).checkpoint()
            frontier = step
        found.append(group)
        nodes = nodes.join(group.select("id"), "id", "left_anti")
        edges = edges.join(group.select(F.col("id").alias("src")), "src", "left_anti").join(
            group.select(F.col("id").alias("dst")), "dst", "left_anti"
        )
    if not found:
        return nodes.sparkSession.createDataFrame([], "id bigint, root bigint")
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    sizes = every.groupBy("root").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return every.join(sizes.select("root"), "root").select("id", "root")


def merge_cycles(ids: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(id, root, in_cycle)`` of every ``id``, and the distinct edges between different roots.

    The root is the least node of a cycle, or the node itself, so the returned edges have no cycle.
    """
    cycles = strong_components(ids, edges)
    nodes = ids.join(cycles, "id", "left").select("id", F.coalesce("root", "id").alias("root"), F.col("root").isNotNull().alias("in_cycle")).checkpoint()
    side = lambda name: nodes.select(F.col("id").alias(name), F.col("root").alias(f"{name}_root"))
    merged = edges.join(side("src"), "src").join(side("dst"), "dst").where("src_root != dst_root")
    return nodes, merged.select(F.col("src_root").alias("src"), F.col("dst_root").alias("dst")).distinct().checkpoint()
