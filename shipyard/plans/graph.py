"""Foreign-key graphs of each project's user tables: creation order, cycles, dependents.

Nodes are catalog objects whose trimmed type code is ``U``; an edge runs from the
referencing (parent) table to the referenced table of a key within one project.
Repeated pairs count once and self references are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.operators.graph import chain_levels, distinct_upstream, merge_cycles, reachability, strong_components
from shipyard.sources.tables import read_table

# Levels stop growing here; tables on or upstream of a cycle get this level.
MAX_LEVEL = 30


def user_tables(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.trim("type_code") == "U").select("project", "object_id", "schema_name", "object_name")


def table_edges(tables: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct ``(project, src, dst)`` between user tables of the same project, no self loops."""
    ids = tables.select("project", "object_id")
    pairs = keys.select("project", F.col("parent_object_id").alias("src"), F.col("referenced_object_id").alias("dst"))
    pairs = pairs.where(F.col("src") != F.col("dst")).distinct()
    return (
        pairs.join(ids.withColumnRenamed("object_id", "src"), ["project", "src"], "left_semi")
        .join(ids.withColumnRenamed("object_id", "dst"), ["project", "dst"], "left_semi")
    )


def _graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    catalog, keys = (read_table(spark, root, t) for t in ("catalog_objects", "foreign_keys"))
    tables = user_tables(catalog)
    return tables, table_edges(tables, keys)


def levels(tables: DataFrame, edges: DataFrame) -> DataFrame:
    lv = chain_levels(tables.select(F.col("object_id").alias("id")), edges.select("src", "dst"), MAX_LEVEL)
    return tables.join(lv.withColumnRenamed("id", "object_id"), "object_id").select(
        "project", "object_id", "schema_name", "object_name", F.col("level").cast("int").alias("dependency_level")
    )


def table_dependency_levels(spark: SparkSession, root: str) -> DataFrame:
    """Dependency level of every user table: the order in which tables can be created."""
    tables, edges = _graph(spark, root)
    return levels(tables, edges)


def dependency_depth_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per project: tables, deepest level, tables at the cap, isolated tables and edges."""
    tables, edges = _graph(spark, root)
    lv = levels(tables, edges)
    touched = edges.select("project", F.col("src").alias("object_id")).unionByName(
        edges.select("project", F.col("dst").alias("object_id"))
    ).distinct().withColumn("linked", F.lit(True))
    per = lv.join(touched, ["project", "object_id"], "left").groupBy("project").agg(
        F.count(F.lit(1)).alias("tables"),
        F.max("dependency_level").alias("max_level"),
        F.count_if(F.col("dependency_level") == MAX_LEVEL).alias("at_cap"),
        F.count_if(F.col("linked").isNull()).alias("isolated"),
    )
    n_edges = edges.groupBy("project").agg(F.count(F.lit(1)).alias("edges"))
    return per.join(n_edges, "project", "left").select(
        "project", "tables", "max_level", "at_cap", "isolated", F.coalesce("edges", F.lit(0)).cast("long").alias("edges")
    )


# Walk length (edges) a node needs in both directions to be considered for a cycle.
CYCLE_PROBE = 8


def cycle_candidates(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes with walks of ``CYCLE_PROBE`` edges both forwards and backwards.

    Every node of a cycle has unbounded walks both ways, and a path between two nodes
    of one cycle group stays inside the group, so the groups survive restricting the
    graph to these nodes; trees and chains hanging off cycles drop out.
    """
    nodes = ids.select(F.col("object_id").alias("id"))
    cap = CYCLE_PROBE + 1
    forward = chain_levels(nodes, edges.select("src", "dst"), cap).where(F.col("level") == cap)
    backward = chain_levels(nodes, edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")), cap).where(
        F.col("level") == cap
    )
    return forward.select("id").join(backward.select("id"), "id")


def cycle_groups(tables: DataFrame, edges: DataFrame) -> DataFrame:
    """``(object_id, group_id, group_size)`` of nodes in groups of two or more that reach each other.

    Strongly connected groups are found among the cycle candidates by colouring
    (:func:`strong_components`), so no reachable pairs are built.
    """
    keep = cycle_candidates(tables, edges)
    sub = edges.join(keep.withColumnRenamed("id", "src"), "src", "left_semi").join(
        keep.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )
    groups = strong_components(keep, sub.select("src", "dst"))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "root").select(
        F.col("id").alias("object_id"), F.col("root").alias("group_id"), F.col("group_size").cast("long")
    )


def fk_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Groups of two or more tables that reach each other through foreign keys."""
    tables, edges = _graph(spark, root)
    groups = cycle_groups(tables, edges)
    return groups.join(tables.select("project", "object_id"), "object_id").select(
        "project", "object_id", "group_id", F.col("group_size").cast("long")
    )


def fk_downstream_counts(spark: SparkSession, root: str) -> DataFrame:
    """For each table, how many other tables depend on it directly and transitively."""
    tables, edges = _graph(spark, root)
    reach = reachability(edges.select("src", "dst")).where(F.col("src") != F.col("dst"))
    transitive = reach.groupBy(F.col("dst").alias("object_id")).agg(F.count(F.lit(1)).alias("dependents"))
    direct = edges.groupBy(F.col("dst").alias("object_id")).agg(F.count_distinct("src").alias("direct_dependents"))
    out = tables.select("project", "object_id").join(direct, "object_id", "left").join(transitive, "object_id", "left")
    return out.select(
        "project", "object_id",
        F.coalesce("direct_dependents", F.lit(0)).cast("long").alias("direct_dependents"),
        F.coalesce("dependents", F.lit(0)).cast("long").alias("dependents"),
    )


def fk_downstream_estimates(spark: SparkSession, root: str) -> DataFrame:
    """For each table, about how many others depend on it, for graphs too dense to list who reaches whom.

    Tables in a cycle are merged first.  Distinct-count sketches then travel along the keys, one message
    an edge, so the work is linear in the keys; the standard error is 0.8 %.
    """
    tables, edges = _graph(spark, root)
    edges = edges.select("src", "dst").checkpoint()
    nodes, merged = merge_cycles(tables.select(F.col("object_id").alias("id")), edges)
    estimates = nodes.join(distinct_upstream(nodes.select("id", "root"), merged), "root").select(F.col("id").alias("object_id"), "estimate")
    direct = edges.groupBy(F.col("dst").alias("object_id")).agg(F.count(F.lit(1)).alias("direct"))
    n = F.coalesce("direct", F.lit(0))
    # The estimate includes the table itself.
    dependents = F.when(n == 0, 0).otherwise(F.greatest(F.col("estimate") - 1, n))
    return tables.select("project", "object_id").join(direct, "object_id", "left").join(estimates, "object_id").select(
        "project", "object_id", n.cast("long").alias("direct_dependents"), dependents.cast("long").alias("est_dependents"))


def fk_dangling(spark: SparkSession, root: str) -> DataFrame:
    """Foreign keys whose parent or referenced table is not a user table of the project."""
    catalog, keys = (read_table(spark, root, t) for t in ("catalog_objects", "foreign_keys"))
    ids = user_tables(catalog).select("project", "object_id")
    flagged = (
        keys.join(ids.select("project", F.col("object_id").alias("parent_object_id"), F.lit(True).alias("p_ok")),
                  ["project", "parent_object_id"], "left")
        .join(ids.select("project", F.col("object_id").alias("referenced_object_id"), F.lit(True).alias("r_ok")),
              ["project", "referenced_object_id"], "left")
    )
    side = (
        F.when(F.col("p_ok").isNull() & F.col("r_ok").isNull(), F.lit("both"))
        .when(F.col("p_ok").isNull(), F.lit("parent"))
        .when(F.col("r_ok").isNull(), F.lit("referenced"))
    )
    return flagged.withColumn("missing_side", side).where(F.col("missing_side").isNotNull()).select(
        "fk_id", "project", "fk_name", "missing_side"
    )
