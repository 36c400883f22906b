"""Which procedures, views and functions use each other, read from their definitions.

The names in each definition are matched with the project's modules by an equi-join, so no pair of
modules is ever compared.  From these edges come the order in which modules can be created, the
tests that a change affects, and how many modules depend on each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.functions.references import referenced_names
from shipyard.operators.graph import chain_levels, distances, distinct_upstream, merge_cycles
from shipyard.sources.tables import read_table

MODULE = ["module_id", "project", "schema_name", "object_name"]
#: Levels of creation are not capped; a chain is never longer than this.
UNCAPPED = 1 << 30


def _names(modules: DataFrame) -> DataFrame:
    """``(module_id, project, schema, name)``: distinct names in each definition; ``schema`` is NULL without a qualifier."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, p, *name) for i, p, text in zip(*(batch.column(c).to_pylist() for c in ("module_id", "project", "definition")))
                    for name in referenced_names(text or "")]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), *[pa.string()] * 3))]
            yield pa.RecordBatch.from_arrays(columns, ["module_id", "project", "schema", "name"])

    found = modules.select("module_id", "project", "definition").mapInArrow(read, "module_id long, project string, schema string, name string")
    return found.select("module_id", "project", F.lower("schema").alias("schema"), F.lower("name").alias("name"))


def uses(modules: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)``: the module ``src`` uses the other module ``dst`` of its project."""
    known = modules.select("project", F.lower("object_name").alias("name"), F.lower("schema_name").alias("own_schema"), F.col("module_id").alias("dst"))
    matched = _names(modules).join(known, ["project", "name"])
    right_schema = F.col("schema").isNull() | (F.col("schema") == F.col("own_schema"))
    return matched.where(right_schema & (F.col("module_id") != F.col("dst"))).select(F.col("module_id").alias("src"), "dst").distinct()


def _ids(modules: DataFrame) -> DataFrame:
    return modules.select(F.col("module_id").alias("id"))


def creation_order(modules: DataFrame) -> DataFrame:
    """Each module's ``level``, above that of everything it uses, and whether it is part of a cycle, which shares a level."""
    nodes, edges = merge_cycles(_ids(modules), uses(modules).checkpoint())
    levels = chain_levels(nodes.select(F.col("root").alias("id")).distinct(), edges, UNCAPPED).withColumnRenamed("id", "root")
    placed = nodes.join(levels, "root").select(F.col("id").alias("module_id"), F.col("level").cast("int").alias("level"), "in_cycle")
    return modules.select(*MODULE).join(placed, "module_id")


def tests_to_run(modules: DataFrame, since: dt.datetime) -> DataFrame:
    """Tests that changed at or after ``since`` or use a module that did, with the least number of uses between."""
    is_test = (F.upper(F.trim("type_code")) == "P") & F.lower("object_name").startswith("test")
    changed = modules.where(F.col("modify_date") >= F.lit(since).cast("timestamp_ntz")).select(F.col("module_id").alias("id"))
    reached = distances(changed, uses(modules).select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return modules.where(is_test).join(reached.withColumnRenamed("id", "module_id"), "module_id").select(
        "module_id", "project", F.col("schema_name").alias("test_class"), F.col("object_name").alias("test_name"), "distance")


def impact(modules: DataFrame) -> DataFrame:
    """How many other modules use each one: ``direct`` exactly, ``est_dependents`` through others, by sketches."""
    edges = uses(modules).checkpoint()
    nodes, merged = merge_cycles(_ids(modules), edges)
    counts = distinct_upstream(nodes.select("id", "root"), merged)
    direct = edges.groupBy(F.col("dst").alias("module_id")).agg(F.count(F.lit(1)).alias("direct"))
    found = modules.select(*MODULE).join(direct, "module_id", "left").join(
        nodes.join(counts, "root").select(F.col("id").alias("module_id"), "estimate"), "module_id")
    n = F.coalesce("direct", F.lit(0)).cast("long")
    # The estimate includes the module itself.
    return found.select(*MODULE, n.alias("direct"), F.when(n == 0, 0.0).otherwise(F.greatest(F.col("estimate") - 1, n)).cast("double").alias("est_dependents"))


def module_creation_order(spark: SparkSession, root: str) -> DataFrame:
    """The order in which each project's procedures, views and functions can be created."""
    return creation_order(read_table(spark, root, "module_definitions"))


def affected_tests(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2026, 12, 1)) -> DataFrame:
    """Tests that must run after the changes made since a moment."""
    return tests_to_run(read_table(spark, root, "module_definitions"), since)


def module_impact(spark: SparkSession, root: str) -> DataFrame:
    """About how many other modules depend on each module."""
    return impact(read_table(spark, root, "module_definitions"))
