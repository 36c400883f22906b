"""Split an upgrade into waves of statements that can run in parallel without changing its result.

Two statements conflict when they come from one file, or when one changes an object that the
other changes or reads.  A statement goes one wave after the last earlier statement it conflicts with.

Along each object only the waves of its last change and of its latest read matter, so one pass over
a project's statements in order settles all waves.  Projects are worked on side by side.  A project with
more than ``STRETCH`` statements is worked on stretch by stretch, each given what earlier stretches left.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.functions import text as TX
from shipyard.plans.deployment import upgrade_plan
from shipyard.sources.tables import read_table
from shipyard.workspace import checkpoint_root, scratch_path

#: Statements of a project that one task puts in waves at a time.
STRETCH = 100_000
_NAME = r"[\p{L}\p{N}_@#$]+"
WAVE_COLUMNS = ["project", "wave", "step_no", "module_name", "file_path", "ident", "action", "sql_statement"]


def _held_names(statement: Column, schemas: Column) -> Column:
    """Lower-case names that follow one of the ``schemas`` and a dot, brackets aside."""
    bare = F.lower(F.regexp_replace(statement, r"[\[\]]", ""))
    chains = F.transform(F.regexp_extract_all(bare, F.lit(rf"{_NAME}(?:\.{_NAME})+"), F.lit(0)), lambda c: F.split(c, r"\."))
    pairs = F.flatten(F.transform(chains, lambda c: F.arrays_zip(F.slice(c, F.lit(1), F.size(c) - 1).alias("a"), F.slice(c, F.lit(2), F.size(c) - 1).alias("b"))))
    return F.array_distinct(F.transform(F.filter(pairs, lambda p: F.array_contains(schemas, p["a"])), lambda p: p["b"]))


def touched_names(plan: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(project, step_no, changes, reads)``: the names that each statement of a plan changes, and those that it only reads.

    A module changes the object it declares; a script may change every name it holds.  The file of
    a statement counts as a name that it changes.
    """
    schemas = catalog.groupBy("project").agg(F.collect_set(F.lower("schema_name")).alias("schemas"))
    known = F.array_union(F.coalesce("schemas", F.array().cast("array<string>")), F.array(F.lit("dbo")))
    held = plan.join(schemas, "project", "left").select(
        "project", "step_no", "file_path", F.when(F.col("action") != "run", F.lower(TX.declared_name(F.col("sql_statement")))).alias("declared"),
        _held_names(F.col("sql_statement"), known).alias("held"))
    own = F.when(F.col("declared").isNull(), F.col("held")).otherwise(F.array_remove(F.array("declared"), ""))
    # No name holds a slash, so a file never looks like one.
    return held.select(
        "project", "step_no", F.array_append(own, F.concat(F.lit("/"), "file_path")).alias("changes"), F.array_except("held", own).alias("reads"))


def _settled(statements: pa.Table, left: pa.Table) -> pa.Table:
    """Waves of one stretch, followed by the waves at which each of its names was last changed and read."""
    changed = dict(zip(left.column("name").to_pylist(), left.column("changed").to_pylist()))
    read = dict(zip(left.column("name").to_pylist(), left.column("read").to_pylist()))
    ordered = statements.sort_by("step_no")
    rows, met = [], set()
    for project, step, changes, reads in zip(*(ordered.column(c).to_pylist() for c in ("project", "step_no", "changes", "reads"))):
        wave = 1 + max(max((max(changed.get(n, 0), read.get(n, 0)) for n in changes), default=0), max((changed.get(n, 0) for n in reads), default=0))
        changed.update((n, wave) for n in changes)
        read.update((n, max(wave, read.get(n, 0))) for n in reads)
        met.update(changes, reads)
        rows.append((project, step, wave, None, None, None))
    rows += [(project, None, None, n, changed.get(n, 0), read.get(n, 0)) for n in met]
    kinds = {"project": pa.string(), "step_no": pa.int32(), "wave": pa.int32(), "name": pa.string(), "changed": pa.int32(), "read": pa.int32()}
    return pa.table({c: pa.array([r[i] for r in rows], kind) for i, (c, kind) in enumerate(kinds.items())})


def waves(touched: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """``(project, step_no, wave)`` of every statement, from :func:`touched_names`."""
    spark = touched.sparkSession
    checkpoint_root(spark)
    cut = touched.withColumn("stretch", F.expr(f"(step_no - 1) div {stretch}")).checkpoint()
    path, schema = scratch_path(spark, "waves"), "project string, step_no int, wave int, name string, changed int, read int"
    last = cut.agg(F.max("stretch")).first()[0]
    done = spark.createDataFrame([], schema)
    for number in range(0 if last is None else last + 1):
        own = cut.where(F.col("stretch") == number)
        names = own.select("project", F.explode(F.concat("changes", "reads")).alias("name")).distinct()
        left = done.where("name is not null").join(names, ["project", "name"], "left_semi").groupBy("project", "name").agg(
            F.max("changed").alias("changed"), F.max("read").alias("read"))
        settled = own.groupBy("project").cogroup(left.groupBy("project")).applyInArrow(_settled, schema)
        settled.write.mode("append").parquet(path)
        done = spark.read.schema(schema).parquet(path)
    return done.where("step_no is not null").select("project", "step_no", "wave")


def in_waves(plan: DataFrame, catalog: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """The statements of an upgrade plan, each with its wave."""
    return plan.join(waves(touched_names(plan, catalog), stretch), ["project", "step_no"]).select(WAVE_COLUMNS)


def upgrade_waves(spark: SparkSession, root: str) -> DataFrame:
    """Every statement of each project's upgrade with the wave in which it can run."""
    return in_waves(upgrade_plan(spark, root), read_table(spark, root, "catalog_objects"))
