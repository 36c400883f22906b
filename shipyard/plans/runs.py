"""Carry out a batch of backup requests: every requested database becomes a labelled set on its medium.

One run handles all requests together.  It first settles which sets are left in the end, then
writes the data of all of them in one pass, and last the run's catalog.  Readers go by the
catalog, so a set is there only once it is complete, and an older set stays until then.

Layout under the root::

    run-<number>/objects, settings     rows saved, one folder per request
    run-<number>/rejected              requests for databases that do not exist
    run-<number>/sets                  the run's catalog, written last
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.operators.ordering import number_within
from shipyard.plans.settings import labels
from shipyard.sources.snapshots import path_exists, paths_matching
from shipyard.sources.tables import read_table
from shipyard.workspace import scratch_path

SET_COLUMNS = ["medium", "position", "request_id", "database_name", "name", "description", "objects", "settings"]
SAVED = ("objects", "settings")


def _medium() -> Column:
    """Where a request's set goes: its media path, or a file named after the database."""
    path = F.when(F.trim("media_path") != "", F.col("media_path"))
    return F.lower(F.coalesce(path, F.concat("database_name", F.lit(".bak"))))


def _runs(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete runs, in order."""
    return sorted(int(p.rsplit("run-", 1)[1].split("/")[0]) for p in paths_matching(spark, f"{root}/run-*/sets/_SUCCESS"))


def stored_sets(spark: SparkSession, root: str) -> DataFrame:
    """``SET_COLUMNS`` and ``run`` of every set that no later run has overwritten."""
    runs = _runs(spark, root)
    if not runs:
        return spark.createDataFrame([], "medium string, position int, request_id bigint, database_name string, "
                                         "name string, description string, objects bigint, settings bigint, run int")
    every = spark.read.parquet(*[f"{root}/run-{n}/sets" for n in runs])
    restarted = every.where("restarts").groupBy("medium").agg(F.max("run").alias("__since"))
    return every.join(restarted, "medium", "left").where(F.col("run") >= F.coalesce("__since", F.lit(0))).select(*SET_COLUMNS, "run")


def remaining_sets(requests: DataFrame) -> DataFrame:
    """The sets left after all ``requests`` were carried out in order, numbered per medium.

    Adds ``medium``, ``position`` and ``restarts``: whether an overwrite emptied the medium first.
    """
    ordered = number_within(requests.withColumn("medium", _medium()), ["medium"], ["requested_at", "request_id"], "__n")
    emptied = ordered.where("overwrite").groupBy("medium").agg(F.max("__n").alias("__from"))
    kept = ordered.join(emptied, "medium", "left").where(F.col("__n") >= F.coalesce("__from", F.lit(1)))
    return kept.withColumn("position", (F.col("__n") - F.coalesce("__from", F.lit(1)) + 1).cast("int")).withColumn(
        "restarts", F.col("__from").isNotNull()).drop("__n", "__from")


def run_backups(requests: DataFrame, objects: DataFrame, settings: DataFrame, root: str) -> DataFrame:
    """Carry out the backup requests under ``root`` and return all sets stored there (see ``stored_sets``).

    A request for a database without objects or settings is written to ``rejected`` and changes
    nothing.  Assume one writer per root.
    """
    spark = requests.sparkSession
    run = max(_runs(spark, root), default=0) + 1
    while path_exists(spark, f"{root}/run-{run}"):
        run += 1
    base = f"{root}/run-{run}"
    saved = {"objects": objects.withColumn("__db", F.lower("database_name")), "settings": settings.withColumn("__db", F.lower("database_name"))}
    known = saved["objects"].select("__db").union(saved["settings"].select("__db")).distinct()
    asked = requests.where(F.col("kind") == "backup").withColumn("__db", F.lower("database_name"))
    asked.join(known, "__db", "left_anti").drop("__db").write.parquet(f"{base}/rejected")

    earlier = stored_sets(spark, root).groupBy("medium").agg(F.max("position").alias("__last"))
    sets = remaining_sets(asked.join(known, "__db", "left_semi")).join(earlier, "medium", "left").withColumn(
        "position", F.col("position") + F.when(F.col("restarts"), 0).otherwise(F.coalesce("__last", F.lit(0)))).checkpoint()
    catalog = sets.join(labels(requests, settings).select("request_id", "name", "description"), "request_id")
    for table in SAVED:
        # A large database is spread over several files, a small one fills one.
        rows = saved[table].join(sets.select("__db", F.col("request_id").alias("set_request")), "__db").drop("__db")
        rows.hint("rebalance", "set_request").write.partitionBy("set_request").parquet(f"{base}/{table}")
        catalog = catalog.join(_saved_rows(spark, base, table, rows), "request_id", "left").fillna(0, [table])
    catalog.select(*SET_COLUMNS, "restarts", F.lit(run).alias("run")).write.parquet(f"{base}/sets")
    return stored_sets(spark, root)


def _saved_rows(spark: SparkSession, base: str, table: str, rows: DataFrame) -> DataFrame:
    """``(request_id, <table>)``: rows written for each request, counted on what was written."""
    written = spark.read.schema(rows.schema).parquet(f"{base}/{table}")
    return written.groupBy(F.col("set_request").alias("request_id")).agg(F.count(F.lit(1)).alias(table))


def read_set(spark: SparkSession, root: str, medium: str, position: int) -> dict[str, DataFrame]:
    """The saved ``objects`` and ``settings`` of one set, for a restore."""
    found = stored_sets(spark, root).where((F.col("medium") == medium.lower()) & (F.col("position") == position)).first()
    if found is None:
        raise LookupError(f"{medium} holds no set {position}")
    folder = f"{root}/run-{found['run']}"
    return {t: spark.read.parquet(f"{folder}/{t}").where(F.col("set_request") == found["request_id"]).drop("set_request") for t in SAVED}


def backup_run(spark: SparkSession, root: str) -> DataFrame:
    """Carry out all requested backups into a new, empty place; one row per set left at the end."""
    tables = (read_table(spark, root, t) for t in ("db_requests", "catalog_objects", "db_settings"))
    return run_backups(*tables, scratch_path(spark, "backups")).select(SET_COLUMNS)
