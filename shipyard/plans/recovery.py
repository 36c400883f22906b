"""Which backups bring a database to a point in time: one full, one differential, then logs.

The log backup that follows a backup depends only on where that backup ends, never on the
request.  So every backup gets one successor, and requests walk those links by doubling: a
chain of n log backups takes about log2(n) rounds, however many requests share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.operators.ordering import greatest_up_to
from shipyard.plans.backups import FULL
from shipyard.sources.tables import read_table
from shipyard.workspace import checkpoint_root

DIFFERENTIAL = 5
LOG = 2


def _latest(value: str) -> Column:
    """Sorts by ``value``, then by smallest backup id."""
    return F.struct(F.col(value), (-F.col("backup_id")).alias("minus_id"))


def log_successors(history: DataFrame) -> DataFrame:
    """``(backup_id, next_id, peak)``: the log backup restored after each backup, if any, and when the backup finished.

    It starts at or before the end of the backup and reaches furthest beyond it.
    """
    ends = history.select("backup_id", "db", F.col("last_lsn").alias("at"), F.col("backup_finish").alias("peak"))
    logs = history.where(F.col("backup_type") == LOG).select(
        "db", F.col("first_lsn").alias("at"), _latest("last_lsn").alias("found"))
    following = greatest_up_to(ends, logs, ["db"]).where(F.col("last.last_lsn") > F.col("at"))
    return following.select("backup_id", (-F.col("last.minus_id")).alias("next_id"), "peak")


def chains(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Steps ``(request_id, step, backup_id, backup_type, media_path, reached)`` of every restore request.

    A request without a full backup gives one step 0 without a backup.
    """
    checkpoint_root(requests.sparkSession)
    history = history.withColumn("db", F.lower("database_name"))
    asked = requests.where(F.col("kind") == "restore").select(
        "request_id", F.lower("database_name").alias("db"), F.col("requested_at").alias("at"))
    finished = history.select(
        "db", "backup_type", F.col("first_lsn"), F.col("differential_base_lsn").alias("base"),
        F.col("backup_finish").alias("at"),
        F.struct("backup_finish", (-F.col("backup_id")).alias("minus_id"), "first_lsn").alias("found"))
    fulls = finished.where(F.col("backup_type") == FULL).select("db", "at", "found")
    based = greatest_up_to(asked, fulls, ["db"]).select(
        "request_id", "db", "at", (-F.col("last.minus_id")).alias("full_id"), F.col("last.first_lsn").alias("base"))
    differentials = finished.where((F.col("backup_type") == DIFFERENTIAL) & F.col("base").isNotNull()).select("db", "base", "at", "found")
    starts = greatest_up_to(based, differentials, ["db", "base"]).select(
        "request_id", "at", "full_id", (-F.col("last.minus_id")).alias("differential_id")).checkpoint()

    steps = starts.where("full_id is not null").select(
        "request_id", "at", F.when(F.col("differential_id").isNull(), 1).otherwise(2).alias("step"),
        F.coalesce("differential_id", "full_id").alias("backup_id"))
    # A full backup with a differential after it is never a last step, so it has no time to reach.
    before = starts.where("full_id is not null and differential_id is not null").select(
        "request_id", F.lit(None).cast("timestamp_ntz").alias("at"), F.lit(1).alias("step"), F.col("full_id").alias("backup_id"))
    # A jump leads 2^k backups on; ``peak`` is the latest finish among those it leaves behind.
    jumps, length = log_successors(history).checkpoint(), 1
    while True:
        further = steps.join(jumps, "backup_id").where(F.col("peak") < F.col("at")).select(
            "request_id", "at", (F.col("step") + length).alias("step"), F.col("next_id").alias("backup_id")).checkpoint()
        if further.isEmpty():
            break
        steps = steps.unionByName(further)
        onward = jumps.select(F.col("backup_id").alias("next_id"), F.col("next_id").alias("far_id"), F.col("peak").alias("far_peak"))
        jumps = jumps.join(onward, "next_id").select(
            "backup_id", F.col("far_id").alias("next_id"), F.greatest("peak", "far_peak").alias("peak")).checkpoint()
        length *= 2

    found = steps.unionByName(before).join(history.select("backup_id", "backup_type", "media_path", "backup_finish"), "backup_id")
    # A chain stops at the first backup that finishes late enough, so any such step is its last.
    reached = found.groupBy("request_id").agg(F.max(F.col("backup_finish") >= F.col("at")).alias("reached"))
    columns = ["request_id", "step", "backup_id", "backup_type", "media_path", "reached"]
    hopeless = starts.where("full_id is null").select(
        "request_id", F.lit(0).alias("step"), F.lit(None).cast("long").alias("backup_id"),
        F.lit(None).cast("short").alias("backup_type"), F.lit(None).cast("string").alias("media_path"), F.lit(False).alias("reached"))
    return found.join(reached, "request_id").select(columns).unionByName(hopeless)


def restore_chain(spark: SparkSession, root: str) -> DataFrame:
    """The full, differential and log backups to restore, in order, for each restore request."""
    return chains(*(read_table(spark, root, t) for t in ("db_requests", "backup_history")))
