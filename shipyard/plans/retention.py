"""Which backups can be deleted while every database stays restorable to each moment of its last days.

The backups that a restore needs change only when a backup finishes.  So the moments right at and right
after each finish stand for the whole window, and the restore chains of those moments tell what is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.plans.recovery import chains
from shipyard.sources.tables import read_table

HISTORY = ["backup_id", "database_name", "backup_type", "backup_finish", "media_path"]


def moments(history: DataFrame, days: int) -> DataFrame:
    """Restore requests ``(request_id, kind, database_name, requested_at)`` that stand for every moment of each database's window."""
    db = F.lower("database_name")
    window = history.groupBy(db.alias("db")).agg(F.max("backup_finish").alias("end")).withColumn("start", F.col("end") - F.expr(f"INTERVAL {days} DAYS"))
    finished = history.select(db.alias("db"), "backup_finish").distinct().join(window, "db").where("backup_finish >= start")
    after = F.col("backup_finish") + F.expr("INTERVAL '0.000001' SECOND")
    every = finished.select("db", "end", F.explode(F.array("start", "backup_finish", after)).alias("at")).where("at <= end").distinct()
    return every.select(F.concat_ws("|", "db", "at").alias("request_id"), F.lit("restore").alias("kind"), F.col("db").alias("database_name"), F.col("at").alias("requested_at"))


def deletable(history: DataFrame, days: int = 7) -> DataFrame:
    """All backups with ``deletable``: no restore to a moment of the last ``days`` needs them or their file."""
    needed = chains(moments(history, days), history).where("backup_id is not null").select("backup_id").distinct()
    files = history.join(needed, "backup_id", "left_semi").select(F.lower("media_path").alias("__file")).distinct().withColumn("__needed", F.lit(True))
    return history.withColumn("__file", F.lower("media_path")).join(files, "__file", "left").select(*HISTORY, F.col("__needed").isNull().alias("deletable"))


def deletable_backups(spark: SparkSession, root: str) -> DataFrame:
    """Every backup, and whether it can be deleted without losing a moment of its database's last week."""
    return deletable(read_table(spark, root, "backup_history"))
