"""The table of current file versions, kept up to date delivery by delivery.

Each run adds its deliveries: the newest version of every path with its bytes, all others
without.  A path's newest version overall is the newest of some run, so its bytes are always there, and
one new file costs no more than itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipyard.operators import files as FO
from shipyard.sources import changes
from shipyard.sources.tables import SCHEMAS, read_table
from shipyard.workspace import scratch_path


def _condensed(rows: DataFrame) -> DataFrame:
    """One row per version; only the newest of each path keeps its bytes."""
    ordered = Window.partitionBy(*FO.FILE_KEY).orderBy(F.desc("committed_at"), F.desc("ingested_at"), F.desc("file_id"))
    ranked = rows.where(F.col("file_path").isNotNull()).withColumns(
        {"__rank": F.row_number().over(ordered), "__before": F.lag("file_id").over(ordered)})
    kept = ranked.where((F.col("__rank") == 1) | (F.col("file_id") != F.col("__before")))
    return kept.withColumn("content", F.when(F.col("__rank") == 1, F.col("content"))).drop("__rank", "__before")


def merge_deliveries(deliveries: DataFrame, path: str, batch: int | None = None) -> None:
    """Merge delivered file versions into the table at ``path``; a batch merged again changes nothing."""
    changes.add_changes(_condensed(deliveries.select(SCHEMAS["repo_files"].names)), path, batch)


def current_versions(spark: SparkSession, path: str) -> DataFrame:
    """The current version of every (project, branch, file_path) delivered to the table at ``path``."""
    return FO.latest_versions(changes.read_changes(spark, path, SCHEMAS["repo_files"])).select(*FO.VERSION_COLUMNS)


def compact_versions(spark: SparkSession, path: str) -> None:
    """Gather the earlier runs' rows that still count, so that readers open fewer files."""
    changes.compact(spark, path, SCHEMAS["repo_files"], _condensed)


def latest_file_versions(spark: SparkSession, root: str) -> DataFrame:
    """Write all delivered versions to a new table and return the current version of every path."""
    path = scratch_path(spark, "file-versions")
    merge_deliveries(read_table(spark, root, "repo_files"), path)
    return current_versions(spark, path)
