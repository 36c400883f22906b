"""Snapshots of the release metadata tables: write a numbered set, list sets, restore one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipyard.sources import snapshots as SN
from shipyard.sources.tables import read_table
from shipyard.workspace import scratch_path

# Tables saved by a metadata snapshot and the database name the sets are filed under.
META_TABLES = ("catalog_objects", "foreign_keys", "db_settings")
META_DATABASE = "release_meta"


def write_meta_snapshot(
    spark: SparkSession, root: str, snapshot_root: str, overwrite: bool = False
) -> DataFrame:
    """Save the metadata tables of ``root`` as the next set under ``snapshot_root``."""
    tables = {t: read_table(spark, root, t) for t in META_TABLES}
    manifest = SN.write_snapshot(spark, tables, snapshot_root, META_DATABASE, overwrite=overwrite)
    return manifest.select(*SN.REPORT_COLUMNS)


def snapshot_write(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the metadata tables into a new, empty snapshot folder; returns the manifest."""
    return write_meta_snapshot(spark, root, scratch_path(spark, "snapshots"))
