"""Release decisions that combine the upgrade plan, tests, framework and backups per project."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.plans import deployment as D
from shipyard.plans import settings as S
from shipyard.plans import testing as TT
from shipyard.sources.tables import read_table


def promotion(projects: DataFrame, upgrade_summary: DataFrame, framework: DataFrame, gate: DataFrame) -> DataFrame:
    """Per project: deployable plan, framework install, passing tests and ``ready``."""
    out = (
        projects.select("project")
        .join(upgrade_summary.select("project", "deployable"), "project", "left")
        .join(framework.select("project", F.col("needs_install").alias("framework_install")), "project", "left")
        .join(gate.select("project", F.col("promote").alias("tests_pass")), "project", "left")
    )
    return out.withColumn("ready", F.col("deployable") & F.col("tests_pass"))


def dev_promotion(spark: SparkSession, root: str) -> DataFrame:
    """Test-gated promotion decision per project; nothing is executed."""
    names = ("projects", "repo_files", "test_runs", "test_results", "load_runs")
    projects, repo_files, runs, results, loads = (read_table(spark, root, t) for t in names)
    summ = D.upgrade_summary_of(repo_files, projects)
    framework = TT.framework_decisions(repo_files, projects)
    gate = TT.gate(projects, runs, results, loads)
    return promotion(projects, summ, framework, gate).select(
        "project", "deployable", "framework_install", "tests_pass", "ready"
    )


def write_promotion(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the decisions under ``out``, replacing those of an earlier run; returns them as written."""
    dev_promotion(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def project_health_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per project: code, plan, test, framework and backup state together."""
    names = ("projects", "repo_files", "test_runs", "test_results", "load_runs", "backup_sets", "db_settings")
    projects, repo_files, runs, results, loads, sets, settings = (read_table(spark, root, t) for t in names)
    last_commit = repo_files.groupBy("project").agg(F.max("committed_at").alias("last_commit_at"))
    summ = D.upgrade_summary_of(repo_files, projects)
    gate = TT.gate(projects, runs, results, loads)
    framework = TT.framework_decisions(repo_files, projects)
    full = sets.where(F.col("backup_type") == 1).groupBy("database_name").agg(F.max("backup_finish").alias("last_full"))
    backups = S.environment_databases(full).groupBy("project").agg(F.max("last_full").alias("last_full_backup"))
    drift = S.drift(settings).select("project", "drift")
    out = (
        projects.select("project")
        .join(last_commit, "project", "left")
        .join(summ.select("project", "rejects", "deployable"), "project", "left")
        .join(gate.select("project", "promote"), "project", "left")
        .join(framework.select("project", F.col("needs_install").alias("framework_install")), "project", "left")
        .join(backups, "project", "left")
        .join(drift, "project", "left")
    )
    return out.select(
        "project", "last_commit_at", "rejects", "deployable", "promote", "framework_install",
        "last_full_backup", F.coalesce("drift", F.lit(False)).alias("drift"),
    )
