"""File-version operators: current versions, inventories, decoding and path parts.

``repo_files`` is the widest table (raw script bytes).  Every operator here
filters on path and branch *before* the one shuffle that picks current
versions, so content bytes of files a job does not need are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipyard.functions import paths as P
from shipyard.functions import text as TX
from shipyard.operators.fence import with_columns_once

FILE_KEY = ["project", "branch", "file_path"]

VERSION_COLUMNS = [
    "project", "branch", "file_path", "file_id", "commit_id", "committed_at",
    "ingested_at", "content", "size_bytes", "versions",
]


def on_default_branch(repo_files: DataFrame, projects: DataFrame) -> DataFrame:
    """Rows of ``repo_files`` on their project's default branch (a semi-join; projects is small)."""
    branches = projects.select("project", F.col("default_branch").alias("branch"))
    return repo_files.join(branches, ["project", "branch"], "left_semi")


def latest_versions(repo_files: DataFrame, with_versions: bool = True) -> DataFrame:
    """Current version of each (project, branch, file_path), one shuffle on that key.

    The winner has the greatest ``committed_at``, then ``ingested_at``, then ``file_id``,
    so a late older delivery never wins and arrival order does not matter.  Filtering
    ``row_number() == 1`` lets Spark keep only the best row per key on the map side
    before the shuffle, so even a path with a huge history is reduced early.
    ``versions`` (distinct file ids of the key) comes from a separate two-level
    aggregation on narrow columns, joined on the same key, and only when asked for.
    Exact copies tie and are identical.  Extra input columns are carried through;
    filter on path and branch before calling.
    """
    rows = repo_files.where(F.col("file_path").isNotNull())
    ordered = Window.partitionBy(*FILE_KEY).orderBy(F.desc("committed_at"), F.desc("ingested_at"), F.desc("file_id"))
    winners = rows.withColumn("__rn", F.row_number().over(ordered)).where(F.col("__rn") == 1).drop("__rn")
    if not with_versions:
        return winners
    counts = rows.groupBy(*FILE_KEY).agg(F.count_distinct("file_id").alias("versions"))
    return winners.join(counts, FILE_KEY)


def with_encoding(df: DataFrame, content: str = "content") -> DataFrame:
    """Add ``encoding``, ``text`` and ``error`` decoded from the raw bytes column."""
    with_enc = with_columns_once(df, {"encoding": TX.detect_encoding(F.col(content))})
    enc = F.col("encoding")
    return with_columns_once(
        with_enc, {"text": TX.decode_text(F.col(content), enc), "error": TX.decode_error(enc)}
    )


def decode_files(repo_files: DataFrame) -> DataFrame:
    """One decoded row per distinct file id: ``file_id, encoding, text, error``; never fails on bad bytes."""
    distinct = repo_files.select("file_id", "content").dropDuplicates(["file_id"])
    return with_encoding(distinct).select("file_id", "encoding", "text", "error")


def file_inventory(versions: DataFrame, extension: str = "sql") -> DataFrame:
    """Files whose extension matches (dots removed, case ignored; blank means all), with their length."""
    return versions.where(P.has_extension(F.col("file_path"), extension)).select(
        "project",
        "file_path",
        F.when(F.col("content").isNotNull(), F.col("size_bytes")).alias("length"),
    )


def path_parts(paths: DataFrame, col: str = "file_path") -> DataFrame:
    """Add ``directory``, ``file_name``, ``extension`` and ``module_name`` of a path column."""
    name = P.file_name(F.col(col))
    return (
        paths.withColumn("directory", P.directory(F.col(col)))
        .withColumn("file_name", name)
        .withColumn("extension", P.extension(F.col("file_name")))
        .withColumn("module_name", P.module_name(F.col("file_name")))
    )


def epoch_micros(col: str) -> F.Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, for numeric range frames."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})")


def late_versions(repo_files: DataFrame) -> DataFrame:
    """Versions that arrived after a newer version of the same file had already arrived.

    The smallest arrival time among rows with a strictly greater commit time is a
    suffix minimum in commit order: one window per file key, no pairwise join.
    Exact copies give the same answer and are removed after the (small) result.
    """
    newer = (
        Window.partitionBy(*FILE_KEY)
        .orderBy("__c")
        .rangeBetween(1, Window.unboundedFollowing)
    )
    return (
        repo_files.where(F.col("file_path").isNotNull())
        .select("file_id", *FILE_KEY, "committed_at", "ingested_at")
        .withColumn("__c", epoch_micros("committed_at"))
        .withColumn("newer_seen_at", F.min("ingested_at").over(newer))
        .where(F.col("newer_seen_at") < F.col("ingested_at"))
        .select("file_id", *FILE_KEY, "committed_at", "ingested_at", "newer_seen_at")
        .dropDuplicates(["file_id"])
    )
