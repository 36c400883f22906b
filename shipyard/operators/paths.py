"""Path operators: slash normalisation and existence checks against an inventory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipyard.functions import paths as P


def with_normalized_path(
    df: DataFrame, col: str, prefix: str | None = "", suffix: str | None = "", out: str = "normalized_path",
    subfolder: str | None = None,
) -> DataFrame:
    """Strip every leading and trailing ``\\`` and ``/``, then add ``prefix`` and ``suffix``.

    NULL counts as empty.  With ``subfolder``, it is appended (followed by ``suffix``)
    unless the path, case and trailing separators ignored, already ends with it.
    The result is a label; a leading ``/`` of a POSIX location is stripped too.
    """
    core = P.strip_slashes(F.col(col))
    base = F.concat(F.lit(prefix or ""), core, F.lit(suffix or ""))
    if subfolder:
        ends = F.lower(F.rtrim(base, F.lit("\\/"))).endswith(subfolder.lower())
        base = F.when(ends, base).otherwise(F.concat(base, F.lit(subfolder), F.lit(suffix or "")))
    return df.withColumn(out, base)


def comparable(path: Column) -> Column:
    """Folded path without trailing separators, the form in which paths are compared."""
    return F.rtrim(P.folded(path), F.lit("\\"))


def ancestor_dirs(paths: DataFrame) -> DataFrame:
    """Distinct proper ancestors ``(project, path_key)`` of comparable paths ``(project, path_key)``."""
    parts = F.split(F.col("path_key"), r"\\")
    idx = F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1)))
    ancestors = F.transform(idx, lambda i: F.array_join(F.slice(parts, 1, i), "\\"))
    exploded = paths.where(F.size(parts) > 1).select("project", F.explode(ancestors).alias("a"))
    return (
        exploded.select("project", F.rtrim("a", F.lit("\\")).alias("path_key"))
        .where(F.col("path_key") != "")
        .distinct()
    )


def validate_paths(expected: DataFrame, files: DataFrame, dirs: DataFrame) -> DataFrame:
    """Existence flags and return code of expected paths against an inventory.

    ``expected`` has ``project, path, expect_file, expect_directory`` (NULL expectation:
    none); ``files`` and ``dirs`` have ``project, path_key``.  The return code is -1 for
    a NULL or blank path, a path that does not exist, or one that contradicts a
    non-NULL expectation, else 0; the flags always report what was found.
    """
    key = F.when(F.length(F.trim("path")) > 0, comparable(F.col("path")))
    e = expected.withColumn("path_key", key)
    found = (
        e.join(files.withColumn("is_file", F.lit(True)), ["project", "path_key"], "left")
        .join(dirs.withColumn("is_directory", F.lit(True)), ["project", "path_key"], "left")
        .withColumn("is_file", F.coalesce("is_file", F.lit(False)))
        .withColumn("is_directory", F.coalesce("is_directory", F.lit(False)))
    )
    contradicts = (
        (F.col("expect_file").isNotNull() & (F.col("expect_file") != F.col("is_file")))
        | (F.col("expect_directory").isNotNull() & (F.col("expect_directory") != F.col("is_directory")))
    )
    rc = (
        F.when(F.col("path_key").isNull(), F.lit(-1))
        .when(~F.col("is_file") & ~F.col("is_directory"), F.lit(-1))
        .when(contradicts, F.lit(-1))
        .otherwise(F.lit(0))
    )
    return found.withColumn("return_code", rc.cast("int"))
