"""Checkout folders and path checks: normalised roots, existence of paths, test script choice.

A checkout is known only through the delivered file versions: a path is a file
when a current version has that path, and a directory when it is a proper
ancestor of one.  Paths compare ignoring case, with ``/`` equal to ``\\`` and
trailing separators ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.functions import paths as P
from shipyard.operators import files as FO
from shipyard.operators.paths import ancestor_dirs, comparable, validate_paths
from shipyard.operators.ordering import number_within
from shipyard.sources.tables import read_table

#: Lower-case name of the file that installs the test framework.
FRAMEWORK_FILE = "tsqlt.class.sql"


def database_folder(root: Column) -> Column:
    """``root`` + ``database\\`` unless ``root`` (case ignored, trailing ``\\`` ignored) ends in ``database``."""
    ends = F.lower(F.rtrim(root, F.lit("\\"))).endswith("database")
    return F.when(ends, root).otherwise(F.concat(root, F.lit("database\\")))


def normalize_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each project's checkout folder with slashes normalised and its database script folder."""
    projects = read_table(spark, root, "projects")
    normalized = F.concat(P.strip_slashes(F.col("repo_root")), F.lit("\\"))
    return projects.select(
        "project", "repo_root", normalized.alias("normalized_root")
    ).withColumn("database_folder", database_folder(F.col("normalized_root")))


def current_paths(repo_files: DataFrame, projects: DataFrame) -> DataFrame:
    """Distinct comparable paths of current default-branch files (every path has a current version)."""
    rows = FO.on_default_branch(repo_files, projects).where(F.col("file_path").isNotNull())
    return rows.select("project", comparable(F.col("file_path")).alias("path_key")).distinct()


def path_validation(spark: SparkSession, root: str) -> DataFrame:
    """Does every test script the loader tried to load exist as a file in the checkout?"""
    load_runs, repo_files, projects = (read_table(spark, root, t) for t in ("load_runs", "repo_files", "projects"))
    expected = load_runs.select("project", F.col("script_path").alias("path")).distinct().select(
        "project", "path", F.lit(True).alias("expect_file"), F.lit(None).cast("boolean").alias("expect_directory")
    )
    files = current_paths(repo_files, projects)
    checked = validate_paths(expected, files, ancestor_dirs(files))
    return checked.select("project", "path", "is_file", "is_directory", "return_code")


def project_root_validation(spark: SparkSession, root: str) -> DataFrame:
    """Does each project's database script folder exist in its checkout?"""
    projects, repo_files = (read_table(spark, root, t) for t in ("projects", "repo_files"))
    base = F.concat(P.strip_trailing_slashes(F.coalesce(F.col("repo_root"), F.lit(""))), F.lit("\\"))
    expected = projects.select(
        "project",
        database_folder(base).alias("path"),
        F.lit(None).cast("boolean").alias("expect_file"),
        F.lit(True).alias("expect_directory"),
    )
    files = current_paths(repo_files, projects)
    checked = validate_paths(expected, files, ancestor_dirs(files))
    return checked.select("project", "path", "is_file", "is_directory", "return_code")


def scripts_in_folder(versions: DataFrame, folder: str = "database\\tests", include_framework: bool = False) -> DataFrame:
    """Test class scripts directly in ``folder`` (a suffix of the directory).

    ``versions`` holds current file versions with a ``has_content`` flag.  The folder
    compares ignoring case with ``/`` as ``\\``; files in its subfolders are not taken.
    The framework's own class file is left out unless ``include_framework``.
    """
    d = comparable(P.directory(F.col("file_path")))
    name = P.file_name(F.col("file_path"))
    wanted = folder.replace("/", "\\").lower().rstrip("\\")
    keep = F.col("has_content") & d.endswith(wanted) & (F.lower(P.extension(name)) == "sql")
    if not include_framework:
        keep = keep & (F.lower(name) != FRAMEWORK_FILE)
    return versions.where(keep).select("project", "file_path", F.regexp_replace(name, r"\.[^.]*$", "").alias("test_class"))


def test_script_selection(spark: SparkSession, root: str) -> DataFrame:
    """The test class scripts to load for each project, numbered in load order."""
    repo_files, projects = (read_table(spark, root, t) for t in ("repo_files", "projects"))
    rows = FO.on_default_branch(repo_files, projects).where(F.col("file_path").isNotNull())
    d = comparable(P.directory(F.col("file_path")))
    rows = rows.where(d.endswith("database\\tests"))
    narrow = rows.withColumn("has_content", F.col("content").isNotNull()).drop("content")
    current = FO.latest_versions(narrow, with_versions=False)
    return number_within(scripts_in_folder(current), ["project"], ["file_path"], "load_order")


def test_folder_selection(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Scripts directly in a folder (default: in every folder), the test framework's own file first.

    ``folder`` may be written in any case, with either separator, and with or without one at
    its end.  A folder in which no project has a current file at any depth is an error.
    """
    repo_files, projects = (read_table(spark, root, t) for t in ("repo_files", "projects"))
    rows = FO.on_default_branch(repo_files, projects).where(F.col("file_path").isNotNull())
    rows = rows.withColumn("folder", P.folded(P.directory(F.col("file_path"))))
    if folder is not None:
        wanted = folder.replace("/", "\\").lower().rstrip("\\")
        inside = F.rtrim(F.col("folder"), F.lit("\\"))
        if rows.where((inside == wanted) | inside.startswith(wanted + "\\")).isEmpty():
            raise LookupError(f"no project has a folder {folder}")
        rows = rows.where(inside == wanted)
    scripts = rows.where(P.has_extension(F.col("file_path"), "sql"))
    narrow = scripts.withColumn("has_content", F.col("content").isNotNull()).drop("content")
    name = P.file_name(F.col("file_path"))
    picked = FO.latest_versions(narrow, with_versions=False).where("has_content").select(
        "project", "folder", "file_path",
        F.regexp_replace(name, r"\.[^.]*$", "").alias("test_class"),
        (F.lower(name) == FRAMEWORK_FILE).alias("is_framework"),
    )
    return number_within(picked, ["project", "folder"], [~F.col("is_framework"), "file_path"], "load_order")
