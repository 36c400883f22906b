"""Reports over delivered script versions: encodings, duplicates, churn, drift and lateness.

Reports that need only facts about a file's bytes (encoding, hash, length) compute
them on the scan side and drop the bytes before the current-version shuffle, so the
shuffle moves a few narrow columns per version instead of whole scripts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.functions import text as TX
from shipyard.operators import files as FO
from shipyard.operators import scripts as SO
from shipyard.operators.ordering import top_k_within
from shipyard.plans import deployment as D
from shipyard.sources.tables import read_table

# Longest path the deployment tools accept, in characters.
MAX_PATH_CHARS = 260


def content_sha256(col: str = "content") -> F.Column:
    return F.sha2(F.col(col), 256)


def _narrow_versions(repo_files: DataFrame, **derived: F.Column) -> DataFrame:
    """Current versions keyed by (project, branch, file_path) carrying only narrow columns."""
    cols = ["file_id", *FO.FILE_KEY, "committed_at", "ingested_at", "size_bytes"]
    narrow = repo_files.where(F.col("file_path").isNotNull()).select(*cols, *[c.alias(n) for n, c in derived.items()])
    return FO.latest_versions(narrow, with_versions=False)


def encoding_report(spark: SparkSession, root: str) -> DataFrame:
    """Current files per project by detected encoding, with their total size."""
    repo_files = read_table(spark, root, "repo_files")
    current = _narrow_versions(repo_files, encoding=TX.detect_encoding(F.col("content")))
    return current.groupBy("project", "encoding").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("bytes"),
    )


def duplicate_scripts(spark: SparkSession, root: str) -> DataFrame:
    """Script contents shared byte for byte by two or more current files (grouped by SHA-256 and length)."""
    repo_files = read_table(spark, root, "repo_files")
    current = _narrow_versions(
        repo_files,
        content_sha256=content_sha256(),
        n_bytes=F.octet_length("content").cast("long"),
    ).where("n_bytes > 0")
    return (
        current.groupBy("content_sha256", "n_bytes")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("project").alias("projects"))
        .where(F.col("copies") >= 2)
        .select("content_sha256", "copies", "projects", F.col("n_bytes").alias("size_bytes"))
    )


def long_path_report(spark: SparkSession, root: str) -> DataFrame:
    """Current file paths longer than the 260-character limit, on every branch."""
    repo_files = read_table(spark, root, "repo_files")
    long_rows = repo_files.where(F.char_length("file_path") > MAX_PATH_CHARS).select(*FO.FILE_KEY).distinct()
    return long_rows.select(*FO.FILE_KEY, F.char_length("file_path").alias("path_length"))


def late_file_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versions that arrived after a newer version of the same file had already arrived."""
    return FO.late_versions(read_table(spark, root, "repo_files"))


def file_churn_topk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per project, the ``k`` paths with the most distinct commits across branches."""
    repo_files = read_table(spark, root, "repo_files")
    churn = (
        repo_files.where(F.col("file_path").isNotNull())
        .groupBy("project", "file_path")
        .agg(F.count_distinct("commit_id").alias("versions"))
    )
    top = top_k_within(churn, ["project"], [F.desc("versions"), F.asc("file_path")], k, salt_by=["file_path"])
    return top.select("project", F.col("rank").cast("int"), "file_path", "versions")


def commit_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per project and commit day: distinct commits, file versions and paths."""
    repo_files = read_table(spark, root, "repo_files")
    return (
        repo_files.withColumn("day", F.to_date("committed_at"))
        .groupBy("project", "day")
        .agg(
            F.count_distinct("commit_id").alias("commits"),
            F.count_distinct("file_id").alias("file_versions"),
            F.count_distinct("file_path").alias("files"),
        )
    )


def branch_drift(spark: SparkSession, root: str, other_branch: str = "develop") -> DataFrame:
    """Current files that differ between each project's default branch and ``other_branch``.

    Contents are compared by SHA-256 and length, computed before the shuffle.
    """
    repo_files, projects = (read_table(spark, root, t) for t in ("repo_files", "projects"))
    sides = projects.where(F.col("default_branch") != F.lit(other_branch)).select("project", "default_branch")
    rows = repo_files.join(sides, "project").where(
        (F.col("branch") == F.col("default_branch")) | (F.col("branch") == F.lit(other_branch))
    )
    digest = F.when(
        F.col("content").isNotNull(),
        F.concat(content_sha256(), F.lit(":"), F.octet_length("content").cast("string")),
    )
    current = _narrow_versions(rows, digest=digest, on_default=F.col("branch") == F.col("default_branch"))
    on_default = F.col("on_default")
    paired = current.groupBy("project", "file_path").agg(
        F.max(F.when(on_default, F.lit(1))).alias("d_here"),
        F.max(F.when(~on_default, F.lit(1))).alias("o_here"),
        F.max(F.when(on_default, F.col("digest"))).alias("d_digest"),
        F.max(F.when(~on_default, F.col("digest"))).alias("o_digest"),
    )
    status = (
        F.when(F.col("o_here").isNull(), F.lit("only_default"))
        .when(F.col("d_here").isNull(), F.lit("only_other"))
        .when(F.col("d_digest").eqNullSafe(F.col("o_digest")), F.lit("same"))
        .otherwise(F.lit("different"))
    )
    return paired.select("project", "file_path", status.alias("status"))


def stage_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per project and stage: current script files an upgrade considers and their bytes."""
    repo_files, projects = (read_table(spark, root, t) for t in ("repo_files", "projects"))
    rows = SO.classify_scripts(SO.exclude_paths(D.default_branch_sql(repo_files, projects)))
    current = FO.latest_versions(rows.drop("content"), with_versions=False)
    return current.groupBy("project", "sortby", "module_type").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("bytes"),
    )


def module_name_check(spark: SparkSession, root: str) -> DataFrame:
    """Modules whose file name differs (case ignored) from the object name they declare."""
    repo_files, projects = (read_table(spark, root, t) for t in ("repo_files", "projects"))
    modules = D.assessed_candidates(repo_files, projects).where(
        F.col("reject_stage").isNull() & F.col("module_type").isin(*SO.MODULE_TYPES)
    )
    named = FO.path_parts(modules).withColumn("declared_name", TX.declared_name(F.col("body")))
    return named.where(F.lower("declared_name") != F.lower("module_name")).select(
        "project", "file_path", "module_name", "declared_name"
    )


# Catalog type codes of modules: procedures, views and the three kinds of functions.
MODULE_TYPE_CODES = ("P", "V", "FN", "IF", "TF")


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Module names only in the repository, only in the target database, or in both."""
    repo_files, projects, catalog = (read_table(spark, root, t) for t in ("repo_files", "projects", "catalog_objects"))
    paths = SO.classify_scripts(SO.exclude_paths(D.default_branch_sql(repo_files, projects).select("project", "file_path")))
    repo = (
        FO.path_parts(paths.where(F.col("module_type").isin(*SO.MODULE_TYPES)))
        .select("project", F.lower("module_name").alias("name"))
        .distinct()
        .withColumn("in_repo", F.lit(True))
    )
    db = (
        catalog.where(F.trim("type_code").isin(*MODULE_TYPE_CODES))
        .select("project", F.lower("object_name").alias("name"))
        .distinct()
        .withColumn("in_db", F.lit(True))
    )
    both = repo.join(db, ["project", "name"], "full")
    status = (
        F.when(F.col("in_repo") & F.col("in_db"), F.lit("both"))
        .when(F.col("in_repo"), F.lit("repo_only"))
        .otherwise(F.lit("db_only"))
    )
    return both.select("project", "name", status.alias("status"))


def statement_reuse_across_projects(spark: SparkSession, root: str) -> DataFrame:
    """Planned statements that appear verbatim in the plans of two or more projects."""
    repo_files, projects, catalog = (read_table(spark, root, t) for t in ("repo_files", "projects", "catalog_objects"))
    usable = D.assessed_candidates(repo_files, projects).where(F.col("reject_stage").isNull())
    is_module = F.col("module_type").isin(*SO.MODULE_TYPES)

    def digest(statement: Column) -> Column:
        return F.struct(F.sha2(F.encode(statement, "UTF-8"), 256).alias("statement_sha256"), F.char_length(statement).alias("statement_length"))

    # Digests of both forms a module can take are made first, so the catalog lookup moves no text.
    modules = FO.path_parts(usable.where(is_module)).select(
        "project", F.lower("module_name").alias("__name"),
        *[digest(TX.leading_verb_replaced(F.col("body"), F.lit(verb))).alias(verb) for verb in ("create", "alter")],
    ).join(SO.catalog_names(catalog).withColumn("__exists", F.lit(True)), ["project", "__name"], "left")
    planned = modules.select("project", F.when(F.col("__exists"), F.col("alter")).otherwise(F.col("create")).alias("d"))
    batches = usable.where(~is_module).select("project", F.explode("statements").alias("s")).select("project", digest(F.col("s")).alias("d"))
    rows = planned.unionByName(batches).select("project", "d.*")
    return (
        rows.groupBy("statement_sha256", "statement_length")
        .agg(F.count_distinct("project").alias("projects"), F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("projects") >= 2)
        .select("statement_sha256", "projects", "occurrences", F.col("statement_length").cast("int"))
    )


def catalog_case_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Object names of a target database that collide when case is ignored."""
    catalog = read_table(spark, root, "catalog_objects")
    return (
        catalog.groupBy("project", F.lower("object_name").alias("name"))
        .agg(F.count_distinct("object_name").alias("spellings"), F.count(F.lit(1)).alias("objects"))
        .where(F.col("spellings") >= 2)
    )
