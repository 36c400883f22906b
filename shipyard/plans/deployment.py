"""Upgrade planning: from delivered script versions to an ordered list of statements.

For every project, the current ``.sql`` files on the default branch that an upgrade
deploys are decoded, normalised and either cut to one module definition (procedures,
functions, views; ``create`` or ``alter`` chosen against the target catalog) or split
into batches at GO lines (plain scripts).  Statements are numbered per project by
stage, path and batch.  Files that cannot be used are quarantined with a reason
instead of failing the job, and a per-project summary says whether the project can be
deployed.  Statement text is data here and is never executed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.functions import paths as P
from shipyard.functions import text as TX
from shipyard.operators import files as FO
from shipyard.operators import scripts as SO
from shipyard.operators.fence import with_columns_once
from shipyard.operators.ordering import running_within
from shipyard.sources.tables import read_table
from shipyard.workspace import scratch_folder

PLAN_COLUMNS = [
    "project", "step_no", "sortby", "module_type", "module_name", "file_path", "ident",
    "action", "sql_statement",
]
REJECT_COLUMNS = ["project", "file_path", "module_type", "stage", "error"]


def default_branch_sql(repo_files: DataFrame, projects: DataFrame) -> DataFrame:
    """Default-branch rows of ``.sql`` files (extension case ignored)."""
    rows = FO.on_default_branch(repo_files, projects)
    return rows.where(F.col("file_path").isNotNull() & P.has_extension(F.col("file_path"), "sql"))


def typed_current_files(repo_files: DataFrame, projects: DataFrame) -> DataFrame:
    """Current versions of the files an upgrade considers, typed by stage.

    Exclusion and classification look only at the path, so they run before the
    current-version shuffle and the bytes of other files never move.
    """
    return typed_current(default_branch_sql(repo_files, projects))


def typed_current(sql_files: DataFrame, rules=SO.DEFAULT_STAGE_RULES) -> DataFrame:
    """Current versions of the given script files that lie in a stage folder."""
    return FO.latest_versions(SO.classify_scripts(SO.exclude_paths(sql_files), rules), with_versions=False)


def decoded_candidates(repo_files: DataFrame, projects: DataFrame) -> DataFrame:
    """Typed current files with ``encoding``, ``text`` and decode ``error``."""
    return FO.with_encoding(typed_current_files(repo_files, projects))


def assess(decoded: DataFrame) -> DataFrame:
    """Take every decoded candidate through normalisation and cutting in one row pipeline.

    Adds ``content`` (normalised text), ``norm_error``, ``body`` (module text from its
    marker to the next GO line), ``extract_error``, the ``reject_stage`` and
    ``reject_error`` of a file an upgrade cannot use, and ``statements``: the module
    body, or the script's non-empty batches.  Plan rows and rejects both come from
    this one pass, so the bytes are decoded and normalised once per file.
    """
    ok = F.col("error").isNull()
    blank = TX.is_blank(F.col("text"))
    is_module = F.col("module_type").isin(*SO.MODULE_TYPES)
    normalized = with_columns_once(
        decoded,
        {
            "content": F.when(ok & ~blank, TX.normalize_text(F.col("text"), F.col("module_type"))),
            "norm_error": F.when(ok & blank, F.lit("empty")),
        },
    )
    cut = with_columns_once(
        normalized,
        {"body": F.when(is_module & F.col("content").isNotNull(), TX.extract_module(F.col("content"), F.col("module_type")))},
    )
    extract_error = F.when(is_module & F.col("content").isNotNull() & F.col("body").isNull(), F.lit("no marker"))
    stage = (
        F.when(F.col("error").isNotNull(), F.lit("decode"))
        .when(F.col("norm_error").isNotNull(), F.lit("normalize"))
        .when(F.col("extract_error").isNotNull(), F.lit("extract"))
    )
    statements = F.when(is_module, F.array(F.col("body"))).otherwise(TX.split_batches(F.col("content")))
    return (
        cut.withColumn("extract_error", extract_error)
        .withColumn("reject_stage", stage)
        .withColumn("reject_error", F.coalesce("error", "norm_error", "extract_error"))
        .withColumn("statements", F.when(F.col("reject_stage").isNull(), statements))
    )


def assessed_candidates(repo_files: DataFrame, projects: DataFrame) -> DataFrame:
    return assess(decoded_candidates(repo_files, projects))


def counted(assessed: DataFrame) -> DataFrame:
    """Assessed files with ``n``, the number of their statements, in place of the statements."""
    return assessed.withColumn("n", F.size("statements")).drop("statements")


def file_facts(files: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """One narrow row per usable file: its action and the statements of earlier files of its project and branch.

    Without a ``catalog`` the target is a new database, so every module is created.

    ``files`` are :func:`counted`; the result is ``(project, branch, file_path, module_name, action, offset)``.
    The running sum of statement counts (parallel even when one project holds most files) and
    the catalog lookup both work on these narrow rows, never on statement text.  The sum runs
    at once, the lookup when the result is read.
    """
    is_module = F.col("module_type").isin(*SO.MODULE_TYPES)
    usable = files.where(F.col("reject_stage").isNull()).select("project", "branch", "sortby", "module_type", "file_path", "n")
    running = running_within(usable, ["project", "branch"], ["sortby", "file_path"], {"upto": ("sum", "n")})
    named = FO.path_parts(running).withColumn("__name", F.when(is_module, F.lower("module_name"))).withColumn(
        "__exists", F.lit(None).cast("boolean"))
    if catalog is not None:
        names = SO.catalog_names(catalog).withColumn("__exists", F.lit(True))
        named = named.drop("__exists").join(names, ["project", "__name"], "left")
    action = (
        F.when(~is_module, F.lit("run"))
        .when(F.col("__exists").isNotNull(), F.lit("alter"))
        .otherwise(F.lit("create"))
    )
    return named.select(
        "project", "branch", "file_path", "module_name", action.alias("action"), (F.col("upto") - F.col("n")).alias("offset")
    )


def numbered_plan(
    assessed: DataFrame, catalog: DataFrame | None, keep: tuple[str, ...] = (), files: DataFrame | None = None
) -> DataFrame:
    """The ordered plan: ``step_no`` = statements of earlier files of the project and branch + batch number.

    ``keep`` may name ``branch`` where several branches are planned at once.  ``files`` may give
    the same files :func:`counted`, where that is cheaper than counting ``assessed``.

    Statement rows meet the per-file facts in one equi-join on the file key; they are
    not sorted, ranked or written for the numbering.
    """
    is_module = F.col("module_type").isin(*SO.MODULE_TYPES)
    rows = assessed.where(F.col("reject_stage").isNull()).select(
        "project", "branch", "sortby", "module_type", "file_path",
        F.posexplode("statements").alias("__pos", "__stmt"),
    )
    facts = file_facts(counted(assessed) if files is None else files, catalog)
    joined = rows.join(facts, ["project", "branch", "file_path"])
    ident = (F.col("__pos") + 1).cast("int")
    statement = F.when(is_module, TX.leading_verb_replaced(F.col("__stmt"), F.col("action"))).otherwise(F.col("__stmt"))
    return joined.select(
        "project", *keep,
        (F.col("offset") + ident).cast("int").alias("step_no"),
        "sortby", "module_type", "module_name", "file_path",
        ident.alias("ident"), "action", statement.alias("sql_statement"),
    )


def rejects(assessed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Candidates an upgrade cannot use, with the failing stage and reason."""
    return assessed.where(F.col("reject_stage").isNotNull()).select(
        "project", *keep, "file_path", "module_type", F.col("reject_stage").alias("stage"), F.col("reject_error").alias("error")
    )


def file_counts(repo_files: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project: current ``.sql`` files listed, kept by exclusion and also classified.

    A current version exists for every distinct path, so the counts need only the
    distinct paths (no content, no version choice).
    """
    paths = default_branch_sql(repo_files, projects).select("project", "file_path").distinct()
    kept = ~SO.excluded(F.col("file_path"))
    sortby, _ = SO.stage_of(F.col("file_path"))
    return paths.groupBy("project").agg(
        F.count(F.lit(1)).alias("files_listed"),
        F.count_if(kept).alias("files_kept"),
        F.count_if(kept & sortby.isNotNull()).alias("files_classified"),
    )


def summary(projects: DataFrame, counts: DataFrame, outcome: DataFrame) -> DataFrame:
    """One row per project: file counts, statements, rejects and ``deployable``.

    ``outcome`` has ``project, statements, rejects`` per project.
    """
    out = projects.select("project").join(counts, "project", "left").join(outcome, "project", "left")
    out = out.fillna(0, ["files_listed", "files_kept", "files_classified", "statements", "rejects"])
    return out.select(
        "project",
        *[F.col(c).cast("long").alias(c) for c in ("files_listed", "files_kept", "files_classified", "statements", "rejects")],
        (F.col("rejects") == 0).alias("deployable"),
    )


def outcome_counts(assessed: DataFrame) -> DataFrame:
    """Statements planned and files rejected per project, without building the plan rows."""
    return _count_outcomes(assessed.select("project", *_outcome()))


def _outcome() -> tuple[Column, Column]:
    """What an assessed file adds to its project: ``n`` statements, or ``unusable``.

    A usable file gives one statement per element of ``statements``, as in the plan.
    """
    unusable = F.col("reject_stage").isNotNull()
    return F.when(unusable, 0).otherwise(F.size("statements")).alias("n"), unusable.alias("unusable")


def _count_outcomes(files: DataFrame) -> DataFrame:
    return files.groupBy("project").agg(F.sum("n").alias("statements"), F.count_if("unusable").alias("rejects"))


def upgrade_summary_of(repo_files: DataFrame, projects: DataFrame) -> DataFrame:
    """Per-project summary.

    Every delivered version is assessed where it is read, so choosing the current ones
    shuffles two numbers a file and no script text.
    """
    scripts = SO.classify_scripts(SO.exclude_paths(default_branch_sql(repo_files, projects)))
    narrow = assess(FO.with_encoding(scripts)).select("file_id", *FO.FILE_KEY, "committed_at", "ingested_at", *_outcome())
    return summary(projects, file_counts(repo_files, projects), _count_outcomes(FO.latest_versions(narrow, with_versions=False)))


@contextmanager
def staged_once(assessed: DataFrame, name: str) -> Iterator[DataFrame]:
    """Assessed candidates, written once without the texts that only led to their statements.

    The written copy is removed when the block ends.
    """
    with scratch_folder(assessed.sparkSession, name) as path:
        assessed.drop("text", "content", "body").write.parquet(path)
        yield assessed.sparkSession.read.parquet(path)


def write_upgrade(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Plan every project's upgrade and write ``plan``, ``rejects`` and ``summary`` under ``out``.

    The assessed candidates are staged once in the checkpoint folder, so plan, rejects
    and summary read them instead of repeating the current-version shuffle and decoding,
    and removed at the end.
    Returns the plan as written.
    """
    repo_files, projects, catalog = (read_table(spark, root, t) for t in ("repo_files", "projects", "catalog_objects"))
    with staged_once(assessed_candidates(repo_files, projects), "upgrade-candidates") as assessed:
        numbered_plan(assessed, catalog).write.mode("overwrite").parquet(f"{out}/plan")
        rejects(assessed).write.mode("overwrite").parquet(f"{out}/rejects")
        summary(projects, file_counts(repo_files, projects), outcome_counts(assessed)).write.mode("overwrite").parquet(
            f"{out}/summary"
        )
    return spark.read.parquet(f"{out}/plan")


# ----------------------------------------------------------------------------
# Jobs, each (spark, root) -> DataFrame over the tables in ``root``.
# ----------------------------------------------------------------------------

def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def staged_candidates(repo_files: DataFrame, projects: DataFrame) -> DataFrame:
    """Assessed candidates checkpointed once: later steps read them instead of decoding again.

    Only the statement arrays are kept of the text; the decoded and normalised text
    and the module body are dropped before writing.
    """
    return assessed_candidates(repo_files, projects).drop("text", "content", "body").checkpoint()


def upgrade_plan(spark: SparkSession, root: str) -> DataFrame:
    """Every statement an upgrade applies to each project's database, in order."""
    repo_files, projects, catalog = _t(spark, root, "repo_files", "projects", "catalog_objects")
    return numbered_plan(staged_candidates(repo_files, projects), catalog)


def _branch_candidates(repo_files: DataFrame, branch: str | None) -> DataFrame:
    """Assessed candidates of one branch, or of every branch of every project."""
    if branch is not None:
        repo_files = repo_files.where(F.col("branch") == branch)
        if repo_files.isEmpty():
            raise LookupError(f"no project has a branch named {branch}")
    scripts = repo_files.where(F.col("file_path").isNotNull() & P.has_extension(F.col("file_path"), "sql"))
    return assess(FO.with_encoding(typed_current(scripts)))


def upgrade_plan_by_branch(spark: SparkSession, root: str, branch: str | None = None) -> DataFrame:
    """What an upgrade from any branch would apply, for a review before the merge (default: every branch)."""
    repo_files, catalog = _t(spark, root, "repo_files", "catalog_objects")
    candidates = _branch_candidates(repo_files, branch).drop("text", "content", "body").checkpoint()
    return numbered_plan(candidates, catalog, keep=("branch",)).select("project", "branch", *PLAN_COLUMNS[1:])


def upgrade_rejects_by_branch(spark: SparkSession, root: str, branch: str | None = None) -> DataFrame:
    """Script files that an upgrade from a branch cannot use, with the stage and reason."""
    return rejects(_branch_candidates(*_t(spark, root, "repo_files"), branch), keep=("branch",))


def upgrade_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Script files an upgrade cannot use, with the stage and reason."""
    repo_files, projects = _t(spark, root, "repo_files", "projects")
    return rejects(assessed_candidates(repo_files, projects))


def upgrade_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per project: files found, kept, classified, statements, rejects and deployability."""
    return upgrade_summary_of(*_t(spark, root, "repo_files", "projects"))


def decode_files(spark: SparkSession, root: str) -> DataFrame:
    """Decoded text, detected encoding and decode error of every distinct file version."""
    (repo_files,) = _t(spark, root, "repo_files")
    return FO.decode_files(repo_files)


def file_inventory(spark: SparkSession, root: str, extension: str = "sql") -> DataFrame:
    """Current default-branch files with the given extension and their length."""
    repo_files, projects = _t(spark, root, "repo_files", "projects")
    # Whether a script could be read is settled at the scan, so its bytes are never shuffled.
    length = F.when(F.col("content").isNotNull(), F.col("size_bytes")).alias("length")
    narrow = repo_files.where(P.has_extension(F.col("file_path"), extension)).select(
        "file_id", *FO.FILE_KEY, "committed_at", "ingested_at", "size_bytes", length)
    current = FO.latest_versions(FO.on_default_branch(narrow, projects), with_versions=False)
    return current.select("project", "file_path", "length")


def path_parts(spark: SparkSession, root: str) -> DataFrame:
    """Directory, file name, extension and module name of every delivered path."""
    (repo_files,) = _t(spark, root, "repo_files")
    paths = repo_files.where(F.col("file_path").isNotNull()).select("file_path").distinct()
    return FO.path_parts(paths).select("file_path", "directory", "file_name", "extension", "module_name")


def exclude_paths(spark: SparkSession, root: str) -> DataFrame:
    """Delivered paths outside the folders an upgrade never deploys."""
    (repo_files,) = _t(spark, root, "repo_files")
    return SO.exclude_paths(repo_files.select("project", "file_path")).distinct()


def classify_scripts(spark: SparkSession, root: str) -> DataFrame:
    """Deployment stage and module type of every delivered path a stage rule matches."""
    (repo_files,) = _t(spark, root, "repo_files")
    paths = repo_files.where(F.col("file_path").isNotNull()).select("project", "file_path").distinct()
    return SO.classify_scripts(paths).select("project", "file_path", "sortby", "module_type")


def normalize_scripts(spark: SparkSession, root: str) -> DataFrame:
    """Normalised text of every decodable candidate script."""
    repo_files, projects = _t(spark, root, "repo_files", "projects")
    assessed = assessed_candidates(repo_files, projects).where(F.col("error").isNull())
    return assessed.select("project", "file_path", "module_type", "content", F.col("norm_error").alias("error"))


def extract_modules(spark: SparkSession, root: str) -> DataFrame:
    """Module definitions cut out of the normalised candidates (plain scripts unchanged)."""
    repo_files, projects = _t(spark, root, "repo_files", "projects")
    assessed = assessed_candidates(repo_files, projects).where(F.col("content").isNotNull())
    content = F.when(F.col("module_type") == "sc", F.col("content")).otherwise(F.col("body"))
    return assessed.select("project", "file_path", "module_type", content.alias("content"), F.col("extract_error").alias("error"))


def split_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches of the plain candidate scripts, numbered from 1."""
    repo_files, projects = _t(spark, root, "repo_files", "projects")
    scripts = assessed_candidates(repo_files, projects).where(
        F.col("reject_stage").isNull() & (F.col("module_type") == "sc")
    )
    return scripts.select(
        "project", "file_path", F.posexplode("statements").alias("__pos", "sql_statement")
    ).select("project", "file_path", (F.col("__pos") + 1).cast("int").alias("ident"), "sql_statement")


def resolve_ddl(spark: SparkSession, root: str) -> DataFrame:
    """Create-or-alter choice and rewritten statement of every candidate module."""
    repo_files, projects, catalog = _t(spark, root, "repo_files", "projects", "catalog_objects")
    modules = assessed_candidates(repo_files, projects).where(
        F.col("reject_stage").isNull() & F.col("module_type").isin(*SO.MODULE_TYPES)
    ).withColumn("content", F.col("body"))
    return SO.resolve_ddl(FO.path_parts(modules), catalog).select(
        "project", "file_path", "module_name", "object_exists", "action", "sql_statement"
    )
