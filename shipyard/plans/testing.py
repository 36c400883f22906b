"""Test-gated promotion: test outcomes, load failures and framework versions per project.

A result fails when it is not NULL and, trailing spaces removed and case ignored,
is not ``success``; NULL outcomes are neither.  Results can be delivered twice, so
every count is over distinct ``result_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipyard.functions import paths as P
from shipyard.functions import results as R
from shipyard.operators import files as FO
from shipyard.operators.ordering import top_k_within
from shipyard.plans.paths import FRAMEWORK_FILE, scripts_in_folder
from shipyard.sources.tables import read_table



def failed() -> F.Column:
    """The row's result is a failure (see :func:`shipyard.functions.results.is_failure`)."""
    return R.is_failure(F.col("result"))


def distinct_results(results: DataFrame) -> DataFrame:
    """One row per result id (repeated deliveries are exact copies)."""
    return results.dropDuplicates(["result_id"])


def latest_runs(runs: DataFrame) -> DataFrame:
    """Each project's latest run by ``started_at`` then ``run_id``; map-side partial aggregation."""
    best = runs.groupBy("project").agg(F.max(F.struct("started_at", "run_id")).alias("__b"))
    return best.select("project", F.col("__b.run_id").alias("run_id"))


def gate(projects: DataFrame, runs: DataFrame, results: DataFrame, loads: DataFrame) -> DataFrame:
    """Promotion gate per project on its latest run: no failed test and no failed class load."""
    latest = latest_runs(runs)
    outcome = (
        distinct_results(results.join(latest.select("run_id"), "run_id", "left_semi"))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("tests"), F.count_if(failed()).alias("failures"))
    )
    load_fail = (
        loads.where(F.col("ret_code") != 0)
        .join(latest.select("run_id"), "run_id", "left_semi")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("load_failures"))
    )
    out = (
        projects.select("project")
        .join(latest, "project", "left")
        .join(outcome, "run_id", "left")
        .join(load_fail, "run_id", "left")
        .fillna(0, ["tests", "failures", "load_failures"])
    )
    return out.select(
        "project",
        "run_id",
        F.col("tests").cast("long"),
        F.col("failures").cast("long"),
        F.col("load_failures").cast("long"),
        ((F.col("failures") == 0) & (F.col("load_failures") == 0)).alias("promote"),
    )


def test_gate(spark: SparkSession, root: str) -> DataFrame:
    """Promotion gate per project on its latest test run."""
    projects, runs, results, loads = (
        read_table(spark, root, t) for t in ("projects", "test_runs", "test_results", "load_runs")
    )
    return gate(projects, runs, results, loads)


def failed_tests(spark: SparkSession, root: str) -> DataFrame:
    """Every failed test result, each result id once."""
    results = read_table(spark, root, "test_results")
    return distinct_results(results.where(failed())).select(
        "result_id", "run_id", "project", "test_class", "test_name", "result", "message"
    )


def error_lines(loads: DataFrame, output: DataFrame) -> DataFrame:
    """Non-NULL console lines of failed class loads, tagged with class and exit code."""
    failed = loads.where(F.col("ret_code") != 0).select("load_id", "project", "test_class", "ret_code")
    lines = output.where(F.col("command_output").isNotNull()).dropDuplicates(["load_id", "ident"])
    return lines.join(failed, "load_id").select(
        "project", "load_id", "test_class", "ret_code", "ident", "command_output"
    )


def load_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Console output of every failed test-class load, in line order."""
    loads, output = (read_table(spark, root, t) for t in ("load_runs", "load_output"))
    return error_lines(loads, output).orderBy("project", "load_id", "ident")


#: A character of a word that may be a value: a name with digits, a number, a date, a version.
_VALUE = r"[\p{L}\p{Nd}_#$.\-]"


def error_template(line: Column) -> Column:
    """A console line with ``*`` for quoted text, servers, procedures, and words that hold a digit.

    The error number of a server message (``Msg 102, ...``) stays.
    """
    quoted = F.regexp_replace(line, "'[^']*'", "'*'")
    placed = F.when(quoted.startswith("Msg "), F.regexp_replace(quoted, "(Server |Procedure )[^,]*", "$1*")).otherwise(quoted)
    number = rf"(?<=^Msg )\p{{Nd}}+(?!{_VALUE})"
    return F.regexp_replace(placed, rf"(?<!{_VALUE})(?!{number})(?={_VALUE}*\p{{Nd}}){_VALUE}+", "*")


def error_templates(loads: DataFrame, output: DataFrame) -> DataFrame:
    """One row per kind of console line: its lines, loads and projects, and its smallest line."""
    line = F.trim(F.regexp_replace("command_output", r"\s+", " "))
    lines = error_lines(loads, output).select("project", "load_id", line.alias("line")).where("line != ''")
    return lines.withColumn("template", error_template(F.col("line"))).groupBy("template").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("load_id").alias("loads"), F.count_distinct("project").alias("projects"),
        F.min("line").alias("example"))


def load_error_templates(spark: SparkSession, root: str) -> DataFrame:
    """Console output of failed class loads, grouped by kind of message."""
    return error_templates(*(read_table(spark, root, t) for t in ("load_runs", "load_output")))


# Server error lines start "Msg <number>, Level <level>".
SERVER_ERROR = r"^Msg (\d+), Level (\d+)"


def load_error_codes(spark: SparkSession, root: str) -> DataFrame:
    """Server error numbers in failed class loads per project: lines, loads and highest level."""
    loads, output = (read_table(spark, root, t) for t in ("load_runs", "load_output"))
    lines = error_lines(loads, output).where(F.col("command_output").rlike(SERVER_ERROR))
    coded = lines.select(
        "project",
        "load_id",
        F.regexp_extract("command_output", SERVER_ERROR, 1).try_cast("int").alias("error_number"),
        F.regexp_extract("command_output", SERVER_ERROR, 2).try_cast("int").alias("level"),
    )
    return coded.groupBy("project", "error_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("load_id").alias("loads"),
        F.max("level").alias("max_level"),
    )


def test_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per run: outcomes, time in tests, load attempts and failures, completion."""
    runs, results, loads = (read_table(spark, root, t) for t in ("test_runs", "test_results", "load_runs"))
    outcome = distinct_results(results).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if(failed()).alias("failures"),
        F.count_if(F.col("result").isNull()).alias("unknown"),
        F.sum("duration_ms").alias("duration_ms"),
    )
    load_counts = loads.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("load_attempts"), F.count_if(F.col("ret_code") != 0).alias("load_failures")
    )
    out = runs.join(outcome, "run_id", "left").join(load_counts, "run_id", "left")
    out = out.fillna(0, ["tests", "failures", "unknown", "duration_ms", "load_attempts", "load_failures"])
    return out.select(
        "run_id",
        "project",
        "started_at",
        F.col("finished_at").isNotNull().alias("completed"),
        F.col("tests").cast("long"),
        F.col("failures").cast("long"),
        F.col("unknown").cast("long"),
        (F.col("tests") - F.col("failures") - F.col("unknown")).cast("long").alias("passed"),
        F.col("duration_ms").cast("long"),
        F.col("load_attempts").cast("long"),
        F.col("load_failures").cast("long"),
    )


TEST_KEY = ["project", "test_class", "test_name"]


def flaky_tests(spark: SparkSession, root: str) -> DataFrame:
    """Tests that both passed and failed across runs of the same project."""
    results = distinct_results(read_table(spark, root, "test_results"))
    agg = results.groupBy(*TEST_KEY).agg(
        F.count_if(R.is_pass(F.col("result"))).alias("passes"),
        F.count_if(failed()).alias("failures"),
        F.max_by("result", F.struct("finished_at", "result_id")).alias("last_result"),
    )
    return agg.where((F.col("passes") > 0) & (F.col("failures") > 0))


def slowest_tests_topk(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per project, the ``k`` tests with the highest average duration."""
    results = distinct_results(read_table(spark, root, "test_results").where(F.col("duration_ms").isNotNull()))
    avg = results.groupBy(*TEST_KEY).agg(
        F.avg("duration_ms").alias("avg_ms"), F.count(F.lit(1)).alias("runs")
    )
    top = top_k_within(
        avg, ["project"], [F.desc("avg_ms"), F.asc("test_class"), F.asc("test_name")], k,
        salt_by=["test_class", "test_name"],
    )
    return top.select("project", F.col("rank").cast("int"), "test_class", "test_name", "avg_ms", "runs")


def most_failing_tests_topk(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` tests with the most failures across all projects."""
    results = distinct_results(read_table(spark, root, "test_results").where(failed()))
    counts = results.groupBy(*TEST_KEY).agg(F.count(F.lit(1)).alias("failures"))
    order = [F.desc("failures"), F.asc("project"), F.asc("test_class"), F.asc("test_name")]
    top = counts.orderBy(*order).limit(k)
    # The ranking window sees at most k rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "project", "test_class", "test_name", "failures")


def failure_trend(results: DataFrame) -> DataFrame:
    """Results, failures and failure rate per project and day of ``finished_at``."""
    daily = results.groupBy("project", F.to_date("finished_at").alias("day")).agg(
        F.count(F.lit(1)).alias("results"), F.count_if(failed()).alias("failures")
    )
    return daily.withColumn("failure_rate", F.col("failures") / F.col("results"))


def test_failure_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily test results and failure rate per project."""
    return failure_trend(distinct_results(read_table(spark, root, "test_results")))


def test_install_check(spark: SparkSession, root: str) -> DataFrame:
    """Were all repository test classes loaded in the latest run, and did they load cleanly?"""
    projects, repo_files, runs, loads = (
        read_table(spark, root, t) for t in ("projects", "repo_files", "test_runs", "load_runs")
    )
    rows = FO.on_default_branch(repo_files, projects).where(F.col("file_path").isNotNull())
    narrow = rows.withColumn("has_content", F.col("content").isNotNull()).drop("content")
    picked = scripts_in_folder(FO.latest_versions(narrow, with_versions=False))
    selected = picked.select("project", F.lower("test_class").alias("class")).distinct().withColumn("sel", F.lit(True))
    latest = latest_runs(runs)
    attempts = (
        loads.join(latest, ["project", "run_id"], "left_semi")
        .groupBy("project", F.lower("test_class").alias("class"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("ret_code") == 0).alias("ok"))
    )
    both = selected.join(attempts, ["project", "class"], "full")
    status = (
        F.when(F.col("sel").isNull(), F.lit("not_in_repo"))
        .when(F.col("attempts").isNull(), F.lit("not_loaded"))
        .when(F.col("ok") > 0, F.lit("loaded"))
        .otherwise(F.lit("failed"))
    )
    return both.select(
        "project", "class", status.alias("status"), F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts")
    )


def framework_decisions(repo_files: DataFrame, projects: DataFrame) -> DataFrame:
    """Release version in each repository, installed version and whether to install."""
    rows = FO.on_default_branch(repo_files, projects).where(
        F.lower(P.file_name(F.col("file_path"))) == FRAMEWORK_FILE
    )
    # The version is read at the scan: choosing the current file then moves no script text.
    stated = F.when(F.col("error").isNull(), R.framework_version(F.col("text"))).alias("v")
    versions = FO.with_encoding(rows).select("file_id", *FO.FILE_KEY, "committed_at", "ingested_at", stated)
    found = FO.latest_versions(versions, with_versions=False).where(F.col("v").isNotNull())
    release = found.groupBy("project").agg(F.max_by("v", R.version_key(F.col("v"))).alias("release_version"))
    installed = F.trim(F.col("framework_version"))
    out = projects.select(
        "project", F.when(F.length(installed) > 0, installed).otherwise(F.lit("0")).alias("installed_version")
    ).join(release, "project", "left")
    out = out.withColumn("release_version", F.coalesce("release_version", F.lit("0")))
    needs = (F.col("installed_version") == "0") | R.version_greater(F.col("release_version"), F.col("installed_version"))
    return out.select("project", "release_version", "installed_version", needs.alias("needs_install"))


def framework_upgrades(spark: SparkSession, root: str) -> DataFrame:
    """Must the unit-test framework be installed or upgraded in each project's database?"""
    repo_files, projects = (read_table(spark, root, t) for t in ("repo_files", "projects"))
    return framework_decisions(repo_files, projects)


def framework_version_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Projects per installed framework version and how many of them need an upgrade."""
    decisions = framework_upgrades(spark, root)
    return decisions.groupBy("installed_version").agg(
        F.count(F.lit(1)).alias("projects"), F.count_if("needs_install").alias("to_install")
    )
