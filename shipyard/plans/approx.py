"""Approximate summaries: distinct names, duration and size quantiles, frequent error lines.

All use mergeable sketches or exact partial aggregation, so a project holding a
third of all rows is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.operators import files as FO
from shipyard.plans import testing as TT
from shipyard.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_objects(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct object names (case ignored) in each project's database."""
    catalog = read_table(spark, root, "catalog_objects")
    return catalog.groupBy("project").agg(
        F.approx_count_distinct(F.lower("object_name"), DISTINCT_RSD).cast("double").alias("est_names")
    )


def _quantiles(df: DataFrame, value: str, qs: dict[str, float], cast: str) -> DataFrame:
    probs = list(qs.values())
    agg = df.groupBy("project").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, probs, QUANTILE_ACCURACY).alias("__q")
    )
    return agg.select("project", "n", *[F.col("__q")[i].cast(cast).alias(name) for i, name in enumerate(qs)])


def approx_test_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile test duration per project."""
    results = TT.distinct_results(read_table(spark, root, "test_results").where(F.col("duration_ms").isNotNull()))
    return _quantiles(results, "duration_ms", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, "int")


def approx_script_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile size of current default-branch files per project."""
    repo_files, projects = (read_table(spark, root, t) for t in ("repo_files", "projects"))
    rows = FO.on_default_branch(repo_files, projects).drop("content")
    sizes = FO.latest_versions(rows, with_versions=False).where(F.col("size_bytes").isNotNull())
    return _quantiles(sizes, "size_bytes", {"p50": 0.5, "p95": 0.95}, "long")


# Lines at or above this share of all failed-load output are reported.
FREQUENT_SHARE = 0.01


def approx_frequent_error_lines(spark: SparkSession, root: str) -> DataFrame:
    """Console lines making up at least one percent of all failed-load output.

    Counts are exact (a partial aggregation per line); the total is a scalar subquery.
    """
    loads, output = (read_table(spark, root, t) for t in ("load_runs", "load_output"))
    lines = TT.error_lines(loads, output).select(F.trim("command_output").alias("line")).where(F.col("line") != "")
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") >= F.lit(FREQUENT_SHARE) * total)
