"""What nightly builds tell about tests: who broke them, and when they became slower.

A test's runs are its results over the builds of its project, one a build, in order of build id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipyard.functions import results as R
from shipyard.sources.tables import read_table

TEST = ["project", "test_class", "test_name"]

#: Least runs on both sides of a change of speed, how many times the leftover variance it must explain,
#: and the least change of the mean logarithm.
LEAST_RUNS, LEAST_GAIN, LEAST_CHANGE = 10, 20, 0.01


def _runs(builds: DataFrame, counts) -> DataFrame:
    """``(project, test_class, test_name, build_id, result, duration_ms)``: the last entry of each build that ``counts``."""
    entries = builds.select("project", "build_id", F.posexplode("results").alias("at", "r")).select("project", "build_id", "at", "r.*")
    last = F.max_by(F.struct("result", "duration_ms"), "at").alias("last")
    return entries.where(counts).groupBy(*TEST, "build_id").agg(last).select(*TEST, "build_id", "last.*")


def break_suspects(builds: DataFrame) -> DataFrame:
    """One row per newly failing run and file changed since the run before, ranked by how well the file explains the test's breaks.

    The score compares a test's breaks with the runs in which the file had changed; only runs after
    a passed one count.  Builds that a test missed add their changes to its next run.
    """
    numbered = builds.withColumn("night", F.row_number().over(Window.partitionBy("project").orderBy("build_id")))
    changes = numbered.select("project", "night", F.explode(F.array_distinct("changes.file_path")).alias("file_path"))
    in_order = Window.partitionBy(*TEST).orderBy("build_id")
    runs = _runs(builds, F.col("result").isNotNull()).join(numbered.select("project", "build_id", "night"), ["project", "build_id"])
    runs = runs.withColumns({
        "passed": R.is_pass(F.col("result")), "since": F.lag("night").over(in_order), "fine": F.lag(R.is_pass(F.col("result"))).over(in_order)})
    nights = runs.where("fine").select(*TEST, "build_id", "passed", F.explode(F.sequence(F.col("since") + 1, "night")).alias("night"))
    broken = nights.where("not passed").join(changes, ["project", "night"]).select(*TEST, "build_id", "file_path").distinct()
    breaks = runs.where("fine and not passed").groupBy(*TEST).agg(F.count(F.lit(1)).alias("n"))
    with_file = broken.groupBy(*TEST, "file_path").agg(F.count(F.lit(1)).alias("b"))
    # Only files that some break of the test saw are looked up among its other runs.
    changed = with_file.select(*TEST, "file_path").join(changes, ["project", "file_path"]).join(nights, [*TEST, "night"]).groupBy(
        *TEST, "file_path").agg(F.count_distinct("build_id").alias("c"))
    facts = with_file.join(changed, [*TEST, "file_path"]).join(breaks, TEST)
    best = Window.partitionBy(*TEST, "build_id").orderBy(F.desc(F.col("b") * F.col("b") / F.col("c")), "file_path")
    return broken.join(facts, [*TEST, "file_path"]).select(
        *TEST, "build_id", "file_path", (F.col("b") / F.sqrt(F.col("c") * F.col("n"))).alias("score"), F.row_number().over(best).alias("rank"))


def changes_of_mean(values: np.ndarray) -> list[int]:
    """Where a series changes its mean: the best cut of the whole, then the best cuts of both sides, and so on."""
    cuts, todo = [], [(0, len(values))]
    while todo:
        begin, end = todo.pop()
        n = end - begin
        if n < 2 * LEAST_RUNS:
            continue
        own = values[begin:end]
        before = np.arange(LEAST_RUNS, n - LEAST_RUNS + 1)
        sums = np.cumsum(own)
        low, high = sums[before - 1] / before, (sums[-1] - sums[before - 1]) / (n - before)
        gain = before * (n - before) / n * (high - low) ** 2
        best = int(np.argmax(gain))
        rest = ((own - own.mean()) ** 2).sum() - gain[best]
        if gain[best] > LEAST_GAIN * rest / (n - 2) and abs(high[best] - low[best]) > LEAST_CHANGE:
            cut = begin + int(before[best])
            cuts.append(cut)
            todo += [(begin, cut), (cut, end)]
    return sorted(cuts)


def _slower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, build, before, after = [], [], [], []
        for i, series in enumerate(batch.column("series")):
            ids, values = (series.values.field(name).to_numpy() for name in ("build_id", "log"))
            bounds = [0, *changes_of_mean(values), len(values)]
            means = [values[a:b].mean() for a, b in zip(bounds, bounds[1:])]
            for cut, low, high in zip(bounds[1:], means, means[1:]):
                if high > low:
                    row.append(i), build.append(ids[cut]), before.append(np.exp(low)), after.append(np.exp(high))
        kept = [batch.column(c).take(pa.array(row, pa.int64())) for c in TEST]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(build, pa.int64()), pa.array(before, pa.float64()), pa.array(after, pa.float64())],
            [*TEST, "build_id", "before_ms", "after_ms"])


def slowdowns(builds: DataFrame) -> DataFrame:
    """Where the passing runs of a test became lastingly slower, with the typical duration before and after."""
    timed = _runs(builds, R.is_pass(F.col("result")) & (F.col("duration_ms") >= 1))
    point = F.struct("build_id", F.log(F.col("duration_ms").cast("double")).alias("log"))
    series = timed.groupBy(*TEST).agg(F.array_sort(F.collect_list(point)).alias("series"))
    return series.mapInArrow(_slower, "project string, test_class string, test_name string, build_id long, before_ms double, after_ms double")


def test_break_suspects(spark: SparkSession, root: str) -> DataFrame:
    """For every newly failing test of a nightly build, the changed files by how likely they are to blame."""
    return break_suspects(read_table(spark, root, "nightly_builds"))


def test_slowdowns(spark: SparkSession, root: str) -> DataFrame:
    """Tests that became lastingly slower, and the nightly build in which each slowdown began."""
    return slowdowns(read_table(spark, root, "nightly_builds"))
