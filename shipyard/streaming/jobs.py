"""Streaming jobs over delivered file versions, test results and load output.

Each job reads its input folder as a file stream with the table's declared schema,
keeps what it must remember in Spark's checkpointed state store (the ids seen), and lets
``foreachBatch`` add the changed rows to its target (:mod:`shipyard.sources.changes`).
Runs use ``availableNow``: they consume what has arrived and stop, and a later run resumes
from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.functions import results as R
from shipyard.operators import files as FO
from shipyard.plans import deployment as D
from shipyard.plans import testing as TT
from shipyard.plans.versions import current_versions, merge_deliveries
from shipyard.sources.changes import add_changes, newest, read_changes
from shipyard.sources.tables import SCHEMAS, read_table


def read_stream(spark: SparkSession, table: str, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


#: Keeps stream state on the executors' disks, so that ids seen over years need not fit in memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Keeping a total of the ids, which only Spark's progress reports show, looks every id up once more when it is stored.
TRACK_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def _run(query_df: DataFrame, mode: str, checkpoint: str, handle) -> None:
    query_df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    query_df.sparkSession.conf.set(TRACK_ROWS, "false")
    q = (
        query_df.writeStream.outputMode(mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def current_file_versions(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the current version of every (project, branch, file_path) as versions stream in.

    Each batch adds its own versions to the target (:mod:`shipyard.plans.versions`), so nothing is
    held in stream state and no older file is written again.
    """
    rows = read_stream(spark, "repo_files", source, files_per_batch)
    _run(rows, "append", checkpoint, lambda batch, batch_id: merge_deliveries(batch, target, batch_id))
    return current_versions(spark, target)


def _count_new_results(results: DataFrame, group: list[str], total: str, target: str, checkpoint: str) -> None:
    """Add to the target, batch by batch, how many results and failures of each group arrived for the first time.

    Stream state holds only the ids seen.  A batch's few counts are gathered by an ordinary
    aggregation, which needs no state of its own.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*group).agg(
            F.count(F.lit(1)).alias(total), F.count_if(R.is_failure(F.col("result"))).alias("failures"))
        add_changes(counts, target, batch_id)

    _run(results.dropDuplicates(["result_id"]), "append", checkpoint, add)


def _summed(counts: DataFrame, group: list[str]) -> DataFrame:
    """Counts of each group over all batches; a batch that was written again counts once."""
    once = newest(counts, [*group, "batch"])
    return once.groupBy(*group).agg(*[F.sum(c).alias(c) for c in once.columns if c not in (*group, "batch")])


_RUN_COUNTS = "run_id bigint, tests bigint, failures bigint"


def test_gate_stream(
    spark: SparkSession, root: str, source: str, target: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Promotion gate kept current while test results stream in.

    Results are deduplicated by ``result_id`` in the state store (no watermark: a
    result days late still counts).  A batch adds what its new results count for in each run; the
    gate is worked out from the sums over all batches when it is read.
    """
    results = read_stream(spark, "test_results", source, files_per_batch).select("result_id", "run_id", "result")
    _count_new_results(results, ["run_id"], "tests", target, checkpoint)
    projects, runs, loads = (read_table(spark, root, t) for t in ("projects", "test_runs", "load_runs"))
    return gate_from_counts(projects, runs, _summed(read_changes(spark, target, _RUN_COUNTS), ["run_id"]), loads)


def gate_from_counts(projects: DataFrame, runs: DataFrame, per_run: DataFrame, loads: DataFrame) -> DataFrame:
    """The gate of :func:`shipyard.plans.testing.gate` from per-run test and failure counts."""
    latest = TT.latest_runs(runs)
    load_fail = (
        loads.where(F.col("ret_code") != 0)
        .join(latest.select("run_id"), "run_id", "left_semi")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("load_failures"))
    )
    out = (
        projects.select("project")
        .join(latest, "project", "left")
        .join(per_run, "run_id", "left")
        .join(load_fail, "run_id", "left")
        .fillna(0, ["tests", "failures", "load_failures"])
    )
    return out.select(
        "project", "run_id",
        F.col("tests").cast("long"), F.col("failures").cast("long"), F.col("load_failures").cast("long"),
        ((F.col("failures") == 0) & (F.col("load_failures") == 0)).alias("promote"),
    )


_DAILY_COUNTS = "project string, day date, results bigint, failures bigint"


def failure_counts_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Daily results and failures per project by finish day, late results folded into their day."""
    results = read_stream(spark, "test_results", source, files_per_batch).select(
        "result_id", "project", F.to_date("finished_at").alias("day"), "result")
    _count_new_results(results, ["project", "day"], "results", target, checkpoint)
    counts = _summed(read_changes(spark, target, _DAILY_COUNTS), ["project", "day"])
    return counts.withColumn("failure_rate", F.col("failures") / F.col("results"))


def load_errors_stream(
    spark: SparkSession, root: str, source: str, target: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append console lines of failed loads to a report, each (load_id, ident) exactly once.

    The state store remembers delivered line keys; each batch's new lines go to their
    own ``batch=<id>`` folder, which a replay of the same batch overwrites.
    """
    failed = read_table(spark, root, "load_runs").where(F.col("ret_code") != 0).select(
        "load_id", "project", "test_class", "ret_code"
    )
    lines = (
        read_stream(spark, "load_output", source, files_per_batch)
        .where(F.col("command_output").isNotNull())
        .dropDuplicates(["load_id", "ident"])
        .join(failed, "load_id")
        .select("project", "load_id", "test_class", "ret_code", "ident", "command_output")
    )
    out = target.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id:012d}")

    _run(lines, "append", checkpoint, write)
    return spark.read.schema(
        "project string, load_id bigint, test_class string, ret_code int, ident int, command_output string"
    ).parquet(out).drop("batch")


def upgrade_plan_stream(
    spark: SparkSession, root: str, source: str, target: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep every project's deployment plan current while file versions arrive.

    A batch decodes and cuts only the scripts it brings and adds their statements to the target.
    The plan numbers the statements of each path's newest version, which works on one narrow row per
    file; the text of the statements moves only when the plan is read.
    """
    projects, catalog = (read_table(spark, root, t) for t in ("projects", "catalog_objects"))

    def assessed(rows: DataFrame) -> DataFrame:
        return D.assess(FO.with_encoding(D.typed_current_files(rows, projects))).drop("text", "content", "body")

    rows = read_stream(spark, "repo_files", source, files_per_batch)
    _run(rows, "append", checkpoint, lambda batch, batch_id: add_changes(assessed(batch), target, batch_id))
    schema = assessed(spark.createDataFrame([], SCHEMAS["repo_files"])).schema
    changes = read_changes(spark, target, schema)
    current, files = (FO.latest_versions(c, with_versions=False) for c in (changes, D.counted(changes)))
    return D.numbered_plan(current, catalog, files=files)
