"""Numbered, restorable snapshots of a set of tables on plain Parquet.

Layout under a snapshot root::

    <root>/<database>/set-<id>/<table>/        one Parquet folder per table
    <root>/<database>/set-<id>/_manifest/      written last; a set without it does not exist

The manifest holds, per table, the set's ``position``, ``generation``, row count
and schema.  Appending takes the highest complete position + 1 of the current
generation.  Overwriting starts a new generation at position 1; once its
manifest is complete, sets of older generations are no longer listed (their files
are left for a retention job, so nothing another writer may still read is
deleted).  Assume one writer per root.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("database", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("generation", T.IntegerType()),
        T.StructField("set_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

REPORT_COLUMNS = ["database", "position", "table_name", "row_count"]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def paths_matching(spark: SparkSession, pattern: str) -> list[str]:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [status.getPath().toString() for status in found or []]


def _manifests(spark: SparkSession, roots: list[str], database: str | None = None) -> DataFrame:
    """Rows of every complete manifest under the roots, with their ``root`` (empty when there are none)."""
    found = spark.createDataFrame([], MANIFEST_SCHEMA).withColumn("root", F.lit(None).cast("string"))
    for root in dict.fromkeys(r.rstrip("/") for r in roots):
        sets = f"{root}/{database or '*'}/set-*/_manifest"
        if paths_matching(spark, sets):
            found = found.union(spark.read.schema(MANIFEST_SCHEMA).parquet(sets).withColumn("root", F.lit(root)))
    return found


def current_sets(spark: SparkSession, roots: list[str], database: str | None = None) -> DataFrame:
    """Complete sets of the newest generation of each database at each root, one row per table."""
    m = _manifests(spark, roots, database)
    newest = m.groupBy("root", "database").agg(F.max("generation").alias("generation"))
    return m.join(newest, ["root", "database", "generation"])


def write_snapshot(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    database: str,
    overwrite: bool = False,
    name: str | None = None,
    description: str | None = None,
) -> DataFrame:
    """Save ``tables`` as the next numbered set of ``database`` under ``root``; returns its manifest.

    Each table is written with its schema and counted while it is written (an
    ``Observation``, no second pass); the manifest follows only after every table
    is complete.
    """
    existing = current_sets(spark, [root], database).agg(
        F.max("generation").alias("g"), F.max("position").alias("p")
    ).first()
    generation = existing["g"] if existing["g"] is not None else 0
    if overwrite or existing["g"] is None:
        generation, position = generation + 1, 1
    else:
        position = existing["p"] + 1
    set_id = uuid.uuid4().hex
    base = f"{root.rstrip('/')}/{database}/set-{set_id}"
    rows = []
    created = dt.datetime.now().replace(tzinfo=None)
    for table_name, df in tables.items():
        obs = Observation(f"rows_{table_name}_{set_id}")
        df.observe(obs, F.count(F.lit(1)).alias("n")).write.parquet(f"{base}/{table_name}")
        rows.append(
            (database, position, generation, set_id, table_name, int(obs.get["n"]), df.schema.json(), name, description, created)
        )
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.parquet(f"{base}/_manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{base}/_manifest")


def snapshot_catalog(spark: SparkSession, roots: list[str]) -> DataFrame:
    """One row per (database, position, table) of every complete set at the roots."""
    return current_sets(spark, roots).select(*REPORT_COLUMNS)


def _inside(path: str, root: str) -> bool:
    p, r = path.rstrip("/") + "/", root.rstrip("/") + "/"
    return p.startswith(r)


def _chosen_set(spark: SparkSession, roots: list[str], database: str, position: int | None) -> list[Row]:
    """Manifest rows of the set at ``position``, or of the highest one."""
    sets = current_sets(spark, roots, database)
    if position is not None and position >= 1:
        sets = sets.where(F.col("position") == position)
    chosen = sets.orderBy(F.desc("position"), F.desc("created_at")).select("set_id").first()
    if chosen is None:
        raise LookupError(f"no complete snapshot set of {database} at {roots}")
    return sets.where(F.col("set_id") == chosen["set_id"]).orderBy("table_name").collect()


def _moved(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; ``target`` must not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path(target).getParent())
    if files.exists(path(target)) or not files.rename(path(source), path(target)):
        raise OSError(f"cannot move {source} to {target}")


def _journals(spark: SparkSession, target: str) -> list[str]:
    """Folders of the restores whose tables were all written, the oldest first."""
    return sorted(p.removesuffix("/plan/_SUCCESS") for p in paths_matching(spark, f"{target}/_restore-*/plan/_SUCCESS"))


def finish_restore(spark: SparkSession, target: str) -> None:
    """Swap in the tables that a stopped restore had written but not yet put in place.

    For each table the old folder moves into the journal's ``old`` folder and the new one takes its
    place.  Repeating a swap that was done, or half done, completes it.
    """
    target = target.rstrip("/")
    for journal in _journals(spark, target):
        for table in sorted(p.rsplit("/", 1)[1] for p in paths_matching(spark, f"{journal}/new/*")):
            if path_exists(spark, f"{target}/{table}"):
                _moved(spark, f"{target}/{table}", f"{journal}/old/{table}")
            _moved(spark, f"{journal}/new/{table}", f"{target}/{table}")


def restored_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """A table of a restore target: whole and old before its swap, whole and new from then on."""
    target = target.rstrip("/")
    places = [f"{target}/{table}", *(f"{journal}/new/{table}" for journal in reversed(_journals(spark, target)))]
    # A folder that moves between two looks is found at its new place by the second one.
    for place in places + places:
        if path_exists(spark, place):
            return spark.read.parquet(place)
    raise FileNotFoundError(f"{target} has no table {table}")


def restore_snapshot(
    spark: SparkSession,
    roots: list[str],
    database: str,
    target: str,
    position: int | None = None,
    dry_run: bool = False,
    target_name: str | None = None,
) -> DataFrame:
    """Restore a set of ``database`` (highest position, or ``position``) to ``<target>/<table>``.

    The report names the target ``target_name`` when given, else by its location.

    Every table is written once, into a journal folder inside the target, and counted against the
    manifest.  Only when all are complete are they put in place, each by renaming.  A restore
    stopped before that changes no table, one stopped later is completed by the next restore or by
    :func:`finish_restore`.  Replaced tables are kept in the journal's ``old`` folder.  A dry
    run reports the plan and writes nothing.  A target inside a snapshot root is refused.
    Assume one writer per target, on storage that renames folders.
    """
    target = target.rstrip("/")
    for r in roots:
        if _inside(target, r):
            raise ValueError(f"target {target} lies inside snapshot root {r}")
    manifest = _chosen_set(spark, roots, database, position)
    schema = "target string, table_name string, position int, expected_rows bigint, restored_rows bigint, ok boolean"
    label = target_name or target
    if dry_run:
        return spark.createDataFrame([(label, m["table_name"], m["position"], m["row_count"], None, None) for m in manifest], schema)
    finish_restore(spark, target)
    journal = f"{target}/_restore-{dt.datetime.now():%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    for m in manifest:
        source = spark.read.schema(T.StructType.fromJson(json.loads(m["schema_json"]))).parquet(
            f"{m['root']}/{database}/set-{m['set_id']}/{m['table_name']}")
        written = Observation(f"restored_{uuid.uuid4().hex}")
        source.observe(written, F.count(F.lit(1)).alias("n")).write.parquet(f"{journal}/new/{m['table_name']}")
        if int(written.get["n"]) != m["row_count"]:
            raise RuntimeError(f"{m['table_name']}: snapshot holds {written.get['n']} rows, manifest says {m['row_count']}")
    spark.createDataFrame([(m["table_name"], m["row_count"]) for m in manifest], "table_name string, row_count bigint").coalesce(
        1).write.json(f"{journal}/plan")
    finish_restore(spark, target)
    report = []
    for m in manifest:
        restored = restored_table(spark, target, m["table_name"]).count()
        report.append((label, m["table_name"], m["position"], m["row_count"], restored, restored == m["row_count"]))
    return spark.createDataFrame(report, schema)
