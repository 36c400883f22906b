"""Tables kept current by adding changed rows.

A run adds only the rows that changed, under the number of its batch.  Readers pick the newest row
of each key with a Spark aggregation or window, so a batch that is written twice, after a restart,
changes nothing.  :func:`compact` is a job of its own: it writes the rows that still count to one
place, and readers skip the batches that went into it.

Layout: ``changes/batch=<n>`` and ``compacted/upto=<n>-<id>``.  Assume one writer per table.  Skipped
batches and older compactions may be expired by the storage's retention rule.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipyard.sources.snapshots import paths_matching


def _last_compaction(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The last batch that was compacted (-1: none) and where its rows are."""
    done = [p.removesuffix("/_SUCCESS") for p in paths_matching(spark, f"{path}/compacted/upto=*/_SUCCESS")]
    return max(((int(p.rsplit("=", 1)[1].split("-")[0]), p) for p in done), default=(-1, None))


def _batches(spark: SparkSession, path: str) -> dict[int, str]:
    """Number and folder of every batch."""
    return {int(p.rsplit("=", 1)[1]): p for p in paths_matching(spark, f"{path}/changes/batch=*")}


def last_batch(spark: SparkSession, path: str) -> int:
    """The highest batch number written to the table, -1 if there is none."""
    return max(_batches(spark, path), default=-1)


def add_changes(rows: DataFrame, path: str, batch: int | None = None) -> None:
    """Add changed rows as batch number ``batch`` (default: the next one)."""
    if batch is None:
        batch = last_batch(rows.sparkSession, path) + 1
    rows.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").partitionBy("batch").parquet(f"{path}/changes")


def read_changes(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All rows that may still count, with their ``batch``."""
    upto, place = _last_compaction(spark, path)
    rows = spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("long"))
    with_batch = rows.schema
    if place:
        rows = spark.read.schema(with_batch).parquet(place)
    later = [folder for batch, folder in _batches(spark, path).items() if batch > upto]
    if later:
        rows = rows.unionByName(spark.read.schema(with_batch).option("basePath", f"{path}/changes").parquet(*later))
    return rows


def newest(rows: DataFrame, key: list[str]) -> DataFrame:
    """The row of each key from the latest batch; rows must be unique in a batch but for exact copies."""
    columns = [c for c in rows.columns if c not in (*key, "batch")]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*columns), "batch").alias("__row")).select(*key, "__row.*")


def compact(spark: SparkSession, path: str, schema: T.StructType | str, reduced: Callable[[DataFrame], DataFrame]) -> None:
    """Write the rows that ``reduced`` keeps to one place that readers start from.

    The last batch stays out, since a restarted stream may write it again.
    """
    upto = last_batch(spark, path) - 1
    if upto > _last_compaction(spark, path)[0]:
        rows = reduced(read_changes(spark, path, schema).where(F.col("batch") <= upto))
        rows.write.parquet(f"{path}/compacted/upto={upto:012d}-{uuid.uuid4().hex[:8]}")
