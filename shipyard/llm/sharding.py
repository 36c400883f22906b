"""Reproducible shuffle into shards: a keyed permutation of global row numbers.

Rows get global numbers 0..n-1 in an order that depends on their content only.  A
Feistel network over ``a x b >= n`` cells permutes the numbers; a value that lands at n
or above walks on along its cycle until it is back in range.  The permuted number p gives
shard ``p mod shards`` and slot ``p div shards``, so shard sizes differ by one row at most
and slots have no gaps.  ``row_number_at`` goes the other way: which row fills a slot.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.llm.running import with_running_total

ROUNDS = 6


def _sides(n: int) -> tuple[int, int]:
    """The least near-square grid that holds n cells; fewer than a of them are spare."""
    a = max(1, math.isqrt(max(0, n - 1)) + 1)
    return a, max(1, -(-n // a))


def _rounds(x: Column, a: int, b: int, seed: int, inverse: bool) -> Column:
    """One pass of the Feistel network: odd rounds shift the left half, even ones the right."""
    def shift(s: Column, k: Column) -> Column:
        sign = -1 if inverse else 1
        left = F.pmod(s["l"] + sign * F.pmod(F.xxhash64(s["r"], k, F.lit(seed)), F.lit(a)), F.lit(a))
        right = F.pmod(s["r"] + sign * F.pmod(F.xxhash64(s["l"], k, F.lit(seed)), F.lit(b)), F.lit(b))
        odd = k % 2 == 1
        return F.struct(F.when(odd, left).otherwise(s["l"]).alias("l"), F.when(odd, s["r"]).otherwise(right).alias("r"))

    keys = range(ROUNDS, 0, -1) if inverse else range(1, ROUNDS + 1)
    begin = F.struct(((x - x % b) / b).cast("long").alias("l"), (x % b).cast("long").alias("r"))
    return F.aggregate(F.array(*[F.lit(k) for k in keys]), begin, shift, lambda s: s["l"] * b + s["r"])


def _longest_walk(spark: SparkSession, n: int, seed: int, inverse: bool) -> int:
    """Steps after which every walk that began below n is back there.

    Only spare cells that are reached from below n matter; there are fewer than sqrt(n) + 1.
    """
    a, b = _sides(n)
    spare = spark.range(n, a * b).select(F.col("id").alias("x"))
    entered = spare.where(_rounds(F.col("x"), a, b, seed, not inverse) < n)
    steps = 1
    while not entered.where(_walk(F.col("x"), n, seed, inverse, steps) >= n).isEmpty():
        steps *= 2
    return steps + 1


def _walk(x: Column, n: int, seed: int, inverse: bool, steps: int) -> Column:
    a, b = _sides(n)
    first = _rounds(x, a, b, seed, inverse)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)), first, lambda y, _: F.when(y < n, y).otherwise(_rounds(y, a, b, seed, inverse))
    )


def permuted(spark: SparkSession, x: Column, n: int, seed: int, inverse: bool = False) -> Column:
    """The permutation of 0..n-1 (or its inverse) applied to ``x``."""
    return _walk(x, n, seed, inverse, _longest_walk(spark, n, seed, inverse)) if n > 0 else x


def row_number_at(spark: SparkSession, shard: Column, slot: Column, n: int, shards: int, seed: int = 0) -> Column:
    """The global row number that fills a slot of a shard."""
    return permuted(spark, slot * shards + shard, n, seed, inverse=True)


def with_shards(rows: DataFrame, shards: int, order: list[Column], seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row.

    ``order`` are the expressions that tell rows apart; equal rows are interchangeable, nulls
    are values like any other, and an empty table stays empty.  Any column of the input
    named like one of the three is replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = rows.drop("row_number", "shard", "slot")
    n = rows.count()
    numbered = with_running_total(rows, "row_number", F.lit(1), order)
    p = permuted(rows.sparkSession, F.col("row_number"), n, seed)
    return (
        numbered.withColumn("__p", p.cast("long"))
        .withColumns({"shard": (F.col("__p") % shards).cast("int"), "slot": F.floor(F.col("__p") / shards).cast("long")})
        .drop("__p")
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document; row counts of shards differ by one at most."""
    text = F.col("text")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed = with_shards(rows, shards, [F.col("doc_id"), F.col("text_hash"), F.col("size")])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number",
    )
