"""Ordinals and top-k per group that stay parallel when one group is huge.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sends a whole group to
one task.  When one project holds a third of all rows that task becomes the job.
These helpers range-partition on the full sort key instead, so a hot group is cut
into many slices, and only a table of slice sizes (one row per slice) is combined
per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipyard.workspace import checkpoint_root

_PART = "__slice"
_MID = "__mid"


def _sort_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _join_slices(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join a per-(slice, group) table back to its rows, matching NULL group values too."""
    renamed = table.select(*[F.col(k).alias(f"__k_{k}") for k in keys], *[c for c in table.columns if c not in keys])
    cond = [rows[k].eqNullSafe(renamed[f"__k_{k}"]) for k in keys]
    return rows.join(renamed, cond, how).drop(*[f"__k_{k}" for k in keys])


def number_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    out: str,
    partitions: int | None = None,
    kind: str = "int",
) -> DataFrame:
    """Add ``out`` = 1, 2, ... per ``group`` in ``order`` (which must be unique within a group).

    ``kind`` is the type of ``out``; a group of over two billion rows needs ``long``.

    The rows are range-partitioned on ``group + order`` and sorted within each slice,
    tagged with a monotonically increasing id and checkpointed so the ids are stable.
    A row's ordinal is its distance from the first row of its group in the slice plus
    the sizes of the group's earlier slices.  The slice table has at most
    ``slices + groups`` rows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + _sort_cols(order)
    # Range partitioning samples its input in a pass of its own; keep the input so the
    # sample and the checkpoint do not both recompute it.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    tagged = (
        source.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_MID, F.monotonically_increasing_id())
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    source.unpersist()
    slices = tagged.groupBy(_PART, *group).agg(F.min(_MID).alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    return (
        _join_slices(tagged, slices.select(_PART, *group, "__first", "__offset"), [_PART, *group], "inner")
        .withColumn(out, (F.col(_MID) - F.col("__first") + F.col("__offset") + 1).cast(kind))
        .drop(_PART, _MID, "__first", "__offset")
    )


def top_k_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    out: str = "rank",
    salt_by: Sequence[str] | None = None,
    salts: int = 32,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` and number them 1..k.

    Stage one ranks within ``(group, salt)`` so a hot group spreads over ``salts`` tasks;
    stage two ranks the at most ``k * salts`` survivors of each group.  ``order`` must
    be a total order for the result to be deterministic.
    """
    salt_cols = [F.col(c) for c in (salt_by or df.columns)]
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salts)))
    first = Window.partitionBy(*group, "__salt").orderBy(*order)
    survivors = salted.withColumn("__r", F.row_number().over(first)).where(F.col("__r") <= k)
    second = Window.partitionBy(*group).orderBy(*order)
    return (
        survivors.withColumn(out, F.row_number().over(second))
        .where(F.col(out) <= k)
        .drop("__salt", "__r")
    )


_RUNNING = {"sum": F.sum, "max": F.max}


def running_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    aggregates: dict[str, tuple[str, str]],
    partitions: int | None = None,
) -> DataFrame:
    """Running aggregates per ``group`` in ``order`` (current row included), parallel for hot groups.

    ``aggregates`` maps an output column to ``("sum" | "max", input column)``.  Rows are
    range-partitioned on ``group + order`` and checkpointed so each slice is stable; a
    window over ``(slice, group)`` gives the running value inside a slice, and a small
    table of per-slice totals gives what earlier slices of the group carry in.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + _sort_cols(order)
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    sliced = source.repartitionByRange(n, *keys).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)
    source.unpersist()
    inside = Window.partitionBy(_PART, *group).orderBy(*_sort_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.select(
        "*", *[_RUNNING[fn](F.col(c)).over(inside).alias(f"__l_{out}") for out, (fn, c) in aggregates.items()]
    )
    totals = sliced.groupBy(_PART, *group).agg(
        *[_RUNNING[fn](F.col(c)).alias(f"__t_{out}") for out, (fn, c) in aggregates.items()]
    )
    earlier = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        _PART, *group,
        *[_RUNNING[fn](F.col(f"__t_{out}")).over(earlier).alias(f"__c_{out}") for out, (fn, _) in aggregates.items()],
    )
    joined = _join_slices(local, carry, [_PART, *group], "left")
    for out, (fn, _) in aggregates.items():
        loc, car = F.col(f"__l_{out}"), F.col(f"__c_{out}")
        value = loc + F.coalesce(car, F.lit(0)) if fn == "sum" else F.greatest(loc, car)
        joined = joined.withColumn(out, value).drop(f"__l_{out}", f"__c_{out}")
    return joined.drop(_PART)


def greatest_up_to(marks: DataFrame, events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add to each mark the greatest ``found`` of the events with its keys at or before its ``at`` (else NULL), as ``last``.

    Both sides lie on one timeline per key, so no mark is paired with more than one event.
    """
    both = marks.withColumn("__mark", F.lit(1)).unionByName(events.withColumn("__mark", F.lit(0)), allowMissingColumns=True)
    return running_within(both, keys, ["at", "__mark"], {"last": ("max", "found")}).where("__mark = 1").drop("__mark", "found")


def previous_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    cols: Sequence[str],
    first: str = "is_first",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``previous_<c>`` (the value of ``c`` in the group's preceding row) and ``first``.

    ``order`` must be ascending and unique within a group.  Rows are range-partitioned on
    ``group + order`` and checkpointed, so a hot group is spread over many slices; a
    lag inside each ``(slice, group)`` gives every row but a slice's first its previous
    value, and the first row takes the last row of the group's preceding slice from a
    table with one row per slice and group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _sort_cols(order)
    keys = [F.col(g) for g in group] + order_cols
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    sliced = source.repartitionByRange(n, *keys).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)
    source.unpersist()
    inside = Window.partitionBy(_PART, *group).orderBy(*order_cols)
    local = sliced.select(
        "*",
        (F.row_number().over(inside) == 1).alias("__head"),
        *[F.lag(c).over(inside).alias(f"__p_{c}") for c in cols],
    )
    # The greatest (order, cols) struct of a slice is its last row in the group.
    last = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in cols])
    tails = sliced.groupBy(_PART, *group).agg(F.max(last).alias("__last"))
    earlier = Window.partitionBy(*group).orderBy(_PART)
    carry = tails.select(_PART, *group, F.lag("__last").over(earlier).alias("__carry"))
    joined = _join_slices(local, carry, [_PART, *group], "left")
    for c in cols:
        carried = F.col("__carry").getField(c)
        joined = joined.withColumn(
            f"previous_{c}", F.when(F.col("__head"), carried).otherwise(F.col(f"__p_{c}"))
        ).drop(f"__p_{c}")
    is_first = F.col("__head") & F.col("__carry").isNull()
    return joined.withColumn(first, is_first).drop(_PART, "__head", "__carry")
