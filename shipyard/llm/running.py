"""Running totals over a shuffled order, parallel within a hot group.

Rows are ordered by a hash, so the leading bits of the hash cut every group into
slices of equal expected size.  Slice totals are summed map-side and carried forward;
only the rows of one slice meet in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of a group; a slice of 10^10 rows in one group has about 2.4 million narrow rows.
SLICE_BITS = 12


def with_running_total(
    rows: DataFrame, out: str, weight: Column, order: Sequence[Column], group: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``: the summed ``weight`` of all rows that come earlier in the row's group.

    The order is by a hash of ``order`` and then by ``order`` itself, so it does not depend
    on how the rows are stored or partitioned.  Rows equal in ``order`` are interchangeable.
    ``group`` columns must not be null.
    """
    keyed = rows.withColumns({"__w": weight.cast("long"), "__h": F.xxhash64(*order)})
    keyed = keyed.withColumn("__slice", F.shiftrightunsigned("__h", 64 - SLICE_BITS))
    totals = keyed.groupBy(*group, "__slice").agg(F.sum("__w").alias("__sum"))
    earlier = Window.partitionBy(*(group or [F.lit(0)])).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*group, "__slice", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__carry"))
    inside = Window.partitionBy(*group, "__slice").orderBy("__h", *order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.join(carried, [*group, "__slice"])
        .withColumn(out, F.col("__carry") + F.coalesce(F.sum("__w").over(inside), F.lit(0)))
        .drop("__w", "__h", "__slice", "__carry", *([] if "__sum" in rows.columns else ["__sum"]))
    )
