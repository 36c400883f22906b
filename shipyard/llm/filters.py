"""A bit table of fixed size that tells which hashes may belong to a set.

It is 8 MB whatever the size of the set, so it can be sent to every task.  It only saves
work: a hash that is let through wrongly is sorted out by the join that follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_BITS = 20


def bit_table(hashes: DataFrame) -> np.ndarray:
    """The table of the 64-bit hashes in the only column of ``hashes``: at most 2^20 cells reach the driver."""
    h = F.col(hashes.columns[0])
    bits = hashes.select(F.shiftrightunsigned(h, 64 - CELL_BITS).alias("cell"), F.expr(f"shiftleft(1L, cast({hashes.columns[0]} & 63 as int))").alias("bit"))
    cells = bits.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(1 << CELL_BITS, np.int64)
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (table[hashes >> np.uint64(64 - CELL_BITS)] >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)
