"""Delimited lists stored in one text column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_delimited(df: DataFrame, col: str, delimiter: str = ",") -> DataFrame:
    """One row per item of ``col`` split on ``delimiter``: ``item_number`` from 1 and ``item``.

    Empty items are kept and nothing is trimmed; ``''`` gives ``(1, '')`` and NULL gives
    ``(1, NULL)``.  There is no length limit.
    """
    parts = F.split(F.col(col), _quoted(delimiter), -1)
    return df.select("*", F.posexplode_outer(parts).alias("__pos", "item")).withColumn(
        "item_number", (F.coalesce(F.col("__pos"), F.lit(0)) + 1).cast("int")
    ).drop("__pos")


def _quoted(delimiter: str) -> str:
    """Java regex matching ``delimiter`` literally."""
    return "\\Q" + delimiter.replace("\\E", "\\E\\\\E\\Q") + "\\E"
