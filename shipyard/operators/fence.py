"""Compute expensive columns exactly once per row.

Catalyst pushes a filter below the projection that defines the columns it tests,
substituting their definitions.  For a column such as the detected encoding of a
file (hex conversion and a regular expression over all its bytes) every later
filter on it would repeat that work and the generated code can outgrow the JVM
method limit.  Emitting the columns from a one-element generator keeps their
definitions above any later filter, at the cost of one tiny array per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` (evaluated left to right on the input row) so later filters reuse them."""
    packed = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(packed))
