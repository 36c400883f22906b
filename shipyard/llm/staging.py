"""Tables written between the steps of a job, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shipyard.workspace import scratch_path


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once and read them back, so that later steps neither repeat nor lose the work."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
