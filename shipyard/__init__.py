"""shipyard: database release analytics on Spark.

Script repositories, target catalogs, backup catalogs, settings and test runs
of many projects are processed as DataFrames: file inventories and decoding,
script normalisation and batch splitting, ordered deployment plans, table
dependency ranking, backup and restore planning, table snapshots and release
gates.  Every job is a lazy DataFrame plan; nothing is executed against a
database.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
