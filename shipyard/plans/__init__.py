"""Jobs over the release tables: each takes ``(spark, root)`` and returns a DataFrame."""
