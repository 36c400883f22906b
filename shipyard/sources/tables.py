"""Declared schemas of the release tables and a reader that enforces them.

Tables are Parquet folders or files named ``<root>/<table>.parquet``.  They
are always read with an explicit schema, so a job never infers types and a
drifted file fails at the scan instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "projects": _schema(
        ("project_id", _L), ("project", _S), ("repo_root", _S), ("default_branch", _S),
        ("database_name", _S), ("framework_version", _S), ("created_at", _TS), ("active", _B),
    ),
    "repo_files": _schema(
        ("file_id", _L), ("project", _S), ("branch", _S), ("file_path", _S),
        ("content", T.BinaryType()), ("size_bytes", _L), ("committed_at", _TS),
        ("ingested_at", _TS), ("commit_id", _S),
    ),
    "catalog_objects": _schema(
        ("object_id", _L), ("project", _S), ("database_name", _S), ("schema_name", _S),
        ("object_name", _S), ("type_code", _S), ("create_date", _TS), ("modify_date", _TS),
    ),
    "foreign_keys": _schema(
        ("fk_id", _L), ("project", _S), ("fk_name", _S), ("parent_object_id", _L),
        ("referenced_object_id", _L), ("is_disabled", _B),
    ),
    "backup_sets": _schema(
        ("set_id", _L), ("database_name", _S), ("media_path", _S), ("position", _I),
        ("backup_name", _S), ("description", _S), ("backup_type", T.ShortType()),
        ("server_name", _S), ("backup_start", _TS), ("backup_finish", _TS),
        ("backup_size", T.DecimalType(20, 0)), ("first_lsn", T.DecimalType(25, 0)),
        ("is_copy_only", _B), ("recovery_model", _S), ("database_version", _I),
    ),
    "backup_files": _schema(
        ("set_id", _L), ("logical_name", _S), ("physical_name", _S), ("file_type", _S),
        ("file_group_name", _S), ("file_id", _I), ("file_group_id", _I),
        ("size_bytes", T.DecimalType(20, 0)),
    ),
    "db_requests": _schema(
        ("request_id", _L), ("kind", _S), ("database_name", _S), ("media_path", _S),
        ("new_name", _S), ("position", _I), ("overwrite", _B), ("backup_name", _S),
        ("backup_description", _S), ("server_name", _S), ("data_dir", _S), ("log_dir", _S),
        ("ft_dir", _S), ("default_data_dir", _S), ("default_log_dir", _S),
        ("requested_at", _TS),
    ),
    "db_settings": _schema(
        ("database_name", _S), ("label", _S), ("value", _S), ("updated_at", _TS),
    ),
    "test_runs": _schema(
        ("run_id", _L), ("project", _S), ("branch", _S), ("test_database", _S),
        ("started_at", _TS), ("finished_at", _TS),
    ),
    "test_results": _schema(
        ("result_id", _L), ("run_id", _L), ("project", _S), ("test_class", _S),
        ("test_name", _S), ("result", _S), ("duration_ms", _I), ("message", _S),
        ("finished_at", _TS), ("ingested_at", _TS),
    ),
    "load_runs": _schema(
        ("load_id", _L), ("run_id", _L), ("project", _S), ("test_class", _S),
        ("script_path", _S), ("ret_code", _I), ("started_at", _TS),
    ),
    "load_output": _schema(
        ("load_id", _L), ("ident", _I), ("command_output", _S),
    ),
    "backup_history": _schema(
        ("backup_id", _L), ("database_name", _S), ("backup_type", T.ShortType()),
        ("backup_start", _TS), ("backup_finish", _TS), ("first_lsn", T.DecimalType(25, 0)),
        ("last_lsn", T.DecimalType(25, 0)), ("differential_base_lsn", T.DecimalType(25, 0)),
        ("is_copy_only", _B), ("media_path", _S),
    ),
    "load_attempts": _schema(
        ("attempt_id", _L), ("project", _S), ("branch", _S), ("script_path", _S),
        ("test_class", _S), ("ret_code", _I), ("started_at", _TS),
    ),
    "module_definitions": _schema(
        ("module_id", _L), ("project", _S), ("schema_name", _S), ("object_name", _S),
        ("type_code", _S), ("definition", _S), ("modify_date", _TS),
    ),
    "nightly_builds": _schema(
        ("build_id", _L), ("project", _S), ("started_at", _TS),
        ("changes", T.ArrayType(_schema(("file_path", _S), ("commit_id", _S)))),
        ("results", T.ArrayType(_schema(("test_class", _S), ("test_name", _S), ("result", _S), ("duration_ms", _I)))),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one release table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
