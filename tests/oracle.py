"""Run a job and its DuckDB statement of the expected result over the same tables and compare."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
import pkgutil
from pathlib import Path

import duckdb

import shipyard.plans

SQL_DIR = Path(shipyard.plans.__file__).parent
TABLES = (
    "projects repo_files catalog_objects foreign_keys backup_sets backup_files db_requests "
    "db_settings test_runs test_results load_runs load_output backup_history"
).split()


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name: str):
    for info in pkgutil.iter_modules(shipyard.plans.__path__):
        mod = importlib.import_module(f"shipyard.plans.{info.name}")
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def expected_rows(name: str, root: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    return con.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def canonical(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark, name: str, root: str) -> tuple[list, list]:
    got = canonical(job(name)(spark, root).collect())
    want = canonical(expected_rows(name, root))
    return got, want
