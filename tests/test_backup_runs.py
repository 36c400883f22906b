import datetime as dt
import tempfile

import pytest

from shipyard.plans import runs
from shipyard.sources.tables import SCHEMAS, read_table


def _requests(spark, *rows):
    """Made-up backup requests (request_id, database_name, media_path, overwrite)."""
    fields = SCHEMAS["db_requests"]
    filled = [
        tuple({"request_id": i, "kind": "backup", "database_name": db, "media_path": medium, "overwrite": over,
               "server_name": "s", "requested_at": dt.datetime(2025, 1, 1) + dt.timedelta(hours=i)}.get(f.name) for f in fields)
        for i, db, medium, over in rows
    ]
    return spark.createDataFrame(filled, fields)


def _sets(df):
    return sorted((r.medium, r.position, r.request_id) for r in df.collect())


def test_runs_append_and_start_over(spark, sf001):
    objects, settings = read_table(spark, sf001, "catalog_objects"), read_table(spark, sf001, "db_settings")
    db = objects.first()["database_name"]
    root = tempfile.mkdtemp(prefix="backups-")
    first = _requests(spark, (1, db, "A", False), (2, db.upper(), "a", False), (3, "no such database", "a", True), (4, db, " ", False))
    own = f"{db}.bak".lower()
    assert _sets(runs.run_backups(first, objects, settings, root)) == sorted([("a", 1, 1), ("a", 2, 2), (own, 1, 4)])
    assert [r.request_id for r in spark.read.parquet(f"{root}/run-1/rejected").collect()] == [3]

    second = _requests(spark, (5, db, "a", True), (6, db, "a", False), (7, db, None, False))
    assert _sets(runs.run_backups(second, objects, settings, root)) == sorted([("a", 1, 5), ("a", 2, 6), (own, 1, 4), (own, 2, 7)])

    saved = runs.read_set(spark, root, "A", 2)["objects"]
    want = objects.where(objects.database_name == db)
    assert sorted(map(tuple, saved.select(want.columns).collect())) == sorted(map(tuple, want.collect()))
    with pytest.raises(LookupError):
        runs.read_set(spark, root, "a", 3)
