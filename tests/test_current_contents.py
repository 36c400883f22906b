"""Small made-up repositories for reports that are empty on well-kept projects."""

import datetime as dt
import tempfile

import pytest

from shipyard.plans import graph, repository, settings
from shipyard.sources.tables import SCHEMAS

DAY = dt.datetime(2025, 3, 9, 2, 30)


def _folder(spark, **tables):
    root = tempfile.mkdtemp(prefix="release-")
    for name, rows in tables.items():
        full = [tuple(r.get(f.name) for f in SCHEMAS[name]) for r in rows]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def _file(i, path, content, days=0):
    at = DAY + dt.timedelta(days=days)
    return {"file_id": i, "project": "p", "branch": "main", "file_path": path, "content": content, "size_bytes": len(content),
            "committed_at": at, "ingested_at": at, "commit_id": str(i)}


def test_a_file_that_became_empty_is_no_copy(spark):
    files = [_file(1, "a.sql", b"select 1"), _file(2, "b.sql", b"select 1"), _file(3, "b.sql", b"", days=1)]
    assert repository.duplicate_scripts(spark, _folder(spark, repo_files=files)).count() == 0
    found = repository.duplicate_scripts(spark, _folder(spark, repo_files=files[:2])).collect()
    assert [(r.copies, r.projects, r.size_bytes) for r in found] == [(2, 1, 8)]


def test_names_that_differ_in_case_and_keys_to_missing_tables(spark):
    objects = [{"object_id": i, "project": "p", "database_name": "p_dev", "schema_name": "dbo", "object_name": n, "type_code": "U ",
                "create_date": DAY, "modify_date": DAY} for i, n in ((1, "Orders"), (2, "orders"), (3, "Items"))]
    keys = [{"fk_id": 7, "project": "p", "fk_name": "fk", "parent_object_id": 1, "referenced_object_id": 99, "is_disabled": False},
            {"fk_id": 8, "project": "p", "fk_name": "ok", "parent_object_id": 1, "referenced_object_id": 3, "is_disabled": False}]
    root = _folder(spark, catalog_objects=objects, foreign_keys=keys)
    assert repository.catalog_case_conflicts(spark, root).count() >= 1
    assert [r.fk_id for r in graph.fk_dangling(spark, root).collect()] == [7]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_labels_keep_the_written_time_in_every_zone(spark, zone):
    request = {"request_id": 1, "kind": "backup", "database_name": "d", "server_name": "s", "overwrite": False,
               "requested_at": DAY.replace(microsecond=120000)}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = settings.backup_labels(spark, _folder(spark, db_requests=[request], db_settings=[])).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got.description == "Date (2025-03-09 02:30:00.120); Server (s)"
