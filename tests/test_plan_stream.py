"""The upgrade plan kept by a stream, against the plan over all files delivered so far."""

import datetime as dt
import tempfile

from shipyard.plans import deployment
from shipyard.sources.tables import SCHEMAS
from shipyard.streaming import jobs

DAY = dt.datetime(2025, 3, 9, 12, 0)
VIEW, SCRIPT, STATIC = r"Database\Views\dbo.Orders.sql", r"Database\Revisions\001.sql", r"Database\Static Data\Kinds.sql"


def _file(i, path, content, project="shop", branch="main", days=0):
    at = DAY + dt.timedelta(days=days)
    return {"file_id": i, "project": project, "branch": branch, "file_path": path, "content": content,
            "size_bytes": len(content or b""), "committed_at": at, "ingested_at": at, "commit_id": str(i)}


#: Made up for the test: new, late and repeated versions, other branches, and files that cannot be used.
DELIVERIES = [
    [_file(1, SCRIPT, b"select 1\nGO\nselect 2"), _file(2, VIEW, b"create view dbo.Orders as select 1 x", days=2),
     _file(3, STATIC, b"select 3", "web"), _file(4, SCRIPT, b"select 4", branch="feature")],
    [_file(5, VIEW, b"create view dbo.Orders as select 'late' x", days=1), _file(1, SCRIPT, b"select 1\nGO\nselect 2"),
     _file(6, STATIC, b"select 6\nGO\nselect 7\nGO\nselect 8"), _file(7, SCRIPT, b"  ", "web"), _file(8, None, b"select 9")],
    [_file(9, STATIC, None, days=3), _file(10, SCRIPT, b"select 10", "web", days=3), _file(11, SCRIPT, b"select 11", None)],
]


def _write(spark, table, rows, path, mode="error"):
    full = [tuple(r.get(f.name) for f in SCHEMAS[table]) for r in rows]
    spark.createDataFrame(full, SCHEMAS[table]).coalesce(1).write.mode(mode).parquet(path)


def _sorted(df):
    return sorted(map(tuple, df.select(*deployment.PLAN_COLUMNS).collect()), key=repr)


def test_plan_follows_deliveries_and_leaves_text_in_place_until_read(spark):
    base = tempfile.mkdtemp(prefix="plans-")
    places = f"{base}/source", f"{base}/target", f"{base}/checkpoint"
    plans, want = [], []
    for i, files in enumerate(DELIVERIES):
        root = f"{base}/release-{i}"
        _write(spark, "projects", [{"project": p, "default_branch": "main"} for p in ("shop", "web")], f"{root}/projects.parquet")
        _write(spark, "catalog_objects", [{"project": "shop", "object_name": "dbo.orders"}], f"{root}/catalog_objects.parquet")
        _write(spark, "repo_files", sum(DELIVERIES[: i + 1], []), f"{root}/repo_files.parquet")
        _write(spark, "repo_files", files, places[0], "append")
        plans.append(jobs.upgrade_plan_stream(spark, root, *places))
        want.append(_sorted(deployment.upgrade_plan(spark, root)))
    assert [len(rows) for rows in want] == [4, 7, 5]
    assert [_sorted(plan) for plan in plans] == want  # also the earlier plans, read after later deliveries
    assert all(any(places[1] in f for f in plan.inputFiles()) for plan in plans)
