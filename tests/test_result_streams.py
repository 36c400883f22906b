"""Streams over test results that come late, repeatedly or again after a stop, against the batch jobs."""

import datetime as dt
import os
import tempfile

from shipyard.plans import testing
from shipyard.sources.tables import SCHEMAS
from shipyard.streaming import jobs

DAY = dt.datetime(2025, 3, 9, 23, 30)


def _result(i, run, result="Success", project="shop", days=0):
    at = DAY + dt.timedelta(days=days)
    return {"result_id": i, "run_id": run, "project": project, "test_class": "c", "test_name": str(i), "result": result,
            "finished_at": at, "ingested_at": at}


#: Made up for the test: deliveries with repeated ids, late results, and results without an outcome, run, project or id.
DELIVERIES = [
    [_result(1, 10), _result(2, 10, "Failure"), _result(2, 10, "Failure"), _result(3, 20, "success  ", "web")],
    [_result(2, 10, "Failure"), _result(4, 20, None, "web"), _result(5, None, "Error", None), _result(None, 20, "Error", "web")],
    [_result(1, 10), _result(6, 30, "Error", days=1), _result(None, 20, "Error", "web")],
    [_result(7, 10, "Error"), _result(8, 30, days=1), _result(6, 30, "Error", days=1)],
]


def _frame(spark, table, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[table]) for r in rows], SCHEMAS[table])


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _fed(spark, run):
    """What ``run(source, target, checkpoint)`` returns after each delivery and after repeating the last batch; and its checkpoint."""
    base = tempfile.mkdtemp(prefix="results-")
    places = f"{base}/source", f"{base}/target", f"{base}/checkpoint"
    found = []
    for rows in DELIVERIES:
        _frame(spark, "test_results", rows).coalesce(1).write.mode("append").parquet(places[0])
        found.append(_sorted(run(*places)))
    last = len(DELIVERIES) - 1
    for name in (f"{last}", f".{last}.crc"):  # as if the run had stopped after writing, before noting that the batch was done
        if os.path.exists(f"{places[2]}/commits/{name}"):
            os.remove(f"{places[2]}/commits/{name}")
    found.append(_sorted(run(*places)))
    return found, places[2]


def _so_far(spark):
    """All results delivered up to each point."""
    return [_frame(spark, "test_results", sum(DELIVERIES[: i + 1], [])) for i in (*range(len(DELIVERIES)), len(DELIVERIES) - 1)]


def test_gate_counts_each_result_once_and_remembers_only_ids(spark):
    root = tempfile.mkdtemp(prefix="release-")
    tables = {
        "projects": [{"project": p} for p in ("shop", "web", "new")],
        "test_runs": [{"run_id": r, "project": p, "started_at": DAY} for r, p in ((10, "shop"), (20, "web"))],
        "load_runs": [{"load_id": 1, "run_id": 20, "ret_code": 1}],
    }
    projects, runs, loads = (_frame(spark, t, rows) for t, rows in tables.items())
    for name, df in zip(tables, (projects, runs, loads)):
        df.write.parquet(f"{root}/{name}.parquet")
    found, checkpoint = _fed(spark, lambda *places: jobs.test_gate_stream(spark, root, *places))
    assert found == [_sorted(testing.gate(projects, runs, results, loads)) for results in _so_far(spark)]
    assert spark.conf.get(jobs.TRACK_ROWS) == "false"
    assert os.listdir(f"{checkpoint}/state") == ["0"]


def test_daily_counts_take_each_result_once_and_remember_only_ids(spark):
    found, checkpoint = _fed(spark, lambda *places: jobs.failure_counts_stream(spark, *places))
    want = []
    for results in _so_far(spark):
        root = tempfile.mkdtemp(prefix="release-")
        results.write.parquet(f"{root}/test_results.parquet")
        want.append(_sorted(testing.test_failure_trend_daily(spark, root)))
    assert found == want
    assert os.listdir(f"{checkpoint}/state") == ["0"]
