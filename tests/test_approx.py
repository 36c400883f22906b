"""Approximate jobs checked against exact values within their stated error bounds."""

import math
from collections import Counter, defaultdict

import duckdb
import pytest

from shipyard.plans import approx as AP
from tests import brute_force as BF

FOLDERS = ["sf001", "odd"]


def _ok_rank(values, v, q):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_objects_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = dict(duckdb.sql(
        f"select project, count(distinct lower(object_name)) from '{root}/catalog_objects.parquet' group by 1"
    ).fetchall())
    got = {r.project: r.est_names for r in AP.approx_distinct_objects(spark, root).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_duration_quantiles(spark, request, folder):
    root = request.getfixturevalue(folder)
    values = defaultdict(list)
    for project, d in duckdb.sql(
        f"select project, any_value(duration_ms) from '{root}/test_results.parquet' where duration_ms is not null group by result_id, project"
    ).fetchall():
        values[project].append(d)
    got = AP.approx_test_duration_quantiles(spark, root).collect()
    assert {r.project for r in got} == set(values)
    for r in got:
        vs = values[r.project]
        assert r.n == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _ok_rank(vs, v, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_script_size_quantiles(spark, request, folder):
    root = request.getfixturevalue(folder)
    default = {p["project"]: p["default_branch"] for p in BF.rows(root, "projects")}
    values = defaultdict(list)
    for (project, branch, _), r in BF.latest(BF.rows(root, "repo_files")).items():
        if default.get(project) == branch and r["size_bytes"] is not None:
            values[project].append(r["size_bytes"])
    got = AP.approx_script_size_quantiles(spark, root).collect()
    assert {r.project for r in got} == set(values)
    for r in got:
        assert r.n == len(values[r.project])
        assert _ok_rank(values[r.project], r.p50, 0.5) and _ok_rank(values[r.project], r.p95, 0.95)


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_error_lines(spark, request, folder):
    root = request.getfixturevalue(folder)
    lines = [
        l.strip(" ") for (l,) in duckdb.sql(
            f"""select o.command_output from (select distinct * from '{root}/load_output.parquet') o
                join '{root}/load_runs.parquet' r on r.load_id = o.load_id
                where r.ret_code <> 0 and o.command_output is not null
                qualify row_number() over (partition by o.load_id, o.ident) = 1"""
        ).fetchall()
    ]
    lines = [l for l in lines if l != ""]
    n = len(lines)
    exact = Counter(lines)
    got = {r.line: r.est_count for r in AP.approx_frequent_error_lines(spark, root).collect()}
    for line, c in exact.items():
        if c >= 0.01 * n:
            assert line in got
        if c < 0.005 * n:
            assert line not in got
    for line, est in got.items():
        assert abs(est - exact[line]) <= 0.001 * n
