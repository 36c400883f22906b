import glob

import pytest

from shipyard.plans import deployment as D
from shipyard.workspace import checkpoint_root
from tests import brute_force as BF


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_upgrade_matches_plain_rules(spark, request, folder):
    root = request.getfixturevalue(folder)
    plan, rejects, summary = BF.upgrade(root)
    got_plan = sorted(tuple(r) for r in D.upgrade_plan(spark, root).collect())
    assert got_plan == sorted(plan)
    got_rejects = sorted(tuple(r) for r in D.upgrade_rejects(spark, root).collect())
    assert got_rejects == sorted(rejects)
    got_summary = sorted(tuple(r) for r in D.upgrade_summary(spark, root).collect())
    assert got_summary == sorted(summary)


def test_plan_laws(spark, sf001):
    rows = D.upgrade_plan(spark, sf001).collect()
    by_project = {}
    for r in rows:
        by_project.setdefault(r.project, []).append(r)
    for steps in by_project.values():
        steps.sort(key=lambda r: r.step_no)
        assert [r.step_no for r in steps] == list(range(1, len(steps) + 1))
        keys = [(r.sortby, r.file_path, r.ident) for r in steps]
        assert keys == sorted(keys)


def test_write_upgrade_writes_the_three_tables(spark, sf001):
    import tempfile

    out = tempfile.mkdtemp(prefix="upgrade-out-")
    plan = D.write_upgrade(spark, sf001, out)
    assert not glob.glob(f"{checkpoint_root(spark)}/shipyard/upgrade-candidates-*")
    assert sorted(tuple(r) for r in plan.collect()) == sorted(tuple(r) for r in D.upgrade_plan(spark, sf001).collect())
    rejects = spark.read.parquet(f"{out}/rejects")
    assert sorted(tuple(r) for r in rejects.collect()) == sorted(tuple(r) for r in D.upgrade_rejects(spark, sf001).collect())
    summary = spark.read.parquet(f"{out}/summary")
    assert sorted(tuple(r) for r in summary.collect()) == sorted(tuple(r) for r in D.upgrade_summary(spark, sf001).collect())


def test_branch_plans_hold_the_default_plan(spark, sf001):
    projects = {r.project: r.default_branch for r in spark.read.parquet(f"{sf001}/projects.parquet").collect()}
    every = D.upgrade_plan_by_branch(spark, sf001).collect()
    default = [(r.project, *r[2:]) for r in every if projects.get(r.project) == r.branch]
    assert sorted(default) == sorted(tuple(r) for r in D.upgrade_plan(spark, sf001).collect())
    name = next(r.branch for r in every if projects.get(r.project) != r.branch)
    assert sorted(map(tuple, D.upgrade_plan_by_branch(spark, sf001, name).collect())) == sorted(tuple(r) for r in every if r.branch == name)
    with pytest.raises(LookupError):
        D.upgrade_plan_by_branch(spark, sf001, "no such branch")
