"""Release decisions equal the combination of the jobs they are built from."""

from shipyard.plans import backups, deployment, promotion, settings, testing


def _by_project(df):
    return {r.project: r for r in df.collect()}


def test_dev_promotion_combines_summary_framework_and_gate(spark, sf001):
    summ = _by_project(deployment.upgrade_summary(spark, sf001))
    fw = _by_project(testing.framework_upgrades(spark, sf001))
    gate = _by_project(testing.test_gate(spark, sf001))
    for r in promotion.dev_promotion(spark, sf001).collect():
        assert r.deployable == summ[r.project].deployable
        assert r.framework_install == fw[r.project].needs_install
        assert r.tests_pass == gate[r.project].promote
        assert r.ready == (r.deployable and r.tests_pass)


def test_health_report_combines_its_parts(spark, sf001):
    summ = _by_project(deployment.upgrade_summary(spark, sf001))
    gate = _by_project(testing.test_gate(spark, sf001))
    drift = _by_project(settings.version_drift(spark, sf001))
    fresh = {r.database_name: r.last_full for r in backups.backup_freshness(spark, sf001).collect()}
    report = promotion.project_health_report(spark, sf001).collect()
    assert {r.project for r in report} == set(summ)
    for r in report:
        assert (r.rejects, r.deployable, r.promote) == (summ[r.project].rejects, summ[r.project].deployable, gate[r.project].promote)
        assert r.drift == (drift[r.project].drift if r.project in drift else False)
        envs = [fresh.get(f"{r.project}_{e}") for e in ("dev", "qa", "uat", "prod")]
        envs = [x for x in envs if x is not None]
        assert r.last_full_backup == (max(envs) if envs else None)


def test_framework_inventory_counts_projects(spark, sf001):
    fw = testing.framework_upgrades(spark, sf001).collect()
    inv = {r.installed_version: (r.projects, r.to_install) for r in testing.framework_version_inventory(spark, sf001).collect()}
    for v, (n, k) in inv.items():
        assert n == sum(1 for r in fw if r.installed_version == v)
        assert k == sum(1 for r in fw if r.installed_version == v and r.needs_install)
