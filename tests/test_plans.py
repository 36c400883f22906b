"""Shape of the physical plans: JVM-only expressions, partitioned windows, pruned scans."""

import os
import re

import pytest

from shipyard.plans import backups, deployment, graph, paths, promotion, repository, settings, testing, versions

# Jobs whose plans are built lazily (no eager checkpoint inside), checked on the small tables.
JOBS = [
    versions.latest_file_versions, deployment.decode_files, deployment.upgrade_rejects, deployment.upgrade_summary,
    deployment.normalize_scripts, deployment.extract_modules, deployment.split_batches, deployment.resolve_ddl,
    repository.encoding_report, repository.duplicate_scripts, repository.branch_drift, repository.stage_file_counts,
    repository.schema_drift, repository.late_file_versions, repository.file_churn_topk, repository.module_name_check,
    paths.path_validation, testing.test_gate, testing.test_run_summary, testing.flaky_tests, testing.slowest_tests_topk,
    testing.framework_upgrades, testing.load_error_codes, settings.backup_labels, settings.version_drift,
    backups.restore_plan, backups.backup_catalog_clean, backups.latest_backup_set, graph.fk_dangling,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_partitioned_windows(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip() != "", "window without a partition key"


def test_scans_read_only_needed_columns(spark, tiny):
    plan = _plan(testing.test_gate(spark, tiny))
    assert "message" not in plan and "duration_ms" not in plan
    plan = _plan(repository.encoding_report(spark, tiny))
    assert "commit_id" not in plan
    summary_plan = _plan(deployment.upgrade_summary(spark, tiny))
    assert "commit_id" not in summary_plan


def _shuffled_columns(node):
    """Names of the columns that each exchange below a plan node moves."""
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.initialPlan()
    if node.nodeName() == "Exchange":
        yield {node.output().apply(i).name() for i in range(node.output().size())}
    for i in range(node.children().size()):
        yield from _shuffled_columns(node.children().apply(i))


@pytest.mark.parametrize("job", [
    deployment.upgrade_summary, deployment.file_inventory, promotion.dev_promotion, promotion.project_health_report,
    repository.statement_reuse_across_projects,
], ids=lambda j: j.__name__)
def test_script_text_stays_out_of_shuffles_that_only_count_or_compare(spark, tiny, job):
    moved = list(_shuffled_columns(job(spark, tiny)._jdf.queryExecution().executedPlan()))
    assert moved
    if job is repository.statement_reuse_across_projects:
        # Its text is read once, for the choice of current versions.
        assert not any(c & {"text", "body", "statements", "sql_statement"} for c in moved)
    else:
        assert not any(c & {"content", "text", "body", "statements", "sql_statement"} for c in moved)
