"""The merged table of current file versions against one run over all deliveries."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shipyard.operators import files as FO
from shipyard.plans import versions
from shipyard.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.select(*FO.VERSION_COLUMNS).collect()), key=repr)


def _sizes(path):
    found = [os.path.join(d, f) for d, _, files in os.walk(path) for f in files if f.endswith(".parquet")]
    return {f: os.path.getsize(f) for f in found}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_separate_runs_equal_one_run(spark, request, folder):
    deliveries = read_table(spark, request.getfixturevalue(folder), "repo_files")
    path = tempfile.mkdtemp(prefix="versions-")
    want = _rows(FO.latest_versions(deliveries))
    for run in range(5):
        part = deliveries.where(F.pmod(F.xxhash64("file_id", "ingested_at"), F.lit(5)) == run)
        versions.merge_deliveries(part, path)
        if run == 2:
            versions.merge_deliveries(part, path, batch=2)  # a replay
            versions.compact_versions(spark, path)
            versions.merge_deliveries(part, path, batch=2)  # and one after the compaction
    assert _rows(versions.current_versions(spark, path)) == want
    versions.compact_versions(spark, path)
    assert _rows(versions.current_versions(spark, path)) == want


def test_one_new_file_writes_no_more_than_itself(spark, sf001):
    deliveries = read_table(spark, sf001, "repo_files")
    path = tempfile.mkdtemp(prefix="versions-")
    versions.merge_deliveries(deliveries, path)
    before = _sizes(path)
    one = deliveries.where("length(content) between 100 and 2000").limit(1)
    versions.merge_deliveries(one, path)
    after = _sizes(path)
    assert before.items() <= after.items()
    assert sum(after[f] for f in after.keys() - before.keys()) < 10_000


def test_compacted_runs_are_read_from_few_files(spark, odd):
    deliveries = read_table(spark, odd, "repo_files")
    path = tempfile.mkdtemp(prefix="versions-")
    for _ in range(10):
        versions.merge_deliveries(deliveries.limit(50).coalesce(1), path)
    versions.compact_versions(spark, path)
    assert len(versions.current_versions(spark, path).inputFiles()) < 10
