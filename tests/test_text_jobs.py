"""Decode-dependent jobs compared with the plain-Python rules on the odd and sf0.01 tables."""

import hashlib
from collections import Counter, defaultdict

import pytest

from shipyard.plans import deployment as D
from shipyard.plans import repository as RP
from shipyard.plans import testing as TT
from tests import brute_force as BF

FOLDERS = ["sf001", "odd"]


def _got(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_files(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = {}
    for r in BF.rows(root, "repo_files"):
        want[r["file_id"]] = (r["file_id"], *BF.decode(r["content"]))
    assert _got(D.decode_files(spark, root)) == sorted(want.values(), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_encoding_report(spark, request, folder):
    root = request.getfixturevalue(folder)
    files, size = Counter(), Counter()
    for (project, _, _), r in BF.latest(BF.rows(root, "repo_files")).items():
        enc = BF.decode(r["content"])[0]
        files[(project, enc)] += 1
        size[(project, enc)] += r["size_bytes"] or 0
    want = sorted(((p, e, n, size[(p, e)]) for (p, e), n in files.items()), key=repr)
    assert _got(RP.encoding_report(spark, root)) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_script_text_jobs(spark, request, folder):
    root = request.getfixturevalue(folder)
    cands = BF.current_candidates(root)
    norm = [(c["project"], c["file_path"], c["module_type"], c["content"], c["norm_error"]) for c in cands if c["error"] is None]
    assert _got(D.normalize_scripts(spark, root)) == sorted(norm, key=repr)
    ext = [
        (c["project"], c["file_path"], c["module_type"], c["content"] if c["module_type"] == "sc" else c["body"], c["extract_error"])
        for c in cands if c["content"] is not None
    ]
    assert _got(D.extract_modules(spark, root)) == sorted(ext, key=repr)
    batches = [
        (c["project"], c["file_path"], i, s)
        for c in cands if c["module_type"] == "sc" and c["content"] is not None
        for i, s in enumerate(BF.batches(c["content"]), 1)
    ]
    assert _got(D.split_batches(spark, root)) == sorted(batches, key=repr)
    mismatched = []
    for c in cands:
        if c["body"] is None:
            continue
        mod = BF.module_name(BF.file_name(c["file_path"]))
        dec = BF.declared_name(c["body"])
        if dec.lower() != mod.lower():
            mismatched.append((c["project"], c["file_path"], mod, dec))
    assert _got(RP.module_name_check(spark, root)) == sorted(mismatched, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_resolve_and_statement_reuse(spark, request, folder):
    root = request.getfixturevalue(folder)
    plan, _, _ = BF.upgrade(root)
    modules = [(p, path, mod, action == "alter", action, stmt) for p, _, _, mt, mod, path, _, action, stmt in plan if mt != "sc"]
    assert _got(D.resolve_ddl(spark, root)) == sorted(modules, key=repr)
    by_text = defaultdict(list)
    for r in plan:
        by_text[r[8]].append(r[0])
    reuse = [
        (hashlib.sha256(t.encode("utf-8")).hexdigest(), len(set(ps)), len(ps), len(t))
        for t, ps in by_text.items() if len(set(ps)) >= 2
    ]
    assert _got(RP.statement_reuse_across_projects(spark, root)) == sorted(reuse, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_framework_upgrades(spark, request, folder):
    root = request.getfixturevalue(folder)
    projects = BF.rows(root, "projects")
    default = {p["project"]: p["default_branch"] for p in projects}
    found = defaultdict(list)
    for (project, branch, path), r in BF.latest(BF.rows(root, "repo_files")).items():
        if default.get(project) == branch and BF.file_name(path).lower() == "tsqlt.class.sql":
            _, text, err = BF.decode(r["content"])
            if err is None and BF.version_of(text):
                found[project].append(BF.version_of(text))
    want = []
    for p in projects:
        vs = found[p["project"]]
        release = max(vs, key=lambda v: BF.version_tuple(v) + [0] * (16 - len(BF.version_tuple(v)))) if vs else "0"
        inst = (p["framework_version"] or "").strip() or "0"
        want.append((p["project"], release, inst, inst == "0" or BF.greater(release, inst)))
    assert _got(TT.framework_upgrades(spark, root)) == sorted(want, key=repr)
