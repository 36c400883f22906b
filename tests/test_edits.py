"""Line changes between versions: applied to the old lines they give the new ones, and none is superfluous."""

import random

import pytest

from shipyard.functions.edits import line_edits, text_lines
from shipyard.plans.edits import script_line_changes
from tests import brute_force as BF


def _common(a, b):
    """Length of the longest common sequence, by the usual table."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def _applied(old, edits):
    gone = {line for op, line, _ in edits if op == "delete"}
    assert all(old[line - 1] == text for op, line, text in edits if op == "delete")
    out = [line for k, line in enumerate(old, 1) if k not in gone]
    for op, line, text in edits:
        if op == "insert":
            out.insert(line - 1, text)
    return out


def test_edits_are_right_and_shortest():
    rng = random.Random(5)
    for size in range(60):
        old = [rng.choice("abcd") for _ in range(rng.randrange(size + 1))]
        new = [rng.choice("abcd") for _ in range(rng.randrange(size + 1))] if size % 2 else [x for x in old if rng.random() < 0.8] + ["e"]
        edits = line_edits(old, new)
        assert _applied(old, edits) == new and len(edits) == len(old) + len(new) - 2 * _common(old, new)


def test_large_rewrites_and_line_ends():
    old, new = [f"a{i}" for i in range(20_000)], [f"a{i}" if i % 3 else f"b{i}" for i in range(20_000)]
    assert len(line_edits(old, new)) == 2 * 6667
    assert text_lines("a\r\nb\n\nc\r") == ["a", "b", "", "c\r"] and text_lines("") == [] and text_lines("x\n") == ["x"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_versions_follow_from_their_predecessors(spark, request, folder):
    root = request.getfixturevalue(folder)
    versions = {}
    for r in BF.rows(root, "repo_files"):
        if r["file_path"] is not None and BF.extension(BF.file_name(r["file_path"])).lower() == "sql":
            _, text, error = BF.decode(r["content"])
            if error is None:
                versions[r["file_id"]] = ((r["project"], r["branch"], r["file_path"]), (r["committed_at"], r["ingested_at"], r["file_id"]), text)
    want, last = {}, {}
    for file_id, (key, _, _) in sorted(versions.items(), key=lambda v: v[1][1]):
        if key in last:
            want[file_id] = last[key]
        last[key] = file_id
    rows = script_line_changes(spark, root).collect()
    assert {r.file_id: r.previous_file_id for r in rows} == want and len(rows) == len(want)
    for r in rows:
        edits = [tuple(e) for e in r.edits]
        old, new = text_lines(versions[r.previous_file_id][2]), text_lines(versions[r.file_id][2])
        assert _applied(old, edits) == new and r.removed + r.added == len(edits)
