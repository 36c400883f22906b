"""The graph of module uses against a letter-by-letter reading of every definition and plain walks."""

import datetime as dt
from collections import defaultdict

import pytest

from shipyard.functions.references import referenced_names
from shipyard.plans import modules as M
from tests import brute_force as BF


def _plain_names(text):
    """(name, qualifier or None, whether a dot stands right before), letter by letter."""
    out, i, n = [], 0, len(text)
    ends = {}  # where each name ends, to find qualifiers
    while i < n:
        two, start = text[i : i + 2], i
        name = None
        if two == "--":
            while i < n and text[i] != "\n":
                i += 1
        elif two == "/*":
            depth, i = 1, i + 2
            while i < n and depth:
                step = {"/*": 1, "*/": -1}.get(text[i : i + 2])
                depth, i = depth + (step or 0), i + (2 if step else 1)
        elif text[i] == "'":
            i += 1
            while i < n and text[i] != "'":
                i += 1
            i += 1
        elif text[i] == "[":
            i += 1
            while i < n and text[i] != "]":
                i += 1
            name, i = text[start + 1 : i], i + 1
        elif text[i].isalnum() or text[i] in "_@#$":
            while i < n and (text[i].isalnum() or text[i] in "_@#$"):
                i += 1
            name = text[start:i]
        else:
            i += 1
        if name is not None:
            dotted = start > 0 and text[start - 1] == "." and start - 1 not in ends.values()
            ends[i] = name
            out.append((name, ends.get(start - 1) if dotted else None, dotted))
    return out


def _plain_uses(rows):
    known = defaultdict(list)
    for r in rows:
        known[r["project"], r["object_name"].lower()].append(r)
    edges = set()
    for r in rows:
        for name, qualifier, dotted in _plain_names(r["definition"] or ""):
            for other in known[r["project"], name.lower()]:
                right = not dotted or qualifier is not None and qualifier.lower() == other["schema_name"].lower()
                if right and other["module_id"] != r["module_id"]:
                    edges.add((r["module_id"], other["module_id"]))
    return edges


def _reach(ids, edges):
    after = defaultdict(set)
    for a, b in edges:
        after[a].add(b)
    out = {}
    for v in ids:
        seen, todo = {}, [(v, 0)]
        while todo:
            at, steps = todo.pop(0)
            for w in after[at]:
                if w not in seen:
                    seen[w] = steps + 1
                    todo.append((w, steps + 1))
        out[v] = seen
    return out


def _levels(ids, edges, reach):
    cycle = {v: frozenset({v} | {w for w in reach[v] if v in reach[w]}) for v in ids}
    level = {}
    for v in sorted(ids, key=lambda x: len(set(reach[x]) - cycle[x])):  # what a module uses reaches less than the module
        level[v] = 1 + max((level[b] for a, b in edges if a in cycle[v] and b not in cycle[v]), default=0)
    return {v: (level[v], len(cycle[v]) > 1) for v in ids}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_module_jobs_equal_plain_walks(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = BF.rows(root, "module_definitions")
    ids, edges = [r["module_id"] for r in rows], _plain_uses(rows)
    assert {tuple(r) for r in M.uses(M.read_table(spark, root, "module_definitions")).collect()} == edges
    reach = _reach(ids, edges)
    got = {r.module_id: (r.level, r.in_cycle) for r in M.module_creation_order(spark, root).collect()}
    assert got == _levels(ids, edges, reach)

    used_by = _reach(ids, {(b, a) for a, b in edges})
    for r in M.module_impact(spark, root).collect():
        exact = len(set(used_by[r.module_id]) - {r.module_id})
        assert r.direct == sum(b == r.module_id for _, b in edges)
        assert abs(r.est_dependents - exact) <= 0.1 * exact

    since = dt.datetime(2026, 12, 1)
    changed = {r["module_id"] for r in rows if r["modify_date"] >= since}
    want = {}
    for r in rows:
        if r["type_code"].strip().upper() == "P" and r["object_name"].lower().startswith("test"):
            steps = [0] * (r["module_id"] in changed) + [d for w, d in reach[r["module_id"]].items() if w in changed]
            if steps:
                want[r["module_id"]] = min(steps)
    assert {r.module_id: r.distance for r in M.affected_tests(spark, root).collect()} == want


def test_names_in_text():
    text = "exec dbo.[My Proc] -- dbo.no\n/* a /* b */ c */ select 'it''s x' , [a]]b y.z..w #t$ é1 x . q"
    want = {(None, "exec"), (None, "dbo"), ("dbo", "My Proc"), (None, "select"), (None, "a"), (None, "b"), (None, "y"), ("y", "z"),
            (None, "#t$"), (None, "é1"), (None, "x"), (None, "q")}
    assert referenced_names(text) == want
    assert referenced_names("/* open /* ") == referenced_names("'open") == referenced_names("") == set()


def test_dependents_of_a_long_chain_and_a_hub(spark):
    from shipyard.operators.graph import distinct_upstream

    # made-up graph: 3000 nodes lead to a hub, which starts a chain of 40
    edges = [(i, 0) for i in range(1, 3001)] + [(0, 3001)] + [(i, i + 1) for i in range(3001, 3040)]
    members = spark.createDataFrame([(i, i) for i in range(3041)], "id long, root long")
    got = {r.root: r.estimate for r in distinct_upstream(members, spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got[1] == 1 and abs(got[0] - 3001) < 150 and abs(got[3040] - 3041) < 150


def test_few_jobs_for_each_level_of_dependents(spark, monkeypatch):
    from shipyard.operators import graph

    # made-up chain of 12 modules; the levels are given, so only the work of the sketches is counted
    levels = spark.createDataFrame([(i, i + 1) for i in range(12)], "id long, level int")
    monkeypatch.setattr(graph, "chain_levels", lambda *_: levels)
    context = spark.sparkContext
    context.setJobGroup("dependents", "dependents of a chain")
    try:
        found = graph.distinct_upstream(spark.range(12).selectExpr("id", "id as root"), spark.range(11).selectExpr("id as src", "id + 1 as dst"))
        assert {r.root: r.estimate for r in found.collect()} == {i: i + 1 for i in range(12)}
        assert len(context.statusTracker().getJobIdsForGroup("dependents")) <= 60
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
