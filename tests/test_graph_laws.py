"""Laws of the foreign-key graph jobs on the test tables."""

from collections import defaultdict

import pytest

from shipyard.plans import graph as G
from tests import brute_force as BF

FOLDERS = ["sf001", "odd"]


def _edges(root):
    tables = {(r["project"], r["object_id"]) for r in BF.rows(root, "catalog_objects") if r["type_code"].strip() == "U"}
    edges = set()
    for k in BF.rows(root, "foreign_keys"):
        a, b = (k["project"], k["parent_object_id"]), (k["project"], k["referenced_object_id"])
        if a in tables and b in tables and a != b:
            edges.add((a[1], b[1]))
    return tables, edges


@pytest.mark.parametrize("folder", FOLDERS)
def test_levels_exceed_referenced_tables_below_the_cap(spark, request, folder):
    root = request.getfixturevalue(folder)
    tables, edges = _edges(root)
    level = {r.object_id: r.dependency_level for r in G.table_dependency_levels(spark, root).collect()}
    assert set(level) == {t[1] for t in tables}
    for src, dst in edges:
        if level[src] < G.MAX_LEVEL:
            assert level[src] > level[dst]
    referenced = defaultdict(set)
    for src, dst in edges:
        referenced[src].add(dst)
    for t, lv in level.items():
        if not referenced[t]:
            assert lv == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_dependents_and_cycles(spark, request, folder):
    root = request.getfixturevalue(folder)
    counts = G.fk_downstream_counts(spark, root).collect()
    assert all(r.dependents >= r.direct_dependents for r in counts)
    groups = defaultdict(set)
    for r in G.fk_cycles(spark, root).collect():
        groups[r.group_id].add((r.object_id, r.group_size))
    for gid, members in groups.items():
        ids = {m[0] for m in members}
        assert min(ids) == gid and all(size == len(ids) >= 2 for _, size in members)


@pytest.mark.parametrize("folder", FOLDERS)
def test_estimated_dependents_are_close_to_exact_ones(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = {(r.project, r.object_id): r for r in G.fk_downstream_counts(spark, root).collect()}
    found = {(r.project, r.object_id): r for r in G.fk_downstream_estimates(spark, root).collect()}
    assert found.keys() == exact.keys()
    for key, r in found.items():
        assert r.direct_dependents == exact[key].direct_dependents
        assert abs(r.est_dependents - exact[key].dependents) <= 0.04 * exact[key].dependents


def test_dependents_through_a_cycle_are_estimated(spark, tmp_path):
    """Made-up keys: 400 tables refer to one of three tables in a cycle, which refers on to a last one."""
    ids = range(1, 405)
    keys = [(i, 1) for i in range(5, 405)] + [(1, 2), (2, 3), (3, 1), (3, 4), (2, 2)]
    spark.createDataFrame([("p", i, "dbo", f"t{i}", "U ") for i in ids], "project string, object_id long, schema_name string, object_name string, type_code string").write.parquet(
        str(tmp_path / "catalog_objects.parquet"))
    spark.createDataFrame([("p", a, b) for a, b in keys], "project string, parent_object_id long, referenced_object_id long").write.parquet(
        str(tmp_path / "foreign_keys.parquet"))
    found = {r.object_id: r.est_dependents for r in G.fk_downstream_estimates(spark, str(tmp_path)).collect()}
    assert set(found) == set(ids) and all(found[i] == 0 for i in range(5, 405))
    assert all(found[i] == pytest.approx(402, rel=0.04) for i in (1, 2, 3)) and found[4] == pytest.approx(403, rel=0.04)


def _brute_reach(ids, pairs):
    """Nodes reachable from each node by one or more edges, by walking its successors."""
    succ = defaultdict(set)
    for a, b in pairs:
        succ[a].add(b)
    reach = {}
    for v in ids:
        seen, todo = set(), [v]
        while todo:
            for w in succ[todo.pop()]:
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        reach[v] = seen
    return reach


def _brute_components(ids, pairs):
    """Groups of two or more nodes that reach each other."""
    reach = _brute_reach(ids, [(a, b) for a, b in pairs if a != b])
    out = {}
    for v in ids:
        group = {v} | {w for w in reach[v] if v in reach[w]}
        if len(group) >= 2:
            out[v] = min(group)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_strong_components_equal_brute_force(spark, seed):
    import random

    from shipyard.operators.graph import strong_components

    rng = random.Random(seed)
    ids = list(range(1, 61))
    # made-up graph: random sparse edges, a long chain, a ring, repeats and self loops
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(70)]
    pairs += [(i, i + 1) for i in range(30, 55)] + [(5, 6), (6, 7), (7, 5), (5, 6), (9, 9)]
    nodes = spark.createDataFrame([(i,) for i in ids], "id bigint")
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    got = {r.id: r.root for r in strong_components(nodes, edges).collect()}
    assert got == _brute_components(ids, pairs)


@pytest.mark.parametrize("seed", [4, 5])
def test_reachability_equals_brute_force(spark, seed):
    import random

    from shipyard.operators.graph import reachability

    rng = random.Random(seed)
    ids = list(range(1, 41))
    # made-up graph: random sparse edges, a chain longer than one round's walks, a ring
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(35)] + [(i, i + 1) for i in range(10, 30)]
    pairs += [(2, 3), (3, 4), (4, 2), (2, 3)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    got = sorted(tuple(r) for r in reachability(edges).collect())
    expected = sorted((v, w) for v, ws in _brute_reach(ids, pairs).items() for w in ws)
    assert got == expected


def test_levels_around_a_hub(spark):
    from shipyard.operators.graph import chain_levels

    # made-up graph: 300 tables reference a hub that references 300 others, one of which has a chain behind it
    pairs = [(i, 0) for i in range(1, 301)] + [(0, i) for i in range(301, 601)] + [(i, i + 1) for i in range(600, 610)]
    nodes = spark.createDataFrame([(i,) for i in range(611)], "id bigint")
    got = {r.id: r.level for r in chain_levels(nodes, spark.createDataFrame(pairs, "src bigint, dst bigint")).collect()}
    assert got[0] == 12 and all(got[i] == 13 for i in range(1, 301)) and all(got[i] == 1 for i in range(301, 600))
