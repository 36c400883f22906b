"""Upgrade waves against a comparison of every statement with all earlier ones of its project."""

import re
from collections import defaultdict

import pytest

from shipyard.plans import waves as W
from shipyard.plans.deployment import upgrade_plan
from shipyard.sources.tables import read_table

NAME = re.compile(r"[\w@#$]+")


def _touched(row, schemas):
    text, held = row.sql_statement.replace("[", "").replace("]", ""), set()
    spans = [(m.start(), m.end()) for m in NAME.finditer(text)]
    for (a, b), (c, d) in zip(spans, spans[1:]):
        if text[b:c] == "." and text[a:b].lower() in schemas:
            held.add(text[c:d].lower())
    if row.action == "run":
        return held, set()
    own = re.match(r"(?i)(?:create|alter) (?:procedure|function|view) *([^ \t\r\n(]*)", row.sql_statement)[1]
    own = {re.sub(r"[\[\]]", "", own).split(".")[-1].lower()} - {""}
    return own, held - own


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("stretch", [W.STRETCH, 40])
def test_waves_equal_a_comparison_of_all_pairs(spark, request, folder, stretch):
    root = request.getfixturevalue(folder)
    plan, catalog = upgrade_plan(spark, root), read_table(spark, root, "catalog_objects")
    schemas = defaultdict(lambda: {"dbo"})
    for r in catalog.select("project", "schema_name").distinct().collect():
        schemas[r.project] = schemas[r.project] | {r.schema_name.lower()}
    projects = defaultdict(list)
    for r in plan.orderBy("project", "step_no").collect():
        projects[r.project].append((r, *_touched(r, schemas[r.project])))
    want = {}
    for project, rows in projects.items():
        for i, (r, changes, reads) in enumerate(rows):
            clash = [want[project, e.step_no] for e, c, d in rows[:i] if e.file_path == r.file_path or changes & (c | d) or reads & c]
            want[project, r.step_no] = 1 + max(clash, default=0)
    got = W.in_waves(plan, catalog, stretch).collect()
    assert {(r.project, r.step_no): r.wave for r in got} == want and len(got) == len(want)
