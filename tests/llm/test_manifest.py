"""The manifest tree against a plain tree over all rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shipyard.llm import manifest


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _fold(nodes):
    """All levels of the tree over some nodes, the single last node included."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _plain(rows):
    """(doc_id, leaf) -> (subroot, root, proof, root with the received leaf) by the definition."""
    langs = sorted({lang for _, lang, _, _ in rows}, key=lambda x: (x is not None, (x or "").encode()))
    own = {x: sorted((r for r in rows if r[1] == x), key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3] or "")) for x in langs}
    trees = {x: _fold([r[2] for r in own[x]]) for x in langs}
    top = _fold([trees[x][-1][0] for x in langs])
    out = []
    for k, lang in enumerate(langs):
        for i, (doc_id, _, leaf, received) in enumerate(own[lang]):
            proof, node = [], received or leaf
            for levels, at in ((trees[lang], i), (top, k)):
                for level in levels[:-1]:
                    run, j = level[at - at % 8 : at - at % 8 + 8], at % 8
                    proof += run[:j] + run[j + 1 :]
                    node = _h(*run[:j], node, *run[j + 1 :])
                    at //= 8
            out.append((doc_id, leaf, trees[lang][-1][0], top[-1][0], _h(*proof), node, node == top[-1][0]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9, None: 1, "b": 8, "é": 70, "A": 3}, {"a": 40_000, "b": 4096, "c": 4097, "": 5}, {str(i): 2 for i in range(70)}])
def test_proofs_and_versions_equal_a_plain_tree(spark, sizes):
    rng = random.Random(3)
    rows = []
    for lang, n in sizes.items():
        for _ in range(n):
            doc_id = rng.choice([None, rng.randrange(50), rng.randrange(1 << 40)])
            leaf = _h(str(rng.random()))  # made-up digests
            rows.append((doc_id, lang, leaf, rng.choice([None, leaf, _h(leaf)])))
    rows += rows[:1]  # one row repeated
    made = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, received string").repartition(5)
    versions = manifest.with_versions(made)
    got = sorted((tuple(r) for r in manifest.version_summary(versions).collect()), key=repr)
    assert got == _plain(rows)


def test_a_version_copies_only_the_nodes_above_its_leaf(spark):
    rows = [(i, "a", _h(str(i)), _h("new") if i == 77 else None) for i in range(600)]
    made = manifest.with_versions(spark.createDataFrame(rows, "doc_id long, lang string, leaf string, received string"))
    copied = {r.doc_id: r.copied for r in made.collect()}
    assert len(copied[77]) == 4 and not any(v for k, v in copied.items() if k != 77)


def test_digests_of_rows(spark):
    rows = [(1, None, "é"), (2, "", None)]
    got = spark.createDataFrame(rows, "a int, b string, c string").select(manifest.digest(F.col("a"), F.col("b"), F.col("c")).alias("d")).collect()
    assert [r.d for r in got] == [_h("1:1", "-", "2:é"), _h("1:2", "0:", "-")]


def test_an_empty_table_has_no_versions(spark):
    assert manifest.with_versions(spark.createDataFrame([], "doc_id long, lang string, leaf string, received string")).count() == 0
