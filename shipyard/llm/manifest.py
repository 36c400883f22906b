"""A Merkle tree over a dataset, with a version for every document that was received in another form.

The digest of each row is a leaf.  Per language, leaves ascend by id, and every eight neighbours become
the node above them until one is left: the language's subroot.  The subroots become the root of the
dataset in the same way.

The tree is persistent.  A document that arrives changed makes a version of the tree that copies
only the nodes above its leaf and shares all others.  Blocks of 4096 neighbouring leaves copy their nodes
in one task.  The nodes above the blocks are built by joins and handed down to each block, where its
versions go on up to their roots.  So neither a task nor the driver ever holds a whole language.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipyard.llm.staging import staged
from shipyard.operators.ordering import number_within

#: Neighbours that become one node, and the levels of a block that a task works on.
WIDTH, BLOCK_LEVELS = 8, 4
BLOCK = WIDTH**BLOCK_LEVELS
#: A node's way up: for each level its run of neighbours, the node itself left empty.
WAY = "array<array<string>>"


def digest(*fields: Column) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and its value, or as ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parent(run: Column) -> Column:
    return F.sha2(F.array_join(run, ""), 256)


def _folded(nodes: Column) -> Column:
    """The nodes above a row of nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / WIDTH).cast("int"))
    return F.transform(runs, lambda i: _parent(F.slice(nodes, i * WIDTH + 1, F.lit(WIDTH))))


def _block_nodes(leaves: DataFrame) -> DataFrame:
    """(tree, at, n, node): the node of every block, and how many blocks its tree has."""
    ordered = F.array_sort(F.collect_list(F.struct("place", "leaf")))["leaf"]
    blocks = leaves.groupBy("tree", F.col("block").alias("at")).agg(ordered.alias("nodes"))
    counts = blocks.groupBy("tree").agg((F.max("at") + 1).alias("n"))
    blocks = staged(blocks, "manifest-blocks").join(counts, "tree")
    for _ in range(BLOCK_LEVELS):
        done = (F.col("n") == 1) & (F.size("nodes") == 1)
        blocks = blocks.withColumn("nodes", F.when(done, F.col("nodes")).otherwise(_folded(F.col("nodes"))))
    return blocks.select("tree", "at", "n", F.col("nodes")[0].alias("node"))


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Runs of neighbours (tree, above, run) of every level, lowest first, and (tree, level, node) of the last node of each tree."""
    nodes, levels = staged(nodes, "manifest-nodes"), []
    tops = nodes.where("n = 1").select("tree", F.lit(0).alias("level"), "node")
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        runs = nodes.where("n > 1").groupBy("tree", "n", F.expr(f"at div {WIDTH}").alias("above")).agg(
            F.array_sort(F.collect_list(F.struct("at", "node")))["node"].alias("run"))
        levels.append(staged(runs, "manifest-runs"))
        nodes = levels[-1].select("tree", F.col("above").alias("at"), F.ceil(F.col("n") / WIDTH).alias("n"), _parent(F.col("run")).alias("node"))
        tops = tops.unionByName(nodes.where("n = 1").select("tree", F.lit(len(levels)).alias("level"), "node"))
        most = -(-most // WIDTH)
    return levels, tops


def _handed_down(levels: Sequence[DataFrame], tops: DataFrame) -> DataFrame:
    """Give every lowest node (tree, at) its way up, and the other columns of its tree's row in ``tops`` (tree, level, way, ...)."""
    carried = [c for c in tops.columns if c not in ("tree", "level", "way")]
    top = lambda level: tops.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("at"), "way", *carried)
    known = top(len(levels))
    for level in range(len(levels) - 1, -1, -1):
        runs = levels[level].join(known.withColumnRenamed("at", "above"), ["tree", "above"])
        one = runs.select("tree", "above", "way", *carried, "run", F.posexplode("run").alias("i", "node"))
        own = F.transform("run", lambda node, i: F.when(i == F.col("i"), F.lit("")).otherwise(node))
        down = one.select("tree", (F.col("above") * WIDTH + F.col("i")).alias("at"), F.concat(F.array(own), "way").alias("way"), *carried)
        known = down.unionByName(top(level))
    return known


class _Block:
    """The tree over neighbouring leaves.  Versions of it hold only the nodes that they copied."""

    def __init__(self, leaves: list[str], lone: bool) -> None:
        self.levels = []
        for _ in range(BLOCK_LEVELS):
            if lone and len(leaves) == 1:
                break
            self.levels.append(leaves)
            leaves = [_hashed(leaves[i : i + WIDTH]) for i in range(0, len(leaves), WIDTH)]

    def way(self, at: int) -> list[list[str]]:
        """The runs that a leaf and the nodes above it stand in, their own places empty."""
        out = []
        for nodes in self.levels:
            run = nodes[at - at % WIDTH : at - at % WIDTH + WIDTH]
            run[at % WIDTH] = ""
            out.append(run)
            at //= WIDTH
        return out


def _hashed(run: list[str]) -> str:
    return sha256("".join(run).encode()).hexdigest()


def _copied(way: list[list[str]], leaf: str) -> list[str]:
    """The nodes above a leaf, made anew with ``leaf`` in its place."""
    nodes = [leaf]
    for run in way:
        nodes.append(_hashed([node or nodes[-1] for node in run]))
    return nodes[1:]


def _versions(leaves: pa.Table, above: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("place")
    upper = above.to_pylist()[0]
    block = _Block(leaves.column("leaf").to_pylist(), upper["n"] == 1)
    proofs, copies, roots = [], [], []
    for at, (leaf, received) in enumerate(zip(leaves.column("leaf").to_pylist(), leaves.column("received").to_pylist())):
        way = block.way(at) + upper["way"]
        proofs.append([node for run in way for node in run if node])
        changed = received is not None and received != leaf
        copies.append(_copied(way, received) if changed else [])
        roots.append((copies[-1] or [received])[-1] if changed else upper["root"])
    same = lambda name: pa.array([upper[name]] * len(leaves), pa.string())
    texts = pa.list_(pa.string())
    return pa.table({
        "doc_id": leaves.column("doc_id"), "leaf": leaves.column("leaf"), "subroot": same("subroot"), "root": same("root"),
        "proof": pa.array(proofs, texts), "copied": pa.array(copies, texts), "version_root": pa.array(roots, pa.string())})


def with_versions(rows: DataFrame) -> DataFrame:
    """Place every row in the tree and fold the form in which it was received up to a root.

    ``rows`` has doc_id, lang, ``leaf`` (the row's digest) and ``received`` (the digest of what
    arrived; null: not compared).  Returns (doc_id, leaf, subroot, root, proof, copied, version_root).
    ``proof`` lists the neighbours needed to recompute the root, level by level.  ``copied`` lists the
    nodes of the row's own version, upwards, and is empty if the row arrived as it was.
    ``version_root`` equals ``root`` exactly then.  Null ids come first, rows with equal ids are
    ordered by their digests, null is a language of its own, and an empty table gives no rows.
    """
    # A key for each language that sorts as the languages do, null first.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = staged(rows.select(F.col("doc_id").cast("long"), tree.alias("tree"), "leaf", "received"), "manifest-leaves")
    placed = number_within(leaves, ["tree"], ["doc_id", "leaf", "received"], "place", kind="long")
    placed = staged(placed.withColumn("block", F.expr(f"(place - 1) div {BLOCK}")), "manifest-places")
    blocks = _block_nodes(placed)
    levels, subroots = _grown(blocks)
    subroots = staged(subroots, "manifest-subroots")
    ranked = number_within(subroots.select(F.lit("").alias("all"), F.col("tree").alias("key")), ["all"], ["key"], "place", kind="long").drop("all")
    named = subroots.join(ranked.withColumnRenamed("key", "tree"), "tree").withColumn("at", F.col("place") - 1)
    every = F.lit(subroots.count()).cast("long")
    upper_levels, root = _grown(named.select(F.lit("").alias("tree"), "at", every.alias("n"), "node"))
    root = root.select("tree", "level", F.lit([]).cast(WAY).alias("way"), F.col("node").alias("root"))
    tops = _handed_down(upper_levels, root).drop("tree").join(named, "at").select(
        "tree", "level", "way", "root", F.col("node").alias("subroot"))
    above = _handed_down(levels, tops).join(blocks.select("tree", "at", "n"), ["tree", "at"]).withColumnRenamed("at", "block")
    return placed.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        _versions, "doc_id long, leaf string, subroot string, root string, proof array<string>, copied array<string>, version_root string")


def version_summary(versions: DataFrame) -> DataFrame:
    """One row per document: its digests, that of its proof, and whether what was received folds to the root."""
    return versions.select(
        "doc_id", "leaf", "subroot", "root", _parent(F.col("proof")).alias("proof_sha256"),
        F.col("version_root").alias("folded_root"), (F.col("version_root") == F.col("root")).alias("verified"))
