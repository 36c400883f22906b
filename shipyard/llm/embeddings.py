"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest reference vectors (pivots), in order.  Inverted lists
hold the vectors of each pivot; two vectors that share at least ``SHARED`` pivots meet in the list of
a combination of that many.  Whatever meets is verified by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.llm.blocks import in_blocks
from shipyard.llm.components import components
from shipyard.llm.staging import staged

#: Pivots, how many of them describe a vector, and how many a pair must share.
PIVOTS, NEAREST, SHARED = 128, 6, 3
#: Vectors from which the pivots are chosen, the least by a hash: a fixed bound at every size.
SAMPLE = 4096
#: Vectors of a list that are compared at once.
BLOCK = 512


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit rows in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Up to ``PIVOTS`` sampled unit vectors, each as unlike those before it as the sample allows.

    Farthest-first choice keeps a crowded region from taking many pivots, whose order would
    then say little.
    """
    rows = vectors.orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE).select("vector").toArrow()
    if not rows.num_rows:
        return np.zeros((0, 0))
    sample = _matrix(rows.column("vector").combine_chunks())
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < min(PIVOTS, len(sample)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def _keyed(classes: DataFrame, pivots: np.ndarray) -> DataFrame:
    """(key, id, vector, n, near): a row for each combination of a vector's nearest pivots."""
    nearest, shared = min(NEAREST, len(pivots)), min(SHARED, len(pivots))
    chosen = np.array(list(combinations(range(nearest), shared)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 4096):
                part = batch.slice(k, 4096)
                order = np.argsort(-(_matrix(part.column("vector")) @ pivots.T), axis=1, kind="stable")[:, :nearest]
                near = np.sort(order, axis=1)
                keys = near[:, chosen] @ (len(pivots) ** np.arange(shared))
                lists = lambda x: pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel().astype(np.int64)))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("id", "vector", "n")), lists(near), lists(keys)],
                                                 ["id", "vector", "n", "near", "keys"])

    found = classes.select("id", "vector", "n").mapInArrow(run, "id long, vector array<double>, n long, near array<long>, keys array<long>")
    return found.withColumn("key", F.explode("keys")).drop("keys")


def _verified(lists: DataFrame, least: float, pivots: int) -> DataFrame:
    """(a, b, links): rows with b connect vectors, the others count linked vectors of a.

    A pair that meets in several lists is counted in the list of its least shared pivots only.
    """
    shared = min(SHARED, pivots)

    def side(items: pa.Array) -> tuple[np.ndarray, ...]:
        near = items.field("near").flatten().to_numpy(zero_copy_only=False).reshape(len(items), -1)
        held = np.zeros((len(items), pivots), bool)
        held[np.arange(len(items))[:, None], near] = True
        return items.field("id").to_numpy(), _matrix(items.field("vector")), items.field("n").to_numpy(), held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for g in range(batch.num_rows):
                left = side(batch.column("left")[g].values)
                alone = not len(batch.column("right")[g].values)
                right = left if alone else side(batch.column("right")[g].values)
                i, j = np.nonzero(left[1] @ right[1].T >= least)
                if alone:
                    i, j = i[i < j], j[i < j]
                common = left[3][i] & right[3][j]
                first = common & (np.cumsum(common, axis=1) <= shared)
                key = batch.column("key")[g].as_py()
                own = np.zeros(pivots, bool)
                for _ in range(shared):
                    own[key % pivots] = True
                    key //= pivots
                mine = (first == own).all(axis=1)
                i, j = i[mine], j[mine]
                if not len(i):
                    continue
                a, b = left[0][i], right[0][j]
                ids, at = np.unique(np.r_[a, b], return_inverse=True)
                links = np.bincount(at, np.r_[right[2][j], left[2][i]]).astype(np.int64)
                joins = _spanning(at[: len(i)], at[len(i) :], len(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.r_[ids, a[joins]]), pa.array(np.r_[ids, b[joins]], mask=np.arange(len(ids) + len(joins)) < len(ids)),
                     pa.array(np.r_[links, np.zeros(len(joins), np.int64)])], ["a", "b", "links"])

    return lists.mapInArrow(run, "a long, b long, links long")


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Which of the links (a, b) between nodes 0..n-1 are enough to connect the same nodes."""
    root, out = list(range(n)), []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = find(x), find(y)
        if x != y:
            root[x] = y
            out.append(k)
            if len(out) == n - 1:
                break
    return np.array(out, np.int64)


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding).

    Vectors that are null, empty or zero, or hold null or non-finite components, link with nothing,
    and so do vectors of different lengths.  Equal vectors are one class until the end.  Equal
    vec_ids are taken as several vectors; rows without vec_id count as vectors too.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    good = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(good, value).alias("vector"))
    rows = staged(rows.withColumn("class", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))), "vectors")
    classes = rows.where("class is not null").groupBy("class").agg(
        F.first("vector").alias("vector"), F.count("*").alias("n"), F.min("vec_id").alias("least")).withColumnRenamed("class", "id")
    classes = staged(classes, "vector-classes")
    found = None
    for length in [r[0] for r in classes.select(F.size("vector")).distinct().collect()]:
        alike = classes.where(F.size("vector") == length)
        pivots = choose_pivots(alike)
        lists = in_blocks(_keyed(alike, pivots), ["key"], F.struct("id", "vector", "n", "near"), BLOCK)
        part = _verified(lists, least, len(pivots))
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    found = staged(found, "vector-links")
    links = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    groups = staged(components(found.where("b is not null").select("a", "b")), "vector-groups")
    member = classes.join(groups, classes["id"] == groups["node"], "left").join(links, classes["id"] == links["a"], "left").select(
        F.col("id").alias("class"), "least", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    first = member.groupBy("component").agg(F.min("least").alias("component_id"))
    known = member.join(first, "component").select("class", "n_links", "component_id")
    return rows.join(known, "class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("class").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings at cosine 0.9."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
