"""Near-duplicate documents by SimHash fingerprints and covering masks.

A fingerprint has a bit for each bit position of the 64-bit hashes of a document's word shingles:
1 if over half of the hashes have it.  Two fingerprints are linked if they differ in at most
``radius`` bits.  Candidates come from 2^(radius + 1) - 1 tables: every bit position has a
random non-zero code of radius + 1 bits, and table v keeps the positions whose code has odd overlap
with v.  The codes of at most ``radius`` positions cannot span all radius + 1 dimensions, so some
table keeps none of the positions in which a linked pair differs: there the pair collides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.llm.blocks import in_blocks
from shipyard.llm.components import components
from shipyard.llm.staging import staged
from shipyard.llm.words import SMALL_PART, Words, parts

#: Fingerprints of one bucket that are compared as a block in a task.
BLOCK = 2048


def _fingerprints(words: Words, shingle: int) -> np.ndarray:
    """One fingerprint per text from the XXH64 hashes (seed 42) of its space-joined shingles."""
    n_texts, digest = len(words.first) - 1, xxhash.xxh64_intdigest
    text, at = words.joined()
    out = np.zeros(n_texts, np.uint64)
    for i in range(n_texts):
        lo, hi = int(words.first[i]), int(words.first[i + 1])
        if lo == hi:
            continue
        n = max(1, hi - lo - shingle + 1)
        begins, ends = at[lo : lo + n].tolist(), (at[hi - n + 1 : hi + 1] - 1).tolist()
        hashes = np.fromiter((digest(text[b:e], 42) for b, e in zip(begins, ends)), np.uint64, n)
        ones = np.zeros(64, np.int64)
        for k in range(0, n, 1 << 16):
            ones += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        out[i] = np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0]
    return out


def with_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs``; the fingerprint is a signed 64-bit value.

    A text with fewer words than a shingle is one shingle; null and texts without words have
    fingerprint zero and are linked like any other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, limit=SMALL_PART):
            values = _fingerprints(Words.of(part.column("text"), lower=True), shingle)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(radius: int, seed: int = 7) -> list[int]:
    """Masks of 64 bits such that any ``radius`` positions are all left out by one of them."""
    dims = radius + 1
    codes = np.random.default_rng(seed).permutation(np.arange(64) % ((1 << dims) - 1) + 1)
    odd = lambda v: sum(int(bin(int(c) & v).count("1") % 2) << i for i, c in enumerate(codes))
    return [odd(v) for v in range(1, 1 << dims)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _spanning(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what is within the radius between (or inside) two blocks of a bucket."""
    nodes = left if right is left else np.concatenate([left, right])
    label, out = np.arange(len(nodes)), []
    offset = 0 if right is left else len(left)
    for i in range(len(left)):
        near = np.flatnonzero(np.bitwise_count(left[i] ^ right) <= radius) + offset
        others = np.unique(label[near])
        for o in others[others != label[i]]:
            j = near[label[near] == o][0]
            out.append((int(nodes[i].view(np.int64)), int(nodes[j].view(np.int64))))
            label[label == o] = label[i]
    return out


def fingerprint_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within ``radius`` bits.

    In each bucket of each table only a spanning set of links is made, so a bucket of n
    fingerprints gives fewer than n.  A bucket of more than ``BLOCK`` is compared block by
    block, each pair of blocks in a group of its own, so no group outgrows a task.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("table"), F.lit(_signed(m)).alias("mask")) for i, m in enumerate(covering_masks(radius))])
    keyed = prints.select("fingerprint", F.explode(masks).alias("m")).select(
        F.col("m.table").alias("table"), F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("key"), "fingerprint")
    grouped = in_blocks(keyed, ["table", "key"], F.col("fingerprint"), BLOCK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: set[tuple[int, int]] = set()
            sides = []
            for name in ("left", "right"):
                lists = batch.column(name)
                sides.append((lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.r_[0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]))
            (lv, lo), (rv, ro) = sides
            two = np.flatnonzero((np.diff(lo) == 2) & (np.diff(ro) == 0))
            a, b = lv[lo[two]], lv[lo[two] + 1]
            near = np.bitwise_count(a ^ b) <= radius
            found.update(zip(a[near].view(np.int64).tolist(), b[near].view(np.int64).tolist()))
            for g in np.flatnonzero((np.diff(lo) > 2) | (np.diff(ro) > 0)):
                left, right = lv[lo[g] : lo[g + 1]], rv[ro[g] : ro[g + 1]]
                found.update(_spanning(left, right if len(right) else left, radius))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    return grouped.select("left", "right").mapInArrow(run, "a long, b long").distinct()


def near_duplicate_components(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): the smallest doc_id that links lead to, itself included.

    Rows without doc_id take part and get null if no row of their component has one.
    """
    prints = staged(with_fingerprints(docs, shingle), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = staged(components(fingerprint_links(distinct, radius)), "fingerprint-groups")
    member = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = member.groupBy("component").agg(F.min("first").alias("component_id"))
    known = member.join(least, "component").select("fingerprint", "component_id")
    return prints.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash components of all documents: four-word shingles, at most four differing bits."""
    found = near_duplicate_components(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
