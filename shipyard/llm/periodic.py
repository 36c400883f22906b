"""Find and collapse stretches of text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period q that no neighbouring word extends.
For each document, Ukkonen's algorithm builds the suffix trees of its words and of their
reversal.  The least depth that the Euler tour of a tree meets between two leaves is that of their
lowest common ancestor, so a table of minima tells in constant time how far two places of the text
agree, forwards and backwards.  Every run repeats a Lyndon word, and that word is the longest
one at its place under one of two orders of the words.  So two candidates a place, extended both ways,
give every run.

Most texts hold no run.  Before any tree is built, a pass over word triples leaves out the stretches
that cannot belong to one: the triples of a run come back within a third of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.llm.words import Words, mixed, parts

#: Words that a run has at least, and how often it repeats its period at least.
LEAST_WORDS, LEAST_EXPONENT = 6, 4
RUN = "struct<start:bigint,length:bigint,period:bigint>"


class SuffixTree:
    """How far the suffixes of ``symbols`` (1, 2, ...) agree, and their order, from Ukkonen's suffix tree."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.n = len(symbols)
        text = [*symbols.tolist(), 0]  # the end sorts before every symbol
        self._width = max(text) + 1
        self._build(text)
        leaves, self._low = self._tour(self._first)
        self.rank = np.empty(self.n + 1, np.int64)
        self.rank[leaves] = np.arange(self.n + 1)
        self._minima = [np.array(self._low, np.int32)]
        while 2 << len(self._minima) - 1 <= self.n + 1:
            last, half = self._minima[-1], 1 << len(self._minima) - 1
            self._minima.append(np.minimum(last[:-half], last[half:]))

    def _build(self, text: list[int]) -> None:
        """Add one symbol after the other; leaves come in the order of their suffixes."""
        n, width = len(text), self._width
        child: dict[int, int] = {}
        start, stop, link, suffix = [0], [0], [0], [-1]
        node = edge = length = pending = leaves = 0
        for at, symbol in enumerate(text):
            inner = 0  # the last new inner node, still without a suffix link
            pending += 1
            while pending:
                if not length:
                    edge = at
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    start.append(at), stop.append(n), link.append(0), suffix.append(leaves)
                    leaves += 1
                    if inner:
                        link[inner] = node
                        inner = 0
                else:
                    begin = start[below]
                    span = min(stop[below], at + 1) - begin
                    if length >= span:
                        edge, length, node = edge + span, length - span, below
                        continue
                    if text[begin + length] == symbol:
                        if inner:
                            link[inner] = node
                        length += 1
                        break
                    split = len(start)
                    child[key] = split
                    start.append(begin), stop.append(begin + length), link.append(0), suffix.append(-1)
                    start[below] = begin + length
                    child[split * width + text[begin + length]] = below
                    child[split * width + symbol] = split + 1
                    start.append(at), stop.append(n), link.append(0), suffix.append(leaves)
                    leaves += 1
                    if inner:
                        link[inner] = split
                    inner = split
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - pending + 1
        keys = np.fromiter(child.keys(), np.int64, len(child))
        self._parent, self._first = keys // width, keys % width
        self._child = np.fromiter(child.values(), np.int64, len(child))
        self._suffix, self._edge = suffix, (np.array(stop) - np.array(start)).tolist()

    def _tour(self, order: np.ndarray) -> tuple[list[int], list[int]]:
        """Suffixes as the Euler tour meets them, children by ``order``, and the least depth between each and the one before."""
        by_parent = np.lexsort((-order, self._parent))
        children = self._child[by_parent].tolist()
        bounds = np.searchsorted(self._parent[by_parent], np.arange(len(self._suffix) + 1)).tolist()
        suffix, edge = self._suffix, self._edge
        met, low, above = [], [], -1
        todo, depths = children[: bounds[1]], [0] * bounds[1]
        while todo:
            node, depth = todo.pop(), depths.pop()
            if above < 0:
                above = depth
            if suffix[node] >= 0:
                met.append(suffix[node])
                low.append(above)
                above = -1
            else:
                found = children[bounds[node] : bounds[node + 1]]
                todo += found
                depths += [depth + edge[node]] * len(found)
        return met, low

    def reversed_rank(self) -> np.ndarray:
        """Rank of every suffix when the symbols, but not the end, sort the other way round."""
        leaves, _ = self._tour(np.where(self._first == 0, 0, self._width - self._first))
        rank = np.empty(self.n + 1, np.int64)
        rank[leaves] = np.arange(self.n + 1)
        return rank

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at a and b (never equal) have in common."""
        lo, hi = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((hi - lo).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self._minima[k][lo[own]], self._minima[k][hi[own] - (1 << int(k))])
        return out


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """The next place of lower rank: where the longest Lyndon word at a place ends."""
    ranks, out, open_ = rank.tolist(), [0] * len(rank), []
    for at, own in enumerate(ranks):
        while open_ and ranks[open_[-1]] > own:
            out[open_.pop()] = at
        open_.append(at)
    return np.array(out)


def runs(symbols: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run of a text of symbols, by start and then by period."""
    n = len(symbols)
    ids = np.unique(symbols, return_inverse=True)[1] + 1
    forwards, backwards = SuffixTree(ids), SuffixTree(ids[::-1])
    begin = np.tile(np.arange(n), 2)
    end = np.concatenate([_next_smaller(r)[:n] for r in (forwards.rank, forwards.reversed_rank())])
    period = end - begin
    start = begin - backwards.agree(n - begin, n - end)
    length = end + forwards.agree(begin, end) - start
    long = (length >= LEAST_WORDS) & (length >= LEAST_EXPONENT * period)
    return np.unique(np.stack([start, length, period], axis=1)[long][:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _regions(words: Words, hashes: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint stretches of words that hold every run whole."""
    at = words.grams(3)
    if not len(at):
        return []
    triple = mixed(mixed(mixed(hashes[at]) + hashes[at + 1]) + hashes[at + 2])
    owner = np.searchsorted(words.first, at, "right").astype(np.uint64)
    triple = mixed(triple + owner)
    order = np.argsort(triple, kind="stable")
    same = triple[order[1:]] == triple[order[:-1]]
    back = np.full(len(hashes) + 1, len(hashes), np.int64)  # words until the triple comes back
    back[at[order[:-1][same]]] = at[order[1:][same]] - at[order[:-1][same]]
    alive = back < len(hashes)
    while True:
        edges = np.flatnonzero(np.diff(np.r_[False, alive, False]))
        begin, end = edges[::2], edges[1::2]
        kept = np.flatnonzero(alive)
        late = back[kept] * 3 > np.repeat(end - begin, end - begin) + 2
        if not late.any():
            break
        alive[kept[late]] = False
    limit = words.first[np.searchsorted(words.first, begin, "right")]
    end = np.minimum(end + (end - begin + 2) // 3 + 2, limit)
    out: list[tuple[int, int]] = []
    for a, b in zip(begin.tolist(), end.tolist()):
        if out and a < out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def _part(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repetitions."""
    words = Words.of(texts)
    hashes, first = words.hashes(), words.first
    found: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
    drop = np.zeros(len(hashes) + 1, np.int64)
    for a, b in _regions(words, hashes):
        doc = int(np.searchsorted(first, a, "right")) - 1
        for start, length, period in runs(hashes[a:b]).tolist():
            found[doc].append({"start": a + start - int(first[doc]), "length": length, "period": period})
            drop[a + start + period] += 1
            drop[a + start + length] -= 1
    keep = np.cumsum(drop)[:-1] == 0
    joined, at = words.joined(keep)
    bounds = at[np.r_[0, np.cumsum(keep)][first]].tolist()
    collapsed = [joined[a : max(a, b - 1)] for a, b in zip(bounds[:-1], bounds[1:])]
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    return pa.array(found, kind), pa.array(collapsed, pa.binary()).cast(pa.string())


def with_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every row of ``docs`` (doc_id, text).

    ``runs`` lists start (word number from 0), length and period in words, by start and then by
    period.  ``collapsed`` has the words that no run repeats, with single spaces.  A null or blank
    text gives an empty list and an empty text.  A task holds the trees of one document at a time.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_part(part.column("text"))], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, runs array<{RUN}>, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its longest run, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    one = found.withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return one.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The summary of repeated stretches in every document."""
    return run_summary(with_runs(spark.read.parquet(f"{folder}/documents.parquet")))
