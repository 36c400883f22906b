"""Toxicity of whole documents, from a recurrent network over overlapping windows of words.

The network (:mod:`shipyard.llm.recurrent`) is trained on a bounded sample of labelled documents,
which need not say where in a text the toxic words stand.  Every document is then read in
overlapping windows, from its first word to its last, so one insult in a long text counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.llm.recurrent import ROWS, Network, Vocabulary, pooled
from shipyard.llm.words import BYTE, Words, mixed, parts, run_hashes

#: Words of a window, and how many of them the next window has too.
WINDOW, SHARED = 32, 8
#: Labelled documents of each class that are learned from, and the longest text (in characters) among them.
SAMPLE, SAMPLE_LENGTH = 1500, 100_000
#: Passes over the sample, size of a step, windows that a step looks at, and the steps that a small sample is cut into.
PASSES, RATE, BATCH, LEAST_STEPS = 5, 0.01, 1024, 300
PREDICTED = 0.5

#: Bytes that stay at the ends of a word: letters, digits and all beyond ASCII.
_CORE = np.zeros(256, bool)
_CORE[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _read(texts: pa.Array) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """Distinct words of some texts, the number of every word in reading order, and where each text begins."""
    words = Words.of(texts, lower=True)
    if not len(words.starts):
        return Vocabulary(*[np.zeros(0, np.int64)] * 3), np.zeros(0, np.int64), words.first
    core = np.r_[np.flatnonzero(_CORE[words.data]), 0]
    i, j = np.searchsorted(core[:-1], words.starts), np.searchsorted(core[:-1], words.ends)
    begin, end = np.where(j > i, core[i], words.starts), np.where(j > i, core[j - 1] + 1, words.ends)
    hashes, chosen, at = np.unique(run_hashes(BYTE[words.data], begin, end), return_index=True, return_inverse=True)
    begin, end = begin[chosen], end[chosen]
    # Sequences of three, four and five bytes; the one at the beginning of a word is told apart.
    starts, ends, owners = [], [], []
    for size in (3, 4, 5):
        n = np.maximum(end - begin - size + 1, 1 if size == 3 else 0)
        owner = np.repeat(np.arange(len(n)), n)
        start = begin[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        starts.append(start), ends.append(np.minimum(start + size, end[owner])), owners.append(owner)
    start, owner = np.concatenate(starts), np.concatenate(owners)
    found = run_hashes(BYTE[words.data], start, np.concatenate(ends)) + (start == begin[owner]).astype(np.uint64)
    order = np.argsort(owner, kind="stable")
    row = lambda h: (mixed(h) % np.uint64(ROWS)).astype(np.int64)
    return Vocabulary(row(hashes), row(found[order]), np.searchsorted(owner[order], np.arange(len(hashes)))), at, words.first


def _windows(at: np.ndarray, first: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of every window, where it has words, and which window is a text's first; the last one ends with the text."""
    size = np.diff(first)
    n = np.where(size > 0, 1 + -(-np.maximum(size - WINDOW, 0) // step), 0)
    text = np.repeat(np.arange(len(size)), n)
    number = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    begin = first[text] + np.minimum(number * step, np.maximum(size[text] - WINDOW, 0))
    place = begin[:, None] + np.arange(WINDOW)
    real = place < first[text + 1][:, None]
    return at[np.where(real, place, begin[:, None])], real, np.cumsum(n) - n


class ToxicityModel:
    """The network and its calibration, learned from a bounded sample of (doc_id, text) with 0/1 labels.

    Without documents of both classes every text scores 0.5.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, seed: int = 0) -> None:
        self.network, self.scale, self.base = None, 1.0, 0.0
        labels = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        share = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
        if not share.get(0) or not share.get(1):
            return
        chosen = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for k in (0, 1)]
        rows = docs.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").where(F.length("text").between(1, SAMPLE_LENGTH))
        rows = rows.select("doc_id", "text", "toxic").toArrow().combine_chunks().sort_by([("doc_id", "ascending"), ("text", "ascending")])
        if not rows.num_rows:
            return
        rng = np.random.default_rng(seed)
        rows = rows.take(pa.array(rng.permutation(rows.num_rows))).combine_chunks()
        texts, y = rows.column("text").chunk(0), rows.column("toxic").to_numpy().astype(float)
        kept = max(1, len(y) // 5)  # the first fifth calibrates
        self._train(texts.slice(kept), y[kept:], rng)
        self._calibrate(self._log_odds(texts.slice(0, kept)), y[:kept], np.log(share[1] / share[0]) - np.log(max(y.sum(), 1) / max(len(y) - y.sum(), 1)))

    def _train(self, texts: pa.Array, y: np.ndarray, rng: np.random.Generator) -> None:
        self.network = Network()
        words, at, first = _read(texts)
        windows, real, begin = _windows(at, first, WINDOW)
        n = np.diff(np.r_[begin, len(windows)])
        size = min(BATCH, max(16, PASSES * int(n.sum()) // LEAST_STEPS))
        steps = max(1, PASSES * int(n.sum()) // size)
        done = 0
        for _ in range(PASSES):
            order = rng.permutation(np.flatnonzero(n))
            for batch in np.split(order, np.flatnonzero(np.diff(np.cumsum(n[order]) // size)) + 1):
                if not len(batch):
                    continue
                place = np.concatenate([np.arange(begin[d], begin[d] + n[d]) for d in batch])
                rate = RATE * max(0.05, 1 - done / steps)
                self.network.learn(words, windows[place], real[place], np.cumsum(n[batch]) - n[batch], y[batch], rate)
                done += 1
        self.network.finish()

    def _log_odds(self, texts: pa.Array) -> np.ndarray:
        words, at, first = _read(texts)
        out = np.full(len(texts), -10.0)  # a text without words
        windows, real, begin = _windows(at, first, WINDOW - SHARED)
        some = np.diff(first) > 0
        if some.any():
            out[some] = pooled(self.network.logits(words, windows, real).astype(float), begin[some])
        return out

    def _calibrate(self, x: np.ndarray, y: np.ndarray, prior: float) -> None:
        """Fit scale and base by Newton steps, then move from the sample's share of toxic documents to the labels'."""
        w, x = np.array([0.5, 0.0]), np.stack([np.clip(x, -15, 15), np.ones(len(x))], axis=1)
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (y - p) - 0.1 * (w - [0.5, 0]))
        self.scale, self.base = max(w[0], 0.05), w[1] + prior

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), 0.5)
        return 1 / (1 + np.exp(-np.clip(np.clip(self._log_odds(texts), -15, 15) * self.scale + self.base, -30, 30)))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row: how likely its whole text is toxic (null and empty texts hardly are)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, limit=1 << 20):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(part.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = with_toxicity(docs, ToxicityModel(docs.select("doc_id", "text"), labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= PREDICTED).cast("int").alias("predicted"))
