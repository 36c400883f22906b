"""Remove passages that repeat across documents: seeds, extension and maximal repeats.

Every window of ``least`` consecutive words is seeded by the word run of least hash inside it
(winnowing), so equal windows have equal seeds and only about one run in sixteen is one.
Documents meet on shared seeds.  A shared seed is extended both ways over all windows that
it seeds: where the whole stretch is known from a smaller document the match is complete, and only
where stretches around one seed differ are their windows compared one by one.  Matched
windows that overlap merge into maximal repeats.  No pairs of documents are built, so a passage
in a third of all documents costs no more than its own words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.llm.filters import bit_table, may_hold
from shipyard.llm.staging import staged
from shipyard.llm.words import Words, mixed, parts, run_hashes

KEY = ["doc_id", "text_hash"]
#: A passage is frequent if it has more than one in so many of all rows, so at most this many are.
FREQUENT = 1 << 14


class Seeds:
    """The seeds of some texts; seed j covers the windows that begin at words ``lo[j]..hi[j]``."""

    def __init__(self, texts: pa.Array, least: int) -> None:
        self.words, self.least = Words.of(texts), least
        self.hashes = self.words.hashes()
        reach = 1 << (max(1, least * 2 // 3)).bit_length() - 1
        gram = least - reach + 1
        n = max(0, len(self.hashes) - gram + 1)
        at = np.arange(n)
        grams = run_hashes(self.hashes, at, at + gram)
        step = 1
        while step < reach:  # the leftmost least run among the next 2, 4, 8, ...
            other = at[step:]
            at = np.where(grams[at[: len(other)]] <= grams[other], at[: len(other)], other)
            step *= 2
        begins = self.words.grams(least)
        seed = at[begins]
        new = np.ones(len(begins), bool)
        new[1:] = (seed[1:] != seed[:-1]) | (begins[1:] != begins[:-1] + 1)
        self.lo = begins[new]
        self.hi = begins[np.r_[np.flatnonzero(new)[1:], len(begins)] - 1] if len(begins) else self.lo
        self.seed = grams[seed[new]]
        self.text = np.searchsorted(self.words.first, self.lo, "right") - 1

    def stretches(self) -> np.ndarray:
        return run_hashes(self.hashes, self.lo, self.hi + self.least)


def _long(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64) if x.dtype == np.uint64 else x, pa.int64())


def _over(docs: DataFrame, least: int, schema: str, emit: Callable[[Seeds], tuple[np.ndarray, dict[str, np.ndarray]]]) -> DataFrame:
    """Rows that ``emit`` makes of the seeds of each part, with the keys of their documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            seeds = Seeds(part.column("text"), least)
            text, columns = emit(seeds)
            keys = [part.column(k).take(pa.array(text)) for k in KEY]
            yield pa.RecordBatch.from_arrays([*keys, *map(_long, columns.values())], [*KEY, *columns])

    return docs.mapInArrow(run, f"doc_id long, text_hash long, {schema}")


def _repeats(rows: DataFrame, firsts: DataFrame, key: list[str]) -> DataFrame:
    """The ``rows`` whose ``key`` is known from a smaller doc_id; ``firsts`` has each key's ``first`` doc_id and its ``n`` rows.

    Frequent keys are sent to every task, so their rows are never gathered in one; the others are joined.
    """
    least = (firsts.agg(F.sum("n")).first()[0] or 0) / FREQUENT
    frequent = firsts.where(F.col("n") > least).select(*key, F.col("first").alias("known"))
    met = rows.join(F.broadcast(frequent), key, "left")
    rare = met.where("known is null").join(firsts.where(F.col("n") <= least).select(*key, "first"), key)
    return met.where("doc_id > known").select(rows.columns).union(rare.where("doc_id > first").select(rows.columns))


def repeated_windows(docs: DataFrame, least: int = 50) -> DataFrame:
    """(doc_id, text_hash, lo, hi): windows beginning at words lo..hi are known from a smaller doc_id.

    ``docs`` has doc_id, text_hash and text.  Rows without doc_id neither lose words nor
    cost others any.
    """
    docs = docs.where("doc_id is not null and text is not null")
    seeds = _over(docs, least, "seed long", lambda s: (s.text, {"seed": s.seed}))
    shared = seeds.groupBy("seed").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    table = bit_table(shared.select("seed"))

    def stretches(s: Seeds) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        k = may_hold(table, s.seed)
        return s.text[k], {"seed": s.seed[k], "stretch": s.stretches()[k],
                           "lo": (s.lo - s.words.first[s.text])[k], "hi": (s.hi - s.words.first[s.text])[k]}

    found = staged(_over(docs, least, "seed long, stretch long, lo long, hi long", stretches), "stretches")
    firsts = staged(found.groupBy("seed", "stretch").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "first-stretches")
    whole = _repeats(found, firsts, ["seed", "stretch"]).select(*KEY, "lo", "hi")
    differing = firsts.groupBy("seed").agg(F.min("stretch").alias("a"), F.max("stretch").alias("b")).where("a != b").select("seed")
    edges = bit_table(differing)

    def windows(s: Seeds) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        k = np.flatnonzero(may_hold(edges, s.seed))
        n = s.hi[k] - s.lo[k] + 1
        j = np.repeat(k, n)
        at = s.lo[j] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return s.text[j], {"seed": s.seed[j], "window": mixed(run_hashes(s.hashes, at, at + s.least)), "lo": at - s.words.first[s.text[j]]}

    single = staged(_over(docs, least, "seed long, window long, lo long", windows), "windows")
    known = single.groupBy("seed", "window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    known = staged(known.where("first < last").drop("last"), "first-windows")
    singly = _repeats(single, known, ["seed", "window"]).select(*KEY, "lo", F.col("lo").alias("hi"))
    return whole.union(singly)


def without_repeats(docs: DataFrame, least: int = 50) -> DataFrame:
    """Every document with the words that are left, and how many there were and went.

    Returns doc_id, text (kept words, one space between them), n_words, n_removed and kept_sha256.
    A null text has no words.  Equal rows get equal results.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    spans = repeated_windows(keyed, least).groupBy(*KEY).agg(
        F.collect_set(F.struct("lo", "hi")).alias("spans"))
    spans = spans.select(*KEY, F.col("spans.lo").alias("lo"), F.col("spans.hi").alias("hi"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            words = Words.of(part.column("text"))
            change = np.zeros(len(words.starts) + 1, np.int64)
            lo, hi = part.column("lo"), part.column("hi")
            begin = np.repeat(words.first[:-1], lo.fill_null([]).value_lengths().to_numpy(zero_copy_only=False))
            np.add.at(change, begin + lo.flatten().to_numpy(zero_copy_only=False).astype(np.int64), 1)
            np.add.at(change, begin + hi.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + least, -1)
            keep = np.cumsum(change[:-1]) == 0
            text, at = words.joined(keep)
            kept = np.r_[0, np.cumsum(keep)][words.first]
            texts = [text[at[a] : max(at[a], at[b] - 1)] for a, b in zip(kept[:-1], kept[1:])]
            n = np.diff(words.first)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([t.decode() for t in texts], pa.string()), pa.array(n), pa.array(n - np.diff(kept)),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts])],
                ["doc_id", "text", "n_words", "n_removed", "kept_sha256"])

    met = keyed.join(spans, KEY, "left").select("doc_id", "text", "lo", "hi")
    return met.mapInArrow(run, "doc_id long, text string, n_words long, n_removed long, kept_sha256 string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-word passages of documents with smaller ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).drop("text")
