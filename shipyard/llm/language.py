"""Language of a text by piece probabilities, summed over all ways to cut its words.

Each language has a probability for every piece of one fixed public vocabulary.  A word's
probability is the sum over all segmentations into pieces, by the forward algorithm; equal words
of a batch are worked out once.  The text goes to the language that makes it likeliest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from shipyard.llm.staging import staged
from shipyard.llm.words import BYTE, SMALL_PART, RunHasher, Words, parts, run_hashes
from shipyard.operators.ordering import top_k_within

MODEL_FILE = "piece_bpe_32k.model"
UNKNOWN = "und"
#: Documents of each language that are learned from, the least by a hash.
SAMPLE = 400
#: Sampled documents whose keys may be sent to every task; beyond that they are joined.
SENT = 1_000_000
#: Probability of a byte that no piece covers, and the bytes after which probabilities are scaled up again.
LOOSE, SCALED = 1e-7, 16
#: The few longest words of a batch are worked out one by one if they have more bytes than this.
ALONE, LONG = 32, 64
_SLOTS = 1 << 20
_FIRST = np.uint64(0x5851F42D4C957F2D)


class LanguageModel:
    """Piece probabilities of every language found in ``docs`` (text, lang), from a bounded sample."""

    def __init__(self, docs: DataFrame, vocabulary: bytes) -> None:
        keyed = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("h"))
        chosen = top_k_within(keyed.select("lang", "h").distinct(), ["lang"], [F.col("h")], SAMPLE).select("lang", "h")

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cutter = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
            for batch in batches:
                for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                    ids, n = np.unique(np.array(cutter.encode(text, num_threads=1), np.int64), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(ids), pa.string()), pa.array(ids), pa.array(n)], ["lang", "piece", "n"])

        chosen = staged(chosen, "language-sample")
        chosen = F.broadcast(chosen) if chosen.count() <= SENT else chosen
        sample = keyed.join(chosen, ["lang", "h"]).dropDuplicates(["lang", "h"]).select("lang", "text")
        counts = sample.mapInArrow(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        cutter = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        size = cutter.get_piece_size()
        self.languages = sorted(counts["lang"].unique())
        table = np.full((size, len(self.languages)), 0.5)
        for k, lang in enumerate(self.languages):
            own = counts[counts["lang"] == lang]
            table[own["piece"].to_numpy(), k] += own["n"].to_numpy()
        table /= table.sum(axis=0, keepdims=True)
        hashes, rows = [], []
        for i in range(size):
            piece = cutter.id_to_piece(i)
            first, text = piece.startswith("▁"), piece.removeprefix("▁").encode()
            if text and not (cutter.is_control(i) or cutter.is_byte(i) or cutter.is_unknown(i)):
                hashes.append((text, first))
                rows.append(i)
        data = np.frombuffer(b"".join(t for t, _ in hashes), np.uint8)
        ends = np.cumsum([len(t) for t, _ in hashes])
        self.longest = max(len(t) for t, _ in hashes)
        own = run_hashes(BYTE[data], ends - [len(t) for t, _ in hashes], ends) ^ np.where([f for _, f in hashes], _FIRST, np.uint64(0))
        # Open addressing with few steps: a piece lies at its slot or in one of the next ones.
        self.slots = np.zeros(_SLOTS, np.uint64)
        self.rows = np.zeros(_SLOTS, np.int32)
        self.steps = 1
        for h, row in zip(own.tolist(), rows):
            at, step = h % _SLOTS, 1
            while self.slots[at]:
                at, step = (at + 1) % _SLOTS, step + 1
            self.slots[at], self.rows[at], self.steps = h, row, max(self.steps, step)
        self.table = table

    def _pieces(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are pieces, and their rows in the table."""
        at = (hashes % np.uint64(_SLOTS)).astype(np.int64)
        found = np.flatnonzero(self.slots[at] == hashes)
        rows = [self.rows[at[found]]]
        where = [found]
        rest = np.flatnonzero((self.slots[at] != hashes) & (self.slots[at] != 0))
        for _ in range(1, self.steps):
            at[rest] = (at[rest] + 1) % _SLOTS
            hit = self.slots[at[rest]] == hashes[rest]
            where.append(rest[hit])
            rows.append(self.rows[at[rest[hit]]])
            rest = rest[~hit & (self.slots[at[rest]] != 0)]
        return np.concatenate(where), np.concatenate(rows)

    def word_scores(self, hasher: RunHasher, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log probability of byte runs in every language; ``first`` tells which begin a word."""
        order = np.argsort(starts - ends, kind="stable")
        out = np.zeros((len(starts), len(self.languages)))
        alone = order[:ALONE][(ends - starts)[order[:ALONE]] > LONG]
        for i in alone:
            out[i] = self._word_score(hasher, int(starts[i]), int(ends[i]), bool(first[i]))
        order = order[len(alone) :]
        starts, lengths, first = starts[order], (ends - starts)[order], first[order]
        # The probabilities of all ways to reach each of the last few bytes, the latest first.
        recent, scale = [np.ones((len(starts), len(self.languages)))], np.zeros((len(starts), len(self.languages)))
        for end in range(1, int(lengths[0]) + 1 if len(lengths) else 0):
            n, longer = np.searchsorted(-lengths, [-end, -end - 1], "right")
            recent = [r[:n] for r in recent[: self.longest]]
            now = recent[0] * LOOSE
            for size, before in enumerate(recent, 1):
                begin = starts[:n] + end - size
                h = hasher.of(begin, begin + size)
                if end == size:
                    h = h ^ np.where(first[:n], _FIRST, np.uint64(0))
                at, rows = self._pieces(h)
                now[at] += before[at] * self.table[rows]
            out[order[longer:n]] = np.log(now[longer:]) + scale[longer:n]
            recent.insert(0, now)
            if end % SCALED == 0:
                scale[:n] += np.log(now)
                recent = [r / now for r in recent]
        return out

    def _word_score(self, hasher: RunHasher, start: int, end: int, first: bool) -> np.ndarray:
        """The same for one word: its pieces are looked up all at once, then summed byte by byte."""
        n = end - start
        ends, sizes, rows = [], [], []
        for size in range(1, min(n, self.longest) + 1):
            begin = np.arange(start, end - size + 1)
            h = hasher.of(begin, begin + size)
            h[0] ^= _FIRST if first else np.uint64(0)
            at, row = self._pieces(h)
            ends.append(at + size), sizes.append(np.full(len(at), size)), rows.append(row)
        order = np.argsort(np.concatenate(ends), kind="stable")
        sizes, values = np.concatenate(sizes)[order].tolist(), self.table[np.concatenate(rows)[order]]
        bounds = np.searchsorted(np.concatenate(ends)[order], np.arange(1, n + 2)).tolist()
        recent, scale = [np.ones(len(self.languages))], np.zeros(len(self.languages))
        for k in range(n):
            now = recent[-1] * LOOSE
            for j in range(bounds[k], bounds[k + 1]):
                now += recent[-sizes[j]] * values[j]
            recent.append(now)
            if (k + 1) % SCALED == 0:
                scale += np.log(now)
                recent = [r / now for r in recent[-self.longest :]]
        return np.log(recent[-1]) + scale

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The best language (as a number) of each text, and how sure it is per word."""
        words = Words.of(texts)
        _, one, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        starts, ends = words.starts[one], words.ends[one]
        scores, hasher = np.zeros((len(one), len(self.languages))), RunHasher(BYTE[words.data])
        for k in range(0, len(one), 1 << 15):
            cut = slice(k, k + (1 << 15))
            scores[cut] = self.word_scores(hasher, starts[cut], ends[cut], np.ones(len(starts[cut]), bool))
        sums = np.zeros((len(which) + 1, len(self.languages)))
        np.cumsum(scores[which], axis=0, out=sums[1:])
        mean = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(np.diff(words.first), 1)[:, None]
        share = np.exp(mean - mean.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        return share.argmax(axis=1), share.max(axis=1)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score; columns of these names are replaced.

    The score is the language's share of the likelihood per word.  A text that is null or has no
    letter is ``und`` with score 0, and so is every text if nothing was learned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, limit=2 * SMALL_PART):  # equal words of a part are worked out once
            *columns, letter = part.columns
            known = letter.to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            best, score = np.zeros(len(known), int), np.zeros(len(known))
            if known.any():
                best, score = model.predict(part.column("text"))
            names = np.array([*model.languages, UNKNOWN], object)[np.where(known, best, len(model.languages))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))], [*part.schema.names[:-1], "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("__letter")
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.select("*", letter).mapInArrow(run, schema)


def read_vocabulary(folder: str | None = None) -> bytes:
    """The vocabulary file in a folder of public tokenizers (default: the variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the ids is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = LanguageModel(docs.where(~held_out), read_vocabulary())
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
