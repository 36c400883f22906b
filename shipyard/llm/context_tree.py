"""Score texts with a context-tree-weighted byte model beside a word-count baseline.

Every byte is eight binary decisions.  For each decision and each context of the last 0 to
``DEPTH`` bytes, counts over all training texts give a Krichevsky-Trofimov estimate, and context-tree
weighting mixes the estimates of all depths by how well each explains the training data.  A text
ends with a byte that no text holds, so the probabilities of all texts sum to one.

All contexts of the training texts count, however many they are.  Spark works out the probability of
every distinct byte run of the corpus once.  The most frequent ones go to every task; the texts'
other runs are joined with the table of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.llm.staging import staged
from shipyard.llm.words import Words, parts, text_bytes

DEPTH = 5
#: Contexts of this depth are worked out whole in one task; shorter ones are so few that all tasks get them.
SPLIT = 3
#: Frequent byte runs whose probabilities go to every task; rarer ones are joined.
CAPACITY = 1 << 20
#: Frequent words whose counts go to every task; rarer ones are joined.
WORD_CAPACITY = 1 << 20
END = 0xFF
_SLOTS = 22
#: Byte runs whose contexts are worked out at once in a task.
_RUNS = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)


def byte_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and each end with the ``DEPTH`` bytes before it, packed; and where each text begins.

    The lowest byte of a run is the coded one, the next the byte before it.
    """
    data, at = text_bytes(texts)
    n, i = len(at) - 1, np.arange(len(at) - 1)
    stream = np.full(len(data) + (n + 1) * DEPTH, END, np.uint8)
    stream[np.arange(len(data)) + np.repeat((i + 1) * DEPTH, np.diff(at))] = data
    runs = np.zeros(len(stream) - DEPTH, np.uint64)
    for k in range(DEPTH, -1, -1):
        runs <<= np.uint64(8)
        runs |= stream[DEPTH - k : len(stream) - k]
    coded = np.ones(len(runs), bool)  # all but the padding after the first end byte of a text
    coded[((at[1:] + i * DEPTH)[:, None] + np.arange(1, DEPTH)).ravel()] = False
    runs = runs[coded]
    return runs, at + np.arange(n + 1)


def _counted(docs: DataFrame, of: str) -> DataFrame:
    """(value, n): how often each packed byte run, or each word hash, occurs in the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, limit=8 << 20):
            texts = part.column("text")
            values, n = np.unique(byte_runs(texts)[0] if of == "bytes" else Words.of(texts, lower=True).hashes(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["value", "n"])

    return docs.select("text").mapInArrow(run, "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, capacity: int) -> DataFrame:
    """All rows that occur at least so often that ``capacity`` holds them.

    Few distinct counts reach the driver: at most about the square root of twice their sum.
    """
    levels = counts.groupBy("n").agg(F.count("*").alias("rows")).toPandas().sort_values("n", ascending=False)
    held = levels["n"][levels["rows"].cumsum() <= capacity]
    return counts.where(F.col("n") >= int(held.min()) if len(held) else F.lit(False))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """log Gamma for x >= 1/2, by Stirling's series after a shift of 8."""
    y = x + 8
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _log_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _nodes(runs: np.ndarray) -> np.ndarray:
    """For each bit of the coded byte (all runs for the first, then the second, ...): the context and the bits before it.

    The bits have a leading 1, so each bit has a tree of its own.
    """
    out = [runs & ~np.uint64(255) | (runs & np.uint64(255)) >> np.uint64(8 - bit) | np.uint64(1 << bit) for bit in range(8)]
    return np.concatenate(out)


def _bits(runs: np.ndarray) -> np.ndarray:
    """The coded bits in the order of ``_nodes``."""
    return np.concatenate([(runs >> np.uint64(7 - bit)) & np.uint64(1) for bit in range(8)]).astype(bool)


class _Level:
    """The nodes of one depth: counts, estimate of a one and its share in the mix with deeper contexts."""

    def __init__(self, depth: int, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray | None) -> None:
        self.mask = np.uint64((1 << 8 * (depth + 1)) - 1)
        self.nodes, self.at = np.unique(nodes & self.mask, return_inverse=True)
        self.zeros, self.ones = (np.bincount(self.at, x, len(self.nodes)) for x in (zeros, ones))
        self.mixed, self.share = _log_block(self.zeros, self.ones), np.ones(len(self.nodes))
        if deeper is not None:
            own = self.mixed - np.log(2)
            self.mixed = np.logaddexp(own, np.bincount(self.at, deeper, len(self.nodes)) - np.log(2))
            self.share = np.exp(own - self.mixed)

    def above(self, depth: int) -> _Level:
        return _Level(depth, self.nodes, self.zeros, self.ones, self.mixed)

    def chance(self, at: np.ndarray, deeper: np.ndarray) -> np.ndarray:
        """Probability of a one at the nodes ``at``, given that of deeper contexts; NaN where training never was."""
        total = self.zeros + self.ones
        own, share = ((self.ones + 0.5) / (total + 1))[at], self.share[at]
        return np.where(total[at] > 0, np.where(np.isnan(deeper), own, share * own + (1 - share) * deeper), np.nan)


def _deep_part(runs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, _Level]:
    """Chances of each run's bits by contexts of ``SPLIT`` bytes and more, and what the shorter contexts need."""
    one = _bits(runs)
    n = np.tile(n, 8)
    level = _Level(DEPTH, _nodes(runs), n * ~one, n * one, None)
    at = level.at
    chance = level.chance(at, np.full(len(at), np.nan))
    for depth in range(DEPTH - 1, SPLIT - 1, -1):
        level = level.above(depth)
        at = level.at[at]
        chance = level.chance(at, chance)
    return chance.reshape(8, -1).T, level


def _whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join and cut sorted batches so that runs with one context of ``SPLIT`` bytes stay together."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= _RUNS:
            table = pa.Table.from_batches(held)
            context = table.column("context").to_numpy()
            end = int(np.searchsorted(context, context[-1]))
            if end:
                yield table.slice(0, end)
            held, size = table.slice(end).combine_chunks().to_batches(), 0 if end else -len(table)
    if held:
        yield pa.Table.from_batches(held)


class ContextTree:
    """The mixed estimates of all contexts in the table ``counts`` of (value, n), a row per byte run."""

    def __init__(self, counts: DataFrame) -> None:
        self.counts = counts

    def scores(self, more: DataFrame) -> DataFrame:
        """(value, n, log10) of the counted runs and those of ``more``, which is counted in n but not learned from."""
        both = self.counts.select("value", "n", F.col("n").alias("learned")).unionByName(more.select("value", "n", F.lit(0).cast("long").alias("learned")))
        context = F.shiftright("value", 8).bitwiseAND(F.lit((1 << 8 * SPLIT) - 1))
        runs = both.groupBy("value").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned")).withColumn("context", context)

        def deep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _whole_contexts(batches):
                value = table.column("value").to_numpy()
                chance, level = _deep_part(value.view(np.uint64), table.column("learned").to_numpy())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, chance.size + 1, 8, dtype=np.int32)), pa.array(chance.astype(np.float32).ravel()))
                none = pa.nulls(len(value), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(value), table.column("n").combine_chunks(), lists, none, none, none], names)
                up = _Level(SPLIT - 1, level.nodes, level.zeros, level.ones, level.mixed)
                deeper = np.bincount(up.at, level.mixed, len(up.nodes))
                none = pa.nulls(len(up.nodes), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(up.nodes.view(np.int64)), none, pa.nulls(len(none), lists.type), pa.array(up.zeros), pa.array(up.ones), pa.array(deeper)], names)

        names = ["value", "n", "chance", "zeros", "ones", "deeper"]
        found = staged(runs.repartition("context").sortWithinPartitions("context").mapInArrow(
            deep, "value long, n long, chance array<float>, zeros double, ones double, deeper double"), "deep-contexts")
        short = found.where("n is null").groupBy("value").agg(*[F.sum(c).alias(c) for c in names[3:]]).toArrow()
        levels = [_Level(SPLIT - 1, short.column("value").to_numpy().view(np.uint64), *[short.column(c).to_numpy() for c in names[3:]])]
        for depth in range(SPLIT - 2, -1, -1):
            levels.append(levels[-1].above(depth))
        shared = found.sparkSession.sparkContext.broadcast(levels)

        def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                runs = batch.column("value").to_numpy().view(np.uint64)
                nodes, one = _nodes(runs), _bits(runs)
                chance = batch.column("chance").flatten().to_numpy().astype(np.float64).reshape(-1, 8).T.ravel()
                for level in shared.value:
                    chance = level.chance(np.searchsorted(level.nodes, nodes & level.mask), chance)
                chance = np.where(np.isnan(chance), 0.5, chance)
                log10 = np.log10(np.where(one, chance, 1 - chance)).reshape(8, -1).sum(0)
                yield pa.RecordBatch.from_arrays([batch.column("value"), batch.column("n"), pa.array(log10)], ["value", "n", "log10"])

        return found.where("n is not null").select("value", "n", "chance").mapInArrow(finish, "value long, n long, log10 double")

    def log10(self, runs: np.ndarray) -> np.ndarray:
        """log10 probability of the lowest byte of each of a few runs after the bytes before it."""
        asked = self.counts.sparkSession.createDataFrame([(int(r), 0) for r in np.unique(runs)], "value long, n long")
        found = self.scores(asked).join(asked.select("value"), "value").toArrow().sort_by("value")
        return found.column("log10").to_numpy()[np.searchsorted(found.column("value").to_numpy(), runs.view(np.int64))]


class FrequentRuns:
    """Known log10 probabilities, found by hash slots; where runs share a slot, the more frequent one has it."""

    def __init__(self, runs: np.ndarray, n: np.ndarray, log10: np.ndarray) -> None:
        order = np.argsort(n, kind="stable")
        runs, log10 = runs[order], log10[order]
        self.known, self.value = np.full(1 << _SLOTS, ~np.uint64(0)), np.zeros(1 << _SLOTS)
        slot = self._slot(runs)
        self.known[slot], self.value[slot] = runs, log10
        out = np.flatnonzero(self.known[slot] != runs)
        out = out[np.argsort(runs[out])]
        self.others, self.other_value = np.r_[runs[out], ~np.uint64(0)], np.r_[log10[out], 0.0]

    @staticmethod
    def _slot(runs: np.ndarray) -> np.ndarray:
        return ((runs + np.uint64(1)) * _ODD) >> np.uint64(64 - _SLOTS)

    def log10(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probabilities (0 if not known), and which runs are not known."""
        slot = self._slot(runs)
        out = self.value[slot]
        rest = np.flatnonzero(self.known[slot] != runs)
        at = np.searchsorted(self.others, runs[rest])
        hit = self.others[at] == runs[rest]
        out[rest] = np.where(hit, self.other_value[at], 0.0)
        return out, rest[~hit]


def fit_context_tree(docs: DataFrame) -> ContextTree:
    """Learn from all texts of ``docs`` (null: empty)."""
    return ContextTree(staged(_counted(docs, "bytes"), "byte-runs"))


def _lists(values: np.ndarray, places: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """``values`` at the sorted ``places``, as one list for each text that begins at ``first``."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(places, first).astype(np.int32)), pa.array(values))


def _looked_up(rows: DataFrame, column: str, table: DataFrame, *sums: Column) -> DataFrame:
    """Per row, ``sums`` over the values listed in ``column``, each found in ``table`` and there ``times`` times."""
    listed = rows.select("row", F.explode(column).alias("value")).groupBy("row", "value").agg(F.count("*").alias("times"))
    return rows.drop(column).join(listed.join(table, "value").groupBy("row").agg(*sums), "row", "left")


def scored_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """``docs`` (doc_id, text) with token counts, the word baseline and the model's score.

    Learns from the rows where ``learned`` holds.  Adds learned, n_tokens, n_known, train_tokens,
    base_score, score (log10 probabilities) and bits_per_byte, the code length with the end
    included.  A null text is empty; every row counts, equal ones too.
    """
    spark = docs.sparkSession
    marked = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    training = marked.where("learned")
    counts = staged(_counted(training, "words"), "word-counts")
    ends = training.count()
    words, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = words + ends, kinds + (ends > 0)
    frequent = _most_frequent(counts, WORD_CAPACITY).toArrow().sort_by("value")
    table = frequent.column("value").to_numpy(), frequent.column("n").to_numpy()
    runs_scored = staged(fit_context_tree(training).scores(_counted(marked.where("not learned"), "bytes")), "run-scores")
    often_run = _most_frequent(runs_scored, CAPACITY).toArrow()
    whole = frequent.num_rows == kinds and often_run.num_rows == runs_scored.count()
    cached = FrequentRuns(often_run.column("value").to_numpy().view(np.uint64), often_run.column("n").to_numpy(), often_run.column("log10").to_numpy())
    shared = spark.sparkContext.broadcast((cached, *table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached, known, often = shared.value
        for part in parts(batches, limit=2 << 20):
            texts = part.column("text")
            runs, at = byte_runs(texts)
            log10, rare_runs = cached.log10(runs)
            score = np.r_[0, np.cumsum(log10)]
            words = Words.of(texts, lower=True)
            value, which = np.unique(words.hashes().view(np.int64), return_inverse=True)
            place = np.minimum(np.searchsorted(known, value), max(0, len(known) - 1))
            hit = known[place] == value if len(known) else np.zeros(len(value), bool)
            n = np.where(hit, often[place], 0) if len(known) else np.zeros(len(value))
            gain, seen = np.r_[0, np.cumsum(np.log10(n + 1.0)[which])], np.r_[0, np.cumsum(hit[which])]
            first, rare = words.first, np.flatnonzero(~hit[which]) if not whole else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("learned"), pa.array(np.diff(first) + 1), pa.array(seen[first[1:]] - seen[first[:-1]]),
                 pa.array(gain[first[1:]] - gain[first[:-1]]), pa.array(score[at[1:]] - score[at[:-1]]), pa.array(np.diff(at)),
                 _lists(value[which[rare]], rare, first), _lists(runs[rare_runs].view(np.int64), rare_runs, at)],
                ["doc_id", "learned", "n_tokens", "seen", "gain", "score", "n_bytes", "rare", "rare_runs"])

    rows = marked.mapInArrow(run, "doc_id long, learned boolean, n_tokens long, seen long, gain double, score double, n_bytes long, rare array<long>, rare_runs array<long>")
    if not whole:
        rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "scores")
        rows = _looked_up(rows, "rare", counts, F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_gain"))
        rows = _looked_up(rows, "rare_runs", runs_scored, F.sum(F.col("times") * F.col("log10")).alias("more_score"))
        rows = rows.withColumns({
            "seen": F.col("seen") + F.coalesce("more", F.lit(0)), "gain": F.col("gain") + F.coalesce("more_gain", F.lit(0.0)),
            "score": F.col("score") + F.coalesce("more_score", F.lit(0.0))})
    base = F.col("gain") + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return rows.select(
        "doc_id", "learned", "n_tokens", (F.col("seen") + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score", (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a seventh of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = scored_texts(docs, ~F.coalesce(held_out, F.lit(False)))
    return scored.withColumn("held_out", ~F.col("learned")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
