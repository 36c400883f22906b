"""Quality score by compression: which labelled text helps most to compress a document?

One zstandard dictionary is trained on text labelled good and one on text labelled bad.
Every document is compressed with both, piece by piece, so that the dictionaries count throughout
a long text.  The difference of the two sizes over their sum, and the size per byte (junk that
repeats itself compresses far better than prose), go through a logistic curve fitted on labelled
documents that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.llm.words import parts, text_bytes

#: Labelled documents of each class that are learned from (half for the dictionaries), the least
#: by a hash, and the size of a dictionary.
SAMPLE, DICTIONARY_BYTES = 3000, 112 << 10
#: Bytes that are compressed at once.
PIECE = 2048
PREDICTED = 0.3


def _sizes(texts: pa.Array, dictionaries: list[bytes]) -> np.ndarray:
    """Per text: its bytes, and its compressed size with each dictionary."""
    makers = [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                       write_checksum=False, write_dict_id=False) for d in dictionaries]
    data, at = text_bytes(texts)
    view, out = memoryview(np.ascontiguousarray(data)), np.zeros((len(texts), 1 + len(makers)))
    out[:, 0] = np.diff(at)
    for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        for k in range(a, b, PIECE):
            piece = view[k : min(b, k + PIECE)]
            for j, maker in enumerate(makers, 1):
                out[i, j] += len(maker.compress(piece))
    return out


def _features(sizes: np.ndarray) -> np.ndarray:
    n, good, bad = sizes.T
    total = np.maximum(good + bad, 1)
    difference, rate = 20 * (bad - good) / total, 2 * total / np.maximum(n, 1)
    return np.stack([np.ones(len(n)), difference, rate, np.minimum(rate, 0.6), np.log1p(n) / 10], axis=1)


def _fitted(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w


class QualityModel:
    """Dictionaries and curve, learned from a bounded sample of (doc_id, text) with 0/1 labels."""

    def __init__(self, docs: DataFrame, labels: DataFrame) -> None:
        ids, share = [], []
        labels = labels.where("doc_id is not null")
        for label in (0, 1):
            own = labels.where(F.col("quality") == label)
            share.append(own.count())
            ids.append(own.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
        rows = docs.join(ids[0].union(ids[1]), "doc_id").select("doc_id", "text", "quality").where("text is not null and text != ''").toArrow()
        rows = rows.combine_chunks().sort_by("doc_id")
        self.dictionaries, self.curve = [], np.zeros(5)
        if not rows.num_rows:
            return
        texts, y = rows.column("text").combine_chunks(), rows.column("quality").to_numpy()
        first = np.arange(len(y)) % 2 == 0
        for label in (1, 0):
            samples = [t[k : k + PIECE] for t in (str(x).encode() for x in texts.filter(pa.array(first & (y == label))))
                       for k in range(0, len(t), PIECE)]
            self.dictionaries.append(_dictionary(samples))
        x = _features(_sizes(texts.filter(pa.array(~first)), self.dictionaries))
        rest = y[~first]
        self.curve = _fitted(x, rest)
        # The sample holds the classes in other shares than the labels do.
        if 0 < rest.sum() < len(rest) and all(share):
            self.curve[0] += np.log(share[1] / share[0]) - np.log(rest.sum() / (len(rest) - rest.sum()))

    def scores(self, texts: pa.Array) -> np.ndarray:
        if not self.dictionaries:
            return np.full(len(texts), 0.5)
        return 1 / (1 + np.exp(-np.clip(_features(_sizes(texts, self.dictionaries)) @ self.curve, -30, 30)))


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the text itself where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b" "


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row: how likely its whole text is good (null and empty texts too)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(part.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = with_quality(docs, QualityModel(docs.select("doc_id", "text"), labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= PREDICTED).cast("int").alias("predicted"))
