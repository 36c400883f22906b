"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes is a table of rows (source, lang, tokenizer, documents, tokens, bytes) whose numbers
are positive for inserts, negative for deletes, and both for a revised document.  A batch is
summed, written under a name of its own and then named in the commit log.  Totals add up the
logged batches, so adding never rewrites old data; a batch id that is committed again, by a
retry or at the same time by two jobs, counts once.  A compaction sums all batches so far in one place.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.llm.words import parts, text_bytes
from shipyard.sources.snapshots import path_exists, paths_matching
from shipyard.workspace import checkpoint_root, scratch_path

TOKENIZER = "byte_bpe_50k"
#: How this vocabulary's tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
KEYS = ["source", "lang", "tokenizer"]
AMOUNTS = ["documents", "tokens", "bytes"]
_CHANGES = "source string, lang string, tokenizer string, documents long, tokens long, bytes long"


def read_ranks(name: str = TOKENIZER, folder: str | None = None) -> bytes:
    """The rank file of a tokenizer (default folder: the variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"), "rb") as file:
        return file.read()


def _count(coder: tiktoken.Encoding, text: str) -> int:
    """Tokens of a text.  Very long runs of blanks would overflow the tokenizer's pattern, so they are cut out as it would cut them."""
    n = at = 0
    for blanks in _LONG_BLANKS.finditer(text):
        # The last blank before a word belongs to the word.
        end = blanks.end() - (blanks.end() < len(text))
        n += len(coder.encode_ordinary(text[at : blanks.start()])) + len(coder._encode_single_piece(text[blanks.start() : end]))
        at = end
    return n + len(coder.encode_ordinary(text[at:]))


def counted(docs: DataFrame, ranks: bytes, tokenizer: str = TOKENIZER) -> DataFrame:
    """``docs`` (doc_id, text, source, lang) as inserts, one row each; a null text has no tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        coder = tiktoken.Encoding(tokenizer, pat_str=PATTERN, mergeable_ranks=ranked, special_tokens={})
        for part in parts(batches):
            texts = part.column("text")
            n = [_count(coder, x) if x else 0 for x in texts.to_pylist()]
            at = text_bytes(texts)[1]
            one = pa.array([1] * len(n), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("source"), part.column("lang"), pa.array([tokenizer] * len(n)), one, pa.array(n, pa.int64()), pa.array(at[1:] - at[:-1])],
                ["doc_id", *KEYS, *AMOUNTS])

    return docs.select(F.col("doc_id").cast("long"), "source", "lang", "text").mapInArrow(run, f"doc_id long, {_CHANGES}")


def negated(rows: DataFrame) -> DataFrame:
    """Rows that take back what ``rows`` added: deletes."""
    return rows.withColumns({c: -F.col(c) for c in AMOUNTS})


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace earlier counts of documents by new ones, also under other keys."""
    return negated(before).unionByName(after)


def _commit(table: str, batch: str) -> str:
    return f"{table}/commits/{quote(batch, safe='')}"


def commit_changes(changes: DataFrame, table: str, batch: str) -> None:
    """Add a batch of changes to the rollup at ``table``.

    The first commit of a batch id counts; a later one has no effect, whatever it holds.  A commit that
    stopped midway can be repeated.
    """
    spark = changes.sparkSession
    if path_exists(spark, f"{_commit(table, batch)}/_SUCCESS"):
        return
    attempt = uuid.uuid4().hex
    changes.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in AMOUNTS]).write.parquet(f"{table}/changes/{attempt}")
    log = spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("at"))
    log.coalesce(1).write.mode("append").parquet(_commit(table, batch))


def _compactions(spark: SparkSession, table: str) -> list[str]:
    return sorted(p.removesuffix("/totals/_SUCCESS") for p in paths_matching(spark, f"{table}/compacted/*/totals/_SUCCESS"))


def _counting(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """Summed changes that count, and the ids of the batches in them: those of the last compaction and all later ones."""
    schema, done = "batch string, attempt string, at timestamp", _compactions(spark, table)[-1:]
    log = spark.createDataFrame([], schema)
    if paths_matching(spark, f"{table}/commits/*/_SUCCESS"):
        log = spark.read.schema(schema).parquet(f"{table}/commits/*").groupBy("batch").agg(F.min_by("attempt", F.struct("at", "attempt")).alias("attempt"))
    batches, rows = log.select("batch"), spark.createDataFrame([], _CHANGES)
    if done:
        log = log.join(spark.read.schema("batch string").parquet(f"{done[0]}/batches"), "batch", "left_anti")
        rows = spark.read.schema(_CHANGES).parquet(f"{done[0]}/totals")
    later = [f"{table}/changes/{r['attempt']}" for r in log.select("attempt").collect()]  # one row per batch since the compaction
    if later:
        rows = rows.unionByName(spark.read.schema(_CHANGES).parquet(*later))
    return rows.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in AMOUNTS]), batches


def totals(spark: SparkSession, table: str) -> DataFrame:
    """Documents, tokens and bytes by source, language and tokenizer over all committed batches."""
    return _counting(spark, table)[0].where(" or ".join(f"{c} != 0" for c in AMOUNTS))


def compact_totals(spark: SparkSession, table: str) -> None:
    """Write the totals of all batches to one place, from which readers then start."""
    checkpoint_root(spark)
    summed, batches = _counting(spark, table)
    summed, batches = summed.checkpoint(), batches.checkpoint()
    place = f"{table}/compacted/{len(_compactions(spark, table)):08d}-{uuid.uuid4().hex[:8]}"
    batches.write.parquet(f"{place}/batches")
    summed.write.parquet(f"{place}/totals")


def document_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents, committed to a new rollup as one batch of inserts."""
    table = scratch_path(spark, "token-rollup")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    commit_changes(counted(docs, read_ranks()), table, "documents")
    return totals(spark, table)
