"""Token counts against the tokenizer itself, and rollups against plain sums."""

import base64
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from shipyard.llm import token_counts as T

SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, bytes long"


def _coder():
    ranked = {base64.b64decode(a): int(b) for a, b in map(bytes.split, T.read_ranks().splitlines())}
    return tiktoken.Encoding("test", pat_str=T.PATTERN, mergeable_ranks=ranked, special_tokens={})


def test_cut_blanks_count_as_the_tokenizer_counts_them(monkeypatch):
    coder, rng = _coder(), random.Random(4)
    texts = ["".join(rng.choice([" ", "  ", "\n", "\t", " ", "a", "B2", "'s", ".", "é"]) * rng.randrange(1, 9) for _ in range(30)) for _ in range(300)]
    want = [len(coder.encode_ordinary(t)) for t in texts]
    monkeypatch.setattr(T, "_LONG_BLANKS", re.compile(T._LONG_BLANKS.pattern.replace("10000", "3")))
    assert [T._count(coder, t) for t in texts] == want


@pytest.mark.parametrize("blank", [" ", "\n", "\r\n"])
def test_millions_of_blanks_are_counted(spark, blank):
    docs = spark.createDataFrame([(1, f"one{blank * 2_000_000}two", None, "s"), (2, None, "aa", "s")], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.tokens for r in T.counted(docs, T.read_ranks()).collect()}
    assert got[1] > 1000 and got[2] == 0


def test_the_first_commit_of_a_batch_counts(spark, tmp_path):
    row = lambda n: spark.createDataFrame([("s", None, "t", 1, n, 1)], SCHEMA)
    for trial in range(4):
        table = str(tmp_path / str(trial))
        T.commit_changes(row(10), table, "a/b c")
        T.commit_changes(row(99), table, "a/b c")
        assert [r.tokens for r in T.totals(spark, table).collect()] == [10]


def test_totals_equal_plain_sums_before_and_after_compactions(spark, tmp_path):
    rng, table, want = random.Random(6), str(tmp_path / "rollup"), {}
    for batch in range(6):
        rows = [(rng.choice(["s", None]), rng.choice(["aa", "bb"]), "t", *(rng.randrange(-5, 9) for _ in range(3))) for _ in range(20)]
        T.commit_changes(spark.createDataFrame(rows, SCHEMA), table, str(batch))
        for source, lang, kind, *amounts in rows:
            old = want.get((source, lang, kind), (0, 0, 0))
            want[source, lang, kind] = tuple(a + b for a, b in zip(old, amounts))
        if batch in (2, 3):
            T.compact_totals(spark, table)
            T.commit_changes(spark.createDataFrame(rows, SCHEMA), table, str(batch))  # a retry after the compaction
        got = {tuple(r)[:3]: tuple(r)[3:] for r in T.totals(spark, table).collect()}
        assert got == {k: v for k, v in want.items() if any(v)}
    assert T.totals(spark, str(tmp_path / "nothing")).count() == 0


def test_registered_columns(spark, sf001):
    got = T.document_token_totals(spark, sf001)
    assert got.columns == [*T.KEYS, *T.AMOUNTS]
    assert got.agg(F.sum("documents")).first()[0] == spark.read.parquet(f"{sf001}/documents.parquet").count()
