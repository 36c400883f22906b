"""Runs of repeated words against a plain search over all periods."""

import random
import re

import numpy as np
import pytest

from shipyard.llm.periodic import SuffixTree, run_summary, runs, with_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain_runs(words):
    """Every maximal stretch of period q, for all q; the smallest period of a stretch counts."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end + q - at
            if end > at and length >= max(6, 4 * q):
                found.setdefault((at, length), q)
            at = end + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def _texts(seed):
    """Made-up word lists: random ones over few words, and ones with periodic stretches."""
    rng = random.Random(seed)
    for size in range(1, 60):
        yield [rng.randrange(1 + size % 4) for _ in range(size)]
        block = [rng.randrange(3) for _ in range(1 + size % 9)]
        yield [rng.randrange(3) for _ in range(size // 3)] + block * rng.randrange(1, 8) + block[: size % len(block)] + [7, 8]


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_a_plain_search(seed):
    for words in _texts(seed):
        assert [tuple(r) for r in runs(np.array(words)).tolist()] == _plain_runs(words)


def test_common_prefixes_of_suffixes():
    words = [1, 2, 1, 2, 2, 1, 2, 1, 2, 2, 3]
    tree = SuffixTree(np.array(words))
    for a in range(len(words)):
        for b in range(a + 1, len(words)):
            same = next((k for k in range(len(words) - b) if words[a + k] != words[b + k]), len(words) - b)
            assert tree.agree(np.array([a]), np.array([b]))[0] == same


def test_documents_lose_their_repetitions(spark):
    rng = random.Random(1)
    names = [f"w{i}" for i in range(50)]
    prose = [" ".join(rng.choice(names) for _ in range(300)) for _ in range(5)]
    texts = {
        1: "a a a a a a", 2: "a a a a a", 3: None, 4: "", 5: " \t\n", 6: "x " + "to be or not " * 9 + "to y",
        7: prose[0] + " é ß" * 7 + " " + prose[1], 8: " ".join(["b c"] * 9) + "\n" + prose[2] + "  q r s" * 30,
        9: " ".join(prose) + " " + " ".join(prose[3].split() * 5), None: "k k k k k k k k",
    }
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in with_runs(docs).collect()}
    assert set(got) == set(texts)
    for key, text in texts.items():
        words = WORD.findall(text or "")
        want = _plain_runs(words)
        assert [(r.start, r.length, r.period) for r in got[key].runs] == want
        dropped = {i for s, length, q in want for i in range(s + q, s + length)}
        assert got[key].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert got[6].collapsed == "x to be or not y"
    longest = {r.doc_id: r for r in run_summary(with_runs(docs)).collect()}
    assert (longest[1].n_runs, longest[1].start, longest[1].length, longest[1].period, longest[1].exponent_milli) == (1, 0, 6, 1, 6000)
    assert longest[2].n_runs == 0 and longest[2].start is None and longest[2].exponent_milli is None
    assert with_runs(docs.limit(0)).count() == 0


def test_a_very_long_periodic_text(spark):
    words = ["a", "b", "c"] * 50_000
    row = with_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(0, 150_000, 3)] and row.collapsed == "a b c"
