"""Long words without spaces against a plain sum over all their segmentations."""

import math
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from shipyard.llm import language as L


@pytest.fixture(scope="module")
def model(spark):
    texts = [(f"{w} " * 30, lang) for w, lang in (("hello there banana", "aa"), ("日本語の文章です", "bb"), ("schifffahrt donau", "cc"))]
    return L.LanguageModel(spark.createDataFrame(texts, "text string, lang string"), L.read_vocabulary())


def _plain(model, pieces, word):
    """Exact log probability in each language, by fractions."""
    data, out = word.encode(), []
    for k in range(len(model.languages)):
        forward = [Fraction(1)]
        for end in range(1, len(data) + 1):
            total = forward[-1] * Fraction(L.LOOSE)
            for begin in range(max(0, end - model.longest), end):
                row = pieces.get((begin == 0, data[begin:end]))
                if row is not None:
                    total += forward[begin] * Fraction(float(model.table[row, k]))
            forward.append(total)
        top = forward[-1]
        shift = top.denominator.bit_length() - top.numerator.bit_length()
        out.append(math.log(top * 2**shift) - shift * math.log(2))
    return out


@pytest.mark.parametrize("alone", [0, 32])
def test_all_segmentations_of_long_words_are_summed(model, monkeypatch, alone):
    monkeypatch.setattr(L, "ALONE", alone)
    cutter = sentencepiece.SentencePieceProcessor(model_proto=L.read_vocabulary())
    pieces = {}
    for i in range(cutter.get_piece_size()):
        piece = cutter.id_to_piece(i)
        if not (cutter.is_control(i) or cutter.is_byte(i) or cutter.is_unknown(i)):
            pieces[piece.startswith("▁"), piece.removeprefix("▁").encode()] = i
    rng = random.Random(3)
    words = ["日本語の文章です" * 12 + "終", "".join(rng.choice("abcdefghinorst") for _ in range(300)), "donaudampfschifffahrt" * 3, "of", "é"]
    found = L.Words.of(pa.array([" ".join(words)]))
    got = model.word_scores(L.RunHasher(L.BYTE[found.data]), found.starts, found.ends, np.ones(len(words), bool))
    assert np.allclose(got, [_plain(model, pieces, w) for w in words], rtol=1e-9)


def test_a_word_of_a_million_bytes(model):
    best, score = model.predict(pa.array(["日本語の文章です" * 20_000, "x" * 500_000]))
    assert model.languages[best[0]] == "bb" and all(0 < s <= 1 for s in score)
