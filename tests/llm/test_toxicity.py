"""The recurrent network against plain recurrences and numeric slopes, and the scores it gives."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shipyard.llm import toxicity as T
from shipyard.llm.recurrent import STATE, Network


def _network(seed=0):
    network = Network(seed)
    rng = np.random.default_rng(seed)
    for name in ("word", "chars"):
        network.weights[name] = rng.standard_normal(network.weights[name].shape).astype(np.float32)
    return network


TEXTS = pa.array(["one two three", " ".join(f"w{i % 17}" for i in range(75)), "x", "Two, one! ééé"])


def _plain_logit(w, x):
    """One window, word by word."""
    sigmoid = lambda v: 1 / (1 + np.exp(-v))
    sides = []
    for k, order in enumerate((x, x[::-1])):
        h, states = np.zeros(STATE), []
        for v in order:
            a, g = v @ w["input"][k] + w["bias"][k][0], h @ w["state"][k]
            z, r = sigmoid(a[:STATE] + g[:STATE]), sigmoid(a[STATE : 2 * STATE] + g[STATE : 2 * STATE])
            h = z * h + (1 - z) * np.tanh(a[2 * STATE :] + r * g[2 * STATE :])
            states.append(h)
        sides.append(states if k == 0 else states[::-1])
    states = np.concatenate(sides, axis=1)
    weight = np.exp(np.tanh(states @ w["attend"]) @ w["focus"])
    return (weight / weight.sum()) @ states @ w["out"] + w["base"][0]


def test_windows_are_scored_word_by_word():
    network = _network()
    words, at, first = T._read(TEXTS)
    windows, real, begin = T._windows(at, first, T.WINDOW - T.SHARED)
    assert begin.tolist() == [0, 1, 4, 5] and set(at) == set(windows[real])
    got, vectors = network.logits(words, windows, real, block=2), network._vectors(words)
    want = [_plain_logit(network.weights, vectors[row[there]].astype(float)) for row, there in zip(windows, real)]
    assert np.allclose(got, want, atol=1e-4)


def test_gradients_equal_numeric_slopes():
    network, y = _network(1), np.array([1.0, 0.0, 0.0, 1.0])
    words, at, first = T._read(TEXTS)
    batch = (words, *T._windows(at, first, T.WINDOW), y)
    _, grads = network.gradients(*batch)
    for name, (rows, grad) in grads.items():
        table, row = network.weights[name], np.abs(grad).reshape(len(grad), -1).sum(axis=1).argmax()
        place = (rows[row] if isinstance(rows, np.ndarray) else row, *np.unravel_index(np.abs(grad[row]).argmax(), grad[row].shape))
        losses, kept = [], table[place]
        for step in (-0.01, 0.01):
            table[place] = kept + step
            losses.append(network.gradients(*batch)[0])
        table[place] = kept
        assert (losses[1] - losses[0]) / 0.02 == pytest.approx(grad[row][place[1:]], rel=0.03, abs=1e-4), name


def test_a_planted_insult_is_found_anywhere(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choice(["ab", "cad", "efi", "gola", "hubu", "jam"]) + rng.choice(["", "s", "er"]) for _ in range(n))
    bad = lambda n: f"{prose(rng.randrange(n))} {rng.choice(['Zorkling!', 'zorkhead', 'ZORK'])} {prose(rng.randrange(n))}"  # made-up insults
    rows = [(i, bad(60) if i % 3 == 0 else prose(60), i % 3 == 0) for i in range(600)]
    odd = [(1000, None), (1001, ""), (1002, " \n"), (1003, prose(20_000)), (1004, f"{prose(9000)} zorkling {prose(9000)}"), (1005, "zork"), (None, "zorkhead"), (1, prose(5))]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(*r, None) for r in odd], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(b)) for i, _, b in rows if i < 500] + [(None, 1), (3, 0)], "doc_id long, toxic int")
    model = T.ToxicityModel(docs.select("doc_id", "text"), labels)
    scored = T.with_toxicity(docs, model).collect()
    score = {r.doc_id: r.score for r in scored}
    assert len(scored) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in scored)
    assert sum((score[i] >= 0.5) == b for i, _, b in rows[500:]) >= 98
    assert score[1004] >= 0.5 and score[1005] >= 0.5 and score[None] >= 0.5
    assert max(score[1000], score[1001], score[1002]) < 0.1 and score[1003] < 0.5


def test_without_labels_every_text_scores_a_half(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in T.with_toxicity(docs, T.ToxicityModel(docs, none)).collect()] == [0.5, 0.5]
