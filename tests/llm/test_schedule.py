"""The schedule of the mix: what it takes follows from its points, and every stretch of it is near the targets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shipyard.llm import mixing


@pytest.fixture(scope="module")
def sized(spark):
    """Made-up sources: three large ones, a tiny one, and one without words."""
    rows = [(i, f"s{i % 3}", 40 + i % 50) for i in range(3000)] + [(9000 + i, "tiny", 3) for i in range(4)] + [(9900, "void", 0)]
    return spark.createDataFrame(rows, "doc_id long, source string, size long").cache()


def _taken(sized):
    rows = mixing.mixed_words(sized, [F.col("doc_id")]).collect()
    assert all(r.taken <= 3 * r.size and (r.first_slot is None) == (r.taken == 0) for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
    return taken, target


def test_sources_come_near_their_targets_because_of_the_points(sized, monkeypatch):
    taken, target = _taken(sized)
    assert all(abs(taken[s] - t) <= max(1, 0.02 * t) for s, t in target.items())
    monkeypatch.setattr(mixing, "GOLDEN", 0.5)  # points that fall on two places only
    spoiled, _ = _taken(sized)
    assert any(abs(spoiled[s] - t) > 0.2 * t for s, t in target.items() if t > 1000)


def test_every_stretch_of_the_mix_is_near_the_targets(sized):
    placed, pieces = mixing.mixed_pieces(sized, [F.col("doc_id")])
    target = {r.source_no: r.target for r in placed.select("source_no", "target").distinct().collect()}
    words = Counter()
    for r in pieces.groupBy("source_no", (F.col("slot") / 500).cast("int").alias("stretch")).agg(F.sum("words").alias("n")).collect():
        words[r.stretch, r.source_no] = r.n
    whole = sum(target.values())
    stretches = sorted({s for s, _ in words})[:-1]
    assert len(stretches) > 20
    for s in stretches:
        total = sum(words[s, k] for k in target)
        assert all(abs(words[s, k] / total - t / whole) < 0.02 for k, t in target.items())
