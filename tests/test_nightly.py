"""Jobs on nightly builds against plain loops over every build."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from shipyard.plans import nightly
from tests import brute_force as BF


def _series(root):
    """Runs of each test in order: (build_id, night, result, duration), the last non-NULL entry of a build."""
    nights, out = defaultdict(list), defaultdict(dict)
    for b in sorted(BF.rows(root, "nightly_builds"), key=lambda b: b["build_id"]):
        nights[b["project"]].append({c["file_path"] for c in b["changes"]})
        for r in b["results"]:
            out[b["project"], r["test_class"], r["test_name"]].setdefault(b["build_id"], []).append((len(nights[b["project"]]) - 1, r["result"], r["duration_ms"]))
    return nights, out


def _passed(result):
    return result is not None and result.rstrip(" ").lower() == "success"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_suspects_equal_plain_counts(spark, request, folder):
    root = request.getfixturevalue(folder)
    nights, series = _series(root)
    want = {}
    for test, builds in series.items():
        runs = [(b, *[e for e in entries if e[1] is not None][-1]) for b, entries in builds.items() if any(e[1] is not None for e in entries)]
        counted = []
        for before, run in zip(runs, runs[1:]):
            if _passed(before[2]):
                files = set().union(*nights[test[0]][before[1] + 1 : run[1] + 1])
                counted.append((run[0], files, not _passed(run[2])))
        broken = [(b, files) for b, files, failed in counted if failed]
        for build, files in broken:
            facts = [(f, sum(f in g for _, g in broken), sum(f in g for _, g, _ in counted)) for f in files]
            facts.sort(key=lambda x: (-x[1] * x[1] / x[2], x[0].encode()))
            for rank, (f, b, c) in enumerate(facts, 1):
                want[(*test, build, f)] = (round(b / math.sqrt(c * len(broken)), 9), rank)
    rows = nightly.test_break_suspects(spark, root).collect()
    assert {tuple(r)[:5]: (round(r.score, 9), r["rank"]) for r in rows} == want and len(rows) == len(want)


def _plain_cuts(values, offset=0):
    n, best = len(values), None
    mean = lambda v: sum(v) / len(v)
    for k in range(10, n - 9):
        gain = k * (n - k) / n * (mean(values[k:]) - mean(values[:k])) ** 2
        if best is None or gain > best[0] * (1 + 1e-12):
            best = gain, k
    if best is None:
        return []
    gain, k = best
    rest = sum((v - mean(values)) ** 2 for v in values) - gain
    if not (gain > 20 * rest / (n - 2) and abs(mean(values[k:]) - mean(values[:k])) > 0.01):
        return []
    return _plain_cuts(values[:k], offset) + [offset + k] + _plain_cuts(values[k:], offset + k)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_slowdowns_equal_plain_cuts(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = set()
    for test, builds in _series(root)[1].items():
        timed = []
        for build, entries in builds.items():
            good = [e for e in entries if _passed(e[1]) and e[2] is not None and e[2] >= 1]
            timed += [(build, math.log(good[-1][2]))] if good else []
        values = [v for _, v in timed]
        cuts = _plain_cuts(values)
        for a, b, c in zip([0, *cuts], cuts, [*cuts[1:], len(values)]):
            low, high = np.mean(values[a:b]), np.mean(values[b:c])
            if high > low:
                want.add((*test, timed[b][0], round(math.exp(low), 6), round(math.exp(high), 6)))
    got = {(*tuple(r)[:4], round(r.before_ms, 6), round(r.after_ms, 6)) for r in nightly.test_slowdowns(spark, root).collect()}
    assert got == want and got


def test_steady_series_have_no_cut():
    rng = random.Random(1)
    assert nightly.changes_of_mean(np.zeros(200)) == [] and nightly.changes_of_mean(np.zeros(5)) == []
    shifted = np.array([rng.gauss(3, 0.1) for _ in range(60)] + [rng.gauss(4, 0.1) for _ in range(60)])
    assert nightly.changes_of_mean(shifted) == [60]
