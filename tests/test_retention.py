"""Deletable backups against restore chains followed one by one for many moments."""

import datetime as dt
from collections import defaultdict

import pytest

from shipyard.plans import retention
from tests import brute_force as BF


def _chain(history, t):
    """Backups restored to reach t, by the definition: newest full, newest differential on it, then log after log."""
    newest = lambda rows: max(rows, key=lambda b: (b["backup_finish"], -b["backup_id"]), default=None)
    full = newest([b for b in history if b["backup_type"] == 1 and b["backup_finish"] <= t])
    if full is None:
        return []
    diff = newest([b for b in history if b["backup_type"] == 5 and b["differential_base_lsn"] == full["first_lsn"] and b["backup_finish"] <= t])
    out = [full] + ([diff] if diff else [])
    while out[-1]["backup_finish"] < t:
        last = out[-1]["last_lsn"]
        logs = [b for b in history if b["backup_type"] == 2 and b["first_lsn"] <= last < b["last_lsn"]]
        if not logs:
            break
        out.append(max(logs, key=lambda b: (b["last_lsn"], -b["backup_id"])))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_deletable_backups_are_in_no_chain_of_the_window(spark, request, folder):
    root = request.getfixturevalue(folder)
    by_database = defaultdict(list)
    for b in BF.rows(root, "backup_history"):
        by_database[b["database_name"].lower()].append(b)
    needed = set()
    for history in by_database.values():
        end = max(b["backup_finish"] for b in history)
        start = end - dt.timedelta(days=7)
        finishes = [b["backup_finish"] for b in history if start <= b["backup_finish"]]
        around = [f + dt.timedelta(microseconds=k) for f in finishes for k in (-1, 0, 1)]
        for t in {start, *(t for t in around if start <= t <= end)}:
            needed |= {b["backup_id"] for b in _chain(history, t)}
    rows = BF.rows(root, "backup_history")
    files = {b["media_path"].lower() for b in rows if b["backup_id"] in needed}
    want = {b["backup_id"]: b["backup_id"] not in needed and b["media_path"].lower() not in files for b in rows}
    got = retention.deletable_backups(spark, root).collect()
    assert {r.backup_id: r.deletable for r in got} == want and len(got) == len(want)
    assert len(set(want.values())) == 2
