import os
import tempfile

import pytest

from shipyard.sources import snapshots as SN


def _tables(spark):
    # Small made-up tables with a NULL and a repeated row.
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "id bigint, v string")
    b = spark.createDataFrame([("k", 1.5)], "key string, w double")
    return {"a": a, "b": b}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_append_then_overwrite(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    m1 = SN.write_snapshot(spark, _tables(spark), root, "db")
    m2 = SN.write_snapshot(spark, _tables(spark), root, "db")
    assert {r.position for r in m1.collect()} == {1}
    assert {r.position for r in m2.collect()} == {2}
    cat = _rows(SN.snapshot_catalog(spark, [root]))
    assert cat == [("db", 1, "a", 3), ("db", 1, "b", 1), ("db", 2, "a", 3), ("db", 2, "b", 1)]
    SN.write_snapshot(spark, _tables(spark), root, "db", overwrite=True)
    assert _rows(SN.snapshot_catalog(spark, [root])) == [("db", 1, "a", 3), ("db", 1, "b", 1)]
    m4 = SN.write_snapshot(spark, _tables(spark), root, "db")
    assert {r.position for r in m4.collect()} == {2}


def test_set_without_manifest_is_not_listed(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    SN.write_snapshot(spark, _tables(spark), root, "db")
    _tables(spark)["a"].write.parquet(f"{root}/db/set-unfinished/a")
    assert {r.position for r in SN.snapshot_catalog(spark, [root]).collect()} == {1}
    m = SN.write_snapshot(spark, _tables(spark), root, "db")
    assert {r.position for r in m.collect()} == {2}


def test_restore_equals_source_and_dry_run_writes_nothing(spark):
    base = tempfile.mkdtemp(prefix="snap-")
    root, target = f"{base}/snaps", f"{base}/copy"
    tables = _tables(spark)
    SN.write_snapshot(spark, tables, root, "db")
    dry = SN.restore_snapshot(spark, [root], "db", target, dry_run=True).collect()
    assert all(r.restored_rows is None and r.ok is None for r in dry)
    assert not os.path.exists(target)
    report = SN.restore_snapshot(spark, [root], "db", target).collect()
    assert all(r.ok for r in report) and len(report) == 2
    for name, df in tables.items():
        back = spark.read.parquet(f"{target}/{name}")
        assert back.schema == df.schema
        assert _rows(back) == _rows(df)


def test_target_inside_root_is_refused(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    SN.write_snapshot(spark, _tables(spark), root, "db")
    with pytest.raises(ValueError):
        SN.restore_snapshot(spark, [root], "db", f"{root}/inside")


def test_overwriting_one_root_leaves_the_sets_of_another(spark):
    a, b = tempfile.mkdtemp(prefix="snap-"), tempfile.mkdtemp(prefix="snap-")
    SN.write_snapshot(spark, _tables(spark), a, "db")
    SN.write_snapshot(spark, _tables(spark), a, "db", overwrite=True)
    SN.write_snapshot(spark, _tables(spark), b, "db")
    SN.write_snapshot(spark, _tables(spark), b, "db")
    listed = [(r.position, r.table_name) for r in SN.snapshot_catalog(spark, [a, b]).collect()]
    assert sorted(listed) == [(1, "a"), (1, "a"), (1, "b"), (1, "b"), (2, "a"), (2, "b")]


class _Stopped(Exception):
    pass


@pytest.mark.parametrize("moves", range(5))
def test_a_restore_stopped_between_two_moves_leaves_whole_tables_and_can_be_repeated(spark, monkeypatch, moves):
    base = tempfile.mkdtemp(prefix="snap-")
    root, target = f"{base}/snaps", f"{base}/copy"
    old = _tables(spark)
    SN.write_snapshot(spark, old, root, "db")
    SN.restore_snapshot(spark, [root], "db", target)
    new = {name: df.unionAll(df) for name, df in old.items()}
    SN.write_snapshot(spark, new, root, "db")
    move, left = SN._moved, [moves]

    def stopping(*paths):
        if not left[0]:
            raise _Stopped
        left[0] -= 1
        move(*paths)

    monkeypatch.setattr(SN, "_moved", stopping)
    if moves < 4:
        with pytest.raises(_Stopped):
            SN.restore_snapshot(spark, [root], "db", target)
    else:
        SN.restore_snapshot(spark, [root], "db", target)
    monkeypatch.setattr(SN, "_moved", move)
    for name in old:
        assert _rows(SN.restored_table(spark, target, name)) in (_rows(old[name]), _rows(new[name]))
    assert all(r.ok for r in SN.restore_snapshot(spark, [root], "db", target).collect())
    assert all(_rows(spark.read.parquet(f"{target}/{name}")) == _rows(new[name]) for name in new)


def test_a_failed_copy_changes_no_table(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="snap-")
    root, target = f"{base}/snaps", f"{base}/copy"
    SN.write_snapshot(spark, _tables(spark), root, "db")
    SN.restore_snapshot(spark, [root], "db", target)
    damaged = SN.write_snapshot(spark, _tables(spark), root, "db").first()
    # made-up damage: a row more than the manifest tells
    spark.createDataFrame([("k", 2.5)], "key string, w double").write.mode("append").parquet(f"{root}/db/set-{damaged.set_id}/b")
    with pytest.raises(RuntimeError):
        SN.restore_snapshot(spark, [root], "db", target)
    assert all(_rows(spark.read.parquet(f"{target}/{name}")) == _rows(df) for name, df in _tables(spark).items())
