"""Small hand-made cases of the documented rules, and properties checked with Hypothesis."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shipyard.functions import results as R
from shipyard.functions import text as TX
from shipyard.operators import files as FO
from shipyard.operators.graph import chain_levels, reachability
from shipyard.operators.lists import split_delimited
from shipyard.operators.ordering import number_within, top_k_within
from shipyard.operators.paths import validate_paths, with_normalized_path
from shipyard.plans import backups as B
from shipyard.plans import testing as TT

SLASH_CASES = [
    (None, "\\a\\b\\", "\\", "a\\b\\"),
    ("\\", "\\a\\b\\", None, "\\a\\b"),
    (None, "\\a\\b\\", None, "a\\b"),
    ("\\", "\\a\\b\\", "\\", "\\a\\b\\"),
    ("\\", "a\\b", "\\", "\\a\\b\\"),
    ("\\\\", "a\\b", "\\\\\\", "\\\\a\\b\\\\\\"),
    ("\\", "\\\\\\a\\b\\\\", "\\", "\\a\\b\\"),
]


@pytest.mark.parametrize("prefix,path,suffix,want", SLASH_CASES)
def test_slash_rule(spark, prefix, path, suffix, want):
    df = spark.createDataFrame([(path,)], "p string")
    assert with_normalized_path(df, "p", prefix, suffix).first().normalized_path == want


def test_subfolder_is_appended_once(spark):
    df = spark.createDataFrame([("C:\\src\\x",), ("C:\\src\\x\\Database\\",)], "p string")
    got = [r.normalized_path for r in with_normalized_path(df, "p", "", "\\", subfolder="database").collect()]
    assert got == ["C:\\src\\x\\database\\", "C:\\src\\x\\Database\\"]


# Expectation columns (expect_file, expect_directory); cells are return codes.
EXPECTATIONS = [(None, None), (None, False), (False, None), (False, False), (False, True), (True, True), (True, False)]
PATH_CASES = {
    "c:\\repo\\db\\a.sql": [0, 0, -1, -1, -1, -1, 0],
    "c:\\repo\\db": [0, -1, 0, -1, 0, -1, -1],
    "c:\\repo\\db\\missing.sql": [-1] * 7,
    "c:\\repo\\nodir": [-1] * 7,
    None: [-1] * 7,
}
FLAGS = {"c:\\repo\\db\\a.sql": (True, False), "c:\\repo\\db": (False, True)}


def test_thirty_five_path_cases(spark):
    expected = spark.createDataFrame(
        [("p", path, ef, ed) for path in PATH_CASES for ef, ed in EXPECTATIONS],
        "project string, path string, expect_file boolean, expect_directory boolean",
    )
    files = spark.createDataFrame([("p", "c:\\repo\\db\\a.sql")], "project string, path_key string")
    dirs = spark.createDataFrame([("p", "c:"), ("p", "c:\\repo"), ("p", "c:\\repo\\db")], "project string, path_key string")
    got = {(r.path, r.expect_file, r.expect_directory): r for r in validate_paths(expected, files, dirs).collect()}
    for path, codes in PATH_CASES.items():
        for (ef, ed), code in zip(EXPECTATIONS, codes):
            r = got[(path, ef, ed)]
            assert r.return_code == code, (path, ef, ed)
            assert (r.is_file, r.is_directory) == FLAGS.get(path, (False, False))


CRLF = "\r\n"
SPLIT_CASES = [
    ("A", ["A"]),
    (f"A{CRLF}GO{CRLF}B", ["A", "B"]),
    (f"A{CRLF}GO", ["A"]),
    (f"A{CRLF}GO{CRLF}", ["A"]),
    (f"A{CRLF}GO{CRLF}B{CRLF}GO{CRLF}", ["A", "B"]),
    (f"A{CRLF}GO{CRLF} B {CRLF}GO{CRLF}C{CRLF}GO{CRLF}", ["A", "B", "C"]),
    (f"{CRLF}GO{CRLF}", []),
    (f"GO{CRLF}", []),
    (f"{CRLF}GO", []),
    ("GO", []),
    (None, None),
    (f"a{CRLF}GO 5{CRLF}goto x{CRLF}go -- note{CRLF}\tgo  {CRLF}b", [f"a{CRLF}GO 5{CRLF}goto x{CRLF}go -- note", "b"]),
]


def test_batch_splitting(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(SPLIT_CASES)], "i int, t string")
    got = {r.i: r.b for r in df.select("i", TX.split_batches(F.col("t")).alias("b")).collect()}
    for i, (_, want) in enumerate(SPLIT_CASES):
        assert (got[i] or None) == (want or None), SPLIT_CASES[i]


DECODE_CASES = [
    (b"\xff\xfea\x00b\x00", "utf16le_bom", "ab", None),
    (b"a\x00b\x00", "utf16le", "ab", None),
    (b"\xef\xbb\xbfa", "utf8_bom", "a", None),
    (b"\xe9", "latin1", "é", None),
    (b"\xff\xfea", "invalid", None, "invalid utf-16"),
    (b"\xff\xfe\x00\xd8b\x00", "invalid", None, "invalid utf-16"),
    (b"\xff\xfe=\xd8\x00\xde", "utf16le_bom", "\U0001f600", None),
    (b"", "empty", "", "empty"),
    (None, "none", None, "unreadable"),
]


def test_decoding(spark):
    df = spark.createDataFrame([(i, bytearray(b) if b is not None else None) for i, (b, *_) in enumerate(DECODE_CASES)], "i int, content binary")
    got = {r.i: (r.encoding, r.text, r.error) for r in FO.with_encoding(df).collect()}
    for i, (_, enc, text, err) in enumerate(DECODE_CASES):
        assert got[i] == (enc, text, err)


def test_module_cut_and_proc_expansion(spark):
    script = "/* create view inside comment */\r\nuse [x]\r\ngo\r\ncreate or alter view v as select 1\r\ngo\r\n-- trailer"
    df = spark.createDataFrame([(script, "v"), ("create procedure p as select 1", "v"), ("create proc\tx", "p")], "t string, m string")
    norm = df.select(TX.normalize_text(F.col("t"), F.col("m")).alias("n"), "m")
    rows = norm.select("n", TX.extract_module(F.col("n"), F.col("m")).alias("body")).collect()
    assert rows[0].body == "create view inside comment */\r\nuse [x]"
    assert rows[1].body is None
    assert rows[2].n == "create procedure    x"


def test_levels_on_a_small_graph(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 9)], "id bigint")
    # child -> referenced: 2->1, 3->2, 3->1, 5->4, 4->5, 6->5 (7->7 is a self reference, dropped)
    edges = spark.createDataFrame([(2, 1), (3, 2), (3, 1), (5, 4), (4, 5), (6, 5)], "src bigint, dst bigint")
    got = {r.id: r.level for r in chain_levels(nodes, edges, 30).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 30, 5: 30, 6: 30, 7: 1, 8: 1}
    reach = {(r.src, r.dst) for r in reachability(edges).collect()}
    assert (3, 1) in reach and (4, 4) in reach and (6, 4) in reach and (1, 3) not in reach


def test_version_comparison(spark):
    df = spark.createDataFrame(
        [("1.1.1.1", "1.0.5873.27393"), ("1.0.5873.27393", "1.1.1.1"), ("1.2", "1.2.0"), ("10.0.0", "9.9.9")],
        "a string, b string",
    )
    assert [r.g for r in df.select(R.version_greater(F.col("a"), F.col("b")).alias("g")).collect()] == [True, False, False, True]
    text = spark.createDataFrame([("x Version = 'a' y Version = '1.2.3.4'",), ("VERSION = '1.2.3' z",), ("Version = '1.2'",)], "t string")
    assert [r.v for r in text.select(R.framework_version(F.col("t")).alias("v")).collect()] == [None, "1.2.3", None]


def test_set_choice(spark):
    sets = spark.createDataFrame(
        [(1, "db", "m", 1, dt.datetime(2025, 1, 1)), (2, "db", "m", 2, dt.datetime(2025, 1, 2))],
        "set_id bigint, database_name string, media_path string, position int, backup_finish timestamp_ntz",
    )
    requests = spark.createDataFrame(
        [(10, "restore", "DB", None, None), (11, "restore", "db", "m", 0), (12, "restore", "db", " M ,", 1), (13, "restore", "db", "other", None)],
        "request_id bigint, kind string, database_name string, media_path string, position int",
    )
    got = {r.request_id: (r.position, r.set_id) for r in B.choose_sets(requests, sets).collect()}
    assert got == {10: (2, 2), 11: (2, 2), 12: (1, 1), 13: (None, None)}


def test_gate_cases(spark):
    projects = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "project string")
    runs = spark.createDataFrame(
        [(1, "a", dt.datetime(2025, 1, 1)), (2, "b", dt.datetime(2025, 1, 1)), (3, "c", dt.datetime(2025, 1, 1)), (4, "d", dt.datetime(2025, 1, 1))],
        "run_id bigint, project string, started_at timestamp_ntz",
    )
    results = spark.createDataFrame(
        [(1, 1, "Success"), (2, 1, None), (3, 2, "Success "), (4, 2, "Error"), (5, 4, "Success"), (5, 4, "Success")],
        "result_id bigint, run_id bigint, result string",
    )
    loads = spark.createDataFrame([(4, 1), (4, 0)], "run_id bigint, ret_code int")
    got = {r.project: (r.tests, r.failures, r.load_failures, r.promote) for r in TT.gate(projects, runs, results, loads).collect()}
    assert got == {"a": (2, 0, 0, True), "b": (2, 1, 0, False), "c": (0, 0, 0, True), "d": (1, 0, 1, False)}


def test_numbering_and_top_k_with_a_hot_group(spark):
    rows = [("hot", f"f{i:04d}") for i in range(500)] + [("cold", "a"), ("cold", "b")]
    df = spark.createDataFrame(rows, "g string, k string")
    got = number_within(df, ["g"], ["k"], "n", partitions=7).collect()
    for g in ("hot", "cold"):
        ordered = sorted((r.k, r.n) for r in got if r.g == g)
        assert [n for _, n in ordered] == list(range(1, len(ordered) + 1))
    top = top_k_within(df, ["g"], [F.desc("k")], 3, salts=5).collect()
    assert sorted((r.g, r.rank, r.k) for r in top) == [
        ("cold", 1, "b"), ("cold", 2, "a"), ("hot", 1, "f0499"), ("hot", 2, "f0498"), ("hot", 3, "f0497")
    ]


TEXT = st.text(alphabet=st.sampled_from(list("ab,\t \r\ngoGOprocPROC")), max_size=40)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=6))
def test_split_then_join_restores(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "id int, v string")
    items = split_delimited(df, "v").groupBy("id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("item_number", "item"))), lambda s: s["item"]), ",").alias("j"),
        F.count(F.lit(1)).alias("n"),
    )
    got = {r.id: (r.j, r.n) for r in items.collect()}
    for i, v in enumerate(values):
        if v is None:
            assert got[i][1] == 1
        else:
            assert got[i] == (v, v.count(",") + 1)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=6), st.sampled_from(["p", "sc", "v"]))
def test_normalisation_is_idempotent(spark, values, mtype):
    df = spark.createDataFrame([(v, mtype) for v in values], "t string, m string")
    once = df.select(TX.normalize_text(F.col("t"), F.col("m")).alias("t"), "m")
    twice = once.select(TX.normalize_text(F.col("t"), F.col("m")).alias("t"))
    assert [r.t for r in once.collect()] == [r.t for r in twice.collect()]


def test_running_aggregates_with_a_hot_group(spark):
    from shipyard.operators.ordering import running_within

    rows = [("hot", i, i % 3, i if i % 7 == 0 else None) for i in range(300)] + [("cold", 1, 5, 2)]
    df = spark.createDataFrame(rows, "g string, t int, v int, m int")
    got = {(r.g, r.t): (r.s, r.mx) for r in running_within(df, ["g"], ["t"], {"s": ("sum", "v"), "mx": ("max", "m")}, partitions=6).collect()}
    total, best = 0, None
    for i in range(300):
        total += i % 3
        if i % 7 == 0:
            best = i
        assert got[("hot", i)] == (total, best)
    assert got[("cold", 1)] == (5, 2)


def test_exclusion_presets(spark):
    from shipyard.operators import scripts as SO

    paths = [
        ("p", "C:\\r\\database\\Builders\\a.sql"),
        ("p", "c:/r/Database/TESTS/b.sql"),
        ("p", "C:\\r\\database\\Views\\dbo.vwScheduleStartTime.sql"),
        ("p", "C:\\r\\database\\Views\\dbo.vwOther.sql"),
        ("p", "C:\\r\\mydatabase\\Users\\c.sql"),
        ("p", None),
    ]
    df = spark.createDataFrame(paths, "project string, file_path string")
    kept = sorted(r.file_path for r in SO.exclude_paths(df).collect())
    assert kept == ["C:\\r\\database\\Views\\dbo.vwOther.sql", "C:\\r\\database\\Views\\dbo.vwScheduleStartTime.sql"]
    kept = sorted(r.file_path for r in SO.exclude_paths(df, (*SO.DEFAULT_EXCLUDED_FOLDERS, "views\\dbo.vwschedule")).collect())
    assert kept == ["C:\\r\\database\\Views\\dbo.vwOther.sql"]


def test_cycle_groups_with_tails_and_a_long_chain(spark):
    from shipyard.plans.graph import cycle_groups

    # Made-up graph: 4<->5 with tail 6->5; 9->10->11->9 with 12->9 and 11->13;
    # a chain 20->21->...->40 without cycles; 7 isolated.
    pairs = [(4, 5), (5, 4), (6, 5), (9, 10), (10, 11), (11, 9), (12, 9), (11, 13)]
    pairs += [(i, i + 1) for i in range(20, 40)]
    ids = sorted({x for p in pairs for x in p} | {7})
    tables = spark.createDataFrame([(i,) for i in ids], "object_id bigint")
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    got = sorted(tuple(r) for r in cycle_groups(tables, edges).collect())
    assert got == [(4, 4, 2), (5, 4, 2), (9, 9, 3), (10, 9, 3), (11, 9, 3)]


def test_only_the_leading_verb_is_replaced(spark):
    df = spark.createDataFrame([("CREATE procedure p as select 'create table x' -- alter",)], "t string")
    got = df.select(TX.leading_verb_replaced(F.col("t"), F.lit("alter")).alias("s")).first().s
    assert got == "alter procedure p as select 'create table x' -- alter"


def test_bare_file_name_and_extensionless_paths(spark):
    df = spark.createDataFrame([("foo.sql",), ("c:\\temp\\foo.sql",), ("a/b/foosql",), ("x\\dbo.Tsqlt.Obj.SQL.bak",)], "file_path string")
    got = {r.file_path: (r.directory, r.file_name, r.extension, r.module_name) for r in FO.path_parts(df).collect()}
    assert got["foo.sql"] == ("", "foo.sql", "sql", "foo")
    assert got["c:\\temp\\foo.sql"] == ("c:\\temp", "foo.sql", "sql", "foo")
    assert got["a/b/foosql"] == ("a/b", "foosql", "", "foosql")
    assert got["x\\dbo.Tsqlt.Obj.SQL.bak"] == ("x", "dbo.Tsqlt.Obj.SQL.bak", "bak", "Obj.bak")


def test_line_ends_are_fixed_before_go_lines(spark):
    df = spark.createDataFrame([("a\n  go  \nb\r\nGO\r\n\tgo\n", "sc")], "t string, m string")
    got = df.select(TX.normalize_text(F.col("t"), F.col("m")).alias("n")).first().n
    assert got == "a\r\ngo\r\nb\r\ngo\r\ngo\r\n"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab\\/ ")), max_size=12)), min_size=1, max_size=5),
       st.sampled_from(["", "\\", "/", "\\\\"]), st.sampled_from(["", "\\", "/"]))
def test_slash_rule_is_idempotent_with_slash_affixes(spark, values, prefix, suffix):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    once = with_normalized_path(df, "p", prefix, suffix, out="n1")
    twice = with_normalized_path(once, "n1", prefix, suffix, out="n2")
    assert all(r.n1 == r.n2 for r in twice.collect())


def test_previous_row_with_a_hot_group_and_null_keys(spark):
    from shipyard.operators.ordering import previous_within

    rows = [("hot", i, None if i % 5 == 0 else f"v{i % 4}") for i in range(400)]
    rows += [(None, 2, "x"), (None, 1, None), ("cold", 1, "y")]
    df = spark.createDataFrame(rows, "g string, t int, v string")
    got = {(r.g, r.t): (r.previous_v, r.is_first) for r in previous_within(df, ["g"], ["t"], ["v"], partitions=6).collect()}
    assert len(got) == len(rows)
    by_group: dict = {}
    for g, t, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
        before = by_group.get(g)
        assert got[(g, t)] == ((before[1] if before else None), before is None)
        by_group[g] = (t, v)


def test_settings_history_keeps_changes_only(spark):
    from datetime import datetime

    from shipyard.plans import settings as S

    rows = [
        ("db1", "Owner", "ann ", datetime(2025, 1, 1)),
        ("db1", "owner", "ann", datetime(2025, 1, 2)),
        ("db1", "Owner", None, datetime(2025, 1, 3)),
        ("db1", "Owner", None, datetime(2025, 1, 4)),
        ("db1", "Owner", "bob", datetime(2025, 1, 5)),
        ("db1", "Owner", "bob", datetime(2025, 1, 5)),
        ("db1", " Owner", "cy", datetime(2025, 1, 1)),
        (None, "Environment", "qa", datetime(2025, 2, 1)),
        (None, "Environment", "prod", datetime(2025, 2, 2)),
    ]
    df = spark.createDataFrame(rows, "database_name string, label string, value string, updated_at timestamp")
    got = sorted(
        ((r.database_name or "", r.label, r.updated_at.day, r.value, r.previous_value, r.is_first) for r in S.history(df).collect()),
        key=lambda r: (r[0], r[1], r[2]),
    )
    assert got == [
        ("", "environment", 1, "qa", None, True),
        ("", "environment", 2, "prod", "qa", False),
        ("db1", " owner", 1, "cy", None, True),
        ("db1", "owner", 1, "ann", None, True),
        ("db1", "owner", 3, None, "ann", False),
        ("db1", "owner", 5, "bob", None, False),
    ]
