"""Templates of console lines against a plain reading, word by word."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shipyard.plans import testing as TT

MADE_UP = [  # line, template
    ("Msg 102, Level 15, State 1, Server SRV\\A, Procedure dbo.usp_X, Line 7", "Msg 102, Level *, State *, Server *, Procedure *, Line *"),
    ("Invalid column name 'Total 5' near 'x'.", "Invalid column name '*' near '*'."),
    ("Table t_12 has 3 rows since 2025-01-02; ab-c.d stays", "Table * has * rows since *; ab-c.d stays"),
    ("Msg 5x, it's 1'2", "Msg *, it'*'*"), ("Server 9 said", "Server * said"), ("", ""),
]


def test_made_up_lines(spark):
    df = spark.createDataFrame(MADE_UP, "line string, want string").withColumn("got", TT.error_template(F.col("line")))
    assert [r.got for r in df.collect()] == [want for _, want in MADE_UP]


def _template(line):
    line = re.sub("'[^']*'", "'*'", line)
    if line.startswith("Msg "):
        line = re.sub("(Server |Procedure )[^,]*", r"\1*", line)
    out = []
    for k, word in enumerate(re.split(r"([\w#$.\-]+)", line)):
        keep = k == 3 and "".join(out) == "Msg " and word.isdigit()
        out.append("*" if k % 2 and not keep and any(c.isdigit() for c in word) else word)
    return "".join(out)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_templates_equal_a_plain_reading(spark, request, folder):
    root = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for r in TT.load_error_report(spark, root).collect():
        line = re.sub(r"\s+", " ", r.command_output).strip()
        if line:
            groups[_template(line)].append((line, r.load_id, r.project))
    want = {t: (len(g), len({x[1] for x in g}), len({x[2] for x in g}), min(x[0] for x in g)) for t, g in groups.items()}
    assert {r.template: tuple(r)[1:] for r in TT.load_error_templates(spark, root).collect()} == want
