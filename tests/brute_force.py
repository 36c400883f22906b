"""Plain-Python statement of the upgrade rules, row by row, for comparison with the Spark jobs.

It reads the Parquet tables with pyarrow and applies each rule literally; it is
slow and only meant for the small test tables.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow.parquet as pq

A = re.ASCII
GO_LINE = re.compile(r"^[ \t]*go[ \t]*\r?$", re.I | re.M | A)
EXCLUDED = ("build", "bootstrap", "roles", "scripts", "tests", "users")
RULES = (
    ("static data", 200, "sc"), ("revisions", 400, "sc"), ("functions", 500, "fn"), ("views", 600, "v"),
    ("stored procedures", 700, "p"), ("triggers", 900, "sc"), ("post processing", 800, "sc"),
)
MARKERS = {"p": "procedure", "fn": "function", "v": "view", "tr": "trigger", "u": "table"}


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def folded(p):
    return p.replace("/", "\\").lower()


def file_name(p):
    return re.split(r"[\\/]", p)[-1]


def extension(name):
    return name.rsplit(".", 1)[1] if "." in name else ""


def module_name(name):
    for pat in (r"dbo\.", r"tsqlt\.", r"\.sql"):
        name = re.sub(pat, "", name, flags=re.I | A)
    return name


def excluded(p):
    f = folded(p)
    return any(f"database\\{x}" in f for x in EXCLUDED)


def classify(p):
    f = folded(p)
    hit = None
    for folder, order, kind in RULES:
        if f"database\\{folder}" in f:
            hit = (order, kind)
    return hit


def decode(b):
    if b is None:
        return "none", None, "unreadable"
    if len(b) == 0:
        return "empty", "", "empty"
    if b[:2] == b"\xff\xfe":
        try:
            return "utf16le_bom", b[2:].decode("utf-16-le"), None
        except UnicodeDecodeError:
            return "invalid", None, "invalid utf-16"
    if len(b) >= 4 and b[3] == 0:
        try:
            return "utf16le", b.decode("utf-16-le"), None
        except UnicodeDecodeError:
            return "invalid", None, "invalid utf-16"
    try:
        t = b.decode("utf-8")
    except UnicodeDecodeError:
        return "latin1", b.decode("latin-1"), None
    if b[:3] == b"\xef\xbb\xbf":
        return "utf8_bom", t[1:], None
    return "utf8", t, None


def normalize(text, mtype):
    if text.rstrip(" ") == "":
        return None, "empty"
    t = text.replace("\t", "    ")
    if mtype == "p":
        t = re.sub(r"(create|alter) proc ", r"\1 procedure ", t, flags=re.I | A)
    t = re.sub(r"\r?\n", "\r\n", t)
    t = re.sub(r"^ *go *(\r?)$", r"go\1", t, flags=re.I | re.M | A)
    return t, None


def extract(t, mtype):
    if mtype == "sc":
        return t, None
    m = re.search(rf"(create|alter) {MARKERS[mtype]}", t, flags=re.I | A)
    if not m:
        return None, "no marker"
    rest = t[m.start():]
    g = GO_LINE.search(rest)
    body = rest[: g.start()] if g else rest
    return body.strip(" \t\r\n"), None


def batches(t):
    parts = [p.strip(" \t\r\n") for p in GO_LINE.split(t)]
    return [p for p in parts if p != ""]


def latest(versions):
    best = {}
    for r in versions:
        if r["file_path"] is None:
            continue
        k = (r["project"], r["branch"], r["file_path"])
        o = (r["committed_at"], r["ingested_at"], r["file_id"])
        if k not in best or o > best[k][0]:
            best[k] = (o, r)
    return {k: v[1] for k, v in best.items()}


def upgrade(root):
    """Return (plan, rejects, summary) as lists of tuples in the documented column order."""
    projects = rows(root, "projects")
    default = {p["project"]: p["default_branch"] for p in projects}
    catalog = defaultdict(set)
    for c in rows(root, "catalog_objects"):
        catalog[c["project"]].add(c["object_name"].lower())
    cur = latest(rows(root, "repo_files"))
    counts = defaultdict(lambda: [0, 0, 0])
    plan_rows, rejects = [], []
    for (project, branch, path), r in cur.items():
        if default.get(project) != branch or extension(file_name(path)).lower() != "sql":
            continue
        counts[project][0] += 1
        if excluded(path):
            continue
        counts[project][1] += 1
        cls = classify(path)
        if cls is None:
            continue
        counts[project][2] += 1
        sortby, mtype = cls
        enc, text, err = decode(r["content"])
        if err:
            rejects.append((project, path, mtype, "decode", err))
            continue
        content, err = normalize(text, mtype)
        if err:
            rejects.append((project, path, mtype, "normalize", err))
            continue
        mod = module_name(file_name(path))
        if mtype == "sc":
            for i, s in enumerate(batches(content), 1):
                plan_rows.append((project, sortby, mtype, mod, path, i, "run", s))
        else:
            body, err = extract(content, mtype)
            if err:
                rejects.append((project, path, mtype, "extract", err))
                continue
            action = "alter" if mod.lower() in catalog[project] else "create"
            stmt = re.sub(r"^(create|alter)", action, body, count=1, flags=re.I | A)
            plan_rows.append((project, sortby, mtype, mod, path, 1, action, stmt))
    plan_rows.sort(key=lambda x: (x[0], x[1], x[4], x[5]))
    plan, step = [], defaultdict(int)
    for p, sortby, mtype, mod, path, ident, action, stmt in plan_rows:
        step[p] += 1
        plan.append((p, step[p], sortby, mtype, mod, path, ident, action, stmt))
    n_stmt = defaultdict(int)
    for r in plan:
        n_stmt[r[0]] += 1
    n_rej = defaultdict(int)
    for r in rejects:
        n_rej[r[0]] += 1
    summary = [
        (p["project"], *counts[p["project"]], n_stmt[p["project"]], n_rej[p["project"]], n_rej[p["project"]] == 0)
        for p in projects
    ]
    return plan, rejects, summary


def current_candidates(root):
    """Current default-branch .sql files kept and classified, with decode/normalize/extract results."""
    projects = rows(root, "projects")
    default = {p["project"]: p["default_branch"] for p in projects}
    out = []
    for (project, branch, path), r in latest(rows(root, "repo_files")).items():
        if default.get(project) != branch or extension(file_name(path)).lower() != "sql" or excluded(path):
            continue
        cls = classify(path)
        if cls is None:
            continue
        enc, text, err = decode(r["content"])
        item = {"project": project, "file_path": path, "sortby": cls[0], "module_type": cls[1], "error": err,
                "content": None, "norm_error": None, "body": None, "extract_error": None}
        if err is None:
            item["content"], item["norm_error"] = normalize(text, cls[1])
        if item["content"] is not None and cls[1] != "sc":
            item["body"], item["extract_error"] = extract(item["content"], cls[1])
        out.append(item)
    return out


def declared_name(body):
    m = re.match(r"(?:create|alter) (?:procedure|function|view|trigger|table) *([^ \t\r\n(]*)", body, flags=re.I | A)
    token = (m.group(1) if m else "").replace("[", "").replace("]", "")
    return token.rsplit(".", 1)[-1]


def version_of(text):
    i = re.search(r"Version = '", text, flags=re.I | A)
    if not i:
        return None
    m = re.match(r"(\d+(?:\.\d+){2,})'", text[i.end():], flags=A)
    return m.group(1) if m else None


def version_tuple(v):
    return [int(x) if x.isdigit() else 0 for x in v.split(".")]


def greater(a, b):
    pa, pb = version_tuple(a), version_tuple(b)
    n = max(len(pa), len(pb))
    return pa + [0] * (n - len(pa)) > pb + [0] * (n - len(pb))


def table_levels(root):
    """Deepest dependency level of the user tables of each (project, lower-case name)."""
    tables = {r["object_id"]: r for r in rows(root, "catalog_objects") if r["type_code"].strip() == "U"}
    edges = {
        (k["parent_object_id"], k["referenced_object_id"])
        for k in rows(root, "foreign_keys")
        if k["parent_object_id"] != k["referenced_object_id"]
        and all(i in tables and tables[i]["project"] == k["project"] for i in (k["parent_object_id"], k["referenced_object_id"]))
    }
    level = dict.fromkeys(tables, 1)
    for _ in range(30):
        for src, dst in edges:
            level[src] = min(30, max(level[src], level[dst] + 1))
    named = defaultdict(int)
    for i, r in tables.items():
        key = (r["project"], r["object_name"].lower())
        named[key] = max(named[key], level[i])
    return named


BUILD_RULES = (("tables", 10, "u"), RULES[0], ("foreign keys", 300, "fk"), *RULES[1:])


def database_build(root):
    """Return (plan, rejects) for new, empty databases."""
    default = {p["project"]: p["default_branch"] for p in rows(root, "projects")}
    levels = table_levels(root)
    found, rejects = [], []
    for (project, branch, path), r in latest(rows(root, "repo_files")).items():
        if default.get(project) != branch or extension(file_name(path)).lower() != "sql" or excluded(path):
            continue
        hits = [(order, kind) for folder, order, kind in BUILD_RULES if f"database\\{folder}" in folded(path)]
        if not hits:
            continue
        sortby, mtype = hits[-1]
        mod = module_name(file_name(path))
        if mtype == "u":
            sortby = 10 * (levels.get((project, mod.lower())) or 1)
        _, text, err = decode(r["content"])
        stage, content = "decode", None
        if not err:
            stage, (content, err) = "normalize", normalize(text, mtype)
        if not err and mtype in ("p", "fn", "v", "u"):
            stage, (content, err) = "extract", extract(content, mtype)
        if err:
            rejects.append((project, path, mtype, stage, err))
        elif mtype in ("sc", "fk"):
            found += [(project, sortby, mtype, mod, path, i, "run", s) for i, s in enumerate(batches(content), 1)]
        else:
            statement = re.sub(r"^(create|alter)", "create", content, count=1, flags=re.I | A)
            found.append((project, sortby, mtype, mod, path, 1, "create", statement))
    plan, step = [], defaultdict(int)
    for row in sorted(found, key=lambda x: (x[0], x[1], x[4], x[5])):
        step[row[0]] += 1
        plan.append((row[0], step[row[0]], *row[1:]))
    return plan, rejects
