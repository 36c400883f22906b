"""Script operators: which files an upgrade deploys, and how their text becomes statements.

The chain for one upgrade is exclude -> classify -> decode -> normalise ->
(extract -> resolve) for modules or (split) for plain scripts.  All steps are
narrow projections and filters; only the catalog lookup joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipyard.functions import paths as P
from shipyard.functions import text as TX
from shipyard.operators.fence import with_columns_once

# Folders an upgrade never deploys: build, bootstrap, roles, scripts, tests, users.
DEFAULT_EXCLUDED_FOLDERS = ("build", "bootstrap", "roles", "scripts", "tests", "users")

# Deployment stage rules as (folder, sortby, module_type), in rule order; the last match wins.
DEFAULT_STAGE_RULES = (
    ("static data", 200, "sc"),
    ("revisions", 400, "sc"),
    ("functions", 500, "fn"),
    ("views", 600, "v"),
    ("stored procedures", 700, "p"),
    ("triggers", 900, "sc"),
    ("post processing", 800, "sc"),
)

# Stage rules for building a database from nothing; tables are ordered by their dependency level instead.
BUILD_STAGE_RULES = (
    ("tables", 10, "u"),
    DEFAULT_STAGE_RULES[0],
    ("foreign keys", 300, "fk"),
    *DEFAULT_STAGE_RULES[1:],
)

# Types deployed as one definition per file; all others are scripts that run batch by batch.
MODULE_TYPES = ("p", "fn", "v", "u")


def excluded(path: F.Column, folders: Sequence[str] = DEFAULT_EXCLUDED_FOLDERS) -> F.Column:
    """Path lies in a folder ``<...>database\\<folder>`` that is never deployed (prefix match)."""
    return P.contains_any(P.folded(path), [f"database\\{f.lower()}" for f in folders])


def exclude_paths(df: DataFrame, folders: Sequence[str] = DEFAULT_EXCLUDED_FOLDERS) -> DataFrame:
    """Drop NULL paths and paths in excluded folders; case and separator style do not matter."""
    return df.where(F.col("file_path").isNotNull() & ~excluded(F.col("file_path"), folders))


def stage_of(path: F.Column, rules=DEFAULT_STAGE_RULES) -> tuple[F.Column, F.Column]:
    """``(sortby, module_type)`` of a path by folder rules; the last matching rule wins."""
    folded = P.folded(path)
    sortby = None
    mtype = None
    for folder, order, kind in reversed(rules):
        hit = folded.contains(f"database\\{folder.lower()}")
        sortby = F.when(hit, F.lit(order)) if sortby is None else sortby.when(hit, F.lit(order))
        mtype = F.when(hit, F.lit(kind)) if mtype is None else mtype.when(hit, F.lit(kind))
    return sortby, mtype


def classify_scripts(df: DataFrame, rules=DEFAULT_STAGE_RULES) -> DataFrame:
    """Add ``sortby`` and ``module_type`` by folder and drop paths no rule matches."""
    sortby, mtype = stage_of(F.col("file_path"), rules)
    return (
        df.withColumn("sortby", sortby.cast("int"))
        .withColumn("module_type", mtype)
        .where(F.col("sortby").isNotNull())
    )


def normalize_scripts(decoded: DataFrame) -> DataFrame:
    """Normalise decoded ``text`` of typed files to ``content``; blank text gets error ``empty``."""
    blank = TX.is_blank(F.col("text"))
    return with_columns_once(
        decoded,
        {
            "content": F.when(~blank, TX.normalize_text(F.col("text"), F.col("module_type"))),
            "error": F.when(blank, F.lit("empty")),
        },
    )


def extract_modules(normalized: DataFrame) -> DataFrame:
    """Cut module definitions out of normalised ``content``; plain scripts pass unchanged."""
    is_script = F.col("module_type") == "sc"
    body = TX.extract_module(F.col("content"), F.col("module_type"))
    cut = with_columns_once(normalized, {"content": F.when(is_script, F.col("content")).otherwise(body)})
    return cut.withColumn("error", F.when(~is_script & F.col("content").isNull(), F.lit("no marker")))


def split_batches(scripts: DataFrame) -> DataFrame:
    """One row per non-empty batch between GO lines: ``ident`` 1, 2, ... and ``sql_statement``."""
    return scripts.select(
        "*", F.posexplode(TX.split_batches(F.col("content"))).alias("__pos", "sql_statement")
    ).withColumn("ident", (F.col("__pos") + 1).cast("int")).drop("__pos")


def catalog_names(catalog: DataFrame) -> DataFrame:
    """Distinct ``(project, lower(object_name))`` of a target catalog, any schema and type."""
    return catalog.select("project", F.lower("object_name").alias("__name")).distinct()


def resolve_ddl(modules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Choose ``alter`` for objects that exist in the project's catalog and ``create`` otherwise.

    Only the leading verb of the module text is replaced; string literals and the rest
    of the body are unchanged.
    """
    names = catalog_names(catalog).withColumn("object_exists", F.lit(True))
    joined = modules.withColumn("__name", F.lower("module_name")).join(names, ["project", "__name"], "left")
    exists = F.coalesce(F.col("object_exists"), F.lit(False))
    action = F.when(exists, F.lit("alter")).otherwise(F.lit("create"))
    return (
        joined.withColumn("object_exists", exists)
        .withColumn("action", action)
        .withColumn("sql_statement", TX.leading_verb_replaced(F.col("content"), F.col("action")))
        .drop("__name")
    )
