"""Path expressions: separators, file names, extensions and folder tests.

Script paths arrive in Windows (``\\``), UNC and POSIX form with mixed case.
Matching is done on a lower-case copy with every ``/`` turned into ``\\``;
the original path is always kept for output.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = "\\/"


def folded(path: Column) -> Column:
    """Lower-case copy of a path with ``/`` replaced by ``\\``."""
    return F.lower(F.replace(path, F.lit("/"), F.lit("\\")))


def file_name(path: Column) -> Column:
    """Text after the last ``\\`` or ``/``; the whole path when there is none."""
    return F.regexp_extract(path, r"[^\\/]*$", 0)


def directory(path: Column) -> Column:
    """Text before the last separator; ``''`` when there is none."""
    return F.regexp_extract(path, r"(?s)^(.*)[\\/]", 1)


def extension(name: Column) -> Column:
    """Text after the last dot of a file name; ``''`` without a dot."""
    return F.regexp_extract(name, r"\.([^.]*)$", 1)


def module_name(name: Column) -> Column:
    """File name with every ``dbo.``, then ``tsqlt.``, then ``.sql`` removed (case ignored)."""
    out = F.regexp_replace(name, r"(?i)dbo\.", "")
    out = F.regexp_replace(out, r"(?i)tsqlt\.", "")
    return F.regexp_replace(out, r"(?i)\.sql", "")


def strip_slashes(path: Column) -> Column:
    """Remove every leading and trailing ``\\`` and ``/``; NULL counts as ``''``."""
    return F.btrim(F.coalesce(path, F.lit("")), F.lit(SEPARATORS))


def strip_trailing_slashes(path: Column) -> Column:
    """Remove trailing ``\\`` and ``/`` only, keeping a UNC or drive prefix."""
    return F.rtrim(path, F.lit(SEPARATORS))


def contains_any(text: Column, needles: Iterable[str]) -> Column:
    """True when ``text`` contains one of the literal needles (no regex, no LIKE escapes)."""
    cond = F.lit(False)
    for n in needles:
        cond = cond | text.contains(n)
    return cond


def has_extension(path: Column, ext: str) -> Column:
    """Extension of the file name equals ``ext`` ignoring case; ``''`` matches every file."""
    ext = ext.replace(".", "").strip().lower()
    if not ext:
        return F.lit(True)
    return F.lower(extension(file_name(path))) == F.lit(ext)
