"""Test outcome and version expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _folded_result(result: Column) -> Column:
    return F.lower(F.rtrim(result))


def is_failure(result: Column) -> Column:
    """A result fails when it is not NULL and, trailing spaces removed and case ignored, not ``success``.

    NULL results are neither passes nor failures, so a NULL outcome never blocks a gate.
    """
    return F.coalesce(_folded_result(result) != F.lit("success"), F.lit(False))


def is_pass(result: Column) -> Column:
    return F.coalesce(_folded_result(result) == F.lit("success"), F.lit(False))




def framework_version(text: Column) -> Column:
    """Version string declared in a framework release file, NULL when absent.

    Only the first ``Version = '`` counts; when digits and dots do not run up to the
    closing quote the text carries no version.
    """
    after = F.try_element_at(F.split(text, r"(?i)Version = '", 2), F.lit(2))
    found = F.regexp_extract(after, r"^(\d+(?:\.\d+){2,})'", 1)
    return F.when(found != "", found)


def _components(version: Column) -> Column:
    return F.transform(
        F.split(version, r"\."), lambda x: F.coalesce(x.try_cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    )


def _padded(parts: Column, width: Column) -> Column:
    pad = F.array_repeat(F.lit(0).cast("decimal(38,0)"), F.greatest(width - F.size(parts), F.lit(0)))
    return F.concat(parts, pad)


def version_key(version: Column, width: int = 16) -> Column:
    """Integer components of a dotted version, zero-padded to ``width`` so that arrays order like versions."""
    return _padded(_components(version), F.lit(width))


def version_greater(a: Column, b: Column) -> Column:
    """``a`` is a greater dotted version than ``b``; components compare as integers, missing ones as 0."""
    pa, pb = _components(a), _components(b)
    width = F.greatest(F.size(pa), F.size(pb))
    return _padded(pa, width) > _padded(pb, width)
