"""Row predicates built from plain values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def cohort(equals: dict[str, object] | None = None,
           ranges: dict[str, tuple[object, object]] | None = None) -> Column:
    """A conjunction of exact (case-sensitive) equalities and half-open ranges
    ``lo <= col < hi``. Use with ``DataFrame.where``, where a NULL field fails; its tests
    reach the scan one by one."""
    tests = [F.col(c) == F.lit(v) for c, v in (equals or {}).items()]
    tests += [(F.col(c) >= F.lit(lo)) & (F.col(c) < F.lit(hi)) for c, (lo, hi) in (ranges or {}).items()]
    if not tests:
        return F.lit(True)
    return reduce(lambda a, b: a & b, tests)
