"""Typed parsing of delimited text lines with a fixed positional layout.

A layout lists, for each wanted field, its zero-based position and its type. A
line is valid when the number of fields is within the layout's bounds and every
field that is not optional parses; this also rejects header lines, since their names do not
parse as numbers or times. Parsing is all built-in column expressions, so it
runs inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# \z and not $, which would let a final carriage return pass
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


@dataclass(frozen=True)
class Field:
    name: str
    pos: int
    kind: str  # string, int, bigint, double, decimal(p,s) or timestamp_ntz
    optional: bool = False  # null when empty or unreadable, which rejects nothing


@dataclass(frozen=True)
class Layout:
    sep: str  # a regular expression, as for ``split``
    fields: tuple[Field, ...]
    min_fields: int
    max_fields: int | None = None  # None accepts extra trailing fields

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


def typed_value(raw: Column, kind: str) -> Column:
    """Parse one raw field; NULL when it does not parse as ``kind``."""
    if kind == "string":
        return raw
    if kind in ("int", "bigint"):
        return F.when(raw.rlike(INT_PATTERN), raw.try_cast(kind))
    if kind == "double" or kind.startswith("decimal"):
        # a cast alone would also take padding, type suffixes and hexadecimal numbers
        number = raw.rlike(DECIMAL_PATTERN)
        return F.when(number | (raw == "NaN") if kind == "double" else number, raw.try_cast(kind))
    if kind == "timestamp_ntz":
        # 24-hour clock, two-digit fields; try_cast rejects month 13 and the like
        return F.when(raw.rlike(TIME_PATTERN), raw.try_cast("timestamp_ntz"))
    raise ValueError(f"unknown field kind {kind!r}")


def parse_columns(parts: Column, layout: Layout) -> tuple[list[Column], Column]:
    """Typed columns for every layout field of split ``parts``, and the validity flag."""
    n = F.size(parts)
    count_ok = n >= F.lit(layout.min_fields)
    if layout.max_fields is not None:
        count_ok = count_ok & (n <= F.lit(layout.max_fields))
    raw = [F.nullif(F.get(parts, f.pos), F.lit("")) if f.optional else F.get(parts, f.pos) for f in layout.fields]
    typed = [typed_value(r, f.kind) for r, f in zip(raw, layout.fields)]
    checks = [count_ok] + [c.isNotNull() for c, f in zip(typed, layout.fields) if not f.optional]
    valid = F.coalesce(reduce(lambda a, b: a & b, checks), F.lit(False))
    return [c.alias(f.name) for c, f in zip(typed, layout.fields)], valid


def split_once(lines: DataFrame, layout: Layout, line_col: str = "line",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus ``_parts``, the line split by the layout's separator.

    The split comes out of a one-element ``explode``: filters on parsed fields
    cannot be pushed below a generator, so each line is split exactly once
    instead of once per field in every predicate that uses it.
    """
    parts = F.explode(F.array(F.split(F.col(line_col), layout.sep, -1)))
    return lines.select(*[F.col(k) for k in keep], parts.alias("_parts"))


def parse_lines(lines: DataFrame, layout: Layout, line_col: str = "line",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Add typed layout columns and a boolean ``valid`` to a line table.

    ``keep`` names input columns carried through unchanged (file name, line
    number, the raw line). Invalid lines keep NULL in fields that failed.
    """
    split = split_once(lines, layout, line_col, keep)
    typed, valid = parse_columns(F.col("_parts"), layout)
    return split.select(*[F.col(k) for k in keep], *typed, valid.alias("valid"))


def fail_on_invalid(parsed: DataFrame, what: str = "line") -> DataFrame:
    """Stop the job at the first invalid row instead of dropping it."""
    check = F.when(~F.col("valid"), F.raise_error(F.lit(f"invalid {what} in input")))
    return parsed.where(F.coalesce(check.isNull(), F.lit(True)))


def split_valid(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the flag, invalid rows without the flag)."""
    good = parsed.where(F.col("valid")).drop("valid")
    bad = parsed.where(~F.col("valid")).drop("valid")
    return good, bad
