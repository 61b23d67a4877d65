"""Carry whole input rows through an operator and join its findings back to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text_hash`` and the whole row as ``row``, out of reach of name clashes.

    Id and text hash together tell rows apart even where ids repeat; rows equal
    in both get the same findings.
    """
    return docs.select(*row_key(id_col, text_col), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def row_key(id_col: str, text_col: str) -> list[Column]:
    return [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")]


def join_findings(rows: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    """Join on ``id`` (null equals null) and ``text_hash``."""
    right = found.withColumnsRenamed({"id": "found_id", "text_hash": "found_hash"})
    on = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return rows.join(right, on, how)


def unpacked(rows: DataFrame, columns: list[str], **results: Column) -> DataFrame:
    """The original columns in their order, ``results`` replacing or following them."""
    kept = [results.pop(c).alias(c) if c in results else F.col("row")[c].alias(c) for c in columns]
    return rows.select(*kept, *[value.alias(name) for name, value in results.items()])
