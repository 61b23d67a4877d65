"""Directory trees of ISO-8859-1 text files, stored one row per file.

``corpus_files`` rows are ``(path, content)`` with the raw bytes; a NULL content
marks a file that could not be read. ``read_text_tree`` builds such a table from
a real directory tree with Spark's binary-file source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHARSET = "ISO-8859-1"
LINE_BREAK = r"\r\n|\r|\n"


def read_text_tree(spark: SparkSession, root: str) -> DataFrame:
    """``(path, content)`` for every file below ``root``; unreadable files are skipped."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("ignoreCorruptFiles", "true").load(root)
            .select(F.col("path"), F.col("content")))


def split_lines(text: Column) -> Column:
    """Lines of a text: ``\\n``, ``\\r\\n`` or a lone ``\\r`` end a line; a final
    line without an ending counts, and an empty text has no lines."""
    body = F.regexp_replace(text, r"(\r\n|\r|\n)\z", "")
    return F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_BREAK, -1))


def normalize_line_ends(text: Column) -> Column:
    """Every line ending as ``\\n``."""
    return F.regexp_replace(text, r"\r\n|\r", "\n")


def count_lines(text: Column) -> Column:
    """Number of lines by the rules of ``split_lines``, without building the lines."""
    norm = normalize_line_ends(text)
    breaks = F.length(norm) - F.length(F.replace(norm, F.lit("\n"), F.lit("")))
    tail = F.when((F.length(norm) > 0) & ~norm.endswith("\n"), 1).otherwise(0)
    return breaks + tail


def joined_lines(text: Column) -> Column:
    """The lines of a text joined by ``\\n``: line endings normalized and the final one dropped."""
    return F.regexp_replace(normalize_line_ends(text), r"\n\z", "")


def corpus_lines(files: DataFrame, charset: str = CHARSET) -> DataFrame:
    """One row per line of every readable file: ``(path, line_no, line)``."""
    decoded = files.where(F.col("content").isNotNull()).select(
        "path", F.decode("content", charset).alias("text"))
    return (decoded.select("path", F.posexplode(split_lines(F.col("text"))).alias("pos", "line"))
            .select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def corpus_stats(files: DataFrame, charset: str = CHARSET) -> DataFrame:
    """Readable files, their total lines and unreadable files, in one pass."""
    readable = F.col("content").isNotNull()
    n_lines = count_lines(F.decode("content", charset))
    return files.agg(
        F.count_if(readable).alias("n_files"),
        F.coalesce(F.sum(F.when(readable, n_lines)), F.lit(0)).cast("bigint").alias("n_lines"),
        F.count_if(~readable).alias("n_unreadable"))


def corpus_stats_by_shelf(files: DataFrame, charset: str = CHARSET) -> DataFrame:
    """Readable files, their lines and unreadable files per shelf, the second part of the
    path; files outside any shelf count under an empty name."""
    parts = F.split("path", "/", -1)
    readable = F.col("content").isNotNull()
    n_lines = F.when(readable, count_lines(F.decode("content", charset)))
    return files.groupBy(F.when(F.size(parts) >= 3, F.get(parts, 1)).otherwise("").alias("shelf")).agg(
        F.count_if(readable).alias("n_files"),
        F.coalesce(F.sum(n_lines), F.lit(0)).cast("bigint").alias("n_lines"),
        F.count_if(~readable).alias("n_unreadable"))
