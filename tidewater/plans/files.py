"""File-tree jobs: consolidating a corpus of Latin-1 books, and block-file round trips."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import phrases
from tidewater.session import fresh_output, materialize, read_table
from tidewater.sources.blocks import read_text_blocks, write_text_blocks
from tidewater.sources.corpus import (CHARSET, corpus_lines as explode_lines, corpus_stats_by_shelf as stats_by_shelf,
                                      count_lines, joined_lines)
from tidewater.sources.sinks import WRITE_MODE, latin1_text

log = logging.getLogger(__name__)


def merge_corpus(files: DataFrame, out_path: str, unreadable_path: str, charset: str = CHARSET,
                 mode: str = WRITE_MODE) -> DataFrame:
    """Write every line as one Latin-1 data set, files in path order and lines in
    file order; list the unreadable files; return the counts.

    The sort is over files, not lines: each non-empty readable file becomes one
    record of its lines joined by ``\\n`` (any line ending becomes ``\\n``),
    and the files are range-sorted by path, so the part files in name order
    hold the whole corpus in order. A one-row-per-file summary (readable or not, line
    count) is stored first; the unreadable list and the totals come from it.
    """
    text = F.decode("content", charset)
    per_file = materialize(files.select(
        "path", F.col("content").isNull().alias("unreadable"), count_lines(text).alias("n_lines")),
        "corpus-files")
    # sort the raw bytes (the sort samples only paths), decode after the shuffle
    raw = files.where(F.length("content") > 0).select("path", "content")
    (raw.orderBy("path").select(latin1_text(joined_lines(text)).alias("value"))
     .write.mode(mode).option("lineSep", "\n").text(out_path))
    per_file.where("unreadable").select("path").write.mode(mode).parquet(unreadable_path)
    log.info("unreadable files listed in %s", unreadable_path)
    return per_file.agg(
        F.count_if(~F.col("unreadable")).alias("n_files"),
        F.coalesce(F.sum(F.when(~F.col("unreadable"), F.col("n_lines"))), F.lit(0)).cast("bigint").alias("n_lines"),
        F.count_if("unreadable").alias("n_unreadable"))


def corpus_merge(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    target = out_path or fresh_output(spark, "corpus")
    return merge_corpus(read_table(spark, tables_dir, "corpus_files"), target, target + "-unreadable")


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_lines(read_table(spark, tables_dir, "corpus_files"))


def corpus_stats_by_shelf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines and unreadable files per shelf of the book tree."""
    return stats_by_shelf(read_table(spark, tables_dir, "book_files"))


def text_blocks_roundtrip(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write item texts as one block file and read it back as ``(item_id, text)``."""
    target = out_path or fresh_output(spark, "text-blocks")
    write_text_blocks(read_table(spark, tables_dir, "item_texts"), target)
    return read_text_blocks(spark, target)


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring words of the books that belong together."""
    return phrases.corpus_phrases(corpus_lines(spark, tables_dir))
