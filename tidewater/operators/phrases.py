"""Phrases: neighbouring words that occur together far more often than chance (Dunning, 1993)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import STOP_WORDS, terms
from tidewater.operators.similarity import log_likelihood_ratio
from tidewater.session import materialize

LEAST_PAIRS = 2
LEAST_RATIO = 10.83  # chance gives a higher one once in a thousand cases


def term_pairs(lines: DataFrame, stop_words: tuple[str, ...] = tuple(STOP_WORDS)) -> DataFrame:
    """``(first_term, second_term, n_pairs)``: terms that follow each other in a line; a stop
    word between two terms separates them."""
    found = lines.select(F.explode(F.array(terms(F.lower("line"), ()))).alias("t")).where(F.size("t") > 1)
    pairs = F.arrays_zip(F.slice("t", F.lit(1), F.size("t") - 1).alias("a"), F.slice("t", F.lit(2), F.size("t") - 1).alias("b"))
    each = found.select(F.inline(pairs).alias("first_term", "second_term"))
    return (each.where(~F.col("first_term").isin(*stop_words) & ~F.col("second_term").isin(*stop_words))
            .groupBy("first_term", "second_term").agg(F.count(F.lit(1)).alias("n_pairs")))


def corpus_phrases(lines: DataFrame) -> DataFrame:
    """``(first_term, second_term, n_pairs, llr)`` for pairs found twice or more, with a
    log-likelihood ratio of at least 10.83 and more frequent than chance."""
    pairs = materialize(term_pairs(lines), "term-pairs")
    firsts = pairs.groupBy("first_term").agg(F.sum("n_pairs").alias("n_first"))
    seconds = pairs.groupBy("second_term").agg(F.sum("n_pairs").alias("n_second"))
    total = pairs.agg(F.sum("n_pairs")).first()[0] or 0
    k11 = F.col("n_pairs").cast("double")
    k12, k21 = F.col("n_first") - k11, F.col("n_second") - k11
    k22 = F.lit(float(total)) - k11 - k12 - k21
    return (pairs.where(F.col("n_pairs") >= LEAST_PAIRS).join(firsts, "first_term").join(seconds, "second_term")
            .where(k11 * k22 > k12 * k21)
            .select("first_term", "second_term", "n_pairs", log_likelihood_ratio(k11, k12, k21, k22).alias("llr"))
            .where(F.col("llr") >= LEAST_RATIO))
