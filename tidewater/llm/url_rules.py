"""Judge URLs by host and path rules.

A rule names a host and the start of a path. It fits that host and all its
subdomains when the URL's path starts the same way; of several fitting rules the
longest decides. Each URL is expanded into the (host suffix, path prefix)
expressions that some rule could equal, and these meet the rules on the first
eight hex digits of their SHA-256 digest. The full digest then confirms a match.

Only suffixes with as many labels, and prefixes as long, as some rule has are
made, so a URL's expressions follow the number of different rule shapes and not
its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty for a null or a URL without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty as for hosts."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_table(rules: DataFrame) -> DataFrame:
    """Rules with digest, text and rank; of equal rules, ``block`` stands."""
    host = F.translate(F.col("host"), UPPER, LOWER)
    return (rules.where("host is not null and path is not null and verdict is not null")
            .groupBy(host.alias("rule_host"), F.col("path").alias("rule_path"))
            .agg(F.max("verdict").alias("rule_verdict"))
            .withColumn("digest", F.sha2(F.concat_ws("\n", "rule_host", "rule_path"), 256)))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: its id, host, path, the deciding rule and verdict.

    ``rules`` has string columns host, path and verdict (``allow`` or ``block``).
    Returns ``<id_col>, host, path, rule, verdict``. The longest rule by host and path
    together wins; at equal length the one with the longer host. Without a fitting
    rule, ``rule`` is null and the verdict is ``default``.

    Null and malformed URLs have an empty host and path and fit no rule. Rows that
    repeat, null ids included, come back as often as they came in. No rules at all
    give every URL the default. Other columns of either table are ignored.
    """
    table = _rule_table(rules)
    # one number per different rule shape: labels of a host, characters of a path
    shapes = table.select(F.size(F.split("rule_host", r"\.")).alias("labels"),
                          F.length("rule_path").alias("chars")).distinct().collect()
    shape = F.array(*[F.struct(F.lit(s.labels).alias("labels"), F.lit(s.chars).alias("chars"))
                      for s in sorted(shapes)]) if shapes else F.array(
        F.struct(F.lit(0).alias("labels"), F.lit(0).alias("chars")))

    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))
    expressions = (
        urls.select("*", F.posexplode(shape).alias("shape_no", "shape"))
        .withColumn("digest", F.when(
            (F.size(F.split("host", r"\.")) >= F.col("shape.labels")) & (F.length("path") >= F.col("shape.chars")),
            F.sha2(F.concat_ws("\n", F.call_function("substring_index", F.col("host"), F.lit("."), -F.col("shape.labels")),
                               F.substring("path", F.lit(1), F.col("shape.chars"))), 256)))
        .withColumn("short", F.substring("digest", 1, 8)))
    matches = expressions.join(
        table.select(F.substring("digest", 1, 8).alias("rule_short"), F.col("digest").alias("rule_digest"),
                     "rule_host", "rule_path", "rule_verdict"),
        (F.col("short") == F.col("rule_short")) & (F.col("digest") == F.col("rule_digest")), "left")
    rule = F.concat("rule_host", "rule_path")
    best = matches.groupBy("id", "host", "path").agg(
        F.max(F.when(rule.isNotNull(), F.struct(F.length(rule).alias("length"), F.length("rule_host").alias("host_length"),
                                                rule.alias("rule"), F.col("rule_verdict").alias("verdict")))).alias("best"),
        F.count_if(F.col("shape_no") == 0).alias("copies"))
    return best.select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
                       F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")
