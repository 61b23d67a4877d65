"""Drop lines that many documents share, with an index that grows by batches.

The index holds sorted runs of line hashes on levels. A new batch of documents
is counted and merge-anti-joined with the runs: lines that the runs already list as
common are settled, the others are added as a run of their own on level 0. When a level holds ``fan_in`` runs they are compacted into one run of the
next level, so a hash is rewritten a logarithmic number of times however many
batches arrive. Runs are Parquet files in the shared folder, sorted by hash.

All of it is DataFrame work: no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.rows import join_findings, packed, row_key, unpacked
from tidewater.llm.url_rules import LOWER, UPPER
from tidewater.session import fresh_output, materialize

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without blanks at either end, A-Z in lower case."""
    key = F.btrim(line, F.lit(BLANKS))
    # lower() also changes other letters, so it serves pure ASCII only
    return F.when(F.octet_length(key) == F.char_length(key), F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def line_hash(key: Column) -> Column:
    """96 bits of a key as a pair: too many to collide among any number of lines."""
    return F.struct(F.xxhash64(key).alias("a"), F.hash(key).alias("b"))


class LineRuns:
    """Levelled runs of ``(a, b, n)``: a line hash and the documents that have it."""

    def __init__(self, spark: SparkSession, common: int, fan_in: int = 4) -> None:
        self.spark, self.common, self.fan_in = spark, common, fan_in
        self.folder = fresh_output(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}/run-{self.written:05d}"
        self.written += 1
        run.sortWithinPartitions("a", "b").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._write(self._sum(full), level + 1)

    def _sum(self, paths: list[str]) -> DataFrame:
        runs = reduce(DataFrame.unionAll, [self.spark.read.parquet(p) for p in paths])
        return runs.groupBy("a", "b").agg(F.sum("n").alias("n"))

    def _paths(self) -> list[str]:
        return [p for level in self.levels for p in level]

    def add(self, lines: DataFrame) -> None:
        """Count the documents that have each line of a batch's ``(doc, a, b)`` rows, and
        store the counts, but for lines that a run already lists as common."""
        counts = lines.groupBy("a", "b").agg(F.count_distinct("doc").alias("n"))
        for path in self._paths():
            known = self.spark.read.parquet(path).where(F.col("n") >= self.common).select("a", "b")
            counts = counts.join(known, ["a", "b"], "left_anti")
        self._write(counts, 0)

    def common_lines(self) -> DataFrame:
        """Hashes of the lines found in at least ``common`` documents."""
        return self._sum(self._paths()).where(F.col("n") >= self.common).select("a", "b")


def drop_common_lines(docs: DataFrame, common: int = 10, min_chars: int = 1, batches: int = 4,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove from every text the lines whose key at least ``common`` documents have.

    Keys shorter than ``min_chars`` are never removed, so blank lines stay. The
    documents pass through the index in ``batches`` parts, as they would when they
    arrive over time; the result does not depend on their number.

    Returns the columns of ``docs`` with the new text, then ``n_lines`` (before) and
    ``n_dropped``; columns that already have these names are replaced. A null or empty
    text is one empty line and comes back empty. Rows with the same id count as one
    document. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(*row_key(id_col, text_col), F.split(F.coalesce(F.col(text_col), F.lit("")), "\n").alias("lines"))
    line = texts.select("id", "text_hash", F.posexplode("lines").alias("pos", "line"))
    keyed = line.select("id", "text_hash", "pos", line_key(F.col("line")).alias("key"))
    path = fresh_output(spark, "document-lines")
    (keyed.where(F.char_length("key") >= min_chars)
     .select("id", "text_hash", "pos", line_hash(F.col("key")).alias("h"),
             F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int").alias("batch"))
     .select("id", "text_hash", "pos", "h.*", "batch")
     .write.partitionBy("batch").parquet(path))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, text_hash bigint, pos int, a bigint, b int, batch int"
    hashes = spark.read.schema(schema).parquet(path)

    runs = LineRuns(spark, common)
    for batch in range(batches):
        runs.add(hashes.where(F.col("batch") == batch).select(F.struct("id").alias("doc"), "a", "b"))
    common_lines = materialize(runs.common_lines(), "common-lines")
    dropped = (hashes.join(common_lines, ["a", "b"], "left_semi").groupBy("id", "text_hash")
               .agg(F.concat(F.array(F.lit(-1)), F.sort_array(F.collect_set("pos"))).alias("cuts")))

    rows = packed(docs, id_col, text_col).withColumn(
        "lines", F.split(F.coalesce(F.col("row")[text_col], F.lit("")), "\n"))
    # what lies between two dropped lines stays in one piece
    between = F.transform("cuts", lambda cut, i: F.slice(
        "lines", cut + 2, F.coalesce(F.get("cuts", i + 1), F.size("lines")) - cut - 1))
    kept = F.when(F.col("cuts").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.flatten(between), "\n"))
    return unpacked(join_findings(rows, dropped), docs.columns, **{
        text_col: kept, "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.size("cuts") - 1, F.lit(0)).cast("long")})
