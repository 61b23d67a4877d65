"""Multi-line text records: an id line ending in one marker character, the
text's lines, then an empty line before the next record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.sinks import WRITE_MODE


def write_text_blocks(items: DataFrame, path: str, marker: str = ":", mode: str = WRITE_MODE) -> None:
    """Write ``(item_id, text)`` as a block file in ``item_id`` order.

    Runs of line breaks inside a text become one ``\\n`` so a text never holds
    an empty line; a break at either end becomes a space, which would otherwise be an
    empty line too. The items are range-partitioned by id and every task writes
    its own part of the file; within a part, every block but the first starts
    with the empty line that separates it from the one before, so the last
    block has none after it. Part files read in name order give the whole
    file in id order.
    """
    body = F.concat(F.col("item_id").cast("string"), F.lit(marker + "\n"),
                    F.regexp_replace(F.regexp_replace("text", r"[\r\n]+", "\n"), r"\A\n|\n\z", " "))
    # monotonically_increasing_id restarts at a multiple of 2^33 in every partition
    first_in_part = (F.monotonically_increasing_id() % F.lit(1 << 33)) == 0
    ordered = items.select("item_id", "text").orderBy("item_id")
    (ordered.select(F.when(first_in_part, body).otherwise(F.concat(F.lit("\n"), body)).alias("value"))
     .write.mode(mode).option("lineSep", "\n").text(path))


def read_text_blocks(spark: SparkSession, path: str, joiner: str = " ") -> DataFrame:
    """Read blocks back as ``(item_id, text)``.

    The id is the first line less its last character; the other lines are
    joined with ``joiner``. A last block with no empty line after it is kept.
    """
    raw = spark.read.option("lineSep", "\n\n").text(path)
    record = F.regexp_replace(F.regexp_replace("value", r"\A\n+", ""), r"\n+\z", "")
    lines = F.split(record, "\n", -1)
    item_id = F.expr("substring(first, 1, length(first) - 1)")
    return (raw.select(lines.alias("lines")).where(F.size("lines") > 0)
            .select(F.get("lines", 0).alias("first"), "lines")
            .where(F.length("first") > 0)
            .select(item_id.cast("bigint").alias("item_id"),
                    F.array_join(F.slice("lines", 2, 1 << 30), joiner).alias("text")))
