"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.scratch import Scratch
from tidewater.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (bigint columns a and b); a
    component is named by its smallest node.

    Alternates two steps until the links form stars: every node ties its larger
    neighbours to its smallest one, then itself and its smaller neighbours. Each step
    keeps the components, never has more links than the one before, and works on
    aggregates, so neither long chains nor nodes with very many links gather in one task.
    """
    scratch = Scratch(links.sparkSession, "links")
    links = scratch.store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = scratch.store(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = scratch.store(large.where("a <> b").distinct())
        small = large.join(scratch.store(large.groupBy("a").agg(F.min("b").alias("least"))), "a")
        links = scratch.store(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                              .unionAll(small.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    groups = materialize(links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct(), "components")
    scratch.clear()
    return groups
