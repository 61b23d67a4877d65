"""Similarity edge files: ``id_a,id_b,similarity`` lines, no header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.sinks import WRITE_MODE

EDGE_SCHEMA = T.StructType([
    T.StructField("id_a", T.LongType()),
    T.StructField("id_b", T.LongType()),
    T.StructField("similarity", T.DoubleType()),
])


def write_edges(edges: DataFrame, path: str, mode: str = WRITE_MODE) -> None:
    """Write edges sorted by id_a then id_b; part files follow that order."""
    (edges.select("id_a", "id_b", "similarity").orderBy("id_a", "id_b")
     .write.mode(mode).option("header", "false").csv(path))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read an edge file with a fixed schema."""
    return spark.read.schema(EDGE_SCHEMA).option("header", "false").csv(path)


def both_directions(edges: DataFrame) -> DataFrame:
    """An undirected edge table as directed ``(src, dst, similarity)`` rows."""
    return (edges.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst"), "similarity")
            .unionByName(edges.select(F.col("id_b").alias("src"), F.col("id_a").alias("dst"), "similarity")))
