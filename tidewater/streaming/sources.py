"""Streaming line sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.corpus import split_lines
from tidewater.sources.lines import LINE_SCHEMA


def line_stream(spark: SparkSession, folder: str, glob: str | None = None,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream of ``(file_name, line_no, line)`` rows from files arriving in a folder.

    The schema is fixed, never inferred. ``glob`` keeps only matching file
    names, so one folder can hold several tables.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def text_file_stream(spark: SparkSession, folder: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``(file_name, line_no, line)`` from raw text files arriving in a folder.

    Each new file is read whole, so line numbers are exact; ``\\\\n``, ``\\\\r\\\\n`` and a
    lone ``\\\\r`` end a line. Files are expected to arrive complete (written
    elsewhere, then moved in), as with any file stream source.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    whole = reader.load(folder).select(F.col("_metadata.file_path").alias("file_name"), "value")
    return (whole.where(F.length("value") > 0)
            .select("file_name", F.posexplode(split_lines(F.col("value"))).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))
