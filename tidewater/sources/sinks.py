"""Writers for the text and CSV outputs the jobs produce.

All writers run distributed: each task writes its own part files and nothing
passes through the driver. A writer never removes what is already at the path
it is given: ``mode`` defaults to failing when the path exists, and earlier
output is replaced only when the caller passes ``mode="overwrite"`` for a path
it owns. Jobs that pick their own output folder always pick a new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
WRITE_MODE = "errorifexists"


def write_text(df: DataFrame, text: Column | str, path: str, mode: str = WRITE_MODE,
               partition_by: str | None = None) -> None:
    """Write one string column as text lines, optionally one folder per key."""
    text_col = F.col(text) if isinstance(text, str) else text
    cols = [text_col.alias("value")]
    writer_df = df.select(*( [F.col(partition_by)] if partition_by else []), *cols)
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",",
              mode: str = WRITE_MODE, partition_by: str | None = None) -> None:
    """Write CSV whose timestamps use ``yyyy-MM-dd HH:mm:ss``; NaN stays ``NaN``."""
    writer = (df.write.mode(mode).option("header", str(header).lower()).option("sep", sep)
              .option("timestampFormat", TIME_FORMAT).option("timestampNTZFormat", TIME_FORMAT)
              .option("nullValue", "").option("emptyValue", ""))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def latin1_text(text: Column) -> Column:
    """A string whose bytes are ``text`` encoded as ISO-8859-1, for the text writer."""
    return F.encode(text, "ISO-8859-1").cast("string")
