"""Continuous ingestion of line streams into typed tables.

Valid records and set-aside lines go to two Parquet file sinks. Each sink keeps
its own checkpoint and commit log, so a stopped job resumes where it left off
and no row is lost or written twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

Scanner = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def start_ingest(lines: DataFrame, scan: Scanner, out_path: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
    """Start the ingest: typed rows to ``out_path/records``, bad lines to
    ``out_path/rejects``. Returns the two running queries."""
    good, bad = scan(lines)
    queries = []
    for name, df in (("records", good), ("rejects", bad)):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", os.path.join(out_path, name))
                  .option("checkpointLocation", os.path.join(checkpoint, name)))
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries
