"""Stored intermediate tables that are removed once nothing reads them any more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import fresh_output


class Scratch:
    """A new folder below the shared one, for the tables of one run of an operator."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.folder, self.tables = spark, fresh_output(spark, name), 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and continue from that copy."""
        self.tables += 1
        path = f"{self.folder}/table-{self.tables:03d}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def clear(self) -> None:
        """Remove the folder. No table from it may be read afterwards."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
