"""Binary key/value files (Hadoop SequenceFiles) of sensor readings.

Writing goes through the RDD API, the only PySpark route to the format; keys
are ``IntWritable`` and values ``DoubleWritable`` holding the float reading
widened exactly, so narrowing back gives the identical float. Files whose
values are ``FloatWritable`` read as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_WRITABLE = "org.apache.hadoop.io.IntWritable"
DOUBLE_WRITABLE = "org.apache.hadoop.io.DoubleWritable"

PAIR_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.IntegerType(), False),
    T.StructField("reading", T.DoubleType(), True),
])


def write_sequence_file(df: DataFrame, path: str, key: str = "sensor_id", value: str = "reading") -> None:
    """Write ``(key, value)`` pairs as a SequenceFile, one part per partition."""
    (df.select(key, value).rdd
     .map(lambda r: (int(r[0]), None if r[1] is None else float(r[1])))
     .saveAsSequenceFile(path))


def read_sequence_file(spark: SparkSession, path: str, value_class: str = DOUBLE_WRITABLE) -> DataFrame:
    """Read int/float pairs back as ``(sensor_id int, reading float)``."""
    pairs = spark.sparkContext.sequenceFile(path, INT_WRITABLE, value_class)
    return (spark.createDataFrame(pairs, PAIR_SCHEMA)
            .select("sensor_id", F.col("reading").cast("float").alias("reading")))


def sensor_mean(values: DataFrame) -> DataFrame:
    """Readings and their mean per sensor, each reading widened to double."""
    return values.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg(F.col("reading").cast("double")).alias("mean_reading"))
