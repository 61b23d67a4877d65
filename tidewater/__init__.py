"""tidewater: Spark-native jobs over taxi, sensor, demographic, text and ratings data.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees one
plan per job; the ``plans`` package wires operators into runnable jobs that read a
folder of Parquet tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
