"""Session helpers: building a session, locating tables and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tidewater", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so shuffle partitions coalesce and skewed joins
    split at run time; the UI stays off because the jobs are batch programs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and outputs below it so that they survive the
    loss of an executor. When the setting is absent, a local-mode session gets a
    fresh private folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def fresh_output(spark: SparkSession, job: str) -> str:
    """A new, unused output folder for one run of ``job`` below the shared folder."""
    return os.path.join(shared_dir(spark), "outputs", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and continue from that copy.

    Used where a job reads the same intermediate table several times. The plan
    runs once; the copy cuts the lineage, so losing an executor does not
    recompute the upstream work, and its file sizes give the optimizer real
    statistics for later joins.
    """
    path = fresh_output(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


COSTLY_OPERATORS = ("Exchange", "FlatMapCoGroupsInPandas", "FlatMapGroupsInPandas",
                    "ArrowEvalPython", "BatchEvalPython")


def materialize_if_costly(df: DataFrame, name: str = "stage") -> DataFrame:
    """``materialize`` a table about to be read more than once, unless its plan
    is already a plain scan with narrow steps that costs less to rerun than to copy."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    if any(op in plan for op in COSTLY_OPERATORS):
        return materialize(df, name)
    return df
