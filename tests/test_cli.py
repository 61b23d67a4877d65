import os

from tidewater.cli import main


def test_cli_writes_the_result(spark, sf001, scratch):
    out = os.path.join(scratch, "audit")
    assert main(["fare_filter_audit", sf001, out]) == 0
    back = spark.read.parquet(out).first()
    assert back.n_total == back.n_kept + back.n_rejected
