"""Python workers must run the tile kernels without importing this package:
on a cluster the package may be present on the driver only."""

import os
import subprocess
import sys
import tempfile

import tidewater

SCRIPT = r"""
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from tidewater.operators.tiles import Product, pair_products, self_pair_products
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").getOrCreate())
rows = [(u, k, float(u + k)) for u in range(6) for k in range(4) if (u + k) % 3]
e = spark.createDataFrame(rows, "row bigint, key bigint, v double")
a = self_pair_products(e, [Product("s", "v", "v")], mirror={{"s": "s"}}, grid=(2, 2)).count()
b = pair_products(e, e, [Product("s", "v", None)], grid=(2, 2, 1)).count()
from tidewater.operators.similarity import user_pearson
user_pearson(e.toDF("user_id", "item_id", "rating"), at_least=0.1, votes=True).count()
print("pairs", a, b)
spark.stop()
"""


def _expected_pairs() -> int:
    keys = {}
    for u in range(6):
        keys[u] = {k for k in range(4) if (u + k) % 3}
    return sum(1 for a in keys for b in keys if keys[a] & keys[b])


def test_tile_kernels_run_where_only_the_driver_has_the_package():
    root = os.path.dirname(os.path.dirname(os.path.abspath(tidewater.__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    with tempfile.TemporaryDirectory() as elsewhere:
        done = subprocess.run([sys.executable, "-c", SCRIPT.format(root=root)], cwd=elsewhere, env=env,
                              capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    n = _expected_pairs()
    assert f"pairs {n} {n}" in done.stdout
