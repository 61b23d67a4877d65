"""Deal rows over shards that all have the mixture of the whole.

Rows are shuffled by a seeded hash inside each source and ranked there. A row's rank as a
fraction of its source says how far through the source it comes; sorted by that fraction,
all sources run side by side, each in proportion. Cutting this order into equal pieces
gives shards with equally many rows and, but for a row or two, each source's share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.places import number_rows


def interleave(rows: DataFrame, shards: int = 8, seed: int = 0, id_col: str = "doc_id",
               source_col: str = "source") -> DataFrame:
    """The columns of ``rows``, ``shard`` (from 0) and ``slot``, the place in the shard from 0.

    Shards differ by one row at most. Whole rows are sorted twice, so pass ids and what
    else is needed, and join long texts afterwards. ``write_shards`` does that.

    Rows without a source are a source of their own. Repeated rows each get a slot; rows
    with equal ids in one source, null ids included, take neighbouring places in any
    order. With fewer rows than shards, some shards are empty. Columns called shard or
    slot are replaced.
    """
    mixed = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    ranked = number_rows(rows, [mixed, id_col], F.col(source_col))
    fraction = (2 * F.col("place") + 1) / (2 * F.col("size"))
    dealt = number_rows(ranked.select("row", "group", fraction.alias("fraction")), ["fraction", "group"])
    shard = F.expr(f"place * {shards} div size")
    begin = F.expr(f"(shard * size + {shards - 1}) div {shards}")
    placed = dealt.select(F.col("row.row").alias("row"), "place", "size", shard.alias("shard")).withColumn("slot", F.col("place") - begin)
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return placed.select(*kept, F.col("shard").cast("int"), "slot")


def write_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 0, id_col: str = "doc_id",
                 source_col: str = "source", rows_per_file: int = 100_000) -> None:
    """Write whole rows as Parquet, one folder ``shard=N`` each, in files that follow the slots.

    Needs different ids: rows that share one are told apart by nothing, so the job stops.
    """
    ids = interleave(docs.select(id_col, source_col), shards, seed, id_col, source_col).drop(source_col)
    repeated = ids.groupBy(id_col).count().where("count > 1").limit(1).count()
    if repeated:
        raise ValueError(f"{id_col} repeats; shards can't be written")
    placed = docs.drop("shard", "slot").join(ids.withColumnRenamed(id_col, "slot_id"), F.col(id_col).eqNullSafe(F.col("slot_id"))).drop("slot_id")
    piece = F.floor(F.col("slot") / rows_per_file)
    (placed.repartition("shard", piece).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
