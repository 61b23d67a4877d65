"""A Merkle tree over a dataset, with a proof for each of its rows.

Every row is a leaf. The leaves of a group, in id order, make a tree, and the roots of
all groups make the tree whose root stands for the dataset. A row's proof holds the
digests beside its path, so anyone with the root can check one row alone.

Leaves are cut into aligned blocks that a task can hash alone. Blocks then swap the roots
of ever larger subtrees: in each round, a block asks one block of every neighbouring
subtree for its root and hashes their common parent itself. All blocks of a subtree
hash the same parents, and in return each ends with the upper part of its own proofs,
without a second pass from the root down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.places import number_rows
from tidewater.session import materialize

PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the given values: each as its length in bytes, a colon and its text, a
    null as a dash, so that different rows never give the same input."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf leads to with a proof."""
    return F.aggregate(proof, digest, lambda below, beside: F.sha2(F.concat(beside["before"], below, beside["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def _climb(digests: list[str], fanout: int, height: int) -> tuple[list[list[str]], str]:
    """The runs of every level of a subtree, and its root; ``height`` levels at least."""
    levels = []
    while len(digests) > 1 or len(levels) < height:
        runs = [digests[i:i + fanout] for i in range(0, len(digests), fanout)]
        levels.append(runs)
        digests = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
    return levels, digests[0]


def _in_blocks(leaves: DataFrame, order: list[str], height: int, fanout: int) -> DataFrame:
    """One row per aligned block of leaves: ``tree, blocks`` (how many the tree has),
    ``block`` and ``leaves``. ``leaves`` has columns tree, digest and any others."""
    block = F.floor(F.col("place") / fanout ** height)
    blocks = F.floor((F.col("size") - 1) / fanout ** height) + 1
    placed = number_rows(leaves, order, F.col("tree"))
    leaf = F.struct("place", F.col("row.digest").alias("digest"), F.col("row.row").alias("row"))
    return materialize(placed.groupBy(F.col("group").alias("tree"), blocks.alias("blocks"), block.alias("block"))
                       .agg(F.collect_list(leaf).alias("leaves")), "blocks")


def _exchanged(blocks: DataFrame, height: int, fanout: int) -> DataFrame:
    """``tree, block, top, proof``: the root of every block's tree, and what the block
    needs to lead its own root there."""
    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = []
            for leaves, n in zip(batch.column("leaves"), batch.column("blocks").to_pylist()):
                places, digests = leaves.values.field("place").to_numpy(), leaves.values.field("digest")
                tops.append(_climb(digests.take(pa.array(np.argsort(places))).to_pylist(), fanout, height if n > 1 else 0)[1])
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("tree", "blocks", "block")], pa.array(tops, pa.string())],
                                             names=["tree", "blocks", "block", "top"])

    schema = T.StructType([*[blocks.schema[c] for c in ("tree", "blocks", "block")], T.StructField("top", T.StringType())])
    state = materialize(blocks.mapInArrow(hash_blocks, schema).withColumn("proof", F.array().cast(PROOF)), "subtrees")
    most, width = state.agg(F.max("blocks")).first()[0] or 0, 1
    while width < most:
        # a subtree now has ``width`` blocks, the last of a tree perhaps fewer
        first = F.expr(f"block div {width * fanout} * {fanout}")
        asking = state.where(F.col("blocks") > width).select(
            "tree", "blocks", "block", "proof",
            F.explode(F.sequence(first, F.least(first + fanout - 1, F.expr(f"(blocks - 1) div {width}")))).alias("subtree"))
        # any block of a subtree knows its root; the requests are spread over them
        asked = F.expr(f"subtree * {width} + (block % {width}) % least({width}, blocks - subtree * {width})")
        answers = state.select(F.col("tree").alias("their_tree"), F.col("block").alias("asked"), F.col("top").alias("answer"))
        heard = asking.withColumn("ask", asked).join(answers, F.col("tree").eqNullSafe(F.col("their_tree")) & (F.col("ask") == F.col("asked")))
        run = heard.groupBy("tree", "blocks", "block").agg(
            F.first("proof").alias("proof"), F.sort_array(F.collect_list(F.struct("subtree", "answer"))).alias("run"))
        mine = F.expr(f"block div {width}")

        def joined(keep) -> Column:
            return F.array_join(F.transform(F.filter("run", keep), lambda x: x["answer"]), "")

        beside = F.struct(joined(lambda x: x["subtree"] < mine).alias("before"), joined(lambda x: x["subtree"] > mine).alias("after"))
        grown = run.select("tree", "blocks", "block", F.sha2(joined(lambda x: F.lit(True)), 256).alias("top"),
                           F.concat("proof", F.array(beside)).alias("proof"))
        state = materialize(grown.unionByName(state.where(F.col("blocks") <= width)), "subtrees")
        width *= fanout
    return state


def _with_proofs(blocks: DataFrame, upper: DataFrame, height: int, fanout: int) -> DataFrame:
    """Every leaf's ``row`` with its whole ``proof`` and the columns of ``upper`` but for
    tree, block and proof, which lead from a block on."""
    given = [c for c in upper.columns if c not in ("tree", "block", "proof")]

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, n in enumerate(batch.column("blocks").to_pylist()):
                leaves, above = batch.column("leaves")[i].values, batch.column("proof")[i].values
                leaves = leaves.take(pa.array(np.argsort(leaves.field("place").to_numpy())))
                count = len(leaves)
                levels, _ = _climb(leaves.field("digest").to_pylist(), fanout, height if n > 1 else 0)
                before = ["".join(run[:j]) for runs in levels for run in runs for j in range(len(run))]
                after = ["".join(run[j + 1:]) for runs in levels for run in runs for j in range(len(run))]
                begins = np.cumsum([0, *[sum(map(len, runs)) for runs in levels]])
                steps = [begins[level] + np.arange(count) // fanout ** level for level in range(len(levels))]
                steps += [np.full(count, begins[-1] + j) for j in range(len(above))]
                at = pa.array(np.stack(steps, axis=1).ravel() if steps else np.empty(0, np.int64))
                parts = [pa.concat_arrays([pa.array(own, pa.string()), above.field(name).cast(pa.string())]).take(at)
                         for own, name in ((before, "before"), (after, "after"))]
                proofs = pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * len(steps)),
                                                  pa.StructArray.from_arrays(parts, names=["before", "after"]))
                same = [pa.array([batch.column(c)[i].as_py()] * count, pa.string()) for c in given]
                yield pa.RecordBatch.from_arrays([leaves.field("row"), proofs, *same], names=["row", "proof", *given])

    row = blocks.schema["leaves"].dataType.elementType["row"]
    schema = T.StructType([row, upper.schema["proof"], *[T.StructField(c, T.StringType()) for c in given]])
    led = upper.withColumnsRenamed({"tree": "upper_tree", "block": "upper_block"})
    on = F.col("tree").eqNullSafe(F.col("upper_tree")) & (F.col("block") == F.col("upper_block"))
    return blocks.join(led, on).select("blocks", "leaves", "proof", *given).mapInArrow(prove, schema)


def prove_rows(leaves: DataFrame, digest_col: str = "leaf", id_col: str = "doc_id", group_col: str = "lang",
               fanout: int = 2, block_levels: int = 12) -> DataFrame:
    """All columns of ``leaves``, ``subroot`` (of the row's group), ``root`` and ``proof``.

    ``digest_col`` holds a row's digest in hexadecimal, from ``row_digest`` for instance.
    Each ``fanout`` consecutive nodes become the digest of their digests, a last run of
    fewer too, until one is left. ``proof`` lists for every level the digests ``before``
    and ``after`` the path, joined; ``fold`` takes it back to the root.

    Groups are ordered by name, the one without a name first. Null ids come first in
    their group, and rows with equal ids are ordered by digest, so repeated rows are
    leaves of their own and the roots don't depend on the order of the table. A single
    leaf is its group's root, and a single group's root is that of the dataset. An empty
    table gives an empty result. Columns called subroot, root or proof are replaced.
    """
    height = max(1, int(block_levels / np.log2(fanout)))
    whole = F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row")
    nodes = leaves.select(F.col(group_col).alias("tree"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"), whole)
    # number_rows ranks the leaves from stored rows, so texts are hashed once
    blocks = _in_blocks(materialize(nodes, "leaves"), ["id", "digest"], height, fanout)
    groups = _exchanged(blocks, height, fanout)
    subroots = groups.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"),
                                                F.struct("tree").alias("row"))
    group_blocks = _in_blocks(subroots, ["name"], height, fanout)
    top = _exchanged(group_blocks, height, fanout).select("tree", "block", "proof", F.col("top").alias("root"))
    roots = materialize(_with_proofs(group_blocks, top, height, fanout), "roots").select(
        F.col("row.tree").alias("name"), F.col("proof").alias("last"), "root")
    upper = groups.join(roots, F.col("tree").eqNullSafe(F.col("name"))).select(
        "tree", "block", F.concat("proof", "last").alias("proof"), F.col("top").alias("subroot"), "root")
    proved = _with_proofs(blocks, materialize(upper, "upper-proofs"), height, fanout)
    kept = [F.col("row")[c].alias(c) for c in leaves.columns if c not in ("subroot", "root", "proof")]
    return proved.select(*kept, "subroot", "root", "proof")
