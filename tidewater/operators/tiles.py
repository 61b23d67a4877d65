"""Blocked sparse products: sums over shared keys for every pair of rows.

Many jobs need, for every pair (l, r) of a left and a right row, sums over the
keys both rows hold: co-rated items of two users, shared terms of a query and
a document, neighbours of a user who rated an item. Joining on the key and
grouping by the pair would send each key's whole posting list to one task and
emit all of its pairs there, so one very common key would stall the job.

Instead the rows are hashed into blocks and the keys into key blocks, giving a
grid of tiles. Each left entry goes to the tiles of its (row block, key block)
across all right row blocks, and each right entry likewise, so a tile holds
whole rows of both sides for a slice of the keys. Inside a tile the sums are
dense matrix products in numpy; tiles of different key blocks are summed by a
final partial-then-final aggregate. Tile sizes follow measured row and entry
counts, so no tile grows with the data and no key is special. On large sparse
tables, keys that few rows hold are joined instead (``sparse_pairs``).

Where a tile holds all keys of its rows, its sums are final, and a caller's ``keep``
drops pairs there that it would drop later anyway, before they leave the task.

Every left and right table has columns ``row``, ``key`` and the value columns
the products name; ``(row, key)`` must be unique on each side.

When both sides are one table (user-to-user, document-to-document), the
symmetric grid keeps only tiles (i, j) with i <= j and computes both
orientations inside each tile, so every entry is shuffled to B tiles instead
of 2B.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.sparse_pairs import WORTHWHILE_STEPS, joined_sums, split_keys
from tidewater.session import materialize

ROWS_PER_BLOCK = 1024
ENTRIES_PER_TILE = 2_000_000
KEY_CHUNK = 2048
#: A matrix product does this many times as much per second as sums over chosen pairs.
PRODUCT_SPEED = 20
PAIR_CHUNK = 2048

#: Tells which pairs of a frame with the output columns may still be wanted.
Keep = Callable[[pd.DataFrame], np.ndarray]
#: Tasks drop unwanted pairs by the formulas that decide in the end; what lies this close to
#: a limit stays for the exact test that follows.
SLACK = 1e-9


def best_of_rows(n: int, similarity: Callable[[pd.DataFrame], np.ndarray]) -> Keep:
    """Pairs that may be among the ``n`` most similar of their left row, which never includes itself."""
    slack = SLACK

    def keep(p: pd.DataFrame) -> np.ndarray:
        row = p["row_l"].to_numpy()
        alike = np.where(row == p["row_r"].to_numpy(), -1.0, similarity(p))
        order = np.lexsort((-alike, row))
        _, first, size = np.unique(row[order], return_index=True, return_counts=True)
        last = alike[order][first + np.minimum(size, n) - 1]
        wanted = np.empty(len(row), dtype=bool)
        wanted[order] = alike[order] >= np.repeat(last, size) - slack
        return wanted

    return keep


@dataclass(frozen=True)
class Product:
    """``name = Σ_key left[left_col] * right[right_col]``; None stands for 1."""
    name: str
    left_col: str | None
    right_col: str | None


def _block(col: Column, n: int, seed: str) -> Column:
    if n == 1:
        return F.lit(0)
    return F.pmod(F.xxhash64(F.lit(seed), col), F.lit(n)).cast("int")


def _fanout(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _sizes(df: DataFrame) -> tuple[int, int]:
    row = df.agg(F.count(F.lit(1)).alias("e"), F.count_distinct("row").alias("r")).first()
    return int(row["e"] or 0), int(row["r"] or 0)


def _both_sizes(left: DataFrame, right: DataFrame) -> tuple[int, int, int, int]:
    """Entries and rows of the left side, then of the right one, counted in one job."""
    both = (left.select(F.lit(0).alias("side"), F.col("row").cast("string").alias("row"))
            .unionByName(right.select(F.lit(1).alias("side"), F.col("row").cast("string").alias("row"))))
    sizes = {r["side"]: (int(r["e"]), int(r["r"])) for r in both.groupBy("side").agg(
        F.count(F.lit(1)).alias("e"), F.count_distinct("row").alias("r")).collect()}
    return sizes.get(0, (0, 0)) + sizes.get(1, (0, 0))


def plan_grid(left_entries: int, left_rows: int, right_entries: int, right_rows: int,
              rows_per_block: int = ROWS_PER_BLOCK, entries_per_tile: int = ENTRIES_PER_TILE) -> tuple[int, int, int]:
    """(left row blocks, right row blocks, key blocks) for tables of these sizes."""
    bi = max(1, math.ceil(left_rows / rows_per_block))
    bj = max(1, math.ceil(right_rows / rows_per_block))
    bk = max(1, math.ceil(max(left_entries / bi, right_entries / bj) / entries_per_tile))
    return bi, bj, bk


def _add_up(sums: DataFrame, products: list[Product], left_attrs, right_attrs) -> DataFrame:
    """One row per pair from partial sums over different keys."""
    totals = [F.sum(c).alias(c) for c in ["n_shared"] + [p.name for p in products]]
    attrs = [F.first(c).alias(c) for c in [f"l_{a}" for a in left_attrs] + [f"r_{a}" for a in right_attrs]]
    return sums.groupBy("row_l", "row_r").agg(*totals, *attrs)


def _keys_in(entries: DataFrame, keys: DataFrame | None, present: bool) -> DataFrame:
    return entries if keys is None else entries.join(keys, "key", "left_semi" if present else "left_anti")


def _kernel(products: list[Product], left_attrs: list[str], right_attrs: list[str],
            out_cols: list[str], chunk: int):
    """The per-tile function. It closes over plain tuples, numpy and pandas only,
    so Python workers can run it without importing this package."""
    specs = [(p.name, p.left_col, p.right_col) for p in products]
    lcols = sorted({lc for _, lc, _ in specs if lc})
    rcols = sorted({rc for _, _, rc in specs if rc})

    def dense(n_rows: int, width: int, rows, keys, values) -> np.ndarray:
        m = np.zeros((n_rows, width))
        m[rows, keys] = values
        return m

    speed, pair_chunk = PRODUCT_SPEED, PAIR_CHUNK

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({c: [] for c in out_cols})
        wanted = None
        if "_asked" in left:
            wanted, left = left[left["_asked"]], left[~left["_asked"]]
        if left.empty or right.empty:
            return empty
        common = pd.Index(pd.unique(left["key"])).intersection(pd.Index(pd.unique(right["key"])))
        if len(common) == 0:
            return empty
        lrows, li = np.unique(left["row"].to_numpy(), return_inverse=True)
        rrows, ri = np.unique(right["row"].to_numpy(), return_inverse=True)
        lk = common.get_indexer(left["key"])
        rk = common.get_indexer(right["key"])
        nl, nr = len(lrows), len(rrows)
        few = False
        if wanted is not None:
            i, j = pd.Index(lrows).get_indexer(wanted["row"]), pd.Index(rrows).get_indexer(wanted["_want"])
            i, j = i[(i >= 0) & (j >= 0)], j[(i >= 0) & (j >= 0)]
            few = speed * len(i) < nl * nr

        def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            """Sums over the columns of both for all pairs of rows, or for few wanted ones."""
            if not few:
                return a @ b.T
            parts = [slice(p, p + pair_chunk) for p in range(0, len(i), pair_chunk)]
            return np.concatenate([np.empty(0), *[np.einsum("pk,pk->p", a[i[p]], b[j[p]]) for p in parts]])

        shape = len(i) if few else (nl, nr)
        acc = {name: np.zeros(shape) for name, _, _ in specs}
        co = np.zeros(shape)
        for start in range(0, len(common), chunk):
            stop = min(len(common), start + chunk)
            width = stop - start
            lm = (lk >= start) & (lk < stop)
            rm = (rk >= start) & (rk < stop)
            if not lm.any() or not rm.any():
                continue
            l_ind = dense(nl, width, li[lm], lk[lm] - start, 1.0)
            r_ind = dense(nr, width, ri[rm], rk[rm] - start, 1.0)
            lv = {c: dense(nl, width, li[lm], lk[lm] - start, left[c].to_numpy(dtype=float)[lm]) for c in lcols}
            rv = {c: dense(nr, width, ri[rm], rk[rm] - start, right[c].to_numpy(dtype=float)[rm]) for c in rcols}
            co += times(l_ind, r_ind)
            for name, lc, rc in specs:
                a = l_ind if lc is None else lv[lc]
                b = r_ind if rc is None else rv[rc]
                acc[name] += times(a, b)
        if wanted is None:
            i, j = np.nonzero(co > 0)
        if not few:
            co, acc = co[i, j], {name: sums[i, j] for name, sums in acc.items()}
        found = co > 0
        i, j = i[found], j[found]
        out = {"row_l": lrows[i], "row_r": rrows[j], "n_shared": co[found]}
        for name, _, _ in specs:
            out[name] = acc[name][found]
        for a in left_attrs:
            out[f"l_{a}"] = left.groupby("row")[a].first().reindex(lrows).to_numpy()[i]
        for a in right_attrs:
            out[f"r_{a}"] = right.groupby("row")[a].first().reindex(rrows).to_numpy()[j]
        return pd.DataFrame(out)[out_cols]

    return run


def _keeping(sums_of: Callable[..., pd.DataFrame], keep: Keep) -> Callable[..., pd.DataFrame]:
    """``sums_of`` without the pairs that ``keep`` rejects. One and two tables need their own
    signatures: Spark takes a further argument for the group's key."""
    def of_one(only: pd.DataFrame) -> pd.DataFrame:
        sums = sums_of(only)
        return sums[keep(sums)]

    def of_two(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        sums = sums_of(left, right)
        return sums[keep(sums)]

    return of_two if sums_of.__code__.co_argcount == 2 else of_one


def pair_products(left: DataFrame, right: DataFrame, products: list[Product],
                  left_attrs: tuple[str, ...] = (), right_attrs: tuple[str, ...] = (),
                  grid: tuple[int, int, int] | None = None,
                  rows_per_block: int = ROWS_PER_BLOCK, entries_per_tile: int = ENTRIES_PER_TILE,
                  key_chunk: int = KEY_CHUNK, pairs: DataFrame | None = None, keep: Keep | None = None) -> DataFrame:
    """``(row_l, row_r, n_shared, <products>, l_<attr>…, r_<attr>…)`` for every pair
    of rows sharing at least one key, or for those of them that are among ``pairs``,
    a table of different ``(row_l, row_r)``.

    ``n_shared`` counts shared keys; each product sums over them. Row
    attributes are per-row constants carried to the output. Pairs that ``keep`` rejects
    may be missing or not. A given ``grid`` sends every key to the tiles.
    """
    if grid is None:
        le, lr, re_, rr = _both_sizes(left, right)
        split = split_keys(left, right, lr, rr) if max(le, re_) * lr * rr >= WORTHWHILE_STEPS else None
        grid = plan_grid(le, lr, re_, rr, rows_per_block, entries_per_tile)
        if split is not None:
            # one copy of the common keys serves four joins; without any, all entries are joined
            common = materialize(split.common, "common-keys") if split.left_entries else None
            sums = joined_sums(_keys_in(left, common, False), _keys_in(right, common, False), products, left_attrs, right_attrs)
            if pairs is not None:
                sums = sums.join(pairs, ["row_l", "row_r"], "left_semi")
            if common is None:
                return sums
            grid = plan_grid(split.left_entries, lr, split.right_entries, rr, rows_per_block, entries_per_tile)
            tiled = pair_products(_keys_in(left, common, True), _keys_in(right, common, True), products,
                                  left_attrs, right_attrs, grid, key_chunk=key_chunk, pairs=pairs)
            return _add_up(sums.unionByName(tiled), products, left_attrs, right_attrs)
    bi, bj, bk = grid
    row_type = left.schema["row"].dataType
    rrow_type = right.schema["row"].dataType
    fields = [T.StructField("row_l", row_type), T.StructField("row_r", rrow_type),
              T.StructField("n_shared", T.DoubleType())]
    fields += [T.StructField(p.name, T.DoubleType()) for p in products]
    fields += [T.StructField(f"l_{a}", left.schema[a].dataType) for a in left_attrs]
    fields += [T.StructField(f"r_{a}", right.schema[a].dataType) for a in right_attrs]
    schema = T.StructType(fields)
    lcols = ["row", "key"] + sorted({p.left_col for p in products if p.left_col} | set(left_attrs))
    rcols = ["row", "key"] + sorted({p.right_col for p in products if p.right_col} | set(right_attrs))

    # Fresh aliases give each side its own attributes even when both sides
    # come from one DataFrame, which keeps column pruning of the cogroup sound.
    lt = left.select(*[F.col(c).alias(c) for c in lcols],
                     _block(F.col("row"), bi, "l").alias("_i"), _fanout(bj).alias("_j"),
                     _block(F.col("key"), bk, "k").alias("_k"))
    rt = right.select(*[F.col(c).alias(c) for c in rcols],
                      _fanout(bi).alias("_i"), _block(F.col("row"), bj, "r").alias("_j"),
                      _block(F.col("key"), bk, "k").alias("_k"))
    if pairs is not None:
        # each wanted pair goes to the tiles of its two blocks, among the left entries
        empty = [F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols if c not in ("row", "key")]
        asked = pairs.select(F.col("row_l").cast(row_type).alias("row"), F.lit(0).cast(left.schema["key"].dataType).alias("key"), *empty,
                             _block(F.col("row_l").cast(row_type), bi, "l").alias("_i"), _block(F.col("row_r").cast(rrow_type), bj, "r").alias("_j"),
                             _fanout(bk).alias("_k"), F.col("row_r").cast(rrow_type).alias("_want"), F.lit(True).alias("_asked"))
        lt = lt.withColumn("_want", F.lit(0).cast(rrow_type)).withColumn("_asked", F.lit(False)).unionByName(asked)
    kernel = _kernel(products, list(left_attrs), list(right_attrs), schema.names, key_chunk)
    if keep is not None and bk == 1:
        kernel = _keeping(kernel, keep)
    out = (lt.groupBy("_i", "_j", "_k").cogroup(rt.groupBy("_i", "_j", "_k"))
           .applyInPandas(kernel, schema))
    if bk == 1:
        return out
    return _add_up(out, products, left_attrs, right_attrs)


def self_pair_products(entries: DataFrame, products: list[Product], attrs: tuple[str, ...] = (),
                       grid: tuple[int, int] | None = None, rows_per_block: int = ROWS_PER_BLOCK,
                       entries_per_tile: int = ENTRIES_PER_TILE, key_chunk: int = KEY_CHUNK,
                       mirror: dict[str, str] | None = None, keep: Keep | None = None) -> DataFrame:
    """``pair_products(entries, entries, …)`` on the symmetric grid.

    Output columns are those of ``pair_products``; each ordered pair of
    distinct rows appears once, and a row's pair with itself once.
    ``grid`` is (row blocks, key blocks).

    ``mirror`` maps every product to the product that gives its value for the
    reversed pair (``sx`` to ``sy`` for sums of the left values, a symmetric
    product to itself). With it, an off-diagonal tile computes one orientation
    and derives the other, halving the matrix work.
    """
    if grid is None:
        n_entries, n_rows = _sizes(entries)
        split = split_keys(entries, None, n_rows, n_rows) if n_entries * n_rows * n_rows >= WORTHWHILE_STEPS else None
        if split is not None:
            common = materialize(split.common, "common-keys") if split.left_entries else None
            rare = _keys_in(entries, common, False)
            sums = joined_sums(rare, rare, products, attrs, attrs)
            if common is None:
                return sums
            b, _, k = plan_grid(split.left_entries, n_rows, 0, n_rows, rows_per_block, entries_per_tile)
            tiled = self_pair_products(_keys_in(entries, common, True), products, attrs, (b, k), key_chunk=key_chunk, mirror=mirror)
            return _add_up(sums.unionByName(tiled), products, attrs, attrs)
        b, _, k = plan_grid(n_entries, n_rows, 0, n_rows, rows_per_block, entries_per_tile)
    else:
        b, k = grid
    row_type = entries.schema["row"].dataType
    fields = [T.StructField("row_l", row_type), T.StructField("row_r", row_type),
              T.StructField("n_shared", T.DoubleType())]
    fields += [T.StructField(p.name, T.DoubleType()) for p in products]
    fields += [T.StructField(f"l_{a}", entries.schema[a].dataType) for a in attrs]
    fields += [T.StructField(f"r_{a}", entries.schema[a].dataType) for a in attrs]
    schema = T.StructType(fields)
    cols = ["row", "key"] + sorted({p.left_col for p in products if p.left_col}
                                   | {p.right_col for p in products if p.right_col} | set(attrs))
    kernel = _kernel(products, list(attrs), list(attrs), schema.names, key_chunk)

    swap = None
    if mirror is not None:
        swap = {"row_l": "row_r", "row_r": "row_l", "n_shared": "n_shared"}
        swap.update(mirror)
        swap.update({f"l_{a}": f"r_{a}" for a in attrs})
        swap.update({f"r_{a}": f"l_{a}" for a in attrs})

    def tile(pdf: pd.DataFrame) -> pd.DataFrame:
        i, j = int(pdf["_i"].iloc[0]), int(pdf["_j"].iloc[0])
        first = pdf[pdf["_b"] == i]
        if i == j:
            return kernel(first, first)
        second = pdf[pdf["_b"] == j]
        forward = kernel(first, second)
        if swap is None:
            backward = kernel(second, first)
        else:
            backward = forward.rename(columns=swap)[schema.names]
        return pd.concat([forward, backward], ignore_index=True)

    block = _block(F.col("row"), b, "s")
    spread = (entries.select(*[F.col(c).alias(c) for c in cols], block.alias("_b"), _fanout(b).alias("_o"),
                             _block(F.col("key"), k, "k").alias("_k"))
              .withColumn("_i", F.least("_b", "_o")).withColumn("_j", F.greatest("_b", "_o")))
    out = spread.groupBy("_i", "_j", "_k").applyInPandas(_keeping(tile, keep) if keep is not None and k == 1 else tile, schema)
    if k == 1:
        return out
    return _add_up(out, products, attrs, attrs)
