"""Group documents whose word shingles overlap, without comparing all pairs.

Sets with a Jaccard similarity of t share a token among the first ``(1 - t) n + 1`` of
any common order, so only documents that meet on such a token can be linked. Tokens that
very many documents have come last in the order, which keeps those meetings small.

Where documents meet, each is first compared with the most typical one there. That ties
up large groups of near copies with one comparison per document. The documents of different
groups that still meet on a token are points in a count-vector R-tree, whose bound on
their overlap discards nearly all pairs. Of the others, each document's best partners are
compared by their full sets first, and once that has joined groups, all that are left.

Nodes are different sets, named by a hash; documents with equal sets are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.bitmap import Bitmap
from tidewater.llm.components import connected_components
from tidewater.llm.count_tree import GROUPS, fine_counts, folded, may_reach, near_pairs, shared_at_most
from tidewater.llm.rows import join_findings, packed, row_key, unpacked
from tidewater.llm.scratch import Scratch
from tidewater.llm.words import WHITE_SPACE, Words, blocks, mix
from tidewater.session import materialize

#: A token is common when so many documents have it; only those that a task sees in a
#: few of its documents are counted.
COMMON, COMMON_IN_TASK, TASK_TOKENS = 16, 2, 4_000_000
#: Beyond the tokens of which similar sets share one, this many hundredths of a set are
#: looked at too; similar sets share as many more, which chance meetings don't.
EXTRA = 10
#: So many of its tokens are enough to find the typical document next to one.
GUIDES = 8
#: Larger meetings are cut into blocks of about so many documents.
MEETING = 1024


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingle hashes of each text, ascending, and the bounds between texts.
    A text of fewer words is one shingle."""
    words = Words(texts, WHITE_SPACE, lower=True)
    hashes, starts = words.sequences(shingle)
    short = np.flatnonzero((words.counts > 0) & (words.counts < shingle))
    hashes = np.concatenate([hashes, words.span_hash(words.first[short], words.counts[short])])
    text = np.concatenate([words.text_of()[starts], short])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _common_tokens(docs: DataFrame, shingle: int) -> Bitmap:
    """Tokens of very many documents. A miss costs time later, never a link."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            tokens, n = np.unique(np.concatenate(held or [np.empty(0, np.uint64)]), return_counts=True)
            held.clear()
            often = n >= COMMON_IN_TASK
            return pa.RecordBatch.from_arrays([pa.array(tokens[often].view(np.int64)), pa.array(n[often])], names=["hash", "n"])

        for part in blocks(batches):
            held.append(shingle_sets(part.column("text"), shingle)[0])
            if sum(map(len, held)) >= TASK_TOKENS:
                yield flush()
        yield flush()

    counts = docs.select("text").mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    return Bitmap.of(counts.where(F.col("n") >= COMMON))


def _ordered(texts: pa.Array, shingle: int, common: Bitmap) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes and bounds; the hashes in the common order, their texts and places there."""
    hashes, bounds = shingle_sets(texts, shingle)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((hashes, common.has(hashes), text))
    return hashes, bounds, hashes[order], text, np.arange(len(hashes)) - bounds[text]


def _documents(docs: DataFrame, shingle: int, percent: int, scratch: Scratch) -> DataFrame:
    """Node and size of every document. Those that may be similar to another also have the
    tokens on which they meet others, in order, and their whole set. Two similar sets have
    one of their first ``n_first`` tokens in common."""
    common = _common_tokens(docs, shingle)

    def free(sizes: np.ndarray) -> np.ndarray:
        """How many of its tokens a similar set may lack."""
        return sizes - -(-percent * sizes // 100)

    def first_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            _, bounds, tokens, text, place = _ordered(part.column("text"), shingle, common)
            sizes = np.diff(bounds)
            first = place <= (free(sizes) + EXTRA * sizes // 100)[text]
            yield pa.RecordBatch.from_arrays([pa.array(tokens[first].view(np.int64))], names=["hash"])

    shared = docs.select("text").mapInArrow(first_tokens, "hash bigint").groupBy("hash").count().where("count > 1")
    meets = Bitmap.of(scratch.store(shared.select("hash")), bits=1 << 26)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            hashes, bounds, tokens, text, place = _ordered(part.column("text"), shingle, common)
            sizes = np.diff(bounds).astype(np.int64)
            upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
            node = mix(upto[bounds[1:]] - upto[bounds[:-1]] + sizes.astype(np.uint64))
            met = meets.has(tokens)
            first = place <= (free(sizes) + EXTRA * sizes // 100)[text]
            n_met = np.bincount(text[met & first], minlength=part.num_rows)
            # a similar set has percent / 100 of this one's size at least, and so of its extra tokens
            least = 1 + EXTRA * (percent * sizes // 100) // 100
            candidate = (sizes > 0) & (n_met >= least)
            typical = n_met / np.maximum(np.bincount(text[first], minlength=part.num_rows), 1)
            use = met & first & candidate[text]
            n_first = np.bincount(text[use & (place <= free(sizes)[text])], minlength=part.num_rows)
            lists = np.searchsorted(text[use], np.arange(part.num_rows + 1)).astype(np.int32)
            sets = np.concatenate([[0], np.cumsum(np.where(candidate, sizes, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "text_hash": part.column("text_hash"), "n": pa.array(sizes),
                "node": pa.array(node.view(np.int64)), "least": pa.array(least), "typical": pa.array(typical),
                "n_first": pa.array(n_first),
                "tokens": pa.ListArray.from_arrays(lists, pa.array(tokens[use].view(np.int64))),
                "shingles": pa.ListArray.from_arrays(sets, pa.array(hashes[candidate[text]].view(np.int64)))})

    id_type = docs.schema["id"].dataType.simpleString()
    return scratch.store(docs.mapInArrow(describe, f"id {id_type}, text_hash bigint, n bigint, node bigint, least bigint, typical double, n_first bigint, "
                                       "tokens array<bigint>, shingles array<bigint>"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose full sets are similar enough."""
    pairs = scratch.store(pairs)
    wanted = Bitmap.of(pairs.select(F.explode(F.array("a", "b")).alias("node")), "node")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted.has(batch.column("node").to_numpy().view(np.uint64))))

    sets = sets.mapInArrow(pick, "node bigint, shingles array<bigint>")
    left = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
    both = left.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return scratch.store(both.where(100 * shared >= percent * union).select("a", "b"))


def stored_counts(sets: pa.ListArray) -> pa.Array:
    """The group counts of each set as bytes: their width, then the counts."""
    tokens, bounds = sets.values.to_numpy(), sets.offsets.to_numpy()
    counts = [fine_counts(tokens[a:b]) for a, b in zip(bounds, bounds[1:])]
    widths = [1 if c.max() < 256 else 4 for c in counts]
    return pa.array([bytes([w]) + c.astype(f"u{w}").tobytes() for w, c in zip(widths, counts)], pa.binary())


def read_points(stored: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The group counts of each value of ``stored_counts``."""
    return [np.frombuffer(value, dtype=f"u{value[0]}", offset=1) for value in stored.to_pylist()]


def read_counts(stored: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row for each value of ``stored_counts``, in the groups of the tree."""
    return np.stack([folded(point, GROUPS) for point in read_points(stored)]).astype(np.int32)


def _best_partners(key: np.ndarray, group: np.ndarray, a: np.ndarray, b: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Which pairs hold someone's closest partner in a meeting, or the closest one in
    the largest group that the partners there belong to."""
    one, other, pair = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(np.arange(len(a)), 2)
    _, at, members = np.unique(np.stack([key, group]), axis=1, return_inverse=True, return_counts=True)
    members = members[at.ravel()]
    kept = []
    for rank in ((-share[pair],), (-share[pair], group[other], -members[other])):
        order = np.lexsort((*rank, one))
        kept.append(pair[order[np.flatnonzero(np.diff(one[order], prepend=-1))]])
    return np.unique(np.concatenate(kept))


def _open_pairs(meetings: DataFrame, percent: int, best: bool) -> DataFrame:
    """Pairs of nodes from different groups that meet on a token and may be similar; only
    the ``best`` ones of every node, or all."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(table: pa.Table) -> pa.RecordBatch:
            key, node, group = (table[c].to_numpy() for c in ("key", "node", "component"))
            counts = read_counts(table["counts"])
            sizes = counts.sum(axis=1)
            begins = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
            lengths = np.diff(begins, append=len(key))
            small = np.repeat(lengths <= 32, lengths)
            left, right = [], []
            for step in range(1, min(32, len(key))):
                a = np.flatnonzero(small[:-step] & (key[:-step] == key[step:]))
                a = a[may_reach(np.minimum(sizes[a], sizes[a + step]), sizes[a], sizes[a + step], percent)]
                a = a[may_reach(np.minimum(counts[a], counts[a + step]).sum(axis=1), sizes[a], sizes[a + step], percent)]
                left.append(a)
                right.append(a + step)
            for begin, length in zip(begins[lengths > 32], lengths[lengths > 32]):
                a, b = near_pairs(counts[begin:begin + length], percent)
                left.append(a + begin)
                right.append(b + begin)
            a, b = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (left, right))
            a, b = a[group[a] != group[b]], b[group[a] != group[b]]
            shared = shared_at_most(read_points(table["counts"]), a, b)
            close = may_reach(shared, sizes[a], sizes[b], percent)
            a, b, shared = a[close], b[close], shared[close]
            if best:
                chosen = _best_partners(key, group, a, b, shared / (sizes[a] + sizes[b]))
                a, b = a[chosen], b[chosen]
            found = np.unique(np.stack([np.minimum(node[a], node[b]), np.maximum(node[a], node[b])]), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # all but the last key of the batch are complete
            key = batch.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut or (held and held[-1].column("key")[-1].as_py() != key[0]):
                yield pairs(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield pairs(pa.Table.from_batches(held))

    return meetings.repartition("key").sortWithinPartitions("key").mapInArrow(search, "a bigint, b bigint").distinct()


def _links_between(groups: DataFrame, met: DataFrame, points: DataFrame, sets: DataFrame, percent: int, best: bool, scratch: Scratch) -> DataFrame:
    """Links between the nodes of different ``groups``, found on the tokens where these meet."""
    nodes = met.select("node", "least", "n_first", "tokens").dropDuplicates(["node"]).join(groups, "node", "left")
    grouped = nodes.select(F.posexplode("tokens").alias("place", "token"), "node", "least", "n_first", "component")
    grouped = scratch.store(grouped.select("token", "node", "least", F.coalesce("component", "node").alias("component"),
                                           F.expr("place < n_first").alias("is_first")))
    is_open = F.min("component") != F.max("component")
    first_open = scratch.store(grouped.groupBy("token").agg(is_open.alias("open")).where("open").select("token"))
    # a document similar to one of another group meets other groups on ``least`` tokens or more
    outgoing = scratch.store(grouped.join(first_open, "token").groupBy("node").agg(
        F.count(F.lit(1)).alias("n"), F.first("least").alias("least")).where("n >= least").select("node"))
    grouped = scratch.store(grouped.where("is_first").join(outgoing, "node").select("token", "node", "component"))
    # tokens of the same documents tell the same
    open_tokens = scratch.store(
        grouped.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("node").alias("who"), is_open.alias("open"))
        .where("open").groupBy("n", "who").agg(F.min("token").alias("token"))
        .select("token", F.ceil(F.col("n") / MEETING).cast("int").alias("cuts")))
    block, other = F.pmod("node", "cuts"), F.col("other")
    meetings = (grouped.join(open_tokens, "token").join(points, "node")
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
                .select(F.xxhash64("token", F.least(block, other), F.greatest(block, other)).alias("key"), "node", "component", "counts"))
    return _linked(_open_pairs(meetings, percent, best), sets, percent, scratch)


def similar_groups(docs: DataFrame, percent: int = 75, shingle: int = 5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id, text_hash, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked when their sets of ``shingle`` consecutive words, A-Z in
    lower case, have a Jaccard similarity of at least ``percent`` hundredths.
    ``component_id`` is the smallest id that links lead to, its own included.

    A text of fewer words is one shingle. Null texts and texts without words have no
    shingles and are linked with nothing. Repeated rows are in one component. A null id
    names a component only if all its ids are null.
    """
    rows = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"))
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    found = _documents(rows, shingle, percent, scratch)
    met = found.where(F.size("tokens") > 0)
    sets = scratch.store(met.select("node", "shingles").dropDuplicates(["node"]))

    # guides lead most documents straight to the text that they are copies of
    guides = scratch.store(met.select("node", "typical", F.explode(F.slice("tokens", 1, GUIDES)).alias("token")).distinct())
    rank = F.floor(F.col("typical") * 1000) * F.lit(1 << 50) + F.shiftrightunsigned("node", 14)
    most_typical = scratch.store(guides.groupBy("token").agg(F.max_by("node", rank).alias("hub"), F.count(F.lit(1)).alias("n"))
                               .where("n > 1").select("token", "hub"))
    hubs = guides.join(most_typical, "token").where("node <> hub").groupBy("node", "hub").count()
    pairs = hubs.groupBy("node").agg(F.max_by("hub", "count").alias("b")).select(F.col("node").alias("a"), "b")
    links = _linked(pairs, sets, percent, scratch)
    groups = connected_components(links)

    def count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("node"), stored_counts(batch.column("shingles"))], names=["node", "counts"])

    points = sets.mapInArrow(count_groups, "node bigint, counts binary")
    # the best partners join most of what belongs together, so few pairs are left to the full search
    for best in (True, False):
        links = links.unionAll(_links_between(groups, met, points, sets, percent, best, scratch))
        groups = connected_components(links)

    members = found.select("id", "text_hash", "n", "node").join(groups, "node", "left").select(
        "id", "text_hash", "n", F.when(F.col("n") > 0, F.coalesce("component", "node")).alias("component"))
    members = materialize(members, "members")
    smallest = materialize(members.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id")), "components")
    scratch.clear()
    return members.join(smallest, "component", "left").select(
        "id", "text_hash", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """The rows of ``docs`` with the smallest id of each group, columns unchanged. Rows
    without words are all kept, and so are rows that repeat a kept id and text."""
    found = similar_groups(docs, id_col=id_col, text_col=text_col, **options)
    other = found.where(~F.col("id").eqNullSafe(F.col("component_id"))).select("id", "text_hash").distinct()
    return unpacked(join_findings(packed(docs, id_col, text_col), other, "left_anti"), docs.columns)
