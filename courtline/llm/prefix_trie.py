"""The trie of all prefixes that conversations share, from their sorted order.

A conversation is the sequence of its turns' 128-bit hashes. Conversations in sorted
order have equal prefixes side by side, so each distinct prefix (a node) is an interval
of them. Every conversation proposes all its own prefixes, and each of them finds the
two ends of its interval by itself: a binary search over the least number of turns that
neighbours share, which a sparse table gives for any range at once. No stack is walked,
and proposals with the same interval are kept once.

The order is cut into ranges of similar size, one for each task, wherever a range ends:
a million equal conversations may lie in many ranges. Sums over an interval are sums over
its parts, so only the few nodes that cross from one range to the next are added up again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.ranking import pinned

#: Conversations in one range, that is in one task.
RANGE_CONVERSATIONS = 200_000

_PART = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, shared_chars long, chars_before long, "
         "open boolean, parent_open boolean")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, chars) of every conversation: two hashes for each turn's role and
    text, and each text's length in code points, both by turn (null first; rows with
    equal turns by their hashes). ``conversations`` names more of them that may have no turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.struct("turn", F.xxhash64(F.lit(1), role, text).alias("one"),
                            F.xxhash64(F.lit(2), role, text).alias("two"),
                            F.length(text).alias("chars")).alias("turn"))
    if conversations is not None:
        hashed = hashed.unionByName(conversations.where(F.col("conv_id").isNotNull())
                                    .select("conv_id"), allowMissingColumns=True)
    # collect_list leaves the null of a conversation without turns out
    ordered = hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select(
        "conv_id", F.flatten(F.transform("turns", lambda t: F.array(t["one"], t["two"]))).alias("path"),
        F.transform("turns", lambda t: t["chars"]).alias("chars"))


def _shared_turns(one: str, two: str):
    """Turns that two paths have in common at their start."""
    differs = F.array_position(F.zip_with(one, two, lambda a, b: a.eqNullSafe(b)), F.lit(False))
    return F.when(differs == 0, F.size(one) / 2).otherwise(F.floor((differs - 1) / 2)).cast("int")


def sorted_ranges(paths: DataFrame, range_conversations: int = RANGE_CONVERSATIONS) -> DataFrame:
    """``paths`` in sorted order, one range in each partition, with the number of turns
    that the range's first conversation shares with the one before it (``before``) and its
    last with the one after it (``after``); -1 at both ends of the table."""
    paths = pinned(paths)
    ranges = paths.count() // range_conversations + 1
    ranged = pinned(paths.repartitionByRange(ranges, "path", "conv_id")
                    .sortWithinPartitions("path", "conv_id")
                    .withColumn("range", F.spark_partition_id()))
    order = Window.orderBy("range")
    # one row for each range
    ends = ranged.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "range", "first", "last", F.lag("last").over(order).alias("earlier"),
        F.lead("first").over(order).alias("later"))
    bounds = ends.select("range", F.coalesce(_shared_turns("earlier", "first"), F.lit(-1)).alias("before"),
                         F.coalesce(_shared_turns("last", "later"), F.lit(-1)).alias("after"))
    return ranged.join(F.broadcast(bounds), "range")


class SparseTable:
    """Least value of any range of an array, from the least of all 1, 2, 4, ... in a row."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << (len(self.levels) - 1):
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Least of values[start:end], for many ranges that hold one value at least."""
        level = np.frexp((end - start).astype(float))[1] - 1
        found = np.empty(len(start), self.levels[0].dtype)
        for i in np.unique(level):
            rows = level == i
            table = self.levels[i]
            found[rows] = np.minimum(table[start[rows]], table[end[rows] - (1 << i)])
        return found

    def extents(self, place: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last suffix around ``place`` between which all neighbours share
        ``depth`` or more, where values[i] is what i - 1 and i share: two binary searches."""
        first, last = place.copy(), place.copy()
        for i in range(len(self.levels) - 1, -1, -1):
            table, step = self.levels[i], 1 << i
            start = first - step + 1
            fits = (start >= 1) & (table[np.clip(start, 0, len(table) - 1)] >= depth)
            first = np.where(fits, first - step, first)
            fits = (last + step < len(self.levels[0])) & (
                table[np.clip(last + 1, 0, len(table) - 1)] >= depth)
            last = np.where(fits, last + step, last)
        return first, last


def _node_key(path: np.ndarray) -> bytes:
    return hashlib.blake2b(path.tobytes(), digest_size=16).digest()


def range_nodes(conv_ids: np.ndarray, paths: list[np.ndarray], chars: list[np.ndarray],
                before: int, after: int) -> dict[str, np.ndarray | list]:
    """Columns of the nodes, or parts of nodes, that lie in one sorted range."""
    count = len(conv_ids)
    turns = np.array([len(c) for c in chars])
    hashes = np.concatenate([*paths, np.empty(0, np.int64)]).reshape(-1, 2)
    offsets = np.append(0, np.cumsum(turns))

    # turns shared with the conversation before: up to the first pair that differs
    common = np.minimum(turns[1:], turns[:-1])
    row = np.repeat(np.arange(count - 1), common)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(common) - common, common)
    differs = (hashes[offsets[1:-1][row] + turn] != hashes[offsets[:-2][row] + turn]).any(axis=1)
    shared = np.append(before, common)
    np.minimum.at(shared, row[differs] + 1, turn[differs])

    # every conversation proposes its prefixes of 0, 1, 2, ... turns
    place = np.repeat(np.arange(count), turns + 1)
    base = offsets[:-1] + np.arange(count)  # number of a conversation's first proposal
    depth = np.arange(len(place)) - base[place]
    first, last = SparseTable(shared).extents(place, depth)
    nodes = np.flatnonzero(first == place)  # the same interval is found from each member
    place, depth, last = place[nodes], depth[nodes], last[nodes]
    starts_here = shared[place] < depth
    number = np.zeros(len(first), np.int64)
    number[nodes] = np.arange(len(nodes))
    above = np.maximum(nodes - 1, 0)  # the same conversation's prefix, one turn shorter
    parent = np.where(depth > 0, number[base[first[above]] + depth - 1], -1)

    # characters in all turns before a prefix's end, and those shared with the row before
    so_far = np.append(0, np.cumsum(np.concatenate([*chars, np.empty(0, np.int64)])))
    repeated = so_far[offsets[:-1] + np.maximum(shared, 0)] - so_far[offsets[:-1]]
    repeated_sum = np.append(0, np.cumsum(repeated))
    leaf_sum = np.append(0, np.cumsum(np.append(shared[1:], after) < turns))
    children = np.bincount(parent[(depth > 0) & starts_here], minlength=len(nodes))
    smallest = SparseTable(conv_ids).least(place, last + 1)
    is_open = (((place == 0) & ~starts_here) | ((last == count - 1) & (after >= depth)))
    keys = [_node_key(paths[p][:2 * d]) for p, d in zip(place.tolist(), depth.tolist())]
    inner = parent >= 0
    return {
        "node": keys, "parent": [keys[p] if p >= 0 else None for p in parent.tolist()],
        "depth": depth, "conv_id": smallest,
        "parent_conv_id": pa.array(smallest[parent], mask=~inner),
        "n_convs": last + 1 - place, "n_children": children,
        "n_leaves": leaf_sum[last + 1] - leaf_sum[place],
        # a node's first conversation repeats nothing of it
        "shared_chars": repeated_sum[last + 1] - repeated_sum[place] - repeated[place] * starts_here,
        "chars_before": so_far[offsets[place] + np.maximum(depth - 1, 0)] - so_far[offsets[place]],
        "open": is_open, "parent_open": is_open[parent] & inner,
    }


def prefix_nodes(ranges: DataFrame) -> DataFrame:
    """The trie of conversations in :func:`sorted_ranges`, one row for each node: node (a
    16-byte key made of its turns), depth (turns), conv_id (smallest member), parent_conv_id
    (null for the root), n_convs (members: conversations that start with it), n_children,
    n_leaves (childless nodes in its subtree) and saved_chars: the code points that
    storing each turn of the subtree once saves. No conversations give no rows."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if rows is None:
            return
        rows = rows.combine_chunks()

        def arrays(name: str) -> list[np.ndarray]:
            column = rows[name].combine_chunks()
            values, ends = column.values.to_numpy().astype(np.int64), column.offsets.to_numpy()
            return [values[a:b] for a, b in zip(ends, ends[1:])]

        columns = range_nodes(rows["conv_id"].to_numpy(), arrays("path"), arrays("chars"),
                              rows["before"][0].as_py(), rows["after"][0].as_py())
        yield from pa.table({name: pa.array(values, pa.binary()) if name in ("node", "parent") else values
                             for name, values in columns.items()}).to_batches(max_chunksize=50_000)

    parts = pinned(ranges.select("conv_id", "path", "chars", "before", "after")
                   .mapInArrow(described, _PART))
    # only nodes on the border of two ranges have several parts
    crossing = parts.where("open").groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "shared_chars")],
        F.first("chars_before").alias("chars_before"), F.lit(True).alias("parent_open"))
    merged = crossing.select(F.col("node").alias("_node"), F.col("conv_id").alias("_conv_id"))
    every = parts.where("not open").drop("open").unionByName(crossing)
    above = F.when(F.col("parent_open"), F.col("parent"))
    return every.join(merged, above == F.col("_node"), "left").select(
        "node", "depth", "conv_id", F.coalesce("_conv_id", "parent_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves",
        (F.col("shared_chars") - (F.col("n_convs") - 1) * F.col("chars_before")).alias("saved_chars"))


def prefix_ends(ranges: DataFrame) -> DataFrame:
    """(node, conv_id): the node of all turns of each conversation."""
    @F.arrow_udf("binary")
    def key(paths: pa.Array) -> pa.Array:
        values, ends = paths.values.to_numpy(), paths.offsets.to_numpy()
        return pa.array([_node_key(values[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())

    return ranges.select(key(F.col("path")).alias("node"), "conv_id")


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, read in order and never held together."""
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()),
                                           "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        done = []
        for key, conv in zip(batch["node"].to_pylist(), batch["conv_id"].to_numpy().tolist()):
            if key == node:
                digest.update(b",%d" % conv)
                continue
            if digest:
                done.append(finished())
            node, digest = key, hashlib.sha256(b"%d" % conv)
        yield from done
    if digest:
        yield finished()


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie, with a digest of the ids of the conversations that end in
    each: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (one
    for each code point), ends_sha256. Null roles and texts count as empty, rows without
    ``conv_id`` are left out, and other columns are ignored."""
    ranges = sorted_ranges(conversation_paths(turns, conversations))
    # a digest needs its ids one after the other: those of a node are one task's work
    ends = (prefix_ends(ranges).repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_id_digests, "node binary, ends_sha256 string"))
    return prefix_nodes(ranges).join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
