"""The tree of conversation prefixes: which openings conversations share, and what storing them once would save.

A node is a distinct sequence of first turns; a turn is its role and text.  The root is the empty sequence.  All
conversations that start with a node's sequence are its members.

Distinct sequences are sorted and cut into range shards.  A shard numbers its turns and builds a ternary search tree
over the numbers; inserting the sorted sequences median first keeps it balanced.  Nodes are made after their parents,
so one walk from the last node to the first adds up members, leaves and savings without recursion.  Only nodes on a
shard's first and last sequence can occur in another shard.  Those are set aside with the sums of all that hangs
below them, and merged at the end.  There are few: the length of two conversations for each shard.

Conversations that repeat are counted before they are sorted, so a conversation repeated in a third of all rows is
one row in one shard.  A null role or text is empty.  A null ``conv_id`` is a member without a name.  Without any
conversation there is no node, not even the root.  A conversation is one row, so its turns are held in memory; a
border sequence of n turns takes n * n / 2 short keys on disk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.arrow import in_slices
from sectorscope.operators.sizing import broadcast_if_small
from sectorscope.session import scratch_path
from sectorscope.sources.tables import write_and_reload

SHARD_TURNS = 100_000
KEY_BYTES = 16
ROOT = b""

NODE_FIELDS = {
    "key": pa.binary(), "parent": pa.binary(), "line": pa.list_(pa.binary()), "conv_id": pa.int64(), "depth": pa.int64(),
    "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(),
    "saved": pa.int64(), "size": pa.int64(),
}
NODE_SCHEMA = (
    "key binary, parent binary, line array<binary>, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved long, size long"
)


def gathered(turns: DataFrame) -> DataFrame:
    """Rows of turns (``conv_id, turn, role, text``) as one row per conversation: ``conv_id, turns``.

    Turns are ordered by ``turn``, null first, then by role and text.
    """
    said = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.struct("turn", *said).alias("said")).groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def short_digest(value: Column) -> Column:
    return F.unhex(F.substring(F.sha2(value, 256), 1, 2 * KEY_BYTES))


def encoded(conversations: DataFrame) -> DataFrame:
    """``conv_id``, the turns' digests (``path``), and how many characters each text has (``sizes``)."""

    def digest(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return short_digest(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))

    return conversations.select(
        "conv_id", F.transform("turns", digest).alias("path"),
        F.transform("turns", lambda t: F.length(F.coalesce(t["text"], F.lit("")))).alias("sizes"),
    )


def end_keys(paths: DataFrame) -> DataFrame:
    """The node that each conversation ends in: ``key, conv_id``."""
    steps = F.aggregate("path", F.lit(bytearray(ROOT)), lambda key, turn: short_digest(F.concat(key, turn)))
    return paths.select(steps.alias("key"), "conv_id")


class Shard:
    """A ternary search tree of turn numbers: ``low`` and ``high`` lead to siblings, ``down`` to the next turn."""

    def __init__(self):
        self.turn, self.size, self.parent, self.depth = [-1], [0], [-1], [0]
        self.low, self.high, self.down = [-1], [-1], [-1]
        self.convs, self.conv = [0], [None]

    def add(self, turn: int, size: int, parent: int) -> int:
        for column, value in zip(
            (self.turn, self.size, self.parent, self.depth, self.low, self.high, self.down, self.convs, self.conv),
            (turn, size, parent, self.depth[parent] + 1, -1, -1, -1, 0, None),
        ):
            column.append(value)
        return len(self.turn) - 1

    def child(self, parent: int, turn: int, size: int) -> int:
        link, at = self.down, parent
        while link[at] >= 0:
            at = link[at]
            if turn == self.turn[at]:
                return at
            link = self.low if turn < self.turn[at] else self.high
        link[at] = self.add(turn, size, parent)
        return link[at]

    def insert(self, path: list[int], sizes: list[int]) -> int:
        node = 0
        for turn, size in zip(path, sizes):
            node = self.child(node, turn, size)
        return node

    def line(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = []
        while node >= 0:
            found.append(node)
            node = self.parent[node]
        return found[::-1]


def medians_first(count: int) -> Iterator[int]:
    ranges = [(0, count)]
    while ranges:
        a, b = ranges.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            ranges += [(middle + 1, b), (a, middle)]


def least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def shard_nodes(sequences: list[tuple]) -> Iterator[pa.RecordBatch]:
    """All nodes of sorted distinct sequences (``path, sizes, n, conv_id``).

    Nodes that other shards may have too come with their ``line`` of keys, and count only what is below them in
    nodes that this shard alone has.
    """
    turns = sorted({t for path, *_ in sequences for t in path})
    number = {t: i for i, t in enumerate(turns)}
    tree, ends = Shard(), {}
    for i in medians_first(len(sequences)):
        path, sizes, n, conv_id = sequences[i]
        ends[i] = end = tree.insert([number[t] for t in path], sizes)
        tree.convs[end], tree.conv[end] = n, conv_id
    count = len(tree.turn)
    border = {*tree.line(ends[0]), *tree.line(ends[len(sequences) - 1])}
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for i in range(count - 1, 0, -1):
        if i not in border:
            leaves[i] = leaves[i] or 1
            saved[i] += (tree.convs[i] - 1) * tree.size[i]
            above = tree.parent[i]
            tree.convs[above] += tree.convs[i]
            tree.conv[above] = least(tree.conv[above], tree.conv[i])
            children[above] += 1
            leaves[above] += leaves[i]
            saved[above] += saved[i]

    keys = [ROOT]
    for i in range(1, count):
        keys.append(hashlib.sha256(keys[tree.parent[i]] + turns[tree.turn[i]]).digest()[:KEY_BYTES])
    parents = [None, *[keys[p] for p in tree.parent[1:]]]
    named = [None if p in border or p < 0 else tree.conv[p] for p in tree.parent]

    def batch(nodes: list[int]) -> pa.RecordBatch:
        lines = [[keys[a] for a in tree.line(i)] if i in border else None for i in nodes]
        columns = [keys, parents, None, tree.conv, tree.depth, named, tree.convs, children, leaves, saved, tree.size]
        return pa.RecordBatch.from_arrays(
            [pa.array([c[i] for i in nodes] if c else lines, kind) for c, kind in zip(columns, NODE_FIELDS.values())],
            names=list(NODE_FIELDS),
        )

    yield batch([i for i in range(count) if i not in border])
    shared = sorted(border)
    for start in range(0, len(shared), 64):
        yield batch(shared[start : start + 64])


def in_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, turns = [], 0
    for batch in in_slices(batches):
        for row in zip(*[batch.column(c).to_pylist() for c in ("path", "sizes", "n", "conv_id")]):
            waiting.append(row)
            turns += len(row[0]) + 1
            if turns >= SHARD_TURNS:
                yield from shard_nodes(waiting)
                waiting, turns = [], 0
    if waiting:
        yield from shard_nodes(waiting)


def merged_borders(parts: DataFrame) -> DataFrame:
    """The nodes that several shards may have, each once, with what is below them in all shards."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    same = [F.first(c).alias(c) for c in ("parent", "line", "depth", "size")]
    nodes = write_and_reload(parts.groupBy("key").agg(F.min("conv_id").alias("conv_id"), *same, *sums), scratch_path(parts.sparkSession, "borders"))
    # Every node adds to all nodes on its line, itself included.
    members = nodes.select(F.explode("line").alias("key"), "n_convs", "conv_id").groupBy("key").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    more = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    nodes = nodes.drop("n_convs", "conv_id").join(members, "key").join(more, "key", "left")
    nodes = nodes.withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own = nodes.select(
        F.explode("line").alias("key"),
        (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        (F.col("saved") + (F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    below = own.groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    return nodes.drop("n_leaves", "saved", "more", "line").join(below, "key")


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """Every node of ``encoded`` conversations.

    ``key, conv_id`` (the smallest member), ``depth, parent_conv_id, n_convs, n_children, n_leaves, saved``: the
    characters that would not be stored again if each node of the subtree kept its last text once.
    """
    spark = paths.sparkSession
    sequences = paths.groupBy("path", "sizes").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    nodes = sequences.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(in_shards, NODE_SCHEMA)
    nodes = write_and_reload(nodes, scratch_path(spark, "prefix-nodes"))
    borders = write_and_reload(merged_borders(nodes.where("line is not null")), scratch_path(spark, "merged-borders"))
    names = broadcast_if_small(borders.select(F.col("key").alias("parent"), F.col("conv_id").alias("border_conv_id")))
    columns = ["key", "parent", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved"]
    alone = nodes.where("line is null").select(*columns, "parent_conv_id")
    every = alone.unionByName(borders.select(*columns, F.lit(None).cast("long").alias("parent_conv_id")))
    return every.join(names, "parent", "left").select(
        "key", "conv_id", "depth", F.coalesce("parent_conv_id", "border_conv_id").alias("parent_conv_id"), *columns[4:]
    )


def hashing_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ``key, conv_id`` -> each key's digest of its ids, joined by commas; no list of ids is held."""
    key = digest = None
    for batch in batches:
        keys, ids = batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()
        done = []
        borders = [0, *[i for i in range(1, len(keys)) if keys[i] != keys[i - 1]], len(keys)]
        for a, b in zip(borders, borders[1:]):
            text = ",".join(map(str, ids[a:b])).encode()
            if a < b and keys[a] == key:
                digest.update(b"," + text)
            elif a < b:
                done += [(key, digest.hexdigest())] if digest else []
                key, digest = keys[a], hashlib.sha256(text)
        yield digests(done)
    if digest:
        yield digests([(key, digest.hexdigest())])


def digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in rows], pa.binary()), pa.array([d for _, d in rows], pa.string())], names=["key", "ends_sha256"]
    )


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end in each node, in ascending order: ``key, ends_sha256``."""
    sorted_ids = ends.where("conv_id is not null").repartition("key").sortWithinPartitions("key", "conv_id")
    return sorted_ids.mapInArrow(hashing_ids, "key binary, ends_sha256 string")
