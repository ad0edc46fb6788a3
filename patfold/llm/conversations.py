"""Merge conversations that begin alike into one tree of turns.

Each distinct beginning of conversations is a node.  Training on the tree reads a
shared beginning once, and the node tells how many conversations share it, how the
tree goes on below it, and how much text that saves.

Conversations are sorted by their turns over the whole cluster, so each task has
one stretch of the tree and every copy of a conversation lies next to the others.
A task keeps its stretch as a z-fast trie: nodes without branches are merged into
edges, and each edge is found by the digest of one beginning on it, at the depth
that halves the search best.  The edge where a conversation leaves the tree is then
found in a few lookups, however long the conversation is.  After each batch, all
that later conversations can't reach is written and forgotten.  Only the nodes at
both ends of a stretch may go on in other tasks; these few are summed up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfold.session import checkpoint, ship_package

#: Bytes of a turn's digest.
TURN = 16

#: Names of nodes are broadcast up to this number (about 50 bytes each).
BROADCAST_NAMES = 1_000_000

_WHOLE, _SHARED, _NAME = range(3)
_COUNTS = "n_convs long, n_children long, n_leaves long, saved_tokens long"
_PART = f"kind int, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, {_COUNTS}, ends_sha256 string, last_text long, first_end long, ends string"
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def build_tree(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of ``conversations(conv_id, turns)``.

    ``turns`` is an array of structs with ``role`` and ``text``; null ones are
    empty, and so is a null array.  ``conv_id`` is a whole number; rows that
    repeat it are conversations of their own, and null ids are left out.

    ``conv_id`` names a node by its smallest conversation and ``depth`` tells its
    turns, from the root with none.  ``parent_conv_id`` names the node one turn
    shorter, ``n_convs`` counts the conversations that begin so, ``n_children``
    the nodes one turn longer, and ``n_leaves`` the nodes without children from
    here on.  ``saved_tokens`` sums, from here on, the UTF-8 bytes of each node's
    last text times the conversations that needn't repeat it.  ``ends_sha256``
    digests the ids of the conversations that end here, ascending and joined by
    commas.  Without conversations there are no nodes.
    """
    role, text = (lambda t, c=c: F.coalesce(t[c].cast("string"), F.lit("")) for c in ("role", "text"))
    digest = lambda t: F.md5(F.concat(F.octet_length(role(t)).cast("string"), F.lit(" "), role(t), text(t)))
    turns = F.coalesce("turns", F.array())
    paths = checkpoint(conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: F.octet_length(text(t))).alias("sizes"),
    ))
    ship_package(conversations.sparkSession)
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = checkpoint(ordered.mapInArrow(_grow, _PART))

    shared = checkpoint(_merge(parts.where(F.col("kind") == _SHARED)))
    names = parts.where(F.col("kind") == _NAME).select("key", "conv_id").union(shared.select("key", "conv_id"))
    names = names.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    if names.count() <= BROADCAST_NAMES:
        names = F.broadcast(names)
    whole = parts.where(F.col("kind") == _WHOLE)
    below = whole.where("parent_key is not null").join(names, "parent_key").withColumn("parent_conv_id", F.col("parent"))
    return whole.where("parent_key is null").select(RESULT).union(below.select(RESULT)).union(shared.select(RESULT))


def _merge(shared: DataFrame) -> DataFrame:
    """Sum up the nodes that several tasks may have a part of.

    They lie on the first and the last conversation of each task, so there are few
    enough for one task, however many conversations they have.
    """
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    summed = shared.groupBy("key", "parent_key", "depth", "last_text").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in counts))
    fields = f"key binary, conv_id long, depth long, parent_conv_id long, {_COUNTS}"
    merged = summed.repartition(1).mapInArrow(_add_up, fields)
    ends = shared.where("ends is not null").select("key", "first_end", "ends").repartition("key").sortWithinPartitions("key", "first_end")
    digests = ends.mapInArrow(_digest_ends, "key binary, ends_sha256 string")
    return merged.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the ids of each key from its parts in turn, without holding them all."""
    parts = (row for batch in batches for row in zip(batch["key"].to_pylist(), batch["ends"].to_pylist(), strict=True))
    for key, rows in groupby(parts, lambda row: row[0]):
        digest = hashlib.sha256(next(rows)[1].encode())
        for _, ends in rows:
            digest.update(b"," + ends.encode())
        yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the counts of shared nodes to those above them."""
    nodes = {row["key"]: row for batch in batches for row in batch.to_pylist()}
    for node in sorted(nodes.values(), key=lambda row: -row["depth"]):
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node.pop("last_text")
        above = nodes.get(node.pop("parent_key"))
        node["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    if nodes:
        names = ["key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
        kinds = [pa.binary(), *[pa.int64()] * 7]
        yield pa.RecordBatch.from_arrays([pa.array([n[c] for n in nodes.values()], t) for c, t in zip(names, kinds, strict=True)], names=names)


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert sorted conversations batch by batch, and return the nodes that are done."""
    trie = Trie()
    for batch in batches:
        for conv_id, path, sizes in zip(*(batch[c].to_pylist() for c in ("conv_id", "path", "sizes")), strict=True):
            trie.insert(path, sizes, conv_id)
        yield from _as_batches(trie.complete_passed())
    yield from _as_batches(trie.complete_all())


def _as_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    rows = list(rows)
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [field.split() for field in _PART.split(", ")]
    for k in range(0, len(rows), 10_000):
        columns = zip(*rows[k : k + 10_000], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields])


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that most powers of two divide."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


def common_turns(one: bytes, two: bytes) -> int:
    """How many turns two paths begin with in common."""
    low, high = 0, min(len(one), len(two)) // TURN
    if one[: high * TURN] == two[: high * TURN]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if one[: middle * TURN] == two[: middle * TURN] else (low, middle)
    return low


def _keys(path: bytes) -> list[bytes]:
    """A name for each beginning of a path, the empty one first."""
    digest = hashlib.md5()
    keys = [digest.digest()]
    for k in range(0, len(path), TURN):
        digest.update(path[k : k + TURN])
        keys.append(digest.digest())
    return keys


class _Edge:
    """The nodes deeper than ``top`` turns and up to the end of ``path``; only the last may branch.

    The counts hold what has been completed below the edge.
    """

    __slots__ = ("path", "sizes", "top", "depth", "above", "below", "ends", "named", "n_convs", "first", "n_children", "n_leaves", "saved", "shared", "keys", "nodes")

    def __init__(self, path: bytes, sizes: list[int], top: int, above: _Edge | None):
        self.path, self.sizes, self.top, self.depth, self.above = path, sizes, top, len(path) // TURN, above
        self.below: dict[bytes, _Edge] = {}
        self.ends: list[int] = []
        self.named = False
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.first: int | None = None

    def handle(self) -> bytes:
        return self.path[: two_fattest(self.top, self.depth) * TURN]

    def turn_at(self, depth: int) -> bytes:
        return self.path[depth * TURN : (depth + 1) * TURN]


class Trie:
    """A z-fast trie of conversations that arrive in the order of their paths."""

    def __init__(self):
        self.root = _Edge(b"", [], -1, None)
        self.handles: dict[bytes, _Edge] = {}
        self.begin: bytes | None = None
        self.last = b""

    def exit_edge(self, path: bytes) -> _Edge:
        """The edge on which ``path`` ends or leaves the tree, by fat binary search."""
        edge, low, high = self.root, 0, len(path) // TURN
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(path[: depth * TURN])
            if found is None:
                high = depth - 1
            else:
                edge, low = found, found.depth
        if path.startswith(edge.path):
            edge = edge.below.get(path[edge.depth * TURN : (edge.depth + 1) * TURN], edge)
        return edge

    def insert(self, path: bytes, sizes: list[int], conv_id: int) -> None:
        edge = self.exit_edge(path)
        common = common_turns(path, edge.path)
        if common < edge.depth:
            edge = self._split(edge, common)
        if common < len(path) // TURN:
            leaf = _Edge(path, sizes, common, edge)
            edge.below[leaf.turn_at(common)] = self.handles[leaf.handle()] = edge = leaf
        edge.ends.append(conv_id)
        self.begin = path if self.begin is None else self.begin
        self.last = path

    def _split(self, edge: _Edge, depth: int) -> _Edge:
        """Make the node at ``depth`` the end of an edge of its own, and return that."""
        del self.handles[edge.handle()]
        upper = _Edge(edge.path[: depth * TURN], edge.sizes, edge.top, edge.above)
        edge.above.below[edge.turn_at(edge.top)] = upper
        edge.above, edge.top = upper, depth
        upper.below[edge.turn_at(depth)] = edge
        self.handles[upper.handle()], self.handles[edge.handle()] = upper, edge
        return upper

    def complete_passed(self) -> Iterator[tuple]:
        """Rows of all edges beside the last path, which are then forgotten."""
        edge, keys = self.root, _keys(self.last)
        while edge:
            following = edge.below.get(self.last[edge.depth * TURN : (edge.depth + 1) * TURN])
            for done in [x for x in edge.below.values() if x is not following]:
                edge.named = True
                yield from self._complete(done, [self.begin], keys[edge.depth])
                del edge.below[done.turn_at(done.top)]
            edge = following

    def complete_all(self) -> Iterator[tuple]:
        """Rows of all that is left; conversations of other tasks may share nodes of the first and the last path."""
        if self.begin is not None:
            yield from self._complete(self.root, [self.begin, self.last], None)

    def _complete(self, start: _Edge, ends: list[bytes], above_key: bytes | None) -> Iterator[tuple]:
        """Count the nodes of an edge and all below it, and write one row for each."""
        edges, keys = [start], [_keys(path) for path in ends]
        for edge in edges:
            edges.extend(edge.below.values())
            common = [common_turns(path, edge.path) for path in ends]
            edge.shared = max(common)
            edge.keys = keys[common.index(edge.shared)]
            if edge is not self.root:
                del self.handles[edge.handle()]
        for edge in reversed(edges):
            self._count(edge)
        for edge in edges:
            yield from self._rows(edge, None if edge is start else edge.above, above_key)

    @staticmethod
    def _count(edge: _Edge) -> None:
        """Counts of each node of an edge, deepest first; nodes in other tasks too count only what is whole below them."""
        edge.n_convs += len(edge.ends)
        edge.first = min([x for x in (edge.first, *edge.ends[:1]) if x is not None])
        children, leaves, saved = edge.n_children, edge.n_leaves, edge.saved
        edge.nodes = []
        for depth in range(edge.depth, edge.top, -1):
            if depth > edge.shared:
                leaves += children == 0
                saved += (edge.n_convs - 1) * edge.sizes[depth - 1]
            edge.nodes.append((depth, children, leaves, saved))
            children, leaves, saved = (1, leaves, saved) if depth > edge.shared else (0, 0, 0)
        if above := edge.above:
            above.n_convs += edge.n_convs
            above.first = edge.first if above.first is None else min(above.first, edge.first)
            above.n_children += children
            above.n_leaves += leaves
            above.saved += saved

    @staticmethod
    def _rows(edge: _Edge, above: _Edge | None, above_key: bytes | None) -> Iterator[tuple]:
        for depth, children, leaves, saved in edge.nodes:
            ends = ",".join(map(str, edge.ends)) if depth == edge.depth else ""
            counts = (edge.n_convs, children, leaves, saved)
            if depth <= edge.shared:
                parent = edge.keys[depth - 1] if depth else None
                size = edge.sizes[depth - 1] if depth else 0
                yield (_SHARED, edge.keys[depth], parent, edge.first, depth, None, *counts, None, size, edge.ends[0] if ends else None, ends or None)
                continue
            parent, parent_key = edge.first, None
            if depth - 1 <= edge.shared:
                parent, parent_key = None, edge.keys[depth - 1]
            elif depth - 1 == edge.top:
                parent, parent_key = (above.first, None) if above else (None, above_key)
            yield (_WHOLE, None, parent_key, edge.first, depth, parent, *counts, hashlib.sha256(ends.encode()).hexdigest(), None, None, None)
        if edge.named and edge.depth > edge.shared:
            yield (_NAME, _keys(edge.path)[-1], None, edge.first, *[None] * 10)
