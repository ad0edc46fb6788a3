"""Drop lines that many documents share, with an index that can be updated both ways.

The index holds exact references: one row for each document and long line in
it.  Counting them gives the repeated lines and the last document of each,
which keeps its copy.  Sharded cuckoo filters over the repeated lines are
broadcast to the tasks that read documents, so only lines that are almost
surely repeated are looked up in the exact table.  Adding documents adds
references and filter marks, removing documents takes both away again.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patfold.llm.cuckoo import CuckooFilter
from patfold.llm.text import LOWER, NOT_SPACE, Texts, annotate, mix, running, summarise
from patfold.session import checkpoint

#: Repeated lines per filter; one filter is built by one task.
SHARD_LINES = 100_000

#: Filters are broadcast up to this many repeated lines (about 3 bytes each).
#: Beyond it, every line is looked up in the exact table.
BROADCAST_LINES = 20_000_000

KEY = ["key_a", "key_b"]


@dataclass(frozen=True)
class LineIndex:
    """References, the repeated lines among them, and one filter (``slots``) per ``shard`` of these."""

    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    n_shards: int
    min_docs: int = 5
    min_chars: int = 40


def build_index(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> LineIndex:
    """Index the lines of ``docs(doc_id, text)``.

    A line's key is the line without white space at both ends, A-Z lower-cased.
    Keys shorter than ``min_chars`` characters aren't indexed.
    """
    references = line_references(docs, min_chars)
    repeated = checkpoint(repeated_lines(references, min_docs))
    n_shards = 1 << (repeated.count() // SHARD_LINES).bit_length()
    filters = _build_filters(repeated.select("key_a", _shard(n_shards)))
    return LineIndex(references, repeated, filters, n_shards, min_docs, min_chars)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index after documents that it doesn't hold yet arrive."""
    new = checkpoint(line_references(docs, index.min_chars))
    return _renew(index, index.references.union(new), new)


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index after documents (``doc_id``) leave, as if they had never been in it."""
    doc_ids = checkpoint(doc_ids.select("doc_id").distinct())
    gone = checkpoint(index.references.join(doc_ids, "doc_id", "left_semi").select(*KEY))
    return _renew(index, index.references.join(doc_ids, "doc_id", "left_anti").select(*KEY, "doc_id"), gone)


def line_references(docs: DataFrame, min_chars: int = 40, among: SharedLines | None = None) -> DataFrame:
    """One row ``(key_a, key_b, doc_id)`` for each document and distinct line key; the keys are a 128-bit hash.

    With ``among``, nearly all lines that aren't in those filters are left out.
    """

    def scan(texts: Texts, piece: pa.RecordBatch) -> dict:
        one, two, chars, first = _line_keys(texts, min_chars)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        at = np.flatnonzero(chars >= min_chars)
        if among is not None:
            at = at[among.contains(one[at], two[at])]
        _, where = np.unique(mix(one[at] + owner[at].astype(np.uint64)) ^ two[at], return_index=True)
        at = at[where]
        return {"key_a": _signed(one[at]), "key_b": _signed(two[at]), "doc_id": piece.column("doc_id").take(pa.array(owner[at]))}

    source = docs.select("doc_id", F.col("text").cast("string"))
    return summarise(source, scan, f"key_a long, key_b long, doc_id {docs.schema['doc_id'].dataType.simpleString()}")


def repeated_lines(references: DataFrame, min_docs: int = 5) -> DataFrame:
    """Line keys that ``min_docs`` documents hold, with the largest of their ids."""
    counted = references.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
    return counted.where(F.col("n_docs") >= min_docs)


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` in two columns, ``row`` and ``lines`` (``text`` left, ``n_lines`` before, ``n_dropped``).

    Each line repeated by the index goes, except in the last document that
    holds it.  Other lines stay as they are, joined by newlines.  A null or
    empty text has one empty line and stays as it is.
    """
    found = _maybe_repeated(docs, index).join(index.repeated, KEY).where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
    drops = found.groupBy("doc_id").agg(F.collect_set("key_a").alias("drops")).select(F.col("doc_id").alias("dropped_from"), "drops")
    source = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("text").cast("string"), "doc_id")
    joined = source.join(drops, F.col("doc_id").eqNullSafe(F.col("dropped_from")), "left")

    def cut(texts: Texts, piece: pa.RecordBatch) -> list[pa.Array]:
        one, _, chars, first = _line_keys(texts, index_min_chars)
        starts, ends, _ = texts.lines()
        drops = piece.column("drops")
        counts = drops.value_lengths().fill_null(0).to_numpy()
        owner = np.repeat(np.arange(len(texts)), np.diff(first)).astype(np.uint64)
        listed = np.repeat(np.arange(len(texts)), counts).astype(np.uint64)
        keys = mix(drops.flatten().to_numpy().astype(np.int64).view(np.uint64) + mix(listed))
        gone = np.isin(mix(one + mix(owner)), keys) & (chars >= index_min_chars)
        n_dropped = np.diff(running(gone)[first])
        left = []
        for k, n in enumerate(n_dropped.tolist()):
            if n:
                stays = np.flatnonzero(~gone[first[k] : first[k + 1]]) + first[k]
                left.append(b"\n".join(texts.data[starts[i] : ends[i]].tobytes() for i in stays))
            else:
                left.append(texts[k])
        text = pa.array(left, pa.binary(), mask=~piece.column("text").is_valid().to_numpy(False)).cast(pa.string())
        columns = [text, pa.array(np.diff(first).astype(np.int64)), pa.array(n_dropped.astype(np.int64))]
        return [pa.StructArray.from_arrays(columns, names=["text", "n_lines", "n_dropped"])]

    index_min_chars = index.min_chars
    result = annotate(joined, cut, "lines struct<text:string,n_lines:long,n_dropped:long>", ["row"], extra=["drops"])
    return result.select("row.row", "lines")


def _maybe_repeated(docs: DataFrame, index: LineIndex) -> DataFrame:
    """References of ``docs`` that the filters let through; all of them if there are too many filters to broadcast."""
    if index.repeated.count() > BROADCAST_LINES:
        return line_references(docs, index.min_chars)
    filters = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in index.filters.collect()])
    return line_references(docs, index.min_chars, SharedLines(filters, index.n_shards))


class SharedLines:
    """The filters of an index, broadcast to the tasks that read documents."""

    def __init__(self, filters: Broadcast, n_shards: int):
        self.filters, self.n_shards = filters, n_shards

    def contains(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        shards = two & np.uint64(self.n_shards - 1)
        found = np.zeros(len(one), bool)
        for shard, slots in self.filters.value:
            here = np.flatnonzero(shards == shard)
            if len(here):
                found[here] |= CuckooFilter.view(slots).contains(one[here])
        return found


def _renew(index: LineIndex, references: DataFrame, changed: DataFrame) -> LineIndex:
    """Count the changed lines anew; what the index knows of all others stays."""
    references, changed = checkpoint(references), checkpoint(changed.select(*KEY).distinct())
    counted = repeated_lines(references.join(changed, KEY, "left_semi"), index.min_docs)
    repeated = checkpoint(index.repeated.join(changed, KEY, "left_anti").select(counted.columns).union(counted))
    gone = index.repeated.join(repeated, KEY, "left_anti").select(*KEY, F.lit(False).alias("new"))
    new = repeated.join(index.repeated, KEY, "left_anti").select(*KEY, F.lit(True).alias("new"))
    filters = checkpoint(_update_filters(index.filters, new.union(gone), repeated, index.n_shards))
    return replace(index, references=references, repeated=repeated, filters=filters)


def _shard(n_shards: int) -> Column:
    return F.col("key_b").bitwiseAND(F.lit(n_shards - 1)).alias("shard")


def _build_filters(lines: DataFrame) -> DataFrame:
    """One filter over all lines ``(key_a, shard)`` of each shard."""

    def build(key: tuple, lines: pa.Table) -> pa.Table:
        made = CuckooFilter.of(lines["key_a"].to_numpy().view(np.uint64))
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), "slots": pa.array([made.dump()], pa.binary())})

    return lines.groupBy("shard").applyInArrow(build, "shard long, slots binary")


def _update_filters(filters: DataFrame, changes: DataFrame, repeated: DataFrame, n_shards: int) -> DataFrame:
    """Add and delete the marks of changed lines, shard by shard.

    A full shard gets a larger filter, built anew from all its repeated lines.
    With a second filter beside the first, a deletion could hit the mark of
    another line in the wrong one.
    """

    def update(key: tuple, before: pa.Table, lines: pa.Table) -> pa.Table:
        slots = before["slots"].to_pylist()
        if len(lines):
            hashes, new = lines["key_a"].to_numpy().view(np.uint64), lines["new"].to_numpy()
            made = CuckooFilter.load(slots[0]) if slots else CuckooFilter.of(hashes[:0])
            made.delete(hashes[~new])
            slots = [made.dump() if made.insert(hashes[new]) else None]
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), "slots": pa.array(slots, pa.binary())})

    dealt = changes.select("key_a", "new", _shard(n_shards)).groupBy("shard")
    updated = checkpoint(filters.groupBy("shard").cogroup(dealt).applyInArrow(update, "shard long, slots binary"))
    full = updated.where("slots is null").select("shard")
    rebuilt = _build_filters(repeated.select("key_a", _shard(n_shards)).join(full, "shard", "left_semi").select("key_a", "shard"))
    return updated.where("slots is not null").union(rebuilt)


def _line_keys(texts: Texts, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Both halves of a 128-bit hash and the number of characters of each line's key, and the first line of each text.

    Shorter lines than ``min_chars`` aren't hashed.
    """
    starts, ends, first = texts.lines()
    inside = NOT_SPACE[texts.data]
    word_starts, word_ends = texts.spans(inside)
    one, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    worded = last > one
    begin, end = starts.copy(), starts.copy()
    begin[worded], end[worded] = word_starts[one[worded]], word_ends[last[worded] - 1]
    data = LOWER[texts.data]
    begun = running((data & 0xC0) != 0x80)
    chars = begun[end] - begun[begin]
    hashes = np.zeros((len(starts), 2), np.uint64)
    at = np.flatnonzero(chars >= min_chars)
    lowered = data.tobytes()
    digests = [xxhash.xxh3_128_digest(lowered[a:b]) for a, b in zip(begin[at].tolist(), end[at].tolist(), strict=True)]
    hashes[at] = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    return hashes[:, 0].copy(), hashes[:, 1].copy(), chars, first


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))
