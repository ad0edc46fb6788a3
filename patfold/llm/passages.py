"""Remove long passages that occur more than once in a corpus, byte by byte.

A byte goes if it lies in any string of ``length`` bytes that also starts
somewhere else.  Sorting every suffix of a corpus would move many times its
size, so suffixes are sorted only where they can matter, and the others follow
from them:

1. Of all short strings (grams) in each window of ``length`` bytes, the one with
   the least hash is its anchor.  Equal windows have equal anchors, so a window
   whose anchor is unique is unique.  About one byte in 75 starts an anchor.
2. The windows of an anchor overlap.  Repeated anchors are grouped by all that
   their windows hold; where that repeats, all these windows do.
3. Where surroundings differ, at the edges of copies, the windows of an anchor are
   taken in blocks of eight.  The bytes that all eight share are their core, and
   a block whose core is unique has no repeated window.  The others are grouped
   once more by all that they hold.
4. Only blocks that have the same core in different surroundings are compared
   window by window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfold.llm.cuckoo import SharedFilter
from patfold.llm.text import Texts, annotate, running, span_hashes, summarise
from patfold.session import checkpoint

GRAM_BYTES = 50

#: Names of repeated rows are broadcast up to this number (8 bytes each).
BROADCAST_COPIES = 5_000_000

#: Windows in a block: a window is its block's core and 7 bytes at the sides, which fit a long.
BLOCK = 8

#: The k-th window from the end of a block has k bytes before the core, and the others after it.
_BEFORE, _AFTER = "before & (shiftleft(1L, 8 * ({0})) - 1L)", "shiftright(after, 8 * ({0}))"


def remove_repeated_passages(docs: DataFrame, keep: list[str], length: int = 200) -> DataFrame:
    """``row`` (the ``keep`` columns), ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) of every document.

    ``n_spans`` counts the removed runs.  Passages never cross documents, and
    repeated rows count as documents of their own.  A null text is empty.
    Cuts may fall inside a character, so what is left is binary.
    """
    rows = _documents(docs, keep)
    spans = _spans(rows.select("document", "text"), length)
    joined = rows.join(spans, "document", "left")

    def cut(texts: Texts, piece: pa.RecordBatch) -> list[pa.Array]:
        gone = _mark(texts, piece, length)
        starts, _ = texts.spans(gone)
        removed, n_spans = running(gone)[texts.bounds], np.searchsorted(starts, texts.bounds)
        left = texts.data[~gone]
        kept = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(texts), [None, pa.py_buffer(texts.bounds - removed), pa.py_buffer(left)]
        )
        counts = [np.diff(x).astype(np.int64) for x in (texts.bounds, removed, n_spans)]
        return [*map(pa.array, counts), kept.cast(pa.binary())]

    fields = "n_bytes long, n_removed long, n_spans long, kept binary"
    return annotate(joined, cut, fields, ["row"], extra=["first", "last"]).select("row.row", "n_bytes", "n_removed", "n_spans", "kept")


def _documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The kept columns as ``row``, the text, and ``document``, which names a row by its id and text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kept = F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row")
    return docs.select(kept, text.alias("text"), F.xxhash64("doc_id", text).alias("document"))


def _spans(source: DataFrame, length: int) -> DataFrame:
    """Lists ``first`` and ``last`` of the ranges in which repeated strings start, for each document that has any.

    All strings of a repeated row are found in its copies, so one copy stands for
    all of them when documents are compared.
    """
    copied = checkpoint(source.groupBy("document").count().where("count > 1").select("document"))
    n = copied.count()
    whole = None
    if n:
        copies = F.broadcast(copied) if n <= BROADCAST_COPIES else copied
        copied_rows = source.join(copies, "document", "left_semi").dropDuplicates(["document"])
        whole = copied_rows.where(F.octet_length("text") >= length).select(
            "document", F.lit(0).alias("first"), (F.octet_length("text") - length).alias("last")
        )
        source = checkpoint(source.join(copies, "document", "left_anti").union(copied_rows))
    found = _repeated_starts(source, length)
    found = found.union(whole) if n else found
    return found.groupBy("document").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))


def _repeated_starts(source: DataFrame, length: int) -> DataFrame:
    """``(document, first, last)``: ranges of bytes at which a repeated string of ``length`` bytes starts."""
    anchors = checkpoint(_compare(_anchors(source, length), "gram").drop("gram"))
    lists = [F.collect_list(c).alias(c) for c in ("first", "last", "anchor")]
    edges = checkpoint(anchors.where("edge").groupBy("document").agg(*lists))
    texts = SharedFilter(edges.select("document")).members(source.select("document", "text"), "document")
    blocks = checkpoint(_blocks(texts.join(edges, "document"), length))
    sides = F.expr(f"xxhash64(core, skipped, last - first, {_BEFORE.format('skipped + last - first')}, {_AFTER.format('skipped')})")
    blocks = checkpoint(_compare(blocks.withColumn("around", sides), "core"))
    windows = _windows(blocks.where("edge"))
    repeated = windows.groupBy("window").count().where("count > 1")
    found = windows.join(repeated, "window", "left_semi").select("document", "first", F.col("first").alias("last"))
    whole = [parts.where("whole").select("document", "first", "last") for parts in (anchors, blocks)]
    return whole[0].union(whole[1]).union(found)


def _compare(parts: DataFrame, key: str) -> DataFrame:
    """Parts whose ``key`` repeats, with ``whole`` and ``edge``.

    All windows of a ``whole`` part repeat, as all ``around`` its key does.  An
    ``edge`` part has to be compared with parts of the same key in other
    surroundings; one stands for all that have equal ones.
    """
    keys = SharedFilter(checkpoint(parts.groupBy(key).count().where("count > 1").select(key)))
    parts = checkpoint(keys.members(parts, key))
    part = F.xxhash64("document", "first")
    alike = parts.groupBy(key, "around").agg(F.count("*").alias("n"), F.min(part).alias("one"))
    kinds = alike.groupBy(key).agg(F.count("*").alias("kinds"))
    judged = parts.join(alike.join(kinds, key).where("n > 1 or kinds > 1"), [key, "around"])
    judged = judged.withColumn("whole", F.col("n") > 1).withColumn("edge", (F.col("kinds") > 1) & (part == F.col("one")))
    return judged.drop("around", "n", "one", "kinds")


def _blocks(texts: DataFrame, length: int) -> DataFrame:
    """Cut the windows of each anchor into blocks, by their distance from the anchor.

    ``before`` and ``after`` are the bytes at the sides of the core; ``skipped``
    windows at the end of a block belong to another anchor.
    """

    def scan(texts: Texts, piece: pa.RecordBatch) -> dict:
        base = np.repeat(texts.bounds[:-1], piece.column("first").value_lengths().to_numpy())
        first, last, anchor = (base + piece.column(c).flatten().to_numpy() for c in ("first", "last", "anchor"))
        least = (anchor - last) // BLOCK
        n_blocks = (anchor - first) // BLOCK - least + 1
        of = np.repeat(np.arange(len(base)), n_blocks)
        core = anchor[of] - BLOCK * (least[of] + np.arange(len(of)) - running(n_blocks)[of])
        first, last = np.maximum(first[of], core - BLOCK + 1), np.minimum(last[of], core)
        core_end = core - BLOCK + 1 + length
        owner = texts.owners(first)
        return {
            "core": pa.array(span_hashes(texts.data, core, core_end).view(np.int64)),
            "document": piece.column("document").take(pa.array(owner)),
            "first": pa.array((first - texts.bounds[owner]).astype(np.int32)),
            "last": pa.array((last - texts.bounds[owner]).astype(np.int32)), "skipped": pa.array((core - last).astype(np.int32)),
            "before": pa.array(_side(texts.data, core - BLOCK + 1)), "after": pa.array(_side(texts.data, core_end)),
        }

    schema = "core long, document long, first int, last int, skipped int, before long, after long"
    return summarise(texts, scan, schema, 1 << 20)


def _side(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The bytes from each start on, one fewer than a block has windows, as a number."""
    number = np.zeros(len(start), np.int64)
    for k in range(BLOCK - 1):
        number = number << 8 | data[np.clip(start + k, 0, len(data) - 1)]
    return number


def _windows(blocks: DataFrame) -> DataFrame:
    """``(window, document, first)`` for each window of the blocks; equal windows have equal hashes."""
    listed = blocks.withColumn("start", F.explode(F.sequence("first", "last"))).withColumn("k", F.expr("skipped + last - start"))
    window = F.expr(f"xxhash64(core, k, {_BEFORE.format('k')}, {_AFTER.format('k')})")
    return listed.select(window.alias("window"), "document", F.col("start").alias("first"))


def _mark(texts: Texts, piece: pa.RecordBatch, width: int) -> np.ndarray:
    """True for the bytes within ``width`` of a start in the ranges ``first`` to ``last`` of each text."""
    first, last = piece.column("first"), piece.column("last")
    base = np.repeat(texts.bounds[:-1], first.value_lengths().fill_null(0).to_numpy())
    size = len(texts.data) + 1
    opened = np.bincount(base + first.flatten().to_numpy(), minlength=size)
    closed = np.bincount(base + last.flatten().to_numpy() + width, minlength=size)
    return np.cumsum(opened - closed)[:-1] > 0


def _anchors(source: DataFrame, length: int) -> DataFrame:
    """The anchor of every window: its gram, all that its windows hold, and where they start.

    The windows of an anchor start in a row, so each start belongs to one anchor.
    """
    n_grams = length - GRAM_BYTES + 1

    def scan(texts: Texts, piece: pa.RecordBatch) -> dict:
        size = len(texts.data)
        at = np.arange(size)
        grams = span_hashes(texts.data, at, np.minimum(at + GRAM_BYTES, size))
        #: least[i]: the last of the least grams among the first ``covered`` ones from i on.
        least, covered = at, 1
        while covered < n_grams:
            step = min(covered, n_grams - covered)
            later = least[np.minimum(at + step, size - 1)]
            least = np.where(grams[later] <= grams[least], later, least)
            covered += step
        starts = np.flatnonzero(at + length <= np.repeat(texts.bounds[1:], np.diff(texts.bounds)))
        anchors, first, n = np.unique(least[starts], return_index=True, return_counts=True)
        first = starts[first]
        last = first + n - 1
        owner = texts.owners(anchors)
        around = span_hashes(texts.data, first, last + length, seed=1) + (anchors - first).astype(np.uint64)
        return {
            "gram": pa.array(grams[anchors].view(np.int64)), "around": pa.array(around.view(np.int64)),
            "document": piece.column("document").take(pa.array(owner)),
            "first": pa.array((first - texts.bounds[owner]).astype(np.int32)),
            "last": pa.array((last - texts.bounds[owner]).astype(np.int32)),
            "anchor": pa.array((anchors - texts.bounds[owner]).astype(np.int32)),
        }

    schema = "gram long, around long, document long, first int, last int, anchor int"
    return summarise(source.select("document", "text"), scan, schema)
