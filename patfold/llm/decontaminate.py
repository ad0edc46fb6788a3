"""Find benchmark passages inside training documents and take them out.

Every run of ``width`` words of a benchmark item is a window.  The windows are
normalised, hashed and broadcast; tasks slide over the words of their
documents, look each window's hash up, and compare the words themselves on a
hit.  A benchmark with more windows than one broadcast may hold is looked up
in several passes, each over a block of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patfold.llm.text import ALPHANUMERIC, LOWER, Texts, annotate, lists, pieces, span_hashes, window_hashes
from patfold.session import checkpoint, ship_package

#: Benchmark windows broadcast at once, about 200 bytes each.
BLOCK_WINDOWS = 200_000

_FOUND = "n_words long, hits array<int>, items array<string>"


def benchmark_windows(benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Distinct ``(window, item_id)`` rows; an item shorter than ``width`` words is one window.

    Items without words, null texts included, have no window.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = Texts(piece.column("text"))
            for k, item in enumerate(piece.column("item_id").to_pylist()):
                words = _words(texts[k])
                windows = {" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} - {""}
                for some in np.array_split(np.array(sorted(windows), object), 1 + len(windows) // 10_000):
                    yield pa.RecordBatch.from_pydict(
                        {"window": pa.array(some, pa.string()), "item_id": pa.array([item] * len(some), pa.string())}
                    )

    ship_package(benchmark.sparkSession)
    source = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    return source.mapInArrow(cut, "window string, item_id string").distinct()


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], width: int = 13, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Look every document up in the benchmark.

    Returns ``row`` (the ``keep`` columns), ``n_words``, ``hits`` (first and
    last+1 word of each run of words inside benchmark windows, one after the
    other) and ``items`` (sorted ids of the items found).  Null and empty
    texts have no words and no hits; an item whose id is null marks words but
    isn't listed.
    """
    windows = benchmark_windows(benchmark, width).persist()
    try:
        n_blocks = -(-windows.count() // block_windows) or 1
        block = F.pmod(F.xxhash64("window", "item_id"), F.lit(n_blocks))
        found = docs
        for k in range(n_blocks):
            rows = windows.where(block == k).collect()
            compiled = docs.sparkSession.sparkContext.broadcast(_compile(rows))
            if k == 0:
                found = annotate(docs, _Lookup(compiled), _FOUND, [*keep, *({"text"} - set(keep))] if n_blocks > 1 else keep)
            else:
                again = checkpoint(found).select("row", F.col("row.text").alias("text"), "hits", "items")
                found = annotate(again, _Lookup(compiled), _FOUND, ["row"], extra=["hits", "items"])
                found = found.withColumn("row", F.col("row.row"))
    finally:
        windows.unpersist()
    return found


def is_contaminated(percent: int = 5) -> Column:
    """True when at least ``percent`` of a document's words lie in benchmark windows."""
    return (count_hits() > 0) & (100 * count_hits() >= percent * F.col("n_words"))


def count_hits() -> Column:
    """Words inside the runs of ``hits``."""
    signed = F.transform("hits", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x).cast("long"))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda a, x: a + x)


def remove_passages(found: DataFrame) -> DataFrame:
    """Cut the runs of hit words out of ``row.text``; returns the documents' own columns."""
    columns = found.schema["row"].dataType.fieldNames()

    def cut(texts: Texts, piece: pa.RecordBatch) -> list[pa.Array]:
        starts, ends = texts.spans(ALPHANUMERIC[texts.data])
        first = np.searchsorted(starts, texts.bounds)
        kept = []
        for k, hits in enumerate(piece.column("hits").to_pylist()):
            text, at, base = texts[k], 0, int(texts.bounds[k])
            parts = []
            for a, b in zip(hits[::2], hits[1::2], strict=True):
                parts.append(text[at : starts[first[k] + a] - base])
                at = int(ends[first[k] + b - 1]) - base
            kept.append((b"".join(parts) + text[at:]).decode())
        valid = piece.column("text").is_valid().to_numpy(False)
        return [pa.array(kept, pa.string(), mask=~valid)]

    source = found.select("row", F.col("row.text").alias("text"), "hits")
    cleaned = annotate(source, cut, "cleaned string", ["row"], extra=["hits"])
    return cleaned.select(*(F.col("cleaned").alias(c) if c == "text" else F.col(f"row.row.`{c}`") for c in columns))


def _words(text: bytes) -> list[str]:
    texts = Texts(pa.array([text], pa.binary()))
    starts, ends = texts.spans(ALPHANUMERIC[texts.data])
    lowered = LOWER[texts.data].tobytes()
    return [lowered[a:b].decode() for a, b in zip(starts, ends, strict=True)]


def _compile(rows: list) -> tuple[dict[int, np.ndarray], dict[bytes, list[str]]]:
    """Sorted window hashes by number of words, and the items of every window."""
    items: dict[bytes, list[str]] = defaultdict(list)
    for window, item in rows:
        items[window.encode()] += [item] if item is not None else []
    by_width = defaultdict(list)
    for window in items:
        by_width[window.count(b" ") + 1].append(window)
    hashes = {}
    for width, windows in by_width.items():
        texts = Texts(pa.array(windows, pa.binary()))
        hashes[width] = np.unique(window_hashes(_word_hashes(texts)[2], width)[::width])
    return hashes, dict(items)


def _word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends = texts.spans(ALPHANUMERIC[texts.data])
    return starts, ends, span_hashes(LOWER[texts.data], starts, ends)


class _Lookup:
    """Marks the benchmark words of every text of a piece."""

    def __init__(self, compiled):
        self.compiled = compiled

    def __call__(self, texts: Texts, piece: pa.RecordBatch) -> list[pa.Array]:
        hashes, items = self.compiled.value
        starts, ends, words = _word_hashes(texts)
        first = np.searchsorted(starts, texts.bounds)
        edge = np.zeros(len(words) + 1, np.int32)
        found: list[set] = [set() for _ in range(len(texts))]
        for width, known in hashes.items():
            windows = window_hashes(words, width)
            maybe = np.flatnonzero(_filter(known)[(windows >> np.uint64(44)).astype(np.int64)])
            at = np.minimum(np.searchsorted(known, windows[maybe]), len(known) - 1)
            maybe = maybe[known[at] == windows[maybe]]
            owner = texts.owners(starts[maybe])
            for i, k in zip(maybe.tolist(), owner.tolist(), strict=True):
                if i + width > first[k + 1]:
                    continue
                low = LOWER[texts.data[starts[i] : ends[i + width - 1]]].tobytes()
                text = b" ".join(low[a - starts[i] : b - starts[i]] for a, b in zip(starts[i : i + width], ends[i : i + width], strict=True))
                if text in items:
                    edge[i] += 1
                    edge[i + width] -= 1
                    found[k].update(items[text])
        if "hits" in piece.schema.names:
            for k, (hits, before) in enumerate(zip(piece.column("hits").to_pylist(), piece.column("items").to_pylist(), strict=True)):
                found[k].update(before)
                np.add.at(edge, first[k] + np.array(hits[::2], int), 1)
                np.add.at(edge, first[k] + np.array(hits[1::2], int), -1)
        hit = np.cumsum(edge[:-1]) > 0
        of_words = Texts.__new__(Texts)
        of_words.bounds = first
        begin, end = of_words.spans(hit)
        owner = texts.owners(starts[begin])
        flat = (np.stack([begin, end], 1) - first[owner][:, None]).astype(np.int32).ravel()
        ids = [sorted(x) for x in found]
        return [
            pa.array(np.diff(first).astype(np.int64)),
            lists(flat, 2 * np.bincount(owner, minlength=len(texts))),
            pa.array(ids, pa.list_(pa.string())),
        ]


def _filter(known: np.ndarray) -> np.ndarray:
    """One bit for each leading 20 bits of a hash: false where no window can match."""
    table = np.zeros(1 << 20, bool)
    table[(known >> np.uint64(44)).astype(np.int64)] = True
    return table
