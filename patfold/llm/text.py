"""Vectorised text scanning inside Spark tasks.

Operators that read whole texts get them as Arrow batches.  This module cuts
the batches into pieces of bounded size and finds words, lines and their
hashes for all texts of a piece at once, directly on the UTF-8 bytes.  Every
delimiter used by the operators is an ASCII character, so byte positions never
cut a character.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patfold.session import ship_package

#: Text bytes scanned at once; a longer single text is a piece of its own.
PIECE_BYTES = 1 << 18

#: Bytes of one text that are split into words at once.
SLICE_BYTES = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")

#: `[^\x20\x09-\x0D]`: what belongs to a word between white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: `[^\x00-\x2F\x3A-\x60\x7B-\x7F]` after lower-casing: letters, digits, non-ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: Maps A-Z to a-z and leaves all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

LONG_RANGE = 512
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


class Texts:
    """The texts of one piece: their bytes in a row, and where each begins."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.data = data[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, k: int) -> bytes:
        return self.data[self.bounds[k] : self.bounds[k + 1]].tobytes()

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes marked in ``inside``, cut at text bounds."""
        before = np.zeros(len(inside) + 1, bool)
        before[1:] = inside
        before[self.bounds] = False
        after = np.zeros(len(inside) + 1, bool)
        after[:-1] = inside
        after[self.bounds] = False
        return np.flatnonzero(inside & ~before[:-1]), np.flatnonzero(inside & ~after[1:]) + 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all lines, and the number of the first line of each text.

        An empty text has one empty line.
        """
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.bounds[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.bounds[1:], breaks]), kind="stable")
        per_text = 1 + np.searchsorted(breaks, self.bounds[1:]) - np.searchsorted(breaks, self.bounds[:-1])
        return starts, ends, np.concatenate([[0], np.cumsum(per_text)])


def running(values: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Running totals with a leading zero; a range's total is a difference of two."""
    total = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, out=total[1:], dtype=dtype)
    return total


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds."""
    return np.diff(running(values)[bounds])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that sums and products of them stay distinct."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, PIECE_BYTES + 1)
        _powers, _inverses = (
            np.cumprod(np.append(np.ones(1, np.uint64), np.full(size, x, np.uint64)), dtype=np.uint64)
            for x in (_BASE, pow(_BASE, -1, 1 << 64))
        )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every byte range; equal content gives equal hashes anywhere.

    Sums of powers can be equal for long regular texts of two letters, so long ranges are hashed one by one.
    """
    _grow(len(data))
    codes = mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(seed << 9))
    total = running(codes[data] * _powers[: len(data)], np.uint64)
    hashes = mix((total[ends] - total[starts]) * _inverses[starts])
    for k in np.flatnonzero(ends - starts >= LONG_RANGE).tolist():
        hashes[k] = xxhash.xxh3_64_intdigest(data[starts[k] : ends[k]], seed)
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values; empty if there are fewer."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    _grow(width)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += hashes[k : k + n] * _powers[k + 1]
    return mix(total)


def pieces(batches: Iterator[pa.RecordBatch], piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``piece_bytes`` of text, or a single text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        bounds = Texts(batch.column("text")).bounds
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + piece_bytes, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last
        pa.default_memory_pool().release_unused()


def slices(text: bytes) -> Iterator[bytes]:
    """Cut a very long text at white space."""
    first = 0
    while first < len(text):
        space = _SPACE.search(text, first + SLICE_BYTES)
        last = space.start() if space else len(text)
        yield text[first:last]
        first = last


def summarise(
    source: DataFrame, function: Callable[[Texts, pa.RecordBatch], dict], schema: str, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Scan every text once; ``function`` makes any number of rows, given as columns, of each piece."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, piece_bytes):
            yield pa.RecordBatch.from_pydict(function(Texts(piece.column("text")), piece))

    ship_package(source.sparkSession)
    return source.mapInArrow(scan, schema)


def annotate(
    docs: DataFrame,
    function: Callable[[Texts, pa.RecordBatch], Sequence[pa.Array]],
    fields: str,
    keep: Sequence[str],
    text: str = "text",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Scan every text once and return ``row`` (a struct of the kept columns) beside new fields.

    ``function`` gets the texts of a piece and the piece itself, which also has
    the ``extra`` columns.  Kept columns stay inside ``row``, so that their
    names can't clash with the new ones.
    """
    quoted = [F.col(f"`{c}`") for c in keep]
    source = docs.select(
        F.struct(*quoted).alias("row"), F.col(f"`{text}`").cast("string").alias("text"),
        *(F.col(f"`{c}`").alias(c) for c in extra),
    )
    schema = T.StructType([source.schema["row"], *T._parse_datatype_string(fields)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            columns = function(Texts(piece.column("text")), piece)
            yield pa.RecordBatch.from_arrays([piece.column("row"), *columns], names=schema.fieldNames())

    ship_package(source.sparkSession)
    return source.mapInArrow(scan, schema)


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Lists of the given lengths over consecutive values."""
    return pa.ListArray.from_arrays(pa.array(running(counts), pa.int32()), pa.array(values))
