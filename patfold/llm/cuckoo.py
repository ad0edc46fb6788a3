"""A cuckoo filter: a small set of 64-bit hashes that also allows deletion.

Each hash leaves a 16-bit mark in one of two buckets of four slots.  A lookup
may wrongly say yes (about one time in 8,000) but never wrongly says no.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfold.llm.text import mix

SLOTS = 4


class CuckooFilter:
    """``slots`` is the whole state: an array of buckets, zero where free."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter of the given hashes, a quarter of its slots free or more."""
        n_buckets = 1 << max(2, int(np.ceil(np.log2(max(len(hashes), 1) / SLOTS / 0.75))))
        while True:
            made = cls(np.zeros((n_buckets, SLOTS), np.uint16))
            if made.insert(hashes):
                return made
            n_buckets *= 2

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    @classmethod
    def view(cls, data: bytes) -> CuckooFilter:
        """For lookups only; nothing is copied."""
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS))

    def dump(self) -> bytes:
        return self.slots.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        one = (hashes & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return marks, one, one ^ self._step(marks)

    def _step(self, marks: np.ndarray) -> np.ndarray:
        return (mix(marks.astype(np.uint64)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, one, two = self._places(hashes)
        return ((self.slots[one] == marks[:, None]) | (self.slots[two] == marks[:, None])).any(1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Add hashes that aren't in the filter yet; false if it is full and must be built anew."""
        steps = self._step(np.arange(1 << 16, dtype=np.uint16)).tolist()
        table = self.slots.tolist()
        for mark, one, two in zip(*(x.tolist() for x in self._places(hashes)), strict=True):
            bucket = one if 0 in table[one] else two
            for kick in range(500):
                if 0 in table[bucket]:
                    table[bucket][table[bucket].index(0)] = mark
                    break
                table[bucket][kick % SLOTS], mark = mark, table[bucket][kick % SLOTS]
                bucket ^= steps[mark]
            else:
                return False
        self.slots = np.array(table, np.uint16)
        return True

    def delete(self, hashes: np.ndarray) -> None:
        """Take out hashes that were inserted."""
        for mark, one, two in zip(*self._places(hashes), strict=True):
            for bucket in (one, two):
                at = np.flatnonzero(self.slots[bucket] == mark)
                if len(at):
                    self.slots[bucket, at[0]] = 0
                    break


class SharedFilter:
    """Cuckoo filters over a column of distinct 64-bit hashes, broadcast to all tasks.

    Built in shards, one task each.  With more than ``limit`` hashes there is no
    filter and everything counts as a member, so callers must verify anyway.
    """

    def __init__(self, keys: DataFrame, limit: int = 20_000_000, shard_keys: int = 100_000):
        column = keys.columns[0]
        n = keys.count()
        self.n_shards = 1 << (n // shard_keys).bit_length()
        self.shards = None
        if n <= limit:
            shard = F.shiftrightunsigned(column, 20).bitwiseAND(F.lit(self.n_shards - 1)).alias("shard")

            def build(key: tuple, hashes: pa.Table) -> pa.Table:
                made = CuckooFilter.of(hashes[column].to_numpy().view(np.uint64))
                return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), "slots": pa.array([made.dump()], pa.binary())})

            built = keys.select(column, shard).groupBy("shard").applyInArrow(build, "shard long, slots binary")
            self.shards = keys.sparkSession.sparkContext.broadcast({row.shard: bytes(row.slots) for row in built.collect()})

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes may be members; all that are, and few others."""
        if self.shards is None:
            return np.ones(len(hashes), bool)
        hashes = hashes.view(np.uint64)
        shards = (hashes >> np.uint64(20)) & np.uint64(self.n_shards - 1)
        found = np.zeros(len(hashes), bool)
        for shard, slots in self.shards.value.items():
            here = np.flatnonzero(shards == shard)
            if len(here):
                found[here] = CuckooFilter.view(slots).contains(hashes[here])
        return found

    def members(self, rows: DataFrame, column: str) -> DataFrame:
        """``rows`` without nearly all whose ``column`` isn't a member; none of them is moved."""

        def passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(self.contains(batch.column(column).to_numpy())))

        return rows if self.shards is None else rows.mapInArrow(passes, rows.schema)
