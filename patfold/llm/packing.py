"""Pack documents into training sequences without padding and without mixing documents.

Each document is cut into pieces whose lengths are powers of two: as many of the
greatest length as fit, and then one for each binary digit of what is left.  Each
piece is a sequence of its own, so attention never reaches into another document.
Sequences of one length form a bucket, from which a trainer draws batches of an
equal number of tokens.  Documents are cut where they are read, so nothing is
shuffled, however long or frequent a document is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from patfold.llm.text import SLICE_BYTES, Texts, pieces, slices
from patfold.session import ship_package

#: Bytes of words whose ids a Python worker remembers.
KNOWN_BYTES = 256 << 20

#: Bytes in one batch of results.
_BATCH_BYTES = 1 << 22


def pack_documents(
    docs: DataFrame, keep: list[str], tokenizer_file: str, max_tokens: int = 4096, end_token: int | None = 2
) -> DataFrame:
    """One row for each sequence of at most ``max_tokens``, a power of two.

    Returns ``row`` (the ``keep`` columns), ``doc_tokens``, and of the sequence
    ``sequence_id``, ``start`` (the document's tokens before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit numbers, as ``numpy.frombuffer`` reads
    them).  Each document ends with ``end_token``, if one is given, so null and
    empty texts are one sequence of that token alone; without it they have none.
    Repeated rows are packed as often as they occur.  Each sequence repeats the
    kept columns, so keep ids, not texts.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError(f"max_tokens must be a power of two, not {max_tokens}")
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row")
    source = docs.select(kept, F.col("text").cast("string").alias("text"))
    schema = T.StructType([source.schema["row"], *T._parse_datatype_string("doc_tokens long, start long, length long, ids binary")])
    ship_package(docs.sparkSession)
    packed = source.mapInArrow(_Packer(shared, max_tokens, end_token), schema)
    return packed.select("row", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"), "start", "length", "ids")


def write_buckets(packed: DataFrame, path: str, seed: int = 0) -> None:
    """Store sequences in one folder for each length, in random order, as evenly sized files.

    A bucket with most of the tokens is spread over many tasks like any other.
    """
    order = F.xxhash64(F.lit(seed), "sequence_id")
    placed = packed.withColumn("place", order).repartitionByRange("length", "place").sortWithinPartitions("length", "place")
    placed.drop("place").write.partitionBy("length").parquet(path)


def piece_lengths(n_tokens: int, max_tokens: int) -> list[int]:
    """Powers of two that add up to ``n_tokens``, greatest first."""
    whole, left = divmod(n_tokens, max_tokens)
    return [max_tokens] * whole + [1 << k for k in range(left.bit_length() - 1, -1, -1) if left >> k & 1]


class _Packer:
    def __init__(self, shared, max_tokens: int, end_token: int | None):
        self.shared, self.max_tokens = shared, max_tokens
        self.end = b"" if end_token is None else end_token.to_bytes(4, "little")

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(self.shared.value)
        for piece in pieces(batches, SLICE_BYTES):
            texts, rows = Texts(piece.column("text")), piece.column("row")
            owner, numbers, ids, size = [], [], [], 0
            for k, doc in enumerate(encoder.encode([texts[k] for k in range(len(texts))])):
                doc += self.end
                start, row_bytes = 0, rows.slice(k, 1).nbytes
                for length in piece_lengths(len(doc) // 4, self.max_tokens):
                    owner.append(k)
                    numbers.append((len(doc) // 4, start, length))
                    ids.append(doc[4 * start : 4 * (start + length)])
                    start += length
                    size += 4 * length + row_bytes
                    if size >= _BATCH_BYTES:
                        yield self._batch(rows, owner, numbers, ids)
                        owner, numbers, ids, size = [], [], [], 0
            if owner:
                yield self._batch(rows, owner, numbers, ids)

    @staticmethod
    def _batch(rows: pa.Array, owner: list[int], numbers: list[tuple[int, int, int]], ids: list[bytes]) -> pa.RecordBatch:
        columns = [rows.take(pa.array(owner)), *map(pa.array, np.array(numbers, np.int64).T), pa.array(ids, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["row", "doc_tokens", "start", "length", "ids"])


class Encoder:
    """Token ids of texts as bytes, four for each id.

    Where a tokenizer drops white space, words are encoded apart from each other,
    each just once; any other tokenizer gets whole texts.
    """

    _last: tuple[str, Encoder] | None = None

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.known: dict[bytes, bytes] = {}
        self.size = 0
        apart = self._encode([" ", "a", "b1,", "\n\t a  b1,\r\n"])
        self.by_word = not apart[0] and apart[1] + apart[2] == apart[3]

    @classmethod
    def of(cls, source: str) -> Encoder:
        """The encoder of this Python process, with all words that earlier tasks met."""
        if cls._last is None or cls._last[0] != source:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks run beside each other already
            cls._last = source, cls(source)
        return cls._last[1]

    def encode(self, texts: list[bytes]) -> Iterator[bytearray]:
        """The ids of each text."""
        if not self.by_word:
            yield from map(bytearray, self._encode([text.decode("utf-8", "replace") for text in texts]))
            return
        if sum(map(len, texts)) <= 2 * SLICE_BYTES:
            self._learn(set().union(*(text.split() for text in texts)))
        for text in texts:
            ids = bytearray()
            for some in slices(text):
                words = some.split()
                if len(text) > SLICE_BYTES:
                    self._learn(set(words))
                ids += b"".join(map(self.known.__getitem__, words))
            yield ids

    def _learn(self, words: set[bytes]) -> None:
        """Add the ids of words; those known before stay, unless they have become too many."""
        if self.size > KNOWN_BYTES:
            self.known, self.size = {}, 0
        new = list(words.difference(self.known))
        self.known.update(zip(new, self._encode([word.decode("utf-8", "replace") for word in new]), strict=True))
        self.size += sum(map(len, new)) + 150 * len(new)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
