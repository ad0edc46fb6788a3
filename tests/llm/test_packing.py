"""Packing of documents into sequences, against whole texts encoded one by one."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from patfold.llm import packing, queries

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

#: Made-up texts: nothing, odd white space and characters, special strings, one longer than a slice.
TEXTS = [
    None, "", " \n\t", "one", "It's  MORE\r\nthan\x0b one\xa0line. 日本 Ähre 123!!! é", "a<|endoftext|>b <|ENDOFTEXT|>", "x" * 5000,
    "Many words of one long text, " * 60_000, "same", "same",
]


@pytest.mark.parametrize(("path", "end", "most"), [(WORDS, 2, 4096), (BYTES, None, 64)])
def test_sequences_hold_every_token_once(spark, path, end, most):
    rows = [(k % 9, text, "clash") for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    packed = packing.pack_documents(docs, ["doc_id", "length"], path, most, end).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = sorted((k % 9, tokenizer.encode(text or "", add_special_tokens=False).ids + ([] if end is None else [end])) for k, text in enumerate(TEXTS))
    found = []
    for r in sorted(packed, key=lambda r: (r.sequence_id >> 33, r.sequence_id)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= most and r.length & (r.length - 1) == 0
        if r.start == 0:
            found.append((r.row.doc_id, [], r.doc_tokens))
        assert r.start == len(found[-1][1])
        found[-1][1].extend(ids)
    assert all(len(ids) == n for _, ids, n in found)
    assert sorted(x[:2] for x in found) == [x for x in expected if x[1]]
    assert len({r.sequence_id for r in packed}) == len(packed)


def test_lengths_are_the_binary_digits():
    assert packing.piece_lengths(0, 8) == []
    assert packing.piece_lengths(29, 8) == [8, 8, 8, 4, 1]


def test_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        packing.pack_documents(spark.createDataFrame([], "text string"), [], WORDS, 1000)


def test_buckets_hold_one_length_each(spark, tmp_path):
    docs = spark.createDataFrame([(k, "word " * k) for k in range(40)], "doc_id long, text string")
    packed = packing.pack_documents(docs, ["doc_id"], WORDS, 16)
    packing.write_buckets(packed, str(tmp_path / "buckets"))
    stored = spark.read.parquet(str(tmp_path / "buckets"))
    assert {r.length for r in stored.select("length").distinct().collect()} == {1, 2, 4, 8, 16}
    columns = ["row", "start", "length", "ids"]
    assert sorted(stored.select(columns).collect()) == sorted(packed.select(columns).collect())


def test_query_digests_sequences(spark, tmp_path):
    import zlib

    spark.createDataFrame([(7, "word " * 5), (8, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    ids = np.array([*Tokenizer.from_file(WORDS).encode("word").ids * 5, 2], "<u4")
    rows = [tuple(r) for r in queries.packed_sequences(spark, str(tmp_path)).collect()]
    found = sorted((r[0], r[1], r[2], r[3], r[4], r[6]) for r in rows)
    assert found == [
        (7, 0, 4, zlib.crc32(ids[:4].tobytes()), 6, 0), (7, 4, 2, zlib.crc32(ids[4:].tobytes()), 6, 0),
        (8, 0, 1, zlib.crc32(ids[5:].tobytes()), 1, 0),
    ]
