"""Token counts of tokenizers that split in different ways, and of no texts."""

from __future__ import annotations

import json
import os

import pytest
from tokenizers import Tokenizer

from patfold.llm import tokens

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["It's  a TEST 123\n\n of", " lead", "lead", "", None, "don't<|endoftext|> stop", "ÄHRE é 日本!!"]


def _changed(path, **changes):
    """The byte-level tokenizer with other settings."""
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        rules = json.load(file)
    path.write_text(json.dumps(rules | changes), encoding="utf-8")
    return str(path)


@pytest.mark.parametrize("kind", ["as compiled", "word ends", "prefix space", "lower case"])
def test_counts_equal_the_tokenizer_itself(spark, tmp_path, kind):
    space = {"type": "ByteLevel", "add_prefix_space": True, "trim_offsets": True, "use_regex": True}
    file = {
        "as compiled": lambda: os.path.join(FOLDER, "byte_bpe_50k.json"),
        "word ends": lambda: os.path.join(FOLDER, "word_bpe_49k.json"),
        "prefix space": lambda: _changed(tmp_path / "a.json", pre_tokenizer=space),
        "lower case": lambda: _changed(tmp_path / "b.json", normalizer={"type": "Lowercase"}),
    }[kind]()
    with open(file, encoding="utf-8") as opened:
        assert tokens.splits_as_compiled(json.load(opened)) == (kind == "as compiled")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    counted = tokens.count_tokens(docs, ["doc_id"], file).select("row.doc_id", "n_tokens").collect()
    tokenizer = Tokenizer.from_file(file)
    assert dict(map(tuple, counted)) == {k: len(tokenizer.encode(t or "", add_special_tokens=False)) for k, t in enumerate(TEXTS)}


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokens.count_tokens(docs, ["doc_id"], os.path.join(FOLDER, "byte_bpe_50k.json")).collect() == []
