"""Ranked search against a plain version that scores every document for every query."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from patfold.llm import queries, search

TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(TERM.findall((text or "").encode().lower()))


def _plain(docs, items, top):
    """All scores by their definition; a list for each item."""
    counted = [(doc_id, _terms(text)) for doc_id, text in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    rankings = []
    for item, text in items:
        scores = []
        for doc_id, counts in counted:
            score = 0
            for term, often in _terms(text).items():
                holders = sum(1 for _, c in counted if term in c)
                if tf := counts[term]:
                    weight = floor(1000 * log((2 * n_docs + 2) / (2 * holders + 1)))
                    factor = 100 - 75 + 75 * counts.total() * n_docs // n_terms
                    score += often * weight * (1_000_000_000 * tf // (1000 * tf + 8 * factor))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        rankings += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return rankings


def _order(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: nulls, ties, repeated rows, odd characters, one longer than a slice."""
    rng = random.Random(3)
    words = ["the", "Of", "Ähre", "日本", "x1", "naïve", "###", "it's"] + ["".join(rng.choices("abcd", k=3)) for _ in range(60)]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", ",", "\n"]) for _ in range(n))
    docs = [(k, prose(rng.randint(1, 60))) for k in range(300)]
    docs += [(400 - k, "the same abc text") for k in range(15)] + [(7, docs[7][1]), (None, "abc the"), (None, "abc the"), (500, None), (501, ""), (502, "!?")]
    docs.append((600, prose(300_000)))
    items = [(k, prose(rng.randint(1, 30))) for k in range(20)]
    return docs, items + [(30, "abc abc the SAME"), (31, None), (32, "..."), (33, "unheard"), (None, "the"), (0, items[0][1])]


@pytest.mark.parametrize("block", [1000, 9])
def test_ranking_equals_scores_of_all_documents(spark, rows, monkeypatch, block):
    docs, items = rows
    monkeypatch.setattr(search, "BLOCK_QUERIES", block)
    table = spark.createDataFrame([(*r, "clash") for r in docs], "doc_id long, text string, score string").repartition(5)
    found = search.rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert _order(found.collect()) == _order(_plain(docs, items, 10))


def test_nothing_to_rank(spark):
    docs, items = spark.createDataFrame([], "doc_id string, text string"), spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for left, right in ((docs, items), (docs, one), (spark.createDataFrame([("x", "a")], docs.schema), items)):
        assert search.rank_documents(left, right).collect() == []


def test_query_reads_whole_tables(spark, rows, tmp_path):
    docs, items = rows[0][:100], rows[1][:5]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert _order(queries.ranked_documents(spark, str(tmp_path)).collect()) == _order(_plain(docs, items, 10))
