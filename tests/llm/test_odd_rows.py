"""Repeated rows, clashing names, and the pipeline and rules against plain versions."""

from __future__ import annotations

import collections
import os
import random
import re
import time

import pytest

import corpus_pipeline
from patfold.llm import mixing, passages, unwanted, urls


def test_many_equal_rows_are_all_repeated_passages(spark):
    """A thousand copies of one row take about as long as a thousand other rows."""
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    text, other = prose(90), prose(90)
    rows = [(1, text, "clash")] * 1000 + [(2, other, "clash"), (3, None, None), (4, other[:300] + prose(50), None), (5, "short", None), (5, "short", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, document string").repartition(4)
    start = time.time()
    found = passages.remove_repeated_passages(docs, ["doc_id", "text", "document"]).select("row.*", "n_removed", "n_bytes").collect()
    assert time.time() - start < 60
    assert collections.Counter((r.doc_id, r.text, r.document) for r in found) == collections.Counter(rows)
    removed = {r.doc_id: r.n_removed for r in found}
    assert removed == {1: len(text), 2: 300, 3: 0, 4: 300, 5: 0}


def test_rules_equal_a_plain_loop_over_all_of_them(spark):
    sites = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    rules = urls.site_rules(spark, sites).union(unwanted.unwanted_rules(spark))
    rng = random.Random(2)
    bits = ["casino", "mycasino9", "news", "bet", "alphabet", "pornic", "porn", "ad", "ads", "example", "en", "fr", "de", "doubleclicks", "x", "pills"]
    word = lambda: rng.choice(bits)
    pages = [(k, f"http://{word()}{rng.choice('.-')}{word()}.{rng.choice(['net', 'org', 'com'])}/{word()}/{word()}-{word()}") for k in range(600)]
    judged = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()
    listed = [(re.compile(r.pattern), -r["rank"], r.rule, r.verdict) for r in rules.collect()]
    for r in judged:
        fitting = [(rank, rule, verdict) for pattern, rank, rule, verdict in listed if pattern.search(r.host + r.path)]
        _, rule, verdict = min(fitting, default=(0, None, "allow"))
        assert (r.rule, r.verdict) == (rule, verdict), r.row.url


def test_host_parts_begin_with_plain_characters(spark):
    for part in ("bet", "(a|b)casino", "casi*no", "casino|bet"):
        with pytest.raises(ValueError):
            urls.host_part_rules(spark, [part])


def test_mixed_weights_follow_the_exponent(spark):
    """Whole and started epochs give each source its token share to the common exponent."""
    sizes = {"a": 900, "b": 300, "c": 90}
    rows = [(f"{s}{k}", "w " * 10, s) for s, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    totals = spark.createDataFrame([(s, 10 * n) for s, n in sizes.items()], "source string, tokens long")
    exponent = mixing.source_exponent(totals, 0.95, 4.0)
    read = collections.Counter(r.source for r in mixing.mix_sources(docs, ["source"], 0.95, 4.0, block_docs=20).select("row.source").collect())
    weight = {s: n**exponent for s, n in sizes.items()}
    scale = read["a"] / weight["a"]
    assert all(abs(read[s] - scale * weight[s]) <= 1 + 0.01 * read[s] for s in sizes)


def test_pipeline_over_whole_tables(spark, tmp_path):
    """Every stage takes effect; clean documents stay, with their own columns."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(source, "documents.parquet")).withColumnRenamed("n_chars", "near_duplicates_row")
    docs.withColumn("n_chars", docs.near_duplicates_row).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(os.path.join(source, "benchmark.parquet")).write.parquet(str(tmp_path / "benchmark.parquet"))
    made = corpus_pipeline.run(spark, str(tmp_path))
    assert made.columns == ["doc_id", "text", "lang", "source", "near_duplicates_row", "n_chars", "epoch", "block_order", "doc_order"]
    kept = made.select("doc_id").distinct().count()
    assert 0.5 * docs.count() < kept < docs.count()
    assert made.where("near_duplicates_row is null").isEmpty()


def test_pipeline_of_no_documents(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("documents", "benchmark"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
