"""Corpus jobs over a folder of tables, each ``(spark, source_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patfold.llm import decontaminate, html, language, lines, mixing, packing, passages, quality, search, simhash, tokens, unwanted, urls
from patfold.session import checkpoint


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(source_dir, f"{table}.parquet"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document lies in benchmark passages of 13 words.

    ``items_sha256`` digests the ids of the items found, sorted and joined by commas.
    """
    found = decontaminate.find_benchmark_passages(
        _read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"), ["doc_id"]
    )
    return found.select(
        "row.doc_id", "n_words", decontaminate.count_hits().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontaminate.is_contaminated().alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id of its group of near duplicates."""
    prints = simhash.fingerprints(_read(spark, source_dir, "documents"), ["doc_id"])
    prints = checkpoint(prints.select("row.doc_id", "fingerprint"))
    groups = simhash.near_duplicates(prints)
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents a training run reads in which epoch, and in which order."""
    mixed = mixing.mix_sources(_read(spark, source_dir, "documents"), ["doc_id", "source"])
    return mixed.select("row.doc_id", "row.source", "n_tokens", "epoch", "block_order", "doc_order")


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of every document, how many of them repeat other documents, and a digest of the rest."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    left = lines.drop_repeated_lines(docs, lines.build_index(docs))
    return left.select(
        "row.doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.coalesce("lines.text", F.lit("")), 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document, and whether quality rules keep it."""
    docs = _read(spark, source_dir, "documents")
    measured = quality.measure(docs, ["doc_id"], quality.language_references(docs))
    failed = quality.base_failed()
    return measured.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & ~quality.diverges()).alias("kept"), "class_distance", "word_distance",
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of every document, how many lie in passages of 200 bytes found elsewhere too, and a digest of the rest."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    left = passages.remove_repeated_passages(docs, ["doc_id"])
    return left.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: Sites with a decision of their own.
SITES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def token_counts(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 512 tokens.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names, unless given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = tokens.count_tokens(_read(spark, source_dir, "documents"), ["doc_id"], tokenizer_file)
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url; ``rule`` names site rules only."""
    rules = urls.site_rules(spark, SITES).union(unwanted.unwanted_rules(spark))
    judged = urls.judge_urls(_read(spark, source_dir, "pages").select("page_id", "url"), rules)
    site_rule = F.when(F.col("rule").isin([site for site, _ in SITES]), F.col("rule"))
    return judged.select("row.page_id", "host", "path", site_rule.alias("rule"), "verdict")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _read(spark, source_dir, "pages")
    found = html.extract_main_text(pages, html.learn_tag_weights(pages), ["page_id", "url"])
    return found.select("row.page_id", "row.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The likely language of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    languages = language.learn_languages(docs.where(~held_out))
    found = language.detect_language(docs, languages, ["doc_id"])
    return found.select("row.doc_id", F.crc32(F.col("row.doc_id").cast("string")).alias("crc"), "lang_pred", "score", "trusted").select(
        "doc_id", (F.col("crc") % 4 == 2).alias("held_out"), "lang_pred", "score", "trusted"
    )


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document cut into training sequences of up to 4096 tokens without padding.

    ``ids_crc32`` digests the token ids of a sequence.  The tokenizer is
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names, unless given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(_read(spark, source_dir, "documents"), ["doc_id"], tokenizer_file)
    return packed.select(
        "row.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the rarity and frequency of their common terms."""
    return search.rank_documents(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))
