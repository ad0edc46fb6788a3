"""Make a training corpus of raw documents, stage by stage.

Quality rules drop bad documents, shared lines go, one document of each group
of near duplicates stays, documents that hold benchmark passages go, and the
rest is mixed from its sources for training.  Every stage is written and read
again before the next, so each works on just what its predecessor kept, and a
failed run can go on from the last stage written.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patfold.llm import decontaminate, lines, mixing, quality, simhash
from patfold.session import checkpoint, fresh_dir, materialize


def _columns(docs: DataFrame, changed: dict | None = None) -> list:
    """The columns inside ``row``, some of them replaced."""
    return [(changed or {}).get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or look like no language."""
    measured = quality.measure(docs, docs.columns, quality.language_references(docs))
    return measured.where(~quality.base_failed() & ~quality.diverges()).select(*_columns(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out long lines that five or more documents hold, but for one copy."""
    left = lines.drop_repeated_lines(docs, lines.build_index(docs))
    text = F.col("lines.text")
    return left.select(*_columns(docs, {"text": text, "n_chars": F.length(text).cast("long")}))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Ids may be repeated or null, so rows are told apart by a stored number of their own.
    """
    number = "near_duplicates_row"
    while number in docs.columns:
        number += "_"
    rows = materialize(docs.withColumn(number, F.monotonically_increasing_id()))
    prints = checkpoint(simhash.fingerprints(rows, ["doc_id", number]).select("row.*", "fingerprint"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", number)).alias("first")
    groups = simhash.near_duplicates(prints).select("fingerprint", "component")
    kept = prints.groupBy("fingerprint").agg(first).join(groups, "fingerprint").groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(kept.select(f"first.{number}"), number, "left_semi").drop(number)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which 5 % or more lies in benchmark passages."""
    benchmark = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    found = decontaminate.find_benchmark_passages(docs, benchmark, docs.columns)
    return found.where(~decontaminate.is_contaminated()).select(*_columns(docs))


def mix_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat small sources more often than large ones; adds the epoch and the order within it."""
    mixed = mixing.mix_sources(docs, docs.columns)
    return mixed.select(*_columns(docs), "epoch", "block_order", "doc_order")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored below ``spark.checkpoint.dir``."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(k))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
